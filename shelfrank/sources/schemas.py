"""Schema definitions and validation for the source tables."""

from pyspark.sql.types import StructType

GROUP_COLUMNS = ("group_1", "group_2", "group_3")
ATTRIBUTE_SLOTS = tuple(
    (f"attr_name_{slot}", f"attr_value_{slot}") for slot in range(1, 5)
)
ATTRIBUTE_COLUMNS = tuple(column for slot in ATTRIBUTE_SLOTS for column in slot)

TABLE_SCHEMAS: dict[str, dict[str, str]] = {
    "item_catalog": {
        "company": "int",
        "item_id": "string",
        "category": "string",
        "description": "string",
        **dict.fromkeys(GROUP_COLUMNS + ATTRIBUTE_COLUMNS, "string"),
    },
    "search_clicks": {
        "company": "int",
        "user_id": "string",
        "item_id": "string",
        "n_clicks": "bigint",
        "click_date": "date",
        "loaded_at": "timestamp_ntz",
    },
    "facet_clicks": {
        "company": "int",
        "user_id": "string",
        "category_id": "string",
        "facet": "string",
        "choice": "string",
        "n_clicks": "bigint",
    },
    "order_lines": {
        "company": "int",
        "customer_id": "string",
        "item_id": "string",
        "order_id": "string",
        "ordered_at": "timestamp_ntz",
    },
    "customer_contacts": {"customer_id": "string", "user_id": "string"},
    "predict_requests": {
        "request_id": "bigint",
        "received_at": "timestamp_ntz",
        "body": "string",
    },
    "retail_lines": {
        "user_id": "bigint",
        "item_id": "string",
        "description": "string",
        "quantity": "bigint",
    },
    "saved_user_factors": {
        "user_id": "string",
        "factors": "array<float>",
        "bias": "float",
    },
    "saved_feature_factors": {
        "feature": "string",
        "factors": "array<float>",
        "bias": "float",
    },
    "tuned_params": {
        "tuned_at": "timestamp_ntz",
        "epochs": "int",
        "learning_rate": "double",
        "no_components": "int",
        "alpha": "double",
    },
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source table or has the wrong type."""


def get_schema_ddl(table: str) -> str:
    """Return the table's schema as a DDL string."""
    return ", ".join(
        f"{column} {dtype}" for column, dtype in TABLE_SCHEMAS[table].items()
    )


def check_schema(table: str, actual_schema: StructType) -> None:
    """Raise :class:`SchemaError` listing every missing or mistyped column. Extra columns are allowed."""
    actual_types = {
        field.name.lower(): field.dataType.simpleString() for field in actual_schema
    }
    errors = [
        (
            f"{column} is {actual_types[column]}, not {dtype}"
            if column in actual_types
            else f"{column} is missing"
        )
        for column, dtype in TABLE_SCHEMAS[table].items()
        if actual_types.get(column) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
