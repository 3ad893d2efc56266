"""Source tables for the tests. All ids, products and request bodies are synthetic."""

import json
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from shelfrank import Settings
from shelfrank.sources.schemas import TABLE_SCHEMAS, get_schema_ddl
from tests.support import make_arrow_table

FULL = ("g", "g", "g")
BARE = (None, None, None)
PARTIAL = ("g", None, None)


def make_catalog_row(
    item_id, category, description, groups=FULL, attributes=(), company=1
) -> tuple:
    padded_attributes = [*attributes, *[(None, None)] * (4 - len(attributes))]
    return (
        company,
        item_id,
        category,
        description,
        *groups,
        *(field for pair in padded_attributes for field in pair),
    )


def make_click_row(
    user_id,
    item_id,
    click_date: date | None,
    n_clicks=1,
    loaded_at: datetime | None = None,
    company=1,
) -> tuple:
    return (
        company,
        user_id,
        item_id,
        n_clicks,
        click_date,
        loaded_at
        or datetime(click_date.year, click_date.month, click_date.day, 23, 59),
    )


def january(day: int) -> date:
    return date(2024, 1, day)


TINY_SETTINGS = Settings(now=datetime(2024, 1, 31), list_length=2, answer_length=2)

# Saved model scores:          C     B     A     E
#                       u1   2.0   0.5   0.5  -1.0
#                       u2   1.5   0.25  0.75  1.25
TINY_TABLES = {
    "item_catalog": [
        make_catalog_row(
            "A", "Laptop", "Laptop A", attributes=[("Ram", "8gb"), ("Color", "Black")]
        ),
        make_catalog_row(
            "B",
            "laptop",
            "Laptop B",
            attributes=[("RAM", "8GB"), ("ram", "8gb"), ("Color", None)],
        ),
        make_catalog_row("C", "Mouse", "Mouse C", attributes=[("Color", "black")]),
        make_catalog_row("D", "Cable", "Cable D", BARE),
        make_catalog_row("E", "Mouse", "Mouse E", PARTIAL),
        make_catalog_row("A", "Desk", "Sold by another company", BARE, company=2),
    ],
    "search_clicks": [
        make_click_row("u1", "C", january(1), 3),
        make_click_row("u1", "C", january(1), 2),
        make_click_row("u1", "C", january(2)),
        make_click_row("u1", "A", january(3)),
        make_click_row("u2", "B", january(2), 0),
        make_click_row("u2", "A", january(4), None),
        make_click_row("u2", "E", january(5)),
        make_click_row("u2", "C", january(6)),
        make_click_row("u3", "D", january(1)),
        make_click_row(None, "A", january(1)),
        make_click_row("u9", "B", january(1), company=2),
    ],
    "facet_clicks": [
        (1, "u1", "1", "Brand", "acme", 5),
        (1, "u1", "1", "brand", "ACME", 7),
        (1, "u1", "2", "Brand", "Acme", 9),
        (1, "u1", "2", "Brand", "Acme", None),
        (1, "u1", "1", "Brand", None, 4),
        (1, "u1", "1", None, "Acme", 4),
        (1, "u2", None, "Maß", "groß", None),
        (1, "u3", "1", "Brand", "Acme", 1),
    ],
    "order_lines": [
        (1, "k1", "A", "o1", datetime(2024, 1, 1)),
        (1, "k2", "C", "o2", datetime(2024, 1, 1, 9)),
        (1, "k9", "B", "o3", datetime(2024, 1, 20)),
        (2, "k1", "C", "o4", datetime(2024, 1, 20)),
    ],
    "customer_contacts": [("k1", "u1"), ("k2", "u2"), ("k2", "u3")],
    "predict_requests": [
        (1, datetime(2024, 1, 2, 10), '{"userid":"u1"}'),
        (1, datetime(2024, 1, 2, 10), '{"userid":"u1"}'),
        (2, datetime(2024, 1, 1, 8), '{"userid":"u2"}'),
        (3, datetime(2024, 1, 2, 10, 59), '{"userid":"u3"}'),
        (4, datetime(2024, 1, 2, 11), "not json"),
    ],
    "retail_lines": [
        (1, "x", "Kite", 2),
        (1, "x", "Kite", 3),
        (1, "y", None, 2),
        (1, "y", None, -2),
        (2, "x", "kite", 1),
        (2, "x", "kite", -3),
        (3, "y", None, None),
        (None, "x", "Box kite", 1),
    ],
    "saved_user_factors": [("u1", [1, 0], -1.0), ("u2", [0, 1], 1.25)],
    "saved_feature_factors": [
        ("LAPTOP", [1.25, -1.25], 0.25),
        ("COLOR-BLACK", [0, 0.5], 0.0),
        ("MOUSE", [3, -0.25], 0.0),
        ("RETIRED", [0.1, 0.2], 0.3),
    ],
    "tuned_params": [
        (datetime(2024, 1, 20), 2, 0.05, 3, 0.0001),
        (datetime(2023, 12, 1), 9, 0.01, 7, 0.001),
    ],
}


def write_tables(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each source table as a single Parquet file. Tables missing from ``tables`` are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(tables.get(name, []), get_schema_ddl(name)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def write_messy_tables(base_dir: Path, output_dir: Path) -> str:
    """Add edge-case rows to the tables in ``base_dir``, randomize the row order, and write three files per table."""
    rng = random.Random(7)
    width = len(pq.read_table(base_dir / "saved_feature_factors.parquet")["factors"][0])
    edge_case_rows = _generate_edge_case_rows(rng, width)
    for name in TABLE_SCHEMAS:
        edge_case_table = make_arrow_table(
            edge_case_rows.get(name, []), get_schema_ddl(name)
        )
        table = pa.concat_tables(
            [
                pq.read_table(base_dir / f"{name}.parquet").cast(
                    edge_case_table.schema
                ),
                edge_case_table,
            ]
        )
        permutation = rng.sample(range(table.num_rows), table.num_rows)
        (output_dir / f"{name}.parquet").mkdir()
        for part in range(3):
            pq.write_table(
                table.take(permutation[part::3]),
                output_dir / f"{name}.parquet" / f"part-{part}.parquet",
            )
    return str(output_dir)


def _generate_edge_case_rows(rng: random.Random, width: int) -> dict[str, list[tuple]]:
    # U+FFFD sorts before the emoji by code point, but after it in UTF-16.
    users = [
        "",
        " x",
        "X",
        'quote"and\\slash',
        "line\nbreak",
        "�",
        "😀",
        "user:7",
        "10",
        "9",
    ]
    items = [
        "",
        "odd",
        "ODD",
        "odd ",
        "�",
        "😀",
        'say "hi"',
        "STAR",
        "a:b",
        "10",
        "9",
        "é",
    ]
    accounts = ["", "K odd", "k odd", None]
    boundaries = [
        datetime(2024, month, day)
        for month, day in ((9, 25), (10, 1), (10, 2), (10, 25), (10, 29), (10, 31))
    ]
    # DST transitions in central Europe: 02:30 occurs twice on 27 October 2024 and is skipped on 31 March.
    boundaries += [
        datetime(2024, 10, 27, 2, 30),
        datetime(2024, 3, 31, 2, 30),
        datetime(2024, 10, 28),
        datetime(2025, 1, 1),
    ]
    timestamps = [
        boundary + timedelta(microseconds=offset)
        for boundary in boundaries
        for offset in (-1, 0, 1)
    ]

    def sample_with_duplicates(*columns, n: int) -> list[tuple]:
        sampled_rows = [
            tuple(rng.choice(column) for column in columns) for _ in range(n)
        ]
        return sampled_rows + sampled_rows[: n // 5]

    def random_vector() -> list[float]:
        return [rng.randint(-64, 64) / 256 for _ in range(width)]

    companies = [1] * 8 + [2, None]
    nullable_users = [*users, None]
    nullable_items = [*items, None]
    words = ["Maß", "MASS", "", " ", "é", "é", "黒", None]
    catalog = [
        make_catalog_row(item, "Star", rng.choice(["Same", "", None, "Ünï\ncode"]))
        for item in nullable_items[:-3]
    ]
    catalog += [
        make_catalog_row(
            item,
            *rng.choices(words, k=2),
            attributes=sample_with_duplicates(words, words, n=3),
        )
        for item in items[:4]
    ]
    catalog += [
        make_catalog_row("9", "Star", "Full and bare"),
        make_catalog_row("9", None, None, BARE),
        make_catalog_row("9", "x", None, BARE),
    ]
    catalog += [
        make_catalog_row(None, None, None, BARE),
        make_catalog_row(None, "Star", "No id"),
        make_catalog_row("é", "Star", "Half", PARTIAL),
    ]
    catalog += [make_catalog_row("unclicked", "star", "Blank groups", ("", "", " "))]
    bodies = [
        json.dumps({"page": {"userid": "other"}, "userid": user}) for user in users
    ] * 3
    bodies += [
        "{'userid':'X'}",
        '{"userid":"X"} and more',
        '{"userid":10}',
        "{}",
        "7",
        '"X"',
        None,
    ]
    requests = [
        (request_id, *row)
        for request_id, row in enumerate(
            sample_with_duplicates(timestamps, bodies, n=200)
        )
    ]
    return {
        "item_catalog": catalog + catalog[:5],
        "search_clicks": sample_with_duplicates(
            companies,
            nullable_users,
            nullable_items,
            [0, 1, None, 2**40],
            [*(ts.date() for ts in boundaries), None],
            timestamps,
            n=400,
        ),
        "facet_clicks": sample_with_duplicates(
            companies,
            nullable_users,
            ["1", "", None],
            words,
            words,
            [0, 3, None],
            n=150,
        ),
        "order_lines": sample_with_duplicates(
            companies,
            accounts,
            nullable_items,
            ["o1", "o2", "", None],
            [*timestamps, None],
            n=60,
        ),
        "customer_contacts": sample_with_duplicates(accounts, nullable_users, n=15),
        "predict_requests": requests + requests[:30],
        "retail_lines": sample_with_duplicates(
            [-1, 0, 9, 10, None], nullable_items, words, [-2, -1, 0, 1, 2, None], n=80
        ),
        "saved_user_factors": [
            (users[0], [0] * width, 0.0),
            *((user, random_vector(), 0.5) for user in users[1:-1]),
        ],
        "saved_feature_factors": [
            ("STAR", random_vector(), 2.0),
            ("MASS", random_vector(), 0.0),
            ("", random_vector(), 0.125),
        ],
        "tuned_params": [
            (datetime(2024, 10, 11), 3, 0.05, 4, 0.001),
            (datetime(2024, 11, 1, 5), 3, 0.05, 4, 0.001),
        ],
    }
