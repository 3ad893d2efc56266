"""The four training hyperparameters, and the freshness rules for reusing saved ones."""

from __future__ import annotations

from dataclasses import dataclass, fields
from datetime import datetime

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from shelfrank.functions.times import timestamp_ntz_lit, full_days_between
from shelfrank.sources.schemas import TABLE_SCHEMAS

# Parameters older than this many full days are stale and need retuning.
MAX_AGE_DAYS = 20


@dataclass(frozen=True)
class Params:
    """Hyperparameters of the ranking model.

    Attributes:
        epochs: The number of passes over the training pairs.
        learning_rate: The initial step size.
        no_components: The length of each factor vector.
        alpha: The L2 penalty on both users and items.
    """

    epochs: int
    learning_rate: float
    no_components: int
    alpha: float

    def __post_init__(self) -> None:
        if (
            self.epochs < 0
            or self.learning_rate <= 0
            or self.no_components < 1
            or self.alpha < 0
        ):
            raise ValueError(f"parameters out of range: {self}")

    @classmethod
    def from_row(cls, row: Row) -> Params:
        """Build an instance from a row with one column per parameter."""
        return cls(*(row[name] for name in PARAM_NAMES))

    def columns(self) -> list[Column]:
        """Return the parameters as literal columns, cast to the ``tuned_params`` schema."""
        return [
            lit(getattr(self, name))
            .cast(TABLE_SCHEMAS["tuned_params"][name])
            .alias(name)
            for name in PARAM_NAMES
        ]


PARAM_NAMES = tuple(field.name for field in fields(Params))


def add_freshness_columns(
    tuned_params_df: DataFrame, now: datetime, max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Add ``age_days``, ``fresh`` and ``in_use``. Only the latest row is in use, and only while it is fresh."""
    is_latest = col("tuned_at") == tuned_params_df.agg(F.max("tuned_at")).scalar()
    return (
        tuned_params_df.withColumn(
            "age_days", full_days_between(col("tuned_at"), timestamp_ntz_lit(now))
        )
        .withColumn("fresh", col("age_days") <= max_age_days)
        .withColumn("in_use", col("fresh") & is_latest)
    )


def get_latest_row(tuned_params_df: DataFrame) -> Row | None:
    """Return the most recently saved row, or ``None`` if there are no rows."""
    return tuned_params_df.orderBy(desc("tuned_at")).first()


def get_latest_params(tuned_params_df: DataFrame) -> Params:
    """Return the most recently saved parameters, regardless of age."""
    row = get_latest_row(tuned_params_df)
    if row is None:
        raise LookupError(
            "no parameters have been saved; run tune_hyperparameters first"
        )
    return Params.from_row(row)
