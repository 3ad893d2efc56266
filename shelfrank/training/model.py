"""A hybrid factor model, stored as a table with one vector and one bias per feature.

A user's or item's vector and bias are the weighted sums of its features' rows. A score is the dot product of
the two vectors plus both biases.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, coalesce, col, count, expr, lit, when

from shelfrank.functions.vectors import (
    item_vector,
    user_vector,
    vector_sum,
    zero_vector,
)
from shelfrank.operators.joins import skew_join
from shelfrank.operators.scoring import Scorer, VectorTable
from shelfrank.sources.paths import PathLike
from shelfrank.sources.scratch import materialize
from shelfrank.sources.store import Bundle

ROW_KEY = ["side", "feature"]
ROW_COLUMNS = [*ROW_KEY, "factors", "bias"]


class InvalidModelError(ValueError):
    """Raised when a model's rows are inconsistent or contain values that can't be scored."""


@dataclass(frozen=True)
class Design:
    """The mapping from users and items to the model rows that represent them.

    Attributes:
        item_features: ``(item_id, feature, weight)``. If omitted, each item is represented by an identity feature.
        user_features: ``(user_id, feature, weight)``. If omitted, each user is represented by an identity feature.
        item_identity: Whether items with features also get an identity feature, with ``side`` set to ``item_id``.
    """

    item_features: DataFrame | None = None
    user_features: DataFrame | None = None
    item_identity: bool = False

    def link_users(self, users: DataFrame) -> DataFrame:
        """Return one row per user and feature, adding ``side``, ``feature`` and ``weight``."""
        return _join_features(users, "user_id", "user", self.user_features)

    def link_items(self, items: DataFrame) -> DataFrame:
        """Return one row per item and feature, adding ``side``, ``feature`` and ``weight``."""
        links_df = _join_features(items, "item_id", "item", self.item_features)
        if self.item_identity and self.item_features is not None:
            return links_df.unionByName(
                _join_features(items, "item_id", "item_id", None)
            )
        return links_df


def _join_features(
    entities_df: DataFrame, key: str, side: str, features_df: DataFrame | None
) -> DataFrame:
    if features_df is None:
        return entities_df.selectExpr(
            "*", f"'{side}' AS side", f"string({key}) AS feature", "1D AS weight"
        )
    links_df = features_df.selectExpr(
        key, f"'{side}' AS side", "feature", "double(weight) AS weight"
    )
    return skew_join(entities_df, links_df, key)


@dataclass(frozen=True)
class FactorModel:
    """A fitted model.

    Attributes:
        rows: ``(side, feature, factors, bias)``. For identity features, ``feature`` is the user or item id.
            Rows fitted by this package also have ``squares``, the optimizer state used to resume training.
        n_components: The length of ``factors``.
        design: The mapping from users and items to rows.
        params: The training parameters, as JSON-serializable values.
    """

    rows: DataFrame
    n_components: int
    design: Design = field(default_factory=Design)
    params: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def from_tables(
        cls,
        user_factors: DataFrame | None,
        feature_factors: DataFrame,
        item_features: DataFrame,
    ) -> FactorModel:
        """Build a model from factor tables, with identity features for users. Fails if vector lengths differ."""
        rows_df = feature_factors.selectExpr(
            "'item' AS side", "feature", "factors", "bias"
        )
        if user_factors is not None:
            rows_df = user_factors.selectExpr(
                "'user' AS side", "user_id AS feature", "factors", "bias"
            ).union(rows_df)
        min_length, max_length = rows_df.selectExpr(
            "min(size(factors))", "max(size(factors))"
        ).first()
        if min_length != max_length:
            raise InvalidModelError(
                f"vector lengths differ: from {min_length} to {max_length}"
            )
        return cls(rows_df, max_length or 0, Design(item_features))

    @classmethod
    def load(cls, spark: SparkSession, folder: PathLike) -> FactorModel:
        """Load a model written by :meth:`save`. Incomplete saves are ignored."""
        tables, metadata = Bundle(spark, folder).read()
        design = Design(
            tables.get("item_features"),
            tables.get("user_features"),
            metadata["item_identity"],
        )
        return cls(tables["rows"], metadata["n_components"], design, metadata["params"])

    def save(self, folder: PathLike) -> FactorModel:
        """Validate the model, overwrite the one in ``folder``, and return the reloaded model."""
        self.validate()
        design = self.design
        spark = self.rows.sparkSession
        tables = {
            "rows": self.rows,
            "item_features": design.item_features,
            "user_features": design.user_features,
        }
        metadata = {
            "n_components": self.n_components,
            "item_identity": design.item_identity,
        }
        tables_to_save = {
            name: table for name, table in tables.items() if table is not None
        }
        Bundle(spark, folder).publish(
            tables_to_save, {**metadata, "params": dict(self.params)}
        )
        return FactorModel.load(spark, folder)

    def validate(self) -> None:
        """Raise :class:`InvalidModelError` unless keys are unique, vector lengths match and all values are finite."""
        is_non_finite_sql = "x -> x IS NULL OR isnan(x) OR abs(x) = float('inf')"
        violation_counts = (
            self.rows.selectExpr(
                *ROW_KEY,
                f"NOT size(factors) <=> {self.n_components} AS wrong_length",
                f"exists(array_append(factors, bias), {is_non_finite_sql}) AS not_finite",
            )
            .groupBy(ROW_KEY)
            .agg(
                count("*").alias("n"),
                *(bool_or(c).alias(c) for c in ("wrong_length", "not_finite")),
            )
            .selectExpr(
                "count_if(n > 1 OR feature IS NULL) AS `repeated or null keys`",
                "count_if(wrong_length) AS `vectors of another length`",
                "count_if(not_finite) AS `rows with numbers that are not finite`",
            )
            .first()
        )
        if errors := [
            f"{n} {violation}"
            for violation, n in violation_counts.asDict().items()
            if n
        ]:
            raise InvalidModelError(f"the model has {' and '.join(errors)}")

    def user_factors(self, users: DataFrame | None = None) -> DataFrame:
        """Add ``factors`` and ``bias`` to distinct users. Defaults to all users in the model."""
        if self.design.user_features is None:
            return self._look_up(users, "user_id", self._own_rows("user_id", "user"))
        terms_df = self._feature_rows(self.design.user_features, "user_id", "user")
        return self._look_up(users, "user_id", self._sums(terms_df, "user_id"))

    def item_factors(self, items: DataFrame | None = None) -> DataFrame:
        """Like :meth:`user_factors`, for items. With item features, also adds counts ``n_features`` and ``n_known``."""
        if self.design.item_features is None:
            return self._look_up(items, "item_id", self._own_rows("item_id", "item"))
        terms_df = self.item_terms()
        if self.design.item_identity:
            identity_df = self._own_rows("item_id", "item_id").withColumn(
                "weight", lit(1.0)
            )
            terms_df = terms_df.unionByName(identity_df, allowMissingColumns=True)
        return self._look_up(items, "item_id", self._sums(terms_df, "item_id"))

    def item_terms(self) -> DataFrame:
        """Return each item's ``feature`` and ``weight`` with ``factors`` and ``bias`` (null for unknown features)."""
        if self.design.item_features is None:
            raise ValueError("this model knows items by id alone")
        return self._feature_rows(self.design.item_features, "item_id", "item")

    def _own_rows(self, key: str, side: str) -> DataFrame:
        return self.rows.filter(col("side") == side).selectExpr(
            f"feature AS {key}", "factors", "bias"
        )

    def _feature_rows(self, features_df: DataFrame, key: str, side: str) -> DataFrame:
        links_df = features_df.selectExpr(key, "feature", "double(weight) AS weight")
        return skew_join(links_df, self._own_rows("feature", side), "feature", "left")

    def _sums(self, terms_df: DataFrame, key: str) -> DataFrame:
        return terms_df.groupBy(key).agg(
            count("feature").alias("n_features"),
            expr("count(feature, bias)").alias("n_known"),
            vector_sum("factors", self.n_components, "weight").alias("factors"),
            expr("sum(bias * weight)").alias("bias"),
        )

    def _look_up(
        self, entities_df: DataFrame | None, key: str, factors_df: DataFrame
    ) -> DataFrame:
        if entities_df is not None:
            typed_df = factors_df.withColumn(
                key, col(key).try_cast(entities_df.schema[key].dataType)
            )
            factors_df = entities_df.join(typed_df, key, "left")
        factors_col = when(
            col("bias").isNull(), zero_vector(self.n_components)
        ).otherwise(col("factors"))
        numeric_cols = [
            name
            for name in ("n_features", "n_known", "bias")
            if name in factors_df.columns
        ]
        return factors_df.withColumns(
            {
                "factors": factors_col,
                **{name: coalesce(name, lit(0)) for name in numeric_cols},
            }
        )

    def user_vectors(self, users: DataFrame | None = None) -> VectorTable:
        """Return :meth:`user_factors` as a vector table for scoring."""
        vectors_df = self.user_factors(users).select("user_id", user_vector())
        is_direct_read = users is None and self.design.user_features is None
        return VectorTable(
            vectors_df if is_direct_read else materialize(vectors_df),
            "user_id",
            self.n_components + 2,
        )

    def item_vectors(self, items: DataFrame | None = None) -> VectorTable:
        """Return :meth:`item_factors` as a vector table for scoring."""
        vectors_df = self.item_factors(items).select("item_id", item_vector())
        is_direct_read = items is None and self.design.item_features is None
        return VectorTable(
            vectors_df if is_direct_read else materialize(vectors_df),
            "item_id",
            self.n_components + 2,
        )

    def scorer(
        self, users: DataFrame | None = None, items: DataFrame | None = None
    ) -> Scorer:
        """Build a scorer for distinct users and items. Unknown users and items get zero factors and bias."""
        return Scorer(self.user_vectors(users), self.item_vectors(items))

    def summary(self) -> DataFrame:
        """Return ``(piece, n_rows, n_components, sum_squares, sum_abs_bias)`` for the factors and item features."""
        agg_exprs = (
            "count(*) AS n_rows",
            "max(size(factors)) AS n_components",
            "sum(aggregate(factors, 0D, (total, x) -> total + double(x) * x)) AS sum_squares",
            "sum(abs(double(bias))) AS sum_abs_bias",
        )
        user_stats_df = self.rows.filter("side = 'user'").selectExpr(
            "'user_factors' AS piece", *agg_exprs
        )
        factor_stats_df = user_stats_df.union(
            self.rows.filter("side != 'user'").selectExpr(
                "'feature_factors'", *agg_exprs
            )
        )
        if self.design.item_features is None:
            return factor_stats_df
        feature_stats_df = self.design.item_features.selectExpr(
            "'item_features' AS piece", "count(*) AS n_rows"
        )
        return factor_stats_df.unionByName(feature_stats_df, allowMissingColumns=True)
