"""Test edge cases of the column expressions."""

import json
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col
from shelfrank.functions.sampling import as_ratio, floor_fraction, round_fraction
from shelfrank.functions.times import timestamp_ntz_lit, time_bucket, full_days_between
from shelfrank.functions.tokens import feature_token
from shelfrank.functions.vectors import dot, vector_sum
from tests.support import frame

# Synthetic request bodies, most of them deliberately malformed, mapped to the expected user ID.
REQUEST_BODY_CASES = {
    '{"userid":"a"}': "a",
    ' {\n"userid" : " A " }\n': " A ",
    '{"userid":""}': "",
    '{"userid":"\\u0038\\ud83d\\ude00"}': "8😀",
    '{"userid":"a","userid":"b"}': "b",
    '{"userid":{"x":1,"x":2},"userid":"b"}': "b",
    '{"userid":"a","extra":{"k":1,"k":2},"big":1e999}': "a",
    '{"seal":"not a number","userid":"a"}': "a",
    '{"userid":"a","userid":null}': None,
    '{"userid":"a","userid":{"x":1,"x":2}}': None,
    '{"userid":"a","userid":[{"x":1,"x":2}]}': None,
    '{"userid":"{a}"}': "{a}",
    '{"userid":12}': None,
    '{"userid":true}': None,
    '{"userid":["a"]}': None,
    '{"UserId":"a"}': None,
    '{"session":{"userid":"a"}}': None,
    '[{"userid":"a"}]': None,
    "{'userid':'a'}": None,
    '{userid:"a"}': None,
    '{"userid":"a",}': None,
    '{"userid":"a","x":NaN}': None,
    '{"userid":"a","x":01}': None,
    '{"userid":"a\tb"}': None,
    '{"userid":"a"': None,
    '{"userid":"a"} trailing': None,
    '{"userid":"a"}]]': None,
    '{"userid":"a"},{"seal":1}]]': None,
    '{"userid":"a"},{"userid":"b"}': None,
    '{"userid":"a"}],[{"userid":"b"}': None,
    "null": None,
    "": None,
    None: None,
}


def evaluate_expression(spark, values, schema: str, expression) -> list:
    records = [value if isinstance(value, tuple) else (value,) for value in values]
    return [
        row[0] for row in frame(spark, records, schema).select(expression).collect()
    ]


def test_feature_token_uses_full_unicode_uppercasing_and_propagates_nulls(spark):
    pairs = [("Maß", "5 µm "), ("", ""), ("name", None), (None, "value")]
    assert evaluate_expression(
        spark, pairs, "a string, b string", feature_token("a", "b")
    ) == ["MASS-5 ΜM ", "-", None, None]


def test_full_days_between_counts_24_hour_periods(spark):
    now = datetime(2024, 11, 1)
    ages = [
        timedelta(days=21),
        timedelta(days=21, microseconds=-1),
        timedelta(0),
        timedelta(microseconds=-1),
    ]
    timestamps = [now - age for age in ages]
    assert evaluate_expression(
        spark,
        timestamps,
        "t timestamp_ntz",
        full_days_between(col("t"), timestamp_ntz_lit(now)),
    ) == [21, 20, 0, -1]


def test_time_buckets_are_uniform_across_dst_and_unix_epoch(spark):
    for start in (datetime(2024, 3, 31), datetime(1969, 12, 31, 22)):
        timestamps = [start + timedelta(minutes=30 * step) for step in range(8)]
        buckets = evaluate_expression(
            spark,
            timestamps,
            "t timestamp_ntz",
            time_bucket(col("t"), timedelta(hours=1)),
        )
        assert [bucket - buckets[0] for bucket in buckets] == [0, 0, 1, 1, 2, 2, 3, 3]


def test_fractions_use_exact_arithmetic(spark):
    assert evaluate_expression(
        spark, [0, 99, 100], "n bigint", floor_fraction(col("n"), 0.29)
    ) == [0, 28, 29]
    assert evaluate_expression(
        spark, [2, 3, 7, 8], "n bigint", round_fraction(col("n"), 0.2)
    ) == [0, 1, 1, 2]
    with pytest.raises(ValueError):
        as_ratio(1.5)


def test_vector_arithmetic(spark):
    vectors = frame(spark, [([1, 2], 2), ([0.5, -1], 4)], "v array<double>, w int")
    assert [row[0] for row in vectors.select(dot("v", "v", 2)).collect()] == [5, 1.25]
    assert vectors.agg(vector_sum("v", 2, "w")).first()[0] == [4, 0]
