"""Tests for the helpers shared by the corpus operators."""

import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from shelfrank.llm.frames import small_batches
from shelfrank.llm.kernels.text import SLICE_BYTES, SLICE_ROWS, iter_slices


def test_slices_are_bounded_and_cover_all_texts():
    texts = [
        "x" * (SLICE_BYTES + 1),
        *[None] * (SLICE_ROWS + 1),
        *["y" * (SLICE_BYTES // 2)] * 3,
    ]
    slices = [text_slice.to_pylist() for text_slice in iter_slices(pa.array(texts))]
    assert list(map(len, slices)) == [1, SLICE_ROWS, 3, 1] and sum(slices, []) == texts


def test_small_batches_limits_batch_size_only_within_context(spark):
    @arrow_udf("long")
    def batch_size(texts: pa.Array) -> pa.Array:
        return pa.repeat(len(texts), len(texts))

    def get_max_batch_size() -> int:
        texts = spark.range(10, 100, 1, 1).selectExpr(
            "repeat(string(id), 50000) AS text"
        )
        return texts.agg(F.max(batch_size("text"))).first()[0]

    with small_batches(spark):
        assert get_max_batch_size() < 25
    assert get_max_batch_size() == 90
