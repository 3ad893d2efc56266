"""Column expressions and join helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    length,
    lower,
    octet_length,
    shiftrightunsigned,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfrank.functions.sampling import seeded_hash
from shelfrank.llm.kernels.text import iter_slices
from shelfrank.operators.joins import fits_broadcast

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def row_key() -> Column:
    """Return a composite key of ``doc_id`` and a text hash, identifying documents even with null or duplicate IDs."""
    return struct("doc_id", xxhash64("text").alias("text_hash"))


def seeded_uniform(seed: int, *keys: Column | str) -> Column:
    """Return a deterministic pseudorandom number in the open interval (0, 1)."""
    return (shiftrightunsigned(seeded_hash(seed, *keys), 12) + 0.5) / float(1 << 52)


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark otherwise re-evaluates an expression referenced inside a lambda for each array element.
    """
    return transform(array(value), lambda bound: func(bound))[0]


def map_texts(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str = "text",
) -> Column:
    """Apply a kernel to a text column as an Arrow UDF, slicing each batch to bound the kernel's memory usage."""

    @arrow_udf(result_type)
    def apply_kernel(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays([kernel(chunk) for chunk in iter_slices(texts)])

    return apply_kernel(text)


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to 2 MB, unless the session already sets a limit.

    Executors and their Python workers retain several batch-sized off-heap buffers, even after the job finishes.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is not None:
        yield
        return
    spark.conf.set(_ARROW_BATCH_BYTES_CONF, "2m")
    try:
        yield
    finally:
        spark.conf.unset(_ARROW_BATCH_BYTES_CONF)


def pack_and_join(
    docs: DataFrame, key: Column, lookup_df: DataFrame, how: str
) -> DataFrame:
    """Pack each document into a ``row`` struct to avoid column name collisions, then join ``lookup_df`` on ``key``.

    ``lookup_df`` is much narrower than the documents, so it is the build side of a shuffle hash join, which avoids
    sorting the texts.
    """
    return _packed(docs, key).join(lookup_df.hint("shuffle_hash"), "key", how)


def unpack_row(packed_df: DataFrame, **new_columns: Column) -> DataFrame:
    """Expand the ``row`` struct into columns and add ``new_columns``, replacing any with the same name."""
    field_names = packed_df.schema["row"].dataType.names
    row_columns = [
        new_columns.pop(name.lower(), col("row")[name]).alias(name)
        for name in field_names
    ]
    return packed_df.select(
        *row_columns, *(column.alias(name) for name, column in new_columns.items())
    )


def filter_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Semi- or anti-join to a table of :func:`row_key` values, broadcasting it if small to avoid shuffling texts."""
    keys = keys.select("key")
    strategy = "broadcast" if fits_broadcast(keys) else "shuffle_hash"
    return unpack_row(_packed(docs, row_key()).join(keys.hint(strategy), "key", how))


def _packed(docs: DataFrame, key: Column) -> DataFrame:
    return docs.select(key.alias("key"), struct("*").alias("row"))
