"""Removing lines that many documents share, such as menus, footers and notices. Built-in functions only."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_set,
    count_distinct,
    length,
    lit,
    posexplode,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from shelfrank.llm.frames import (
    bind_once,
    lower_ascii,
    row_key,
    unpack_row,
    pack_and_join,
)
from shelfrank.operators.joins import skew_join
from shelfrank.sources.scratch import materialize

_WHITE_SPACE = " \t\n\v\f\r"

# Two 64-bit hashes, since one would confuse different lines among the trillions of a large corpus.
_LINE_HASH_COLUMNS = ["hash_1", "hash_2"]


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 3, min_chars: int = 20, keep_one: bool = True
) -> DataFrame:
    """Every row of ``docs`` with the repeated lines cut from its ``text``, plus ``n_lines`` and ``n_dropped``.

    Lines end at ``\\n`` and are compared without the white space at their ends, with A-Z in lower case. The lines
    that stay keep their order and spelling. Only hashes are counted; each text crosses the network once, whole.

    A null text has one empty line and stays null. A text that loses all its lines becomes empty. Rows with the same
    ``doc_id`` count as one document; rows without one don't count, but lose repeated lines like any other. Other
    columns pass through, unless they are named like the two added ones. No rows give no rows.

    Args:
        docs: ``doc_id`` and ``text``.
        min_docs: A line is repeated if at least this many documents hold it.
        min_chars: Shorter lines always stay.
        keep_one: Whether a repeated line stays in the document with the largest id that holds it.
    """
    if min_docs < 2:
        raise ValueError("min_docs must be at least 2")
    lines = materialize(_hash_lines(docs, min_chars))
    repeated = (
        lines.groupBy(*_LINE_HASH_COLUMNS)
        .agg(
            count_distinct("key.doc_id").alias("n_docs"),
            F.max("key.doc_id").alias("keeper"),
        )
        .filter(col("n_docs") >= min_docs)
        .drop("n_docs")
    )
    unwanted = skew_join(lines, materialize(repeated), _LINE_HASH_COLUMNS)
    if keep_one:
        unwanted = unwanted.filter(~col("key.doc_id").eqNullSafe(col("keeper")))
    cuts = unwanted.groupBy("key").agg(collect_set("position").alias("dropped"))

    text = col("row.text")
    dropped = col("dropped")
    return unpack_row(
        pack_and_join(docs, row_key(), cuts, "left"),
        text=when(dropped.isNull(), text).otherwise(
            bind_once(
                _split_lines(text), lambda split: _reassemble_text(split, dropped)
            )
        ),
        n_lines=size(_split_lines(text)).cast("long"),
        n_dropped=coalesce(array_size(dropped), lit(0)).cast("long"),
    )


def _split_lines(text: Column) -> Column:
    return F.split(coalesce(text, lit("")), "\n")


def _hash_lines(docs: DataFrame, min_chars: int) -> DataFrame:
    line = col("line")
    return (
        docs.select(row_key().alias("key"), "text")
        .select("key", posexplode(_split_lines(col("text"))).alias("position", "line"))
        .withColumn("line", btrim(line, lit(_WHITE_SPACE)))
        .filter(length(line) >= min_chars)
        .withColumn("line", lower_ascii(line))
        .select(
            "key",
            "position",
            *(xxhash64(lit(name), line).alias(name) for name in _LINE_HASH_COLUMNS)
        )
    )


def _reassemble_text(lines: Column, dropped: Column) -> Column:
    kept = array_except(sequence(lit(0), size(lines) - 1), dropped)
    return array_join(transform(kept, lambda position: lines[position]), "\n")
