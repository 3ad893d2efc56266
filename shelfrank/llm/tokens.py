"""Token counting for byte-level BPE tokenizers, without generating token ids."""

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers.pre_tokenizers import ByteLevel

from shelfrank.llm.kernels.byte_pairs import (
    MergeTable,
    count_merges,
    split_distinct_words,
    build_merge_table,
)
from shelfrank.llm.kernels.text import as_bytes, iter_slices
from shelfrank.sources.paths import PathLike, SharedPath

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Limits of the per-task token count cache: number of entries, and word length in bytes.
_WORD_CACHE_SIZE = 1 << 19
_SHORT_WORD_LENGTH = 64


def count_tokens(docs: DataFrame, tokenizer: PathLike | None = None) -> DataFrame:
    """Add ``n_tokens``, the number of tokens in the full ``text``, to every row of ``docs``.

    The pre-tokenizer splits a text into pre-tokens with one symbol per byte. A pre-token's count is its number of
    symbols minus the merges applied to it. No BOS or EOS token is added; a special token that appears in the text
    counts as one token. No shuffle is needed, and only the merge ranks are broadcast.

    Null and empty texts have 0 tokens. Rows are processed independently, so duplicates are preserved and empty input
    produces empty output. Other columns pass through, but an existing ``n_tokens`` is overwritten.

    Args:
        tokenizer: Path to a ``tokenizers`` JSON file. Defaults to ``byte_bpe_50k.json`` in the local directory given
            by the ``TOKENIZER_DIR`` environment variable.

    Raises:
        ValueError: If the file does not describe a plain byte-level BPE tokenizer.
    """
    path = (
        tokenizer
        or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER).absolute().as_uri()
    )
    merges, special_tokens = _load_tokenizer(docs.sparkSession, path)
    broadcast_merges = docs.sparkSession.sparkContext.broadcast(merges)
    longest_first = sorted(special_tokens, key=len, reverse=True)
    special_token_pattern = re.compile(
        ("|".join(map(re.escape, longest_first)) or "(?!)").encode()
    )

    @arrow_udf("long")
    def token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        merge_table = broadcast_merges.value
        pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

        def count_word_tokens(word: bytes) -> int:
            pre_tokens = pre_tokenize(word.decode(errors="replace"))
            return sum(
                [
                    len(pre_token) - count_merges(pre_token, merge_table)
                    for pre_token, _ in pre_tokens
                ]
            )

        cached_count = lru_cache(_WORD_CACHE_SIZE)(count_word_tokens)

        def count_text_tokens(texts: pa.Array) -> np.ndarray:
            parts_by_text = [
                special_token_pattern.split(text) for text in as_bytes(texts)
            ]
            words, word_ids, word_offsets = split_distinct_words(
                [part for parts in parts_by_text for part in parts]
            )
            counts = np.array(
                [
                    (
                        cached_count(word)
                        if len(word) <= _SHORT_WORD_LENGTH
                        else count_word_tokens(word)
                    )
                    for word in words
                ],
                int,
            )
            part_offsets = np.cumsum([0, *map(len, parts_by_text)])
            return (
                np.diff(
                    np.r_[0, np.cumsum(counts[word_ids])][word_offsets[part_offsets]]
                    + part_offsets
                )
                - 1
            )

        for batch in batches:
            yield pa.array(
                np.concatenate(
                    [count_text_tokens(texts) for texts in iter_slices(batch)]
                )
            )

    return docs.withColumn("n_tokens", token_counts("text"))


def _load_tokenizer(
    spark: SparkSession, path: PathLike
) -> tuple[MergeTable, list[str]]:
    """Load the merge ranks and special token strings from a tokenizer file."""
    spec = json.loads(SharedPath.of(spark, path).read_text())
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    added_tokens = spec.get("added_tokens", [])
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in added_tokens
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
    pairs = [
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    ]
    return build_merge_table(pairs), [token["content"] for token in added_tokens]
