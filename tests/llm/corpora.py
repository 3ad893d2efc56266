"""Small test corpora and helpers. All texts here are synthetic, including the edge cases and malformed ones."""

import random
import re
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.support import frame

DOCS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "?!",
    "one",
    "\x00",
    "ÄÖ ß İ ǅ",
    "漢字 🙂 e\u0301",
    "a\u00a0b\u2028c\x1cd",
]

# Names that the operators use for their intermediate columns.
HELPER_COLUMN_NAMES = [
    "key",
    "row",
    "KEY_2",
    "line",
    "position",
    "dropped",
    "size",
    "node",
    "root",
    "count",
    "good",
    "best",
]


def make_docs_df(spark, texts) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return frame(spark, enumerate(texts), DOCS_SCHEMA)


def with_clashing_columns(docs: DataFrame, *extra_names: str) -> DataFrame:
    return docs.withColumns(
        {name: lit("own") for name in (*HELPER_COLUMN_NAMES, "a.b", *extra_names)}
    )


def generate_text(seed: int, n_words: int, vocabulary: int = 10**9) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n_words))


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace ``n_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"x{seed}y{position}"
    return " ".join(words)


def lower_ascii(text: str) -> str:
    return text.encode().lower().decode()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text or ""))


def query_corpus(data_dir: str, sql: str) -> list[tuple]:
    connection = duckdb.connect()
    for table in ("documents", "benchmark", "labels", "pages"):
        connection.read_parquet(str(Path(data_dir) / f"{table}.parquet")).create_view(
            table
        )
    return connection.execute(sql).fetchall()


def load_texts(data_dir: str) -> dict[int, str]:
    return dict(query_corpus(data_dir, "SELECT doc_id, text FROM documents"))


def uses_python_udf(plans: list[str]) -> bool:
    return any(re.search("Python|Pandas|InArrow", plan) for plan in plans)
