"""Build a training data mix from raw documents: ``spark-submit corpus_pipeline.py SOURCE OUTPUT``."""

import argparse

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm import stages
from shelfrank.session import build_session

STAGES = [
    ("quality_classifier", stages.keep_quality),
    ("line_dedup", stages.remove_repeated_lines),
    ("near_dedup", stages.remove_near_duplicates),
    ("decontamination", stages.remove_contaminated),
    ("source_mixing", stages.mix_by_source),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Apply :data:`STAGES` to the ``documents`` table in ``sf_dir`` and return the mix, one row per document copy.

    ``sf_dir`` must also contain ``labels`` and ``benchmark``. Each stage's result is written as Parquet under
    ``output``, or to a new directory under ``spark.checkpoint.dir`` if no output is given.
    """
    return stages.run_stages(spark, sf_dir, STAGES, output)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source",
        help="folder with documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument("output", help="folder for the results of the stages")
    arguments = parser.parse_args()
    print(
        run(build_session(), arguments.source, arguments.output).count(),
        "rows in the mix",
    )
