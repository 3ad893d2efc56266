"""Tests for writing reports from the command line."""

from shelfrank.llm import __main__ as command_line
from tests.llm.corpora import load_texts


def test_writes_report_with_one_row_per_document(
    spark, sample_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    command_line.main(["quality_sample", sample_dir, str(tmp_path / "report")])
    report = spark.read.parquet(str(tmp_path / "report"))
    assert report.columns == [
        "doc_id",
        "log_weight",
        "score",
        "sampled",
        "toxicity",
        "toxic",
        "keep",
    ]
    assert report.count() == len(load_texts(sample_dir))
