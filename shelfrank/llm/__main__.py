"""Write a corpus report as Parquet: ``python -m shelfrank.llm REPORT SOURCE OUTPUT``."""

import argparse
from collections.abc import Sequence

from shelfrank.llm import jobs
from shelfrank.session import build_session
from shelfrank.sources import scratch_scope

REPORTS = (
    jobs.benchmark_contamination,
    jobs.source_mix,
    jobs.document_licenses,
    jobs.repeated_lines,
    jobs.document_languages,
    jobs.url_verdicts,
    jobs.quality_sample,
    jobs.token_counts,
    jobs.near_duplicate_classes,
    jobs.document_fingerprints,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and write the requested report."""
    parser = argparse.ArgumentParser(
        prog="shelfrank.llm", description="Reports on a text corpus."
    )
    subparsers = parser.add_subparsers(required=True, metavar="REPORT")
    for report in REPORTS:
        subparser = subparsers.add_parser(report.__name__, help=report.__doc__)
        subparser.add_argument(
            "source", help="folder with one <table>.parquet per table"
        )
        subparser.add_argument("output", help="folder to write; it must not exist")
        subparser.set_defaults(report=report)
    args = parser.parse_args(argv)
    with scratch_scope():
        args.report(build_session(), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
