"""Prepare training data from crawled pages and documents."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from botsieve.llm import queries
from botsieve.llm.warc import derive_records, read_warc, write_warc
from botsieve.session import build_session
from botsieve.sources.files import join_path
from botsieve.sources.scratch import materialize

_REPORTS = (
    queries.url_verdicts,
    queries.main_texts,
    queries.language_predictions,
    queries.license_findings,
    queries.simhash_groups,
    queries.repeated_bytes,
    queries.benchmark_overlap,
    queries.token_digests,
    queries.nearest_neighbours,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected subcommand. The output directory must not already exist."""
    args = _build_parser().parse_args(argv)
    spark = build_session(args.master)
    if args.report:
        args.report(spark, args.input).write.parquet(args.output)
        return
    derived = materialize(derive_records(read_warc(spark, args.input)))
    for record_type in ("metadata", "conversion"):
        write_warc(
            derived.filter(f"record_type = '{record_type}'"),
            join_path(args.output, record_type),
        )
    derived.drop("record").write.parquet(join_path(args.output, "index"))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="botsieve.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[*]; not needed under spark-submit"
    )
    subparsers = parser.add_subparsers(required=True)
    derive_command = (
        "derive",
        "Metadata files, plain-text files and their index, from the *.warc.gz files of a folder.",
        None,
    )
    for name, description, report in [
        *((report.__name__, report.__doc__, report) for report in _REPORTS),
        derive_command,
    ]:
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(report=report)
        subparser.add_argument("input")
        subparser.add_argument("output")
    return parser


if __name__ == "__main__":
    main()
