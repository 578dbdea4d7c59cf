"""Score social-platform accounts for fraud risk, and report on them."""

from __future__ import annotations

import argparse
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from botsieve.operators.activity import ActivityLogs
from botsieve.operators.cleaning import STANDARD_CAPS
from botsieve.operators.distributions import tier_distribution
from botsieve.operators.generator import DEFAULT_BOT_SHARE, DEFAULT_SEED
from botsieve.plans.accounts import (
    run_activity_scoring,
    run_cleaning,
    run_generation,
    run_scoring,
)
from botsieve.plans.cases import ActivityReview
from botsieve.plans.ingest import IngestStore
from botsieve.plans.reporting import run_analysis, run_charts, run_sql_reports
from botsieve.plans.review import STAGES, RiskReview
from botsieve.plans.run_log import log
from botsieve.plans.stages import ReviewError
from botsieve.queries.catalog import all_queries
from botsieve.rules import STANDARD_RULES, RuleSet
from botsieve.session import build_session
from botsieve.sources.files import join_path
from botsieve.sources.schemas import METRIC_COLUMNS, PLATFORM_TABLES
from botsieve.sources.tables import (
    CSV,
    PARQUET,
    read_raw_accounts,
    read_scored_accounts,
    read_table,
    require_no_path_overlap,
    write_table,
)
from botsieve.streaming import accounts, content, logins
from botsieve.streaming.feeds import read_parquet_stream

Arguments = argparse.Namespace

# Each streaming job with the feeds that it follows, and the table that it needs besides.
_STREAM_JOBS = {
    "current-accounts": (accounts.CurrentAccounts, ["user_updates"], "raw"),
    "current-scores": (accounts.CurrentScores, ["user_updates"], "raw"),
    "tier-history": (accounts.TierHistory, ["user_updates"], "raw"),
    "scored-log": (accounts.ScoredLog, ["user_updates"], "raw"),
    "review-queue": (accounts.LiveReviewQueue, ["user_updates"], "raw"),
    "failed-logins": (logins.FailedLoginWindows, ["login_events"], None),
    "shared-addresses": (logins.SharedAddresses, ["login_events"], None),
    "location-hops": (logins.LocationHops, ["login_events"], None),
    "logins-by-tier": (logins.LoginsByTier, ["login_events"], "scored"),
    "post-bursts": (content.PostBursts, ["post_events"], None),
    "report-alerts": (content.ReportAlerts, ["abuse_reports"], "scored"),
    "reported-posts": (content.ReportedPosts, ["post_events", "abuse_reports"], None),
}

_SHOWN_ROWS = 40


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "list":
        for name, function in all_queries().items():
            print(f"{name:30}{function.__doc__.splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO if arguments.verbose else logging.WARNING)
    try:
        return arguments.run(build_session(arguments.master), arguments) or 0
    except (ValueError, FileNotFoundError, ReviewError) as error:
        log.error("%s", error)
        return 2


def generate(spark: SparkSession, given: Arguments) -> None:
    """Write a labelled raw account table of any size."""
    _show(
        run_generation(
            spark, given.output, given.count, given.bot_share, given.seed, given.format
        ),
        3,
    )


def ingest(spark: SparkSession, given: Arguments) -> None:
    """Load delivered CSV files into a store, setting bad records aside."""
    store = IngestStore(spark, given.store)
    _show(store.load_files(given.files))
    if given.export:
        for source in (given.files, given.store):
            require_no_path_overlap(spark, source, given.export)
        write_table(store.raw_accounts(), given.export, given.format)


def clean(spark: SparkSession, given: Arguments) -> None:
    """Turn a raw account table into a clean one."""
    run = run_cleaning(
        spark,
        given.raw,
        given.output,
        _resolve_caps(given),
        given.format,
        given.approximate,
        given.multiline,
    )
    _show(run.audit)


def score(spark: SparkSession, given: Arguments) -> None:
    """Score a clean table and publish the review queue."""
    run = run_scoring(
        spark,
        given.clean,
        given.output,
        given.queue,
        given.rules,
        given.format,
        given.multiline,
    )
    _show(run.signals)
    _show(run.tiers)


def analyse(spark: SparkSession, given: Arguments) -> None:
    """Publish the KPI summary and the analyst reports of a scored table."""
    reports = run_analysis(
        spark, given.scored, given.output, given.rules, given.format, given.multiline
    )
    for name, report in reports.items():
        print(name)
        _show(report)


def sql(spark: SparkSession, given: Arguments) -> int:
    """Run the named SQL reports on a scored table."""
    further = {path.stem: path.read_text(encoding="utf-8") for path in given.statement}
    outcomes = run_sql_reports(
        spark,
        given.scored,
        given.output,
        given.rules,
        given.format,
        given.only,
        further,
        given.multiline,
    )
    for delivered in outcomes.filter("succeeded").collect():
        print(delivered.report)
        _show(read_table(spark, join_path(given.output, delivered.report), {}))
    _show(outcomes)
    return 0 if outcomes.filter("NOT succeeded").isEmpty() else 1


def charts(spark: SparkSession, given: Arguments) -> None:
    """Store the tables behind the six charts of a scored table."""
    _show(
        run_charts(
            spark,
            given.scored,
            given.output,
            given.rules,
            given.format,
            given.multiline,
        )
    )


def review(spark: SparkSession, given: Arguments) -> None:
    """Run or resume the whole review, from raw accounts to reports."""
    job = RiskReview(
        spark,
        given.raw,
        given.output,
        given.rules,
        _resolve_caps(given),
        given.format,
        given.multiline,
    )
    _show(job.run(given.stages))


def cases(spark: SparkSession, given: Arguments) -> None:
    """Run or resume the checks on the activity logs, and queue the suspects that the rules miss."""
    _show(
        ActivityReview(spark, given.tables, given.output, given.rules)
        .run()
        .groupBy("status")
        .count()
    )


def activity(spark: SparkSession, given: Arguments) -> None:
    """Derive and score the accounts from profiles and activity logs."""
    scored = run_activity_scoring(
        ActivityLogs.read(spark, given.tables), given.as_of, given.output, given.rules
    )
    _show(tier_distribution(scored))


def stream(spark: SparkSession, given: Arguments) -> None:
    """Start or resume a streaming job on folders in which Parquet files land."""
    kind, feeds, needs = _STREAM_JOBS[given.job]
    if len(given.landing) != len(feeds):
        raise ValueError(
            f"{given.job} takes one landing folder for each of: {', '.join(feeds)}"
        )
    if needs and not getattr(given, needs):
        raise ValueError(f"{given.job} needs --{needs}")
    options = {"rules": given.rules, "horizon": given.horizon}
    if needs == "scored":
        options["scored"] = read_scored_accounts(
            spark, given.scored, given.rules, multiline=given.multiline
        )
    if issubclass(kind, accounts.FrozenMedianJob):
        options["caps"] = _resolve_caps(given)
    job = kind(spark, given.output, **options)
    if needs == "raw":
        job.start_from(read_raw_accounts(spark, given.raw, given.multiline))
    streams = [
        read_parquet_stream(spark, path, PLATFORM_TABLES[feed], given.files_per_batch)
        for path, feed in zip(given.landing, feeds, strict=True)
    ]
    if given.every:
        job.start(*streams, every=given.every)
        spark.streams.awaitAnyTermination()
    else:
        result = job.catch_up(*streams).result()
        _show(
            write_table(result, given.export, given.format) if given.export else result
        )


def query(spark: SparkSession, given: Arguments) -> None:
    """Run a named query on a folder of the platform's tables."""
    if given.name not in all_queries():
        raise ValueError(
            f"There is no query {given.name!r}; the command 'list' shows them all"
        )
    if given.output:
        require_no_path_overlap(spark, given.tables, given.output)
    result = all_queries()[given.name](spark, given.tables)
    _show(write_table(result, given.output, given.format) if given.output else result)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="botsieve", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master, such as local[*]; not needed under spark-submit"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log each stage and its figures"
    )
    parser.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether a quoted CSV field may hold line breaks; if not, large files are split over many tasks",
    )
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="List the named queries.")

    def command(
        run: Callable,
        *locations: str,
        file_format: str = "",
        rules: bool = False,
        caps: bool = False,
    ):
        options = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        options.set_defaults(run=run)
        for name in locations:
            options.add_argument(name)
        if file_format:
            options.add_argument(
                "--format",
                choices=(CSV, PARQUET),
                default=file_format,
                help="default: %(default)s",
            )
        if rules:
            options.add_argument(
                "--rules",
                type=_rules,
                default=STANDARD_RULES,
                help="JSON of rules, weights and cuts",
            )
        if caps:
            options.add_argument(
                "--cap", type=_cap, action="append", default=[], metavar="MEASURE=LIMIT"
            )
        return options.add_argument

    option = command(generate, "output", file_format=CSV)
    option("--count", type=int, required=True)
    option("--bot-share", type=float, default=DEFAULT_BOT_SHARE)
    option("--seed", type=int, default=DEFAULT_SEED)

    option = command(ingest, "files", "store", file_format=PARQUET)
    option(
        "--export", help="also write all accepted records there as a raw account table"
    )

    option = command(clean, "raw", "output", file_format=CSV, caps=True)
    option(
        "--approximate",
        action="store_true",
        help="fill with medians that are within 0.1%% of the true rank",
    )

    command(score, "clean", "output", "queue", file_format=CSV, rules=True)
    command(analyse, "scored", "output", file_format=CSV, rules=True)
    command(charts, "scored", "output", file_format=PARQUET, rules=True)

    option = command(sql, "scored", "output", file_format=CSV, rules=True)
    option("--only", nargs="+", metavar="REPORT")
    option(
        "--statement",
        type=Path,
        action="append",
        default=[],
        help="a further report, named after its .sql file",
    )

    option = command(
        review, "raw", "output", file_format=PARQUET, rules=True, caps=True
    )
    option("--stages", nargs="+", choices=STAGES, default=STAGES)

    command(cases, "tables", "output", rules=True)

    option = command(activity, "tables", "output", rules=True)
    option(
        "--as-of",
        type=datetime.fromisoformat,
        required=True,
        help="ISO time; UTC unless it names a zone",
    )

    option = command(stream, file_format=PARQUET, rules=True, caps=True)
    option("job", choices=_STREAM_JOBS)
    option("output")
    option("landing", nargs="+")
    option("--raw", help="the snapshot from which a job on the change feed starts")
    option("--scored", help="the scored table in which a job looks up tiers and scores")
    option(
        "--every",
        help="keep running at this interval, such as '1 minute'; default: catch up and stop",
    )
    option(
        "--horizon",
        help="forget event ids and drop events older than this, such as '10 days'; default: keep all",
    )
    option(
        "--export",
        help="after catching up, also write the job's table there as plain files",
    )
    option("--files-per-batch", type=int)

    option = command(query, "name", "tables", file_format=PARQUET)
    option("--output", help="store the whole result there")
    return parser


def _rules(path: str) -> RuleSet:
    try:
        return RuleSet.from_settings(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, ValueError, TypeError, KeyError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _cap(setting: str) -> tuple[str, float]:
    measure, _, limit = setting.partition("=")
    if measure not in METRIC_COLUMNS:
        raise argparse.ArgumentTypeError(f"unknown measure {measure!r}")
    return measure, float(limit)


def _resolve_caps(given: Arguments) -> dict[str, float]:
    return {**STANDARD_CAPS, **dict(given.cap)}


def _show(rows: DataFrame, count: int = _SHOWN_ROWS) -> None:
    rows.show(count, truncate=60)
