"""Resumable job that runs the activity log checks and builds a case file for each flagged account."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from botsieve.functions.concurrency import memoize, map_concurrently
from botsieve.functions.expressions import aliased_columns, union_all, text
from botsieve.functions.skew import SkewAwareGrouping
from botsieve.graph.rings import device_rings
from botsieve.operators import abuse, addresses, logins, posts
from botsieve.operators.changes import compare_risk_scores
from botsieve.operators.cleaning import deduplicate_accounts, compute_exact_medians
from botsieve.operators.scoring import IS_HIGH, clean_and_score
from botsieve.operators.verdicts import IS_DECISIVE, get_latest_verdicts
from botsieve.plans.stages import Stage, digest
from botsieve.rules import STANDARD_RULES, RuleSet
from botsieve.sources import files
from botsieve.sources.scratch import materialize
from botsieve.sources.tables import (
    CSV,
    read_platform_table,
    require_no_path_overlap,
    write_table,
)

_SCORED = "scored_snapshot"
_RISK = "current_risk"
_CASES = "case_files"
_QUEUE = "escalation_queue"
_HIGH = "high_risk_rows"
_TEXT_AUTHORS = "text_authors"
_LINK_AUTHORS = "link_authors"
_HOT_ACCOUNTS = "hot_accounts"
_HOT_POSTERS = "hot_posters"
_INPUTS = (
    "raw_users",
    "user_updates",
    "user_profiles",
    "login_events",
    "post_events",
    "abuse_reports",
    "review_verdicts",
    "places",
)

# Check name -> (function, input tables passed positionally, shared results passed as keyword arguments).
CHECKS: dict[str, tuple[Callable[..., DataFrame], *tuple[str, ...]]] = {
    "bulk_signups": (addresses.bulk_signups, "user_profiles", _HIGH),
    "coordinated_posts": (
        posts.coordinated_posts,
        "post_events",
        _HIGH,
        _TEXT_AUTHORS,
        _HOT_POSTERS,
    ),
    "device_rings": (device_rings, "login_events", _HIGH),
    "failed_login_peaks": (logins.failed_login_peaks, "login_events", _HOT_ACCOUNTS),
    "first_month_post_bursts": (
        posts.first_month_bursts,
        "post_events",
        "user_profiles",
        _HOT_POSTERS,
    ),
    "impossible_travel": (
        logins.impossible_travel,
        "login_events",
        "places",
        _HOT_ACCOUNTS,
    ),
    "link_campaigns": (
        posts.link_campaigns,
        "post_events",
        _HIGH,
        _LINK_AUTHORS,
        _HOT_POSTERS,
    ),
    "report_sources": (abuse.report_sources, "abuse_reports", _HIGH),
}
_OUTPUTS = (
    _SCORED,
    _HIGH,
    _RISK,
    _TEXT_AUTHORS,
    _LINK_AUTHORS,
    *CHECKS,
    _CASES,
    _QUEUE,
)


@dataclass(frozen=True)
class ActivityReview:
    """Job that reads the platform ``tables`` and writes check evidence, case files and a queue to ``folder``.

    A case is ``deleted`` if its account was deleted, ``settled`` if it has a decisive verdict, or ``queued`` if
    its score is High. Otherwise it is ``escalated`` if it has at least ``escalate_from`` findings, and ``watch``
    if not. An interrupted run resumes at the unfinished checks. Changing the input or rules recomputes all outputs.
    """

    spark: SparkSession
    tables: str
    folder: str
    rules: RuleSet = STANDARD_RULES
    escalate_from: int = 3

    def run(self) -> DataFrame:
        """Run the unfinished stages and return the stored case files."""
        require_no_path_overlap(self.spark, self.tables, *map(self.path_of, _OUTPUTS))
        input_paths = [
            files.join_path(self.tables, f"{name}.parquet") for name in _INPUTS
        ]
        fingerprints = map_concurrently(
            self.spark,
            lambda path: files.fingerprint_path(self.spark, path),
            input_paths,
        )
        input_digest = digest(fingerprints, self.rules.as_settings())

        Stage("score", (_SCORED, _HIGH, _RISK), self._score, input_digest).finish(
            self.spark, self.folder
        )
        Stage(
            "authors", (_TEXT_AUTHORS, _LINK_AUTHORS), self._list_authors, input_digest
        ).finish(self.spark, self.folder)
        shared_loaders = {
            _TEXT_AUTHORS: partial(self._read, _TEXT_AUTHORS),
            _LINK_AUTHORS: partial(self._read, _LINK_AUTHORS),
            _HOT_ACCOUNTS: memoize(
                lambda: SkewAwareGrouping.of(
                    self._read("login_events").dropna(subset="user_id"), "user_id"
                )
            ),
            _HOT_POSTERS: memoize(
                lambda: SkewAwareGrouping.of(self._read("post_events"), "user_id")
            ),
        }
        check_stages = [
            Stage(
                name, (name,), partial(self._check, name, shared_loaders), input_digest
            )
            for name in CHECKS
        ]
        map_concurrently(
            self.spark,
            lambda stage: stage.finish(self.spark, self.folder),
            check_stages,
        )
        Stage(
            "cases",
            (_CASES, _QUEUE),
            self._file,
            digest(input_digest, self.escalate_from),
        ).finish(self.spark, self.folder)
        return self._read(_CASES)

    def path_of(self, output_name: str) -> str:
        """Return the path of the named output."""
        return files.join_path(self.folder, output_name)

    def _read(self, name: str) -> DataFrame:
        if name in _INPUTS:
            return read_platform_table(self.spark, self.tables, name)
        return self.spark.read.parquet(self.path_of(name))

    def _score(self) -> None:
        deduplicated_df = materialize(deduplicate_accounts(self._read("raw_users")))
        medians = compute_exact_medians(deduplicated_df)
        scored_df = write_table(
            clean_and_score(deduplicated_df, medians, self.rules), self.path_of(_SCORED)
        )
        # The checks only need the High-tier accounts from the scored snapshot.
        write_table(
            scored_df.filter(IS_HIGH).select("user_id", "risk_tier"),
            self.path_of(_HIGH),
        )
        updates_df = clean_and_score(self._read("user_updates"), medians, self.rules)
        write_table(
            compare_risk_scores(scored_df, updates_df, self.rules), self.path_of(_RISK)
        )

    def _list_authors(self) -> None:
        """Write the authors per post text and per linked host, for reuse by the checks and the case files."""
        posts_df = self._read("post_events")
        write_table(
            posts.aggregate_authors_by_text(posts_df), self.path_of(_TEXT_AUTHORS)
        )
        write_table(
            posts.aggregate_authors_by_host(posts_df), self.path_of(_LINK_AUTHORS)
        )

    def _check(
        self,
        name: str,
        shared_loaders: Mapping[str, Callable[[], DataFrame | SkewAwareGrouping]],
    ) -> None:
        check_fn, *dependencies = CHECKS[name]
        table_names = [dep for dep in dependencies if dep not in shared_loaders]
        shared_kwargs = {
            dep: shared_loaders[dep]() for dep in dependencies if dep in shared_loaders
        }
        write_table(
            check_fn(*map(self._read, table_names), **shared_kwargs), self.path_of(name)
        )

    def _suspects(self) -> dict[str, DataFrame]:
        """Map each check to a DataFrame with the ``user_id`` of every account flagged by its stored evidence."""
        evidence = {name: self._read(name) for name in CHECKS}
        return evidence | {
            "bulk_signups": self._read("user_profiles").join(
                evidence["bulk_signups"].filter("is_farm"), "signup_ip"
            ),
            "coordinated_posts": posts.find_coordinated_authors(
                self._read(_TEXT_AUTHORS), evidence["coordinated_posts"]
            ),
            "link_campaigns": posts.find_link_campaign_authors(
                self._read(_LINK_AUTHORS), evidence["link_campaigns"]
            ),
            "report_sources": evidence["report_sources"].filter("signal_holds"),
        }

    def _file(self) -> None:
        status_expr = f"""CASE
            WHEN is_updated AND new_score IS NULL THEN 'deleted'
            WHEN {IS_DECISIVE} THEN 'settled'
            WHEN {self.rules.is_high("new_score")} THEN 'queued'
            WHEN size(checks) >= {self.escalate_from} THEN 'escalated'
            ELSE 'watch' END"""
        summary_cols = aliased_columns(
            findings="array_join(checks, ',')",
            finding_count="size(checks)",
            risk_score="new_score",
        )
        cases_df = (
            union_all(
                df.selectExpr("user_id", f"{text(name)} AS check")
                for name, df in self._suspects().items()
            )
            .groupBy("user_id")
            .agg(*aliased_columns(checks="sort_array(collect_set(check))"))
            .join(self._read(_RISK), "user_id", "left")
            .join(get_latest_verdicts(self._read("review_verdicts")), "user_id", "left")
            .select("user_id", *summary_cols, *aliased_columns(status=status_expr))
        )
        escalated_df = write_table(cases_df, self.path_of(_CASES)).filter(
            "status = 'escalated'"
        )
        write_table(
            escalated_df.orderBy(desc("finding_count"), "user_id"),
            self.path_of(_QUEUE),
            CSV,
        )
