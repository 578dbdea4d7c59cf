"""Resumable job that runs the risk review end to end."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from botsieve.functions.concurrency import map_concurrently, run_concurrently
from botsieve.functions.expressions import create_local_df
from botsieve.operators.cleaning import STANDARD_CAPS, Caps, caps_to_settings
from botsieve.operators.sql_reports import build_standard_statements
from botsieve.plans.accounts import run_cleaning, run_scoring
from botsieve.plans.reporting import (
    analysis_outputs,
    chart_outputs,
    run_analysis,
    run_charts,
    run_sql_reports,
)
from botsieve.plans.stages import ReviewError, Stage, digest
from botsieve.rules import STANDARD_RULES, TIERS, RuleSet
from botsieve.sources import files
from botsieve.sources.tables import (
    PARQUET,
    validate_raw_values,
    read_raw_accounts,
    read_table,
    require_no_path_overlap,
)

STAGES = ("clean", "score", "analysis", "sql", "charts")

_CLEAN = "clean_accounts"
_SCORED = "score_accounts"
_QUEUE = "review_queue"


@dataclass(frozen=True)
class RiskReview:
    """Job that reads raw accounts and writes the review queue, KPIs, reports and chart tables to ``folder``.

    An interrupted run resumes at the unfinished stages. Changing the input or settings reruns the affected stages.
    """

    spark: SparkSession
    raw_path: str
    folder: str
    rules: RuleSet = STANDARD_RULES
    caps: Caps = field(default_factory=lambda: STANDARD_CAPS)
    file_format: str = PARQUET
    multiline: bool = True

    def run(self, stages: Iterable[str] = STAGES) -> DataFrame:
        """Run the given stages, skipping finished ones, and return the row count of each of their outputs."""
        requested = set(stages)
        if unknown := requested - set(STAGES):
            raise ValueError(f"Unknown stages: {', '.join(sorted(unknown))}")
        read_raw_accounts(self.spark, self.raw_path, self.multiline)
        selected_stages = [stage for stage in self._stages() if stage.name in requested]
        outputs = [
            (stage.name, name) for stage in selected_stages for name in stage.outputs
        ]
        require_no_path_overlap(
            self.spark, self.raw_path, *(self.path_of(name) for _, name in outputs)
        )

        row_counts = {}
        for stage in selected_stages:
            if stage.needs is None and not stage.is_finished(self.spark, self.folder):
                validate_raw_values(self.spark, self.raw_path, self.multiline)
            row_counts |= stage.finish(self.spark, self.folder)

        uncounted_outputs = [name for _, name in outputs if name not in row_counts]
        row_counts |= zip(
            uncounted_outputs,
            map_concurrently(self.spark, self._stored_rows, uncounted_outputs),
            strict=True,
        )
        rows = [(stage, name, row_counts[name]) for stage, name in outputs]
        return create_local_df(
            self.spark, rows, "stage string, output_name string, row_count bigint"
        )

    def finished_stages(self) -> list[str]:
        """Return the names of the stages whose outputs are complete and match the current input and settings."""
        return [
            stage.name
            for stage in self._stages()
            if stage.is_finished(self.spark, self.folder)
        ]

    def path_of(self, output_name: str) -> str:
        """Return the path of the named output."""
        return files.join_path(self.folder, output_name)

    def _stages(self) -> list[Stage]:
        raw_fingerprint = files.fingerprint_path(self.spark, self.raw_path)
        clean_digest = digest(
            raw_fingerprint,
            caps_to_settings(self.caps),
            self.file_format,
            self.multiline,
        )
        score_digest = digest(clean_digest, self.rules.as_settings())
        clean_stage = Stage("clean", (_CLEAN,), self._clean, clean_digest)
        score_stage = Stage(
            "score", (_SCORED, _QUEUE), self._score, score_digest, clean_stage
        )
        return [
            clean_stage,
            score_stage,
            Stage(
                "analysis",
                (*analysis_outputs(),),
                self._analyse,
                score_digest,
                score_stage,
            ),
            Stage(
                "sql",
                (*build_standard_statements(),),
                self._report,
                score_digest,
                score_stage,
            ),
            Stage(
                "charts", (*chart_outputs(),), self._chart, score_digest, score_stage
            ),
        ]

    def _stored_rows(self, output_name: str) -> int:
        return read_table(self.spark, self.path_of(output_name), {}).count()

    def _clean(self) -> None:
        clean_path = self.path_of(_CLEAN)
        run_cleaning(
            self.spark,
            self.raw_path,
            clean_path,
            self.caps,
            self.file_format,
            multiline=self.multiline,
        )

    def _score(self) -> dict[str, int]:
        result = run_scoring(
            self.spark,
            *map(self.path_of, (_CLEAN, _SCORED, _QUEUE)),
            self.rules,
            self.file_format,
        )
        (
            clean_count,
            queue_count,
            (scored_count, low_count, medium_count, high_count),
        ) = run_concurrently(
            self.spark,
            lambda: self._stored_rows(_CLEAN),
            result.queue.count,
            result.accounts.selectExpr(
                "count(*)", *(f"count_if(risk_tier = '{tier}')" for tier in TIERS)
            ).first,
        )
        if low_count + medium_count + high_count != clean_count:
            raise ReviewError(
                f"The tiers hold {low_count + medium_count + high_count} rows, but there are {clean_count} clean rows"
            )
        if queue_count != high_count:
            raise ReviewError(
                f"The queue holds {queue_count} rows, but {high_count} rows are High"
            )
        return {_CLEAN: clean_count, _SCORED: scored_count, _QUEUE: queue_count}

    def _analyse(self) -> None:
        run_analysis(*self._reporting)

    def _report(self) -> dict[str, int]:
        results = run_sql_reports(*self._reporting).collect()
        for result in results:
            if not result.succeeded:
                raise ReviewError(
                    f"Report {result.report} failed: {result.error_message}"
                )
        return {result.report: result.row_count for result in results}

    def _chart(self) -> dict[str, int]:
        return {
            row.chart: row.row_count for row in run_charts(*self._reporting).collect()
        }

    @property
    def _reporting(self) -> tuple:
        return (
            self.spark,
            self.path_of(_SCORED),
            self.folder,
            self.rules,
            self.file_format,
        )
