"""Stage-level checkpointing for resumable jobs.

A stage's marker file is cleared before the stage runs and set to a digest of the input files and settings once it
succeeds. A stage counts as finished only if its marker matches the current digest. An interrupted run therefore
resumes at the unfinished stages, and changing the input or settings reruns the affected stages.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from botsieve.plans.run_log import log
from botsieve.sources import files
from botsieve.sources.scratch import scratch_scope


class ReviewError(RuntimeError):
    """Raised when a stage has an unfinished dependency or its outputs fail validation."""


@dataclass(frozen=True)
class Stage:
    """A checkpointed step of a job.

    ``run`` writes the ``outputs`` and may return any row counts it has already computed. ``basis`` is the digest
    of the input and settings, and ``needs`` is the upstream stage, if any.
    """

    name: str
    outputs: tuple[str, ...]
    run: Callable[[], Mapping[str, int] | None]
    basis: str
    needs: Stage | None = None

    def is_finished(self, spark: SparkSession, folder: str) -> bool:
        """Return whether the outputs in ``folder`` are complete and match the current input and settings."""
        is_current = files.read_text_file(spark, self._marker(folder)) == self.basis
        return is_current and all(
            files.is_complete(spark, files.join_path(folder, name))
            for name in self.outputs
        )

    def finish(self, spark: SparkSession, folder: str) -> Mapping[str, int]:
        """Run the stage unless it is already finished, and return any row counts it reports."""
        if self.is_finished(spark, folder):
            log.info("Stage %s is already finished", self.name)
            return {}
        if self.needs and not self.needs.is_finished(spark, folder):
            raise ReviewError(
                f"Stage {self.name} needs stage {self.needs.name} to be finished first"
            )
        log.info("Running stage %s", self.name)
        files.write_text_file(spark, self._marker(folder), "")
        with scratch_scope():
            row_counts = self.run()
        files.write_text_file(spark, self._marker(folder), self.basis)
        return row_counts or {}

    def _marker(self, folder: str) -> str:
        return files.join_path(folder, "_stages", self.name)


def digest(*parts: object) -> str:
    """Return the SHA-256 hex digest of the JSON-encoded parts, for change detection."""
    return hashlib.sha256(json.dumps(parts).encode()).hexdigest()
