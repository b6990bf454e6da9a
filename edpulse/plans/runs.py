"""Run metadata, concurrent job execution, and step checkpoints for resuming interrupted runs."""

import logging
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field
from datetime import datetime
from functools import partial
from urllib.parse import quote

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from edpulse.functions.times import local_now
from edpulse.sources import files
from edpulse.sources.lake import Lake
from edpulse.sources.tables import Report

log = logging.getLogger(__name__)

Job = Callable[[], Report]

MAX_CONCURRENT_JOBS = 8


@dataclass(frozen=True)
class Run:
    """Audit metadata added to the rows written by a run."""

    run_id: str = field(default_factory=lambda: uuid.uuid4().hex)
    started_at: datetime = field(default_factory=local_now)


def run_concurrently(spark: SparkSession, jobs: Mapping[str, Job]) -> dict[str, Report]:
    """Run independent jobs concurrently, so that one job's straggler tasks do not leave the cluster idle.

    If a job fails, the others run to completion before its exception is raised.
    """
    inherit_context = inheritable_thread_target(spark)
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            name: pool.submit(inherit_context(job)) for name, job in jobs.items()
        }
    return {name: future.result() for name, future in futures.items()}


@dataclass(frozen=True)
class StepCheckpoints:
    """Checkpoints completed steps in the lake, so that a rerun with the same run id skips them."""

    lake: Lake
    job: str
    run_id: str
    arguments: Mapping[str, object]

    def once(self, step: str, fn: Job) -> Report:
        """Run the step unless it is checkpointed, and return its report. ``fn`` must be safe to retry until then."""
        spark = self.lake.spark
        path = self.lake.progress(
            f"{self.job}-{quote(self.run_id, safe='')}/{step}.json"
        )
        checkpoint = files.read_json(spark, path)
        if checkpoint is None:
            files.write_json(spark, path, {"arguments": self.arguments, "report": fn()})
            return files.read_json(spark, path)["report"]
        if checkpoint["arguments"] != self.arguments:
            raise ValueError(
                f"run {self.run_id!r} was started with {checkpoint['arguments']}; use a new run id"
            )
        log.info("run %s has already done %s", self.run_id, step)
        return checkpoint["report"]

    def together(self, steps: Mapping[str, Job]) -> dict[str, Report]:
        """Run independent steps concurrently, checkpointing each with ``once``."""
        return run_concurrently(
            self.lake.spark,
            {step: partial(self.once, step, fn) for step, fn in steps.items()},
        )
