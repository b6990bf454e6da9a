"""Reliable checkpoints and scratch storage for intermediate results that must survive executor loss."""

import logging
import tempfile
from pathlib import Path
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession

from edpulse.sources.files import ManagedFolder, is_inside

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """Return this application's checkpoint folder under the shared ``spark.checkpoint.dir``, setting it if needed."""
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None)
    current_dir = sc.getCheckpointDir()
    if current_dir is None or (
        shared_dir and not is_inside(spark, current_dir, shared_dir)
    ):
        sc.setCheckpointDir(shared_dir or _default_root(spark))
        if sc.getCheckpointDir().startswith("file:") and not sc.master.startswith(
            "local"
        ):
            log.warning(
                "%s is a local path; it must be a mount that every executor shares",
                shared_dir,
            )
    return sc.getCheckpointDir()


def _default_root(spark: SparkSession) -> str:
    """Create a checkpoint root in the temp directory in local mode, or in a non-local warehouse on a cluster."""
    if spark.sparkContext.master.startswith("local"):
        parent = Path(tempfile.gettempdir()).as_uri()
    else:
        parent = spark.conf.get("spark.sql.warehouse.dir")
        if urlsplit(parent).scheme in ("", "file"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
    folder = ManagedFolder(spark, parent, "edpulse")
    folder.remove_at_exit()
    return folder.path


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared temporary folder that is deleted when the application exits."""
    folder = ManagedFolder(spark, checkpoint_root(spark), label)
    folder.remove_at_exit()
    return folder.path


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage to avoid recomputing it when a plan reads it several times."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def checkpoint_as_parquet(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet and read it back to reset its size estimate. Use instead of ``checkpoint`` in loops.

    A regular checkpoint inherits its plan's size estimate. Each join multiplies these estimates, and
    after a dozen iterations they have so many digits that planning takes longer than execution.
    """
    path = scratch_folder(df.sparkSession, "pass")
    df.write.parquet(path, mode="append")
    return df.sparkSession.read.schema(df.schema).parquet(path)
