"""Helpers for reading file streams and processing their micro-batches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from edpulse.functions.times import date_of, month_of
from edpulse.settings import EventColumns
from edpulse.sources.exports import stored_schema
from edpulse.sources.lake import Lake

TRIGGER_INTERVAL = "5 minutes"

BatchHandler = Callable[[DataFrame, int], object]


def read_export_stream(
    spark: SparkSession,
    path: str,
    export: str,
    max_files: int | None = None,
    columns: EventColumns = EventColumns(),
) -> DataFrame:
    """Stream an export's Parquet files from ``path``, reading at most ``max_files`` per micro-batch."""
    reader = spark.readStream.schema(stored_schema(export, columns))
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return columns.to_standard(reader.parquet(path))


def start_stream(
    lake: Lake, name: str, stream_df: DataFrame, handler: BatchHandler, until_done: bool
) -> StreamingQuery:
    """Start a query that runs ``handler`` on each micro-batch and checkpoints to the lake under ``name``.

    The query triggers every five minutes. If ``until_done`` is set, it processes the available files and stops.
    """
    trigger = (
        {"availableNow": True} if until_done else {"processingTime": TRIGGER_INTERVAL}
    )
    return (
        stream_df.writeStream.option("checkpointLocation", lake.progress(name))
        .trigger(**trigger)
        .foreachBatch(handler)
        .start()
    )


def with_day_and_month(df: DataFrame, time_col: str) -> DataFrame:
    """Add the ``month`` partition column and ``day`` sort column used by the streaming tables."""
    return df.withColumns(
        {"month": month_of(time_col), "day": F.unix_date(date_of(time_col))}
    )


def collect_months_and_days(df: DataFrame) -> tuple[list[str], list[int]]:
    """Collect distinct months and days for pruning streaming table reads. The date range bounds both lists' size."""
    return tuple(df.agg(F.collect_set("month"), F.collect_set("day")).first())
