"""Ingest incoming journal files and expose the new lines to downstream queries."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from edpulse.plans import bronze
from edpulse.sources.lake import Lake
from edpulse.streaming.deliveries import start_stream


def follow_journal(
    lake: Lake, journal: DataFrame, *, until_done: bool = False
) -> StreamingQuery:
    """Ingest a stream of raw rows into the monthly journal table."""
    bronze.enable_new_lines_log(lake)
    return start_stream(
        lake,
        "journal",
        journal,
        lambda batch_df, _: bronze.add_lines(lake, batch_df),
        until_done,
    )


def read_new_lines_stream(lake: Lake) -> DataFrame:
    """Stream the lines of the monthly journal. Each is emitted once, even if its partition is rewritten."""
    bronze.enable_new_lines_log(lake)
    log_table = lake.new_lines
    data_schema = StructType(
        [field for field in log_table.schema if field.name != log_table.partition_by]
    )
    return lake.spark.readStream.schema(data_schema).parquet(
        f"{log_table.path}/{log_table.partition_by}=*"
    )
