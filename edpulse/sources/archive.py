"""Reader for archives with one Parquet path per month, in either the current or the legacy naming layout."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edpulse.functions.columns import union_all
from edpulse.functions.months import Months, month_key, month_keys
from edpulse.sources import files
from edpulse.sources.schemas import empty_dataframe

log = logging.getLogger(__name__)

# Path templates for monthly partitions, in order of preference, and the file name of an unpartitioned table.
LAYOUTS = {"current": "partition={month}.parquet", "legacy": "{month}.parquet"}
UNPARTITIONED_FILE_NAME = "data.parquet"


@dataclass(frozen=True)
class MonthlyArchive:
    """A table partitioned by month whose older partitions may still use the legacy layout."""

    spark: SparkSession
    path: str
    schema: StructType

    def location(self, month: str, layout: str = "current") -> str:
        """Return the partition path for ``month`` in one of the ``LAYOUTS``."""
        return f"{self.path}/{LAYOUTS[layout].format(month=month_key(month))}"

    def layout_of(self, month: str) -> str:
        """Detect a month's layout, falling back to legacy only if the current path is missing."""
        if files.exists(self.spark, self.location(month)):
            return "current"
        if not files.exists(self.spark, self.location(month, "legacy")):
            raise FileNotFoundError(f"{self.path} has month {month} under neither name")
        log.warning("%s: month %s still has its legacy name", self.path, month)
        return "legacy"

    def read(self, months: Months = None) -> DataFrame:
        """Read ``months`` with added ``month`` and ``layout`` columns, or the unpartitioned table if ``None``."""
        reader = self.spark.read.schema(self.schema)
        if months is None:
            return reader.parquet(f"{self.path}/{UNPARTITIONED_FILE_NAME}")
        dfs = [
            empty_dataframe(self.spark, self.schema).selectExpr(
                "*", "string(NULL) AS month", "string(NULL) AS layout"
            )
        ]
        for month in month_keys(months):
            layout = self.layout_of(month)
            metadata_cols = {"month": F.lit(month), "layout": F.lit(layout)}
            dfs.append(
                reader.parquet(self.location(month, layout)).withColumns(metadata_cols)
            )
        return union_all(dfs)

    def inventory(self, months: Months, stay_col: str = "ist") -> DataFrame:
        """Return each month's layout, row count and distinct stay count, to show which still need renaming."""
        by_month = self.read(months).groupBy("month", "layout")
        return by_month.agg(
            F.count("*").alias("n_rows"), F.count_distinct(stay_col).alias("n_stays")
        )
