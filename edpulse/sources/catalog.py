"""Tables registered in the Spark session catalog."""

import logging
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from edpulse.sources.schemas import conform_to_schema
from edpulse.sources.tables import Report, Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class WarehouseTable:
    """A table with a fixed schema, named ``<layer>__<asset>`` unless overridden by ``table``."""

    spark: SparkSession
    layer: str
    asset: str
    schema: StructType
    database: str = "default"
    table: str | None = None

    @property
    def name(self) -> str:
        """The database-qualified table name."""
        return f"{self.database}.{self.table or f'{self.layer}__{self.asset}'}"

    def append(self, df: DataFrame) -> Report:
        """Conform ``df`` to the schema and append it, creating the table if it does not exist."""
        df = conform_to_schema(df, self.schema)
        if not self.spark.catalog.tableExists(self.name):
            self.spark.catalog.createTable(
                self.name, source="parquet", schema=self.schema
            )
        if df.isEmpty():
            report = {"rows": 0, "skipped": True}
        else:
            observation = Observation()
            df.observe(observation, F.count("*").alias("rows")).write.insertInto(
                self.name
            )
            report = {**observation.get, "skipped": False}
        log.info("appended to %s: %s", self.name, report)
        return report

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self.spark.table(self.name)


@dataclass(frozen=True)
class NamedTable:
    """A partitioned lake table registered in the catalog as an external table. No data is copied."""

    name: str
    stored: Table

    def register(self, partitions: Collection[str] = ()) -> None:
        """Create the catalog table if it does not exist and register the newly written ``partitions``."""
        spark = self.stored.spark
        partition_col = self.stored.partition_by
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self.stored.schema.toDDL()}) USING parquet "
            f"PARTITIONED BY ({partition_col}) LOCATION {_quote_sql_string(self.stored.path)}"
        )
        if partitions:
            specs = " ".join(
                f"PARTITION ({partition_col} = {_quote_sql_string(value)})"
                for value in partitions
            )
            spark.sql(f"ALTER TABLE {self.name} ADD IF NOT EXISTS {specs}")
        spark.catalog.refreshTable(self.name)

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table through the catalog, pruning to ``partitions`` if given."""
        df = self.stored.spark.table(self.name)
        return (
            df
            if partitions is None
            else df.filter(F.col(self.stored.partition_by).isin(list(partitions)))
        )


def create_database(spark: SparkSession, name: str, location: str) -> None:
    """Create a database in the session catalog if it does not exist."""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {_quote_sql_string(location)}"
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
