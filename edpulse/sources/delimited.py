"""CSV reader and writer that preserve identifiers and free-text fields."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect with RFC 4180 quoting.

    Multiline CSV files are not splittable, so read parallelism is limited by the number of files.
    Disable ``multi_line`` for large single files with no embedded line breaks.
    """

    separator: str = ";"
    header: bool = True
    encoding: str = "UTF-8"
    multi_line: bool = True

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        """Read with an explicit schema. Empty strings become null; a mismatched header or malformed row fails."""
        reader = spark.read.options(
            **self._options, multiLine=self.multi_line, enforceSchema=False
        )
        df = reader.csv(path, schema, mode="FAILFAST")
        string_cols = [name for name, data_type in df.dtypes if data_type == "string"]
        return df.withColumns({name: F.nullif(name, F.lit("")) for name in string_cols})

    def write(self, df: DataFrame, path: str) -> None:
        """Write ``df`` to a new folder, one file per partition."""
        df.write.options(**self._options, quoteAll=True).csv(path)

    @property
    def _options(self) -> dict:
        return {
            "sep": self.separator,
            "header": self.header,
            "encoding": self.encoding,
            "escape": '"',
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
