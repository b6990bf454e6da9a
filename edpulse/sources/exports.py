"""Readers for the six tables exported by the hospital systems."""

from dataclasses import astuple
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import AtomicType, IntegralType, StructField, StructType

from edpulse.functions.columns import require_columns
from edpulse.settings import EventColumns
from edpulse.sources import schemas


class Exports(NamedTuple):
    """The four exports used to build a lake."""

    journal: DataFrame
    stay_registry: DataFrame
    care_units: DataFrame
    box_map: DataFrame

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, columns: EventColumns = EventColumns()
    ) -> "Exports":
        """Read all four exports and validate their schemas."""
        return cls(
            *(
                read_validated_export(spark, folder, name, columns)
                for name in cls._fields
            )
        )


def read_export(
    spark: SparkSession, folder: str, name: str, columns: EventColumns = EventColumns()
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, a file or a folder of files, with its declared schema."""
    return columns.to_standard(
        spark.read.schema(stored_schema(name, columns)).parquet(
            f"{folder}/{name}.parquet"
        )
    )


def stored_schema(name: str, columns: EventColumns) -> StructType:
    """Return an export's declared schema with the column names used in its source files."""
    source_names = dict(zip(astuple(EventColumns()), astuple(columns)))
    return StructType(
        [
            StructField(source_names.get(f.name, f.name), f.dataType)
            for f in schemas.EXPORTS[name]
        ]
    )


def read_validated_export(
    spark: SparkSession, folder: str, name: str, columns: EventColumns = EventColumns()
) -> DataFrame:
    """Read an export with its Parquet schema and validate it against the declared schema.

    Reading with the declared schema would silently fill missing columns with nulls. Castable type
    mismatches are allowed, such as a unit code stored as a number or an entry date stored as a timestamp.
    """
    df = columns.to_standard(spark.read.parquet(f"{folder}/{name}.parquet"))
    expected_schema = schemas.EXPORTS[name]
    require_columns(df, expected_schema.names)
    for field in expected_schema:
        actual_type = df.schema[field.name].dataType
        allowed_type = {schemas.TEXT: AtomicType, schemas.LONG: IntegralType}.get(
            field.dataType, type(field.dataType)
        )
        if not isinstance(actual_type, allowed_type):
            raise ValueError(
                f"{name}.{field.name} is {actual_type.simpleString()}, not {field.dataType.simpleString()}"
            )
    return df
