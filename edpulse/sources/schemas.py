"""Explicit schemas for the exports and stored tables. No schema is inferred."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from edpulse.functions.columns import require_columns
from edpulse.settings import DELAYS, MILESTONES

TEXT = StringType()
TIME = TimestampNTZType()
DATE = DateType()
FLAG = BooleanType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Create a nullable field of ``data_type`` for each name."""
    return [StructField(name, data_type) for name in names]


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the columns of ``schema`` in order and cast them to its types. Raise if a column is missing."""
    require_columns(df, schema.names)
    return df.selectExpr(
        *(
            f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
            for f in schema
        )
    )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty, so that it can eliminate joins against it."""
    return conform_to_schema(
        spark.range(0)
        .limit(0)
        .selectExpr(*(f"NULL AS `{name}`" for name in schema.names)),
        schema,
    )


JOURNAL = StructType(fields(LONG, "norec") + fields(TEXT, "libelle"))
_REGISTRY_TEXT = fields(
    TEXT, "ipp", "ippdate", "ist", "iep", "date_entree", "heure_entree"
)
REGISTRY = StructType(_REGISTRY_TEXT + fields(TEXT, "entree_date"))
USER_ROLES = StructType(fields(TEXT, "user_id", "user_role"))
CARE_UNITS = StructType(fields(TEXT, "uf", "site_uf", "type_uf"))
BOXES = StructType(fields(TEXT, "site_uf", "box", "category", "dt_start", "dt_end"))

_STAY_RECORD = (
    fields(TIME, *MILESTONES)
    + fields(FLAG, "is_finish", "has_dp", "has_ccmu")
    + fields(TEXT, "mode_sortie_raw")
)
_LOAD_STAMPS = fields(TIME, "ingested_at") + fields(TEXT, "ingest_run_id")
STAY_VERSIONS = StructType(fields(TEXT, "ist", "site_uf") + _STAY_RECORD + _LOAD_STAMPS)

EXPORTS = {
    "journal": JOURNAL,
    "stay_registry": REGISTRY,
    "stay_versions": STAY_VERSIONS,
    "user_roles": USER_ROLES,
    "care_units": CARE_UNITS,
    "box_map": BOXES,
}

MONTH = fields(TEXT, "month")

JOURNAL_BATCHES = StructType(fields(LONG, "batch") + JOURNAL.fields)
JOURNAL_LINES = StructType(
    MONTH
    + fields(LONG, "norec")
    + fields(TIME, "dt")
    + fields(TEXT, "user_id", "post_id", "action", "ippdate", "ipp", "visit_id")
    + fields(TEXT, "action_code", "action_detail", "etat")
    + fields(LONG, "line_hash")
)
BATCH_MONTHS = StructType(MONTH + fields(LONG, "batch"))
NEW_LINES = StructType(
    [
        f
        for f in JOURNAL_LINES
        if f.name not in ("post_id", "action", "ipp", "visit_id", "etat")
    ]
)
QUARANTINE = StructType(JOURNAL.fields + fields(TEXT, "reason"))
MONTHLY_REGISTRY = StructType(MONTH + _REGISTRY_TEXT + fields(TIME, "entree_date"))

CURRENT_STAYS = StructType(STAY_VERSIONS.fields + fields(TEXT, "entry_month"))
SILVER_STAYS = StructType(
    fields(TEXT, "journal_partition", "site_uf", "ist")
    + _STAY_RECORD
    + fields(TEXT, "mode_sortie")
    + fields(FLAG, "is_hospit")
    + fields(LONG, *DELAYS)
    + fields(FLAG, "ioa_lt15", "med_lt60")
    + _LOAD_STAMPS
    + fields(TEXT, "entry_month")
)


def _gold(report_fields: list[StructField]) -> StructType:
    return StructType(
        fields(TEXT, "site_uf") + report_fields + fields(TIME, "computed_at") + MONTH
    )


def _delay_statistics(delay: str) -> list[StructField]:
    statistic_cols = (
        f"{delay}_{statistic}" for statistic in ("mean", "std", "median", "q25", "q75")
    )
    return fields(LONG, f"{delay}_n") + fields(DOUBLE, *statistic_cols)


GOLD_ENTRIES = _gold(fields(TIME, "periode") + fields(LONG, "n_entries"))
GOLD_DELAYS = _gold(
    fields(TIME, "periode")
    + [field for delay in DELAYS for field in _delay_statistics(delay)]
    + fields(DOUBLE, "pct_ioa_lt15", "pct_med_lt60")
)
GOLD_QUALITY = _gold(
    fields(TIME, "periode") + fields(DOUBLE, "pct_no_dp", "pct_no_ccmu")
)
GOLD_CROWDING = _gold(
    fields(DATE, "date")
    + fields(INT, "hour_int")
    + fields(LONG, "n_patients", "capacity")
    + fields(DOUBLE, "edor")
)

PATIENT_SKETCHES = StructType(
    MONTH
    + fields(DATE, "day")
    + fields(LONG, "n_lines")
    + fields(BinaryType(), "sketch")
)
ARRIVAL_FORECAST = StructType(
    MONTH
    + fields(TEXT, "site_uf")
    + fields(TIME, "periode")
    + fields(LONG, "n_entries", "last_week")
    + fields(DOUBLE, "forecast")
)

_PAYLOAD = StructType(fields(LONG, "norec") + fields(TEXT, "action_detail"))
_TIMED_PAYLOAD = StructType(fields(TIME, "dt") + _PAYLOAD.fields)
# Days since the Unix epoch, for Parquet row group skipping: Spark pushes down filters on integers, not TIMESTAMP_NTZ.
_DAY = fields(INT, "day")

VISIT_SUMMARIES = StructType(
    MONTH
    + fields(TEXT, "ippdate", "uf_code")
    + fields(LONG, "norec")
    + fields(TIME, *MILESTONES)
    + fields(FLAG, "is_finish", "has_dp", "has_ccmu")
    + fields(_PAYLOAD, "mode_sortie_raw", "_entry")
)
VISIT_STATE = StructType(
    MONTH
    + fields(TEXT, "ippdate")
    + fields(LONG, "n_lines", "delivery")
    + fields(TIME, "first_dt", "last_dt")
    + fields(_TIMED_PAYLOAD, "last_move", "last_triage")
    + fields(FLAG, "has_left")
)
VISIT_ENTRIES = StructType(
    MONTH
    + _DAY
    + fields(TEXT, "ippdate", "ipp")
    + fields(TIME, "dt_entree")
    + fields(_PAYLOAD, "entry")
)
REGISTRY_ENTRIES = StructType(
    MONTH + _DAY + fields(TEXT, "ipp", "ippdate_m", "ist") + fields(TIME, "dt_entree")
)
VISIT_MATCHES = StructType(
    MONTH
    + fields(TEXT, "ippdate")
    + fields(TIME, "dt_entree")
    + fields(TEXT, "ist", "ippdate_corr")
    + fields(FLAG, "is_different")
    + fields(_PAYLOAD, "entry")
)
ACCOUNT_HOURS = StructType(
    MONTH
    + _DAY
    + fields(TIME, "hour_start")
    + fields(TEXT, "user_id")
    + fields(LONG, "n_lines", "delivery")
)
STAFF_ACTIVITY = StructType(
    MONTH
    + fields(TIME, "hour_start", "revised_at")
    + fields(TEXT, "user_role")
    + fields(LONG, "n_users", "n_lines", "delivery")
)
WAITS = StructType(
    MONTH + fields(TEXT, "ippdate") + fields(TIME, "opened_at", "ioa_at", "med_at")
)
