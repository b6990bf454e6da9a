"""Query the warehouse's append-only history of stay versions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edpulse.functions.joins import join_nulls_equal
from edpulse.functions.times import month_of
from edpulse.operators.ordering import with_adjacent_rows
from edpulse.settings import RECORDED_COLUMNS

# Entry time comes first because its high cardinality resolves most comparisons, which makes sorting by key cheap.
VERSION_KEY = ["dt_daterdv", "ist", "site_uf"]


def current_stays(versions: DataFrame, newest_by: str = "ingested_at") -> DataFrame:
    """Return the latest row per site, entry time and stay id. Its nulls are not filled from older versions.

    Spark also applies the one-row-per-key limit before the shuffle, so hot keys remain cheap.
    """
    window = Window.partitionBy(*VERSION_KEY).orderBy(F.desc(newest_by))
    return (
        versions.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def count_versions_by_load_month(versions: DataFrame) -> DataFrame:
    """Summarize the history by load month and entry month, counting each row once."""
    months = [
        month_of("ingested_at").alias("load_month"),
        month_of("dt_daterdv").alias("entry_month"),
    ]
    return versions.groupBy(*months).agg(
        F.count("*").alias("n_rows"),
        F.count_distinct("ist").alias("n_stays"),
        F.count_distinct("ingest_run_id").alias("n_runs"),
        F.count_if(F.isnull("dt_dhsortiesau")).alias("n_null_exits"),
        F.max("ingested_at").alias("last_ingested_at"),
    )


def revision_history(versions: DataFrame) -> DataFrame:
    """Return the numbered versions of each stay, with their validity interval and count of changed columns.

    A version is stale if a later one changed the stay's site or entry time: it is superseded, but
    ``current_stays`` still returns it because no newer row has the same key.
    """
    tracked_columns = ["site_uf", *RECORDED_COLUMNS]
    order_by = ["ingested_at", *tracked_columns]
    history = with_adjacent_rows(
        versions.select("ist", *order_by).distinct(), ["ist"], order_by
    )
    latest_per_key = versions.groupBy(*VERSION_KEY).agg(
        F.max("ingested_at").alias("newest_of_key")
    )
    n_changed_expr = " + ".join(
        f"int({name} IS DISTINCT FROM previous.{name})" for name in tracked_columns
    )
    return join_nulls_equal(history, latest_per_key, VERSION_KEY).selectExpr(
        "ist",
        "int(position) AS version",
        "site_uf",
        "dt_daterdv",
        "ingested_at",
        "next.ingested_at AS valid_to",
        f"CASE WHEN position > 1 THEN {n_changed_expr} END AS n_changed",
        "next.ingested_at IS NOT NULL AND ingested_at = newest_of_key AS is_stale",
    )
