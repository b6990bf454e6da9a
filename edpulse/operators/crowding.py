"""Treatment box capacity and occupancy metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edpulse.functions.joins import broadcast_if_small
from edpulse.functions.times import hours
from edpulse.operators import statistics
from edpulse.operators.delays import PHYSICIAN_TARGET_MINUTES
from edpulse.operators.presence import HOUR_KEY, date_and_hour

# Location categories that count toward capacity: treatment bays and resuscitation rooms.
TREATMENT_CATEGORIES = ("BOX_CS", "SAUV")

# Inclusive upper bound on patients per box for each crowding band; anything higher is "severe".
CROWDING_BANDS = {"low": 0.5, "busy": 1.0, "crowded": 2.0}


def treatment_boxes(
    boxes: DataFrame, categories: Sequence[str] = TREATMENT_CATEGORIES
) -> DataFrame:
    """Filter ``boxes`` to the categories that count toward capacity."""
    return boxes.filter(F.col("category").isin(list(categories)))


def _parse_hour(column_name: str) -> Column:
    return F.nullif(
        F.regexp_extract(column_name, r"\A([0-9]{1,2})(?::|\z)", 1), F.lit("")
    ).cast("int")


def hourly_capacity(
    boxes: DataFrame, categories: Sequence[str] = TREATMENT_CATEGORIES
) -> DataFrame:
    """Count the distinct open boxes per site and hour of the day.

    Minutes are ignored and the closing hour is inclusive. Overnight and unparseable ranges are counted
    under a null hour, so they remain visible without adding to any hour's capacity.
    """
    opening_hour = _parse_hour("dt_start")
    closing_hour = _parse_hour("dt_end")
    return (
        treatment_boxes(boxes, categories)
        .withColumn(
            "hour_int",
            F.explode_outer(
                F.when(
                    opening_hour <= closing_hour, F.sequence(opening_hour, closing_hour)
                )
            ),
        )
        .groupBy("site_uf", "hour_int")
        .agg(F.count_distinct(F.struct("box")).alias("capacity"))
    )


def with_capacity_ratio(
    hourly_counts: DataFrame, capacity: DataFrame, count_col: str, ratio_col: str
) -> DataFrame:
    """Add ``ratio_col``, the hourly ``count_col`` per open box. Capacity and ratio are 0 if no box is open."""
    return hourly_counts.join(
        broadcast_if_small(capacity), ["site_uf", "hour_int"], "left"
    ).selectExpr(
        *HOUR_KEY,
        count_col,
        "coalesce(capacity, 0) AS capacity",
        f"coalesce({count_col} / capacity, 0D) AS {ratio_col}",
    )


def crowding(presence: DataFrame, capacity: DataFrame) -> DataFrame:
    """Compute ``edor``, the emergency department occupancy ratio: patients present per open box."""
    return with_capacity_ratio(presence, capacity, "n_patients", "edor")


def find_crowding_episodes(hourly_crowding: DataFrame) -> DataFrame:
    """Find runs of consecutive wall-clock hours in which a site's occupancy ratio exceeds 1 (gaps and islands).

    A site has one row per hour, so its window partition is bounded by the date range, not by patient volume.
    """
    hour_start = F.col("date").cast("timestamp_ntz") + hours(F.col("hour_int"))
    episode_key = F.col("hour") - hours(
        F.row_number().over(Window.partitionBy("site_uf").orderBy("hour"))
    )
    return (
        hourly_crowding.filter("edor > 1")
        .withColumn("hour", hour_start)
        .withColumn("run", episode_key)
        .groupBy("site_uf", "run")
        .agg(
            F.min("hour").alias("first_hour"),
            F.max("hour").alias("last_hour"),
            F.count("*").alias("n_hours"),
            F.max("edor").alias("peak_edor"),
            F.expr("sum(n_patients - capacity)").alias("excess_patient_hours"),
        )
        .drop("run")
    )


def wait_by_crowding(stays: DataFrame, hourly_crowding: DataFrame) -> DataFrame:
    """Summarize the wait for a physician per site and crowding band at the hour of arrival."""
    arrivals = stays.filter("d_entree_med IS NOT NULL").withColumns(
        date_and_hour(F.col("dt_daterdv"))
    )
    band_exprs = [
        F.when(F.col("edor") <= upper_bound, band)
        for band, upper_bound in CROWDING_BANDS.items()
    ]
    hourly_bands = hourly_crowding.filter("capacity > 0").withColumn(
        "band", F.coalesce(*band_exprs, F.lit("severe"))
    )
    return statistics.describe_column(
        arrivals.join(hourly_bands, HOUR_KEY),
        ["site_uf", "band"],
        "d_entree_med",
        {
            "n_stays": statistics.NON_NULL_COUNT,
            "mean_wait": statistics.MEAN,
            "median_wait": statistics.MEDIAN,
            "pct_med_lt60": statistics.fraction_below(PHYSICIAN_TARGET_MINUTES),
        },
    )
