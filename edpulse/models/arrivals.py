"""Arrival forecasting and clustering of sites by hourly arrival profile."""

import logging
from datetime import datetime
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edpulse.functions.times import (
    date_of,
    hours,
    month_of,
    time_literal,
    whole_units_between,
)
from edpulse.models.results import Scored
from edpulse.sources.scratch import checkpoint
from edpulse.sources.tables import Table

log = logging.getLogger(__name__)

HOURS_PER_DAY = 24
HOURS_PER_WEEK = 7 * HOURS_PER_DAY

# Lookback window for estimating a site's level (its mean arrival rate).
LEVEL_HOURS = 6 * HOURS_PER_WEEK
# Prior strength: the arrival count at which site and network weekly seasonality are weighted equally.
PATTERN_PRIOR = 5000

CLUSTERING_ATTEMPTS = 10


class ProfileClusters(NamedTuple):
    """Cluster assignments per site-week, and each cluster's centroid of 24 hourly fractions."""

    rows: DataFrame
    centres: dict[int, list[float]]


def forecast_arrivals(
    hourly_entries: DataFrame, start: datetime, weeks: int = 4
) -> DataFrame:
    """Forecast hourly arrivals for each site with history, for ``weeks`` from ``start``, which must be on the hour.

    The ``forecast`` is the site's recent level times its hour-of-week seasonality, which is shrunk towards
    the network's for small sites. It only uses data before ``start``. The actual ``n_entries`` and the
    seasonal naive baseline ``last_week`` are included for comparison.
    """
    origin = time_literal(start)
    counts = checkpoint(
        hourly_entries.filter("site_uf IS NOT NULL").select(
            "site_uf",
            whole_units_between(origin, "periode", hours(1)).alias("ahead"),
            "n_entries",
        )
    )
    history = (
        counts.filter("ahead < 0")
        .groupBy("site_uf", F.pmod("ahead", F.lit(HOURS_PER_WEEK)).alias("slot"))
        .agg(
            F.expr("sum(n_entries) AS seen"),
            F.expr(f"sum(if(ahead >= -{LEVEL_HOURS}, n_entries, 0)) AS recent"),
            F.expr(f"sum(if(ahead >= -{HOURS_PER_WEEK}, n_entries, 0)) AS last_week"),
            F.expr("max(-ahead) AS age"),
        )
    )
    site_stats = history.groupBy("site_uf").agg(
        F.expr(
            f"sum(recent) * {HOURS_PER_WEEK} / least(greatest(max(age), {HOURS_PER_DAY}), {LEVEL_HOURS}) AS weekly"
        ),
        F.expr("sum(seen) AS site_seen"),
    )
    site_slots = (
        site_stats.selectExpr(
            "*", f"explode(sequence(0L, {HOURS_PER_WEEK - 1})) AS slot"
        )
        .join(
            history.select("site_uf", "slot", "seen", "last_week"),
            ["site_uf", "slot"],
            "left",
        )
        .fillna(0, ["seen", "last_week"])
    )
    slot_window = Window.partitionBy("slot")
    network_share = (F.sum("seen").over(slot_window) + 1) / (
        F.sum("site_seen").over(slot_window) + HOURS_PER_WEEK
    )
    site_share = (F.col("seen") + PATTERN_PRIOR * network_share) / (
        F.col("site_seen") + PATTERN_PRIOR
    )
    return (
        site_slots.withColumn("forecast", F.col("weekly") * site_share)
        .selectExpr(
            "*",
            f"explode(sequence(slot, {weeks * HOURS_PER_WEEK - 1}, {HOURS_PER_WEEK})) AS ahead",
        )
        .join(counts.filter("ahead >= 0"), ["site_uf", "ahead"], "left")
        .fillna(0, ["n_entries"])
        .select(
            "site_uf",
            (origin + hours(F.col("ahead"))).alias("periode"),
            "n_entries",
            "forecast",
            "last_week",
        )
    )


def publish_forecast(
    table: Table, hourly_entries: DataFrame, start: datetime, weeks: int = 4
) -> Scored:
    """Overwrite ``table`` with the forecast and report its ``mse`` and the seasonal naive ``baseline_mse``."""
    report = table.replace(
        forecast_arrivals(hourly_entries, start, weeks).withColumn(
            "month", month_of("periode")
        ),
        mse=F.expr("avg(pow(n_entries - forecast, 2))"),
        baseline_mse=F.expr("avg(pow(n_entries - last_week, 2))"),
    )
    return Scored.logged(
        "arrival forecast",
        table.read(),
        mse=report["mse"],
        baseline_mse=report["baseline_mse"],
    )


def weekly_profiles(hourly_entries: DataFrame) -> DataFrame:
    """Return the arrival count and a ``profile`` of 24 hour-of-day fractions for each non-null site and week."""
    hourly_sums_sql = ", ".join(
        f"sum(if(hour_int = {hour}, n_entries, 0))" for hour in range(HOURS_PER_DAY)
    )
    return (
        hourly_entries.filter("site_uf IS NOT NULL")
        .withColumn("hour_int", F.hour("periode"))
        .groupBy("site_uf", F.trunc(date_of("periode"), "week").alias("week"))
        .agg(
            F.expr("sum(n_entries) AS n_entries"),
            F.expr(f"array({hourly_sums_sql}) AS counts"),
        )
        .selectExpr(
            "site_uf",
            "week",
            "n_entries",
            "transform(counts, n -> n / n_entries) AS profile",
        )
    )


def cluster_profiles(hourly_entries: DataFrame, k: int = 3) -> ProfileClusters:
    """Cluster site-week profiles with k-means and compute each one's ``distance`` to its centroid.

    Retries with a different seed if k-means leaves a cluster empty.
    """
    profiles = checkpoint(
        weekly_profiles(hourly_entries).withColumn(
            "features", array_to_vector(F.col("profile"))
        )
    )
    n_clusters = min(k, profiles.select("profile").distinct().count())
    mean_profile = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in range(HOURS_PER_DAY))})"
    )

    for seed in range(CLUSTERING_ATTEMPTS):
        if n_clusters < 2:
            assignments = profiles.withColumn("cluster", F.lit(0))
        else:
            kmeans = KMeans(
                k=n_clusters, seed=seed, maxIter=100, tol=1e-5, predictionCol="cluster"
            )
            assignments = kmeans.fit(profiles).transform(profiles)
        centres = dict(assignments.groupBy("cluster").agg(mean_profile).collect())
        if len(centres) == n_clusters:
            break

    log.info("arrival profile centres: %s", centres)
    centre = F.lit(
        [centres.get(cluster, [0.0] * HOURS_PER_DAY) for cluster in range(k)]
    )[F.col("cluster")]
    distance_sql = "sqrt(aggregate(zip_with(profile, centre, (a, b) -> (a - b) * (a - b)), 0D, (sum, d) -> sum + d))"
    rows = assignments.withColumn("centre", centre).selectExpr(
        "site_uf", "week", "n_entries", "cluster", f"{distance_sql} AS distance"
    )
    return ProfileClusters(rows, centres)
