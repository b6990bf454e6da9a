"""Patient census, treatment box capacity and patient location queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from edpulse.operators import crowding, locations, presence
from edpulse.operators.delays import classify_exit, delay_minutes
from edpulse.queries.example import JOURNAL_AS_OF, PRESENCE_WINDOW, WAREHOUSE_AS_OF
from edpulse.queries.inputs import QueryInputs, Source
from edpulse.settings import ReportScope
from edpulse.sources.scratch import checkpoint


def hourly_presence_window(
    spark: SparkSession, source: Source, scope: ReportScope = PRESENCE_WINDOW
) -> DataFrame:
    """Count patients present per site and hour for stays starting in ``scope``, capping open stays at its end."""
    if scope.end is None:
        raise ValueError("the window needs an end")
    return presence.hourly_presence(
        QueryInputs(spark, source).warehouse_stays(scope), scope.end, scope
    )


def hourly_capacity(spark: SparkSession, source: Source) -> DataFrame:
    """Count open treatment boxes per site and hour of day."""
    return crowding.hourly_capacity(QueryInputs(spark, source).boxes)


def wait_by_crowding(
    spark: SparkSession, source: Source, as_of: datetime = WAREHOUSE_AS_OF
) -> DataFrame:
    """Summarize the wait for a physician by crowding level at arrival."""
    inputs = QueryInputs(spark, source)
    wait_minutes = delay_minutes("d_entree_med").alias("d_entree_med")
    stays = checkpoint(
        inputs.warehouse_stays().select(
            "site_uf", "dt_daterdv", "dt_dhsortiesau", wait_minutes
        )
    )
    return crowding.wait_by_crowding(stays, inputs.crowding(stays, as_of))


def crowding_episodes(
    spark: SparkSession, source: Source, as_of: datetime = WAREHOUSE_AS_OF
) -> DataFrame:
    """Find runs of consecutive hours in which a site had more patients than open boxes."""
    inputs = QueryInputs(spark, source)
    return crowding.find_crowding_episodes(
        inputs.crowding(inputs.warehouse_stays(), as_of)
    )


def daily_peak_census(
    spark: SparkSession, source: Source, as_of: datetime = WAREHOUSE_AS_OF
) -> DataFrame:
    """Compute the peak number of concurrent patients per site and day."""
    return presence.daily_peak_presence(
        QueryInputs(spark, source).warehouse_stays(), as_of
    )


def hourly_queue_stages(
    spark: SparkSession, source: Source, as_of: datetime = WAREHOUSE_AS_OF
) -> DataFrame:
    """Count patients by stage on each hour: waiting for triage or a physician, in care, boarding and leaving."""
    return presence.hourly_presence_by_stage(
        classify_exit(QueryInputs(spark, source).warehouse_stays()), as_of
    )


def last_location(spark: SparkSession, source: Source) -> DataFrame:
    """Return the last known location and location type for each stay."""
    inputs = QueryInputs(spark, source)
    stays_with_moves = (
        inputs.stays(["last_move"]).filter("last_move IS NOT NULL").drop("ipp")
    )
    return locations.with_last_location(stays_with_moves, inputs.boxes)


def live_board(
    spark: SparkSession, source: Source, as_of: datetime = JOURNAL_AS_OF
) -> DataFrame:
    """List the patients in each department at ``as_of``, with care stage, triage level and last location."""
    inputs = QueryInputs(spark, source)
    fact_names = [
        "dt_daterdv",
        "dt_hpioa",
        "dt_hpmed",
        "dt_hdecis",
        "dt_dhsortiesau",
        "niv_tri",
        "last_move",
    ]
    return locations.live_board(inputs.stays(fact_names), inputs.boxes, as_of)


def box_intervals(spark: SparkSession, source: Source) -> DataFrame:
    """Return the treatment box occupancy intervals for each stay."""
    inputs = QueryInputs(spark, source)
    return locations.box_intervals(*inputs.moves_and_exits(), inputs.boxes)


def box_occupancy_rate(
    spark: SparkSession, source: Source, scope: ReportScope = ReportScope()
) -> DataFrame:
    """Compute the ratio of occupied to open treatment boxes per site and hour."""
    occupancy = locations.box_occupancy(box_intervals(spark, source), scope)
    return locations.occupancy_rate(occupancy, hourly_capacity(spark, source))


def box_double_booking(spark: SparkSession, source: Source) -> DataFrame:
    """Count how often the journal shows two stays overlapping in the same box, per box and day."""
    return locations.count_double_bookings(box_intervals(spark, source))


def location_transitions(spark: SparkSession, source: Source) -> DataFrame:
    """Summarize transitions between location types per site, with the dwell time before each transition."""
    inputs = QueryInputs(spark, source)
    return locations.transitions(*inputs.moves_and_exits(), inputs.boxes)


def location_time_to_exit(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the remaining time to exit from each location type, based on completed stays."""
    inputs = QueryInputs(spark, source)
    return locations.expected_time_to_exit(
        locations.transitions(*inputs.moves_and_exits(), inputs.boxes, only_exited=True)
    )
