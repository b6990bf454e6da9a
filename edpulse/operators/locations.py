"""Patient locations: last known location, box occupancy and transitions between location categories.

``moves`` are the location lines of the enriched journal, and ``stays`` has one row per site and stay.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edpulse.functions.joins import broadcast_if_small, join_nulls_equal
from edpulse.functions.times import (
    LOCAL_ZONE,
    date_of,
    elapsed_minutes,
    hours,
    time_literal,
    to_utc,
    wall_clock_minutes,
    whole_units_between,
)
from edpulse.operators.crowding import (
    TREATMENT_CATEGORIES,
    with_capacity_ratio,
    treatment_boxes,
)
from edpulse.operators.ordering import with_adjacent_rows
from edpulse.operators.presence import (
    HOUR_KEY,
    MAX_STAY_HOURS,
    explode_hourly_ticks,
    with_local_hour,
)
from edpulse.operators.stays import STAY_KEY
from edpulse.settings import ReportScope


def _deduplicate_box_categories(boxes: DataFrame) -> DataFrame:
    """Return one category per site and box, taking the maximum if several are listed."""
    return broadcast_if_small(
        boxes.groupBy("site_uf", "box").agg(F.max("category").alias("category"))
    )


def _select_move_locations(moves: DataFrame) -> DataFrame:
    return moves.selectExpr(*STAY_KEY, "norec", "dt", "action_detail AS box")


def _with_move_end_time(ordered_moves: DataFrame, stays: DataFrame) -> DataFrame:
    """Add ``until``, the time of the next move. Only the last move of a stay needs a join to get the exit time."""
    exits = stays.selectExpr(*STAY_KEY, "dt_dhsortiesau AS until")
    last_moves = join_nulls_equal(ordered_moves.filter("next IS NULL"), exits, STAY_KEY)
    return (
        ordered_moves.filter("next IS NOT NULL")
        .withColumn("until", F.col("next.dt"))
        .unionByName(last_moves)
    )


def with_last_location(stays: DataFrame, boxes: DataFrame) -> DataFrame:
    """Replace the ``last_move`` struct with ``dt_last_loc``, ``box_last`` and ``category_last``."""
    categories = _deduplicate_box_categories(boxes).withColumnsRenamed(
        {"box": "box_last", "category": "category_last"}
    )
    flattened = stays.selectExpr(
        "*", "last_move.dt AS dt_last_loc", "last_move.action_detail AS box_last"
    )
    flattened = flattened.drop("last_move")
    return flattened.join(categories, ["site_uf", "box_last"], "left").select(
        *flattened.columns, "category_last"
    )


def live_board(
    stays: DataFrame, boxes: DataFrame, as_of: datetime, max_hours: int = MAX_STAY_HOURS
) -> DataFrame:
    """Return open stays that began in the ``max_hours`` up to ``as_of``, with care stage, triage level and location."""
    now = time_literal(as_of)
    is_recent = F.col("dt_daterdv").between(
        time_literal(as_of - timedelta(hours=max_hours)), now
    )
    stage_sql = """CASE WHEN dt_hdecis IS NOT NULL THEN 'decided'
                    WHEN dt_hpmed IS NOT NULL THEN 'in_care'
                    WHEN dt_hpioa IS NOT NULL THEN 'waiting_med'
                    ELSE 'waiting_ioa' END"""
    return with_last_location(
        stays.filter(F.isnull("dt_dhsortiesau") & is_recent), boxes
    ).select(
        *STAY_KEY,
        "dt_daterdv",
        elapsed_minutes("dt_daterdv", now).alias("minutes_present"),
        F.expr(stage_sql).alias("stage"),
        "niv_tri",
        "box_last",
        "category_last",
    )


def box_intervals(
    moves: DataFrame,
    stays: DataFrame,
    boxes: DataFrame,
    categories: Sequence[str] = TREATMENT_CATEGORIES,
) -> DataFrame:
    """Return the intervals during which stays occupied treatment boxes.

    A box is occupied until the stay moves to its next treatment box, at any site, or else until its exit.
    A move to a waiting room does not release the box. Intervals without an end time are dropped.
    """
    eligible_boxes = broadcast_if_small(treatment_boxes(boxes, categories))
    box_moves = (
        _select_move_locations(moves)
        .join(eligible_boxes, ["site_uf", "box"], "semi")
        .distinct()
    )
    ordered_moves = with_adjacent_rows(
        box_moves, ["ist"], ["dt", "norec", "box", "site_uf"]
    )
    return (
        _with_move_end_time(ordered_moves, stays)
        .selectExpr(*STAY_KEY, "box", "norec", "dt AS dt_start", "until AS dt_end")
        .filter("dt_end IS NOT NULL")
    )


def box_occupancy(
    intervals: DataFrame, scope: ReportScope = ReportScope(), zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count distinct occupied boxes per site, date and hour. ``scope`` filters intervals by start time.

    Intervals that end before they start are counted under a null date and hour.
    """
    start = to_utc("dt_start", zone)
    end = to_utc("dt_end", zone)
    last_tick = F.when(end >= start, whole_units_between(start, end, hours(1)))
    return (
        explode_hourly_ticks(
            scope.restrict(intervals, "dt_start"),
            "dt_start",
            last_tick,
            zone,
            unbounded=True,
        )
        .transform(with_local_hour, zone)
        .groupBy(*HOUR_KEY)
        .agg(F.count_distinct("box").alias("occupied_boxes"))
    )


def occupancy_rate(occupancy: DataFrame, capacity: DataFrame) -> DataFrame:
    """Add ``taux_occupation``, the ratio of occupied boxes to open boxes."""
    return with_capacity_ratio(occupancy, capacity, "occupied_boxes", "taux_occupation")


def count_double_bookings(intervals: DataFrame) -> DataFrame:
    """Count ``box_intervals`` per box and start date, and how many of them overlap another stay's interval.

    Overlapping intervals always share a day, so a sweep line per box and day, ordered by start time, avoids
    a self-join. The intervals of one stay are sequential, so any overlap found is with another stay.
    """
    daily_intervals = (
        intervals.filter("dt_end > dt_start")
        .selectExpr("site_uf", "box", "ist", "dt_start", "dt_end")
        .withColumn(
            "day",
            F.expr(
                "explode(sequence(unix_date(date(dt_start)), unix_date(date(dt_end))))"
            ),
        )
    )
    window = Window.partitionBy("site_uf", "box", "day").orderBy("dt_start", "ist")
    max_previous_end = F.max("dt_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    has_overlap = (max_previous_end > F.col("dt_start")) | (
        F.lead("dt_start").over(window) < F.col("dt_end")
    )
    return (
        daily_intervals.withColumn("clash", has_overlap)
        .groupBy("site_uf", "box", "ist", "dt_start")
        .agg(F.bool_or("clash").alias("clash"))
        .groupBy("site_uf", "box", date_of("dt_start").alias("date"))
        .agg(
            F.count("*").alias("n_intervals"),
            F.count_if("clash").alias("n_double_booked"),
        )
    )


def transitions(
    moves: DataFrame, stays: DataFrame, boxes: DataFrame, *, only_exited: bool = False
) -> DataFrame:
    """Count transitions between location categories per site, with the mean minutes spent before the move.

    Unlisted locations are ``UNKNOWN``. A stay's last location transitions to ``EXIT`` if the exit time is
    at or after that move.
    """
    categorized_moves = (
        _select_move_locations(moves)
        .distinct()
        .join(_deduplicate_box_categories(boxes), ["site_uf", "box"], "left")
        .fillna({"category": "UNKNOWN"})
    )
    if only_exited:
        exited_stays = stays.filter("dt_dhsortiesau IS NOT NULL").select(*STAY_KEY)
        categorized_moves = join_nulls_equal(
            categorized_moves, exited_stays, STAY_KEY, "semi"
        )
    return (
        _with_move_end_time(
            with_adjacent_rows(
                categorized_moves, STAY_KEY, ["dt", "norec", "box", "category"]
            ),
            stays,
        )
        .selectExpr(
            "*",
            "category AS from_category",
            "coalesce(next.category, 'EXIT') AS to_category",
        )
        .filter("until >= dt")
        .groupBy("site_uf", "from_category", "to_category")
        .agg(
            F.count("*").alias("n_moves"),
            F.avg(wall_clock_minutes("dt", "until")).alias("mean_minutes"),
        )
    )


def expected_time_to_exit(site_transitions: DataFrame, horizon: int = 30) -> DataFrame:
    """Compute the expected minutes spent over the next ``horizon`` moves, starting from each location category.

    A site's ``transitions`` form a Markov chain over the few categories of the box list. The whole chain
    fits in one row, so it can be iterated without a shuffle per step.
    """
    outgoing_edges = site_transitions.groupBy("site_uf", "from_category").agg(
        F.expr("sum(n_moves) AS total"),
        F.expr(
            "sort_array(collect_list(struct(to_category, n_moves, mean_minutes))) AS edges"
        ),
    )
    chains = outgoing_edges.groupBy("site_uf").agg(
        F.expr(
            "map_from_entries(collect_list(struct(from_category, struct(total, edges)))) AS chain"
        )
    )

    def update_expected_minutes(estimates, _):
        def add_edge_minutes(acc, edge):
            remaining = F.when(
                edge["to_category"] != "EXIT",
                F.try_element_at(estimates, edge["to_category"]),
            )
            return acc + edge["n_moves"] * (
                edge["mean_minutes"] + F.coalesce(remaining, F.lit(0.0))
            )

        return F.transform_values(
            "chain",
            lambda _, state: F.aggregate(state["edges"], F.lit(0.0), add_edge_minutes)
            / state["total"],
        )

    initial_estimates = F.transform_values("chain", lambda _, state: F.lit(0.0))
    expected_minutes = F.aggregate(
        F.array_repeat(F.lit(0), horizon), initial_estimates, update_expected_minutes
    )
    return chains.select(
        "*", F.explode(expected_minutes).alias("category", "expected_minutes")
    ).selectExpr(
        "site_uf",
        "category",
        "chain[category].total AS n_moves",
        "if(category = 'EXIT', 0D, expected_minutes) AS expected_minutes",
    )
