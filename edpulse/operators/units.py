"""Find the care units of each visit and select a representative unit."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpulse.functions.joins import broadcast_if_small
from edpulse.settings import CODES, EventCodes

# Unit types: emergency room, short stay, psychiatry, geriatrics.
UNIT_TYPES = ("SAU", "UHCD", "PSY", "UGA")
STRATEGIES = ("first", "last", *UNIT_TYPES)
UNIT_COLUMNS = ("uf_code", "site_uf", "type_uf")


def visit_units(
    lines: DataFrame,
    matches: DataFrame,
    care_units: DataFrame,
    codes: EventCodes = CODES,
) -> DataFrame:
    """Return all units of each matched visit, with their site, type and first record number.

    An unknown unit has a null site and type. A unit with two distinct entries in ``care_units`` yields two rows.
    """
    first_occurrences = (
        lines.filter(F.col("action_code") == codes.unit)
        .groupBy("ippdate", F.col("action_detail").alias("uf_code"))
        .agg(F.min("norec").alias("first_norec"))
    )
    corrected_keys = (
        matches.filter("ist IS NOT NULL").select("ippdate", "ippdate_corr").distinct()
    )
    unit_lookup = care_units.selectExpr(
        "uf AS uf_code", "site_uf", "type_uf"
    ).distinct()
    return (
        first_occurrences.join(corrected_keys, "ippdate")
        .groupBy("ippdate_corr", "uf_code")
        .agg(F.min("first_norec").alias("first_norec"))
        .join(broadcast_if_small(unit_lookup), "uf_code", "left")
        .select("ippdate_corr", *UNIT_COLUMNS, "first_norec")
    )


def unit_rank(strategy: str, order_expr: str) -> Column:
    """Build a struct sort key for a visit's units: preferred type, then ``order_expr``, then unit, nulls last."""
    if strategy not in STRATEGIES:
        raise ValueError(f"strategy must be one of {STRATEGIES}, not {strategy!r}")
    is_not_preferred = (
        f"type_uf IS DISTINCT FROM '{strategy}'" if strategy in UNIT_TYPES else "false"
    )
    return F.expr(
        f"struct({is_not_preferred}, {order_expr}, uf_code, site_uf IS NULL, site_uf, type_uf IS NULL, type_uf)"
    )


def deduplicate_care_units(care_units: DataFrame, preferred_type: str) -> DataFrame:
    """Deduplicate care units to one row per unit code, ranking rows of ``preferred_type`` first."""
    top_unit = F.min(unit_rank(preferred_type, "0")).alias("unit")
    ranked = (
        care_units.withColumnRenamed("uf", "uf_code").groupBy("uf_code").agg(top_unit)
    )
    return ranked.select("uf_code", "unit.site_uf", "unit.type_uf")


def select_units_by_strategy(
    units: DataFrame, strategies: Sequence[str] = STRATEGIES
) -> DataFrame:
    """Select one unit per visit and strategy from ``visit_units`` output.

    A strategy is ``first``, ``last``, or a unit type to prefer with the first unit as fallback.
    """
    map_args = []
    for strategy in strategies:
        agg_fn = F.max if strategy == "last" else F.min
        map_args += [F.lit(strategy), agg_fn(unit_rank(strategy, "first_norec"))]
    return (
        units.groupBy("ippdate_corr")
        .agg(F.create_map(*map_args).alias("picks"))
        .selectExpr("ippdate_corr", "explode(picks) AS (strategy, unit)")
        .selectExpr(
            "ippdate_corr", "strategy", *(f"unit.{name}" for name in UNIT_COLUMNS)
        )
    )


def attach_units(
    df: DataFrame, units: DataFrame, strategy: str | None = "SAU"
) -> DataFrame:
    """Left join ``df`` on ``ippdate_corr`` to the unit that ``strategy`` selects from ``visit_units`` output.

    With ``strategy=None`` a row appears once for every unit of its visit.
    """
    selected_units = (
        units if strategy is None else select_units_by_strategy(units, [strategy])
    )
    return df.join(
        selected_units.select("ippdate_corr", *UNIT_COLUMNS), "ippdate_corr", "left"
    )
