"""Find values referenced by stays that the manually maintained lookup tables cannot resolve."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edpulse.functions.joins import join_group_summary
from edpulse.settings import CODES, EventCodes

_LOOKUP_KEY = ["kind", "site_uf", "value"]


def find_unresolved_lookups(
    events: DataFrame,
    care_units: DataFrame,
    boxes: DataFrame,
    user_roles: DataFrame,
    codes: EventCodes = CODES,
) -> DataFrame:
    """Find units without a site, boxes without a category and accounts without a role in an enriched journal.

    ``is_listed`` distinguishes an incomplete lookup entry from a missing one. Only boxes have a ``site_uf``, and
    boxes at unknown sites are not reported. Values must match exactly, and duplicate rows in any input do not
    affect the result.
    """
    lookup_entries = (
        care_units.selectExpr(
            "'unit' AS kind",
            "string(NULL) AS site_uf",
            "uf AS value",
            "site_uf AS answer",
        )
        .union(boxes.selectExpr("'box'", "site_uf", "box", "category"))
        .union(user_roles.selectExpr("'account'", "NULL", "user_id", "user_role"))
    )
    lookup_status = lookup_entries.groupBy(*_LOOKUP_KEY).agg(
        F.bool_or(F.isnotnull("answer")).alias("is_resolved")
    )

    code = F.col("action_code")
    payload = F.col("action_detail")
    site = F.col("site_uf")
    null_site = F.expr("string(NULL)")
    stacked_keys = F.stack(
        F.lit(3),
        *(F.lit("unit"), null_site, F.when(code == codes.unit, payload)),
        *(
            F.lit("box"),
            site,
            F.when((code == codes.location) & site.isNotNull(), payload),
        ),
        *(F.lit("account"), null_site, F.col("user_id")),
    )
    references = events.select(
        "norec", "ist", "dt", stacked_keys.alias(*_LOOKUP_KEY)
    ).filter("value IS NOT NULL")
    unresolved = join_group_summary(references, lookup_status, _LOOKUP_KEY).filter(
        "is_resolved IS NOT TRUE"
    )
    return unresolved.groupBy(
        *_LOOKUP_KEY, F.isnotnull("is_resolved").alias("is_listed")
    ).agg(
        F.count_distinct("norec").alias("n_records"),
        F.count_distinct("ist").alias("n_stays"),
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
    )
