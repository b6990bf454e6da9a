"""Mine log templates from the lines for which the parser finds no action code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpulse.functions.joins import join_nulls_equal
from edpulse.sources.scratch import checkpoint

NUMBER_PLACEHOLDER = "<n>"
FREE_TEXT_PLACEHOLDER = "<*>"


def discover_templates(
    lines: DataFrame, min_share: float = 0.05, min_lines: int = 3
) -> DataFrame:
    """Return one row per action and template. Each line without an action code maps to exactly one row.

    Numbers are replaced with ``<n>``. A word is kept if it occurs in at least ``min_share`` of its action's
    uncoded lines and in at least ``min_lines`` of them; each run of other words is replaced with ``<*>``. This
    is the frequent-word method of Vaarandi and Pihelgas, "LogCluster" (2015). ``suggested_code`` is the
    template's leading constant word if a colon follows it, and is a candidate code for a new parsing rule.
    """
    patterns = checkpoint(_count_line_patterns(lines))
    action_totals = patterns.groupBy("action").agg(F.sum("n_lines").alias("total"))
    action_stats = join_nulls_equal(
        action_totals,
        _find_frequent_words(patterns, action_totals, min_share, min_lines),
        ["action"],
    )
    suggested_code = F.upper(
        F.nullif(F.regexp_extract("template", r"\A([\p{L}_]{2,}):", 1), F.lit(""))
    )
    return (
        join_nulls_equal(patterns, action_stats, ["action"])
        .groupBy("action", _template().alias("template"))
        .agg(
            F.sum("n_lines").alias("n_lines"),
            F.expr("sum(n_lines) / max(total) AS share"),
            F.sum("n_with_visit").alias("n_with_visit"),
            F.min("first_dt").alias("first_dt"),
            F.max("last_dt").alias("last_dt"),
            F.min("example_norec").alias("example_norec"),
        )
        .withColumn("suggested_code", suggested_code)
    )


def _count_line_patterns(lines: DataFrame) -> DataFrame:
    """Mask the numbers in uncoded lines, then count and tokenize the resulting patterns per action."""
    pattern = F.regexp_replace(
        F.coalesce("action_detail", F.lit("")), "[0-9]+", NUMBER_PLACEHOLDER
    )
    return (
        lines.filter("action_code IS NULL")
        .groupBy("action", pattern.alias("shape"))
        .agg(
            F.count("*").alias("n_lines"),
            F.count("ippdate").alias("n_with_visit"),
            F.min("dt").alias("first_dt"),
            F.max("dt").alias("last_dt"),
            F.min("norec").alias("example_norec"),
        )
        .withColumn("words", F.array_remove(F.split("shape", " "), ""))
        .drop("shape")
    )


def _find_frequent_words(
    patterns: DataFrame, action_totals: DataFrame, min_share: float, min_lines: int
) -> DataFrame:
    """Collect each action's frequent words. The list size is bounded by mean words per line / ``min_share``."""
    return (
        patterns.selectExpr(
            "action", "n_lines", "explode(array_distinct(words)) AS word"
        )
        .groupBy("action", "word")
        .agg(F.sum("n_lines").alias("support"))
        .transform(join_nulls_equal, action_totals, ["action"])
        .filter(
            F.col("support") >= F.greatest(F.col("total") * min_share, F.lit(min_lines))
        )
        .groupBy("action")
        .agg(F.collect_list("word").alias("fixed"))
    )


def _template() -> Column:
    def is_frequent(word: Column) -> Column:
        return F.array_contains("fixed", word)

    def mask_free_text(word: Column) -> Column:
        # Also mask bare numbers and symbols: they occur anywhere in free text and would inflate template cardinality.
        return F.when(is_frequent(word) & word.rlike(r"\p{L}{2}"), word).otherwise(
            FREE_TEXT_PLACEHOLDER
        )

    words = F.when(F.forall("words", is_frequent), F.col("words")).otherwise(
        F.transform("words", mask_free_text)
    )
    return F.regexp_replace(
        F.array_join(words, " "),
        rf"\Q{FREE_TEXT_PLACEHOLDER}\E (?=\Q{FREE_TEXT_PLACEHOLDER}\E)",
        "",
    )
