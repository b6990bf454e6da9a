"""Mix sources to target weights, where a document may belong to several sources.

Spark aggregates documents by *pattern*, the set of sources they belong to. A min-cost flow then allocates tokens from
each pattern to each source while minimising repetition. Finally, each pattern's allocation is filled with as many full
passes over its documents as fit, plus a seeded sample for the remainder. Sizes are measured in words.
"""

import json
from collections import Counter
from collections.abc import Callable, Mapping
from fractions import Fraction
from math import ceil, isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from edpulse.functions.joins import broadcast_if_small
from edpulse.llm.bounded import collect_at_most
from edpulse.llm.quotas import capped_targets, min_cost_flow, fill_capacity
from edpulse.sources.scratch import checkpoint_as_parquet

MAX_PATTERNS = 100_000
SLOT_DOCUMENTS = 1024

Weights = Mapping[str | None, float]


class MixResult(NamedTuple):
    """The allocation plan and sampled documents returned by ``mix_sources``."""

    #: One row per ``source``, with its ``source_size``, ``target`` and allocated word count (``routed``).
    sources: DataFrame
    #: The number of ``words`` allocated from each ``pattern`` to each ``source``.
    flows: DataFrame
    #: One row per input row: ``doc_id``, sorted ``sources``, ``size`` and the number of ``copies`` sampled.
    decisions: DataFrame
    #: The input rows with all their columns, each repeated ``copies`` times.
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights | Callable[[list[str | None]], Weights],
    volume: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
    source_col: str = "source",
    max_patterns: int = MAX_PATTERNS,
) -> MixResult:
    """Sample whole documents totalling ``volume`` times the corpus word count, split across sources by weight.

    ``source_col`` is a column of source names or arrays of names. ``weights`` maps names to weights, or is a callable
    that builds the mapping from all names, sorted by code point with null last. Sources with no weight get nothing.
    Targets are capped at ``max_repeats`` times the source size, and documents at ``max_repeats`` copies. Overlapping
    sources may not all reach their targets; compare ``routed`` with ``target`` to see the shortfall.

    Null is treated as a separate source. Documents with an empty source array, or with null or blank text (size 0),
    are never sampled. Duplicate rows all count and get the same number of copies. For a given ``seed``, the result is
    independent of row order. The flow is solved on the driver, so exceeding ``max_patterns`` patterns is an error.
    """
    names = (
        F.col(source_col)
        if isinstance(docs.schema[source_col].dataType, ArrayType)
        else F.array(source_col)
    )
    names = F.coalesce(names.cast("array<string>"), F.array(F.lit(None).cast("string")))
    keys = [
        F.to_json(F.array_sort(F.array_distinct(names))).alias("pattern"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    ]
    word_regex = F.lit(r"[^\x20\x09-\x0D]+")
    word_count = F.coalesce(F.regexp_count("text", word_regex), F.lit(0)).cast("long")
    doc_sizes = checkpoint_as_parquet(
        docs.select("doc_id", word_count.alias("size"), *keys)
    )

    pattern_totals = doc_sizes.groupBy("pattern").agg(
        F.sum("size").alias("words"), F.count("*").alias("n_docs")
    )
    pattern_rows = sorted(collect_at_most(pattern_totals, max_patterns, "patterns"))
    patterns = {tuple(json.loads(row.pattern)): row for row in pattern_rows}
    source_sizes = Counter()
    for sources, row in patterns.items():
        source_sizes.update(dict.fromkeys(sources, row.words))
    if callable(weights):
        weights = weights(sorted(source_sizes, key=lambda name: (name is None, name)))
    pattern_sizes = {sources: row.words for sources, row in patterns.items()}
    targets = capped_targets(
        source_sizes,
        weights,
        Fraction(volume) * sum(pattern_sizes.values()),
        max_repeats,
    )
    allocations = min_cost_flow(
        pattern_sizes,
        {name: round(target) for name, target in targets.items()},
        max_repeats,
    )

    def create_dataframe(rows: list[tuple], ddl: str) -> DataFrame:
        schema = StructType.fromDDL(ddl)
        records = [dict(zip(schema.names, row)) for row in rows]
        return docs.sparkSession.createDataFrame(
            pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
        )

    flows = [
        (patterns[sources].pattern, name, n)
        for name in allocations
        for sources, n in allocations[name].items()
    ]
    allocated_words = Counter()
    for pattern, _, n in flows:
        allocated_words[pattern] += n
    quotas = [
        (
            row.pattern,
            *divmod(allocated_words[row.pattern], max(row.words, 1)),
            count_slots(row.n_docs),
        )
        for row in patterns.values()
    ]
    rules = _build_selection_rules(
        doc_sizes,
        create_dataframe(quotas, "pattern string, passes int, rest long, n_slots long"),
    )

    decisions = doc_sizes.join(rules, "pattern").select(
        "doc_id",
        F.from_json("pattern", "array<string>").alias("sources"),
        "size",
        _copy_count(F.col("size") > 0),
    )
    docs_with_rules = docs.select(*keys, F.struct("*").alias("row")).join(
        rules, "pattern"
    )
    docs_with_copies = docs_with_rules.select(
        "row", _copy_count(F.regexp_like("row.text", word_regex))
    )
    summary = [
        (name, source_sizes[name], float(targets[name]), allocations[name].total())
        for name in source_sizes
    ]
    return MixResult(
        create_dataframe(
            summary, "source string, source_size long, target double, routed long"
        ),
        create_dataframe(flows, "pattern string, source string, words long"),
        decisions,
        docs_with_copies.select(F.inline(F.array_repeat("row", "copies"))),
    )


def count_slots(n_docs: int) -> int:
    """Return the number of hash slots for a pattern. For large ones, slot count and size scale as ``sqrt(n_docs)``."""
    return ceil(n_docs / max(SLOT_DOCUMENTS, isqrt(n_docs)))


def _slot_id() -> Column:
    return F.pmod("draw", "n_slots")


def _build_selection_rules(doc_sizes: DataFrame, quotas: DataFrame) -> DataFrame:
    """Extend each pattern's quota with the documents that fill its remainder (``rest``) after the full ``passes``.

    A seeded hash assigns documents to slots. Slots before ``last_slot`` are selected in full, and ``chosen`` lists the
    documents selected from ``last_slot``. Only the slot totals and one slot's documents therefore need sorting.
    """
    quotas = broadcast_if_small(quotas)
    doc_slots = doc_sizes.join(quotas, "pattern").withColumn("slot", _slot_id())
    slot_totals = doc_slots.groupBy("pattern", "rest", "slot").agg(
        F.sum("size").alias("words")
    )
    preceding_words = F.sum("words").over(
        Window.partitionBy("pattern").orderBy("slot")
    ) - F.col("words")
    cutoff_slots = slot_totals.withColumn(
        "room", F.col("rest") - preceding_words
    ).where("room >= 0 AND room < words")
    cutoff_slots = broadcast_if_small(
        checkpoint_as_parquet(cutoff_slots.select("pattern", "slot", "room"))
    )

    candidates = doc_slots.join(cutoff_slots, ["pattern", "slot"]).groupBy(
        "pattern", "slot", "room", "draw"
    )
    candidates_by_pattern = candidates.agg(F.sum("size").alias("words")).groupBy(
        "pattern"
    )
    selections = candidates_by_pattern.applyInArrow(
        _fill_slot, "pattern string, last_slot long, chosen array<long>"
    )
    return broadcast_if_small(
        checkpoint_as_parquet(quotas.join(selections, "pattern", "left"))
    )


def _fill_slot(slot: pa.Table) -> pa.Table:
    slot = slot.sort_by("draw")
    selected = fill_capacity(slot["words"].to_pylist(), slot["room"][0].as_py())
    selected_hashes = pa.array(
        [slot["draw"].to_numpy()[selected]], pa.list_(pa.int64())
    )
    return pa.table(
        {
            "pattern": slot["pattern"][:1],
            "last_slot": slot["slot"][:1],
            "chosen": selected_hashes,
        }
    )


def _copy_count(has_words: Column) -> Column:
    last_slot = F.col("last_slot")
    has_extra_copy = (_slot_id() < last_slot) | (
        (_slot_id() == last_slot) & F.array_contains("chosen", F.col("draw"))
    )
    return (
        F.when(has_words, F.col("passes") + has_extra_copy.cast("int"))
        .otherwise(0)
        .alias("copies")
    )
