"""Detect and remove benchmark contamination using suffix arrays over the training text.

Each task splits its documents into shards, builds a suffix array per shard, and binary-searches it for every suffix of
every benchmark item. The corpus is never shuffled. The benchmark is sent to the tasks in blocks of at most
``block_bytes``, and each block requires one pass over the corpus.

Words are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased. A match must span at least
``window`` words, or the whole item if it is shorter. Null and empty texts have no words and never match.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from edpulse.functions.columns import union_all
from edpulse.llm.batches import (
    compute_text_features,
    filter_texts,
    group_records_by_text,
    sanitised_text,
)
from edpulse.llm.bounded import iter_row_blocks
from edpulse.llm.suffix_array import SENTINEL, find_maximal_matches, build_suffix_array
from edpulse.llm.words import PUNCTUATION_TABLE, find_segment_ids, split_words
from edpulse.sources.scratch import checkpoint_as_parquet

WINDOW = 10
SHARD_BYTES = 4 * 1024 * 1024
BLOCK_BYTES = 8 * 1024 * 1024
_ITEM_OVERHEAD_BYTES = 64


class _BenchmarkBlock(NamedTuple):
    """A block of benchmark items encoded as one symbol sequence, with a sentinel after each item."""

    ids: pa.Array
    vocabulary: pa.Array
    symbols: np.ndarray
    bounds: np.ndarray
    needed: np.ndarray


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Find each document's overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words covered by a match), the sorted distinct ``item_ids``, and
    ``matches``: the word ``offset``, ``length``, ``item_id`` and ``item_offset`` of each maximal exact match.

    Rows with the same id (including null) and text are deduplicated. Items that share an id are searched
    separately and listed once. Items with a null id produce matches but are omitted from ``item_ids``.
    """
    id_type = benchmark.schema["item_id"].dataType.simpleString()
    fields = f"n_words long, matches array<struct<offset: long, length: long, item_id: {id_type}, item_offset: long>>"
    keyed = docs.select("doc_id", F.xxhash64("text").alias("content"), "text")

    def search_block(block: _BenchmarkBlock) -> DataFrame:
        result = compute_text_features(
            keyed,
            ["doc_id", "content"],
            fields,
            lambda texts: _search_shard(texts, block),
            SHARD_BYTES,
        )
        return checkpoint_as_parquet(result)

    block_matches = union_all(
        search_block(block)
        for block in _iter_benchmark_blocks(benchmark, window, block_bytes)
    )
    merged = block_matches.groupBy("doc_id", "content", "n_words").agg(
        F.sort_array(F.flatten(F.collect_set("matches"))).alias("matches")
    )
    return merged.select(
        "doc_id",
        "n_words",
        _count_matched_words(F.col("matches")).alias("n_hit"),
        F.sort_array(F.array_compact(F.array_distinct("matches.item_id"))).alias(
            "item_ids"
        ),
        "matches",
    )


def longest_matches(contamination: DataFrame) -> DataFrame:
    """Return each leaked item's longest match across shards, breaking ties by smallest ``doc_id``, then offset."""
    matches = contamination.select("doc_id", F.inline("matches"))
    match = F.struct("length", "doc_id", "offset", "item_offset")
    longest = matches.groupBy("item_id").agg(
        F.count("*").alias("n_matches"),
        F.min_by(match, F.struct(-F.col("length"), match)).alias("longest"),
    )
    return longest.select("item_id", "n_matches", "longest.*")


def remove_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Drop rows that match a benchmark item. Only the text is checked, so nulls and clean duplicates are kept."""

    def drop_matches(df: DataFrame, block: _BenchmarkBlock) -> DataFrame:
        return filter_texts(
            df,
            lambda texts: _search_shard(texts, block)[1].value_lengths().to_numpy()
            == 0,
            SHARD_BYTES,
        )

    blocks = _iter_benchmark_blocks(benchmark, window, block_bytes)
    clean_docs = drop_matches(docs, next(blocks))
    for block in blocks:
        clean_docs = drop_matches(checkpoint_as_parquet(clean_docs), block)
    return clean_docs


def _iter_benchmark_blocks(
    benchmark: DataFrame, window: int, block_bytes: int
) -> Iterator[_BenchmarkBlock]:
    if window < 1:
        raise ValueError("a window has at least one word")
    items = benchmark.select("item_id", sanitised_text().cast("binary").alias("text"))
    id_type = to_arrow_type(items.schema["item_id"].dataType)
    for block in iter_row_blocks(
        items, lambda item: len(item.text) + _ITEM_OVERHEAD_BYTES, block_bytes
    ):
        unique_items = list(
            dict.fromkeys((item.item_id, bytes(item.text)) for item in block)
        )
        words = split_words(
            pa.array([text for _, text in unique_items], pa.binary()), PUNCTUATION_TABLE
        )
        lengths = np.diff(words.bounds)
        yield _BenchmarkBlock(
            pa.array([item_id for item_id, _ in unique_items], id_type),
            words.vocabulary,
            *_insert_sentinels(words.codes, words.bounds),
            np.repeat(np.minimum(lengths, window), lengths + 1).astype(np.int32),
        )


def _insert_sentinels(
    symbols: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.insert(symbols, bounds[1:], SENTINEL), bounds + np.arange(len(bounds))


def _search_shard(
    texts: pa.Array, block: _BenchmarkBlock
) -> tuple[np.ndarray, pa.Array]:
    """Return the word count and benchmark matches for each text in a shard."""
    words = split_words(texts, PUNCTUATION_TABLE)
    # Map words outside the benchmark vocabulary to the sentinel, so they end a match like a document boundary does.
    code_map = (
        pc.index_in(words.vocabulary, block.vocabulary).fill_null(SENTINEL).to_numpy()
    )
    symbols, bounds = _insert_sentinels(code_map[words.codes], words.bounds)
    positions, suffixes, lengths = find_maximal_matches(
        symbols, build_suffix_array(symbols), block.symbols, block.needed
    )
    text_indices = find_segment_ids(positions, bounds)
    item_indices = find_segment_ids(suffixes, block.bounds)
    return np.diff(words.bounds), group_records_by_text(
        text_indices,
        len(texts),
        offset=positions - bounds[text_indices],
        length=lengths,
        item_id=block.ids.take(item_indices),
        item_offset=suffixes - block.bounds[item_indices],
    )


def _count_matched_words(matches: Column) -> Column:
    """Count the words covered by at least one match. ``matches`` must be sorted by offset."""

    def merge_match(acc: Column, match: Column) -> Column:
        end = F.greatest(acc["end"], match["offset"] + match["length"])
        n_new_words = end - F.greatest(acc["end"], match["offset"])
        return F.struct(end.alias("end"), (acc["words"] + n_new_words).alias("words"))

    initial_value = F.expr("named_struct('end', 0L, 'words', 0L)")
    return F.aggregate(matches, initial_value, merge_match, lambda acc: acc["words"])
