import re

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from edpulse.llm.bounded import (
    collect_at_most,
    materialise_for_join,
    iter_row_blocks,
    sample_rows,
    sample_texts,
)
from edpulse.llm.words import (
    PUNCTUATION_TABLE,
    WHITE_SPACE_TABLE,
    hash_words,
    split_words,
)
from tests import support


@pytest.mark.parametrize(
    "table, word",
    [
        (WHITE_SPACE_TABLE, r"[^\x20\x09-\x0D]+"),
        (PUNCTUATION_TABLE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
)
@settings(deadline=None)
@given(
    st.lists(st.text("aZ9_É😀 \t\n\x0b\x1c\x00\x7f\x85\xa0.", max_size=8), max_size=6)
)
def test_split_words_matches_regex_tokenization(table, word, texts):
    words = split_words(pa.array(["sliced off", *texts])[1:], table)
    tokens = [
        value.decode() for value in words.vocabulary.take(words.codes).to_pylist()
    ]
    actual = [tokens[start:stop] for start, stop in zip(words.bounds, words.bounds[1:])]
    assert actual == [
        re.findall(word, text.encode().lower().decode()) for text in texts
    ]


def test_word_hashes_distinguish_anagrams_and_stem_hashes_match_inflections():
    word_hashes, stem_hashes = hash_words(
        pa.array([b"listen", b"silent", b"listened", b"\x00", b"\x00\x00"]), stems=(5,)
    )
    assert len(set(word_hashes)) == 5
    assert stem_hashes[0] == stem_hashes[2] != stem_hashes[1]


def test_iter_row_blocks_batches_all_rows_by_size(spark):
    blocks = iter_row_blocks(spark.range(1, 8), lambda row: row.id, block_size=6)
    assert [[row.id for row in block] for block in blocks] == [
        [1, 2, 3],
        [4],
        [5],
        [6],
        [7],
    ]
    assert list(iter_row_blocks(spark.range(0), lambda row: 1, 6)) == [[]]


def test_samples_are_bounded_and_independent_of_partitioning(spark):
    df = spark.range(2000).selectExpr(
        "IF(id < 3, 'rare', 'common') AS label", "lpad(id % 1500, 10, 'x') AS text"
    )
    sample, counts = sample_texts(df, "label", max_bytes=500)
    assert counts == {"rare": 3, "common": 1997}
    assert [row.label for row in sample] == ["common"] * 50 + ["rare"] * 3
    assert sample == sample_texts(df.repartition(3), "label", max_bytes=500)[0]
    assert len(sampled_rows := sample_rows(df, 40).collect()) == 40
    assert sampled_rows == sample_rows(df.repartition(3), 40).collect()


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="more than 4 things"):
        collect_at_most(spark.range(5), 4, "things")


@pytest.mark.parametrize("row_bytes, is_broadcast", [(10, True), (10**7, False)])
def test_materialise_for_join_broadcasts_only_small_inputs(
    spark, row_bytes, is_broadcast
):
    with support.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = spark.range(100).join(
            materialise_for_join(spark.range(10), F.lit(row_bytes)), "id", "left_anti"
        )
        assert ("Broadcast" in support.get_executed_plan(joined), joined.count()) == (
            is_broadcast,
            90,
        )
