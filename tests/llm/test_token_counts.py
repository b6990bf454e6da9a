import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from edpulse.llm.token_counts import TokenCounter, count_tokens, load_counter
from tests.llm.support import (
    collect_multiset,
    collect_by_doc_id,
    make_documents_df,
    with_conflicting_columns,
)

TEXTS = [
    None,
    "",
    " ",
    "Hello, world!",
    "hello,  world!\r\n",
    "a <|endoftext|> b <s>",
    "é😀\x00",
    "word " * 60_000,
]


def make_reference_token_counter(name):
    path = str(Path(os.environ["TOKENIZER_DIR"], name))
    if name.endswith(".model"):
        return lambda text, processor=SentencePieceProcessor(model_file=path): len(
            processor.encode(text)
        )
    return lambda text, tokenizer=Tokenizer.from_file(path): len(
        tokenizer.encode(text, add_special_tokens=False).ids
    )


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.json", "word_bpe_49k.json", "piece_bpe_32k.model"]
)
def test_counts_match_reference_tokenizer(spark, tmp_path, name):
    docs_df = with_conflicting_columns(make_documents_df(spark, enumerate(TEXTS)))
    actual = collect_by_doc_id(count_tokens(docs_df, load_counter(name), str(tmp_path)))
    reference_counter = make_reference_token_counter(name)
    expected = [
        (len((text or "").encode()), reference_counter(text or "")) for text in TEXTS
    ]
    assert [
        (actual[doc_id].n_bytes, actual[doc_id].n_tokens)
        for doc_id in range(len(TEXTS))
    ] == expected


def test_per_word_counting_matches_reference_tokenizer():
    counter = load_counter("byte_bpe_50k.json")
    reference_counter = make_reference_token_counter("byte_bpe_50k.json")
    fragments = [
        *"a1é'.\n\t\x1c\x85\xa0\u2003\u180e語😀",
        " ",
        " ",
        "  ",
        "'s",
        "the",
        "<|endoftext|>",
        "<|",
    ]

    @settings(deadline=None, max_examples=1000)
    @given(st.lists(st.sampled_from(fragments), max_size=20).map("".join))
    def assert_matches_reference(text):
        assert counter.count([text]) == [reference_counter(text)]

    assert_matches_reference()


def test_only_distinct_cache_misses_are_encoded_and_appended(spark, tmp_path):
    def count_with_stub(version, stub_count, texts):
        counter = TokenCounter(version, lambda batch: [stub_count] * len(batch))
        return collect_multiset(
            count_tokens(make_documents_df(spark, texts), counter, str(tmp_path)),
            "doc_id",
            "n_tokens",
        )

    assert count_with_stub("v1", 1, [(1, "a"), (1, "a"), (2, "a"), (None, "b")]) == {
        (1, 1): 2,
        (2, 1): 1,
        (None, 1): 1,
    }
    assert count_with_stub("v1", 2, [(7, "b"), (8, "c")]) == {(7, 1): 1, (8, 2): 1}
    assert count_with_stub("v1", 3, [(9, "c")]) == {(9, 2): 1}
    assert count_with_stub("v2", 4, [(9, "c")]) == {(9, 4): 1}
    assert collect_multiset(
        spark.read.parquet(str(tmp_path)), "tokenizer", "n_tokens"
    ) == {("v1", 1): 2, ("v1", 2): 1, ("v2", 4): 1}


def test_identical_normalised_texts_share_cache_entry(spark, tmp_path):
    docs_df = make_documents_df(spark, {1: "a\r\nb", 2: "a\nb"})
    counter = TokenCounter("characters", lambda batch: [len(text) for text in batch])
    counts_df = count_tokens(
        docs_df, counter, str(tmp_path), lambda text: F.translate(text, "\r", "")
    )
    assert list(collect_multiset(counts_df, F.hex("digest"), "n_tokens").values()) == [
        2
    ]
    assert collect_multiset(counts_df, "n_tokens") == {(3,): 2}


def test_duplicate_cache_entries_are_counted_once(spark, tmp_path):
    docs_df = make_documents_df(spark, {1: "a"})
    counter = TokenCounter("v1", lambda batch: [5] * len(batch))
    cache_entries_df = count_tokens(docs_df, counter, str(tmp_path)).select(
        "digest", "n_tokens"
    )
    cache_entries_df.write.parquet(f"{tmp_path}/tokenizer=v1", mode="append")
    assert collect_multiset(
        count_tokens(docs_df, counter, str(tmp_path)), "n_tokens"
    ) == {(5,): 1}


def test_handles_empty_input_and_rejects_unknown_tokenizer_format(spark, tmp_path):
    assert count_tokens(
        make_documents_df(spark, []), load_counter("byte_bpe_50k.json"), str(tmp_path)
    ).isEmpty()
    with pytest.raises(ValueError, match="neither"):
        load_counter("byte_bpe_50k.tiktoken")
