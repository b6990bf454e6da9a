"""Token counting with a cache that avoids re-encoding a text with the same tokenizer."""

import hashlib
import os
import re
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from edpulse.functions.joins import join_group_summary, join_nulls_equal
from edpulse.llm.batches import compute_text_features, sanitised_text
from edpulse.sources.files import exists
from edpulse.sources.scratch import checkpoint_as_parquet

CACHE_SCHEMA = "digest binary, n_tokens long"
# Keep chunks small: an encoding uses about 100 times the memory of its input text.
_CHUNK_BYTES = 128 * 1024
# Matches the boundary between a visible character and a space.
_WORD_END = re.compile(r"(?<=[\w!-~])(?= )")
# Per-task memory budget for the word cache, and the overhead of each entry.
_MEMO_BYTES, _MEMO_ENTRY_BYTES = 96 * 1024 * 1024, 100

CountFn = Callable[[list[str]], list[int]]


class TokenCounter(NamedTuple):
    """A token counting function and its ``version``, a hash of everything that affects the counts."""

    version: str
    count: CountFn


def load_counter(name: str, directory: str | None = None) -> TokenCounter:
    """Load a ``.json`` (tokenizers) or ``.model`` (sentencepiece) file from ``directory`` (default ``$TOKENIZER_DIR``).

    The file is only needed on the driver. Special tokens, truncation and padding are disabled.
    """
    path = Path(directory or os.environ["TOKENIZER_DIR"], name)
    backends = {
        ".json": (tokenizers, _tokenizers_counter),
        ".model": (sentencepiece, _sentencepiece_counter),
    }
    if path.suffix not in backends:
        raise ValueError(f"{name} is neither a .json nor a .model file")
    library, build_counter = backends[path.suffix]
    content = path.read_bytes()
    version = hashlib.sha256(
        f"{library.__name__} {library.__version__}\n".encode() + content
    )
    return TokenCounter(version.hexdigest(), build_counter(content))


def _tokenizers_counter(content: bytes) -> CountFn:
    tokenizer = tokenizers.Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def count_batch(texts: list[str]) -> list[int]:
        # Each Spark task gets one core, but by default the library starts a thread per machine core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        return [
            len(encoding)
            for encoding in tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return (
        _with_word_cache(tokenizer, count_batch)
        if _is_plain_byte_level(tokenizer)
        else count_batch
    )


def _is_plain_byte_level(tokenizer: tokenizers.Tokenizer) -> bool:
    """Return whether tokens preserve the input bytes and never span or depend on context across a ``_WORD_END``."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        and (
            isinstance(model, BPE)
            and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        )
        and None not in map(tokenizer.token_to_id, ByteLevel.alphabet())
        and all(
            re.fullmatch("[!-~]+", token.content) and not (token.lstrip or token.rstrip)
            for token in added_tokens
        )
    )


def _with_word_cache(tokenizer: tokenizers.Tokenizer, count_fn: CountFn) -> CountFn:
    """Return an equivalent of ``count_fn`` that sums per-word token counts, memoised within each task."""
    token_lengths = {
        token_id: len(token) for token, token_id in tokenizer.get_vocab().items()
    }
    word_cache, cache_bytes = {}, 0

    def count_with_cache(texts: list[str]) -> list[int]:
        nonlocal word_cache, cache_bytes
        if cache_bytes > _MEMO_BYTES:
            word_cache, cache_bytes = {}, 0
        # Count each text's first and last words separately: they may lack a leading space or have a trailing one.
        words_by_text = [_WORD_END.split(text) for text in texts]
        edge_counts = count_fn(
            [words.pop(0) + (words.pop() if words else "") for words in words_by_text]
        )
        # Encode all uncached words as one string, then assign tokens to words by end offset.
        new_words = [
            word for word in set().union(*words_by_text) if word not in word_cache
        ]
        (encoding,) = tokenizer.encode_batch_fast(
            ["".join(new_words)], add_special_tokens=False
        )
        token_ends, word_ends = np.cumsum(
            [token_lengths[i] for i in encoding.ids]
        ), np.cumsum([len(w.encode()) for w in new_words])
        word_cache.update(
            zip(
                new_words,
                np.diff(
                    np.searchsorted(token_ends, word_ends, side="right"), prepend=0
                ).tolist(),
            )
        )
        cache_bytes += sum(map(len, new_words)) + _MEMO_ENTRY_BYTES * len(new_words)
        return [
            sum(map(word_cache.get, words), edge_count)
            for words, edge_count in zip(words_by_text, edge_counts)
        ]

    return count_with_cache


def _sentencepiece_counter(content: bytes) -> CountFn:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: [len(ids) for ids in processor.encode(texts, num_threads=1)]


def count_tokens(
    docs: DataFrame,
    counter: TokenCounter,
    cache_dir: str,
    normalise: Callable[[Column], Column] = lambda text: text,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``digest`` and ``n_tokens`` for the full normalised text of each row.

    Null text is treated as empty and has no tokens. ``normalise`` can apply further changes, such as normalising line
    endings. The SHA-256 of the result is the join key to the counts in ``cache_dir`` for this tokenizer version. On a
    cache miss, the text with the smallest ``doc_id`` for that digest is encoded and its count is appended to the
    cache. Texts are looked up by id, so heavily duplicated texts do not cause skew.

    Duplicate rows are preserved, and null ids are treated like any other id. An interrupted run is safe to retry.
    """
    spark = docs.sparkSession
    partition_path = f"{cache_dir}/tokenizer={counter.version}"
    texts = docs.select("doc_id", normalise(sanitised_text()).alias("text"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("text", 256)))
    digests = checkpoint_as_parquet(
        texts.select(
            "doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "digest"
        )
    )

    unique_digests = digests.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    cache_misses = checkpoint_as_parquet(
        unique_digests.join(
            _read_cached_counts(spark, partition_path), "digest", "left_anti"
        )
    )
    if not cache_misses.isEmpty():
        uncached_texts = join_nulls_equal(
            texts, cache_misses, ["doc_id", "digest"], "left_semi"
        )
        _compute_token_counts(uncached_texts, counter.count).distinct().write.parquet(
            partition_path, mode="append"
        )
    return join_group_summary(
        digests, _read_cached_counts(spark, partition_path), ["digest"]
    )


def _compute_token_counts(texts: DataFrame, count_fn: CountFn) -> DataFrame:
    def count_chunk(chunk: pa.Array) -> list[pa.Array]:
        dict_array = chunk.dictionary_encode()
        return [
            pa.array(count_fn(dict_array.dictionary.to_pylist())).take(
                dict_array.indices
            )
        ]

    return compute_text_features(
        texts, ["digest"], "n_tokens long", count_chunk, _CHUNK_BYTES
    )


def _read_cached_counts(spark: SparkSession, path: str) -> DataFrame:
    """Read cached counts, deduplicated by digest because concurrent runs may append the same entry."""
    if not exists(spark, path):
        return spark.createDataFrame([], CACHE_SCHEMA).limit(0)
    return (
        spark.read.schema(CACHE_SCHEMA)
        .parquet(path)
        .groupBy("digest")
        .agg(F.min("n_tokens").alias("n_tokens"))
    )
