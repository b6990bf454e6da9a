"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF is trained on texts annotated with toxic spans. If only document-level labels are available, use
``mark_toxic_spans`` to derive the spans first. Offsets are zero-based code point indices, and ``end`` is exclusive.
"""

from collections.abc import Iterator
from math import log
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edpulse.llm.batches import (
    compute_text_features,
    filter_texts,
    group_records_by_text,
    map_batches,
    split_batches,
    sanitised_text,
)
from edpulse.llm.bounded import sample_rows, sample_texts
from edpulse.llm.chain_field import LinearChainCRF, fit_crf, compute_marginals
from edpulse.llm.fitting import minimise_rprop, sigmoid
from edpulse.llm.words import PUNCTUATION_TABLE, flatten_bytes, hash_words, split_words
from edpulse.sources.scratch import checkpoint_as_parquet

MAX_LABELLED_ROWS = 30_000
SAMPLE_BYTES = 3 * 1024 * 1024

_SPANS_SCHEMA = "spans array<struct<start: long, end: long>>"
# Prefix lengths in bytes. Prefixes are features alongside the full word, so inflected forms share features.
_STEM_LENGTHS = (5, 7)
_MAX_CUES = 100_000
# Cue selection thresholds: toxic document frequency, toxic-to-clean density ratio, and log-likelihood ratio.
# Fewer than 1 in 20,000 features reach this log-likelihood ratio by chance.
_MIN_SUPPORT = 3
_MIN_LIFT = 12.0
_MIN_EVIDENCE = 10.0
# Cap on a feature's density within a document, so that one text repeating a word cannot dominate.
_MAX_DENSITY = 0.05


class ToxicityModel(NamedTuple):
    """A CRF tagger and the logistic ``pooling`` weights that aggregate its marginals into a document score."""

    field: LinearChainCRF
    pooling: np.ndarray


class _Tokens(NamedTuple):
    """Tokens for a batch of texts. Token ``i`` belongs to text ``owners[i]`` and has ``features[:, codes[i]]``."""

    features: np.ndarray
    codes: np.ndarray
    bounds: np.ndarray
    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def mark_toxic_spans(
    docs: DataFrame, labels: DataFrame, max_rows: int = MAX_LABELLED_ROWS
) -> DataFrame:
    """Build examples (``text``, ``toxic``, ``spans``) from up to ``max_rows`` ``labels`` (``doc_id``, ``toxic``).

    In toxic documents, a token is tagged if its word or stem is significantly associated with the toxic class. Null
    ids and labels are ignored. Ids and texts are deduplicated and count as toxic if any of their labels is non-zero.
    """
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    sampled_labels = sample_rows(
        valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), max_rows
    )
    texts = docs.select("doc_id", sanitised_text().alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    examples = checkpoint_as_parquet(
        texts.groupBy("text").agg(F.max("toxic").alias("toxic"))
    )
    toxic_docs = examples.filter("toxic")
    clean_docs = examples.filter("NOT toxic")
    cues = _select_toxic_cues(toxic_docs, clean_docs)
    annotated_docs = compute_text_features(
        toxic_docs,
        ["text", "toxic"],
        _SPANS_SCHEMA,
        lambda chunk: [_find_cue_spans(chunk, cues)],
    )
    return annotated_docs.unionByName(clean_docs, allowMissingColumns=True)


def fit_toxicity_model(
    examples: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> ToxicityModel:
    """Fit a model on ``text``, ``toxic`` and ``spans``, sampling up to ``sample_bytes`` of whole texts per class.

    A token is toxic if it overlaps any of the ``spans`` (``start``, ``end``). Null spans and examples without a label
    or text are ignored. If there are no examples, the model scores every text 0.5.
    """
    examples = examples.select(
        sanitised_text().alias("text"), F.col("toxic").cast("boolean"), "spans"
    )
    sample, class_counts = sample_texts(examples, "toxic", sample_bytes)
    tokens = _tokenise(pa.array([row.text for row in sample], pa.string()))
    tags = np.zeros(len(tokens.codes), bool)
    for row, start, stop in zip(sample, tokens.bounds, tokens.bounds[1:]):
        starts = tokens.starts[start:stop]
        ends = tokens.ends[start:stop]
        doc_tags = tags[start:stop]
        for span in row.spans or ():
            if span and None not in (span.start, span.end):
                doc_tags[
                    np.searchsorted(ends, span.start, side="right") : np.searchsorted(
                        starts, span.end
                    )
                ] = True
    crf = fit_crf(tokens.features, tokens.codes, tokens.bounds, tags)

    # The sample is class-balanced, so reweight it to restore the original class distribution.
    labels = np.array([row.toxic for row in sample], bool)
    sample_weights = np.zeros(len(sample))
    for label in set(labels.tolist()):
        sample_weights[labels == label] = class_counts[label] / np.count_nonzero(
            labels == label
        )
    doc_features = _pool_token_scores(tokens, _score_tokens(tokens, crf))

    def compute_gradient(coefficients: np.ndarray) -> np.ndarray:
        return (
            sample_weights * (sigmoid(doc_features @ coefficients) - labels)
        ) @ doc_features + 0.01 * coefficients

    return ToxicityModel(
        crf,
        minimise_rprop(compute_gradient, np.zeros(doc_features.shape[1]), steps=300),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id``, the document-level toxicity probability ``score``, and the toxic ``spans``.

    A span is a run of tokens with marginal probability above 0.5. Null or empty text has no spans and scores like any
    text without toxic tokens. Each input row produces one output row, including duplicates and null ids.
    """

    def score_chunk(chunk: pa.Array) -> list:
        tokens = _tokenise(chunk)
        marginals = _score_tokens(tokens, model.field)
        return [
            sigmoid(_pool_token_scores(tokens, marginals) @ model.pooling),
            _extract_spans(tokens, marginals > 0.5),
        ]

    return compute_text_features(
        docs, ["doc_id"], f"score double, {_SPANS_SCHEMA}", score_chunk
    )


def _tokenise(texts: pa.Array) -> _Tokens:
    """Split texts into lowercase runs of Unicode letters, marks and digits."""
    # Both steps map code points one-to-one, so offsets still refer to the original text.
    texts = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\pL\pM\pN\x00-\x7F]", " ")
    )
    words = split_words(texts, PUNCTUATION_TABLE)
    data, text_offsets = flatten_bytes(texts)
    char_offsets = np.zeros(len(data) + 1, np.int32)
    np.cumsum(data >> 6 != 0b10, out=char_offsets[1:])
    text_indices = np.repeat(np.arange(len(texts)), np.diff(words.bounds))
    text_starts = char_offsets[text_offsets].astype(np.int64)[text_indices]
    starts = char_offsets[words.first_bytes] - text_starts
    ends = char_offsets[words.end_bytes] - text_starts
    return _Tokens(
        hash_words(words.vocabulary, _STEM_LENGTHS).view(np.int64),
        words.codes,
        words.bounds,
        text_indices,
        starts,
        ends,
    )


def _score_tokens(tokens: _Tokens, crf: LinearChainCRF) -> np.ndarray:
    return compute_marginals(
        crf.scores(tokens.features)[tokens.codes], tokens.bounds, crf.bond
    )[0]


def _pool_token_scores(tokens: _Tokens, marginals: np.ndarray) -> np.ndarray:
    """Return per-text features: an intercept and the log-scaled count and percentage of toxic tokens.

    Marginals are squared so that tiny probabilities in a very long clean text do not add up to a false positive.
    """
    lengths = np.diff(tokens.bounds)
    toxic_counts = np.bincount(tokens.owners, marginals**2, len(lengths))
    return np.column_stack(
        [
            np.ones(len(lengths)),
            np.log1p(toxic_counts),
            np.log1p(100 * toxic_counts / np.maximum(lengths, 1)),
        ]
    )


def _extract_spans(tokens: _Tokens, is_tagged: np.ndarray) -> pa.Array:
    """Merge consecutive tagged tokens into spans within each text."""
    continues_span = np.zeros(len(is_tagged) + 1, bool)
    continues_span[1:-1] = is_tagged[1:] & is_tagged[:-1]
    continues_span[tokens.bounds] = False
    first_tokens = np.flatnonzero(is_tagged & ~continues_span[:-1])
    last_tokens = np.flatnonzero(is_tagged & ~continues_span[1:])
    n_texts = len(tokens.bounds) - 1
    return group_records_by_text(
        tokens.owners[first_tokens],
        n_texts,
        start=tokens.starts[first_tokens],
        end=tokens.ends[last_tokens],
    )


def _find_cue_spans(texts: pa.Array, cues: np.ndarray) -> pa.Array:
    tokens = _tokenise(texts)
    return _extract_spans(
        tokens, np.isin(tokens.features, cues).any(axis=0)[tokens.codes]
    )


def _select_toxic_cues(toxic_docs: DataFrame, clean_docs: DataFrame) -> np.ndarray:
    """Return the hashes of the features that distinguish toxic documents from clean ones.

    A second pass over toxic documents with no matching cue picks up vocabulary from less common languages.
    """
    n_toxic = toxic_docs.count()
    n_clean = clean_docs.count()
    if not n_clean:
        return np.empty(0, np.int64)
    clean_stats = checkpoint_as_parquet(_document_frequencies(clean_docs, "clean"))

    def select_cues(docs: DataFrame) -> np.ndarray:
        n_docs = docs.count()
        toxic_freq = F.col("toxic")
        clean_freq = F.zeroifnull("clean")
        if n_docs < _MIN_SUPPORT:
            return np.empty(0, np.int64)

        def compute_llr_term(count: Column, total: int) -> Column:
            proportion = F.greatest(count, F.lit(1)) / (toxic_freq + clean_freq)
            return count * (F.log(proportion) - log(total / (n_docs + n_clean)))

        log_likelihood_ratio = compute_llr_term(toxic_freq, n_docs) + compute_llr_term(
            clean_freq, n_clean
        )
        stats = (
            _document_frequencies(docs, "toxic")
            .filter(toxic_freq >= _MIN_SUPPORT)
            .join(clean_stats, "feature", "left")
        )
        has_min_lift = (
            F.col("toxic_density") / n_toxic
            >= _MIN_LIFT * F.zeroifnull("clean_density") / n_clean
        )
        candidates = stats.filter(
            has_min_lift & (log_likelihood_ratio >= _MIN_EVIDENCE)
        )
        top_cues = candidates.orderBy(log_likelihood_ratio.desc(), "feature").limit(
            _MAX_CUES
        )
        return np.array([row.feature for row in top_cues.collect()], np.int64)

    common_cues = select_cues(toxic_docs)
    unmatched_docs = filter_texts(
        toxic_docs,
        lambda chunk: _find_cue_spans(chunk, common_cues).value_lengths().to_numpy()
        == 0,
    )
    return np.union1d(common_cues, select_cues(checkpoint_as_parquet(unmatched_docs)))


def _document_frequencies(docs: DataFrame, output_col: str) -> DataFrame:
    """Return the document frequency and summed per-document density of each ``feature``, pre-aggregating by chunk."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, 0):
            tokens = _tokenise(chunk["text"])
            for hashes in tokens.features:
                features, inverse = np.unique(hashes, return_inverse=True)
                pair_keys, term_counts = np.unique(
                    inverse[tokens.codes] * len(chunk) + tokens.owners,
                    return_counts=True,
                )
                feature_indices, text_indices = np.divmod(pair_keys, len(chunk))
                density = np.bincount(
                    feature_indices,
                    np.minimum(
                        term_counts / np.diff(tokens.bounds)[text_indices], _MAX_DENSITY
                    ),
                )
                yield pa.record_batch(
                    {
                        "feature": features,
                        "n": np.bincount(feature_indices),
                        "density": density.astype(float),
                    }
                )

    partial_counts = map_batches(
        docs.select("text"), count_features, "feature long, n long, density double"
    )
    return partial_counts.groupBy("feature").agg(
        F.sum("n").alias(output_col), F.sum("density").alias(f"{output_col}_density")
    )
