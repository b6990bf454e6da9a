"""Language identification using a linear softmax classifier over averaged embeddings of hashed subwords.

Spark draws a bounded sample per language and classifies the corpus. Training uses stochastic gradient descent (SGD).
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from edpulse.llm.batches import compute_text_features, filter_texts, sanitised_text
from edpulse.llm.bounded import sample_texts
from edpulse.llm.fitting import minimise_rprop, softmax
from edpulse.llm.words import build_translation_table

UNDETERMINED = "und"
SAMPLE_BYTES = 1024 * 1024
MIN_CONFIDENCE = 0.65

_BUCKET_BITS = 17
_EMBEDDING_DIM = 16
_STEPS_PER_LANGUAGE = 8000
_LEARNING_RATE = 0.5
_CALIBRATION_SNIPPETS = 1000
_SNIPPET_BYTES = (4, 512)
_CHUNK_BYTES = 4096
_LETTER_TABLE = build_translation_table(
    lambda char: char.isascii() and not char.isalpha()
)
# Masks that keep the first two, three and four bytes of a little-endian window.
_SUBWORD_MASKS = np.array([[0xFFFF], [0xFFFFFF], [0xFFFFFFFF]], np.uint32)
# The odd number nearest to 2^32 divided by the golden ratio, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint32(0x9E3779B9)


class LanguageModel(NamedTuple):
    """A fitted language identification model.

    The last column of ``embeddings`` flags the buckets seen in training, so its mean over a text is the fraction of
    known subwords, which is compared with ``min_familiarity``.
    """

    languages: list[str]
    embeddings: np.ndarray
    classifier: np.ndarray
    temperature: np.ndarray
    log_priors: np.ndarray
    min_familiarity: float


def fit_language_model(
    docs: DataFrame, sample_bytes: int = SAMPLE_BYTES, seed: int = 0
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling whole documents up to ``sample_bytes`` per language.

    A fifth of the sample is held out to calibrate rejection: it sets the softmax temperature as a function of text
    length, and the fraction of known subwords below which a text is considered to be in an unknown language.
    Rows with no language or no letters are ignored, and texts are deduplicated. Training is deterministic.
    """
    examples = docs.select("lang", sanitised_text().alias("text")).filter(
        r"text RLIKE '\\p{L}'"
    )
    sample, counts = sample_texts(examples, "lang", sample_bytes)
    texts_by_language: dict[str, list[bytes]] = {}
    for row, text in zip(
        sample, _normalise_texts(pa.array([row.text for row in sample], pa.string()))
    ):
        texts_by_language.setdefault(row.lang, []).append(text)
    train_texts = [
        b"".join(texts[len(texts) // 5 :]) for texts in texts_by_language.values()
    ]
    holdout_texts = [
        b"".join(texts[: len(texts) // 5] or texts)
        for texts in texts_by_language.values()
    ]

    rng = np.random.default_rng(seed)
    embeddings, classifier = _train_sgd(train_texts, rng)
    return LanguageModel(
        list(texts_by_language),
        embeddings,
        classifier,
        (
            _fit_temperature(holdout_texts, embeddings, classifier, rng)
            if texts_by_language
            else np.zeros(2)
        ),
        np.log([counts[language] for language in texts_by_language]),
        min((_embed(text, embeddings)[-1] / 2 for text in holdout_texts), default=0.0),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Predict the most likely language of each document from its full text.

    Returns ``doc_id``, ``lang_pred``, its calibrated probability ``score``, and ``rejected``, with one row per input
    row regardless of ids or duplicates. Ties go to the language that sorts first.

    A text is rejected if its score is below ``min_confidence`` or too few of its subwords were seen in training.
    A text that is null or has no letters is labelled ``und``, scores 0 and is rejected. If the model has no languages,
    all other texts are also labelled ``und`` but are not rejected.
    """
    fields = "lang_pred string, score double, rejected boolean"
    return compute_text_features(
        docs, ["doc_id"], fields, lambda texts: _classify(texts, model, min_confidence)
    )


def remove_rejected(
    docs: DataFrame, model: LanguageModel, min_confidence: float = MIN_CONFIDENCE
) -> DataFrame:
    """Drop the rows that ``identify_language`` rejects."""
    return filter_texts(docs, lambda texts: ~_classify(texts, model, min_confidence)[2])


def _classify(
    texts: pa.Array, model: LanguageModel, min_confidence: float
) -> tuple[np.ndarray, ...]:
    has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(zero_copy_only=False)
    if not model.languages:
        return np.full(len(texts), UNDETERMINED), np.zeros(len(texts)), ~has_letter
    normalised_texts = _normalise_texts(texts)
    means = np.array([_embed(text, model.embeddings) for text in normalised_texts])
    inverse_temperature = np.exp(_length_features(normalised_texts) @ model.temperature)
    probabilities = softmax(
        inverse_temperature[:, None] * (means[:, :-1] @ model.classifier)
        + model.log_priors
    )
    predictions = np.where(
        has_letter,
        np.array(model.languages)[probabilities.argmax(axis=1)],
        UNDETERMINED,
    )
    scores = np.where(has_letter, probabilities.max(axis=1), 0.0)
    return (
        predictions,
        scores,
        ~has_letter
        | (scores < min_confidence)
        | (means[:, -1] < model.min_familiarity),
    )


def _normalise_texts(texts: pa.Array) -> list[bytes]:
    """Normalise each text to lowercase runs of letters, each preceded by a single space."""
    lowered = pc.utf8_lower(
        pc.replace_substring_regex(texts, r"[^\pL\pM\x00-\x7F]", " ")
    )
    return [
        b" " + b" ".join(text.translate(_LETTER_TABLE).split())
        for text in lowered.cast(pa.large_binary()).to_pylist()
    ]


def _hash_subwords(text: bytes, start: int, length: int) -> np.ndarray:
    """Return the hash buckets of the subwords that begin in ``text[start : start + length]``."""
    length = min(length, len(text) - start)
    windows = np.ndarray(
        length, "<u4", text[start : start + length + 3] + b"   ", strides=1
    ).copy()
    return (
        (windows & _SUBWORD_MASKS) * _HASH_MULTIPLIER >> np.uint32(32 - _BUCKET_BITS)
    ).ravel()


def _embed(text: bytes, embeddings: np.ndarray) -> np.ndarray:
    """Return the mean subword embedding, summing in chunks to bound memory use on long texts."""
    total = np.zeros(embeddings.shape[1])
    for start in range(0, len(text), _CHUNK_BYTES):
        total += np.einsum(
            "ij->j", embeddings.take(_hash_subwords(text, start, _CHUNK_BYTES), axis=0)
        )
    return total / (len(text) * len(_SUBWORD_MASKS))


def _sample_snippets(
    texts: list[bytes], n_per_language: int, rng: np.random.Generator
) -> tuple[list[bytes], np.ndarray]:
    """Sample labelled snippets, round-robin across languages.

    Snippets range from a word to a paragraph in length, because whole texts would be too easy to classify.
    """
    labels = np.tile(np.arange(len(texts)), n_per_language)
    lengths = np.exp(rng.uniform(*np.log(_SNIPPET_BYTES), len(labels))).astype(int)
    max_starts = np.array([len(text) for text in texts], int)[labels] - lengths
    starts = rng.integers(np.maximum(max_starts, 0) + 1)
    return [
        texts[label][start : start + length]
        for label, start, length in zip(labels, starts, lengths)
    ], labels


def _train_sgd(
    texts: list[bytes], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise cross-entropy with SGD, using one snippet per step and a linearly decaying learning rate."""
    embeddings = np.zeros((2**_BUCKET_BITS, _EMBEDDING_DIM), np.float32)
    vectors = embeddings[:, :-1]
    seen = embeddings[:, -1]
    classifier = rng.normal(size=(vectors.shape[1], len(texts)))
    snippets, labels = _sample_snippets(texts, _STEPS_PER_LANGUAGE, rng)
    for snippet, label, learning_rate in zip(
        snippets, labels, np.linspace(_LEARNING_RATE, 0, len(labels))
    ):
        buckets, counts = np.unique(
            _hash_subwords(snippet, 0, len(snippet)), return_counts=True
        )
        frequencies = counts / counts.sum()
        mean = frequencies @ vectors[buckets]
        error = softmax(mean @ classifier)
        error[label] -= 1
        vectors[buckets] -= learning_rate * np.outer(frequencies, classifier @ error)
        classifier -= learning_rate * np.outer(mean, error)
        seen[buckets] = 1
    return embeddings, classifier


def _length_features(texts: list[bytes]) -> np.ndarray:
    """Return the features for the linear model of log inverse temperature, which plateaus for long texts."""
    return np.array([[1.0, len(text) ** -0.5] for text in texts])


def _fit_temperature(
    texts: list[bytes],
    embeddings: np.ndarray,
    classifier: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    snippets, labels = _sample_snippets(texts, _CALIBRATION_SNIPPETS, rng)
    logits = (
        np.array([_embed(snippet, embeddings)[:-1] for snippet in snippets])
        @ classifier
    )
    features = _length_features(snippets)
    one_hot_labels = np.eye(len(texts))[labels]

    def compute_gradient(temperature: np.ndarray) -> np.ndarray:
        scaled_logits = np.exp(features @ temperature)[:, None] * logits
        return ((softmax(scaled_logits) - one_hot_labels) * scaled_logits).sum(
            axis=1
        ) @ features + temperature

    return minimise_rprop(compute_gradient, np.zeros(2), steps=60)
