"""Synthetic documents and helpers for testing the corpus operators."""

import random
from collections import Counter

from pyspark.sql import functions as F

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "digest n_tokens n_bytes content row page key lines cut pos col line_hash node root group block leader kept "
    "component_id n_shingles matches n_words score spans toxic lang_pred rejected pattern draw size copies slot rank "
    "distances license origin turns chat column_0 a.b"
).split() + ["two words"]
SYLLABLES = {
    "en": "th he in er an wh ing ly sh ed".split(),
    "de": "sch ein ung keit ü ß ber pf tz ach".split(),
    "fr": "é eau oi que aux è ç ment eux ê".split(),
    "ru": "ст но то на ен ов ни ра ый щи".split(),
}


def make_documents_df(spark, texts):
    """Create a documents DataFrame from an ID-to-text dict or from (ID, text) pairs."""
    return spark.createDataFrame(
        list(texts.items() if isinstance(texts, dict) else texts),
        "doc_id long, text string",
    )


def with_conflicting_columns(df):
    return df.select(
        "*",
        *(
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def collect_multiset(df, *columns):
    return Counter(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def numbered_words(start: int, stop: int, prefix: str = "w") -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))
