"""Helpers for applying vectorised functions to a text column in size-bounded Arrow batches."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 * 1024 * 1024

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4_000_000


def sanitised_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(F.coalesce("text", F.lit("")))


def map_batches(
    df: DataFrame,
    transform: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Run ``mapInArrow`` on rows with long texts while limiting executor off-heap memory use.

    Spark's batches of up to 64 MB leave buffers of that size allocated in both the JVM and Python. This sets the
    session's batch limit to 4 MB unless one is already configured, and releases unused Arrow memory after each task.
    """
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)

    def transform_and_release(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from transform(batches)
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(transform_and_release, schema)


def compute_text_features(
    df: DataFrame,
    keep_cols: Sequence[str],
    feature_schema: str,
    feature_fn: Callable[[pa.Array], Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return ``keep_cols`` plus the ``feature_schema`` columns that ``feature_fn`` computes from an array of texts."""
    schema = StructType(
        [*df.select(*keep_cols).schema, *StructType.fromDDL(feature_schema)]
    )
    arrow_schema = to_arrow_schema(schema)

    def compute_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, len(keep_cols), chunk_bytes):
            *passthrough, texts = chunk.columns
            yield pa.record_batch(
                [*passthrough, *feature_fn(texts)], schema=arrow_schema
            )

    return map_batches(
        _with_positional_names(df.select(*keep_cols, sanitised_text())),
        compute_features,
        schema,
    )


def filter_texts(
    df: DataFrame,
    predicate: Callable[[pa.Array], np.ndarray],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Keep rows whose text satisfies ``predicate``, without a shuffle. Only invalid UTF-8 bytes are modified."""
    text_index = df.columns.index("text")
    positional_df = _with_positional_names(
        df.withColumn("text", F.make_valid_utf8("text"))
    )

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, text_index, chunk_bytes):
            yield chunk.filter(predicate(chunk.column(text_index).fill_null("")))

    return map_batches(positional_df, filter_batches, positional_df.schema).toDF(
        *df.columns
    )


def _with_positional_names(df: DataFrame) -> DataFrame:
    """Rename columns by position, since ``mapInArrow`` cannot handle duplicate names or names containing dots."""
    return df.toDF(*(f"column_{index}" for index in range(len(df.columns))))


def split_batches(
    batches: Iterator[pa.RecordBatch], text_index: int, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches between rows where the cumulative size of column ``text_index`` crosses a ``chunk_bytes`` multiple."""
    for batch in filter(len, batches):
        chunk_ids = (
            np.cumsum(
                pc.binary_length(batch.column(text_index)).fill_null(0).to_numpy()
            )
            // chunk_bytes
        )
        for start, stop in pairwise(
            [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(batch)]
        ):
            yield batch.slice(start, stop - start)


def group_records_by_text(text_ids: np.ndarray, n_texts: int, **fields) -> pa.Array:
    """Group flat ``fields`` into one list of records per text. ``text_ids`` is each record's text index, ascending."""
    records = pa.StructArray.from_arrays(list(fields.values()), names=list(fields))
    return pa.ListArray.from_arrays(
        np.searchsorted(text_ids, np.arange(n_texts + 1)).astype(np.int32), records
    )
