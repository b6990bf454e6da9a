"""Parquet tables with partition-level writes."""

import dataclasses
import heapq
import logging
import reprlib
from collections.abc import Callable, Collection, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial
from math import ceil
from typing import Any
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StructType

from edpulse.functions.columns import union_all
from edpulse.sources import files
from edpulse.sources.schemas import conform_to_schema, empty_dataframe

log = logging.getLogger(__name__)

Report = dict[str, Any]
Transform = Callable[[DataFrame], DataFrame]

FILE_BYTES = 128 * 1024 * 1024

# Even at its fastest level, Zstandard compresses log text much better than Spark's default codec.
COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Check up to this many partition paths individually, so that small writes never list a huge table.
_MAX_PROBES = 24

# A sorted file of this size fills its own Parquet pages, so page skipping still works after it is merged with others.
_SORTED_RUN_BYTES = 512 * 1024

_MAX_CONCURRENT_MERGES = 64


@dataclass(frozen=True)
class Table:
    """A directory of Parquet files with a declared schema and one partition column.

    Every write returns a report: the number of ``rows`` written, the affected ``partitions``, and the number of
    rows ``left_out`` because their partition value is null. Rows are shuffled by partition to avoid small files,
    unless ``clustered`` indicates that each task already holds few partitions. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: str
    sort_by: tuple[str, ...] = ()

    def partitions(self, candidates: Collection | None = None) -> list:
        """Return the partition values that have a directory, optionally limited to ``candidates``."""
        if candidates is not None and len(candidates) <= _MAX_PROBES:
            return sorted(
                value
                for value in set(candidates)
                if files.exists(self.spark, self._folder(value))
            )
        prefix = f"{self.partition_by}="
        convert = (
            int
            if isinstance(self.schema[self.partition_by].dataType, IntegralType)
            else str
        )
        names = files.list_names(self.spark, self.path)
        existing = (
            convert(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        )
        return sorted(
            value for value in existing if candidates is None or value in candidates
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the given partitions, or the whole table. A missing table or partition reads as empty.

        Only the requested partition directories are listed. After an interrupted ``rewrite``, this returns
        the committed rows, whether they are still staged or have already been moved into place.
        """
        pending = files.read_json(self.spark, self._pending)
        if not pending:
            return self._stored(partitions)
        staged_df = dataclasses.replace(self, path=pending["staged"])._stored(
            partitions
        )
        if not pending.get("cleared"):
            partitions = set(self.partitions(partitions)) - set(pending["partitions"])
        return self._stored(partitions).unionByName(staged_df)

    def data_files(self, partitions: Collection | None = None) -> set[str]:
        """Return the URIs of the files that ``read`` scans. Files added by an ``append`` contain exactly its rows."""
        return set(self.read(partitions).inputFiles())

    def read_files(self, uris: Collection[str]) -> DataFrame:
        """Read a subset of the files returned by ``data_files``."""
        return self._load([unquote(uri) for uri in sorted(uris)])

    def append(self, rows: DataFrame, *, clustered: bool = False) -> Report:
        """Append rows to the table."""
        self.recover()
        return self._write(self._arranged(rows, clustered), self.path, "append")

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection | None = None,
        *,
        clustered: bool = False,
        **metrics: Column,
    ) -> Report:
        """Overwrite ``partitions``, or the whole table, with ``rows``.

        ``rows`` must belong to those partitions. A target partition that receives no rows is truncated, and all
        other partitions are untouched. ``metrics`` are additional aggregates to report, computed in the same pass.
        """
        self.recover()
        return self._overwrite(self._arranged(rows, clustered), partitions, **metrics)

    def rewrite(self, partitions: Collection, transform: Transform) -> Report:
        """Rewrite partitions by applying ``transform`` to their rows, without data loss if interrupted.

        The new data is written to a staging directory first. From then on ``read`` returns it, and the next
        write finishes moving any remaining files into place.
        """
        self.recover()
        transformed_df = self._arranged(transform(self.read(partitions)))
        return self._swap(
            partial(self._write, transformed_df, mode="append"), partitions
        )

    def compact(
        self,
        partitions: Collection | None = None,
        file_bytes: int = FILE_BYTES,
        transform: Transform | None = None,
    ) -> Report:
        """Compact partitions into files of about ``file_bytes``, with the same crash safety as ``rewrite``.

        A partition is skipped if its files average at least about half that size and none exceeds twice that size.
        Small files are merged without a shuffle. Splitting a large file or applying ``transform`` requires one.
        """
        self.recover()
        range_keys, repartitioned, file_groups = (
            [*self.sort_by, F.xxhash64(*self.schema.names)],
            {},
            [],
        )
        for value in self.partitions(partitions):
            sizes = files.get_data_file_sizes(self.spark, self._folder(value))
            total_bytes, has_oversized_file = (
                sum(sizes.values()),
                max(sizes.values(), default=0) > 2 * file_bytes,
            )
            if (
                len(sizes) <= ceil(2 * total_bytes / file_bytes)
                and not has_oversized_file
            ):
                continue
            if has_oversized_file or transform:
                df = transform(self.read([value])) if transform else self.read([value])
                repartitioned[value] = df.repartitionByRange(
                    ceil(total_bytes / file_bytes), *range_keys
                )
            else:
                file_groups += [
                    (value, group)
                    for group in _bin_pack_files(sizes, ceil(total_bytes / file_bytes))
                ]
        partitions_to_compact = sorted(
            {*repartitioned, *(value for value, _ in file_groups)}
        )
        if not partitions_to_compact:
            return {"rows": 0, "left_out": 0, "partitions": []}

        def write_staged(path: str) -> Report:
            n_rows = dataclasses.replace(self, path=path)._join_files(file_groups)
            if repartitioned:
                n_rows += self._write(
                    conform_to_schema(union_all(repartitioned.values()), self.schema),
                    path,
                    "append",
                )["rows"]
            return {"rows": n_rows, "left_out": 0, "partitions": partitions_to_compact}

        return self._swap(write_staged, partitions_to_compact)

    def recover(self) -> None:
        """Complete any interrupted rewrite by moving its staged files into the table."""
        pending = files.read_json(self.spark, self._pending)
        if not pending:
            return
        if not pending.get("cleared"):
            for value in self.partitions(pending["partitions"]):
                self._empty(value)
            files.write_json(self.spark, self._pending, pending | {"cleared": True})
        staging_table = dataclasses.replace(self, path=pending["staged"])
        for value in staging_table.partitions():
            files.publish_files(
                self.spark, staging_table._folder(value), self._folder(value)
            )
        files.write_json(self.spark, self._pending, None)

    def file_sizes(self, partition: Any) -> list[int]:
        """Return the size in bytes of each data file in a partition."""
        return list(
            files.get_data_file_sizes(self.spark, self._folder(partition)).values()
        )

    def partitions_of(self, rows: DataFrame) -> list:
        """Return the distinct partition values in ``rows``."""
        return sorted(rows.agg(F.collect_set(self.partition_by)).first()[0])

    @property
    def _pending(self) -> str:
        return f"{self.path}/_staging/pending.json"

    def _folder(self, value: Any) -> str:
        return f"{self.path}/{self.partition_by}={value}"

    def _stored(self, partitions: Collection | None) -> DataFrame:
        if partitions is None:
            paths = [self.path] if files.exists(self.spark, self.path) else []
        else:
            paths = [self._folder(value) for value in self.partitions(partitions)]
        return self._load(paths)

    def _load(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self.spark, self.schema)
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def _arranged(self, rows: DataFrame, clustered: bool = False) -> DataFrame:
        rows = conform_to_schema(rows, self.schema)
        # Unlike repartition, rebalance splits a skewed partition across as many tasks as its size requires.
        return rows if clustered else rows.hint("rebalance", self.partition_by)

    def _overwrite(
        self, rows: DataFrame, partitions: Collection | None, **metrics: Column
    ) -> Report:
        existing = self.partitions(partitions)
        report = self._write(rows, self.path, "overwrite", **metrics)
        for value in set(existing) - set(report["partitions"]):
            self._empty(value)
        return report

    def _join_files(self, file_groups: list[tuple[Any, dict[str, int]]]) -> int:
        """Concurrently merge each file group into one file in its partition, and return the total row count."""
        data_schema = StructType(
            [field for field in self.schema if field.name != self.partition_by]
        )

        def merge_group(value: Any, sizes: dict[str, int]) -> int:
            df = (
                self.spark.read.schema(data_schema)
                .parquet(*sizes)
                .select(data_schema.names)
                .coalesce(1)
            )
            if self.sort_by and sum(sizes.values()) < len(sizes) * _SORTED_RUN_BYTES:
                df = df.sortWithinPartitions(*self.sort_by)
            df, observation = _observe_metrics(df, {"rows": F.count("*")})
            # Concurrent write jobs cannot share an output directory.
            temp_dir = files.ManagedFolder(self.spark, self.path, "draft")
            df.write.options(**COMPRESSION).parquet(temp_dir.path, mode="append")
            files.publish_files(self.spark, temp_dir.path, self._folder(value))
            temp_dir.remove()
            return observation.get["rows"]

        inherit_properties = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(_MAX_CONCURRENT_MERGES) as pool:
            futures = [
                pool.submit(inherit_properties(merge_group), *group)
                for group in file_groups
            ]
        return sum(future.result() for future in futures)

    def _swap(
        self, write_staged: Callable[[str], Report], partitions: Collection
    ) -> Report:
        staging_dir = files.ManagedFolder(
            self.spark, f"{self.path}/_staging", "rewrite"
        )
        report = write_staged(staging_dir.path)
        files.write_json(
            self.spark,
            self._pending,
            {"staged": staging_dir.path, "partitions": list(partitions)},
        )
        self.recover()
        staging_dir.remove()
        return report

    def _empty(self, value: Any) -> None:
        # A partitioned write of zero rows creates no file, whereas an unpartitioned write would create an empty one.
        writer = empty_dataframe(self.spark, self.schema).write.option(
            "partitionOverwriteMode", "static"
        )
        writer.parquet(
            self._folder(value), mode="overwrite", partitionBy=self.partition_by
        )

    def _write(
        self, rows: DataFrame, path: str, mode: str, **metrics: Column
    ) -> Report:
        partition_col = F.col(self.partition_by)
        base_metrics = {
            "rows": F.count(partition_col),
            "left_out": F.count_if(partition_col.isNull()),
            "partitions": F.sort_array(F.collect_set(partition_col)),
        }
        rows, observation = _observe_metrics(rows, base_metrics | metrics)
        (
            rows.filter(partition_col.isNotNull())
            .sortWithinPartitions(partition_col, *self.sort_by)
            .write.options(**COMPRESSION)
            .option("partitionOverwriteMode", "dynamic")
            .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false")
            .parquet(path, mode=mode, partitionBy=self.partition_by)
        )
        return _build_write_report(path, observation)


@dataclass(frozen=True)
class UnpartitionedTable:
    """An unpartitioned Parquet table with no schema enforcement."""

    spark: SparkSession
    path: str

    def read(self) -> DataFrame:
        """Read the whole table."""
        return self.spark.read.parquet(self.path)

    def append(self, rows: DataFrame, **metrics: Column) -> Report:
        """Append rows to the table, reporting the row count and any additional aggregates in ``metrics``."""
        return self._write(rows, "append", metrics)

    def replace(self, rows: DataFrame) -> Report:
        """Overwrite the table with ``rows``."""
        return self._write(rows, "overwrite", {})

    def _write(
        self, rows: DataFrame, mode: str, metrics: Mapping[str, Column]
    ) -> Report:
        rows, observation = _observe_metrics(rows, {"rows": F.count("*"), **metrics})
        rows.write.parquet(self.path, mode=mode)
        return _build_write_report(self.path, observation)


def _bin_pack_files(sizes: Mapping[str, int], n_bins: int) -> list[dict[str, int]]:
    """Pack files into at most ``n_bins`` bins, largest first, assigning each to the bin with the fewest bytes."""
    bins = [{} for _ in range(n_bins)]
    heap = [(0, index) for index in range(n_bins)]
    for path in sorted(sizes, key=sizes.get, reverse=True):
        bin_bytes, index = heap[0]
        bins[index][path] = sizes[path]
        heapq.heapreplace(heap, (bin_bytes + sizes[path], index))
    return [group for group in bins if group]


def _observe_metrics(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def _build_write_report(path: str, observation: Observation) -> Report:
    report = dict(observation.get)
    log.info(
        "wrote %s: %s",
        path,
        ", ".join(f"{name}={reprlib.repr(value)}" for name, value in report.items()),
    )
    return report
