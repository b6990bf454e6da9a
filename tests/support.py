"""Helpers for building test inputs and comparing results. All test patients, staff and log lines are synthetic."""

import json
import uuid
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edpulse.sources.schemas import EXPORTS, STAY_VERSIONS
from edpulse.sources.scratch import scratch_folder

parse_ts = datetime.fromisoformat


def make_arrow_table(rows, schema):
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )


def make_df(spark, schema, rows):
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def export(spark, name, rows):
    return make_df(spark, EXPORTS[name], rows)


def write_exports(folder, **tables):
    """Write all six exports as Parquet, using an empty table for any that are omitted."""
    Path(folder).mkdir(exist_ok=True)
    for name, schema in EXPORTS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), f"{folder}/{name}.parquet"
        )
    return str(folder)


def result_line(norec, logged_at, visit_id, payload, user="jdoe"):
    """Build a journal row that records ``payload`` for a visit."""
    return (
        norec,
        f"{parse_ts(logged_at):%Y%m%d%H%M}{user}@pc1 ENR_RESULTAT {visit_id} {payload}",
    )


def entry_line(norec, entered, visit_id):
    return result_line(
        norec, entered, visit_id, f"DATERDV:{parse_ts(entered):%Y%m%d%H%M%S}"
    )


def registry_row(entered, visit_id, ist):
    day = f"{parse_ts(entered):%d/%m/%Y}"
    time = f"{parse_ts(entered):%H:%M}"
    return (
        visit_id.partition("-")[0].zfill(9),
        visit_id,
        ist,
        f"E{ist}",
        day,
        time,
        f"{day} {time}",
    )


def version_row(ist, entered, ingested_at="2024-09-01", **columns):
    """Build a stay version row. Timestamps may be passed as ISO strings."""
    row = {
        "ist": ist,
        "site_uf": "A",
        "dt_daterdv": entered,
        "ingested_at": parse_ts(ingested_at),
        "ingest_run_id": "run",
    }
    row |= {"is_finish": False, "has_dp": False, "has_ccmu": False} | columns
    row |= {
        name: parse_ts(value)
        for name, value in row.items()
        if name.startswith("dt_") and isinstance(value, str)
    }
    return tuple(row.get(name) for name in STAY_VERSIONS.names)


def collect_multiset(df, *columns):
    """Collect rows into a multiset of tuples, or of scalars for a single column."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(row) == 1 else tuple(row) for row in rows)


def assert_rows(df, columns, expected):
    assert collect_multiset(df, *columns.split()) == Counter(expected)


def run_sql(folder, sql):
    with duckdb.connect() as connection:
        for name in EXPORTS:
            connection.sql(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual, expected):
    """Assert that column names, types and rows match, ignoring row order and floating-point rounding error."""
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    float_cols = [f.name for f in expected.schema if pa.types.is_floating(f.type)]
    exact_cols = [name for name in expected.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    assert actual.num_rows == expected.num_rows
    if not all(actual[name].equals(expected[name]) for name in exact_cols):
        # Comparing row by row is slow, but reports the first mismatch.
        for actual_row, expected_row in zip(
            actual.select(exact_cols).to_pylist(),
            expected.select(exact_cols).to_pylist(),
        ):
            assert actual_row == expected_row
    for name in float_cols:
        assert actual[name].null_count == expected[name].null_count, name
        np.testing.assert_allclose(
            actual[name].to_numpy(), expected[name].to_numpy(), 1e-9, 1e-9, err_msg=name
        )


def data_files(folder):
    """Map each Parquet file under ``folder`` to its modification time, so tests can detect rewrites."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def get_executed_plan(df):
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class ExecutionMetrics:
    """Spark listener events and task metrics captured in a ``recorded`` block."""

    def __init__(self):
        self.events = []

    @property
    def tasks(self):
        return [
            event for event in self.events if event["Event"] == "SparkListenerTaskEnd"
        ]

    @property
    def rows_read(self):
        return sum(self.metric("Scan parquet", "number of output rows"))

    @property
    def rows_written(self):
        return sum(
            task["Task Metrics"]["Output Metrics"]["Records Written"]
            for task in self.tasks
        )

    def metric(self, node_name, metric_name, mentioning=""):
        """Return per-task updates to a metric for ``node_name`` plan nodes whose description contains ``mentioning``."""
        accumulator_ids, nodes = set(), [
            event["sparkPlanInfo"] for event in self.events if "sparkPlanInfo" in event
        ]
        for node in nodes:
            nodes += node["children"]
            if (
                node["nodeName"].startswith(node_name)
                and mentioning in node["simpleString"]
            ):
                accumulator_ids |= {
                    metric["accumulatorId"]
                    for metric in node["metrics"]
                    if metric["name"] == metric_name
                }
        updates = [
            (entry["ID"], entry["Update"])
            for task in self.tasks
            for entry in task["Task Info"]["Accumulables"]
        ]
        return [
            int(update)
            for accumulator_id, update in updates
            if accumulator_id in accumulator_ids
        ]


@contextmanager
def recorded(spark):
    """Capture Spark's event log during a block. The yielded ``ExecutionMetrics`` is populated on exit."""
    sc = spark._jsc.sc()
    jvm = spark._jvm
    log_dir = scratch_folder(spark, "events")
    metrics = ExecutionMetrics()
    conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    log_name = uuid.uuid4().hex
    attempt_id = jvm.scala.Option.empty()
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, attempt_id, jvm.java.net.URI(log_dir), conf, sc.hadoopConfiguration()
    )
    sc.listenerBus().waitUntilEmpty()
    listener.start()
    sc.addSparkListener(listener)
    try:
        yield metrics
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    metrics.events = [
        json.loads(line)
        for line in Path(log_dir.removeprefix("file:"), log_name).open()
    ]
