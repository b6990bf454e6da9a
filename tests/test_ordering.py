"""Tests that the segmented operators match standard window functions over the whole group."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from edpulse.operators import ordering
from tests.support import assert_rows, collect_multiset, make_df, settings


@pytest.fixture(autouse=True)
def many_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


def test_adjacent_rows_match_lag_and_lead_across_segments(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot", "hot", None, str(row_id)]), rng.randint(0, 300), row_id)
        for row_id in range(300)
    ]
    rows = make_df(spark, "key string, time int, id int", rows)
    window = Window.partitionBy("key").orderBy("time", "id")
    row_struct = F.struct("time", "id")
    expected = rows.select(
        "*",
        F.row_number().over(window),
        F.lag(row_struct).over(window),
        F.lead(row_struct).over(window),
    )
    assert collect_multiset(
        ordering.with_adjacent_rows(rows, ["key"], ["time", "id"])
    ) == collect_multiset(expected)


def test_rows_are_numbered_across_partitions(spark):
    values = random.Random(0).sample(range(1000), 500)
    numbered = ordering.with_global_row_number(
        make_df(spark, "x int", [(value,) for value in values]), ["x"]
    )
    assert numbered.rdd.getNumPartitions() > 1
    assert [tuple(row) for row in numbered.collect()] == list(
        enumerate(sorted(values), 1)
    )


def test_preceding_max_handles_full_int64_key_range(spark):
    rng = random.Random(0)
    boundaries = [-(2**63) + 2, -(2**40), 0, 2**16, 2**17, 2**40, 2**63 - 3]
    rows = [
        (boundary + rng.randint(-2, 2), 50 * i + rng.randint(0, 99))
        for i, boundary in enumerate(boundaries * 9)
    ]
    rows = [(key, value % 450) for key, value in rows]
    expected = [
        (key, value, max((v for k, v in rows if k < key), default=None))
        for key, value in rows
    ]
    actual = ordering.with_preceding_max(
        make_df(spark, "key long, value int", rows), "key", "value", "earlier"
    )
    assert_rows(actual, "key value earlier", expected)
