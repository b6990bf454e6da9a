from collections import Counter
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.types import StructType

from edpulse.sources import files, schemas, scratch
from edpulse.sources.archive import MonthlyArchive
from edpulse.sources.catalog import WarehouseTable
from edpulse.sources.delimited import CsvFormat
from edpulse.sources.merged import MergeOnReadTable, sum_across_batches
from edpulse.sources.tables import Table
from tests.support import assert_rows, collect_multiset, data_files, export, make_df

SCHEMA = "month string, key string, value long"


@pytest.fixture
def table(spark, tmp_path):
    partitioned_table = Table(
        spark, str(tmp_path / "table"), StructType.fromDDL(SCHEMA), "month"
    )
    assert partitioned_table.read().isEmpty()
    partitioned_table.replace(
        make_df(
            spark,
            SCHEMA,
            [("2024-01", "a", 1), ("2024-02", "b", 2), ("2024-02", "c", 3)],
        )
    )
    return partitioned_table


def test_partition_overwrite_preserves_other_partitions(spark, table):
    january_files = data_files(f"{table.path}/month=2024-01")
    report = table.replace(
        make_df(spark, SCHEMA, [("2024-02", "d", 4), (None, "e", 5)]), ["2024-02"]
    )
    assert report == {"rows": 1, "left_out": 1, "partitions": ["2024-02"]}
    assert_rows(table.read(), "key", ["a", "d"])
    assert data_files(f"{table.path}/month=2024-01") == january_files


def test_overwrite_with_no_rows_clears_partition(spark, table):
    assert (
        table.replace(make_df(spark, SCHEMA, []), ["2024-02", "2024-03"])["rows"] == 0
    )
    assert_rows(table.read(), "key", ["a"])


def test_read_prunes_unrequested_partitions(table):
    df = table.read(["2024-01", "2030-01"])
    assert_rows(df, "month key", [("2024-01", "a")])
    assert all("month=2024-01" in path for path in df.inputFiles())


def interrupt_after_calls(patch, target, name, n_calls):
    """Patch a function to raise ``InterruptedError`` right after it completes ``n_calls`` calls."""
    original_func = getattr(target, name)
    completed_calls = []

    def wrapper(*args):
        original_func(*args)
        completed_calls.append(args)
        if len(completed_calls) == n_calls:
            raise InterruptedError

    patch.setattr(target, name, wrapper)


INTERRUPTION_POINTS = [
    (files, "write_json", 1),
    (Table, "_empty", 1),
    (files, "write_json", 2),
    (files, "publish_files", 1),
]


@pytest.mark.parametrize("owner, name, calls", INTERRUPTION_POINTS)
def test_read_after_interrupted_rewrite_returns_each_row_once(
    spark, table, monkeypatch, owner, name, calls
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        interrupt_after_calls(patch, owner, name, calls)
        table.rewrite(
            ["2024-01", "2024-02"],
            lambda df: df.selectExpr("month", "key", "10 * value AS value"),
        )
    assert_rows(table.read(), "key value", [("a", 10), ("b", 20), ("c", 30)])
    assert_rows(table.read(["2024-02"]), "key", ["b", "c"])

    table.append(make_df(spark, SCHEMA, [("2024-02", "d", 4)]))
    assert_rows(table.read(), "key value", [("a", 10), ("b", 20), ("c", 30), ("d", 4)])
    assert not [
        path for path in Path(table.path).glob("_staging/*/**/*") if path.is_file()
    ]


def test_compaction_merges_small_files_and_skips_compacted_partitions(
    spark, table, monkeypatch
):
    for n_rows in range(3):
        table.append(make_df(spark, SCHEMA, [("2024-02", "again", None)] * n_rows))
    expected = collect_multiset(table.read())
    january_files = data_files(f"{table.path}/month=2024-01")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        interrupt_after_calls(patch, Table, "_empty", 1)
        table.compact()
    assert collect_multiset(table.read()) == expected
    assert table.compact()["rows"] == 0
    assert (
        collect_multiset(table.read()) == expected and len(data_files(table.path)) == 2
    )
    assert data_files(f"{table.path}/month=2024-01") == january_files


def test_compaction_splits_oversized_file(spark, table):
    table.replace(
        spark.range(20_000).selectExpr(
            "'2024-01' AS month", "md5(string(id)) AS key", "1 AS value"
        )
    )
    table.compact(file_bytes=100_000)
    assert (
        max(table.file_sizes("2024-01")) < 200_000
        and table.read().distinct().count() == 20_000
    )


def test_batch_replay_after_compaction_does_not_double_count(spark, tmp_path):
    schema = f"{SCHEMA}, delivery long"
    changes_table = Table(
        spark, str(tmp_path / "counts"), StructType.fromDDL(schema), "month"
    )
    counts_table = MergeOnReadTable(
        changes_table,
        sum_across_batches(["month", "key"], "value", {}),
        ["key", "value"],
    )
    batches = [
        [("2024-01", "a", 5, 0), ("2024-01", "b", 1, 0)],
        [("2024-01", "a", 2, 1), ("2024-01", "b", 7, 1)],
    ]
    counts_table.upsert(make_df(spark, schema, batches[0]))
    counts_table.upsert(make_df(spark, schema, batches[1][:1]))
    assert counts_table.compact()["rows"] == 2
    counts_table.upsert(make_df(spark, schema, batches[1]))
    assert_rows(counts_table.read(), "key value", [("a", 7), ("b", 8)])


def test_warehouse_append_enforces_schema_and_skips_empty_input(spark):
    table = WarehouseTable(spark, "silver", "loads", StructType.fromDDL(SCHEMA))
    input_df = make_df(
        spark, "value int, key int, month string, extra int", [(1, 7, "2024-01", 0)] * 2
    )
    assert table.name == "default.silver__loads"
    assert table.append(input_df.filter("false")) == {"rows": 0, "skipped": True}
    assert table.read().isEmpty()
    assert (
        table.append(input_df)
        == table.append(input_df)
        == {"rows": 2, "skipped": False}
    )
    assert collect_multiset(spark.table("silver__loads")) == {("2024-01", "7", 1): 4}
    with pytest.raises(ValueError, match="missing columns"):
        table.append(input_df.drop("key"))


def test_archive_falls_back_only_when_current_layout_is_missing(
    spark, tmp_path, caplog
):
    archive = MonthlyArchive(spark, str(tmp_path), StructType.fromDDL("key string"))
    for name in ("partition=2024-01", "2024-01", "2024-02", "data"):
        make_df(spark, "key string", [(name,)]).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )

    assert_rows(
        archive.read("2024-01-01"), "key layout", [("partition=2024-01", "current")]
    )
    assert "legacy" not in caplog.text
    assert_rows(
        archive.read(["2024-02"]),
        "key month layout",
        [("2024-02", "2024-02", "legacy")],
    )
    assert "legacy name" in caplog.text
    assert_rows(
        archive.inventory(["2024-01", "2024-02"], "key"),
        "layout n_stays",
        [("current", 1), ("legacy", 1)],
    )
    assert_rows(archive.read(), "key", ["data"])
    with pytest.raises(FileNotFoundError):
        archive.read("2024-03")


@pytest.mark.parametrize(
    "csv", [CsvFormat(), CsvFormat(",", header=False, encoding="ISO-8859-1")]
)
def test_csv_round_trip(spark, tmp_path, csv):
    values = [
        "007",
        " a\t",
        'say "É"',
        "a;b,c",
        "a\nb",
        "a\r\nb",
        "a\rb",
        "\n",
        "back\\",
        '\\"',
        "#x",
        "ipp",
        "",
        None,
    ]
    rows = [(value,) * 7 for value in values] + [tuple(schemas.REGISTRY.names)]
    csv.write(
        export(spark, "stay_registry", rows).repartition(3), str(tmp_path / "csv")
    )
    expected = Counter(tuple(value or None for value in row) for row in rows)
    assert (
        collect_multiset(csv.read(spark, str(tmp_path / "csv"), schemas.REGISTRY))
        == expected
    )


def test_write_json_overwrites_entire_file(spark, tmp_path):
    path = str(tmp_path / "state" / "cursor.json")
    assert files.read_json(spark, path) is None
    for content in ({"batch": 123456}, {"batch": 7}):
        files.write_json(spark, path, content)
        assert files.read_json(spark, path) == content
    assert files.list_names(spark, str(tmp_path / "state")) == ["cursor.json"]


def test_scratch_dir_is_under_shared_checkpoint_dir(spark):
    scratch_dir = Path(scratch.scratch_folder(spark, "test").removeprefix("file:"))
    assert scratch_dir.is_relative_to(spark.conf.get("spark.checkpoint.dir"))


def test_checkpoint_root_raises_on_cluster_without_shared_storage():
    fake_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    fake_spark = SimpleNamespace(
        sparkContext=fake_context,
        conf={"spark.sql.warehouse.dir": "file:/home/spark-warehouse"},
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.checkpoint_root(fake_spark)
