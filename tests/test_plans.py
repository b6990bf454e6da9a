"""Tests for batch jobs: single-partition runs, reruns, reports and recovery after an interruption.

All log lines, valid or malformed, are synthetic.
"""

import json
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from edpulse import cli
from edpulse.plans import bronze, silver
from tests.support import (
    assert_rows,
    parse_ts,
    collect_multiset,
    data_files,
    entry_line,
    export,
    registry_row,
    result_line,
    version_row,
    write_exports,
)

AS_OF = parse_ts("2024-03-10 12:00")
EXPORTS = {
    "journal": [
        entry_line(1, "2024-01-31 23:00", "1-1"),
        result_line(2, "2024-01-31 23:01", "1-1", "UFACTE:01"),
        result_line(3, "2024-02-01 00:30", "1-1", "DHSORTIESAU:1/2/2024 0:30"),
        result_line(4, "2024-03-05 09:00", "1-1", "DIAGP:R10"),
        entry_line(5, "2024-03-10 12:00", "2-1"),
    ],
    "stay_registry": [
        registry_row("2024-01-31 23:00", "1-1", "JAN"),
        registry_row("2024-03-10 12:00", "2-1", "MAR"),
    ],
    "care_units": [("01", "A", "SAU")],
    "box_map": [("A", "B1", "BOX_CS", "00:00", "23:59")],
}
# The registry assigns this stay to June, but a second entry line dates it to the end of May.
MISFILED_EXPORTS = {
    "journal": [
        entry_line(1, "2024-06-01 00:10", "1-1"),
        result_line(2, "2024-06-01 00:20", "1-1", "DATERDV:20240531233000"),
        result_line(3, "2024-06-01 00:40", "1-1", "DHSORTIESAU:1/6/2024 0:40"),
    ],
    "stay_registry": [registry_row("2024-06-01 00:10", "1-1", "JUNE")],
}
MISFILED_HOURS = [(23, 1), (0, None)]


def stop(*_):
    raise InterruptedError


def test_journal_batches_split_at_million_boundary_and_load_independently(spark, lake):
    rows = [
        (1_000_000, "a"),
        (1_000_000, "a"),
        (1_000_000, "b"),
        (1_000_001, None),
        (1_000_001, None),
    ]
    report = bronze.land_journal(lake, export(spark, "journal", rows))
    assert report == {
        "rows": 3,
        "left_out": 0,
        "batches": 2,
        "first_batch": 1,
        "last_batch": 2,
        "repeated_keys": 1,
    }
    assert_rows(
        lake.batch_log.read(), "batch n_rows n_repeated", [(1, 2, 1), (2, 1, 0)]
    )

    bronze.land_journal(
        lake, export(spark, "journal", [(5, "ignored"), (2_000_000, "new")]), batches=2
    )
    assert_rows(
        lake.journal_batches.read(), "batch libelle", [(1, "a"), (1, "b"), (2, "new")]
    )


def test_parsing_single_month_reads_all_batches(spark, lake):
    late_row = entry_line(3_000_000, "2024-01-02", "3-1")
    invalid_date_row = (9, "202401321000a@b PING")
    bronze.land_journal(
        lake,
        export(
            spark,
            "journal",
            [*EXPORTS["journal"], late_row, invalid_date_row, (10, None)],
        ),
    )
    assert bronze.parse_journal(lake, "2024-01") == {
        "rows": 3,
        "left_out": 1,
        "partitions": ["2024-01"],
    }
    assert bronze.parse_journal(lake)["left_out"] == 2
    assert_rows(lake.journal.read(), "norec", [1, 2, 3, 4, 5, 3_000_000])


@pytest.mark.parametrize(
    "entry", ["TIMESTAMP_NTZ '2024-02-01 00:30'", "TIMESTAMP '2024-01-31 23:30:00Z'"]
)
def test_land_registry_accepts_timestamp_typed_entry_date(spark, lake, entry):
    registry_df = export(
        spark, "stay_registry", EXPORTS["stay_registry"][:1] * 2
    ).withColumn("entree_date", F.expr(entry))
    report = bronze.land_registry(lake, registry_df, "2024-02")
    assert (report["rows"], report["repeated_keys"]) == (2, 1)
    assert_rows(
        lake.registry.read(),
        "month entree_date",
        [("2024-02", parse_ts("2024-02-01 00:30"))] * 2,
    )


def test_valid_and_quarantined_counts_sum_to_distinct_row_count(spark, lake):
    journal_df = export(
        spark, "journal", [*EXPORTS["journal"] * 2, (5, None), (6, "#ERROR")]
    )
    report = bronze.quarantine_journal(lake, journal_df)
    assert report == {
        "sound": 4,
        "faulty": 3,
        "reasons": ["bad_time", "empty", "norec_conflict"],
    }


def test_merge_does_not_overwrite_newer_version_with_older(spark, lake):
    newer_row = version_row("s", "2024-01-05", "2024-01-07")
    other_stay_row = version_row("t", "2024-02-05")
    silver.merge_versions(
        lake, export(spark, "stay_versions", [newer_row, other_stay_row])
    )
    february_files = data_files(f"{lake.current_stays.path}/entry_month=2024-02")
    older_row = version_row("s", "2024-01-05", "2024-01-06", mode_sortie_raw="Domicile")
    silver.merge_versions(lake, export(spark, "stay_versions", [older_row, newer_row]))
    assert_rows(
        lake.current_stays.read(), "ist mode_sortie_raw", [("s", None), ("t", None)]
    )
    assert (
        data_files(f"{lake.current_stays.path}/entry_month=2024-02") == february_files
    )


def test_refresh_clears_months_missing_from_source_and_preserves_older_months(
    spark, lake, tmp_path, capsys
):
    def run_cli(command, exports_dir, *extra_args):
        cli.main(
            [
                command,
                "--exports",
                exports_dir,
                "--lake",
                lake.root,
                "--as-of",
                str(AS_OF),
                *extra_args,
            ]
        )
        return json.loads(capsys.readouterr().out)

    def get_january_files():
        return {
            path: mtime
            for path, mtime in data_files(lake.root).items()
            if "=2024-01" in str(path)
        }

    assert (
        run_cli(
            "backfill", write_exports(tmp_path / "old", **EXPORTS), "--run-id", "r"
        )["stays"]["rows"]
        == 2
    )
    january_files = get_january_files()
    updated_exports = {
        "journal": [*EXPORTS["journal"][:4], entry_line(6, "2024-02-20", "3-1")],
        "stay_registry": [registry_row("2024-02-20", "3-1", "FEB")],
    }
    run_cli("refresh", write_exports(tmp_path / "new", **updated_exports))
    assert_rows(lake.stays.read(), "ist", ["JAN", "FEB"])
    assert_rows(lake.entries.read(), "month", ["2024-01", "2024-02"])
    assert_rows(
        lake.crowding.read().filter("site_uf = 'A'"),
        "month hour_int",
        [("2024-01", 23), ("2024-02", 0)],
    )
    assert get_january_files() == january_files


def test_cli_writes_query_result(spark, tmp_path):
    exports_dir = write_exports(tmp_path / "exports", **EXPORTS)
    output_path = str(tmp_path / "result")
    cli.main(
        ["query", "hourly_capacity", "--exports", exports_dir, "--output", output_path]
    )
    assert_rows(spark.read.parquet(output_path), "hour_int", range(24))


def test_custom_codes_and_column_names_apply_end_to_end(spark, lake, tmp_path, capsys):
    column_mapping = {
        "norec": "line_no",
        "libelle": "line",
        "ist": "stay_id",
        "site_uf": "hospital",
    }
    journal_rows = [
        (norec, text.replace("DATERDV", "IN").replace("UFACTE", "UNIT"))
        for norec, text in EXPORTS["journal"]
    ]
    journal_rows[2] = result_line(3, "2024-02-01 00:30", "1-1", "OUT:2024.02.01 00:30")
    default_schema_dir = write_exports(
        tmp_path / "plain", **EXPORTS | {"journal": journal_rows}
    )
    for name in EXPORTS:
        df = spark.read.parquet(f"{default_schema_dir}/{name}.parquet")
        df.withColumnsRenamed(column_mapping).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    settings = {
        "codes": {"entry": "IN", "unit": "UNIT", "exit": "OUT", "exit_modes": ["MODE"]},
        "columns": {
            "record": "line_no",
            "raw_text": "line",
            "stay": "stay_id",
            "site": "hospital",
        },
        "time_formats": ["yyyy.MM.dd HH:mm", "yyyyMMddHHmmss"],
    }
    (tmp_path / "settings.json").write_text(json.dumps(settings))
    settings_args = ["--settings", str(tmp_path / "settings.json")]
    for _ in range(2):
        cli.main(
            [
                "cycle",
                "--exports",
                str(tmp_path),
                "--lake",
                lake.root,
                "--as-of",
                str(AS_OF),
                *settings_args,
            ]
        )
        assert_rows(
            lake.stays.read(),
            "ist site_uf d_entree_sortie",
            [("JAN", "A", 90), ("MAR", None, None)],
        )
    assert [
        json.loads(line)["stays"]["rows"]
        for line in capsys.readouterr().out.splitlines()
    ] == [2, 1]

    for name, source_dir in (("exports", str(tmp_path)), ("lake", lake.root)):
        cli.main(
            [
                "query",
                "stay_table",
                f"--{name}",
                source_dir,
                *settings_args,
                "--output",
                f"{tmp_path}/from_{name}",
            ]
        )
        assert_rows(
            spark.read.parquet(f"{tmp_path}/from_{name}"),
            "ist is_finish",
            [("JAN", True), ("MAR", False)],
        )
    scope_args = [
        "--period",
        "week",
        "--sites",
        "A",
        "--start",
        "2024-01-15",
        "--end",
        "2024-03-01",
    ]
    cli.main(
        [
            "query",
            "entries_by_period",
            "--lake",
            lake.root,
            *scope_args,
            "--output",
            f"{tmp_path}/report",
        ]
    )
    assert collect_multiset(spark.read.parquet(f"{tmp_path}/report")) == {
        ("A", parse_ts("2024-01-29"), 1): 1
    }


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["live_board", "--exports", "x"], "needs --as-of"),
        (["arrival_forecast", "--lake", "x"], "needs --start"),
        (
            ["hourly_capacity", "--exports", "x", "--sites", "A"],
            "does not take --sites",
        ),
    ],
)
def test_cli_rejects_missing_or_unsupported_options(spark, arguments, complaint):
    with pytest.raises(SystemExit, match=complaint):
        cli.main(["query", *arguments])
