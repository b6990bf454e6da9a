"""Tests for job shuffle volume and write behaviour. All log lines, valid or corrupted, are synthetic."""

import pyarrow.parquet as pq
import pytest

from edpulse.functions.joins import flag_join_candidates
from edpulse.plans import bronze, profiles
from edpulse.streaming.staff import follow_staff_activity
from edpulse.streaming.visits import follow_visit_state
from tests.support import (
    assert_rows,
    collect_multiset,
    data_files,
    entry_line,
    export,
    make_df,
    recorded,
)

ENTRY_TIME = "2024-02-10 08:00"
LINES = [entry_line(norec, ENTRY_TIME, f"{norec}-1") for norec in range(2, 2002, 2)]


def total_shuffle_written(metrics, unit="Records"):
    return sum(
        task["Task Metrics"]["Shuffle Write Metrics"][f"Shuffle {unit} Written"]
        for task in metrics.tasks
    )


def test_add_lines_shuffles_once_for_journal_and_new_lines_log(spark, lake):
    bronze.enable_new_lines_log(lake)
    with recorded(spark) as metrics:
        bronze.add_lines(
            lake,
            export(spark, "journal", [*LINES, *LINES[:5], (1, None), (3, "#ERROR")]),
        )
    assert total_shuffle_written(metrics) < 1.1 * len(LINES)
    for table in (lake.journal, lake.new_lines):
        assert_rows(
            table.read(), "norec month", [(norec, "2024-02") for norec, _ in LINES]
        )


def test_new_lines_log_stores_each_line_once_when_out_of_sync_with_journal(spark, lake):
    bronze.enable_new_lines_log(lake)
    bronze.add_lines(lake, export(spark, "journal", LINES[:1]))
    lake.journal.replace(
        bronze.to_monthly_journal(export(spark, "journal", LINES[1:2]))
    )
    assert bronze.add_lines(lake, export(spark, "journal", LINES[:3]))["rows"] == 2
    for table in (lake.journal, lake.new_lines):
        assert_rows(table.read(), "norec", [2, 4, 6])


def test_journal_uses_zstd_compression(spark, lake):
    bronze.add_lines(lake, export(spark, "journal", LINES))
    codecs = {
        pq.read_metadata(path).row_group(0).column(0).compression
        for path in data_files(lake.journal.path)
    }
    assert codecs == {"ZSTD"}


def test_visit_state_stream_shuffles_changed_visits_once(spark, lake):
    bronze.enable_new_lines_log(lake)
    bronze.add_lines(lake, export(spark, "journal", LINES))
    with recorded(spark) as metrics:
        follow_visit_state(lake, until_done=True).awaitTermination()
    assert (
        total_shuffle_written(metrics) == lake.visit_state.read().count() == len(LINES)
    )


def test_staff_activity_counts_are_written_without_extra_shuffle(spark, lake):
    lines = [(norec, text.replace("jdoe", f"user{norec}")) for norec, text in LINES]
    bronze.enable_new_lines_log(lake)
    bronze.add_lines(lake, export(spark, "journal", lines))
    with recorded(spark) as metrics:
        follow_staff_activity(
            lake, export(spark, "user_roles", []), until_done=True
        ).awaitTermination()
    assert total_shuffle_written(metrics) < 3.1 * len(lines)
    assert_rows(
        lake.staff_activity.read(), "n_users n_lines", [(len(lines), len(lines))]
    )


def test_late_rows_are_appended_without_shuffling_or_rewriting_existing_rows(
    spark, lake
):
    existing = [*LINES, (5, None)]
    new = [
        entry_line(2, ENTRY_TIME, "9-2"),
        entry_line(1999, ENTRY_TIME, "9-3"),
        (7, None),
    ]
    bronze.land_journal(lake, export(spark, "journal", existing))
    bronze.parse_journal(lake)
    files_before = data_files(lake.journal_batches.path)
    late_df = export(spark, "journal", [*new, *new, *existing[-2:]])
    with recorded(spark) as metrics:
        reports = bronze.add_to_batches(lake, late_df), bronze.add_lines(
            lake, late_df, scattered=True
        )
    assert total_shuffle_written(metrics) < len(LINES) / 5
    assert [report["rows"] for report in reports] == [3, 2]
    assert files_before.items() <= data_files(lake.journal_batches.path).items()
    assert_rows(lake.journal_batches.read(), "norec libelle", [*existing, *new])


@pytest.mark.parametrize("words, most", [(1, 5000), (1 << 20, 510)])
def test_join_prefilter_has_no_false_negatives_at_any_size(spark, words, most):
    keys_df = spark.range(-2500, 2500, 10).selectExpr("int(id) AS id")
    flagged = collect_multiset(
        flag_join_candidates(
            spark.range(-2500, 2500), keys_df.union(keys_df), "id", "flag", words
        ).filter("flag"),
        "id",
    )
    assert (
        collect_multiset(keys_df) <= flagged and len(flagged) == flagged.total() <= most
    )


def test_compaction_merges_small_files_evenly_without_shuffle(spark, lake):
    lines = bronze.to_monthly_journal(export(spark, "journal", LINES))
    lake.journal.append(lines.repartition(12), clustered=True)
    rows = collect_multiset(lake.journal.read())
    file_bytes = sum(lake.journal.file_sizes("2024-02")) // 3 + 1
    with recorded(spark) as metrics:
        report = lake.journal.compact(file_bytes=file_bytes)
    assert report == {"rows": len(LINES), "left_out": 0, "partitions": ["2024-02"]}
    assert total_shuffle_written(metrics) == 0
    sizes = lake.journal.file_sizes("2024-02")
    assert len(sizes) == 3 and max(sizes) <= file_bytes
    assert collect_multiset(lake.journal.read()) == rows


def test_land_journal_shuffles_raw_text_once(spark, lake, monkeypatch):
    monkeypatch.setattr(bronze, "_log_batches", lambda *_: None)
    with recorded(spark) as metrics:
        bronze.land_journal(
            lake, export(spark, "journal", [*LINES, *LINES[:5]]), batch_size=500
        )
    assert total_shuffle_written(metrics) == len(LINES) + 5
    assert_rows(lake.journal_batches.read(), "norec libelle", LINES)
    assert len(data_files(lake.journal_batches.path)) == 4


def test_profiling_does_not_shuffle_every_record_number(spark, lake):
    report = bronze.parse_journal(
        lake,
        journal=export(spark, "journal", [*LINES, entry_line(2, ENTRY_TIME, "9-2")]),
    )
    with recorded(spark) as metrics:
        profile = profiles.union_column_profiles(
            profiles.profile_written_partitions(lake, {"journal": report})
        )
        assert set(collect_multiset(profile, "n_rows", "n_duplicates")) == {
            (len(LINES) + 1, 1)
        }
    assert total_shuffle_written(metrics) < len(LINES) / 10


def test_parse_journal_shuffles_export_once(spark, lake):
    with recorded(spark) as metrics:
        report = bronze.parse_journal(
            lake, journal=export(spark, "journal", [*LINES, *LINES[:5], (1, None)])
        )
    assert total_shuffle_written(metrics) == len(LINES) + 6
    assert report == {"rows": len(LINES), "left_out": 1, "partitions": ["2024-02"]}


def test_summarize_batches_does_not_shuffle_every_record_number(spark):
    record_numbers = [*range(-40_000, 40_000, 8), 0, 0, 32768, -32768]
    batch_df = make_df(
        spark, "batch long, norec long", [(1, norec) for norec in record_numbers]
    )
    with recorded(spark) as metrics:
        assert collect_multiset(bronze.summarize_batches(batch_df)) == {
            (1, 10_004, 10_000, -40_000, 39_992): 1
        }
    assert total_shuffle_written(metrics) < 100
