"""Streaming tests: each query restarts for every batch and fails once after writing but before committing its offsets.

All log lines, valid or malformed, are synthetic.
"""

import uuid

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import DataStreamWriter

from edpulse import cli
from edpulse.operators.parsing import parse_timestamped_lines
from edpulse.plans import bronze
from edpulse.plans.compaction import compact
from edpulse.sources.schemas import EXPORTS
from edpulse.streaming.alerts import follow_alerts, read_raised_alerts
from edpulse.streaming.deliveries import read_export_stream
from edpulse.streaming.journal import follow_journal
from edpulse.streaming.layers import follow_indicators
from edpulse.streaming.staff import follow_staff_activity
from edpulse.streaming.visits import follow_matches, follow_visit_state
from tests.support import (
    make_arrow_table,
    assert_rows,
    parse_ts,
    data_files,
    entry_line,
    export,
    recorded,
    registry_row,
    result_line,
    version_row,
)

ENTRY_TIME = "2024-01-31 23:50"


class StreamInputDirectory:
    def __init__(self, spark, parent_dir, name):
        self.schema = EXPORTS[name]
        self.folder = parent_dir / f"{name}.parquet"
        self.folder.mkdir()
        self.stream = read_export_stream(spark, str(self.folder), name)

    def deliver(self, *rows):
        pq.write_table(
            make_arrow_table(rows, self.schema),
            self.folder / f"{uuid.uuid4().hex}.parquet",
        )


@pytest.fixture
def journal(spark, tmp_path):
    return StreamInputDirectory(spark, tmp_path, "journal")


def run_stream_to_completion(query_factory, *args):
    query_factory(*args, until_done=True).awaitTermination()


def run_stream_with_restart(query_factory, *args):
    original_foreach_batch = DataStreamWriter.foreachBatch

    def failing_foreach_batch(writer, batch_fn):
        def process_batch_then_fail(batch_df, batch_id):
            batch_fn(batch_df, batch_id)
            raise RuntimeError("stopped by the test")

        return original_foreach_batch(writer, process_batch_then_fail)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped by the test"
    ):
        patch.setattr(DataStreamWriter, "foreachBatch", failing_foreach_batch)
        run_stream_to_completion(query_factory, *args)
    run_stream_to_completion(query_factory, *args)


@pytest.fixture
def land(lake, journal):
    def ingest_rows(*rows):
        journal.deliver(*rows)
        run_stream_to_completion(follow_journal, lake, journal.stream)

    return ingest_rows


def test_late_and_duplicate_rows_are_ingested_exactly_once(spark, lake, journal, land):
    backfilled_line = entry_line(1, "2024-01-01", "1-1")
    first_line = entry_line(2, "2024-06-01", "2-1")
    bronze.parse_journal(lake, journal=export(spark, "journal", [backfilled_line]))
    land(first_line, first_line, backfilled_line, (3, None), (4, "#ERROR"))
    whitespace_variant = (2, first_line[1].replace(" ", "\t"))
    journal.deliver(first_line, whitespace_variant, entry_line(5, "2023-01-01", "3-1"))
    run_stream_with_restart(follow_journal, lake, journal.stream)
    assert_rows(
        lake.journal.read(),
        "norec month",
        [(1, "2024-01"), (2, "2024-06"), (2, "2024-06"), (5, "2023-01")],
    )


def test_refresh_and_compaction_between_batches_do_not_double_count_lines(
    spark, lake, land
):
    lines = [result_line(norec, ENTRY_TIME, "1-1", "FC:80") for norec in range(3)]

    def run_streams_and_get_counts():
        run_stream_to_completion(follow_visit_state, lake)
        run_stream_to_completion(
            follow_staff_activity, lake, export(spark, "user_roles", [])
        )
        return [
            table.read().first().n_lines
            for table in (lake.visit_state, lake.staff_activity)
        ]

    bronze.parse_journal(lake, journal=export(spark, "journal", lines[:1]))
    assert run_streams_and_get_counts() == [1, 1]
    land(*lines[:2])
    assert compact(lake)["journal"]["rows"] == 2
    assert run_streams_and_get_counts() == [2, 2]
    bronze.parse_journal(lake, "2024-01", export(spark, "journal", lines))
    assert compact(lake)["visit_state"]["rows"] == 1
    assert run_streams_and_get_counts() == [3, 3]


def test_single_line_batch_writes_few_rows_regardless_of_partition_size(
    spark, lake, journal, land, tmp_path
):
    registry = StreamInputDirectory(spark, tmp_path, "stay_registry")
    visits = [f"{patient}-1" for patient in range(301)]
    entry_times = [f"2024-01-{1 + i % 30:02} {i % 23:02}:00" for i in range(301)]
    lines = [entry_line(i, entry_times[i], visit) for i, visit in enumerate(visits)]
    registry.deliver(
        *(
            registry_row(entry_time, visit, visit)
            for entry_time, visit in zip(entry_times, visits)
        )
    )
    stream_specs = [
        (follow_visit_state, lake),
        (follow_staff_activity, lake, export(spark, "user_roles", [])),
        (
            follow_matches,
            lake,
            parse_timestamped_lines(journal.stream),
            registry.stream,
        ),
        (follow_alerts, lake, parse_timestamped_lines(journal.stream)),
    ]
    for batch in (lines[:-1], lines[-1:]):
        with recorded(spark) as metrics:
            land(*batch)
            for stream_spec in stream_specs:
                run_stream_to_completion(*stream_spec)
    assert metrics.rows_written == 8
    assert lake.visit_state.read().count() == lake.visit_matches.read().count() == 301


def test_processing_time_stream_can_start_before_any_data_is_ingested(lake):
    query = follow_visit_state(lake)
    try:
        assert not query.awaitTermination(2)
    finally:
        query.stop()


def test_stay_revision_deletes_hours_that_become_empty(spark, lake, tmp_path):
    versions = StreamInputDirectory(spark, tmp_path, "stay_versions")
    args = (
        lake,
        versions.stream,
        export(spark, "box_map", []),
        parse_ts("2024-02-01 02:00"),
    )
    versions.deliver(version_row("s", ENTRY_TIME, "2024-02-02"))
    run_stream_to_completion(follow_indicators, *args)
    assert_rows(lake.crowding.read(), "hour_int", [23, 0, 1])

    closed_version = version_row(
        "s", ENTRY_TIME, "2024-02-03", dt_dhsortiesau="2024-01-31 23:55", is_finish=True
    )
    versions.deliver(closed_version, version_row("s", ENTRY_TIME, "2024-02-01"))
    run_stream_with_restart(follow_indicators, *args)
    assert_rows(lake.crowding.read(), "hour_int", [23])
    assert_rows(lake.entries.read(), "n_entries", [1])
    assert_rows(lake.delays.read(), "d_entree_sortie_median", [5.0])
    assert_rows(lake.quality.read(), "pct_no_dp", [1.0])


def test_matches_support_either_arrival_order_and_retraction(
    spark, lake, journal, tmp_path
):
    registry = StreamInputDirectory(spark, tmp_path, "stay_registry")
    args = (lake, parse_timestamped_lines(journal.stream), registry.stream)
    journal.deliver(
        entry_line(10, ENTRY_TIME, "1-1"), entry_line(11, ENTRY_TIME, "3-1")
    )
    registry.deliver(
        registry_row(ENTRY_TIME, "2-1", "B"), registry_row("2024-03-01", "1-1", "MOVED")
    )
    run_stream_to_completion(follow_matches, *args)
    assert lake.visit_matches.read().isEmpty()

    journal.deliver(entry_line(12, ENTRY_TIME, "2-1"))
    registry.deliver(
        *[registry_row(ENTRY_TIME, "1-1", "A"), registry_row(ENTRY_TIME, "3-1", "C")]
        * 2
    )
    run_stream_with_restart(follow_matches, *args)
    assert_rows(lake.visit_matches.read(), "ist", ["A", "B", "C"])

    journal.deliver(
        entry_line(1, "2024-03-01", "1-1"),
        result_line(2, ENTRY_TIME, "3-1", "DATERDV:N/A"),
    )
    run_stream_to_completion(follow_matches, *args)
    assert_rows(lake.visit_matches.read(), "ist", ["MOVED", "B"])


def test_late_line_is_counted_without_overwriting_newer_state(lake, land):
    latest_line = result_line(2, "2024-02-01", "1-1", "EVT_LOC:B2")
    land(latest_line)
    run_stream_to_completion(follow_visit_state, lake)
    land(
        latest_line,
        result_line(3, ENTRY_TIME, "1-1", "EVT_LOC:B1"),
        result_line(4, ENTRY_TIME, "1-1", "GRAV:3"),
    )
    run_stream_with_restart(follow_visit_state, lake)
    columns = "n_lines first_dt box_last grav_last has_left"
    assert_rows(
        lake.visit_state.read(), columns, [(3, parse_ts(ENTRY_TIME), "B2", "3", False)]
    )


def test_late_lines_update_hourly_staff_activity(spark, lake, land):
    roles_df = export(spark, "user_roles", [("ANN", "MED"), ("ANN", "MED")])
    land(result_line(1, ENTRY_TIME, "1-1", "FC:80", "ann"))
    run_stream_to_completion(follow_staff_activity, lake, roles_df)
    land(
        result_line(2, ENTRY_TIME, "1-1", "FC:80", "Ann"),
        result_line(3, ENTRY_TIME, "1-1", "FC:80", "bob"),
    )
    run_stream_with_restart(follow_staff_activity, lake, roles_df)
    assert_rows(
        lake.staff_activity.read(),
        "user_role n_users n_lines",
        [("MED", 1, 2), (None, 1, 1)],
    )


def test_alerts_are_raised_as_event_time_advances_and_retracted_by_late_lines(
    lake, journal
):
    lines_df = parse_timestamped_lines(journal.stream)
    journal.deliver(
        entry_line(1, ENTRY_TIME, "1-1"), entry_line(2, "2024-02-01 00:04", "2-1")
    )
    run_stream_to_completion(follow_alerts, lake, lines_df)
    assert read_raised_alerts(lake).isEmpty()

    journal.deliver((3, "202402010050ann@pc1 PING"))
    run_stream_with_restart(follow_alerts, lake, lines_df)
    assert_rows(
        read_raised_alerts(lake),
        "ippdate kind",
        [("1-1", "ioa"), ("1-1", "med"), ("2-1", "ioa")],
    )

    journal.deliver(
        result_line(4, "2024-02-01 00:05", "1-1", "DHSORTIESAU:?"),
        entry_line(5, "2024-01-01", "2-1"),
    )
    run_stream_to_completion(follow_alerts, lake, lines_df)
    expected = [
        ("1-1", "2024-02-01 00:05"),
        ("2-1", "2024-01-01 00:15"),
        ("2-1", "2024-01-01 01:00"),
    ]
    assert_rows(
        read_raised_alerts(lake),
        "ippdate due_at",
        [(visit, parse_ts(due_at)) for visit, due_at in expected],
    )


def test_cli_runs_streams_in_dependency_order(lake, journal, tmp_path):
    journal.deliver(entry_line(1, ENTRY_TIME, "1-1"))
    journal.deliver(result_line(2, "2024-02-01 00:10", "1-1", "EVT_LOC:B1"))
    path_args = ["--exports", str(tmp_path), "--lake", lake.root]
    cli.main(
        [
            "follow",
            "alerts",
            "visits",
            "journal",
            *path_args,
            "--max-files",
            "1",
            "--until-done",
        ]
    )
    assert_rows(lake.visit_state.read(), "n_lines box_last", [(2, "B1")])
    assert_rows(read_raised_alerts(lake), "kind", ["ioa"])
