"""Tests that the number of rows and files an incremental job reads stays constant as history grows.

All log lines, valid or corrupted, are synthetic.
"""

from functools import partial

import pyarrow.parquet as pq
import pytest

from edpulse import cli
from edpulse.functions.months import shift_month
from edpulse.plans import bronze, silver
from edpulse.plans.runs import run_concurrently
from edpulse.sources.lake import Lake
from edpulse.sources.schemas import EXPORTS
from tests.support import (
    make_arrow_table,
    data_files,
    entry_line,
    export,
    recorded,
    registry_row,
    version_row,
)

LAST_MONTH, AS_OF = "2024-12", "2024-12-20 12:00"
STAYS_PER_MONTH = 10


def write_history(folder, n_months):
    """Write exports with one journal batch, journal row group and registry file per month; return the stay versions.

    Every journal row group has a blank line and an invalid timestamp, so its min/max statistics span all months.
    """
    journal, versions = [], []
    (folder / "stay_registry.parquet").mkdir(parents=True)
    for months_ago in reversed(range(n_months)):
        entered, first_norec = (
            f"{shift_month(LAST_MONTH, -months_ago)}-10 08:00",
            (50 - months_ago) * bronze.BATCH_SIZE + 1,
        )
        visits = [f"{first_norec + offset}-1" for offset in range(STAYS_PER_MONTH)]
        journal += [
            entry_line(first_norec + offset, entered, visit)
            for offset, visit in enumerate(visits)
        ]
        journal += [(first_norec + 98, ""), (first_norec + 99, "202413010000a@b PING")]
        versions += [version_row(visit, entered) for visit in visits]
        registry = make_arrow_table(
            [registry_row(entered, visit, visit) for visit in visits],
            EXPORTS["stay_registry"],
        )
        pq.write_table(
            registry, folder / "stay_registry.parquet" / f"month {months_ago}.parquet"
        )
    pq.write_table(
        make_arrow_table(journal, EXPORTS["journal"]),
        folder / "journal.parquet",
        STAYS_PER_MONTH + 2,
    )
    # Keep both lookup tables non-empty; otherwise, whether Spark scans the other side of the join depends on timing.
    for name, row in {
        "care_units": ("01", "A", "SAU"),
        "box_map": ("A", "B1", "BOX_CS", "00:00", "23:59"),
    }.items():
        pq.write_table(
            make_arrow_table([row], EXPORTS[name]), folder / f"{name}.parquet"
        )
    return versions


def make_command_runner(command, *extra_args):
    def run(lake):
        cli.main(
            [
                command,
                "--exports",
                f"{lake.root}-exports",
                "--lake",
                lake.root,
                "--as-of",
                AS_OF,
                *extra_args,
            ]
        )

    return run


@pytest.fixture(scope="module")
def lakes(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("histories")

    def build_lake(n_months):
        lake = Lake(spark, f"{root}/{n_months}")
        versions = write_history(root / f"{n_months}-exports", n_months)
        make_command_runner("cycle")(lake)
        bronze.read_registry_for(lake, f"{lake.root}-exports", LAST_MONTH)
        silver.merge_versions(lake, export(spark, "stay_versions", versions))
        assert lake.stays.read().count() == n_months * STAYS_PER_MONTH
        return lake

    short_lake, long_lake = run_concurrently(
        spark, {"short": partial(build_lake, 4), "long": partial(build_lake, 12)}
    ).values()
    # Corrupt the partitions that exist only in the longer history, so any job that reads them fails.
    shared_partitions = {
        path.parent.relative_to(short_lake.root) for path in data_files(short_lake.root)
    }
    older_files = [
        path
        for path in data_files(long_lake.root)
        if path.parent.relative_to(long_lake.root) not in shared_partitions
    ]
    assert len({path.parent for path in older_files}) == 8 * 9
    for path in older_files:
        path.write_bytes(b"corrupted for the test")
    return short_lake, long_lake


def test_redelivered_old_row_does_not_widen_deduplication_scan(spark, lake):
    for batch in range(4):
        lines = [
            entry_line(batch * bronze.BATCH_SIZE + offset, "2024-01-10", "1-1")
            for offset in range(1, 101)
        ]
        bronze.add_lines(lake, export(spark, "journal", lines))
    incoming_lines = [
        entry_line(norec, "2024-01-10", "1-1") for norec in (1, 9 * bronze.BATCH_SIZE)
    ]
    with recorded(spark) as metrics:
        assert (
            bronze.add_lines(lake, export(spark, "journal", incoming_lines))["rows"]
            == 1
        )
    assert metrics.rows_read == 100
