"""Ingest exports into bronze: the raw journal partitioned by batch, its parsed lines and the registry by month."""

import logging
from functools import partial
from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from edpulse.functions.columns import any_of, bitmap_count_distinct
from edpulse.functions.joins import join_nulls_equal, flag_join_candidates
from edpulse.functions.months import Months, month_keys
from edpulse.functions.times import (
    LOCAL_ZONE,
    MANUAL_ENTRY_FORMAT,
    from_utc,
    local_now,
    month_of,
    parse_time,
    time_literal,
)
from edpulse.operators.journal_audit import flag_invalid_lines
from edpulse.operators.parsing import (
    LINE_FIELDS,
    parse_timestamped_lines,
    filter_by_log_month,
    parse_lines,
    with_line_hash,
)
from edpulse.operators.profiling import count_repeats
from edpulse.plans.runs import run_concurrently
from edpulse.settings import EventColumns, JournalSettings
from edpulse.sources import files, schemas
from edpulse.sources.exports import read_validated_export
from edpulse.sources.lake import Lake
from edpulse.sources.scratch import checkpoint
from edpulse.sources.tables import Report, Table

log = logging.getLogger(__name__)

BATCH_SIZE = 1_000_000
LINE_KEY = ["norec", "dt", "line_hash"]

# Maximum number of ranges used to cover a delivery's record numbers. A lower value only reduces data skipping.
_MAX_RANGES = 32


def get_batch_id(norec: int, batch_size: int = BATCH_SIZE) -> int:
    """Return the batch id of a record number. Batch 1 ends at record ``batch_size``, inclusive."""
    return (norec - 1) // batch_size + 1


def batch_id_column(batch_size: int = BATCH_SIZE) -> Column:
    """Return the column expression equivalent to ``get_batch_id`` on ``norec``."""
    return F.expr(f"norec div {batch_size} + int(norec % {batch_size} > 0)")


def _deduplicate_by_batch(
    journal: DataFrame, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Deduplicate raw rows and add ``batch``. Duplicates share a batch, so a single shuffle by batch is enough."""
    repartitioned = journal.select("norec", "libelle").repartition(
        batch_id_column(batch_size)
    )
    return repartitioned.withColumn("batch", batch_id_column(batch_size)).distinct()


def land_journal(
    lake: Lake,
    journal: DataFrame,
    batches: int | range | None = None,
    batch_size: int = BATCH_SIZE,
    poll: int | None = None,
) -> Report:
    """Overwrite one batch, a range of batches, or all, with deduplicated raw rows. Other batches are untouched.

    The row count and duplicate record number count of each written batch are appended to the lake's ``batch_log``,
    with the number of the ``poll`` that triggered it. The report includes ``first_batch`` and ``last_batch``.
    """
    df = schemas.conform_to_schema(journal, schemas.JOURNAL)
    if isinstance(batches, int):
        batches = range(batches, batches + 1)
    if batches is not None:
        df = df.filter(
            f"norec > {(batches.start - 1) * batch_size} AND norec <= {(batches.stop - 1) * batch_size}"
        )
    _ensure_index(lake)
    report = lake.journal_batches.replace(
        _deduplicate_by_batch(df, batch_size), batches, clustered=True
    )
    return _log_batches(lake, batches, report, poll)


def add_to_batches(
    lake: Lake, journal: DataFrame, batch_size: int = BATCH_SIZE
) -> Report:
    """Append raw rows of any age to their batches, skipping rows that already exist.

    Existing files are not rewritten, and ``rows`` in the report counts only the new rows.
    """
    df = schemas.conform_to_schema(journal, schemas.JOURNAL).withColumn(
        "batch", batch_id_column(batch_size)
    )
    batches = lake.journal_batches.partitions_of(df)
    _ensure_index(lake)
    lake.journal_batches.recover()
    new_rows = join_nulls_equal(
        df,
        _find_duplicate_candidates(lake.journal_batches.read(batches), df),
        df.columns,
        "anti",
    )
    report = lake.journal_batches.append(
        _deduplicate_by_batch(new_rows, batch_size), clustered=True
    )
    return _log_batches(lake, batches, report, poll=None)


def _find_duplicate_candidates(existing: DataFrame, journal: DataFrame) -> DataFrame:
    """Return all existing rows that share a record number with ``journal``, possibly with a few false positives."""
    return (
        flag_join_candidates(existing, journal, "norec", "_suspect")
        .filter("_suspect")
        .drop("_suspect")
    )


def summarize_batches(landed: DataFrame) -> DataFrame:
    """Return the row count, distinct record number count and record number range of each batch.

    Record numbers are dense, so bitmaps give an exact distinct count without shuffling individual values.
    """
    bucket_stats = landed.groupBy(F.bitmap_bucket_number("norec"), "batch").agg(
        F.count("*").alias("n_rows"),
        bitmap_count_distinct("norec").alias("n_norec"),
        F.min("norec").alias("min_norec"),
        F.max("norec").alias("max_norec"),
    )
    return bucket_stats.groupBy("batch").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_norec").alias("n_norec"),
        F.min("min_norec").alias("min_norec"),
        F.max("max_norec").alias("max_norec"),
    )


def read_landed_months(lake: Lake, months: Months) -> DataFrame:
    """Read the landed raw rows logged in ``months``, scanning only the batches that contain them."""
    months = month_keys(months)
    if months is None:
        return lake.journal_batches.read()
    _ensure_index(lake)
    batches = lake.journal_batches.partitions_of(lake.batch_months.read(months))
    return filter_by_log_month(lake.journal_batches.read(batches), months)


def _log_batches(
    lake: Lake, batches: range | list[int] | None, report: Report, poll: int | None
) -> Report:
    """Update the month index and batch log concurrently. They read only ``libelle`` and ``norec``, respectively."""
    landed = lake.journal_batches.read(batches)
    audit_columns = {
        "landed_at": time_literal(local_now()),
        "poll": F.lit(poll).cast("int"),
    }
    entries = summarize_batches(landed).withColumns(
        {"n_repeated": F.expr("n_rows - n_norec"), **audit_columns}
    )
    totals = {
        "first_batch": F.min("batch"),
        "last_batch": F.max("batch"),
        "repeated_keys": F.zeroifnull(F.sum("n_repeated")),
    }
    jobs = {
        "index": partial(_index_batches, lake, landed),
        "log": partial(lake.batch_log.append, entries, **totals),
    }
    log_report = run_concurrently(lake.spark, jobs)["log"]
    return log_report | {
        "batches": log_report["rows"],
        "rows": report["rows"],
        "left_out": report["left_out"],
    }


def _index_batches(lake: Lake, landed: DataFrame) -> None:
    """Index the ``landed`` batches by the months they contain.

    Parquet min/max statistics are not enough: blank and malformed lines make every row group span all months.
    """
    prefixes = landed.selectExpr("batch", "left(libelle, 6) AS stamp")
    valid_prefixes = prefixes.filter(
        F.col("stamp").rlike(r"\A[0-9]{4}(0[1-9]|1[0-2])")
    ).distinct()
    index = lake.batch_months
    entries = valid_prefixes.selectExpr("overlay(stamp, '-', 5, 0) AS month", "batch")
    if files.exists(lake.spark, index.path):
        entries = checkpoint(entries)
        entries = entries.join(
            index.read(index.partitions_of(entries)), entries.columns, "anti"
        )
    index.append(entries)


def _ensure_index(lake: Lake) -> None:
    """Build the month index if batches exist without it, e.g. after an interrupted initial load."""
    if files.exists(lake.spark, lake.journal_batches.path) and not files.exists(
        lake.spark, lake.batch_months.path
    ):
        _index_batches(lake, lake.journal_batches.read())


def to_monthly_journal(journal: DataFrame) -> DataFrame:
    """Parse raw rows into the monthly journal schema. A row without a valid log time has a null ``month``.

    The raw text is dropped but its ``line_hash`` is kept, so a stream can distinguish a redelivered row
    from a different row that parses to the same values.
    """
    hashed = with_line_hash(journal)
    return parse_lines(hashed, fields=LINE_FIELDS, normalize_keys=True).withColumn(
        "month", month_of("dt")
    )


def parse_journal(
    lake: Lake, months: Months = None, journal: DataFrame | None = None
) -> Report:
    """Overwrite ``months`` with lines parsed from the landed batches or directly from a raw ``journal``.

    A month's lines may be in any batch. Lines without a valid log time are counted in ``left_out``.
    """
    months = month_keys(months)
    df = (
        read_landed_months(lake, months)
        if journal is None
        else _deduplicate_by_batch(filter_by_log_month(journal, months))
    )
    # Batches follow arrival order, so each spans few months and the parsed lines need no shuffle.
    report = lake.journal.replace(to_monthly_journal(df), months, clustered=True)
    if _is_new_lines_log_enabled(lake):
        _append_new_lines(lake.new_lines, lake.journal.read(months), months)
    return report


def add_lines(lake: Lake, journal: DataFrame, *, scattered: bool = False) -> Report:
    """Parse and append the raw rows missing from the monthly journal, and report the ``months`` of all input rows.

    Only the key columns of existing lines are read, pruned to those months and the incoming record number ranges.
    Set ``scattered`` if the rows are sparse among the existing ones, to also pre-filter those keys before the shuffle.
    ``journal`` is evaluated more than once and must be deterministic.
    """
    journal = schemas.conform_to_schema(journal, schemas.JOURNAL)
    parsed = parse_timestamped_lines(journal, ["dt"]).withColumn(
        "month", month_of("dt")
    )
    stats = (
        parsed.groupBy(batch_id_column())
        .agg(F.min("norec"), F.max("norec"), F.collect_set("month"))
        .collect()
    )
    months = sorted({month for *_, batch_months in stats for month in batch_months})
    range_filter = _build_range_filter(
        sorted((min_norec, max_norec) for _, min_norec, max_norec, _ in stats)
    )

    def read_keys(table: Table) -> DataFrame:
        table.recover()
        return table.read(months).filter(range_filter).select("norec", "line_hash")

    def append_missing_lines(table: Table) -> Report:
        existing_keys = (
            _find_duplicate_candidates(read_keys(table), journal)
            if scattered
            else read_keys(table)
        )
        lines = to_monthly_journal(_find_new_rows(journal, existing_keys))
        return table.append(lines.filter("month IS NOT NULL"), clustered=True)

    if not _is_new_lines_log_enabled(lake):
        return append_missing_lines(lake.journal) | {"months": months}
    in_sync = _checksum(read_keys(lake.journal)) == _checksum(read_keys(lake.new_lines))
    files_before = lake.journal.data_files(months)
    report = append_missing_lines(lake.journal)
    if in_sync:
        lake.new_lines.append(
            lake.journal.read_files(lake.journal.data_files(months) - files_before),
            clustered=True,
        )
    else:
        # After an interrupted run or a refresh, the log and the journal may have been missing different lines.
        append_missing_lines(lake.new_lines)
    return report | {"months": months}


def _find_new_rows(journal: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the distinct raw rows with non-null text whose ``norec`` and ``line_hash`` are not in ``keys``.

    Rows and keys are co-partitioned by batch in a single shuffle, before parsing doubles the row size.
    Key rows have null text, so they sort first.
    """
    df = (
        journal.filter("libelle IS NOT NULL")
        .unionByName(keys, allowMissingColumns=True)
        .repartition(batch_id_column())
    )
    df = df.withColumns(
        {
            "batch": batch_id_column(),
            "line_hash": F.coalesce("line_hash", F.xxhash64("libelle")),
        }
    )
    window = Window.partitionBy("norec", "line_hash", "batch").orderBy("libelle")
    is_stored = (
        F.first("libelle")
        .over(window.rowsBetween(Window.unboundedPreceding, 0))
        .isNull()
    )
    is_duplicate = F.lag("libelle").over(window).eqNullSafe(F.col("libelle"))
    return (
        df.withColumn("is_seen", is_stored | is_duplicate)
        .filter("NOT is_seen")
        .select("norec", "libelle")
    )


def _checksum(keys: DataFrame) -> tuple:
    return tuple(keys.agg(F.count("*"), F.bit_xor(F.xxhash64(*keys.columns))).first())


def enable_new_lines_log(lake: Lake) -> None:
    """Backfill ``lake.new_lines`` and enable it, so every line is logged exactly once, whichever job ingests it.

    Streams read this log instead of the journal, whose files are replaced by refreshes and compaction.
    """
    if not _is_new_lines_log_enabled(lake):
        _append_new_lines(lake.new_lines, lake.journal.read(), None)
        files.write_json(
            lake.spark, lake.progress("new_lines.json"), {"since": local_now()}
        )


def _is_new_lines_log_enabled(lake: Lake) -> bool:
    return files.exists(lake.spark, lake.progress("new_lines.json"))


def _append_new_lines(
    table: Table, lines: DataFrame, months: list[str] | None
) -> Report:
    table.recover()
    return table.append(lines.join(table.read(months), LINE_KEY, "anti"))


def _build_range_filter(ranges: list[tuple[int, int]]) -> Column:
    """Build a predicate that covers the sorted record number ranges and excludes the widest gaps between them."""
    widest_gaps = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )[: _MAX_RANGES - 1]
    starts = sorted([0, *widest_gaps]) if ranges else []
    stops = [*starts[1:], len(ranges)]
    return any_of(
        F.col("norec").between(ranges[start][0], ranges[stop - 1][1])
        for start, stop in zip(starts, stops)
    )


def with_registry_month(registry: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Convert ``entree_date`` (string or timestamp) to wall-clock time and add its ``month``; null if unparseable."""
    data_type = dict(registry.dtypes)["entree_date"]
    if data_type == "string":
        entry_time = parse_time("entree_date", MANUAL_ENTRY_FORMAT)
    elif data_type == "timestamp":
        since_epoch = F.make_dt_interval(
            secs=F.unix_micros("entree_date").cast("decimal(20)") / 1_000_000
        )
        entry_time = from_utc(time_literal("1970-01-01") + since_epoch, zone)
    else:
        entry_time = F.col("entree_date").cast("timestamp_ntz")
    return registry.withColumn("entree_date", entry_time).withColumn(
        "month", month_of("entree_date")
    )


def read_registry_for(
    lake: Lake, folder: str, months: Months, columns: EventColumns = EventColumns()
) -> DataFrame:
    """Read the registry export, skipping files that have no rows in ``months``.

    Its dates are unsorted strings, so Parquet data skipping does not apply. Instead, the months in each file are
    indexed in the lake, and a file is only scanned for indexing if it is new or was rewritten.
    """
    spark, months, index_path = (
        lake.spark,
        month_keys(months),
        lake.progress("registry_files.json"),
    )
    registry = read_validated_export(spark, folder, "stay_registry", columns)
    if months is None:
        return registry

    def read_files(uris: list[str]) -> DataFrame:
        return (
            columns.to_standard(spark.read.parquet(*map(unquote, uris)))
            if uris
            else registry.limit(0)
        )

    versions = {
        uri: f"{uri} {files.get_file_version(spark, unquote(uri))}"
        for uri in registry.inputFiles()
    }
    index = files.read_json(spark, index_path) or {}
    if unindexed_uris := [
        uri for uri, version in versions.items() if version not in index
    ]:
        df = with_registry_month(
            read_files(unindexed_uris).withColumn("file", F.input_file_name())
        )
        updates = {
            urlsplit(uri).path: file_months
            for uri, file_months in df.groupBy("file")
            .agg(F.collect_set("month"))
            .collect()
        }
        index = {
            version: index.get(version, updates.get(urlsplit(uri).path, []))
            for uri, version in versions.items()
        }
        files.write_json(spark, index_path, index)
    return read_files(
        [uri for uri, version in versions.items() if set(index[version]) & set(months)]
    )


def land_registry(lake: Lake, registry: DataFrame, months: Months = None) -> Report:
    """Write the registry rows for ``months``, and report the number of duplicates by patient and billing episode."""
    months = month_keys(months)
    df = with_registry_month(registry)
    if months is not None:
        df = df.filter(F.col("month").isin(months))
    report = lake.registry.replace(df, months)
    report["repeated_keys"] = count_repeats(lake.registry.read(months), ["ipp", "iep"])
    log.info("registry rows that repeat (ipp, iep): %s", report["repeated_keys"])
    return report


def quarantine_journal(
    lake: Lake, journal: DataFrame, settings: JournalSettings = JournalSettings()
) -> Report:
    """Quarantine invalid lines by reason, and report the valid (``sound``) and invalid (``faulty``) counts."""
    write_report = lake.quarantine.replace(
        flag_invalid_lines(journal, settings), clustered=True
    )
    report = {
        "sound": write_report["left_out"],
        "faulty": write_report["rows"],
        "reasons": write_report["partitions"],
    }
    log.info("journal validation: %s", report)
    return report
