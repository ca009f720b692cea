"""Jobs that validate landed exports or convert them to clean files, without loading a record table."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.functions.cells import array_to_column_exprs
from reportsync.functions.times import business_day
from reportsync.operators.joins import skew_join
from reportsync.operators.ordering import first_per_group
from reportsync.periods import Period
from reportsync.plans.loading import (
    SKIPPED_EXPORTS_TABLE,
    with_period_seq,
    plan_periods,
    require_periods,
    select_exports,
)
from reportsync.scratch import materialize
from reportsync.session import run_concurrently
from reportsync.sources.csv_files import CsvFolder
from reportsync.sources.exports import (
    VALID_STATUS,
    PERIOD_KEY,
    REQUEST_ORDER,
    ExportArchive,
    good,
    requested_as_of,
    get_latest_exports,
    get_rejected_exports,
)
from reportsync.sources.journal import Journal, Run
from reportsync.sources.landing import read_landed_files
from reportsync.sources.report_files import FILE_KEY, decode_files
from reportsync.sources.warehouse import Table, Warehouse

CSV_INDEX_TABLE = "csv_files"
DOWNLOAD_TABLE = "download_outcomes"

WRITTEN = "written"


def quarantine_exports(
    warehouse: Warehouse, archive: ExportArchive, now: datetime
) -> DataFrame:
    """Validate every request, log those that cannot be loaded with the reason, and return all validation results."""
    validation_results = archive.assess()
    Journal(warehouse, Run("validate", now)).write(
        "quarantined_exports", get_rejected_exports(validation_results)
    )
    return validation_results


def transcode_landed_files(warehouse: Warehouse, landing_folder: str) -> Table:
    """Transcode unprocessed landed files to UTF-8 and store the text, without shuffling file contents.

    Files that are not valid GBK go to the ``quarantined`` partition with their raw bytes.
    """
    schema = "request_id bigint, file_no int, byte_count bigint, file_text string, file_bytes binary, outcome string"
    table = Table(warehouse, "report_texts", schema, "outcome", bulky=True)
    files = read_landed_files(warehouse.spark, landing_folder, known=table.read())
    is_decoded = F.col("file_text").isNotNull()
    texts = decode_files(files.withColumn("raw", F.col("file_bytes"))).select(
        *FILE_KEY,
        F.length("raw").cast("bigint").alias("byte_count"),
        "file_text",
        F.when(~is_decoded, F.col("raw")).alias("file_bytes"),
        F.when(is_decoded, "decoded").otherwise("quarantined").alias("outcome"),
    )
    table.append_in_place(texts)
    return table


def read_periods(
    warehouse: Warehouse,
    archive: ExportArchive,
    category: str,
    periods: Iterable[str],
    now: datetime,
) -> DataFrame:
    """Read every cinema's cleaned rows for the given days and months, with named columns and lineage metadata.

    ``business_date`` is derived from the row's event time, falling back to the period's start date.
    Periods without a valid export are logged.
    """
    spec = archive.spec(category)
    parsed_periods = [Period.parse(text) for text in periods]
    require_periods(parsed_periods)
    selection = select_exports(
        archive, plan_periods(spec, parsed_periods), archive.cinemas(), now
    )
    Journal(warehouse, Run("read", now, category)).write(
        SKIPPED_EXPORTS_TABLE, selection.skipped
    )
    metadata_cols = [
        "cinema_id",
        "period",
        "request_id",
        "file_no",
        "row_no",
        "event_time",
        "business_date",
    ]
    business_date = F.coalesce(
        business_day("event_time", spec.day_start_hour), "period_start"
    )
    rows = archive.rows(selection.exports).withColumn("business_date", business_date)
    return rows.selectExpr(
        *metadata_cols, *(array_to_column_exprs(spec.cells) or ["header", "cells"])
    )


def export_periods(
    warehouse: Warehouse, archive: ExportArchive, target: CsvFolder, now: datetime
) -> DataFrame:
    """Write each period's latest export as one time-sorted, fully quoted CSV file, and return the file index.

    The path is ``<category>/<cinema>/<period>.csv``. An export with files but no rows produces a header-only
    file. An empty manifest produces no file, and any file from an earlier run for that period is moved aside.
    """
    journal = Journal(warehouse, Run("export", now))
    path = F.format_string("%s/%d/%s.csv", "category", "cinema_id", "period")
    validation_results = archive.assess(requested_as_of(now))
    exports = materialize(
        get_latest_exports(good(validation_results)).withColumn("path", path)
    )
    extracts = archive.headers(exports).select(
        *PERIOD_KEY, "path", "header", "row_count"
    )
    index, *_ = run_concurrently(
        warehouse.spark,
        [
            lambda: _write_files(
                journal, target, extracts, archive.ordered_rows(exports), quote_all=True
            ),
            partial(
                target.set_aside,
                exports.filter(F.col("listed_files") == 0),
                journal.run.key,
            ),
            partial(
                journal.write,
                SKIPPED_EXPORTS_TABLE,
                get_rejected_exports(validation_results),
            ),
        ],
    )
    return index


def download_periods(
    warehouse: Warehouse,
    archive: ExportArchive,
    cinemas: DataFrame,
    category: str,
    periods: Sequence[Period],
    target: CsvFolder,
    now: datetime,
) -> tuple[DataFrame, DataFrame]:
    """For each cinema, process the periods in order and write their latest exports as CSV files.

    The path is ``<cinema>/<category>_<period>.csv``. Returns outcomes and a file index, as in :func:`download_runs`.
    """
    require_periods(periods)
    journal = Journal(warehouse, Run("download", now, category))
    selection = select_exports(
        archive, plan_periods(archive.spec(category), periods), cinemas, now
    )
    journal.write(SKIPPED_EXPORTS_TABLE, selection.skipped)
    download_requests = with_period_seq(selection.planned, periods).withColumns(
        {
            "status": F.when(F.col("request_id").isNull(), "no_good_export").otherwise(
                VALID_STATUS
            ),
            "path": F.format_string("%d/%s_%s.csv", *PERIOD_KEY),
        }
    )
    return _run_downloads(
        journal, archive, download_requests, ["cinema_id"], ["seq"], target
    )


def download_runs(
    warehouse: Warehouse,
    archive: ExportArchive,
    requests: DataFrame,
    target: CsvFolder,
    now: datetime,
) -> tuple[DataFrame, DataFrame]:
    """Write the exports of logged requests to ``<cinema>/<run>/<category>_<search_date>.csv``.

    Requests with the same cinema and run form one download, which stops at the first request without a valid
    export. Returns the per-request outcomes and the file index. An outcome is ``written``, ``replaced`` by a later
    request with the same path, ``empty``, ``failed`` with a ``reason``, or ``skipped``. No other files are modified.
    """
    if requests.isEmpty():
        raise InvalidRequest("the request list is empty")
    path = F.format_string(
        "%d/%d/%s_%s.csv", "cinema_id", "run_id", "category", "search_date"
    )
    download_requests = archive.assess_listed(requests).join(
        requests.select("request_id", path.alias("path")), "request_id"
    )
    journal = Journal(warehouse, Run("download", now))
    return _run_downloads(
        journal,
        archive,
        download_requests,
        ["cinema_id", "run_id"],
        REQUEST_ORDER,
        target,
    )


def merge_runs(
    warehouse: Warehouse,
    archive: ExportArchive,
    predicate: Column,
    target: CsvFolder,
    now: datetime,
) -> DataFrame:
    """Merge the extracts of each run and category, in request order, into one CSV file.

    Invalid exports, and exports whose header differs from the first in their group, are skipped and logged.
    Returns the merged rows with their ``position``.
    """
    journal = Journal(warehouse, Run("merge_runs", now))
    group_cols = ["category", "run_id"]
    validation_results = archive.assess(predicate)
    first_exports = first_per_group(
        good(validation_results).filter(F.col("listed_files") > 0),
        group_cols,
        REQUEST_ORDER,
    )
    has_header_mismatch = (F.col("status") == VALID_STATUS) & (
        F.col("header_digest") != F.col("first_digest")
    )
    first_digests = first_exports.select(
        *group_cols, F.col("header_digest").alias("first_digest")
    )
    checked_exports = materialize(
        skew_join(
            validation_results,
            first_digests,
            group_cols,
            "left",
            spread_by="request_id",
        )
        .withColumn(
            "status",
            F.when(has_header_mismatch, "other_columns").otherwise(F.col("status")),
        )
        .drop("first_digest")
    )
    path = F.format_string("%s/run_%d.csv", *group_cols).alias("path")
    row_counts = (
        good(checked_exports)
        .groupBy(*group_cols)
        .agg(F.sum("row_count").alias("row_count"))
    )
    extracts = (
        archive.headers(first_exports.drop("row_count"))
        .join(row_counts, group_cols)
        .select(path, "header", "row_count")
    )
    rows = materialize(
        archive.ordered_rows(good(checked_exports), group_cols).select(
            *group_cols, "position", "period", "cells"
        )
    )
    run_concurrently(
        warehouse.spark,
        [
            partial(
                _write_files,
                journal,
                target,
                extracts,
                rows.select(path, "*"),
                quote_all=False,
            ),
            partial(
                journal.write,
                SKIPPED_EXPORTS_TABLE,
                get_rejected_exports(checked_exports),
            ),
        ],
    )
    return rows


def _run_downloads(
    journal: Journal,
    archive: ExportArchive,
    requests: DataFrame,
    group_cols: list[str],
    order: list[str],
    target: CsvFolder,
) -> tuple[DataFrame, DataFrame]:
    """Resolve each request's outcome, with one download per ``group_cols`` group, then write only the final files."""
    sort_key = F.col("place")
    is_valid = F.col("status") == VALID_STATUS
    requests = materialize(requests.withColumn("place", F.struct(*order)))
    first_failures = (
        requests.filter(~is_valid)
        .groupBy(*group_cols)
        .agg(F.min(sort_key).alias("stop"))
    )
    outcome = (
        F.when(sort_key > F.col("stop"), "skipped")
        .when(~is_valid, "failed")
        .when(F.col("listed_files") == 0, "empty")
        .otherwise(WRITTEN)
    )
    initial_outcomes = skew_join(
        requests, first_failures, group_cols, "left", spread_by="place"
    ).withColumns(
        {"reason": F.when(outcome == "failed", F.col("status")), "status": outcome}
    )
    is_written = F.col("status") == WRITTEN
    last_writes = (
        initial_outcomes.filter(is_written)
        .groupBy("path")
        .agg(F.max(sort_key).alias("last_write"))
    )
    final_outcomes = materialize(
        skew_join(
            initial_outcomes,
            materialize(last_writes),
            ["path"],
            "left",
            spread_by="place",
        )
        .withColumn(
            "status",
            F.when(is_written & (sort_key < F.col("last_write")), "replaced").otherwise(
                F.col("status")
            ),
        )
        .drop("place", "stop", "last_write", "bad_file_no")
    )
    exports = final_outcomes.filter(is_written).drop("status", "reason")
    request_cols = ["request_id", "run_id", *PERIOD_KEY]
    extracts = archive.headers(exports).select(
        *request_cols, "path", "header", "row_count"
    )
    outcomes, index = run_concurrently(
        journal.warehouse.spark,
        [
            partial(
                journal.write,
                DOWNLOAD_TABLE,
                final_outcomes.select(*request_cols, "status", "reason", "row_count"),
            ),
            lambda: _write_files(
                journal, target, extracts, archive.ordered_rows(exports), quote_all=True
            ),
        ],
    )
    return outcomes, index


def _write_files(
    journal: Journal,
    target: CsvFolder,
    extracts: DataFrame,
    rows: DataFrame,
    quote_all: bool,
) -> DataFrame:
    index = materialize(target.write(extracts, rows, quote_all))
    file_stats = index.groupBy(
        F.lit(target.folder).alias("folder"), "path", "row_count"
    ).agg(F.sum("length").alias("bytes"))
    journal.write(CSV_INDEX_TABLE, file_stats)
    return index
