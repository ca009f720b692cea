"""Ingestion queries that turn export requests and landed files into cleaned rows and CSV files."""

from __future__ import annotations

from datetime import date, datetime, time
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportsync.functions.cells import concat_cells
from reportsync.functions.literals import small_frame
from reportsync.operators import requests
from reportsync.periods import Period
from reportsync.plans import download
from reportsync.plans.append import build_backfill_requests
from reportsync.plans.timetable import due_ticks, tick_requests
from reportsync.queries.scenario import NOW, TODAY, create_seeded_warehouse
from reportsync.scratch import new_scratch_path
from reportsync.session import run_concurrently
from reportsync.sources import report_files
from reportsync.sources.csv_files import CsvFolder
from reportsync.sources.exports import ExportArchive
from reportsync.sources.file_pieces import DecodedFiles
from reportsync.sources.inputs import Inputs
from reportsync.sources.landing import land_files, list_landed_files
from reportsync.sources.landing_area import LandingArea
from reportsync.sources.raw_files import RawFolder
from reportsync.sources.report_files import FILE_KEY
from reportsync.specs import GOODS

_RUN_DATES = [date(2024, 1, 1), date(2024, 3, 1), date(2024, 4, 1), TODAY]
_SCANNED_PERIODS = ["2024-03", "2024-04-04", "2024-04-05"]
# Much smaller than the default so that typical files are also split.
_SMALL_SPLIT_BYTES = 8 << 10


def validate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request with its first validation error, or its period if it is valid."""
    validated_requests = requests.with_period(
        Inputs(spark, data_dir).table("export_requests")
    )
    return validated_requests.select(
        "request_id", "error", "period", "period_start", "period_end"
    )


def plan_backfill_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each cinema's backfill requests as of New Year's Day, the day after a leap day, a quarter start and today."""
    inputs = Inputs(spark, data_dir)
    return build_backfill_requests(inputs.table("cinemas"), inputs.specs, *_RUN_DATES)


def plan_tick_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each cinema's signed requests for every hourly and daily schedule tick on ``_RUN_DATES``."""
    inputs = Inputs(spark, data_dir)
    ticks_per_day = (
        due_ticks(datetime.combine(day, time.min), datetime.combine(day, time.max))
        for day in _RUN_DATES
    )
    return tick_requests(
        inputs.table("cinemas"), inputs.specs, *chain.from_iterable(ticks_per_day)
    )


def sign_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message and signature of each valid request."""
    inputs = Inputs(spark, data_dir)
    return requests.sign_requests(
        inputs.table("export_requests"), inputs.table("cinemas")
    )


def explode_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each response into its download entries, distinguishing empty exports from errors."""
    return requests.explode_manifest_entries(
        Inputs(spark, data_dir).table("export_requests")
    )


def decrypt_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decrypt the URL of each download entry."""
    inputs = Inputs(spark, data_dir)
    return requests.decrypt_download_urls(
        inputs.table("export_requests"), inputs.table("cinemas")
    )


def scan_report_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the downloaded files to a landing directory, transcode them to UTF-8 and return the stored text."""
    inputs = Inputs(spark, data_dir)
    landing_dir = new_scratch_path(spark, "landing")
    land_files(inputs.table("export_files"), landing_dir)
    transcoded_files = download.transcode_landed_files(
        create_seeded_warehouse(inputs), landing_dir
    ).read()
    return transcoded_files.select(
        *FILE_KEY,
        "byte_count",
        (F.col("outcome") == "decoded").alias("decoded"),
        "file_text",
    )


def strip_report_framing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data lines of all files, numbered per file and per request."""
    return report_files.explode_numbered_lines(
        Inputs(spark, data_dir).table("export_files")
    )


def parse_ragged_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all files, truncating or padding each row to the header's column count."""
    rows = report_files.parse_file_rows(Inputs(spark, data_dir).table("export_files"))
    return rows.select(*FILE_KEY, "row_no", "found_cells", "cells")


def parse_large_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``parse_ragged_csv``, reading each landed file in parallel byte-range splits."""
    landing_dir = new_scratch_path(spark, "landing")
    land_files(Inputs(spark, data_dir).table("export_files"), landing_dir)
    files = DecodedFiles.read(
        list_landed_files(spark, landing_dir),
        RawFolder.at(spark, landing_dir),
        _SMALL_SPLIT_BYTES,
    )
    return files.rows().select(*FILE_KEY, "row_no", "found_cells", "cells")


def validate_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each request's export, with the reason if it cannot be loaded."""
    inputs = Inputs(spark, data_dir)
    validation_results = download.quarantine_exports(
        create_seeded_warehouse(inputs), inputs.archive, NOW
    )
    return validation_results.select(
        "request_id", "status", "bad_file_no", "listed_files", "row_count"
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between the landed files' headers and the configured headers."""
    archive = Inputs(spark, data_dir).archive
    return report_files.detect_header_drift(
        archive.files, archive.requests, archive.specs
    )


def conform_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conform the rows of all files to their category's schema, matching columns by name."""
    archive = Inputs(spark, data_dir).archive
    rows = report_files.parse_conformed_rows(
        archive.files, archive.requests, archive.specs
    )
    return rows.withColumn("row_text", concat_cells()).drop("cells")


def scan_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the goods sales for March and the last two days directly from the exports."""
    inputs = Inputs(spark, data_dir)
    return _scan_goods_sales(inputs, inputs.archive)


def scan_landing_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the same sales as ``scan_periods`` from a full landing area, pruned to the three periods' directories."""
    inputs = Inputs(spark, data_dir)
    landing_area = LandingArea(spark, new_scratch_path(spark, "landing"))
    archive = inputs.archive
    run_concurrently(
        spark,
        [
            partial(landing_area.land_requests, archive.requests),
            partial(landing_area.land_files, archive.files, archive.requests),
        ],
    )
    return _scan_goods_sales(
        inputs,
        landing_area.archive_of(
            GOODS.category, map(Period.parse, _SCANNED_PERIODS), archive.specs
        ),
    )


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each current export to a CSV file and read the rows back."""
    inputs = Inputs(spark, data_dir)
    output_folder = CsvFolder(new_scratch_path(spark, "csv"))
    file_index = download.export_periods(
        create_seeded_warehouse(inputs), inputs.archive, output_folder, NOW
    )
    return output_folder.read(file_index).select(
        "cinema_id", "category", "period", "position", concat_cells().alias("row_text")
    )


def download_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV rows written by the manual downloads, plus a status row for each request that produced none."""
    inputs = Inputs(spark, data_dir)
    manual_requests = inputs.archive.requests.filter(F.col("run_kind") == "manual")
    if manual_requests.isEmpty():
        request_schema = "request_id bigint, run_id bigint, cinema_id bigint"
        return small_frame(
            spark,
            [],
            f"{request_schema}, status string, reason string, position bigint, row_text string",
        )
    output_folder = CsvFolder(new_scratch_path(spark, "csv"))
    outcomes, file_index = download.download_runs(
        create_seeded_warehouse(inputs),
        inputs.archive,
        manual_requests,
        output_folder,
        NOW,
    )
    rows = output_folder.read(file_index).withColumns(
        {"status": F.lit(download.WRITTEN), "row_text": concat_cells()}
    )
    unwritten_or_empty = outcomes.filter(
        (F.col("status") != download.WRITTEN) | (F.col("row_count") == 0)
    )
    return rows.unionByName(
        unwritten_or_empty.withColumn("position", F.lit(0)), allowMissingColumns=True
    ).select(
        "request_id", "run_id", "cinema_id", "status", "reason", "position", "row_text"
    )


def union_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the backfill extracts into one CSV file per run and category, and return the merged rows."""
    inputs = Inputs(spark, data_dir)
    output_folder = CsvFolder(new_scratch_path(spark, "csv"))
    rows = download.merge_runs(
        create_seeded_warehouse(inputs),
        inputs.archive,
        F.col("run_kind") == "backfill",
        output_folder,
        NOW,
    )
    return rows.select(
        "run_id", "category", "position", "period", concat_cells().alias("row_text")
    )


def _scan_goods_sales(inputs: Inputs, archive: ExportArchive) -> DataFrame:
    return download.read_periods(
        create_seeded_warehouse(inputs), archive, GOODS.category, _SCANNED_PERIODS, NOW
    ).select(
        *("cinema_id", "period", *FILE_KEY, "row_no"),
        F.col("event_time").alias("sold_at"),
        *(
            "business_date",
            "order_no",
            "goods_name",
            "quantity",
            "combo_contents",
            "paid_amount",
        ),
    )
