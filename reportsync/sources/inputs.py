"""Read the input tables from a Parquet folder using explicit schemas."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from reportsync.sources.exports import ExportArchive
from reportsync.specs import (
    GOODS,
    RECHARGES,
    SCREENINGS,
    SPENDING,
    STOCK,
    TICKETS,
    ReportSpec,
    read_specs,
)

RECORD_KEYS_SCHEMA = (
    "record_id string, cinema_id bigint, table_label string, loaded_at timestamp_ntz"
)

# Specs of the categories that have hosted table dumps, keyed by input table name.
HOSTED_SPECS = {
    "ticket_records": TICKETS,
    "goods_records": GOODS,
    "recharge_records": RECHARGES,
    "spend_records": SPENDING,
    "stock_records": STOCK,
    "screening_records": SCREENINGS,
}

_REQUESTS_SCHEMA = """request_id bigint, run_id bigint, run_kind string, cinema_id bigint,
    category string, span string, search_date string, requested_at timestamp_ntz, response string"""
_FILES_SCHEMA = "request_id bigint, file_no int, file_path string, landed_at timestamp_ntz, file_bytes binary"

SCHEMAS = {
    "report_specs": """category string, base_label string, header_names array<string>, time_index int,
        accuracy string, second_index int""",
    "cinemas": """cinema_id bigint, cinema_code string, cinema_name string, region_name string,
        lease_code string, link_code string, channel_code string, app_key string, secret_key string""",
    "export_requests": _REQUESTS_SCHEMA,
    "export_files": _FILES_SCHEMA,
    "night_requests": _REQUESTS_SCHEMA,
    "night_files": _FILES_SCHEMA,
    "service_replies": """reply_id bigint, cinema_id bigint, table_label string, http_status int,
        message string, id_prefix string""",
    "record_pages": """page_id bigint, scan_id bigint, cinema_id bigint, table_label string,
        request_token string, dumped_at timestamp_ntz, body string""",
    "delete_requests": "record_id string, cinema_id bigint, table_label string, requested_at timestamp_ntz",
    **{
        name: ", ".join(
            [RECORD_KEYS_SCHEMA, *(f"{cell} string" for cell in spec.cells)]
        )
        for name, spec in HOSTED_SPECS.items()
    },
}

_RECORD_TABLES = {spec.category: name for name, spec in HOSTED_SPECS.items()}


@dataclass(frozen=True)
class Inputs:
    """Reader for a folder that stores each input table as ``<name>.parquet`` (a file or a directory).

    ``adjust_specs`` receives the configured specs and returns the specs that the jobs should use.
    """

    spark: SparkSession
    folder: str
    adjust_specs: Callable[[Mapping[str, ReportSpec]], dict[str, ReportSpec]] = dict

    def path(self, name: str) -> str:
        return posixpath.join(self.folder, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def records(self, spec: ReportSpec) -> DataFrame:
        """Read the hosted table dump for a category."""
        return self.table(_RECORD_TABLES[spec.category])

    def tables(self, *specs: ReportSpec) -> list[tuple[ReportSpec, DataFrame]]:
        """Return each spec paired with its hosted table dump."""
        return [(spec, self.records(spec)) for spec in specs]

    @cached_property
    def specs(self) -> dict[str, ReportSpec]:
        return self.adjust_specs(read_specs(self.table("report_specs")))

    @cached_property
    def archive(self) -> ExportArchive:
        return ExportArchive(
            self.table("export_requests"), self.table("export_files"), self.specs
        )

    @cached_property
    def night_archive(self) -> ExportArchive:
        """The separate export archive for the ticket sync that requests data by business day."""
        return ExportArchive(
            self.table("night_requests"), self.table("night_files"), self.specs
        )
