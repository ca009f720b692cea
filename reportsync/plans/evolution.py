"""Schema evolution for reports that gain columns: widen specs and tables, then load the exports with header drift."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.errors import SchemaMismatch
from reportsync.functions.literals import small_frame
from reportsync.plans.loading import collect_days_by_category, load_exports
from reportsync.scratch import materialize
from reportsync.session import run_concurrently
from reportsync.sources.exports import (
    ExportArchive,
    good,
    listed_file_numbers,
    in_categories,
)
from reportsync.sources.journal import Journal, Run, get_log_table
from reportsync.sources.records import HostedTableRegistry, RecordTable
from reportsync.sources.report_files import explode_rows_by_name
from reportsync.sources.warehouse import Warehouse
from reportsync.specs import ReportSpec, normalize_column_names

WIDENED_SPECS_TABLE = "widened_specs"
# More new columns than this in one run indicate corrupt input (e.g. data rows read as headers), not a schema change.
MAX_NEW_COLUMNS = 2000

_SPEC_SCHEMA = "category string, header_names array<string>, cells array<string>"


def load_recorded_specs(
    warehouse: Warehouse, specs: Mapping[str, ReportSpec]
) -> dict[str, ReportSpec]:
    """Return the specs updated with all columns that have been added to their stored tables."""
    log_table = get_log_table(warehouse, WIDENED_SPECS_TABLE)
    recorded_specs = dict(specs)
    for version in sorted(
        log_table.read().collect() if log_table else [],
        key=lambda version: len(version.cells),
    ):
        if spec := specs.get(version.category):
            recorded_specs[spec.category] = replace(
                spec, header_names=version.header_names, cells=version.cells
            )
    return recorded_specs


def named_as_stored(
    warehouse: Warehouse, specs: Mapping[str, ReportSpec]
) -> dict[str, ReportSpec]:
    """Align the configured specs' column names with their widened tables, whether or not they list the new columns."""
    aligned_specs = dict(specs)
    for category, recorded in load_recorded_specs(warehouse, specs).items():
        header = specs[category].header_names
        if recorded is not specs[category]:
            widest = (
                recorded
                if _has_prefix(recorded.header_names, header)
                else extend_spec_header(recorded, header)
            )
            aligned_specs[category] = replace(
                specs[category], cells=widest.cells[: len(header)]
            )
    return aligned_specs


def extend_spec_header(spec: ReportSpec, header_names: Sequence[str]) -> ReportSpec:
    """Return the spec with an extended header. Dropping or moving a column is rejected: stored rows would be misread."""
    if not _has_prefix(header_names, spec.header_names):
        raise SchemaMismatch(
            f"the new header of {spec.category} drops or moves a stored column"
        )
    column_names = normalize_column_names(
        [*spec.cells, *header_names[len(spec.cells) :]]
    )
    return replace(spec, header_names=list(header_names), cells=column_names)


def widen_table(
    warehouse: Warehouse, spec: ReportSpec, header_names: Sequence[str], now: datetime
) -> ReportSpec:
    """Add an extended header's columns to a category's table without rewriting its files, and record the new spec."""
    current_spec = load_recorded_specs(warehouse, {spec.category: spec})[spec.category]
    return _widen_tables(
        warehouse, [(current_spec, extend_spec_header(current_spec, header_names))], now
    )[spec.category]


def evolve_schema(
    warehouse: Warehouse, archive: ExportArchive, now: datetime
) -> dict[str, ReportSpec]:
    """Load all exports of the configured categories, including those with header drift, and return the new specs.

    Valid exports are loaded first. The unknown columns in the drifted files are then added to each table in code
    point order, and those files' rows are appended by column name. A renamed column is treated as new, and columns
    are never dropped. A rerun loads only newly arrived data and whatever an interrupted run left unwritten.
    """
    configured_specs = [spec for spec in archive.specs.values() if spec.header_names]
    assessed_df = archive.assess(in_categories(configured_specs)).withColumn(
        "table_label", archive.label(F.col("period_start"))
    )
    drifted_df = assessed_df.filter(F.col("status") == "header_drift")
    listed_files_df = drifted_df.withColumn(
        "file_no", F.explode(listed_file_numbers(F.col("listed_files")))
    )
    files_df, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(archive.split(listed_files_df), bulky=True),
            partial(
                load_exports,
                warehouse,
                archive,
                good(assessed_df),
                Run("stored", now, clocked=False),
                resume=True,
            ),
        ],
    )

    specs = load_recorded_specs(
        warehouse, {spec.category: spec for spec in configured_specs}
    )
    new_columns = _find_new_columns(files_df, replace(archive, specs=specs))
    spec_changes = [
        (
            specs[category],
            extend_spec_header(
                specs[category], [*specs[category].header_names, *names]
            ),
        )
        for category, names in new_columns
    ]
    specs |= _widen_tables(warehouse, spec_changes, now)

    rows_df = replace(archive, specs=specs).clean(explode_rows_by_name(files_df, specs))
    run = Run("drifted", now, clocked=False)

    def append_drifted_rows(category: str, days: set[str]) -> None:
        table = RecordTable(warehouse, specs[category])
        table.append(
            table.unwritten(
                table.new_records(rows_df.filter(F.col("category") == category), run),
                run,
                days,
            )
        )

    append_tasks = [
        partial(append_drifted_rows, *category_days)
        for category_days in collect_days_by_category(drifted_df).items()
    ]
    run_concurrently(
        warehouse.spark,
        [*append_tasks, partial(HostedTableRegistry(warehouse).create, drifted_df)],
    )
    return specs


def _has_prefix(header: Sequence[str], prefix: Sequence[str]) -> bool:
    return list(header[: len(prefix)]) == list(prefix)


def _find_new_columns(
    files_df: DataFrame, archive: ExportArchive
) -> list[tuple[str, list[str]]]:
    known_columns = F.array_append(
        archive.setting(lambda spec: spec.header_names, "array<string>"), ""
    )
    new_columns = (
        files_df.select("category", F.explode(F.array_except("header", known_columns)))
        .distinct()
        .take(MAX_NEW_COLUMNS + 1)
    )
    if len(new_columns) > MAX_NEW_COLUMNS:
        raise SchemaMismatch(
            f"the drifted headers hold more than {MAX_NEW_COLUMNS} unknown names"
        )
    columns_by_category = defaultdict(list)
    for category, name in sorted(new_columns):
        columns_by_category[category].append(name)
    return list(columns_by_category.items())


def _widen_tables(
    warehouse: Warehouse,
    spec_changes: Sequence[tuple[ReportSpec, ReportSpec]],
    now: datetime,
) -> dict[str, ReportSpec]:
    """Record the new specs, then open each table with its new spec. If interrupted in between, the next open widens it."""
    widened_specs = {
        new.category: new
        for old, new in spec_changes
        if len(new.cells) > len(old.cells)
    }
    for old, _ in spec_changes:
        RecordTable(warehouse, old)
    if widened_specs:
        versions = [
            (spec.category, spec.header_names, spec.cells)
            for spec in widened_specs.values()
        ]
        journal = Journal(warehouse, Run.unique("widen", now))
        journal.write(
            WIDENED_SPECS_TABLE, small_frame(warehouse.spark, versions, _SPEC_SCHEMA)
        )
    return {new.category: RecordTable(warehouse, new).spec for _, new in spec_changes}
