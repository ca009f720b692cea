"""Repair jobs for stored records. Each job rewrites only the affected date partitions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.functions.cells import (
    cell_array,
    fingerprint,
    array_to_column_exprs,
    concat_cells,
    replace_cell,
)
from reportsync.functions.literals import small_frame
from reportsync.functions.times import business_day, format_time
from reportsync.operators.changes import (
    find_reloaded_duplicates,
    find_unmatched_rows,
    union_all,
)
from reportsync.operators.ordering import first_per_group
from reportsync.operators.selection import HOSTED_TABLE_KEY, RECORD_KEY
from reportsync.plans.loading import SKIPPED_EXPORTS_TABLE, require_non_blank
from reportsync.scratch import materialize
from reportsync.session import run_concurrently
from reportsync.sources.exports import (
    ExportArchive,
    is_day_request_for,
    good,
    requested_as_of,
    get_latest_exports,
    get_rejected_exports,
)
from reportsync.sources.journal import Journal, Run
from reportsync.sources.pages import get_latest_records, get_unreadable_pages
from reportsync.sources.records import (
    HostedTableRegistry,
    RecordTable,
    record_schema,
    table_name,
)
from reportsync.sources.warehouse import Table, Warehouse
from reportsync.specs import TICKETS, ReportSpec

UNREADABLE_PAGES_TABLE = "unreadable_pages"


def delete_by_ids(
    warehouse: Warehouse, spec: ReportSpec, requests: DataFrame, now: datetime
) -> RecordTable:
    """Delete the records that match a request on cinema, table label and record ID, and log the row count."""
    table = RecordTable(warehouse, spec)
    deleted_count = table.delete(requests.select(*RECORD_KEY).dropna().distinct())
    Journal(warehouse, Run.unique("delete", now)).status(
        "done", deleted_rows=deleted_count
    )
    return table


def preview_deletes(
    warehouse: Warehouse, spec: ReportSpec, requests: DataFrame
) -> DataFrame:
    """Dry-run the delete requests and return the ``outcome`` of each distinct request.

    The outcome is ``deletes`` for an exact match (with the record's ``business_date``), ``other_label`` or
    ``other_cinema`` if the ID exists under a different label or cinema, and ``unknown_id`` if it is not found.
    For a small set of requests, only the row groups that may contain the requested IDs are read.
    """
    request_counts = materialize(
        requests.groupBy(*RECORD_KEY).agg(F.count("*").alias("requests"))
    )
    id_matches = RecordTable(warehouse, spec).find(
        request_counts.select("record_id").dropna()
    )
    stored_keys = id_matches.selectExpr(
        "record_id",
        "cinema_id AS own_cinema",
        "table_label AS own_label",
        "business_date",
    )
    match_rank = (
        F.when(F.col("own_cinema").isNull(), 3)
        .when(F.col("own_cinema") != F.col("cinema_id"), 2)
        .when(~F.col("own_label").eqNullSafe(F.col("table_label")), 1)
        .otherwise(0)
    )
    candidates = request_counts.join(stored_keys, "record_id", "left").withColumn(
        "distance", match_rank
    )
    outcome = F.get(
        F.lit(["deletes", "other_label", "other_cinema", "unknown_id"]), "distance"
    ).alias("outcome")
    best_matches = first_per_group(
        candidates, RECORD_KEY, ["distance", "business_date"]
    )
    return best_matches.select(*RECORD_KEY, "requests", outcome, "business_date")


def drop_hosted_tables(
    warehouse: Warehouse, spec: ReportSpec, label: str, now: datetime
) -> None:
    """Drop every cinema's hosted table with the given label, delete its records and log the row count."""
    require_non_blank(label, "table label")
    drop_keys = small_frame(
        warehouse.spark, [(spec.category, label)], "category string, table_label string"
    )
    deleted_count = RecordTable(warehouse, spec).delete(drop_keys.select("table_label"))
    HostedTableRegistry(warehouse).replace([spec.category], drop_keys)
    Journal(warehouse, Run.unique("drop", now)).status(
        "done", deleted_rows=deleted_count
    )


def deduplicate_loads(
    warehouse: Warehouse, spec: ReportSpec, now: datetime
) -> DataFrame:
    """Delete records duplicated by a later load and return the audit log, which is written before the delete."""
    table = RecordTable(warehouse, spec)
    duplicates = Journal(warehouse, Run.unique("dedupe", now)).write(
        "removed_copies", find_reloaded_duplicates(table.read(), spec)
    )
    table.delete(duplicates.select("cinema_id", "record_id"))
    return duplicates


def merge_changed_rows(
    warehouse: Warehouse,
    archive: ExportArchive,
    now: datetime,
    category: str = TICKETS.category,
) -> DataFrame:
    """Sync each business day with its latest valid export using the minimal set of deletes and inserts.

    Unchanged records keep their IDs. Rows are compared as text after normalizing the timestamp, and
    duplicate counts must match. Rows whose timestamp is null or outside their business day are ignored.
    Returns the change log.
    """
    journal = Journal(warehouse, Run.unique("merge", now))
    table = RecordTable(warehouse, archive.spec(category))
    validation_results = archive.assess(
        is_day_request_for(table.spec) & requested_as_of(now)
    )
    exports = materialize(get_latest_exports(good(validation_results)))
    combined_rows = materialize(_union_stored_and_exported(table, archive, exports))
    oldest_first = ["loaded_at", "record_id", "file_no", "row_no"]
    changes = materialize(
        find_unmatched_rows(
            combined_rows,
            ["cinema_id", "business_date", "content"],
            "stored",
            oldest_first,
        )
    )
    deletes = changes.filter("stored").select("cinema_id", "record_id")
    inserts = changes.filter("NOT stored").withColumn(
        "table_label", table.spec.label_column(F.col("business_date"))
    )
    action = F.when(F.col("stored"), "delete").otherwise("insert").alias("action")
    log_entries = changes.select(
        "cinema_id",
        "business_date",
        action,
        "record_id",
        concat_cells().alias("row_text"),
    )
    change_log, partitions, *_ = run_concurrently(
        warehouse.spark,
        [
            partial(journal.write, "merged_changes", log_entries),
            partial(table.partitions_of, changes),
            partial(
                journal.write,
                SKIPPED_EXPORTS_TABLE,
                get_rejected_exports(validation_results),
            ),
            partial(
                HostedTableRegistry(warehouse).create,
                inserts.withColumn("category", F.lit(category)),
            ),
        ],
    )
    table.replace(partitions, deletes, table.new_records(inserts, journal.run))
    return change_log


def restore_from_pages(
    warehouse: Warehouse,
    pages: DataFrame,
    specs: Mapping[str, ReportSpec],
    now: datetime,
) -> DataFrame:
    """Restore page dumps into tables separate from the live ones and return their records with ``cells``.

    A previously restored record is overwritten only by a version dumped at the same time or later, so
    dumps can be processed in any order.
    """
    journal = Journal(warehouse, Run("restore", now))
    latest_records, _ = run_concurrently(
        warehouse.spark,
        [
            lambda: materialize(get_latest_records(pages, specs), ["category"]),
            lambda: journal.write(UNREADABLE_PAGES_TABLE, get_unreadable_pages(pages)),
        ],
    )
    categories = [
        row.category for row in latest_records.select("category").distinct().collect()
    ]
    restored_dfs = run_concurrently(
        warehouse.spark,
        [
            partial(
                _upsert_restored_records, warehouse, specs[category], latest_records
            )
            for category in categories
        ],
    )
    return union_all([latest_records.drop("dumped_at").limit(0), *restored_dfs])


def _union_stored_and_exported(
    table: RecordTable, archive: ExportArchive, exports: DataFrame
) -> DataFrame:
    """Union the stored and exported rows for the cinemas and business days covered by ``exports``."""
    spec = table.spec
    day_keys = exports.select("cinema_id", F.col("period_start").alias("business_date"))
    canonical_time = format_time(F.col("event_time"), spec.accuracy)
    stored_rows = (
        table.read(table.partitions_of(day_keys))
        .join(day_keys, day_keys.columns, "left_semi")
        .withColumn("event_time", spec.event_time())
        .withColumn(
            "cells",
            replace_cell(
                cell_array(spec.cells), F.lit(spec.time_index), canonical_time
            ),
        )
        .select(*day_keys.columns, "event_time", "cells", "record_id", "loaded_at")
    )
    exported_rows = archive.rows(exports).select(
        *day_keys.columns,
        "event_time",
        "cells",
        "run_id",
        "request_id",
        "period",
        "file_no",
        "row_no",
    )
    return (
        stored_rows.unionByName(exported_rows, allowMissingColumns=True)
        .filter(
            business_day("event_time", spec.day_start_hour) == F.col("business_date")
        )
        .withColumns(
            {
                "stored": F.col("record_id").isNotNull(),
                "content": fingerprint(concat_cells()),
            }
        )
        .drop("event_time")
    )


def _upsert_restored_records(
    warehouse: Warehouse, spec: ReportSpec, copies: DataFrame
) -> DataFrame:
    schema = record_schema(spec.cells, {"page_id": "bigint", "copies": "bigint"})
    table = Table(
        warehouse,
        table_name(spec, "restored"),
        schema,
        "business_date",
        HOSTED_TABLE_KEY,
    )
    version = F.struct("loaded_at", "page_id")
    existing_versions = table.read().select(
        *RECORD_KEY, version.alias("_held"), F.col("business_date").alias("_held_day")
    )
    upserts = (
        copies.filter(F.col("category") == spec.category)
        .selectExpr(
            *RECORD_KEY,
            "dumped_at AS loaded_at",
            "page_id",
            "copies",
            *array_to_column_exprs(spec.cells),
        )
        .withColumn("business_date", spec.day())
        .join(existing_versions, RECORD_KEY, "left")
        .filter(F.col("_held").isNull() | (version >= F.col("_held")))
    )
    # An edit may have changed a record's business date, so rewrite both the old and the new partition.
    previous_date = F.when(F.col("_held").isNull(), F.col("business_date")).otherwise(
        F.col("_held_day")
    )
    partitions = table.partitions_of(
        upserts.select(
            F.explode(F.array("business_date", previous_date)).alias("business_date")
        )
    )
    table.replace(
        partitions, upserts.select(*RECORD_KEY), upserts.drop("_held", "_held_day")
    )
    return table.read().select(
        F.lit(spec.category).alias("category"),
        *RECORD_KEY,
        "page_id",
        "copies",
        cell_array(spec.cells).alias("cells"),
    )
