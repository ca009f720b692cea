"""Record tables for each report category, and the registry of hosted tables that the records belong to.

All cinemas and labels of a category share one warehouse table. It is partitioned by business day, and
records are appended, replaced and expired at that granularity.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest, SchemaMismatch
from reportsync.functions.cells import cell_array, array_to_column_exprs, quoted
from reportsync.functions.literals import nested_literal, small_frame
from reportsync.functions.times import business_day, timestamp_literal, parse_time
from reportsync.operators.changes import require_columns, union_all
from reportsync.operators.joins import skew_join
from reportsync.operators.selection import HOSTED_TABLE_KEY, STRAY_DAY
from reportsync.scratch import materialize
from reportsync.session import alongside, run_concurrently
from reportsync.sources.inputs import RECORD_KEYS_SCHEMA
from reportsync.sources.journal import Run
from reportsync.sources.warehouse import Table, Warehouse
from reportsync.specs import (
    RESERVED_NAMES,
    ReportSpec,
    normalize_column_names,
    index_in_header,
)

# Lineage of a loaded record; all null for imported records. A record is partitioned under a day in its
# export's period. If its timestamp falls on a different business day, ``stray_day`` holds that day.
LINEAGE_COLUMNS = {
    "run_id": "bigint",
    "request_id": "bigint",
    "period": "string",
    "file_no": "int",
    "row_no": "bigint",
    "position": "bigint",
    STRAY_DAY: "string",
}

REGISTRY_KEY = ["category", *HOSTED_TABLE_KEY]


def table_name(spec: ReportSpec, kind: str = "records") -> str:
    """Return the warehouse table name for a category's records, or for another ``kind`` of copy of them."""
    return f"{kind}_{re.sub('[^0-9a-z]', '_', spec.category.lower())}"


def record_schema(cells: Sequence[str], extra_columns: dict[str, str]) -> str:
    """Build a DDL schema from the record keys, string cell columns, extra columns and ``business_date``."""
    columns = {
        **dict.fromkeys(cells, "string"),
        **extra_columns,
        "business_date": "date",
    }
    return ", ".join(
        [
            RECORD_KEYS_SCHEMA,
            *(f"{quoted(name)} {data_type}" for name, data_type in columns.items()),
        ]
    )


@dataclass(frozen=True)
class RecordChange:
    """A pending change to a category's records, passed to the warehouse's ``watcher`` callback.

    ``deleted`` and ``added`` have the schema of :meth:`RecordTable.read_cells`. ``targets`` lists the hosted tables
    being loaded, including those that receive no rows, each with the ``header`` it would be created with.
    """

    spec: ReportSpec
    deleted: DataFrame | None = None
    added: DataFrame | None = None
    targets: DataFrame | None = None


class RecordTable(Table):
    """Record table for a category whose columns are declared in its spec.

    Schema evolution is append-only: new trailing columns are added, while removed or reordered ones are rejected.
    """

    extra_columns = LINEAGE_COLUMNS

    def __init__(self, warehouse: Warehouse, spec: ReportSpec):
        stored_schema = warehouse.stored_schema(table_name(spec))
        common_cols = (
            list(spec.cells)
            if stored_schema is None
            else [name for name in stored_schema.names if name in spec.cells]
        )
        if common_cols != list(spec.cells[: len(common_cols)]):
            raise SchemaMismatch(
                f"the spec of {spec.category} moves columns of its stored table"
            )
        schema = record_schema(common_cols, self.extra_columns)
        sort_cols = [*HOSTED_TABLE_KEY, spec.time_cell()]
        # Time is the only cell in the sort order, so min/max statistics on the others would rarely skip a row group.
        unsorted_cols = [
            name for index, name in enumerate(spec.cells) if index != spec.time_index
        ]
        super().__init__(
            warehouse,
            table_name(spec),
            schema,
            "business_date",
            sort_cols,
            id_column="record_id",
            unsearched=unsorted_cols,
        )
        if new_cols := spec.cells[len(common_cols) :]:
            self.add_columns(", ".join(f"{quoted(name)} string" for name in new_cols))
        self.spec = spec

    def append(self, rows: DataFrame, targets: DataFrame | None = None) -> None:
        if self._warehouse.watcher:
            rows = materialize(rows, unsearched=self.spec.cells)
            self._announce(None, rows, targets)
        super().append(rows)

    def replace(
        self,
        partitions: Collection,
        keys: DataFrame,
        rows: DataFrame | None = None,
        targets: DataFrame | None = None,
        is_materialized: bool = False,
    ) -> None:
        """Write the new partitions concurrently with the watcher callback, and commit only after it finishes.

        Both read ``rows``, so it is materialized first unless ``is_materialized`` is set.
        """
        if not self._warehouse.watcher:
            return super().replace(partitions, keys, rows)
        if rows is not None and not is_materialized:
            rows = materialize(rows, unsearched=self.spec.cells)

        def notify_watcher() -> None:
            has_records = not self.partitions().isdisjoint(
                day and str(day) for day in partitions
            )
            deleted = (
                self._matching(self.read(partitions), keys, "left_semi")
                if has_records
                else None
            )
            self._announce(deleted, rows, targets)

        with alongside(self.spark, notify_watcher) as wait_for_watcher:
            super().replace(partitions, keys, rows, consent=wait_for_watcher)

    def expire(self, days: Collection) -> None:
        """Delete all records for the given business days."""
        self._announce(self.read(days), None, None)
        self.drop(days)

    def days_before(self, day: date) -> set[str]:
        """Return the business day partitions earlier than ``day``."""
        return {
            partition
            for partition in self.partitions()
            if partition and partition < day.isoformat()
        }

    def days_after(self, day: date) -> set[str]:
        return {
            partition
            for partition in self.partitions()
            if partition and partition > day.isoformat()
        }

    def labelled(self, label: str) -> DataFrame:
        """Return the records with the given ``table_label``, across all cinemas."""
        return self.read().filter(F.col("table_label") == label)

    def read_cells(self) -> DataFrame:
        """Read the records in the schema common to all categories, with ``category``, ``header`` and ``cells``."""
        return self.as_cells(self.read())

    def as_cells(self, records: DataFrame) -> DataFrame:
        """Convert stored records to the schema of :meth:`read_cells`."""
        return records.select(
            F.lit(self.spec.category).alias("category"),
            *(
                "record_id",
                *HOSTED_TABLE_KEY,
                "loaded_at",
                "business_date",
                *LINEAGE_COLUMNS,
            ),
            self._header().alias("header"),
            self._cells().alias("cells"),
        )

    def import_records(self, records: DataFrame) -> None:
        """Import records dumped from the hosted service, preserving their IDs."""
        require_columns(
            records,
            ["record_id", *HOSTED_TABLE_KEY, "loaded_at", *self.spec.cells],
            self.name,
        )
        self.append(
            with_lineage_columns(records).withColumn("business_date", self.spec.day())
        )

    def new_records(self, rows: DataFrame, run: Run) -> DataFrame:
        """Convert cleaned rows that have a ``table_label`` into records of this table.

        ``record_id`` combines the run key and the row's file position, so it is unique and stable across task retries.
        """
        position_cols = [
            name
            for name in ("seq", "request_id", "file_no", "row_no")
            if name in rows.columns
        ]
        record_id = F.concat_ws("-", F.lit(run.key), *position_cols)
        event_time = parse_time(
            F.get("cells", self.spec.time_index), self.spec.accuracy
        )
        mismatched_day = F.nullif(
            business_day(event_time, self.spec.day_start_hour), "business_date"
        ).cast("string")
        derived_cols = {
            "record_id": record_id,
            "loaded_at": timestamp_literal(run.at),
            STRAY_DAY: mismatched_day,
        }
        records = with_lineage_columns(rows).withColumns(derived_cols)
        metadata_cols = [
            "record_id",
            *HOSTED_TABLE_KEY,
            "loaded_at",
            *self.extra_columns,
            "business_date",
        ]
        return records.selectExpr(
            *metadata_cols, *array_to_column_exprs(self.spec.cells)
        )

    def unwritten(self, records: DataFrame, run: Run, days: Collection) -> DataFrame:
        """Filter out the records already written by a previous attempt of the run."""
        written_ids = self.read(days).filter(is_loaded_by(run)).select("record_id")
        return (
            records
            if written_ids.isEmpty()
            else records.join(written_ids, "record_id", "left_anti")
        )

    def _announce(
        self,
        deleted: DataFrame | None,
        added: DataFrame | None,
        targets: DataFrame | None,
    ) -> None:
        """Notify the warehouse's watcher, if any, of a pending change."""
        if watcher := self._warehouse.watcher:
            change_dfs = (
                None if records is None else self.as_cells(records)
                for records in (deleted, added)
            )
            watcher(RecordChange(self.spec, *change_dfs, targets))

    def _matching(self, stored: DataFrame, keys: DataFrame, how: str) -> DataFrame:
        return skew_join(stored, keys, keys.columns, how, spread_by="record_id")

    def _header(self) -> Column:
        return nested_literal(
            self.spec.header_names or self.spec.cells, "array<string>"
        )

    def _cells(self) -> Column:
        return cell_array(self.spec.cells)


class DynamicRecordTable(RecordTable):
    """Record table for a category whose columns are inferred from the file headers.

    The schema comes from the most common header among the exports of the first load. Rows with a different
    header are mapped to it by column name, and also retain their original header and cells so no data is lost.
    """

    extra_columns = {
        **LINEAGE_COLUMNS,
        "file_header": "array<string>",
        "file_cells": "array<string>",
    }

    def __init__(
        self, warehouse: Warehouse, spec: ReportSpec, headers: DataFrame | None
    ):
        stored_schema = warehouse.stored_schema(table_name(spec))
        if stored_schema is None:
            most_common = (
                headers.groupBy("header")
                .count()
                .orderBy(F.desc("count"), "header")
                .first()
            )
            cells = normalize_column_names(most_common.header)
        else:
            cells = [name for name in stored_schema.names if name not in RESERVED_NAMES]
        super().__init__(warehouse, replace(spec, cells=cells))

    def new_records(self, rows: DataFrame, run: Run) -> DataFrame:
        table_header = super()._header()
        has_drift = F.col("header") != table_header
        aligned_cells = F.transform(
            table_header, lambda name: F.get("cells", index_in_header(name, "header"))
        )
        conformed_rows = rows.withColumns(
            {
                "file_header": F.when(has_drift, F.col("header")),
                "file_cells": F.when(has_drift, F.col("cells")),
                "cells": F.when(has_drift, aligned_cells).otherwise(F.col("cells")),
            }
        )
        return super().new_records(conformed_rows, run)

    def _header(self) -> Column:
        return F.coalesce("file_header", super()._header())

    def _cells(self) -> Column:
        return F.coalesce("file_cells", super()._cells())


def is_loaded_by(run: Run) -> Column:
    """Return a predicate that matches the records loaded by ``run``."""
    return F.col("record_id").startswith(f"{run.key}-")


def has_table(warehouse: Warehouse, spec: ReportSpec) -> bool:
    return warehouse.stored_schema(table_name(spec)) is not None


def get_record_table(
    warehouse: Warehouse, spec: ReportSpec, headers: DataFrame | None = None
) -> RecordTable:
    """Return a category's record table. ``headers`` is only read to create a table whose spec has no columns."""
    return (
        RecordTable(warehouse, spec)
        if spec.cells
        else DynamicRecordTable(warehouse, spec, headers)
    )


class HostedTableRegistry(Table):
    """Registry of all hosted tables, including empty ones. ``imported`` flags those that came from dumps."""

    def __init__(self, warehouse: Warehouse):
        schema = (
            "cinema_id bigint, table_label string, imported boolean, category string"
        )
        super().__init__(
            warehouse, "hosted_tables", schema, "category", HOSTED_TABLE_KEY
        )

    def create(self, tables: DataFrame, imported: bool = False) -> None:
        """Register the tables that are not registered yet."""
        new_tables = (
            tables.select(*REGISTRY_KEY)
            .distinct()
            .join(self.read(), REGISTRY_KEY, "left_anti")
        )
        self.append(new_tables.withColumn("imported", F.lit(imported)))


def import_hosted(
    warehouse: Warehouse, dumps: Sequence[tuple[ReportSpec, DataFrame]]
) -> None:
    """Bootstrap a warehouse from hosted table dumps. Raise ``InvalidRequest`` if a category already has records."""
    tables = [(RecordTable(warehouse, spec), records) for spec, records in dumps]
    if non_empty_categories := [
        table.spec.category for table, _ in tables if table.partitions()
    ]:
        raise InvalidRequest(
            f"the warehouse already has records of {', '.join(non_empty_categories)}"
        )
    registry_keys = union_all(
        records.select(F.lit(spec.category).alias("category"), *HOSTED_TABLE_KEY)
        for spec, records in dumps
    )
    import_tasks = [partial(table.import_records, records) for table, records in tables]
    run_concurrently(
        warehouse.spark,
        [
            *import_tasks,
            partial(
                HostedTableRegistry(warehouse).create, registry_keys, imported=True
            ),
        ],
    )


def read_cells(warehouse: Warehouse, specs: Iterable[ReportSpec]) -> DataFrame:
    """Union the stored records of the given categories, in the schema of :meth:`RecordTable.read_cells`."""
    tables = [
        get_record_table(warehouse, spec)
        for spec in specs
        if has_table(warehouse, spec)
    ]
    if tables:
        return union_all(table.read_cells() for table in tables)
    columns = {
        "category": "string",
        **LINEAGE_COLUMNS,
        "header": "array<string>",
        "cells": "array<string>",
    }
    return small_frame(warehouse.spark, [], record_schema([], columns))


def count_records_by_table(
    warehouse: Warehouse, specs: Sequence[ReportSpec]
) -> DataFrame:
    """Count the ``records`` in each hosted table of the given categories, including empty tables."""
    counts = (
        read_cells(warehouse, specs)
        .groupBy(*REGISTRY_KEY)
        .agg(F.count("*").alias("records"))
    )
    tables = (
        HostedTableRegistry(warehouse)
        .read([spec.category for spec in specs])
        .drop("imported")
    )
    return tables.join(counts, REGISTRY_KEY, "left").fillna({"records": 0})


def with_lineage_columns(df: DataFrame) -> DataFrame:
    """Add any missing :data:`LINEAGE_COLUMNS` as typed nulls."""
    missing_cols = (name for name in LINEAGE_COLUMNS if name not in df.columns)
    return df.selectExpr(
        "*",
        *(f"cast(NULL AS {LINEAGE_COLUMNS[name]}) AS {name}" for name in missing_cols),
    )
