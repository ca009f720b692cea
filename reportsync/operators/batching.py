"""Batch records into JSON payloads for the hosted table service."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date
from itertools import pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest, SchemaMismatch
from reportsync.functions.cells import cell_array, array_to_column_exprs, or_zero
from reportsync.functions.times import parse_time
from reportsync.operators.changes import union_with_missing_columns
from reportsync.operators.joins import skew_join
from reportsync.operators.ordering import partition_into_chunks, with_position
from reportsync.operators.selection import HOSTED_TABLE_KEY
from reportsync.scratch import materialize, write_with_metrics
from reportsync.shipping import ship_package
from reportsync.specs import ReportSpec

# Service limits: maximum records per insert request and ids per delete request.
INSERT_BATCH_SIZE = 1000
DELETE_BATCH_SIZE = 500

# Batch actions. Within a change they run in this order, which matches their alphabetical sort order.
CREATE = "create"
DELETE = "delete"
INSERT = "insert"
# The service's type code for a text field.
TEXT_FIELD_TYPE = 1

_SECTION_KEY = [*HOSTED_TABLE_KEY, "action", "section"]
_RECORD_ORDER = [
    "rank",
    "period",
    "event_time",
    "hosted_id",
    "second_key",
    "file_no",
    "row_no",
    "record_id",
]
_BATCH_SIZE_SQL = f"if(action = '{DELETE}', {DELETE_BATCH_SIZE}, {INSERT_BATCH_SIZE})"
_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


@dataclass(frozen=True)
class InsertOrder:
    """Sort order for a job's new records, as SQL expressions over their lineage columns.

    A batch never spans two ``section`` values. Each section is sorted by ``rank``, period, then extract order.
    """

    section: str = "0"
    rank: str = "0"

    @classmethod
    def closed_first(cls, today: date) -> InsertOrder:
        """Batch closed periods first, separately from periods of ``today`` or later, which can still change."""
        return cls(section=f"if(period >= '{today.isoformat()}', 1, 0)")


def build_insert_batches(
    records: DataFrame, spec: ReportSpec, batch_size: int = INSERT_BATCH_SIZE
) -> DataFrame:
    """Build ``{"records":[{"fields":{name:cell}}]}`` payloads for each hosted table, ordered by event time."""
    return _build_batches(
        records,
        spec,
        batch_size,
        cell_array(spec.cells),
        _to_json_payload(_attach_field_names(spec)),
    )


def build_delete_batches(
    records: DataFrame, spec: ReportSpec, batch_size: int = DELETE_BATCH_SIZE
) -> DataFrame:
    """Build ``{"records":[id]}`` payloads for each hosted table, ordered by event time."""
    return _build_batches(
        records,
        spec,
        batch_size,
        F.col("record_id"),
        _to_json_payload(F.col("entries.item")),
    )


def compute_insert_batch_sizes(
    records: DataFrame, batch_size: int = INSERT_BATCH_SIZE
) -> DataFrame:
    """Compute the ``batch_no`` and ``item_count`` of :func:`build_insert_batches` from per-table row counts."""
    counts_df = records.groupBy(*HOSTED_TABLE_KEY).count()
    batches_df = counts_df.withColumn(
        "batch_no",
        F.expr(f"explode(sequence(1, int((count - 1) div {batch_size} + 1)))"),
    )
    item_count = f"int(least({batch_size}, count - (batch_no - 1L) * {batch_size})) AS item_count"
    return batches_df.selectExpr(*HOSTED_TABLE_KEY, "batch_no", item_count)


def build_change_batches(
    spec: ReportSpec,
    tables: DataFrame,
    deletes: DataFrame | None,
    inserts: DataFrame | None,
    order: InsertOrder,
) -> DataFrame:
    """Convert a change into the next batches for each hosted table.

    ``tables`` holds the known state of the hosted tables, with any number of rows per table. A table with a
    ``batch_no`` already exists, and numbering continues from the maximum. A table with only a ``header`` is first
    created with that header. Input records have ``header``, ``cells`` and lineage columns. ``deletes`` also has a
    ``hosted_id`` and is sorted by event time and that id.

    Each batch has an ``action``, ``record_ids``, an ``item_count`` and the ``items`` for :func:`build_batch_payload`.
    Items are kept as separate array elements so that an individual record can be removed.
    """
    action_dfs = []
    if deletes is not None:
        action_dfs.append(
            _select_with_sort_keys(
                deletes,
                spec,
                DELETE,
                "0L AS section",
                "hosted_id",
                "array(hosted_id) AS item",
            )
        )
    if inserts is not None:
        item = "cells AS item" if spec.header_names else "concat(header, cells) AS item"
        sort_exprs = (
            f"bigint({order.section}) AS section",
            f"{order.rank} AS rank",
            "period",
        )
        action_dfs.append(
            _select_with_sort_keys(inserts, spec, INSERT, *sort_exprs, item)
        )
    sections_df, metrics = write_with_metrics(
        materialize,
        _summarize_sections(tables, action_dfs),
        largest=or_zero(F.max("size")),
    )
    creates_df = sections_df.filter(F.col("action") == CREATE).selectExpr(
        *(*HOSTED_TABLE_KEY, "1 AS batch_no", "action", "0 AS item_count"),
        *("cast(array() AS array<string>) AS record_ids", "header AS items"),
    )
    if not action_dfs:
        return creates_df

    records_df = skew_join(
        union_with_missing_columns(action_dfs),
        sections_df.select(*_SECTION_KEY, "batches_before"),
        _SECTION_KEY,
        spread_by="record_id",
    )
    sort_keys = [key for key in _RECORD_ORDER if key in records_df.columns]
    item = F.get("item", 0)
    if inserts is not None:
        item = F.when(F.col("action") == INSERT, _encode_record(spec)).otherwise(item)
    sorted_df = partition_into_chunks(
        records_df, _SECTION_KEY, sort_keys, _BATCH_SIZE_SQL, metrics["largest"]
    ).select(
        *HOSTED_TABLE_KEY,
        F.expr("int(batches_before + run + 1) AS batch_no"),
        *("action", "record_id", item.alias("item")),
        F.expr(f"(position - 1) % {_BATCH_SIZE_SQL} = 0 AS opens"),
    )
    ship_package(records_df.sparkSession)
    return creates_df.unionByName(
        sorted_df.mapInArrow(_pack_batches, creates_df.schema.toNullable())
    )


def build_batch_payload() -> Column:
    """Build a batch's JSON payload from its ``items``: field names, hosted ids or encoded records, by action."""
    fields = F.transform(
        "items",
        lambda name: F.struct(
            name.alias("field_name"), F.lit(TEXT_FIELD_TYPE).alias("type")
        ),
    )
    table = F.struct(F.col("table_label").alias("name"), fields.alias("fields"))
    return (
        F.when(F.col("action") == CREATE, F.to_json(F.struct(table.alias("table"))))
        .when(F.col("action") == DELETE, _to_json_payload(F.col("items")))
        .otherwise(
            F.concat(F.lit('{"records":['), F.array_join("items", ","), F.lit("]}"))
        )
    )


def _summarize_sections(tables: DataFrame, action_dfs: list[DataFrame]) -> DataFrame:
    """Return each section's record count (``size``) and batch offset (``batches_before``). A create is one batch."""
    creates_df = tables.selectExpr(
        *HOSTED_TABLE_KEY,
        f"'{CREATE}' AS action",
        "0L AS section",
        "batch_no",
        "header",
    )
    batch_count = F.expr(
        f"if(action = '{CREATE}', coalesce(last_queued, 1), (size - 1) div {_BATCH_SIZE_SQL} + 1)"
    )
    preceding_window = (
        Window.partitionBy(*HOSTED_TABLE_KEY)
        .orderBy("action", "section")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        union_with_missing_columns(
            [creates_df, *(df.select(*_SECTION_KEY) for df in action_dfs)]
        )
        .groupBy(*_SECTION_KEY)
        .agg(
            F.count("*").alias("size"),
            F.max("batch_no").alias("last_queued"),
            F.max("header").alias("header"),
        )
        .withColumn("batches_before", F.sum(batch_count).over(preceding_window))
        .filter(F.col("last_queued").isNull())
        .fillna({"batches_before": 0})
    )


def _select_with_sort_keys(
    records: DataFrame, spec: ReportSpec, action: str, *extra_exprs: str
) -> DataFrame:
    second_key = (
        F.lit(None) if spec.second_index is None else F.get("cells", spec.second_index)
    )
    return records.select(
        *(*HOSTED_TABLE_KEY, "record_id", "file_no", "row_no"),
        F.lit(action).alias("action"),
        parse_time(F.get("cells", spec.time_index), spec.accuracy).alias("event_time"),
        second_key.cast("string").alias("second_key"),
        *map(F.expr, extra_exprs),
    )


def _pack_batches(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Aggregate sorted records into batches, buffering one batch at a time.

    ``collect_list`` would buffer hundreds of full batches per task, in memory that Spark can neither track nor spill.
    """
    buffer = []
    for chunk in chunks:
        boundaries = {0, *pc.indices_nonzero(chunk["opens"]).to_pylist(), len(chunk)}
        for start, end in pairwise(sorted(boundaries)):
            if buffer and chunk["opens"][start].as_py():
                yield _merge_batch_chunks(buffer)
                buffer = []
            buffer.append(chunk[start:end])
    if buffer:
        yield _merge_batch_chunks(buffer)


def _merge_batch_chunks(chunks: list[pa.RecordBatch]) -> pa.RecordBatch:
    count = sum(map(len, chunks))
    columns = {
        name: chunks[0][name][:1] for name in (*HOSTED_TABLE_KEY, "batch_no", "action")
    }
    columns["item_count"] = pa.array([count], pa.int32())
    for name in ("record_id", "item"):
        columns[f"{name}s"] = pa.ListArray.from_arrays(
            [0, count], pa.concat_arrays([chunk[name] for chunk in chunks])
        )
    return pa.record_batch(columns)


def _encode_record(spec: ReportSpec) -> Column:
    """Encode a record's ``item`` as JSON. If the spec has no header, the first half of ``item`` is the header."""
    if spec.header_names:
        return F.to_json(F.expr(_record_struct_sql(spec, "item")), _KEEP_NULLS_OPTIONS)
    num_fields = F.shiftright(F.array_size("item"), 1)

    def encode_field(name: Column, index: Column) -> Column:
        field_json = F.to_json(F.create_map(name, F.get("item", num_fields + index)))
        return F.substr(field_json, F.lit(2), F.length(field_json) - 2)

    encoded_fields = F.array_join(
        F.transform(F.slice("item", 1, num_fields), encode_field), ","
    )
    return F.concat(F.lit('{"fields":{'), encoded_fields, F.lit("}}"))


def _record_struct_sql(spec: ReportSpec, cells_expr: str) -> str:
    if len(spec.header_names) != len(spec.cells):
        raise SchemaMismatch(
            f"{spec.category} needs a header name for each of its {len(spec.cells)} cells"
        )
    return f"struct(struct({', '.join(array_to_column_exprs(spec.header_names, cells_expr))}) AS fields)"


def _attach_field_names(spec: ReportSpec) -> Column:
    return F.expr(
        f"transform(entries, entry -> {_record_struct_sql(spec, 'entry.item')})"
    )


def _to_json_payload(records: Column) -> Column:
    return F.to_json(F.struct(records.alias("records")), _KEEP_NULLS_OPTIONS)


def _build_batches(
    records: DataFrame, spec: ReportSpec, batch_size: int, item: Column, payload: Column
) -> DataFrame:
    """Return ``batch_no``, ``item_count`` and ``payload`` per batch. Only a table's last batch may be partial.

    Field names are attached after the last shuffle because they are several times larger than the cell values.
    """
    if batch_size < 1:
        raise InvalidRequest(f"a batch holds at least one record, not {batch_size}")
    items_df = records.select(
        *HOSTED_TABLE_KEY,
        "record_id",
        spec.event_time().alias("event_time"),
        item.alias("item"),
    )
    return (
        with_position(items_df, HOSTED_TABLE_KEY, ["event_time", "record_id"])
        .groupBy(
            *HOSTED_TABLE_KEY,
            F.expr(f"int((position - 1) div {batch_size} + 1)").alias("batch_no"),
        )
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "item"))).alias("entries")
        )
        .select(
            *HOSTED_TABLE_KEY,
            "batch_no",
            F.array_size("entries").alias("item_count"),
            payload.alias("payload"),
        )
    )
