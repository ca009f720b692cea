"""Queries that run a table sync or maintenance job and return its result."""

from __future__ import annotations

from datetime import datetime, time, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reportsync.functions.cells import concat_cells
from reportsync.functions.literals import lookup
from reportsync.functions.times import timestamp_literal
from reportsync.operators.changes import union_all
from reportsync.operators.routing import (
    EVENT_DATE_BASIS,
    RUN_DATE_BASIS,
    derive_table_label,
)
from reportsync.periods import Period, last_days
from reportsync.plans import (
    append,
    cycle,
    evolution,
    outbox,
    publish,
    refresh,
    repair,
    timetable,
)
from reportsync.queries.scenario import (
    DAILY_TICK,
    LAST_TICK,
    NOW,
    TODAY,
    create_seeded_warehouse,
)
from reportsync.scratch import materialize
from reportsync.session import run_concurrently
from reportsync.sources.inputs import HOSTED_SPECS, Inputs
from reportsync.sources.outbox import BATCH_KEY, Outbox
from reportsync.sources.records import RecordTable, read_cells, count_records_by_table
from reportsync.specs import (
    CARD_ISSUES,
    GOODS,
    RECHARGES,
    SCREENINGS,
    SPENDING,
    STOCK,
    TICKETS,
    ReportSpec,
)

_HOSTED_DAILY_SPECS = (GOODS, RECHARGES, SPENDING, STOCK)
_NUM_SMALL_APPENDS = 8


def refresh_open_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace today's tickets with each cinema's latest snapshot and return the ticket table."""
    inputs = Inputs(spark, data_dir)
    table = refresh.refresh_open_day(
        create_seeded_warehouse(inputs, TICKETS), inputs.archive, NOW
    )
    return table.read_cells().select(
        "cinema_id", _existing_record_id(), "business_date", _row_text_column()
    )


def refresh_after_midnight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh tickets by business day at 00:00 and 08:00 tomorrow and return the table after each run."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, TICKETS)

    def refresh_at(run_time: time) -> DataFrame:
        tick = datetime.combine(TODAY + timedelta(days=1), run_time)
        records = timetable.refresh_business_days(
            warehouse, inputs.night_archive, tick
        ).read_cells()
        columns = (
            timestamp_literal(tick).alias("tick_at"),
            "cinema_id",
            _existing_record_id(),
            "request_id",
            "business_date",
            _row_text_column(),
        )
        return records.select(*columns)

    return union_all([materialize(refresh_at(time(0))), refresh_at(time(8))])


def queue_sync_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox batches queued by the daily append, schedule refresh, retention and hourly refresh."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, *HOSTED_SPECS.values())
    outbox.sync_and_queue(warehouse, inputs.archive, NOW, create_tables=False)
    batches = Outbox(warehouse, inputs.specs.values()).batches()
    return batches.withColumnRenamed("item_count", "record_count").drop("run_key")


def queue_load_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outbox batches queued by the backfill, manual upload and card spending sliding window jobs.

    Each job runs against its own warehouse.
    """
    inputs = Inputs(spark, data_dir)
    archive = inputs.archive

    def run_job(job: str, *seed_specs: ReportSpec, **job_kwargs: str) -> DataFrame:
        warehouse = create_seeded_warehouse(inputs, *seed_specs)
        outbox.run_and_queue(warehouse, archive, job, NOW, **job_kwargs)
        return Outbox(warehouse, archive.specs.values()).batches()

    jobs = [
        partial(run_job, "backfill_all"),
        partial(
            run_job,
            "slide_window",
            SPENDING,
            category=SPENDING.category,
            label=SPENDING.label(TODAY),
        ),
    ]
    if not archive.requests.filter(F.col("run_kind") == "manual").isEmpty():
        jobs.append(
            partial(
                run_job, "load_periods", label="{base_label} manual", run_kind="manual"
            )
        )
    batches = union_all(run_concurrently(spark, jobs))
    return batches.select(
        "job",
        *BATCH_KEY,
        "action",
        F.col("item_count").alias("record_count"),
        "payload",
    )


def compact_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a ticket table built from eight appends and return it with daily file counts before and after."""
    inputs = Inputs(spark, data_dir)
    table = RecordTable(create_seeded_warehouse(inputs), TICKETS)
    for bucket in range(_NUM_SMALL_APPENDS):
        table.import_records(
            inputs.records(TICKETS).filter(
                F.pmod(F.xxhash64("record_id"), _NUM_SMALL_APPENDS) == bucket
            )
        )
    stats_before = materialize(
        table.file_sizes().toDF("day", "files_before", "bytes_before")
    )
    table.compact()
    stats_after = table.file_sizes().select(
        "business_date", F.col("files").alias("files_after")
    )
    same_day = F.col("day").eqNullSafe(F.col("business_date"))
    daily_stats = stats_before.join(stats_after, same_day).drop("business_date")
    return (
        table.read_cells()
        .join(F.broadcast(daily_stats), same_day)
        .select(
            *(
                "record_id",
                "cinema_id",
                "table_label",
                "loaded_at",
                "business_date",
                _row_text_column(),
            ),
            *("files_before", "bytes_before", "files_after"),
        )
    )


def expire_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete tickets older than 14 business days and return the ticket table."""
    table = refresh.expire_rows(
        create_seeded_warehouse(Inputs(spark, data_dir), TICKETS), TODAY
    )
    return table.read_cells().select(
        "record_id", "cinema_id", "business_date", _row_text_column()
    )


def slide_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return this year's card spending tables after dropping their oldest date and loading yesterday."""
    inputs = Inputs(spark, data_dir)
    label = SPENDING.label(TODAY)
    table = refresh.slide_window(
        create_seeded_warehouse(inputs, SPENDING),
        inputs.archive,
        SPENDING.category,
        label,
        NOW,
    )
    return (
        table.read_cells()
        .filter(F.col("table_label") == label)
        .select("cinema_id", _existing_record_id(), _row_text_column())
    )


def refresh_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the screenings for yesterday and the next 30 days and return the screening tables."""
    inputs = Inputs(spark, data_dir)
    table = refresh.refresh_schedule(
        create_seeded_warehouse(inputs, SCREENINGS), inputs.archive, NOW
    )
    return table.read_cells().select(
        "cinema_id",
        "table_label",
        _existing_record_id(),
        "business_date",
        _row_text_column(),
    )


def append_yesterday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append yesterday's reports and return the goods, card, coupon and stock tables."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, *_HOSTED_DAILY_SPECS)
    append.append_yesterday(warehouse, inputs.archive, NOW)
    records = read_cells(
        warehouse, inputs.archive.configured(append.DAILY_APPEND_SPECS)
    )
    return records.select(
        "category",
        "cinema_id",
        "table_label",
        _existing_record_id(),
        _row_text_column(),
    )


def backfill_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 14 days of tickets and the year to date for six other categories, and return the records."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    append.backfill(warehouse, inputs.archive, NOW)
    records = read_cells(warehouse, inputs.specs.values())
    return records.select(
        "cinema_id", "category", "table_label", "period", "position", _row_text_column()
    )


def daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run this morning's daily job and return its audit log, with eight steps per cinema."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, *HOSTED_SPECS.values())
    return cycle.run_daily_cycle(
        warehouse,
        inputs.archive,
        inputs.table("cinemas"),
        DAILY_TICK + timetable.EXPORT_WAIT,
    )


def run_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of every hourly and daily run from this morning's daily job until noon tomorrow."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, *HOSTED_SPECS.values())
    return timetable.run_due_jobs(
        warehouse, inputs.archive, inputs.table("cinemas"), DAILY_TICK, LAST_TICK
    )


def year_to_date_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load this year's stock report into quarterly tables and return a load summary per planned period."""
    inputs = Inputs(spark, data_dir)
    load_summary = append.load_year_to_date(
        create_seeded_warehouse(inputs),
        inputs.archive,
        inputs.table("cinemas"),
        STOCK.category,
        STOCK.base_label,
        NOW,
    )
    return load_summary.select(
        "cinema_id",
        "period",
        "table_label",
        "request_id",
        "loaded_rows",
        "first_time",
        "last_time",
    )


def load_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each manual run atomically, preserving its order, and return the loaded records."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    requests = inputs.archive.requests.filter(F.col("run_kind") == "manual")
    if not requests.isEmpty():
        append.load_requests(
            warehouse, inputs.archive, requests, "{base_label} manual", NOW
        )
    records = read_cells(warehouse, inputs.specs.values())
    return records.select(
        "run_id",
        "position",
        "cinema_id",
        "table_label",
        "request_id",
        _row_text_column(),
    )


def upload_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the goods sales for March, then the last two days, into a review table and return it."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    periods = [Period.month(2024, 3), *last_days(TODAY, 2)]
    cinemas = inputs.table("cinemas")
    append.upload_periods(
        warehouse, inputs.archive, cinemas, GOODS.category, periods, "goods review", NOW
    )
    records = read_cells(warehouse, inputs.archive.configured([GOODS]))
    return records.select(
        "cinema_id", "table_label", "period", "position", _row_text_column()
    )


def load_added_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the categories whose schema is inferred from file headers and return one row per cell."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    records = read_cells(
        warehouse, append.load_unconfigured(warehouse, inputs.archive, NOW)
    )
    row_key = ["category", "cinema_id", "period", "position"]
    cells = records.select(
        *row_key,
        F.posexplode(F.arrays_zip("header", "cells")).alias("column_no", "cell"),
    )
    return cells.selectExpr(
        *row_key, "column_no", "cell.header AS column_name", "cell.cells AS cell_value"
    )


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the new columns from exports with schema drift, load those exports and return all stored rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs)
    specs = evolution.evolve_schema(warehouse, inputs.archive, NOW)
    added_columns = {
        category: spec.header_names[len(inputs.specs[category].header_names) :]
        for category, spec in specs.items()
    }
    return read_cells(warehouse, specs.values()).select(
        *("request_id", "file_no", "row_no", "cinema_id", "category"),
        lookup(added_columns, "category", "array<string>").alias("added_columns"),
        _row_text_column(),
    )


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all daily card issue and recharge exports and return the table sizes before and after."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, RECHARGES)
    return append.append_exports(
        warehouse,
        inputs.archive,
        [CARD_ISSUES, RECHARGES],
        F.col("run_kind") == "daily",
        NOW,
    )


def catch_up_missed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill days missing from the daily tables in the last two weeks and return each day's load status."""
    inputs = Inputs(spark, data_dir)
    warehouse = create_seeded_warehouse(inputs, *_HOSTED_DAILY_SPECS)
    return append.load_missing_days(
        warehouse,
        inputs.archive,
        inputs.table("cinemas"),
        NOW,
        reports=_HOSTED_DAILY_SPECS,
    )


def sync_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket records kept, deleted and inserted by this hour's refresh and the retention job."""
    inputs = Inputs(spark, data_dir)
    return refresh.audit_refresh(
        create_seeded_warehouse(inputs), inputs.archive, inputs.records(TICKETS), NOW
    )


def delete_by_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply staff delete requests and return the ticket table."""
    inputs = Inputs(spark, data_dir)
    table = repair.delete_by_ids(
        create_seeded_warehouse(inputs, TICKETS),
        TICKETS,
        inputs.table("delete_requests"),
        NOW,
    )
    return table.read_cells().select("record_id", "cinema_id", _row_text_column())


def preview_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ticket each staff delete request would delete, or the reason it has no match."""
    inputs = Inputs(spark, data_dir)
    return repair.preview_deletes(
        create_seeded_warehouse(inputs, TICKETS),
        TICKETS,
        inputs.table("delete_requests"),
    )


def drop_hosted_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop last year's goods tables and return the record counts of the remaining ones."""
    warehouse = create_seeded_warehouse(Inputs(spark, data_dir), GOODS)
    repair.drop_hosted_tables(
        warehouse, GOODS, GOODS.label(TODAY.replace(year=TODAY.year - 1)), NOW
    )
    return count_records_by_table(warehouse, [GOODS])


def merge_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest exports into the ticket table and return the deletes and inserts applied."""
    inputs = Inputs(spark, data_dir)
    return repair.merge_changed_rows(
        create_seeded_warehouse(inputs, TICKETS), inputs.archive, NOW
    )


def remove_repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete ticket records that duplicate a row from an earlier load and return the deleted records."""
    return repair.deduplicate_loads(
        create_seeded_warehouse(Inputs(spark, data_dir), TICKETS), TICKETS, NOW
    )


def restore_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the hosted tables from page dumps and return their records."""
    inputs = Inputs(spark, data_dir)
    restored = repair.restore_from_pages(
        create_seeded_warehouse(inputs), inputs.table("record_pages"), inputs.specs, NOW
    )
    return restored.select(
        "cinema_id", "table_label", "record_id", "page_id", "copies", _row_text_column()
    )


def typed_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the typed ticket table and return both valid and quarantined records."""
    inputs = Inputs(spark, data_dir)
    numeric_columns = publish.TICKET_NUMERIC_COLUMNS
    table, quarantine = publish.publish_typed(
        create_seeded_warehouse(inputs),
        inputs.records(TICKETS),
        TICKETS,
        numeric_columns,
    )
    valid_tickets = table.read().withColumn("bad_columns", F.lit(None).cast("string"))
    all_tickets = union_all(
        [
            valid_tickets,
            publish.cast_columns(quarantine.read(), TICKETS, numeric_columns),
        ]
    )
    return all_tickets.select(
        "record_id",
        "cinema_id",
        "sold_at",
        "business_date",
        *numeric_columns,
        "bad_columns",
    )


def route_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reroute goods records to yearly tables by event time and flag the ones that moved."""
    return _reroute_records(Inputs(spark, data_dir), GOODS)


def route_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reroute stock records to quarterly tables by event time and flag the ones that moved."""
    return _reroute_records(Inputs(spark, data_dir), STOCK)


def _reroute_records(inputs: Inputs, spec: ReportSpec) -> DataFrame:
    table = publish.reroute_records(
        create_seeded_warehouse(inputs), inputs.records(spec), spec, EVENT_DATE_BASIS
    )
    return table.read().select(
        "record_id",
        "cinema_id",
        derive_table_label(spec, RUN_DATE_BASIS).alias("run_label"),
        F.col("table_label").alias("event_label"),
        (F.col("table_label") != F.col("previous_label")).alias("moved"),
    )


def _existing_record_id() -> Column:
    """Return the ID of a record that existed before the job, or null for one loaded from an export."""
    return F.when(F.col("request_id").isNull(), F.col("record_id")).alias(
        "kept_record_id"
    )


def _row_text_column() -> Column:
    return concat_cells().alias("row_text")
