"""Change tracking across successive exports of the same day, which the refresh jobs overwrite."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reportsync.functions.cells import fingerprint, number, or_zero, concat_cells, total
from reportsync.operators.ordering import (
    first_per_group,
    with_position,
    with_previous_non_null,
)
from reportsync.scratch import materialize
from reportsync.sources.exports import (
    REQUEST_ORDER,
    ExportArchive,
    is_day_request_for,
    good,
    get_latest_exports,
)
from reportsync.sources.warehouse import Table, Warehouse
from reportsync.specs import SCREENINGS, TICKETS, ReportSpec

# A change in any of these columns creates a new version of a scheduled show.
SHOW_TRACKED_COLUMNS = ["show_time", "hall_code", "film_code"]

_DAY_KEY = ["cinema_id", "period_start"]


def count_snapshot_changes(
    archive: ExportArchive, report: ReportSpec = TICKETS
) -> DataFrame:
    """Count the unchanged, added and removed rows in each valid daily export relative to the previous one."""
    exports = _link_adjacent_snapshots(archive, report)
    hashed_rows = archive.rows(exports).select(
        *REQUEST_ORDER, "next", fingerprint(concat_cells()).alias("content")
    )
    unchanged_counts = (
        _explode_to_current_and_next_snapshot(hashed_rows)
        .groupBy("snapshot.request_id", "content")
        .agg(F.least(F.count_if("own"), F.count_if(~F.col("own"))).alias("copies"))
        .groupBy("request_id")
        .agg(F.sum("copies").alias("copies"))
    )
    unchanged_rows = or_zero("copies")
    return exports.join(unchanged_counts, "request_id", "left").select(
        "request_id",
        "cinema_id",
        F.col("period_start").alias("business_date"),
        F.col("previous.request_id").alias("previous_request_id"),
        unchanged_rows.alias("unchanged_rows"),
        (F.col("row_count") - unchanged_rows).alias("added_rows"),
        (or_zero("previous.row_count") - unchanged_rows).alias("removed_rows"),
    )


def build_schedule_history(archive: ExportArchive) -> DataFrame:
    """Build an SCD Type 2 history of scheduled shows, with one row per version and its validity interval.

    Each show is compared with its state in the previous export. A change opens a version, closes
    one, or both. A show's n-th open event is then paired with its n-th close event.
    """
    show_key = [*_DAY_KEY, "show_no"]
    show_snapshots = _extract_shows(
        archive,
        _link_adjacent_snapshots(archive, SCREENINGS),
        ["requested_at", "next"],
        SHOW_TRACKED_COLUMNS,
    )
    tracked_values = F.struct(*SHOW_TRACKED_COLUMNS)
    current, previous = F.col("now"), F.col("before")
    changes = (
        _explode_to_current_and_next_snapshot(show_snapshots)
        .groupBy(*show_key, "snapshot")
        .agg(
            F.max(F.when(F.col("own"), tracked_values)).alias("now"),
            F.max(F.when(~F.col("own"), tracked_values)).alias("before"),
        )
        .filter(~current.eqNullSafe(previous))
    )
    version_events = changes.withColumn(
        "opens",
        F.explode(
            F.array_compact(
                F.array(
                    F.when(current.isNotNull(), True),
                    F.when(previous.isNotNull(), False),
                )
            )
        ),
    )
    is_open_event = F.col("opens")
    changed_at = F.col("snapshot.requested_at")
    close_reason = F.when(
        ~is_open_event, F.when(current.isNull(), "cancelled").otherwise("changed")
    )
    return (
        with_position(
            version_events.drop("before"),
            [*show_key, "opens"],
            ["snapshot"],
            "version_no",
        )
        .groupBy(*show_key, "version_no")
        .agg(
            F.max(F.when(is_open_event, current)).alias("terms"),
            F.max(F.when(is_open_event, changed_at)).alias("valid_from"),
            F.max(F.when(~is_open_event, changed_at)).alias("valid_to"),
            F.coalesce(F.max(close_reason), F.lit("open")).alias("ending"),
        )
        .select(
            "cinema_id",
            F.col("period_start").alias("business_date"),
            "show_no",
            F.col("version_no").cast("int"),
            *("terms.*", "valid_from", "valid_to", "ending"),
        )
    )


def store_schedule_history(warehouse: Warehouse, archive: ExportArchive) -> Table:
    """Overwrite the history table with the result of :func:`build_schedule_history`, partitioned by show date."""
    history = build_schedule_history(archive)
    table = Table(
        warehouse,
        "schedule_history",
        history.schema,
        "business_date",
        ["cinema_id", "show_no"],
    )
    table.overwrite_all(history)
    return table


def presale_progress(archive: ExportArchive) -> DataFrame:
    """Aggregate seats and advance sales per film and show date, as of each day's latest schedule snapshot."""
    measure_cols = ["seats", "attendance", "box_office"]
    presale_exports = good(
        archive.assess(
            is_day_request_for(SCREENINGS)
            & (F.col("requested_at").cast("date") <= F.col("period_start"))
        )
    ).withColumn("snapshot_date", F.col("requested_at").cast("date"))
    latest_exports = materialize(
        get_latest_exports(presale_exports, [*_DAY_KEY, "snapshot_date"])
    )
    return (
        _extract_shows(
            archive, latest_exports, ["snapshot_date"], ["film_code", *measure_cols]
        )
        .filter(F.col("film_code").isNotNull())
        .groupBy(
            "film_code",
            F.col("period_start").alias("business_date"),
            "snapshot_date",
            F.datediff("period_start", "snapshot_date").alias("days_ahead"),
        )
        .agg(
            F.count("*").alias("shows"),
            *(total(number(name)).alias(name) for name in measure_cols),
        )
    )


def _link_adjacent_snapshots(archive: ExportArchive, report: ReportSpec) -> DataFrame:
    """Link each valid daily export of a report to the ``previous`` and ``next`` one for the same cinema and day."""
    exports = good(archive.assess(is_day_request_for(report)))
    linked = materialize(
        with_previous_non_null(
            exports,
            _DAY_KEY,
            REQUEST_ORDER,
            F.struct("request_id", "row_count"),
            "previous",
        )
    )
    successors = linked.filter(F.col("previous").isNotNull()).select(
        "previous.request_id", F.struct(*REQUEST_ORDER).alias("next")
    )
    return materialize(linked.join(successors, "request_id", "left"))


def _explode_to_current_and_next_snapshot(df: DataFrame) -> DataFrame:
    """Emit each row for its own ``snapshot`` and the next one, so a single aggregation can compare the two."""
    current_entry = F.struct(
        F.struct(*REQUEST_ORDER).alias("snapshot"), F.lit(True).alias("own")
    )
    next_entry = F.struct(F.col("next").alias("snapshot"), F.lit(False).alias("own"))
    entries = F.when(F.col("next").isNull(), F.array(current_entry)).otherwise(
        F.array(current_entry, next_entry)
    )
    return df.select("*", F.inline(entries))


def _extract_shows(
    archive: ExportArchive,
    exports: DataFrame,
    export_cols: Sequence[str],
    report_cols: Sequence[str],
) -> DataFrame:
    """Return the first row per export and non-null show number, with the given export and report columns."""
    rows = archive.rows(exports).select(
        "request_id",
        *_DAY_KEY,
        *export_cols,
        "file_no",
        "row_no",
        *SCREENINGS.pick("show_no", *report_cols),
    )
    return first_per_group(
        rows.filter(F.col("show_no").isNotNull()),
        ["request_id", "show_no"],
        ["file_no", "row_no"],
    )
