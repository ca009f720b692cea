"""Validate landed exports, select the latest ones and parse their rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.functions.cells import or_zero, replace_cell
from reportsync.functions.envelopes import manifest_entries
from reportsync.functions.literals import lookup
from reportsync.functions.times import (
    DAY_PRECISION,
    business_day,
    format_time,
    timestamp_literal,
    parse_time,
)
from reportsync.operators.layout import prune_files, prepare_scan_for_parsing
from reportsync.operators.ordering import last_per_group, with_position
from reportsync.operators.requests import with_period
from reportsync.periods import DAY
from reportsync.scratch import materialize
from reportsync.sources.report_files import (
    FILE_KEY,
    deduplicate_files,
    explode_rows,
    parse_file_rows,
    header_digest,
    inspect_files,
    split_files,
)
from reportsync.sources.warehouse import Table, Warehouse
from reportsync.specs import ReportSpec

VALID_STATUS = "good"
PERIOD_KEY = ["cinema_id", "category", "period"]
REQUEST_ORDER = ["requested_at", "request_id"]
EXTRACT_ORDER = ["event_time", "second_key", "file_no", "row_no"]
EXPORT_KEY = ("request_id",)

_REQUEST_COLUMNS = [
    *("request_id", "run_id", "run_kind", "cinema_id", "category", "requested_at"),
    *("span", "period", "period_start", "period_end"),
]


def requested_as_of(as_of: datetime) -> Column:
    """Return a predicate matching requests made at or before ``as_of``."""
    return F.col("requested_at") <= timestamp_literal(as_of)


def in_categories(specs: Iterable[ReportSpec]) -> Column:
    """Return a predicate matching requests for the given categories."""
    return F.col("category").isin([spec.category for spec in specs])


def is_day_request_for(*specs: ReportSpec) -> Column:
    """Return a predicate matching single-day requests for the given categories."""
    return in_categories(specs) & (F.col("span") == DAY)


def good(validation_results: DataFrame) -> DataFrame:
    """Return the exports that passed validation."""
    return validation_results.filter(F.col("status") == VALID_STATUS).drop(
        "status", "bad_file_no"
    )


def get_rejected_exports(validation_results: DataFrame) -> DataFrame:
    """Return the exports that failed validation, with their ``reason``."""
    return validation_results.filter(F.col("status") != VALID_STATUS).select(
        *PERIOD_KEY, "request_id", F.col("status").alias("reason"), "bad_file_no"
    )


def get_latest_exports(
    exports: DataFrame, key: Sequence[str] = PERIOD_KEY
) -> DataFrame:
    """Return the most recently requested export per key (by default, per cinema, category and period)."""
    return last_per_group(exports, key, REQUEST_ORDER)


def listed_file_numbers(count: Column) -> Column:
    """Return the file numbers for a manifest with ``count`` entries, or null if it is empty."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1))


@dataclass(frozen=True)
class ExportArchive:
    """The export request log and its landed files.

    Reading takes two steps: :meth:`assess` validates the candidates and returns one summary row each, then
    :meth:`rows` parses only the exports that a job selects. A ``scope`` is a filter predicate on the
    request columns plus ``period``, ``period_start`` and ``period_end``.
    """

    requests: DataFrame
    files: DataFrame
    specs: Mapping[str, ReportSpec]
    verdicts: DataFrame | None = None
    memory: Table | None = None

    def spec(self, category: str) -> ReportSpec:
        if category not in self.specs:
            raise InvalidRequest(f"there is no report spec for category {category!r}")
        return self.specs[category]

    def configured(self, reports: Iterable[ReportSpec]) -> list[ReportSpec]:
        """Return this archive's specs for the given built-in reports."""
        return [self.spec(report.category) for report in reports]

    def setting(self, getter: Callable[[ReportSpec], object], data_type: str) -> Column:
        """Look up a spec value by each row's ``category``."""
        return lookup(
            {category: getter(spec) for category, spec in self.specs.items()},
            "category",
            data_type,
        )

    def expected_digest(self) -> Column:
        """Return the configured header's digest for each row's ``category``, or null if none is configured."""
        return self.setting(
            lambda spec: (
                header_digest(spec.header_names) if spec.header_names else None
            ),
            "string",
        )

    def label(self, day: Column) -> Column:
        """Return the table label for ``day``, based on each row's ``category``."""
        labels = (
            F.when(F.col("category") == category, spec.label_column(day))
            for category, spec in self.specs.items()
        )
        return F.coalesce(*labels, F.lit(None).cast("string"))

    def cinemas(self) -> DataFrame:
        """Return the distinct cinema IDs in the request log."""
        return self.requests.select("cinema_id").distinct()

    def limited_to(self, scope: Column) -> ExportArchive:
        """Return a copy restricted to ``scope``, validated once for reuse across jobs."""
        return replace(self, verdicts=self.assess(scope))

    def remembering(self, warehouse: Warehouse) -> ExportArchive:
        """Return a copy that caches successful validation results in the warehouse, for recurring jobs.

        Landed files are immutable, so a valid export is only revalidated if its configured header changes.
        """
        schema = self._verdicts_of(
            with_period(self.requests), self._inspected(None)
        ).schema
        return replace(
            self,
            memory=Table(
                warehouse, "good_exports", schema, "period_start", ["request_id"]
            ),
        )

    def assess(self, scope: Column | None = None) -> DataFrame:
        """Return one validation result per request in scope.

        ``status`` is ``good`` or the first error found, and ``bad_file_no`` is the first file with that
        error. ``listed_files`` is the number of manifest entries, ``header_digest`` identifies the header of
        file 0, and ``row_count`` is set for valid exports.
        """
        if self.verdicts is not None:
            return self.verdicts if scope is None else self.verdicts.filter(scope)
        if scope is None:
            return materialize(
                self._verdicts_of(with_period(self.requests), self._inspected(None))
            )
        requests = with_period(
            prune_files(self.requests, lambda df: with_period(df).filter(scope))
        ).filter(scope)
        if self.memory is None:
            return self._assess_only(requests)
        header_matches = F.coalesce(
            self.expected_digest() == F.col("header_digest"), F.lit(True)
        )
        valid_cache_entries = self.memory.read().filter(
            scope & in_categories(self.specs.values()) & header_matches
        )
        cached_results = materialize(
            valid_cache_entries.join(requests, "request_id", "left_semi")
        )
        new_results = self._assess_only(
            materialize(requests.join(cached_results, "request_id", "left_anti"))
        )
        self.memory.append(new_results.filter(F.col("status") == VALID_STATUS))
        return new_results.unionByName(cached_results)

    def assess_listed(self, requests: DataFrame) -> DataFrame:
        """Run :meth:`assess` on the given subset of the request log."""
        if self.verdicts is not None:
            return materialize(self.verdicts.join(requests, "request_id", "left_semi"))
        return replace(self, requests=requests).assess(F.lit(True))

    def current(self, scope: Column, as_of: datetime) -> DataFrame:
        """Return the latest valid export at ``as_of`` for each cinema, category and period in scope."""
        return get_latest_exports(good(self.assess(scope & requested_as_of(as_of))))

    def rows(self, exports: DataFrame) -> DataFrame:
        """Parse and clean the rows of valid exports. Duplicate requests need a ``seq`` column to distinguish them."""
        return self.clean(self._parsed(exports, _get_non_empty_files(exports)))

    def ordered_rows(
        self, exports: DataFrame, within: Sequence[str] = EXPORT_KEY
    ) -> DataFrame:
        """Return :meth:`rows` with a sequential ``position``, partitioned by the ``within`` columns.

        Exports are ordered by ``seq`` if present, otherwise by request order. Rows within an export are sorted by
        event time, secondary key, file number and row number.
        """
        return _make_position_assigner(exports, within)(self.rows(exports))

    def rows_by_category(
        self,
        exports: DataFrame,
        categories: Collection[str],
        within: Sequence[str] = (),
    ) -> Callable[[str], DataFrame]:
        """Return a function mapping a category to its :meth:`rows`, or :meth:`ordered_rows` if ``within`` is set.

        Files are read once for all categories. They are materialized as unparsed lines, which are much cheaper to
        store than cells, unless the position sequence can span categories.
        """
        if len(categories) < 2 or (
            within and {"request_id", "category"}.isdisjoint(within)
        ):
            rows = self.ordered_rows(exports, within) if within else self.rows(exports)
            shared_rows = (
                materialize(rows, ["category"]) if len(categories) > 1 else rows
            )
            return lambda category: shared_rows.filter(F.col("category") == category)
        lines = materialize(
            self.split(_get_non_empty_files(exports)), ["category"], bulky=True
        )
        assign_positions = (
            _make_position_assigner(exports, within) if within else lambda df: df
        )
        return lambda category: assign_positions(
            self.clean(explode_rows(lines.filter(F.col("category") == category)))
        )

    def headers(self, exports: DataFrame) -> DataFrame:
        """Add ``header`` to each valid export that has files. Files are only re-read if no header is configured."""
        unconfigured = exports.filter(self.expected_digest().isNull()).select(
            "request_id", F.lit(0).alias("file_no")
        )
        file_headers = (
            self.split(unconfigured).select("request_id", "header").distinct()
        )
        configured_header = self.setting(
            lambda spec: spec.header_names, "array<string>"
        )
        return (
            exports.filter(F.col("listed_files") > 0)
            .join(file_headers, "request_id", "left")
            .withColumn("header", F.coalesce("header", configured_header))
        )

    def split(self, file_keys: DataFrame) -> DataFrame:
        """Split the files identified by ``request_id`` and ``file_no`` into ``header`` and ``data_lines``."""
        return split_files(deduplicate_files(self._files_near(file_keys), file_keys))

    def clean(self, rows: DataFrame) -> DataFrame:
        """Normalize the time cell of parsed rows (null if invalid) and add the sort and partition columns.

        ``event_time`` and ``second_key`` are the sort keys. ``business_date`` is the row's business day if
        it falls within the export's period and the period start otherwise, so a row is always replaced
        and expired with its source export. ``header`` is retained only if the spec does not define one.
        """
        time_index = self.setting(lambda spec: spec.time_index, "int")
        is_day_precision = self.setting(
            lambda spec: spec.accuracy == DAY_PRECISION, "boolean"
        )
        time_cell = F.get("cells", time_index)
        event_time = F.col("event_time")
        normalized_time = F.when(
            is_day_precision, format_time(event_time, DAY_PRECISION)
        ).otherwise(format_time(event_time))
        day = business_day(
            event_time, self.setting(lambda spec: spec.day_start_hour, "int")
        )
        in_period = (day >= F.col("period_start")) & (day < F.col("period_end"))
        with_event_time = rows.withColumn(
            "event_time",
            F.when(is_day_precision, parse_time(time_cell, DAY_PRECISION)).otherwise(
                parse_time(time_cell)
            ),
        )
        return with_event_time.withColumns(
            {
                "cells": replace_cell(F.col("cells"), time_index, normalized_time),
                "second_key": F.get(
                    "cells", self.setting(lambda spec: spec.second_index, "int")
                ),
                "business_date": F.when(in_period, day).otherwise(
                    F.col("period_start")
                ),
                "header": F.when(self.expected_digest().isNull(), F.col("header")),
            }
        ).drop("found_cells", "period_end")

    def _assess_only(self, requests: DataFrame) -> DataFrame:
        return materialize(self._verdicts_of(requests, self._inspected(requests)))

    def _verdicts_of(self, requests: DataFrame, file_summaries: DataFrame) -> DataFrame:
        request_summaries = requests.select(
            *_REQUEST_COLUMNS,
            F.array_size(manifest_entries("response")).alias("listed_files"),
        )
        return self._verdicts(self._file_faults(request_summaries, file_summaries))

    def _inspected(self, requests: DataFrame | None) -> DataFrame:
        """Return one summary row per file for the given requests, or for all files if ``requests`` is None."""
        if requests is None:
            return inspect_files(
                prepare_scan_for_parsing(self.files.select(*FILE_KEY, "file_bytes"))
            )
        return inspect_files(
            prepare_scan_for_parsing(
                self._files_near(requests), requests.select("request_id")
            )
        )

    def _parsed(self, exports: DataFrame, listed_files: DataFrame) -> DataFrame:
        return parse_file_rows(self._files_near(exports), listed_files)

    def _files_near(self, requests: DataFrame) -> DataFrame:
        """Prune the scan to the given requests' files. The result may include other files stored with them."""
        pruned_files = prune_files(
            self.files, lambda files: files.join(requests, "request_id", "left_semi")
        )
        return pruned_files.select(*FILE_KEY, "file_bytes")

    def _file_faults(
        self, request_summaries: DataFrame, file_summaries: DataFrame
    ) -> DataFrame:
        """For each request, find the first listed file that is missing, is undecodable or has header drift.

        Files are grouped by header first. If the spec defines no header, every group that does not contain
        file 0 counts as drifted, which avoids comparing files pairwise.
        """
        file_no = F.col("file_no")
        first_file = F.col("first_file")
        digest = F.col("header_digest")
        expected_files = request_summaries.withColumn(
            "file_no", F.explode_outer(listed_file_numbers(F.col("listed_files")))
        )
        by_header = (
            expected_files.join(file_summaries, FILE_KEY, "left")
            .groupBy(*request_summaries.columns, digest)
            .agg(
                F.min(file_no).alias("first_file"),
                F.min(F.when(F.col("decoded").isNull(), file_no)).alias("missing"),
                F.min(F.when(~F.col("decoded"), file_no)).alias("undecodable"),
                F.sum("row_count").alias("row_count"),
            )
        )
        has_header_drift = digest.isNotNull() & F.coalesce(
            digest != self.expected_digest(), first_file > 0
        )
        return by_header.groupBy(*request_summaries.columns).agg(
            F.min("missing").alias("missing"),
            F.min("undecodable").alias("undecodable"),
            F.min(F.when(has_header_drift, first_file)).alias("drifted"),
            F.max(F.when(first_file == 0, digest)).alias("header_digest"),
            F.sum("row_count").alias("row_count"),
        )

    def _verdicts(self, file_checks: DataFrame) -> DataFrame:
        headerless_file_no = F.when(
            (F.col("listed_files") > 0) & F.col("header_digest").isNull(), 0
        )
        request_error = (
            F.when(F.col("period").isNull(), "bad_request")
            .when(~F.col("category").isin(*self.specs), "no_spec")
            .when(F.col("listed_files").isNull(), "no_manifest")
        )
        file_error = (
            F.when(F.col("missing").isNotNull(), "missing_file")
            .when(F.col("undecodable").isNotNull(), "bad_encoding")
            .when(headerless_file_no.isNotNull(), "no_header")
            .when(F.col("drifted").isNotNull(), "header_drift")
        )
        status = F.coalesce(request_error, file_error, F.lit(VALID_STATUS))
        bad_file_no = F.when(
            request_error.isNull(),
            F.coalesce("missing", "undecodable", headerless_file_no, "drifted"),
        )
        return file_checks.select(
            *_REQUEST_COLUMNS,
            status.alias("status"),
            bad_file_no.alias("bad_file_no"),
            "listed_files",
            "header_digest",
            F.when(status == VALID_STATUS, or_zero("row_count")).alias("row_count"),
        )


def _get_non_empty_files(exports: DataFrame) -> DataFrame:
    file_no = F.explode(listed_file_numbers(F.col("listed_files")))
    listed_files = exports.filter(F.col("row_count") > 0).withColumn("file_no", file_no)
    return listed_files.drop("listed_files", "row_count", "header_digest", "run_kind")


def _make_position_assigner(
    exports: DataFrame, within: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    max_group_size = (
        exports.groupBy(*within)
        .agg(F.sum("row_count").alias("size"))
        .agg(F.max("size"))
        .first()[0]
    )
    export_order = ["seq"] if "seq" in exports.columns else REQUEST_ORDER
    sort_columns = [
        name for name in (*export_order, *EXTRACT_ORDER) if name not in within
    ]
    return partial(
        with_position,
        group=within,
        order=sort_columns,
        largest_group=max_group_size or 0,
    )
