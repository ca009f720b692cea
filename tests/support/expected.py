"""Brute-force reference implementations of the queries over report files.

Each ``@expected`` function is named after a query, takes :class:`plain.InputTables` and yields the expected rows.
"""

import hmac
from base64 import b64decode
from collections import Counter
from datetime import date, datetime, time, timedelta
from hashlib import sha1
from itertools import count

from reportsync import layouts
from tests.support.aes import decrypt_ecb
from tests.support.hosted import HostedTables, batched, serialize_payload
from tests.support.plain import InputTables, group_by, nulls_first_key, row_text, total

NOW = datetime(2024, 4, 6, 15, 30)
TODAY = NOW.date()
DAY = timedelta(days=1)
RETENTION_CUTOFF = TODAY - 14 * DAY
DAILY_CATEGORIES = ["C02", "C03", "C04", "C05", "C06", "C07"]
YEAR_TO_DATE_PERIODS = [
    "2024-01",
    "2024-02",
    "2024-03",
    *(f"2024-04-0{day}" for day in range(1, 6)),
]

EXPECTED_BY_QUERY = {}


def expected(function):
    EXPECTED_BY_QUERY[function.__name__] = function
    return function


def _cells(rows, layout, name):
    return [row.cells[layout.index(name)] for row in rows]


@expected
def decrypt_column(t):
    keys = {
        c.cinema_id: sha1(sha1(c.lease_code.encode()).digest()).digest()[:16]
        for c in t.read("cinemas")
    }
    for request in t.requests:
        for file_no, entry in enumerate(request.entries or []):
            try:
                ciphertext = b64decode(entry, validate=True)
                plaintext = (
                    decrypt_ecb(keys[request.cinema_id], ciphertext)
                    if ciphertext and len(ciphertext) % 16 == 0
                    else None
                )
                url = plaintext and plaintext.rstrip(bytes(range(0x21))).decode("ascii")
            except (TypeError, ValueError, KeyError):
                url = None
            yield request.request_id, file_no, url


@expected
def scan_report_parts(t):
    for key, file in t.files.items():
        yield *key, file.size, file.text is not None, file.text


@expected
def strip_report_framing(t):
    line_counts = Counter()
    for (request_id, file_no), file in sorted(t.files.items()):
        for line_no, line in enumerate(file.lines, start=1):
            line_counts[request_id] += 1
            yield request_id, file_no, line_no, line_counts[request_id], line


@expected
def parse_ragged_csv(t):
    for key, file in t.files.items():
        for row_no, (raw_cells, cells) in enumerate(
            zip(file.found, file.rows), start=1
        ):
            yield *key, row_no, len(raw_cells), cells


@expected
def validate_exports(t):
    for r in t.requests:
        file_count = None if r.entries is None else len(r.entries)
        yield r.request_id, r.status, r.bad_file_no, file_count, (
            None if r.rows is None else len(r.rows)
        )


def _configured_files(t):
    specs = {
        request.request_id: t.specs.get(request.category) for request in t.requests
    }
    for key, file in t.files.items():
        if (spec := specs.get(key[0])) and spec.header_names and file.header:
            yield key, file, spec


@expected
def header_drift(t):
    for key, file, spec in _configured_files(t):
        for name in {*file.header, *spec.header_names} - {""}:
            expected_pos, actual_pos = (
                names.index(name) if name in names else None
                for names in (spec.header_names, file.header)
            )
            if expected_pos != actual_pos:
                drift = (
                    "missing"
                    if actual_pos is None
                    else "unexpected" if expected_pos is None else "moved"
                )
                yield *key, spec.category, name, expected_pos, actual_pos, drift


@expected
def conform_schema(t):
    for key, file, spec in _configured_files(t):
        for row_no, cells in enumerate(file.rows, start=1):
            by_name = dict(zip(reversed(file.header), reversed(cells)))
            text = row_text(map(by_name.get, spec.header_names))
            yield *key, row_no, spec.category, file.header != spec.header_names, text


@expected
def scan_periods(t):
    names = ["order_no", "goods_name", "quantity", "combo_contents", "paid_amount"]
    for period in ["2024-03", "2024-04-04", "2024-04-05"]:
        for cinema, export in t.current_of(NOW, "C02", period).items():
            for row in export.rows:
                cells = (row.cells[layouts.GOODS_CELLS.index(name)] for name in names)
                yield cinema, period, export.request_id, *row.place, row.time, row.day or export.start, *cells


@expected
def export_csv(t):
    for key, export in t.current(NOW).items():
        for position, row in enumerate(export.rows, start=1):
            yield *key, position, row.text


@expected
def union_reports(t):
    backfills = [
        export for export in t.good() if export.run_kind == "backfill" and export.files
    ]
    for key, exports in group_by(
        backfills, lambda export: (export.run_id, export.category)
    ).items():
        compatible_exports = [
            export
            for export in exports
            if export.files[0].header == exports[0].files[0].header
        ]
        rows = [
            (export.period, row.text)
            for export in compatible_exports
            for row in export.rows
        ]
        for position, row in enumerate(rows, start=1):
            yield *key, position, *row


@expected
def load_periods(t):
    for run_id, requests in group_by(
        [r for r in t.requests if r.run_kind == "manual"], lambda r: r.run_id
    ).items():
        if all(request.status == "good" for request in requests):
            for position, (r, row) in enumerate(
                ((r, row) for r in requests for row in r.rows), start=1
            ):
                yield run_id, position, r.cinema_id, f"{t.specs[r.category].base_label} manual", r.request_id, row.text


@expected
def load_added_category(t):
    for (cinema, category, period), export in t.current(NOW).items():
        for position, row in enumerate(
            [] if t.specs[category].header_names else export.rows, start=1
        ):
            for column_no, cell in enumerate(zip(export.files[0].header, row.cells)):
                yield category, cinema, period, position, column_no, *cell


def _is_replaced(record, snapshots):
    return (
        record.cinema_id in snapshots and record.day is not None and record.day >= TODAY
    )


@expected
def refresh_open_day(t):
    snapshots = t.current_of(NOW, "C01", TODAY)
    for record in t.records("C01"):
        if not _is_replaced(record, snapshots):
            yield record.cinema_id, record.record_id, record.day, record.text
    for cinema, export in snapshots.items():
        yield from ((cinema, None, TODAY, row.text) for row in export.rows)


@expected
def sync_audit(t):
    snapshots = t.current_of(NOW, "C01", TODAY)
    outcome_counts = Counter(
        {
            (cinema, TODAY, "inserted"): len(export.rows)
            for cinema, export in snapshots.items()
        }
    )
    for record in t.records("C01"):
        is_deleted = (
            _is_replaced(record, snapshots) or (record.day or TODAY) < RETENTION_CUTOFF
        )
        outcome_counts[
            record.cinema_id, record.day, "deleted" if is_deleted else "kept"
        ] += 1
    for key in {key[:2] for key in +outcome_counts}:
        yield *key, *(
            outcome_counts[*key, outcome] for outcome in ("kept", "deleted", "inserted")
        )


@expected
def takings_after_refresh(t):
    snapshots = t.current_of(NOW, "C01", TODAY)
    rows = [
        (TODAY, cinema, row)
        for cinema, export in snapshots.items()
        for row in export.rows
    ]
    rows += [
        (r.day, r.cinema_id, r)
        for r in t.records("C01")
        if r.day and not _is_replaced(r, snapshots)
    ]
    for day, group in group_by(rows, lambda row: row[0]).items():
        _, cinemas, sales = zip(*group)
        sums = (
            total(_cells(sales, layouts.TICKET_CELLS, name))
            for name in ("ticket_count", "paid_amount")
        )
        if day >= RETENTION_CUTOFF:
            yield day, len(set(cinemas)), len(sales), *sums


@expected
def slide_window(t):
    exports = t.current_of(NOW, "C05", TODAY - DAY)
    records = [
        record
        for record in t.records("C05")
        if record.table_label == "card spending 2024"
    ]
    for cinema, cinema_records in group_by(
        records, lambda record: record.cinema_id
    ).items():
        oldest_day = min(
            (record.day for record in cinema_records if record.day), default=date.min
        )
        yield from (
            (cinema, r.record_id, r.text)
            for r in cinema_records
            if cinema not in exports or r.day != oldest_day
        )
    for cinema, export in exports.items():
        yield from ((cinema, None, row.text) for row in export.rows)


@expected
def refresh_schedule(t):
    exports_by_day = {
        TODAY + offset * DAY: t.current_of(NOW, "C18", TODAY + offset * DAY)
        for offset in range(-1, 30)
    }
    for r in t.records("C18"):
        if r.table_label != "screenings 2024" or r.cinema_id not in exports_by_day.get(
            r.day, {}
        ):
            yield r.cinema_id, r.table_label, r.record_id, r.day, r.text
    for day, exports in exports_by_day.items():
        for cinema, export in exports.items():
            yield from (
                (cinema, "screenings 2024", None, day, row.text) for row in export.rows
            )


@expected
def append_yesterday(t):
    for category in DAILY_CATEGORIES:
        yield from (
            (category, r.cinema_id, r.table_label, r.record_id, r.text)
            for r in t.records(category)
        )
        for cinema, export in t.current_of(NOW, category, TODAY - DAY).items():
            yield from (
                (category, cinema, t.label(category, TODAY), None, row.text)
                for row in export.rows
            )


@expected
def backfill_all(t):
    planned_periods = dict.fromkeys(
        ["C02", "C03", "C04", "C05", "C07", "C18"], YEAR_TO_DATE_PERIODS
    )
    planned_periods["C01"] = [str(TODAY - days_ago * DAY) for days_ago in range(1, 15)]
    for (cinema, category, period), export in t.current(NOW).items():
        for position, row in enumerate(
            export.rows if period in planned_periods.get(category, []) else [], start=1
        ):
            yield cinema, category, t.label(
                category, export.start
            ), period, position, row.text


@expected
def year_to_date_by_quarter(t):
    for cinema in t.cinemas:
        for period in YEAR_TO_DATE_PERIODS:
            export = t.current(NOW).get((cinema, "C07", period))
            rows = export.rows if export else []
            times = [row.time for row in rows if row.time]
            label = "stock Q1 2024" if period < "2024-04" else "stock Q2 2024"
            time_range = min(times, default=None), max(times, default=None)
            yield cinema, period, label, export and export.request_id, len(
                rows
            ), *time_range


@expected
def append_table(t):
    existing = Counter(
        ("C04", record.cinema_id, record.table_label) for record in t.records("C04")
    )
    appended = Counter()
    for e in t.good("C03") + t.good("C04"):
        if e.run_kind == "daily":
            appended[
                e.category, e.cinema_id, t.label(e.category, e.requested_at)
            ] += len(e.rows)
    for key in {*existing, *appended}:
        yield *key, key not in existing, existing[key], appended[key], existing[
            key
        ] + appended[key]


@expected
def catch_up_missed_days(t):
    for category in ["C02", "C04", "C05", "C07"]:
        loaded_days = {(record.cinema_id, record.day) for record in t.records(category)}
        for cinema, day in {
            (cinema, TODAY - days_ago * DAY)
            for cinema in t.cinemas
            for days_ago in range(1, 15)
        } - loaded_days:
            export = t.current(NOW).get((cinema, category, str(day)))
            outcome = (None, "unavailable", 0)
            if export:
                outcome = (
                    export.request_id,
                    "loaded" if export.rows else "empty",
                    len(export.rows),
                )
            yield cinema, category, day, t.label(category, day + DAY), *outcome


@expected
def merge_changed_rows(t):
    stored_records = group_by(
        t.records("C01"), lambda record: (record.cinema_id, record.day)
    )
    for export in t.current(NOW).values():
        if (export.category, export.span) != ("C01", "day"):
            continue
        key = export.cinema_id, export.start
        unmatched_counts = Counter(
            row.text for row in export.rows if row.day == export.start
        )
        for record in sorted(
            stored_records[key], key=lambda record: (record.loaded_at, record.record_id)
        ):
            if unmatched_counts[record.canonical]:
                unmatched_counts[record.canonical] -= 1
            else:
                yield *key, "delete", record.record_id, record.canonical
        yield from (
            (*key, "insert", None, text) for text in unmatched_counts.elements()
        )


class _CinemaState:
    """Track daily record counts in one cinema's ticket and screening tables as jobs run."""

    def __init__(self, t, cinema_id):
        self.t, self.id = t, cinema_id
        self.tickets = Counter(
            r.day for r in t.records("C01") if r.cinema_id == cinema_id
        )
        self.shows = Counter(
            (r.table_label, r.day) for r in t.records("C18") if r.cinema_id == cinema_id
        )

    def export(self, tick, category, day):
        return self.t.current(tick + timedelta(minutes=30)).get(
            (self.id, category, str(day))
        )

    def delete_tickets(self, predicate):
        return sum(
            self.tickets.pop(day)
            for day in list(self.tickets)
            if day and predicate(day)
        )

    def hourly(self, tick):
        if not (export := self.export(tick, "C01", tick.date())):
            return [("failed", 0, 0)]
        deleted = self.delete_tickets(lambda day: day >= tick.date())
        self.tickets[tick.date()] = len(export.rows)
        return [("done", deleted, len(export.rows))]

    def daily(self, tick):
        today, steps = tick.date(), []
        for category in DAILY_CATEGORIES:
            if not (export := self.export(tick, category, today - DAY)):
                return (
                    steps + [("failed", 0, 0)] + [("skipped", 0, 0)] * (7 - len(steps))
                )
            steps.append(("done", 0, len(export.rows)))
        deleted = inserted = 0
        for day in (today + offset * DAY for offset in range(-1, 30)):
            if export := self.export(tick, "C18", day):
                key = self.t.label("C18", today), day
                deleted = deleted + self.shows[key]
                inserted = inserted + len(export.rows)
                self.shows[key] = len(export.rows)
        return [
            *steps,
            ("done", deleted, inserted),
            ("done", self.delete_tickets(lambda d: d < today - 14 * DAY), 0),
        ]


@expected
def daily_cycle(t):
    for cinema in t.cinemas:
        steps = _CinemaState(t, cinema).daily(datetime.combine(TODAY, time(8, 15)))
        for step_no, (category, step) in enumerate(
            zip([*DAILY_CATEGORIES, "C18", "C01"], steps), start=1
        ):
            yield cinema, step_no, category, t.label(category, TODAY), *step


@expected
def run_schedule(t):
    ticks = [
        datetime(2024, 4, 6, 8, 15) + timedelta(minutes=15 * step)
        for step in range(112)
    ]
    for cinema in (_CinemaState(t, cinema_id) for cinema_id in t.cinemas):
        for tick in ticks:
            is_hourly = tick.minute == 0 and not 1 <= tick.hour <= 7
            if is_hourly or tick.time() == time(8, 15):
                statuses, deleted, inserted = zip(
                    *(cinema.hourly(tick) if is_hourly else cinema.daily(tick))
                )
                outcome = (
                    "failed" if "failed" in statuses else "done",
                    sum(deleted),
                    sum(inserted),
                )
                yield cinema.id, tick, (
                    "hourly" if is_hourly else "daily"
                ), *outcome, cinema.tickets.total()


@expected
def reconcile_with_months(t):
    amount_columns = {
        "C02": (layouts.GOODS_CELLS, "paid_amount"),
        "C04": (layouts.RECHARGE_CELLS, "recharge_amount"),
        "C05": (layouts.SPEND_CELLS, "spent_amount"),
    }
    for (cinema, category, period), export in t.current(NOW).items():
        if category in amount_columns and export.span == "month":
            stored_records = [
                record for record in t.records(category) if record.cinema_id == cinema
            ]
            sides = [
                group_by(rows, lambda row: row.day)
                for rows in (export.rows, stored_records)
            ]
            for day in {
                day for side in sides for day in side if str(day).startswith(period)
            }:
                counts = [len(side[day]) for side in sides]
                sums = [
                    total(_cells(side[day], *amount_columns[category]))
                    for side in sides
                ]
                yield cinema, category, day, *counts, *sums, (counts[0], sums[0]) == (
                    counts[1],
                    sums[1],
                )


def _group_ticket_exports_by_day(t):
    return group_by(
        t.good("C01", "day"), lambda export: (export.cinema_id, export.start)
    )


@expected
def snapshot_changes(t):
    for key, exports in _group_ticket_exports_by_day(t).items():
        previous_id, old = None, Counter()
        for export in exports:
            new = Counter(row.text for row in export.rows)
            yield export.request_id, *key, previous_id, (new & old).total(), (
                new - old
            ).total(), (old - new).total()
            previous_id, old = export.request_id, new


@expected
def missed_late_sales(t):
    for (cinema, day), exports in _group_ticket_exports_by_day(t).items():
        day_end = datetime.combine(day + DAY, time(6))
        refresh_times = [
            e.requested_at
            for e in exports
            if e.run_kind == "hourly" and e.requested_at < day_end
        ]
        if refresh_times and exports[-1].requested_at >= day_end:
            missed_rows = [
                row
                for row in exports[-1].rows
                if row.time and row.time > refresh_times[-1]
            ]
            amount = total(_cells(missed_rows, layouts.TICKET_CELLS, "paid_amount"))
            yield cinema, day, refresh_times[-1], len(exports[-1].rows), len(
                missed_rows
            ), amount


@expected
def stream_snapshot_refresh(t):
    exports_by_day = _group_ticket_exports_by_day(t)
    for (cinema, day), exports in exports_by_day.items():
        if (
            day
            >= max(
                export_day
                for cinema_id, export_day in exports_by_day
                if cinema_id == cinema
            )
            - 14 * DAY
        ):
            for position, row in enumerate(exports[-1].rows, start=1):
                yield cinema, day, position, exports[-1].request_id, row.text


@expected
def stream_period_append(t):
    for r in t.requests:
        is_daily_export = (
            r.period
            and r.span == "day"
            and r.category in DAILY_CATEGORIES
            and r.run_kind == "daily"
        )
        for file_no, file in enumerate(r.files if is_daily_export else []):
            header_matches = file and file.header == t.specs[r.category].header_names
            for row_no, cells in enumerate(
                file.rows if header_matches else [], start=1
            ):
                label = t.label(r.category, r.requested_at)
                yield r.request_id, file_no, row_no, r.cinema_id, label, r.start, t.timed(
                    r.category, cells
                ).text


def _index_rows_by_show_no(export):
    rows = [
        dict(zip(layouts.SCREENING_CELLS, row.cells))
        for row in sorted(export.rows, key=lambda row: row.place)
    ]
    return {row["show_no"]: row for row in reversed(rows) if row["show_no"] is not None}


@expected
def schedule_history(t):
    for key, exports in group_by(
        t.good("C18", "day"), lambda export: (export.cinema_id, export.start)
    ).items():
        open_versions, versions = {}, Counter()
        for export in exports:
            snapshot = {
                show_no: (row["show_time"], row["hall_code"], row["film_code"])
                for show_no, row in _index_rows_by_show_no(export).items()
            }
            for show_no, (attrs, valid_from) in list(open_versions.items()):
                if snapshot.get(show_no) != attrs:
                    end_reason = "changed" if show_no in snapshot else "cancelled"
                    yield *key, show_no, versions[
                        show_no
                    ], *attrs, valid_from, export.requested_at, end_reason
                    del open_versions[show_no]
            for show_no in snapshot.keys() - open_versions.keys():
                versions[show_no] += 1
                open_versions[show_no] = snapshot[show_no], export.requested_at
        yield from (
            (*key, show_no, versions[show_no], *attrs, valid_from, None, "open")
            for show_no, (attrs, valid_from) in open_versions.items()
        )


@expected
def presale_progress(t):
    presale_exports = [
        export
        for export in t.good("C18", "day")
        if export.requested_at.date() <= export.start
    ]
    latest = {
        (export.cinema_id, export.start, export.requested_at.date()): export
        for export in presale_exports
    }
    shows = [
        (key[1:], row)
        for key, export in latest.items()
        for row in _index_rows_by_show_no(export).values()
        if row["film_code"]
    ]
    for (film, day, snapshot_date), group in group_by(
        shows, lambda show: (show[1]["film_code"], *show[0])
    ).items():
        sums = (
            total(row[name] for _, row in group)
            for name in ("seats", "attendance", "box_office")
        )
        yield film, day, snapshot_date, (day - snapshot_date).days, len(group), *sums


@expected
def coupon_subsidies(t):
    rows = [
        dict(
            zip(layouts.COUPON_CELLS, row.cells),
            cinema=cinema,
            month=export.start.replace(day=1),
        )
        for (cinema, category, period), export in t.current(NOW).items()
        if category == "C06"
        and (
            export.span == "month"
            or (cinema, category, period[:7]) not in t.current(NOW)
        )
        for row in export.rows
    ]
    groups = group_by(
        rows,
        lambda r: (
            r["month"],
            r["coupon_template_code"] or "none",
            r["subsidy_payer"] or "none",
        ),
    )
    for key, group in groups.items():
        sums = (
            total(row[name] for row in group)
            for name in ("coupon_count", "coupon_paid", "subsidy_amount")
        )
        yield *key, len(group), len({row["cinema"] for row in group}), *sums


@expected
def upload_periods(t):
    for cinema in t.cinemas:
        exports = [
            t.current(NOW).get((cinema, "C02", period))
            for period in ["2024-03", "2024-04-04", "2024-04-05"]
        ]
        rows = (
            [(export.period, row.text) for export in exports for row in export.rows]
            if all(exports)
            else []
        )
        for position, (period, text) in enumerate(rows, start=1):
            yield cinema, "goods review", period, position, text


@expected
def plan_retries(t):
    requests = [
        r
        for r in t.requests
        if r.period and r.category in t.specs and r.requested_at <= NOW
    ]
    for key, attempts in group_by(
        requests, lambda r: (r.cinema_id, r.category, r.span, r.period)
    ).items():
        if attempts[-1].status != "good":
            last_success_at = max(
                (r.requested_at for r in attempts if r.status == "good"), default=None
            )
            yield *key, len(attempts), attempts[-1].requested_at, attempts[
                -1
            ].status, last_success_at


@expected
def refresh_after_midnight(t):
    night_inputs = InputTables(t.folder, "night")
    records = [
        (record.cinema_id, record.record_id, None, record.day, record.text)
        for record in t.records("C01")
    ]
    for tick, days in [
        (datetime(2024, 4, 7), [TODAY]),
        (datetime(2024, 4, 7, 8), [TODAY, TODAY + DAY]),
    ]:
        for day in days:
            for cinema, export in night_inputs.current_of(
                tick + timedelta(minutes=30), "C01", day
            ).items():
                records = [
                    record
                    for record in records
                    if (record[0], record[3]) != (cinema, day)
                ]
                records += [
                    (cinema, None, export.request_id, day, row.text)
                    for row in export.rows
                ]
        yield from ((tick, *record) for record in records)


@expected
def download_periods(t):
    manual_requests = [
        request for request in t.requests if request.run_kind == "manual"
    ]
    for run_requests in group_by(
        manual_requests, lambda request: (request.cinema_id, request.run_id)
    ).values():
        outcomes, request_id_by_file = {}, {}
        for r in run_requests:
            if r.status != "good":
                outcomes[r.request_id] = "failed", r.status
                break
            outcomes[r.request_id] = "written" if r.files else "empty", None
            if r.files:
                outcomes[request_id_by_file.get((r.category, r.search_date))] = (
                    "replaced",
                    None,
                )
                request_id_by_file[r.category, r.search_date] = r.request_id
        for r in run_requests:
            rows = (
                list(enumerate((row.text for row in r.rows), start=1))
                if r.request_id in request_id_by_file.values()
                else []
            )
            for row in rows or [(0, None)]:
                yield r.request_id, r.run_id, r.cinema_id, *outcomes.get(
                    r.request_id, ("skipped", None)
                ), *row


@expected
def plan_tick_requests(t):
    for c in t.read("cinemas"):
        for today in (date(2024, 1, 1), date(2024, 3, 1), date(2024, 4, 1), TODAY):
            daily_requests = [
                (category, today - DAY) for category in DAILY_CATEGORIES
            ] + [("C18", today + n * DAY) for n in range(-1, 30)]
            hourly_ticks = [
                (time(hour), "hourly", [("C01", today)]) for hour in (0, *range(8, 24))
            ]
            for time_of_day, job, requests in [
                *hourly_ticks,
                (time(8, 15), "daily", daily_requests),
            ]:
                tick = datetime.combine(today, time_of_day)
                millis = (tick - datetime(1970, 1, 1, 8)) // timedelta(milliseconds=1)
                for seq, (category, day) in enumerate(requests, start=1):
                    message = (
                        f"v1/export/{c.app_key}_aop_timestamp{millis}channelCode{c.channel_code}cinemaLinkId"
                        f"{c.link_code}dataType{category}leaseCode{c.lease_code}searchDate{day}searchDateTypeday"
                    )
                    signature = (
                        hmac.digest(c.secret_key.encode(), message.encode(), "sha1")
                        .hex()
                        .upper()
                    )
                    yield c.cinema_id, tick, job, seq, category, str(day), t.label(
                        category, today
                    ), message, signature


@expected
def queue_sync_changes(t):
    batch_counts = Counter()

    def build_batches(table, job, action, items, batch_size):
        for start in range(0, len(items), batch_size):
            batch_counts[table] += 1
            records = items[start : start + batch_size]
            yield *table, batch_counts[table], job, action, len(
                records
            ), serialize_payload({"records": records})

    def build_deletes(job, category, predicate):
        records = sorted(
            filter(predicate, t.records(category)),
            key=lambda r: nulls_first_key(r.time, r.record_id),
        )
        for table, table_records in group_by(
            records, lambda r: (category, r.cinema_id, r.table_label)
        ).items():
            yield from build_batches(
                table,
                job,
                "delete",
                [record.record_id for record in table_records],
                500,
            )

    def build_inserts(job, category, *days):
        exports = [
            export
            for day in days
            for export in t.current_of(NOW, category, day).values()
        ]
        for cinema, cinema_exports in group_by(
            exports, lambda export: export.cinema_id
        ).items():
            rows = [
                {"fields": dict(zip(t.specs[category].header_names, row.cells))}
                for e in cinema_exports
                for row in e.rows
            ]
            yield from build_batches(
                (category, cinema, t.label(category, TODAY)), job, "insert", rows, 1000
            )

    exports_by_day = {
        TODAY + offset * DAY: t.current_of(NOW, "C18", TODAY + offset * DAY)
        for offset in range(-1, 30)
    }
    snapshots = t.current_of(NOW, "C01", TODAY)
    for category in DAILY_CATEGORIES:
        yield from build_inserts("append_yesterday", category, TODAY - DAY)
    yield from build_deletes(
        "refresh_schedule",
        "C18",
        lambda r: r.table_label == "screenings 2024"
        and r.cinema_id in exports_by_day.get(r.day, {}),
    )
    yield from build_inserts("refresh_schedule", "C18", TODAY - DAY)
    yield from build_inserts("refresh_schedule", "C18", *list(exports_by_day)[1:])
    yield from build_deletes(
        "expire_rows", "C01", lambda record: (record.day or TODAY) < RETENTION_CUTOFF
    )
    yield from build_deletes(
        "refresh_open_day", "C01", lambda record: _is_replaced(record, snapshots)
    )
    yield from build_inserts("refresh_open_day", "C01", TODAY)


@expected
def parse_large_parts(t):
    return parse_ragged_csv(t)


@expected
def scan_landing_area(t):
    return scan_periods(t)


@expected
def stream_landing_folders(t):
    landing_times = {
        (file.request_id, file.file_no): file.landed_at
        for file in t.read("export_files")
    }
    for key, e in t.current(datetime.max).items():
        released_at = max(
            [
                e.requested_at,
                *(
                    landing_times[e.request_id, file_no]
                    for file_no in range(len(e.files))
                ),
            ]
        )
        for position, text in list(
            enumerate((row.text for row in e.rows), start=1)
        ) or [(0, None)]:
            yield *key, position, e.request_id, released_at, text


@expected
def evolve_schema(t):
    for category, spec in t.specs.items():
        loadable_requests = [
            r
            for r in t.requests
            if r.category == category and r.status in ("good", "header_drift")
        ]
        files = [
            (r, file_no, file)
            for r in loadable_requests
            for file_no, file in enumerate(r.files)
            if spec.header_names
        ]
        added_columns = sorted(
            {name for *_, file in files for name in file.header or []}
            - {"", *spec.header_names}
        )
        for request, file_no, file in files:
            for row_no, cells in enumerate(file.rows, start=1):
                by_name = dict(zip(reversed(file.header), reversed(cells)))
                row = t.timed(
                    category,
                    [by_name.get(name) for name in spec.header_names + added_columns],
                )
                yield request.request_id, file_no, row_no, request.cinema_id, category, added_columns, row.text


@expected
def card_cohorts(t):
    issues = [
        (row.time, cinema, row.cells[layouts.CARD_ISSUE_CELLS.index("card_no")])
        for (cinema, category, _), export in t.current(NOW).items()
        for row in (export.rows if category == "C03" else [])
    ]
    issues = sorted(
        issue
        for issue in issues
        if issue[0] and issue[0] <= NOW and issue[2] is not None
    )
    cards = {card: (cinema, issued_at) for issued_at, cinema, card in reversed(issues)}
    transactions_by_card = group_by(
        t.records("C05") + t.records("C04"), lambda record: record.card_no
    )
    for cohort, cohort_cards in group_by(
        cards, lambda card: (cards[card][0], cards[card][1].date().replace(day=1))
    ).items():
        transactions = [
            r
            for card in cohort_cards
            for r in transactions_by_card[card]
            if r.time and cards[card][1] <= r.time <= NOW
        ]
        by_month, month = (
            group_by(transactions, lambda record: record.time.date().replace(day=1)),
            cohort[1],
        )
        while month <= TODAY:
            sums = (
                total(vars(r).get(name) for r in by_month[month])
                for name in ("spent_amount", "recharge_amount")
            )
            yield *cohort, month, len(cohort_cards), len(
                {record.card_no for record in by_month[month]}
            ), *sums
            month = (month + 31 * DAY).replace(day=1)


@expected
def queue_load_jobs(t):
    def build_batches(
        job, exports, get_label, stored_records=(), load_key=lambda export: 0
    ):
        stored_by_cinema = group_by(stored_records, lambda record: record.cinema_id)
        for table, table_exports in group_by(
            exports, lambda e: (e.category, e.cinema_id, get_label(e))
        ).items():
            header = t.specs[table[0]].header_names or next(
                (e.files[0].header for e in table_exports if e.files), []
            )
            create_payload = {
                "table": {
                    "name": table[2],
                    "fields": [{"field_name": name, "type": 1} for name in header],
                }
            }
            calls = (
                [] if stored_by_cinema[table[1]] else [("create", 0, create_payload)]
            )
            dated_records = sorted(
                (r for r in stored_by_cinema[table[1]] if r.time),
                key=lambda r: (r.time, r.record_id),
            )
            oldest_day_ids = [
                record.record_id
                for record in dated_records
                if record.day == dated_records[0].day
            ]
            calls += [
                ("delete", len(batch), {"records": batch})
                for batch in batched(oldest_day_ids, 500)
            ]
            for load_exports in group_by(table_exports, load_key).values():
                rows = [
                    {"fields": dict(zip(e.files[0].header, row.cells))}
                    for e in load_exports
                    for row in e.rows
                ]
                calls += [
                    ("insert", len(batch), {"records": batch})
                    for batch in batched(rows, 1000)
                ]
            for batch_no, (action, size, payload) in enumerate(calls, start=1):
                yield job, *table, batch_no, action, size, serialize_payload(payload)

    planned_periods = dict.fromkeys(
        ["C02", "C03", "C04", "C05", "C07", "C18"], YEAR_TO_DATE_PERIODS
    )
    planned_periods["C01"] = [str(TODAY - days_ago * DAY) for days_ago in range(1, 15)]
    backfill_exports = [
        e
        for _, e in sorted(t.current(NOW).items())
        if e.period in planned_periods.get(e.category, [])
    ]
    yield from build_batches(
        "backfill_all", backfill_exports, lambda e: t.label(e.category, e.start)
    )

    runs = sorted(
        group_by(
            [r for r in t.requests if r.run_kind == "manual"], lambda r: r.run_id
        ).items()
    )
    uploads = [
        r for _, run in runs if all(r.status == "good" for r in run) for r in run
    ]
    manual_labels = {
        category: f"{spec.base_label} manual" for category, spec in t.specs.items()
    }
    yield from build_batches(
        "load_periods",
        uploads,
        lambda e: manual_labels[e.category],
        load_key=lambda e: e.run_id,
    )

    label = "card spending 2024"
    window_records = [
        record for record in t.records("C05") if record.table_label == label
    ]
    yield from build_batches(
        "slide_window",
        t.current_of(NOW, "C05", TODAY - DAY).values(),
        lambda e: label,
        window_records,
    )


@expected
def retry_batches(t):
    hosted = HostedTables(t)
    delete_keys = {
        (r.cinema_id, r.table_label, r.record_id) for r in t.read("delete_requests")
    }
    for table, records in group_by(
        t.records("C01"), lambda record: (record.cinema_id, record.table_label)
    ).items():
        delete_count = sum(
            (*table, record.record_id) in delete_keys for record in records
        )
        batches = [
            ("delete", len(chunk)) for chunk in batched(range(delete_count), 500)
        ]
        batches += [
            ("insert", len(chunk))
            for chunk in batched(range(len(records) - delete_count), 1000)
        ]
        for batch_no, batch in enumerate(batches, start=1):
            prefix, statuses = hosted.call(table)
            status = (
                "delivered"
                if prefix is not None
                else "failed" if statuses else "waiting"
            )
            yield "C01", *table, batch_no, *batch, status, len(statuses), [
                None,
                *statuses,
            ][-1]


@expected
def adopt_hosted_ids(t):
    hosted = HostedTables(t)
    for cinema, export in t.current_of(NOW, "C01", TODAY).items():
        hosted.refresh_tickets(cinema, export, NOW)
    next_snapshots = t.current_of(NOW + timedelta(hours=1), "C01", TODAY)
    tickets = [
        record
        for (category, _), records in hosted.stored.items()
        if category == "C01"
        for record in records
    ]
    for (cinema, _), records in group_by(tickets, lambda record: record.table).items():
        delete_counter = count(1)
        for r in sorted(
            records, key=lambda r: nulls_first_key(r.time, r.hosted_id, r.position)
        ):
            is_replaced = (
                cinema in next_snapshots and r.day is not None and r.day >= TODAY
            )
            change = (
                "keep"
                if not is_replaced
                else "cancel" if r.hosted_id is None else "delete"
            )
            existing_id = None if r.position else r.hosted_id
            delete_position = next(delete_counter) if change == "delete" else None
            yield cinema, existing_id, r.position, r.hosted_id, change, delete_position, r.text
