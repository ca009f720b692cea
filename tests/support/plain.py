"""The input tables read with the standard library alone, one row at a time."""

import csv
import io
import json
import re
from collections import defaultdict
from datetime import datetime, timedelta
from decimal import Decimal
from functools import cache, cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

RECORD_TABLES = {
    "C01": "ticket_records",
    "C02": "goods_records",
    "C04": "recharge_records",
    "C05": "spend_records",
    "C07": "stock_records",
    "C18": "screening_records",
}

csv.field_size_limit(10**9)


def parse_time(text, by_day=False):
    pattern = r"(\d{4})-(\d\d?)-(\d\d?)" + (
        "" if by_day else r" (\d\d?):(\d\d?):(\d\d?)"
    )
    match = re.fullmatch(pattern, text or "", re.ASCII)
    try:
        return match and datetime(*map(int, match.groups()))
    except ValueError:
        return None


def parse_number(text):
    return (
        Decimal(text)
        if re.fullmatch(r"-?\d{1,12}(\.\d\d?)?", text or "", re.ASCII)
        else None
    )


def total(texts):
    return sum((parse_number(text) or 0 for text in texts), Decimal(0))


def row_text(cells):
    return "|".join(cell or "" for cell in cells)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def nulls_first_key(*values):
    return [(value is not None, value) for value in values]


def read_file(content):
    """The text, data lines, header and rows of a report file."""
    try:
        text = content.decode("gbk")
    except UnicodeDecodeError:
        text = None
    lines = [line for line in (text or "").splitlines() if not line.startswith("#")]
    header = (next(csv.reader([lines[1]])) or [""]) if len(lines) > 1 else None
    found = [
        row for row in csv.reader(io.StringIO("\n".join(lines[2:]), newline="")) if row
    ]
    rows = [
        [cell or None for cell in (row + [""] * len(header))[: len(header)]]
        for row in found
    ]
    return SimpleNamespace(
        size=len(content),
        text=text,
        lines=lines[2:],
        header=header,
        found=found,
        rows=rows,
    )


class InputTables:
    """One folder of input tables, with its ``export`` or its ``night`` log."""

    def __init__(self, folder, log="export"):
        self.folder, self.log = folder, log
        self.specs = {spec.category: spec for spec in self.read("report_specs")}
        self.cinemas = [cinema.cinema_id for cinema in self.read("cinemas")]

    def read(self, name):
        return [
            SimpleNamespace(**row)
            for row in pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        ]

    def label(self, category, day):
        quarter = f" Q{(day.month - 1) // 3 + 1}" if category in ("C06", "C07") else ""
        return self.specs[category].base_label + (
            "" if category == "C01" else f"{quarter} {day.year}"
        )

    def timed(self, category, cells):
        """A row's time and day, and its cells with the time in canonical form."""
        spec = self.specs[category]
        by_day = spec.accuracy == "day"
        time = parse_time(dict(enumerate(cells)).get(spec.time_index), by_day)
        canonical = time and str(time.date() if by_day else time)
        cells = [
            canonical if place == spec.time_index else cell
            for place, cell in enumerate(cells)
        ]
        day = time and (time - timedelta(hours=6 if category == "C01" else 0)).date()
        return SimpleNamespace(time=time, day=day, cells=cells, text=row_text(cells))

    @cache
    def records(self, category):
        records = (
            self.read(RECORD_TABLES[category]) if category in RECORD_TABLES else []
        )
        for record in records:
            cells = list(vars(record).values())[4:]
            clean = self.timed(category, cells)
            vars(record).update(
                cells=cells,
                text=row_text(cells),
                time=clean.time,
                day=clean.day,
                canonical=clean.text,
            )
        return records

    @cached_property
    def files(self):
        files = self.read(f"{self.log}_files")
        return {
            (file.request_id, file.file_no): read_file(file.file_bytes)
            for file in files
        }

    @cached_property
    def requests(self):
        """All requests in the order they were made, each assessed and, if good, with its clean rows."""
        requests = sorted(
            self.read(f"{self.log}_requests"),
            key=lambda made: (made.requested_at, made.request_id),
        )
        for request in requests:
            suffix = {"day": "", "month": "-1"}.get(request.span, "?")
            known = re.fullmatch("C(0[1-9]|1[0-5]|18)", request.category or "")
            start = known and parse_time(f"{request.search_date}{suffix}", by_day=True)
            request.start = start and start.date()
            request.period = (
                start and str(request.start)[: 10 if request.span == "day" else 7]
            )
            request.entries = _parse_manifest_entries(request.response)
            request.files = [
                self.files.get((request.request_id, no))
                for no in range(len(request.entries or []))
            ]
            request.status, request.bad_file_no = self._verdict(request)
            request.rows = (
                self._clean_rows(request) if request.status == "good" else None
            )
        return requests

    def good(self, category=None, span=None):
        return [
            request
            for request in self.requests
            if request.status == "good"
            and category in (None, request.category)
            and span in (None, request.span)
        ]

    @cache
    def current(self, moment):
        """The current exports by cinema, category and period."""
        return {
            (e.cinema_id, e.category, e.period): e
            for e in self.good()
            if e.requested_at <= moment
        }

    def current_of(self, moment, category, period):
        """The current exports of one category and period, by cinema."""
        return {
            key[0]: export
            for key, export in self.current(moment).items()
            if key[1:] == (category, str(period))
        }

    def _verdict(self, request):
        if not request.period:
            return "bad_request", None
        if request.category not in self.specs:
            return "no_spec", None
        if request.entries is None:
            return "no_manifest", None
        names = self.specs[request.category].header_names
        faults = {
            "missing_file": lambda no, file: file is None,
            "bad_encoding": lambda no, file: file.text is None,
            "no_header": lambda no, file: no == 0 and file.header is None,
            "header_drift": lambda no, file: file.header
            not in (None, names or request.files[0].header),
        }
        for status, shows in faults.items():
            for no, file in enumerate(request.files):
                if shows(no, file):
                    return status, no
        return "good", None

    def _clean_rows(self, request):
        second = self.specs[request.category].second_index
        rows = []
        for file_no, file in enumerate(request.files):
            for row_no, cells in enumerate(file.rows, start=1):
                row = self.timed(request.category, cells)
                row.place = (file_no, row_no)
                rows.append(row)
        return sorted(
            rows,
            key=lambda row: nulls_first_key(
                row.time, dict(enumerate(row.cells)).get(second), row.place
            ),
        )


@cache
def tables(folder):
    return InputTables(folder)


def _parse_manifest_entries(response):
    try:
        listing = json.loads(response)["data"]["bizData"]["downloadUrlList"]
    except (TypeError, ValueError, KeyError):
        return None
    return [] if listing is None else listing if isinstance(listing, list) else None
