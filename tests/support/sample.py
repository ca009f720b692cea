"""Builders for small test input folders. All names and credentials are synthetic."""

import csv
import io
import json
from datetime import datetime
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
from reportsync.sources.inputs import HOSTED_SPECS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}
_RECORD_TABLES = {spec.category: name for name, spec in HOSTED_SPECS.items()}


def at(value):
    return datetime.fromisoformat(value) if isinstance(value, str) else value


def make_header(spec):
    return [f"列{name}" for name in spec.cells]


def make_cells(spec, time=None, **cell_values):
    """Build a report row from a time and named cell values, leaving the other cells null."""
    return [
        time if index == spec.time_index else cell_values.get(name)
        for index, name in enumerate(spec.cells)
    ]


def report(header, *rows, line_end="\n"):
    """Build the contents of a report file as GBK-encoded bytes."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [["#开始"], ["日报"], header, *rows, ["#结束"]]
    )
    return buffer.getvalue().encode("gbk")


def make_manifest(entries):
    return json.dumps({"data": {"bizData": {"downloadUrlList": entries}}})


def make_page_body(items, token=None):
    """Build the JSON response body for a page of ``(record_id, {field: text})`` items."""
    page_items = [
        {
            "record_id": record_id,
            "fields": {name: [{"text": text}] for name, text in fields.items()},
        }
        for record_id, fields in items
    ]
    return json.dumps(
        {"data": {"total": len(page_items), "page_token": token, "items": page_items}}
    )
