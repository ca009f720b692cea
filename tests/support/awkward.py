"""A small edge-case dataset covering boundary values, ties, duplicates and malformed input.

All data is synthetic, including the corrupt files and responses. Values are drawn from short
lists so that duplicate keys, timestamps and rows are common.
"""

import json
import random
from datetime import date
from tests.support.sample import make_manifest, report

DAYS = [
    "2023-12-31",
    "2024-1-1",
    "2024-02-29",
    "2024-03-22",
    "2024-03-23",
    "2024-3-31",
    "2024-04-01",
]
DAYS += [
    "2024-04-04",
    "2024-04-05",
    "2024-4-6",
    "2024-04-06",
    "2024-04-07",
    "2024-05-05",
    "2024-05-06",
]
TIMES_OF_DAY = [
    "00:00:00",
    "05:59:59",
    "06:00:00",
    "6:0:1",
    "9:05:00",
    "15:30:00",
    "23:59:59",
]
EDGE_CASE_TIMES = [
    None,
    "",
    "--",
    "2024-02-30 10:00:00",
    "2024-04-06T10:00:00",
    "2024-04-06 24:00:00",
    "2024-04-06",
]
EDGE_CASE_TIMES += [
    "2024-04-06 10:00:60",
    "2024-04-06 10:00:00\n",
    " 2024-04-06 10:00:00",
    "0000-01-01 10:00:00",
]
EDGE_CASE_TIMES += [
    "２０２４-04-06 10:00:00",
    "2024-03-10 02:30:00",
    "1582-10-10 10:00:00",
    "9999-12-30 10:00:00",
]
NUMBERS = [
    "1",
    "1",
    "1",
    "-1",
    "-1",
    "0",
    "35.5",
    "120",
    "120.00",
    "1440",
    "007",
    "999999999999.99",
]
EDGE_CASE_NUMBERS = [
    None,
    "",
    "--",
    "1,280.00",
    "35.00 ",
    "1e3",
    "+5",
    "1.234",
    "1234567890123",
    "5\n",
    ".5",
    "-0",
]
TEXTS = [
    None,
    None,
    "",
    " ",
    "a",
    "A",
    "a|b",
    '"',
    '""',
    'say "hi"',
    "a,b",
    "back\\slash\\",
    "两\n\n行",
]
TEXTS += [" x ", "null", "\t\x01"]
KEYS = [None, "1", "1", "1", "2", "01", "10"]
SHOW_TIMES = [
    None,
    "9:30",
    "09:30",
    "10:00",
    "11:30",
    "12:00",
    "23:59",
    "0:00",
    "24:00",
    "9:5",
]
LOAD_TIMES = [
    "2024-01-01 08:15:00",
    "2024-04-01 00:00:00",
    "2024-04-05 08:15:00.5",
    "2024-04-06 12:00:00",
]
ERROR_RESPONSES = [
    None,
    "",
    "<html>502</html>",
    "null",
    "[]",
    '{"data":null}',
    '{"data":{"bizData":{}}}',
    make_manifest("a"),
]
ERROR_RESPONSES += [
    make_manifest([])[:-1],
    make_manifest([]) + "}",
    make_manifest([]) + " x",
    make_manifest([]).replace('"', "'"),
]
ERROR_RESPONSES += [
    make_manifest([]).lower(),
    make_manifest({}),
    make_manifest("[]"),
    f"[{make_manifest([])}]",
    make_manifest([]) + ',"a":1',
]
MANIFEST_ENTRIES = [
    "X3lELmfsTV3CkvRbv+taQIcCwjslqic5CCUln0sQSkESEXb6uXc+ss2a83l6nAox",
    "QfJEA0it41h/srSKcPEfpQ==",
]
MANIFEST_ENTRIES += [
    None,
    "",
    "YWJj",
    "QfJEA0it41h/srSKcPEfpQ",
    " QfJEA0it41h/srSKcPEfpQ==",
    "影",
]

CINEMA_IDS = [1, 1, 1, 2, 3, -4]
DYNAMIC_HEADERS = [["a", "t", "b"]] * 3 + [
    ["t", "a", "b"],
    ["a", "A", "", "record_id", "x.y`z"],
    ["only"],
]
