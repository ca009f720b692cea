"""Test column expressions against the standard library. All keys and secrets are synthetic."""

import base64
import csv
import hashlib
import hmac
import io
from datetime import date

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reportsync.functions.cells import number
from reportsync.functions.crypto import decrypt_text, hmac_pads, hmac_sha1, seeded_key
from reportsync.functions.csv_text import csv_names, group_csv_records, report_lines
from reportsync.functions.envelopes import manifest_entries
from reportsync.functions.times import (
    business_day,
    format_time,
    minute_of_day,
    parse_time,
)
from tests.support import awkward, plain
from tests.support.sample import make_manifest

few_examples = settings(max_examples=10, deadline=None, database=None)


def evaluate_expression(spark, values, expression):
    """Apply ``expression`` to a string column of ``values`` and collect the results."""
    df = spark.range(1, numPartitions=1).select(
        F.explode(F.lit(values).cast("array<string>")).alias("value")
    )
    return [row[0] for row in df.select(expression(F.col("value"))).collect()]


def test_parse_time_matches_reference(spark):
    texts = [
        *awkward.EDGE_CASE_TIMES,
        *awkward.DAYS,
        *(
            f"{day} {time_of_day}"
            for day in awkward.DAYS
            for time_of_day in awkward.TIMES_OF_DAY
        ),
    ]
    assert evaluate_expression(spark, texts, parse_time) == [
        plain.parse_time(text) for text in texts
    ]
    by_day = evaluate_expression(spark, texts, lambda cell: parse_time(cell, "day"))
    assert by_day == [plain.parse_time(text, by_day=True) for text in texts]


def test_time_in_dst_gap_is_not_shifted(spark):
    assert evaluate_expression(
        spark, ["2024-3-10 2:30:0"], lambda cell: format_time(parse_time(cell))
    ) == ["2024-03-10 02:30:00"]


def test_ticket_business_day_starts_at_6am(spark):
    times = ["2024-01-01 05:59:59", "2024-01-01 06:00:00"]
    days = evaluate_expression(
        spark, times, lambda cell: business_day(parse_time(cell), 6)
    )
    assert days == [date(2023, 12, 31), date(2024, 1, 1)]


def test_malformed_numbers_are_not_coerced(spark):
    texts = awkward.NUMBERS + awkward.EDGE_CASE_NUMBERS
    assert evaluate_expression(spark, texts, number) == [
        plain.parse_number(text) for text in texts
    ]


def test_minute_of_day_requires_two_digit_minutes(spark):
    texts = ["9:30", "09:30", "0:00", "23:59", "24:00", "9:5", "9:30:00", None]
    assert evaluate_expression(spark, texts, minute_of_day) == [
        570,
        570,
        0,
        1439,
        None,
        None,
        None,
        None,
    ]


@few_examples
@given(
    st.lists(
        st.text("a#\n\r\x0b\x0c\x1c\x1d\x1e\x1f 影", max_size=12),
        min_size=30,
        max_size=30,
    )
)
def test_report_lines_matches_python_splitlines(spark, texts):
    expected = [
        [line for line in text.splitlines() if not line.startswith("#")]
        for text in texts
    ]
    assert evaluate_expression(spark, texts, report_lines) == expected


@few_examples
@given(
    st.lists(
        st.lists(st.text('a," \\\n影', max_size=5), min_size=1, max_size=4),
        min_size=30,
        max_size=30,
    )
)
def test_csv_round_trip(spark, rows):
    texts = []
    for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
        csv.writer(
            buffer := io.StringIO(), quoting=quoting, lineterminator="\n"
        ).writerows(rows)
        texts.append(buffer.getvalue())
    assert evaluate_expression(
        spark,
        texts,
        lambda text: F.transform(group_csv_records(report_lines(text)), csv_names),
    ) == [rows, rows]


def test_quote_in_unquoted_cell_does_not_merge_rows(spark):
    rows = evaluate_expression(
        spark,
        ['12" pizza,a\nb,c'],
        lambda text: F.transform(group_csv_records(report_lines(text)), csv_names),
    )
    assert rows == [[['12" pizza', "a"], ["b", "c"]]]


def test_large_quoted_cell_is_not_truncated(spark):
    text = 'a,"' + '""x,\n' * 200_000 + '"'
    rows = evaluate_expression(
        spark,
        [text],
        lambda text: F.transform(group_csv_records(report_lines(text)), csv_names),
    )
    assert rows == [[["a", '"x,\n' * 200_000]]]


def test_manifest_entries_distinguishes_errors_from_empty_exports(spark):
    assert evaluate_expression(spark, awkward.ERROR_RESPONSES, manifest_entries) == [
        None
    ] * len(awkward.ERROR_RESPONSES)
    manifests = [
        make_manifest(None),
        make_manifest([]),
        f" {make_manifest(['a', None, 'a'])}\n",
    ]
    assert evaluate_expression(spark, manifests, manifest_entries) == [
        [],
        [],
        ["a", None, "a"],
    ]


def test_hmac_sha1_matches_standard_library(spark):
    secrets = ["", "k", "k" * 63, "k" * 64, "k" * 65, "钥" * 21, "钥" * 22]
    signatures = evaluate_expression(
        spark, secrets, lambda secret: hmac_sha1(F.lit("消息"), hmac_pads(secret))
    )
    assert signatures == [
        hmac.new(secret.encode(), "消息".encode(), "sha1").hexdigest().upper()
        for secret in secrets
    ]


def test_seeded_key_is_truncated_double_sha1(spark):
    assert evaluate_expression(spark, ["租约"], seeded_key) == [
        hashlib.sha1(hashlib.sha1("租约".encode()).digest()).digest()[:16]
    ]


def test_decrypts_known_ciphertexts_and_returns_null_for_corrupt_input(spark):
    zero_padded = "QfJEA0it41h/srSKcPEfpQ=="
    cases = {
        "X3lELmfsTV3CkvRbv+taQIcCwjslqic5CCUln0sQSkESEXb6uXc+ss2a83l6nAox": "exports/C01/2024-01-15/part0.csv",
        zero_padded: "abc",
        **dict.fromkeys(
            [
                None,
                "",
                "====",
                "YWJj",
                zero_padded[:-2],
                f"{zero_padded}\n",
                f"*{zero_padded[1:]}",
            ]
        ),
        base64.b64encode(bytes(range(32))).decode(): None,
    }
    decrypted = evaluate_expression(
        spark,
        list(cases),
        lambda entry: decrypt_text(entry, seeded_key(F.lit("demo-lease"))),
    )
    assert decrypted == list(cases.values())


def test_encryption_round_trips_urls_of_any_length(spark):
    key = seeded_key(F.lit("made-up-lease"))
    url = "a b/" * 10
    texts = [url[:length] + "." for length in range(34)]

    def round_trip(text):
        return decrypt_text(
            F.base64(F.aes_encrypt(text, key, F.lit("ECB"), F.lit("PKCS"))), key
        )

    assert evaluate_expression(spark, texts, round_trip) == texts
