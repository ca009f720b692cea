"""Validate and sign export service requests, and parse their responses."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.functions.crypto import decrypt_text, hmac_pads, hmac_sha1, seeded_key
from reportsync.functions.envelopes import manifest_entries
from reportsync.functions.times import (
    timestamp_literal,
    format_month,
    parse_date,
    seconds_between,
)
from reportsync.operators.joins import skew_join
from reportsync.periods import DAY, MONTH
from reportsync.specs import CATEGORIES

SIGNED_PATH = "v1/export/"
SERVICE_UTC_OFFSET = timedelta(hours=8)


def with_period(requests: DataFrame) -> DataFrame:
    """Add each request's first validation ``error`` or, if valid, ``period``, ``period_start`` and ``period_end``.

    The category is validated first, then the span, then the date. ``period_end`` is exclusive.
    """
    is_day = F.col("span") == DAY
    search_date = F.col("search_date")
    start = F.col("period_start")
    error = (
        F.when(~F.col("category").isin(*CATEGORIES).eqNullSafe(True), "bad_category")
        .when(~F.col("span").isin(DAY, MONTH).eqNullSafe(True), "bad_span")
        .when(start.isNull(), "bad_date")
    )
    first_date = F.when(is_day, search_date).when(
        F.col("span") == MONTH, F.concat(search_date, F.lit("-1"))
    )
    requests_with_start = requests.withColumn(
        "period_start",
        F.when(F.col("category").isin(*CATEGORIES), parse_date(first_date)),
    )
    return requests_with_start.withColumns(
        {
            "error": error,
            "period": F.when(is_day, start.cast("string")).otherwise(
                format_month(start)
            ),
            "period_end": F.when(is_day, F.date_add(start, 1)).otherwise(
                F.add_months(start, 1)
            ),
        }
    )


def get_period_dates() -> Column:
    """Return an array column of the dates in a request's period."""
    return F.sequence("period_start", F.date_sub("period_end", 1))


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the requests that pass validation, with their period columns."""
    return with_period(requests).filter(F.col("period_start").isNotNull()).drop("error")


def sign_requests(
    requests: DataFrame,
    cinemas: DataFrame,
    path: str = SIGNED_PATH,
    utc_offset: timedelta = SERVICE_UTC_OFFSET,
) -> DataFrame:
    """Return ``request_id``, ``message`` and ``signature`` for every valid request from a known cinema."""
    joined = skew_join(
        filter_valid_requests(requests),
        select_signing_credentials(cinemas),
        ["cinema_id"],
        spread_by="request_id",
    )
    return with_signature(joined, path, utc_offset).select(
        "request_id", "message", "signature"
    )


def select_signing_credentials(cinemas: DataFrame) -> DataFrame:
    """Select the credentials needed to sign each cinema's requests."""
    return cinemas.select(
        "cinema_id",
        "lease_code",
        "link_code",
        "channel_code",
        "app_key",
        hmac_pads("secret_key").alias("pads"),
    )


def with_signature(
    requests: DataFrame,
    path: str = SIGNED_PATH,
    utc_offset: timedelta = SERVICE_UTC_OFFSET,
) -> DataFrame:
    """Add ``message`` and ``signature`` to requests already joined to their cinema's credentials.

    The message concatenates the path, the app key, and each parameter's name and value, sorted by name.
    """
    epoch = timestamp_literal(datetime(1970, 1, 1) + utc_offset)
    # Map the service's parameter names to their source columns.
    parameters = {
        "leaseCode": F.col("lease_code"),
        "cinemaLinkId": F.col("link_code"),
        "channelCode": F.col("channel_code"),
        "dataType": F.col("category"),
        "searchDateType": F.col("span"),
        "searchDate": F.col("search_date"),
        "_aop_timestamp": F.floor(seconds_between(epoch, "requested_at") * 1000).cast(
            "string"
        ),
    }
    pairs = (F.concat(F.lit(name), parameters[name]) for name in sorted(parameters))
    message = F.concat(F.lit(path), "app_key", *pairs)
    return requests.withColumn("message", message).withColumn(
        "signature", hmac_sha1("message", F.col("pads"))
    )


def explode_manifest_entries(requests: DataFrame) -> DataFrame:
    """Return one ``listed`` row per manifest entry, or a single ``empty`` or ``error`` row with ``file_no`` -1."""
    entries = requests.select(
        "request_id", manifest_entries("response").alias("entries")
    )
    status = (
        F.when(F.col("entries").isNull(), "error")
        .when(F.array_size("entries") == 0, "empty")
        .otherwise("listed")
    )
    return (
        entries.withColumn("status", status)
        .select(
            "request_id",
            "status",
            F.posexplode_outer("entries").alias("file_no", "entry"),
        )
        .select(
            "request_id",
            F.coalesce("file_no", F.lit(-1)).alias("file_no"),
            "status",
            "entry",
        )
    )


def decrypt_download_urls(requests: DataFrame, cinemas: DataFrame) -> DataFrame:
    """Decrypt each manifest entry into a ``url``, which is null if the entry is corrupt or its cinema is unknown."""
    decryption_keys = cinemas.select("cinema_id", seeded_key("lease_code").alias("key"))
    return (
        skew_join(
            requests, decryption_keys, ["cinema_id"], "left", spread_by="request_id"
        )
        .select(
            "request_id",
            "key",
            F.posexplode(manifest_entries("response")).alias("file_no", "entry"),
        )
        .select(
            "request_id", "file_no", decrypt_text("entry", F.col("key")).alias("url")
        )
    )
