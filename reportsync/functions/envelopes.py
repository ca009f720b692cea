"""Parsers for the JSON response envelopes of the export service and the hosted table service."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

MANIFEST_KEY = "downloadUrlList"
RESPONSE_SCHEMA = "struct<data: struct<bizData: map<string, variant>>>"
PAGE_SCHEMA = """struct<data: struct<
    total: bigint,
    page_token: string,
    items: array<struct<record_id: string, fields: map<string, array<struct<text: string>>>>>
>>"""

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}


def parse_strict_json(text: Column | str, schema: str) -> Column:
    """Parse a JSON document, returning null unless the entire text is valid JSON matching the schema.

    On its own, ``from_json`` returns partial results after a parse error and ignores anything after the
    first value. To detect both, the text is wrapped in a single-element array followed by a sentinel field.
    """
    wrapper = F.from_json(
        F.concat(F.lit('{"values":['), text, F.lit('],"finished":true}')),
        f"values array<{schema}>, finished boolean, malformed string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_value(parsed: Column) -> Column:
        is_valid = (
            parsed["finished"]
            & parsed["malformed"].isNull()
            & (F.array_size(parsed["values"]) == 1)
        )
        return F.when(is_valid, F.get(parsed["values"], 0))

    return _bind_once(wrapper, unwrap_value)


def manifest_entries(response: Column | str) -> Column:
    """Extract the download entries from a response: an empty array for an empty export, null for an error.

    The distinction matters because an empty export clears that day's data, while an error must not.
    """
    manifest = F.try_element_at(
        parse_strict_json(response, RESPONSE_SCHEMA)["data"]["bizData"],
        F.lit(MANIFEST_KEY),
    )
    return _bind_once(
        manifest,
        lambda value: F.when(
            F.is_variant_null(value), F.array().cast("array<string>")
        ).otherwise(F.try_variant_get(value, "$", "array<string>")),
    )


def parse_page_data(body: Column | str) -> Column:
    """Parse a page into ``total``, ``page_token`` and ``items``. ``items`` is null if the page is malformed."""
    return parse_strict_json(body, PAGE_SCHEMA)["data"]


def _bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once however often ``func`` references it."""
    return F.transform(F.array(value), func)[0]
