"""Parse the JSON pages dumped from paginated scans of the hosted tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.functions.envelopes import parse_page_data
from reportsync.functions.literals import lookup
from reportsync.operators.chains import traverse_chains
from reportsync.operators.joins import skew_join
from reportsync.operators.layout import prepare_scan_for_parsing
from reportsync.operators.ordering import last_per_group
from reportsync.operators.selection import HOSTED_TABLE_KEY
from reportsync.scratch import materialize
from reportsync.specs import ReportSpec

_PERIOD_SUFFIX_PATTERN = r"( Q[1-4])? [0-9]{4}\z"


def get_unreadable_pages(pages: DataFrame) -> DataFrame:
    """Return the pages whose body is null, truncated or an error response."""
    return pages.filter(parse_page_data("body")["items"].isNull())


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode readable pages into one row per item, with ``item_no``, ``record_id`` and ``fields``."""
    items = F.posexplode(parse_page_data("body")["items"]).alias("item_no", "item")
    page_cols = [name for name in pages.columns if name != "body"]
    return (
        prepare_scan_for_parsing(pages)
        .select(*page_cols, items)
        .select(*page_cols, "item_no", "item.record_id", "item.fields")
    )


def extract_first_segments(pages: DataFrame) -> DataFrame:
    """Return one row per item and field, with the text of the field's first segment."""
    item_cols = ["page_id", "item_no", "record_id"]
    return (
        explode_page_items(pages.select("page_id", "body"))
        .select(*item_cols, F.explode("fields").alias("field_name", "segments"))
        .select(
            *item_cols, "field_name", F.get("segments", 0)["text"].alias("cell_value")
        )
    )


def get_latest_records(pages: DataFrame, specs: Mapping[str, ReportSpec]) -> DataFrame:
    """Return the latest dumped version of each record, with its ``category``, page, ``cells`` and ``copies`` count.

    The category is derived from the page's table label. Cells are in the category's header order, and
    each is the concatenation of its field's segments.
    """
    category_by_label = {
        specs[category].base_label: category for category in sorted(specs, reverse=True)
    }
    category = lookup(
        category_by_label,
        F.regexp_replace("table_label", _PERIOD_SUFFIX_PATTERN, ""),
        "string",
    )
    categorized_pages = pages.withColumn("category", category).filter(
        F.col("category").isNotNull()
    )
    version = F.struct("dumped_at", "page_id", "cells")
    return (
        _with_cells(
            explode_page_items(categorized_pages).filter(
                F.col("record_id").isNotNull()
            ),
            specs,
        )
        .groupBy("category", *HOSTED_TABLE_KEY, "record_id")
        .agg(
            F.max_by(version, F.struct("dumped_at", "page_id", "item_no")).alias(
                "copy"
            ),
            F.count("*").alias("copies"),
        )
        .select("category", *HOSTED_TABLE_KEY, "record_id", "copy.*", "copies")
    )


def resolve_page_order(pages: DataFrame) -> DataFrame:
    """Follow each scan's pagination tokens and return its pages with ``page_no``, ``items_so_far`` and ``ending``.

    ``ending`` is set on a scan's last page: ``complete``, ``loop`` (the tokens form a cycle) or ``broken``
    (the next page is missing). Duplicate pages are resolved to the latest readable dump.
    """
    parsed_pages = prepare_scan_for_parsing(pages).withColumn(
        "data", parse_page_data("body")
    )
    summaries = materialize(
        parsed_pages.select(
            *("page_id", "scan_id", "request_token", "dumped_at", "data.page_token"),
            F.array_size("data.items").alias("weight"),
        )
    )
    latest_pages = last_per_group(
        summaries.filter(F.col("weight").isNotNull()),
        ["scan_id", "request_token"],
        ["dumped_at", "page_id"],
    )
    successors = latest_pages.select(
        "scan_id",
        F.col("request_token").alias("page_token"),
        F.col("page_id").alias("successor"),
    )
    nodes = materialize(
        skew_join(
            latest_pages,
            successors,
            ["scan_id", "page_token"],
            "left",
            spread_by="page_id",
        ).withColumns(
            {"node": F.col("page_id"), "is_start": F.col("request_token").isNull()}
        )
    )
    reachable_pages = nodes.join(traverse_chains(nodes), "node")
    scan_lengths = reachable_pages.groupBy("scan_id").agg(
        F.max("step").alias("last_step")
    )
    ending = (
        F.when(F.col("page_token").isNull(), "complete")
        .when(F.col("successor").isNull(), "broken")
        .otherwise("loop")
    )
    return skew_join(
        reachable_pages, scan_lengths, ["scan_id"], spread_by="page_id"
    ).select(
        "page_id",
        "scan_id",
        F.col("step").cast("int").alias("page_no"),
        (F.col("weight_before") + F.col("weight")).alias("items_so_far"),
        F.when(F.col("step") == F.col("last_step"), ending).alias("ending"),
    )


def _with_cells(items: DataFrame, specs: Mapping[str, ReportSpec]) -> DataFrame:
    """Add a ``cells`` array holding each item's ``fields`` in its category's header order.

    A map lookup is a linear scan. ``map_zip_with`` matches all keys in one pass and keeps the first map's order.
    """
    header_maps = {
        category: dict.fromkeys(spec.header_names, True)
        for category, spec in specs.items()
    }
    indices = {
        category: [
            list(header_maps[category]).index(name) for name in spec.header_names
        ]
        for category, spec in specs.items()
    }
    texts = F.map_zip_with(
        lookup(header_maps, "category", "map<string,boolean>"),
        "fields",
        lambda _, in_header, segments: F.when(
            in_header, F.array_join(segments["text"], "")
        ),
    )

    def get_cell(index: Column) -> Column:
        return F.when(F.get("texts", index) != "", F.get("texts", index))

    cells = F.transform(lookup(indices, "category", "array<int>"), get_cell)
    return items.withColumn("texts", F.map_values(texts)).withColumn("cells", cells)
