"""Parse report files: GBK-encoded text with comments, a title line, a header line and ragged CSV rows.

The functions take files as rows of ``request_id``, ``file_no`` and ``file_bytes`` and pass extra
columns through. Each file is parsed in a single task; large exports parallelize because they span many files.
Files too large for a single task are read from their folder by :mod:`reportsync.sources.file_pieces`.
"""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.functions.csv_text import (
    csv_cells,
    csv_names,
    group_csv_records,
    pad_or_truncate,
    report_lines,
)
from reportsync.functions.literals import lookup
from reportsync.jvm import will_broadcast
from reportsync.operators.joins import apply_bloom_filter, skew_join
from reportsync.operators.layout import prepare_scan_for_parsing
from reportsync.operators.ordering import with_exclusive_running_sum
from reportsync.scratch import materialize
from reportsync.session import temporary_settings
from reportsync.specs import ReportSpec

FILE_KEY = ["request_id", "file_no"]
REPORT_CHARSET = "GBK"
HEADER_FOOTER_LINES = 2

# Spark needs these settings to decode GBK and to replace malformed bytes instead of failing. They are read
# at analysis time. No valid GBK character decodes to the replacement character.
_LENIENT_DECODING_SETTINGS = {
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.legacy.codingErrorAction": "true",
}
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"


def deduplicate_files(
    files: DataFrame, selection: DataFrame | None = None
) -> DataFrame:
    """Deduplicate files by key. If given, join ``selection`` (whose rows must be distinct) and keep one row per match.

    File bytes are shuffled once, by file key. Unselected files and duplicates are pruned before the shuffle.
    """
    files = files.select(*FILE_KEY, "file_bytes")
    if selection is None:
        return files.dropDuplicates(FILE_KEY)
    if will_broadcast(selection):
        return files.join(F.broadcast(selection), FILE_KEY).dropDuplicates(
            selection.columns
        )
    return (
        apply_bloom_filter(files, selection.select(*FILE_KEY))
        .dropDuplicates(FILE_KEY)
        .join(selection.hint("merge"), FILE_KEY)
    )


def decode_files(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with the decoded ``file_text``, which is null if the file is not valid GBK."""
    with temporary_settings(files.sparkSession, _LENIENT_DECODING_SETTINGS):
        decoded_files = files.withColumn(
            "file_text", F.decode("file_bytes", REPORT_CHARSET)
        ).drop("file_bytes")
    text = F.col("file_text")
    return decoded_files.withColumn(
        "file_text", F.when(~text.contains(_REPLACEMENT_CHAR), text)
    )


def split_files(files: DataFrame) -> DataFrame:
    """Replace ``file_bytes`` with ``header`` and ``data_lines``.

    Both are null if the file cannot be decoded. ``header`` is also null if the file has fewer than two lines.
    """
    lines = F.col("lines")
    return (
        decode_files(files)
        .withColumn("lines", report_lines("file_text"))
        .withColumns(
            {
                "header": csv_names(F.get(lines, HEADER_FOOTER_LINES - 1)),
                "data_lines": F.slice(
                    lines, HEADER_FOOTER_LINES + 1, F.array_size(lines)
                ),
            }
        )
        .drop("file_text", "lines")
    )


def header_digest(names: Sequence[str]) -> str:
    """Return the SHA-256 digest of a header, used to compare files against specs."""
    return hashlib.sha256("\n".join(names).encode()).hexdigest()


def header_digest_column(header: Column | str) -> Column:
    """Compute :func:`header_digest` as a column expression."""
    return F.sha2(F.array_join(header, "\n", ""), 256)


def inspect_files(files: DataFrame) -> DataFrame:
    """Return one summary row per distinct file, with ``decoded``, ``header_digest`` and ``row_count``.

    Files are summarized map-side, so validating exports does not shuffle their bytes.
    """
    return (
        split_files(files)
        .select(
            *FILE_KEY,
            F.col("data_lines").isNotNull().alias("decoded"),
            header_digest_column("header").alias("header_digest"),
            F.array_size(group_csv_records("data_lines")).alias("row_count"),
        )
        .distinct()
    )


def explode_numbered_lines(files: DataFrame) -> DataFrame:
    """Return each data ``line`` with its ``line_no`` within the file and ``merged_line_no`` within the request."""
    files = files.select(*FILE_KEY, "file_bytes")
    line_counts = split_files(prepare_scan_for_parsing(files)).select(
        *FILE_KEY, F.array_size("data_lines").alias("size")
    )
    offsets = with_exclusive_running_sum(
        materialize(line_counts.distinct()),
        ["request_id"],
        ["file_no"],
        F.col("size"),
        "offset",
    )
    line_no = F.col("place").cast("bigint") + 1
    return (
        split_files(deduplicate_files(files, offsets))
        .select(
            *FILE_KEY,
            "offset",
            F.posexplode(F.coalesce("data_lines", F.array())).alias("place", "line"),
        )
        .select(
            *FILE_KEY,
            line_no.alias("line_no"),
            (F.col("offset") + line_no).alias("merged_line_no"),
            "line",
        )
    )


def explode_rows(split_df: DataFrame) -> DataFrame:
    """Explode the output of :func:`split_files` into CSV rows with ``row_no``, ``found_cells`` and ``cells``.

    ``cells`` is padded or truncated to the header width. For file chunks, ``row_no`` is offset by ``rows_before``.
    """
    cells = F.col("parsed")
    rows_before = F.col("rows_before") if "rows_before" in split_df.columns else 0
    row = F.struct(
        (F.col("place").cast("bigint") + 1 + rows_before).alias("row_no"),
        F.array_size(cells).alias("found_cells"),
        pad_or_truncate(cells, F.col("width")).alias("cells"),
    )
    # Emit the row from a generator to block predicate pushdown. A filter pushed through a
    # projection would duplicate the parsing expression for every cell it references.
    return (
        split_df.withColumn("width", F.array_size("header"))
        .select(
            "*", F.posexplode(group_csv_records("data_lines")).alias("place", "record")
        )
        .withColumn("parsed", csv_cells("record"))
        .select("*", F.inline(F.array(row)))
        .drop("data_lines", "width", "place", "record", "parsed", "rows_before")
    )


def parse_file_rows(files: DataFrame, selection: DataFrame | None = None) -> DataFrame:
    """Parse the output of :func:`deduplicate_files` into string rows with their ``header``, skipping invalid files."""
    return explode_rows(split_files(deduplicate_files(files, selection)))


def detect_header_drift(
    files: DataFrame, requests: DataFrame, specs: Mapping[str, ReportSpec]
) -> DataFrame:
    """Return the columns that are ``missing``, ``unexpected`` or ``moved`` in each file's header, given its spec."""
    requests = _filter_requests_with_header(requests, specs)
    scan = prepare_scan_for_parsing(files.select(*FILE_KEY, "file_bytes"))
    # Nearly every header matches a configured one, in which case only its digest is shuffled.
    headers_by_digest = {
        header_digest(spec.header_names): spec.header_names
        for spec in specs.values()
        if spec.header_names
    }
    headers = (
        split_files(scan)
        .withColumn("digest", header_digest_column("header"))
        .select(
            *FILE_KEY,
            "digest",
            F.when(~F.col("digest").isin(*headers_by_digest), F.col("header")).alias(
                "header"
            ),
        )
        .distinct()
    )
    joined_df = skew_join(
        materialize(headers).dropna(subset="digest"),
        requests,
        ["request_id"],
        spread_by="file_no",
    )
    header = F.coalesce("header", lookup(headers_by_digest, "digest", "array<string>"))
    drifted_df = joined_df.withColumns(
        {"header": header, "expected": _configured_header(specs)}
    ).filter("header != expected")
    name = F.col("column_name")
    spec_index = F.col("spec_index")
    file_index = F.col("file_index")
    drift = (
        F.when(file_index.isNull(), "missing")
        .when(spec_index.isNull(), "unexpected")
        .otherwise("moved")
    )
    return (
        drifted_df.withColumn(
            "column_name",
            F.explode(F.array_remove(F.array_union("expected", "header"), "")),
        )
        .withColumns(
            {
                "spec_index": _index_of(name, "expected"),
                "file_index": _index_of(name, "header"),
            }
        )
        .filter(~spec_index.eqNullSafe(file_index))
        .select(
            *FILE_KEY, "category", name, spec_index, file_index, drift.alias("drift")
        )
    )


def parse_conformed_rows(
    files: DataFrame, requests: DataFrame, specs: Mapping[str, ReportSpec]
) -> DataFrame:
    """Parse rows with ``cells`` aligned by name to their category's header, and add a ``drifted`` flag."""
    # Join categories to the file keys only, so that the bytes are shuffled just once, by file key.
    configured_requests = _filter_requests_with_header(requests, specs)
    categories = skew_join(
        files.select(*FILE_KEY).distinct(),
        configured_requests,
        ["request_id"],
        spread_by="file_no",
    )
    rows = explode_rows_by_name(
        split_files(deduplicate_files(files, materialize(categories))), specs
    )
    return rows.select(*FILE_KEY, "row_no", "category", "drifted", "cells")


def explode_rows_by_name(
    split_df: DataFrame, specs: Mapping[str, ReportSpec]
) -> DataFrame:
    """Apply :func:`explode_rows` and align ``cells`` to each category's header. Duplicate names use the first match."""
    expected_header = _configured_header(specs)
    has_drift = F.col("header") != expected_header
    # Most files are already in the configured column order, so they skip the per-cell reordering.
    is_aligned = ~has_drift & (F.array_distinct(expected_header) == expected_header)
    source_indices = F.when(
        ~is_aligned,
        F.transform(expected_header, lambda name: _index_of(name, "header")),
    )
    mapped_df = split_df.withColumns({"drifted": has_drift, "sources": source_indices})
    aligned_cells = F.coalesce(
        F.transform("sources", lambda index: F.get("cells", index)), "cells"
    )
    return explode_rows(mapped_df).withColumn("cells", aligned_cells).drop("sources")


def _filter_requests_with_header(
    requests: DataFrame, specs: Mapping[str, ReportSpec]
) -> DataFrame:
    categories = [category for category, spec in specs.items() if spec.header_names]
    return requests.filter(F.col("category").isin(categories)).select(
        "request_id", "category"
    )


def _configured_header(specs: Mapping[str, ReportSpec]) -> Column:
    return lookup(
        {category: spec.header_names for category, spec in specs.items()},
        "category",
        "array<string>",
    )


def _index_of(name: Column, array_col: str) -> Column:
    """Return the zero-based index of the first occurrence of ``name``, or null if it is absent."""
    position = F.array_position(array_col, name).cast("int")
    return F.when(position > 0, position - 1)
