"""Column expressions that parse report text into lines, CSV records and cells.

Spark's CSV reader cannot be used for these files: it does not support a title line, provides no row
numbers and needs the column count in advance, whereas each file has its own header.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMMENT_PREFIX = "#"

# Line terminators other than CRLF: LF, VT, FF, CR and the file, group and record separators.
_LINE_BREAK_CHARS = r"\n-\r\x1C-\x1E"

# Possessive quantifiers prevent backtracking and deep recursion on long cells.
# Java matches a single range much faster than a negated class, so ordinary text is matched by a range first.
_LINE_PATTERN = rf"(?!\z)((?:[ -\uD7FF]+|[^{_LINE_BREAK_CHARS}])*+)(?:\r\n|[{_LINE_BREAK_CHARS}]|\z)"
_QUOTED_TEXT_PATTERN = r'(?:[^"]+|"")*+'
_RECORD_PATTERN = rf'(?:[#-\uD7FF]+|[^"\n]|(?<![^,\n])"{_QUOTED_TEXT_PATTERN}"?|")++'
_CELL = rf',"?+((?<="){_QUOTED_TEXT_PATTERN}|[^,]*)'


def report_lines(text: Column | str) -> Column:
    """Split text into lines, dropping terminators and comment lines. A trailing line break adds no empty line."""
    lines = F.regexp_extract_all(text, F.lit(_LINE_PATTERN), 1)
    return F.filter(lines, lambda line: ~line.startswith(COMMENT_PREFIX))


def group_csv_records(lines: Column | str) -> Column:
    """Group lines into CSV records, skipping empty lines. A quoted cell may span multiple lines."""
    return F.regexp_extract_all(F.array_join(lines, "\n"), F.lit(_RECORD_PATTERN), 0)


def csv_names(record: Column | str) -> Column:
    """Split a record into unquoted values, preserving empty strings."""
    return F.transform(_extract_raw_cells(record), _unescape_quotes)


def csv_cells(record: Column | str) -> Column:
    """Split a record into unquoted cells, converting empty cells (quoted or not) to null.

    Records without quotes are simply split on commas.
    """
    unquoted_cells = F.transform(
        _extract_raw_cells(record),
        lambda cell: F.when(F.octet_length(cell) > 0, _unescape_quotes(cell)),
    )
    split_cells = F.transform(
        F.split(record, ","), lambda cell: F.when(F.octet_length(cell) > 0, cell)
    )
    return F.when(F.contains(record, F.lit('"')), unquoted_cells).otherwise(split_cells)


def format_csv_line(cells: Column | str, quote_all: bool) -> Column:
    """Format cells as an RFC 4180 record with a trailing newline.

    Nulls become empty cells. A record's only cell is quoted if empty, so it is not skipped as a blank line.
    """

    def encode_cell(cell: Column) -> Column:
        text = F.coalesce(cell, F.lit(""))
        quoted = F.concat(
            F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"')
        )
        if quote_all:
            return quoted
        return F.when(
            text.rlike(r'[",\r\n]') | ((text == "") & (F.array_size(cells) == 1)),
            quoted,
        ).otherwise(text)

    return F.concat(F.array_join(F.transform(cells, encode_cell), ","), F.lit("\n"))


def pad_or_truncate(cells: Column, width: Column) -> Column:
    """Return exactly ``width`` cells, truncating or padding with nulls as needed."""
    padded = F.concat(cells, F.array_repeat(F.lit(None).cast("string"), width))
    return F.when(F.array_size(cells) == width, cells).otherwise(
        F.slice(padded, 1, width)
    )


def _extract_raw_cells(record: Column | str) -> Column:
    return F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_CELL), 1)


def _unescape_quotes(cell: Column) -> Column:
    return F.replace(cell, F.lit('""'), F.lit('"'))
