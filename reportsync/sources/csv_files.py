"""Read and write sorted UTF-8 CSV files, with exactly one file per extract regardless of size."""

from __future__ import annotations

import shutil
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reportsync.functions.cells import or_zero
from reportsync.functions.csv_text import csv_cells, format_csv_line, group_csv_records
from reportsync.operators.changes import union_all
from reportsync.operators.layout import get_shuffle_partitions
from reportsync.scratch import materialize, new_scratch_path
from reportsync.sources.raw_files import RawFolder, with_content
from reportsync.sources.report_files import header_digest_column

LINES_PER_CHUNK = 20_000
SUPERSEDED_FOLDER = "_superseded"

_CHUNK_KEY = ["path", "piece"]


@dataclass(frozen=True)
class CsvFolder:
    """A directory of CSV files identified by relative ``path``. Writing to an existing path overwrites the file.

    Each extract is sorted and encoded in parallel, in chunks of ``lines_per_piece`` lines. If there are multiple
    chunks, a single task concatenates them into the file. Tasks write directly to the final paths, avoiding
    per-file listing and renaming, and the index allows large files to be read back in chunks.
    """

    folder: str
    lines_per_piece: int = LINES_PER_CHUNK

    def write(self, extracts: DataFrame, rows: DataFrame, quote_all: bool) -> DataFrame:
        """Write the files and return their index: one row per chunk (``piece``), with its ``offset`` and ``length``.

        ``extracts`` has each file's ``path``, ``header`` and ``row_count``; any other columns are copied to the
        index. ``rows`` has ``path``, ``position`` and ``cells``. The header is written as row 0, so an empty
        extract still produces a file.
        """
        spark = rows.sparkSession
        target = RawFolder.at(spark, self.folder)
        staging = RawFolder.at(spark, new_scratch_path(spark, "pieces"))

        def write_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lines = chain.from_iterable(
                zip(*batch.to_pydict().values(), strict=True) for batch in batches
            )
            chunk_metadata = []
            for (path, chunk_no), chunk_lines in groupby(
                lines, key=lambda line: line[:2]
            ):
                *_, single_chunk_flags, encoded_lines = zip(*chunk_lines, strict=True)
                with (
                    target.create(path)
                    if any(single_chunk_flags)
                    else staging.create(f"{path}.{chunk_no}")
                ) as stream:
                    length = stream.write(b"".join(encoded_lines))
                chunk_metadata.append(
                    {"path": path, "piece": chunk_no, "length": length}
                )
            if chunk_metadata:
                yield pa.RecordBatch.from_pylist(chunk_metadata)

        def concat_chunks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path, last_chunk_no in zip(
                    *batch.to_pydict().values(), strict=True
                ):
                    with target.create(path) as stream:
                        for chunk_no in range(last_chunk_no + 1):
                            with staging.open(f"{path}.{chunk_no}") as source:
                                shutil.copyfileobj(source, stream)
                yield batch

        extracts = materialize(
            extracts.withColumn(
                "last_piece", F.expr(f"row_count div {self.lines_per_piece}")
            )
        )
        headers = extracts.selectExpr(
            "path",
            "0L AS position",
            "header AS cells",
            "last_piece = 0 AS is_only_piece",
        )
        lines = union_all(
            [
                headers,
                rows.selectExpr("path", "position", "cells", "false AS is_only_piece"),
            ]
        ).select(
            "path",
            F.expr(f"position div {self.lines_per_piece}").alias("piece"),
            *("position", "is_only_piece"),
            format_csv_line("cells", quote_all).cast("binary").alias("line"),
        )
        written_chunks = materialize(
            lines.repartition(get_shuffle_partitions(rows), *_CHUNK_KEY)
            .sortWithinPartitions(*_CHUNK_KEY, "position")
            .drop("position")
            .mapInArrow(write_chunks, "path string, piece bigint, length bigint")
        )
        multi_chunk_files = (
            extracts.filter("last_piece > 0")
            .select("path", "last_piece")
            .repartition(get_shuffle_partitions(rows))
        )
        multi_chunk_files.mapInArrow(concat_chunks, multi_chunk_files.schema).count()
        offset_window = (
            Window.partitionBy("path")
            .orderBy("piece")
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (
            written_chunks.withColumn(
                "offset", or_zero(F.sum("length").over(offset_window))
            )
            .join(extracts, "path")
            .withColumn("header_digest", header_digest_column("header"))
            .drop("header", "last_piece")
        )

    def read(self, index: DataFrame) -> DataFrame:
        """Read the data rows of the indexed files as ``position`` and ``cells``, plus their extract's columns.

        Rows are not shuffled. The read fails if a file's header does not match its category's header.
        """
        chunks = with_content(index, RawFolder.at(index.sparkSession, self.folder))
        records = group_csv_records(F.array(F.col("content").cast("string")))
        position = F.col("piece") * self.lines_per_piece + F.col("place")
        is_data_row = (
            F.when(position > 0, True)
            .when(
                header_digest_column(csv_cells("record")) == F.col("header_digest"),
                False,
            )
            .otherwise(F.raise_error(F.concat(F.lit("unexpected header in "), "path")))
        )
        return (
            chunks.select(
                *index.columns, F.posexplode(records).alias("place", "record")
            )
            .filter(is_data_row)
            .withColumns({"position": position, "cells": csv_cells("record")})
            .drop("piece", "offset", "length", "header_digest", "place", "record")
        )

    def set_aside(self, paths: DataFrame, subdir: str) -> None:
        """Move the files at ``paths`` to ``_superseded/<subdir>``, skipping any that do not exist."""
        target = RawFolder.at(paths.sparkSession, self.folder)

        def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for path in batch["path"].to_pylist():
                    filesystem, source_path = target.locate(path)
                    if filesystem.get_file_info(source_path).type == fs.FileType.File:
                        _, superseded_path = target.locate(
                            f"{SUPERSEDED_FOLDER}/{subdir}/{path}.superseded"
                        )
                        filesystem.create_dir(superseded_path.rpartition("/")[0])
                        filesystem.move(source_path, superseded_path)
                yield batch

        paths.select("path").repartition(get_shuffle_partitions(paths)).mapInArrow(
            move_files, "path string"
        ).count()
