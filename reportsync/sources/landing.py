"""The landing zone: raw downloaded report files and a manifest (the ``receipts`` table) that lists them."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reportsync.operators.layout import get_shuffle_partitions
from reportsync.scratch import materialize
from reportsync.sources.raw_files import RawFolder, with_content
from reportsync.sources.report_files import FILE_KEY, deduplicate_files

_FILE_NAME_PATTERN = r"/request_(-?[0-9]+)_part_(-?[0-9]+)\.csv\z"
_RECEIPT_SCHEMA = "path string, length bigint"


def land_files(files: DataFrame, folder: str) -> None:
    """Write each distinct file to ``files/<shard>/request_<id>_part_<no>.csv`` and add it to the manifest.

    Hash sharding keeps folder sizes balanced even when files are skewed across cinemas and requests.
    """
    landing_zone = RawFolder.at(files.sparkSession, folder)

    def write_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["file_bytes"], strict=True):
                landing_zone.write(path.as_py(), content.as_py())
            yield batch.select(["path", "length"])

    shard = F.pmod(F.hash(*FILE_KEY), F.lit(get_shuffle_partitions(files)))
    output_files = deduplicate_files(files).select(
        F.format_string("files/%05d/request_%d_part_%d.csv", shard, *FILE_KEY).alias(
            "path"
        ),
        F.length("file_bytes").cast("bigint").alias("length"),
        "file_bytes",
    )
    output_files.mapInArrow(write_batches, _RECEIPT_SCHEMA).write.mode(
        "append"
    ).parquet(f"{folder}/receipts")


def list_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``request_id``, ``file_no``, ``path`` and ``length`` of each file in the manifest."""
    manifest = (
        spark.read.schema(_RECEIPT_SCHEMA)
        .parquet(f"{folder}/receipts")
        .dropDuplicates(["path"])
    )
    return manifest.withColumns(
        {
            "request_id": F.regexp_extract("path", _FILE_NAME_PATTERN, 1).cast(
                "bigint"
            ),
            "file_no": F.regexp_extract("path", _FILE_NAME_PATTERN, 2).cast("int"),
        }
    )


def read_landed_files(
    spark: SparkSession, folder: str, known: DataFrame | None = None
) -> DataFrame:
    """Read the landed files as ``file_bytes``, with ``request_id`` and ``file_no`` parsed from their paths.

    Tasks open the paths in the manifest, which avoids a directory listing. Files in ``known`` are skipped.
    """
    byte_ranges = list_landed_files(spark, folder).withColumn("offset", F.lit(0))
    if known is not None:
        byte_ranges = byte_ranges.join(known, FILE_KEY, "left_anti")
    files = with_content(materialize(byte_ranges), RawFolder.at(spark, folder))
    return files.select(*FILE_KEY, F.col("content").alias("file_bytes"))
