"""Physical layout optimizations that depend on data size. None of them affects query results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.functions.literals import nested_literal
from reportsync.operators.joins import prefilter_by_keys, single_bit_mask

# Minimum number of data files at which file pruning is worth its cost.
MIN_FILES_TO_PRUNE = 100


def prune_files(
    scan: DataFrame, row_filter: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Skip the data files in ``scan`` that contain no rows selected by ``row_filter``.

    An hourly job needs a small fraction of a log that grows for years, but Parquet statistics cannot prune on
    a join or a parsed period. One pass over the key columns finds the matching files, so the large columns of
    all other files are never read. Matches are stored in a bitmap indexed by path hash, with 64 bits per
    listed file, so it scales to any number of files with few false positives.
    """
    num_words = len(scan.inputFiles())
    if num_words < max(1, MIN_FILES_TO_PRUNE):
        return scan
    try:
        with_path_df = scan.withColumn("_file", F.col("_metadata.file_path"))
    except AnalysisException:
        return scan

    def get_bitmap_position(path_col: str) -> tuple[Column, Column]:
        slot = F.pmod(F.xxhash64(path_col), F.lit(64 * num_words))
        return F.shiftright(slot, 6).cast("int"), (slot % 64).cast("int")

    word_index, bit_index = get_bitmap_position("_file")
    masks = dict(
        row_filter(with_path_df)
        .groupBy(word_index)
        .agg(F.bit_or(single_bit_mask(bit_index)))
        .collect()
    )
    bitmap = nested_literal(
        [masks.get(i, 0) for i in range(num_words)], "array<bigint>"
    )
    word_index, bit_index = get_bitmap_position("_metadata.file_path")
    return scan.filter(F.getbit(F.get(bitmap, word_index), bit_index) == 1)


def prepare_scan_for_parsing(
    scan: DataFrame, ids: DataFrame | None = None
) -> DataFrame:
    """Prepare a scan of wide rows for expensive per-row processing, without shuffling large scans.

    Rows not in the single-column ``ids`` are filtered out, except for a few false positives that the caller's join
    drops once the rows have been reduced in size. A scan with far fewer splits than cores is repartitioned evenly.
    """
    num_cores = scan.sparkSession.sparkContext.defaultParallelism
    has_few_splits = scan.rdd.getNumPartitions() * 2 <= num_cores
    if ids is not None:
        scan = prefilter_by_keys(scan, ids)
    return scan.repartition(num_cores) if has_few_splits else scan


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions.

    Passing it explicitly to ``repartition`` stops adaptive query execution from coalescing partitions by
    compressed size, which underestimates the cost of writing many files or calling a service.
    """
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
