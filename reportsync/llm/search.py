"""Exact top-k search by integer inner product, for any number of queries and candidates."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.llm.ball_tree import HIGHEST, LOWEST_SCORE, BallTree, TopK
from reportsync.scratch import materialize, new_scratch_path
from reportsync.sources.raw_files import RawFolder

# Vector components per candidate shard and per query block. A task holds two copies of each in memory.
VALUES_PER_SHARD = 1 << 22
BLOCK_VALUES = 1 << 19
# Each wave multiplies the total number of searched shards by this factor.
WAVE_GROWTH_FACTOR = 8

_HIT_SCHEMA = "query_id bigint, vec_id bigint, score bigint"


def quantize_vector(vector: Column | str, scale: int = 1024) -> Column:
    """Compute ``floor(scale * x)`` for each component, cast to double. Return null if any is null or not finite."""
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.when(
        all_finite, F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    )


def top_k_search(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    exclude_own_id: bool = True,
    shard_values: int = VALUES_PER_SHARD
) -> DataFrame:
    """Return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` for each query's top ``k`` candidates.

    Both inputs need ``vec_id`` and an integer array column ``vector``. Candidates are hash-partitioned into
    shards of bounded size. Each task builds a ball tree for one shard and streams query blocks from the shared
    scratch folder. Shards are searched in waves of increasing size. Each wave uses every query's current
    kth-best score as a pruning threshold and returns only the hits that beat it.

    Ties are broken by ascending ``vec_id``, and a query with fewer than ``k`` candidates returns them all. Rows
    with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate candidates are
    ranked separately; duplicate query ids are deduplicated, keeping the maximum vector. Scores saturate at the
    64-bit integer limits. Empty input returns no rows, and other columns are ignored.
    """
    if k < 1:
        raise InvalidRequest("k must be at least 1")
    spark = candidates.sparkSession
    candidates = materialize(
        _filter_valid_vectors(candidates).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    queries = materialize(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector"))
        .toDF("query_id", "vector")
    )
    num_shards = max(
        WAVE_GROWTH_FACTOR, math.ceil(_count_padded_values(candidates) / shard_values)
    )
    num_blocks = math.ceil(_count_padded_values(queries) / BLOCK_VALUES)
    sharded_df = candidates.select(
        "vec_id",
        "vector",
        F.pmod(F.xxhash64("row_no"), F.lit(num_shards)).alias("shard"),
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )

    top_k_df = spark.range(0).selectExpr(
        "id AS query_id", "0 AS rank", "id AS vec_id", "id AS score"
    )
    wave_start = 0
    while num_blocks and wave_start < num_shards:
        wave_end = min(num_shards, max(1, wave_start * WAVE_GROWTH_FACTOR))
        thresholds_df = top_k_df.filter(F.col("rank") == k).selectExpr(
            "query_id", "score AS bar_score", "vec_id AS bar_id"
        )
        wave_df = sharded_df.filter(F.col("shard").between(wave_start, wave_end - 1))
        # A wave with few shards would leave cores idle, so replicate them and split the query blocks across replicas.
        copies = min(
            num_blocks,
            math.ceil(spark.sparkContext.defaultParallelism / (wave_end - wave_start)),
        )
        hits_df = _search_wave(
            wave_df,
            queries.join(thresholds_df, "query_id", "left").repartition(num_blocks),
            copies,
            k,
            exclude_own_id,
        )
        ranked_df = hits_df.unionByName(top_k_df.drop("rank")).withColumn("rank", rank)
        top_k_df = materialize(
            ranked_df.filter(F.col("rank") <= k).select(*top_k_df.columns)
        )
        wave_start = wave_end
    return top_k_df


def _search_wave(
    wave_df: DataFrame, queries: DataFrame, copies: int, k: int, exclude_own_id: bool
) -> DataFrame:
    spark = wave_df.sparkSession
    query_folder = RawFolder.at(spark, new_scratch_path(spark, "queries"))
    queries.write.parquet(query_folder.uri)
    staged_df = spark.read.schema(queries.schema).parquet(query_folder.uri)
    file_names = sorted(path.rpartition("/")[2] for path in staged_df.inputFiles())

    def search_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        shard = pa.concat_batches(list(batches))
        width = max(1, pc.max(shard["vector"].value_lengths()).as_py())
        tree = BallTree(
            shard["vec_id"].to_numpy(), _to_padded_matrix(shard["vector"], width)
        )
        for file_name in file_names[key[1].as_py() :: copies]:
            with query_folder.open(file_name) as stream:
                for block in pq.ParquetFile(stream).iter_batches(
                    max(1, BLOCK_VALUES // width), use_threads=False
                ):
                    query_ids = block["query_id"].to_numpy()
                    thresholds = block["bar_score"].fill_null(LOWEST_SCORE), block[
                        "bar_id"
                    ].fill_null(HIGHEST)
                    top_k = TopK(*(column.to_numpy() for column in thresholds), k)
                    tree.search(
                        _to_padded_matrix(block["vector"], width),
                        top_k,
                        query_ids if exclude_own_id else None,
                    )
                    query_indices, scores, vec_ids = top_k.found()
                    yield pa.record_batch(
                        {
                            "query_id": query_ids[query_indices],
                            "vec_id": vec_ids,
                            "score": scores,
                        }
                    )

    replicated_df = wave_df.withColumn(
        "copy", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))
    )
    return replicated_df.groupBy("shard", "copy").applyInArrow(
        search_shard, _HIT_SCHEMA
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("vector").cast("array<bigint>")
    )
    return typed_df.filter(
        F.col("vec_id").isNotNull() & F.forall("vector", lambda x: x.isNotNull())
    )


def _count_padded_values(vectors: DataFrame) -> int:
    """Count the total components when every vector is padded to the maximum length."""
    return vectors.select(
        F.count("*") * F.greatest(F.max(F.size("vector")), F.lit(1))
    ).first()[0]


def _to_padded_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Truncate or zero-pad vectors to ``width``. Truncation is safe because the other operand is zero past that width."""
    fixed_size_vectors = pc.list_slice(vectors, 0, width, return_fixed_size_list=True)
    return fixed_size_vectors.flatten().fill_null(0).to_numpy().reshape(-1, width)
