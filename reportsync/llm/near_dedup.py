"""Near-duplicate detection with HyperMinHash.

1. Every document is sketched map-side. Documents with the same shingle set are collapsed into one node.
2. Nodes that share a band of registers fall into the same LSH bucket. Each bucket's most central node is its
   pivot, and the buckets with the same pivot form a star. Every candidate pair lies within a star, and a cluster
   of near-duplicates produces about one star instead of one bucket per band.
3. Stars are split into blocks of bounded size. A task compares the nodes of one or two blocks (a tile), first by
   estimated similarity and then on their full sets, skips pairs that are already connected, and emits only a
   spanning forest. In a multi-block star, all nodes are first compared with the pivot, which resolves a cluster
   of near-duplicates in linear time.
4. A large star with unlinked (``loose``) nodes, which have no edge to the pivot, is rebucketed by its nodes'
   rarest shingles (prefix filtering). This loses no edges and splits up nodes that only share a passage. The new
   stars are processed as in step 3.
5. Variants of a template are connected transitively rather than through a pivot. A star that still has many
   unlinked nodes is rehashed into blocks repeatedly, for as long as that connects them to its largest component.
   Only the nodes that remain outside that component are compared with all other nodes in their star.
6. The connected components of the edges are the duplicate groups.

Buckets and candidate lists are never truncated, and the only pairs emitted are the verified edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from reportsync.errors import InvalidRequest
from reportsync.llm import hyperminhash
from reportsync.llm.arrays import lengths_to_offsets
from reportsync.llm.components import connected_components
from reportsync.llm.frames import (
    pack_columns,
    materialize_narrow,
    unpack_columns,
    row_key,
)
from reportsync.llm.prefix_filter import compute_shingle_prefixes
from reportsync.llm.workers import configure_session
from reportsync.operators.joins import apply_bloom_filter, skew_join
from reportsync.operators.layout import get_shuffle_partitions
from reportsync.scratch import materialize

# Fixed overhead added to each node's shingle count, so a block averages at most 256 nodes (fewer for long texts).
NODE_WEIGHT = 4096
BLOCK_WEIGHT = 1 << 20
# Rehashing stops when a round leaves more than this fraction of the unlinked nodes, or each star's fit in this many blocks.
STALL_RATIO = 0.9
SMALL_UNLINKED_BLOCK_COUNT = 2


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents match if their sets of ``words``-word shingles have a Jaccard index of at least ``percent``."""

    percent: int = 80
    words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.percent <= 100 or self.words < 1:
            raise InvalidRequest(
                "the similarity must be 1 to 100 percent, on shingles of at least one word"
            )


def find_near_duplicate_groups(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    block_weight: int = BLOCK_WEIGHT,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id in the group) and ``kept`` for each row.

    Whole texts are compared, and every match is verified on the full shingle sets. A null text, or one without
    words, has no shingles and matches nothing. Rows are identified by id and text, so duplicate rows get the
    same result. A null id is never chosen over a non-null one, and is kept only if its group has no other id.
    Other columns are ignored, and empty input returns no rows.
    """
    components = _assign_components(docs, similarity, block_weight)
    component_ids = _aggregate_duplicate_groups(
        components, F.min("key.doc_id").alias("smallest_id")
    )
    return (
        skew_join(components, component_ids, ["component"], "left", spread_by="row_no")
        .select(
            "key.doc_id",
            "n_shingles",
            F.coalesce("smallest_id", "key.doc_id").alias("component_id"),
        )
        .withColumn("kept", F.col("component_id").eqNullSafe(F.col("doc_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the one with the smallest id, nulls last.

    Ties on id are broken by a hash of the text. Among rows with the same id and text, an arbitrary one is kept.
    Rows without words belong to no group, so they are all kept.
    """
    components = _assign_components(docs, similarity, BLOCK_WEIGHT)
    representatives = _aggregate_duplicate_groups(
        components,
        F.min(F.struct(F.isnull("key.doc_id"), "key", "row_no")).alias("keeper"),
    )
    duplicate_keys = materialize_narrow(
        skew_join(components, representatives, ["component"], spread_by="row_no")
        .filter(F.col("row_no") != F.col("keeper.row_no"))
        .select("key", (F.col("key") == F.col("keeper.key")).alias("repeats_keeper"))
        .distinct()
    )
    rows = pack_columns(docs, key=row_key())
    exact_duplicate_keys = duplicate_keys.filter("repeats_keeper")
    deduplicated = rows.join(duplicate_keys, "key", "left_anti")
    if not exact_duplicate_keys.isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.join(exact_duplicate_keys, "key", "left_semi").dropDuplicates(["key"])
        )
    return unpack_columns(deduplicated)


def _assign_components(
    docs: DataFrame, similarity: SimilarityConfig, block_weight: int
) -> DataFrame:
    """Return each row's ``key``, a unique ``row_no``, ``n_shingles`` and its connected ``component``."""
    configure_session(docs.sparkSession)
    texts = docs.select(
        row_key().alias("key"), F.col("text").cast("binary").alias("text")
    )
    sketches = materialize(
        _compute_sketches(texts, similarity).withColumn(
            "row_no", F.monotonically_increasing_id()
        )
    )
    # The first row of each distinct shingle set is its node. Most sets have a single row and need no entry here.
    duplicate_sets = materialize_narrow(
        sketches.filter(F.col("n_shingles") > 0)
        .groupBy("set_hash")
        .agg(F.min("row_no").alias("node"), F.count("*").alias("rows"))
        .filter(F.col("rows") > 1)
        .drop("rows")
    )
    node, row_no = F.col("node"), F.col("row_no")
    members = materialize(
        skew_join(sketches, duplicate_sets, ["set_hash"], "left", spread_by="row_no")
        .withColumn("node", F.coalesce(node, row_no))
        .select(
            "key",
            row_no,
            "n_shingles",
            node,
            F.when(node == row_no, F.col("bands")).alias("bands"),
        )
    )
    stars = _build_candidate_stars(
        members.select("node", "n_shingles", F.explode("bands").alias("bucket"))
    )
    edges = _find_verified_edges(
        stars, _fetch_node_contents(stars, sketches, texts), similarity, block_weight
    )
    return materialize_narrow(
        skew_join(
            members, connected_components(edges), ["node"], "left", spread_by="row_no"
        ).select(
            "key",
            "row_no",
            "n_shingles",
            F.coalesce("component", "node").alias("component"),
        )
    )


def _aggregate_duplicate_groups(components: DataFrame, agg_expr: Column) -> DataFrame:
    aggregated = components.groupBy("component").agg(
        agg_expr, F.count("*").alias("rows")
    )
    return materialize_narrow(aggregated.filter(F.col("rows") > 1).drop("rows"))


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    band_width = hyperminhash.choose_band_width(similarity.percent / 100)

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = []
            set_hashes = []
            sketches = []
            bands = []
            for text in batch["text"]:
                shingles = hyperminhash.hash_shingles(
                    text.as_py() or b"", similarity.words
                )
                registers = (
                    hyperminhash.build_sketch(shingles) if len(shingles) else None
                )
                sizes.append(len(shingles))
                set_hashes.append(xxh3_128_digest(shingles))
                sketches.append(None if registers is None else registers.tobytes())
                bands.append(
                    None
                    if registers is None
                    else hyperminhash.band_keys(registers, band_width)
                )
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "set_hash": pa.array(set_hashes, pa.binary()),
                    "registers": pa.array(sketches, pa.binary()),
                    "bands": pa.array(bands, pa.list_(pa.int64())),
                }
            )

    key_type = texts.schema["key"].dataType.simpleString()
    schema = f"key {key_type}, n_shingles bigint, set_hash binary, registers binary, bands array<bigint>"
    return texts.mapInArrow(sketch_batches, schema)


def _build_candidate_stars(bucketed: DataFrame) -> DataFrame:
    """Return ``pivot``, ``node`` and ``n_shingles`` for nodes sharing a ``bucket``; each star includes its pivot."""
    bucket_sizes = materialize_narrow(
        bucketed.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    candidates = materialize_narrow(
        skew_join(bucketed, bucket_sizes, ["bucket"], spread_by="node").withColumn(
            "centrality", F.sum("count").over(Window.partitionBy("node"))
        )
    )
    most_central = F.max(F.struct("centrality", "node"))["node"]
    pivots = materialize_narrow(
        candidates.groupBy("bucket").agg(most_central.alias("pivot"))
    )
    with_pivots = skew_join(candidates, pivots, ["bucket"], spread_by="node")
    return materialize_narrow(
        with_pivots.select("pivot", "node", "n_shingles").distinct()
    )


def _fetch_node_contents(
    stars: DataFrame, sketches: DataFrame, texts: DataFrame
) -> DataFrame:
    """Fetch the registers and text of each node in a star, using Bloom filters to avoid shuffling other texts."""
    candidate_nodes = stars.select("node")
    node_sketches = sketches.select(
        F.col("row_no").alias("node"), "key", "n_shingles", "registers"
    )
    candidate_sketches = materialize_narrow(
        apply_bloom_filter(node_sketches, candidate_nodes).join(
            candidate_nodes, "node", "left_semi"
        )
    )
    candidate_texts = apply_bloom_filter(
        texts, candidate_sketches.select("key")
    ).dropDuplicates(["key"])
    return materialize(candidate_sketches.join(candidate_texts, "key").drop("key"))


def _find_verified_edges(
    stars: DataFrame,
    contents: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> DataFrame:
    """Return verified edges ``a``, ``b`` that give each star the same connectivity as its full edge set."""
    edges, unresolved = _compare_with_pivots(stars, contents, similarity, block_weight)
    if unresolved is None:
        return edges
    new_edges, unresolved = _compare_with_pivots(
        _build_candidate_stars(_rebucket_nodes(unresolved, contents, similarity)),
        contents,
        similarity,
        block_weight,
    )
    edges = edges.unionByName(new_edges)
    prev_n_unlinked = None
    for seed in count():
        if unresolved is None:
            return edges
        n_unlinked, max_unlinked_blocks = unresolved.select(
            F.count_if("loose"), F.max("loose_blocks")
        ).first()
        if max_unlinked_blocks <= SMALL_UNLINKED_BLOCK_COUNT or (
            seed > 1 and n_unlinked > STALL_RATIO * prev_n_unlinked
        ):
            return edges.unionByName(
                _compare_within_tiles(_loose_tiles(unresolved), contents, similarity)
            )
        tile = F.pmod(F.xxhash64(F.lit(seed), "pivot", "node"), "blocks").alias("tile")
        tiles = unresolved.select(
            "pivot",
            tile,
            "node",
            F.col("loose").alias("asks"),
            F.lit(True).alias("answers"),
        )
        edges = edges.unionByName(_compare_within_tiles(tiles, contents, similarity))
        unresolved = _select_unresolved_stars(
            _flag_outside_largest_component(unresolved, edges), block_weight
        )
        prev_n_unlinked = n_unlinked


def _compare_with_pivots(
    stars: DataFrame,
    contents: DataFrame,
    similarity: SimilarityConfig,
    block_weight: int,
) -> tuple[DataFrame, DataFrame | None]:
    """Return the edges within small stars and to the pivots of large ones, plus the nodes of unresolved stars."""
    block_counts = (
        stars.groupBy("pivot")
        .agg(_count_required_blocks(F.lit(True), block_weight).alias("blocks"))
        .filter("blocks > 1")
    )
    sized_stars = skew_join(
        stars, materialize_narrow(block_counts), ["pivot"], "left", spread_by="node"
    ).fillna(1, "blocks")
    is_pivot = F.col("node") == F.col("pivot")
    tile_ids = F.when(is_pivot, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(
        F.array(_assign_block("blocks"))
    )
    tiles = sized_stars.withColumn("tile", F.explode(tile_ids)).select(
        "pivot",
        "tile",
        "node",
        (is_pivot | (F.col("blocks") == 1)).alias("asks"),
        F.lit(True).alias("answers"),
    )
    edges = _compare_within_tiles(tiles, contents, similarity)

    linked_nodes = edges.filter("a = pivot").select(
        "pivot", F.col("b").alias("node"), F.lit(False).alias("loose")
    )
    non_pivot_nodes = sized_stars.filter("blocks > 1 AND node <> pivot")
    return edges, _select_unresolved_stars(
        non_pivot_nodes.join(linked_nodes, ["pivot", "node"], "left").fillna(
            True, "loose"
        ),
        block_weight,
    )


def _count_required_blocks(counts: Column, block_weight: int) -> Column:
    """Return the number of blocks needed to hold the nodes that satisfy the ``counts`` predicate."""
    return F.ceil(
        F.sum(F.when(counts, F.col("n_shingles") + NODE_WEIGHT).otherwise(0))
        / block_weight
    )


def _flag_outside_largest_component(crowd: DataFrame, edges: DataFrame) -> DataFrame:
    """Flag nodes as ``loose`` if they are outside the largest connected component of their star."""
    members = crowd.select("pivot", "node", "n_shingles", "blocks").join(
        connected_components(edges), "node", "left"
    )
    components = materialize_narrow(
        members.withColumn("component", F.coalesce("component", "node"))
    )
    component_sizes = components.groupBy("pivot", "component").count()
    largest = component_sizes.groupBy("pivot").agg(
        F.max(F.struct("count", "component"))["component"].alias("largest")
    )
    with_largest = skew_join(
        components, materialize_narrow(largest), ["pivot"], spread_by="node"
    )
    return with_largest.withColumn(
        "loose", F.col("component") != F.col("largest")
    ).drop("component", "largest")


def _select_unresolved_stars(nodes: DataFrame, block_weight: int) -> DataFrame | None:
    """Return all nodes of stars that have ``loose`` nodes, with per-star block counts, or None if there are none."""
    star_nodes = materialize_narrow(nodes)
    star_stats = materialize_narrow(
        star_nodes.groupBy("pivot")
        .agg(
            _count_required_blocks(F.col("loose"), block_weight).alias("loose_blocks"),
            _count_required_blocks(~F.col("loose"), block_weight).alias(
                "settled_blocks"
            ),
            F.min("n_shingles").alias("smallest"),
        )
        .filter("loose_blocks > 0")
    )
    return (
        None
        if star_stats.isEmpty()
        else skew_join(star_nodes, star_stats, ["pivot"], spread_by="node")
    )


def _rebucket_nodes(
    crowd: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``node``, ``n_shingles`` and ``bucket`` so an unlinked node shares a bucket with every possible match."""
    nodes = crowd.groupBy("node").agg(
        F.bool_or("loose").alias("loose"), F.min("smallest").alias("smallest")
    )
    # A match needs an overlap of at least `percent` of the union. The union is at least the size of the node's own
    # set, and at least that size plus the size of the smallest set in its stars, minus their overlap.
    size = F.col("n_shingles")
    percent = similarity.percent
    min_shared = F.ceil(
        F.greatest(
            percent * size / 100, percent * (size + F.col("smallest")) / (100 + percent)
        )
    )
    texts = contents.join(materialize_narrow(nodes), "node").withColumn(
        "min_shared", min_shared
    )
    prefixes = materialize(
        compute_shingle_prefixes(texts.drop("registers", "smallest"), similarity.words)
    )
    bucketed = prefixes.select(
        "node", "n_shingles", "loose", F.explode("prefix").alias("bucket")
    )
    unlinked_buckets = materialize_narrow(
        bucketed.filter("loose").select("bucket").distinct()
    )
    return materialize(
        skew_join(
            bucketed.drop("loose"),
            unlinked_buckets,
            ["bucket"],
            "left_semi",
            spread_by="node",
        )
    )


def _loose_tiles(crowd: DataFrame) -> DataFrame:
    """Build tiles that pair each unlinked block with itself and every later block. Unlinked blocks come first."""
    is_unlinked, unlinked_blocks, own, partner = map(
        F.col, ("loose", "loose_blocks", "own", "partner")
    )
    total_blocks = unlinked_blocks + F.col("settled_blocks")
    own_block = F.when(is_unlinked, _assign_block("loose_blocks")).otherwise(
        unlinked_blocks + _assign_block("settled_blocks")
    )
    return (
        crowd.withColumn("own", own_block)
        .withColumn(
            "partner",
            F.explode(
                F.sequence(
                    F.lit(0),
                    F.when(is_unlinked, total_blocks).otherwise(unlinked_blocks) - 1,
                )
            ),
        )
        .withColumn(
            "tile", F.least(own, partner) * total_blocks + F.greatest(own, partner)
        )
        .select(
            "pivot",
            "tile",
            "node",
            (own <= partner).alias("asks"),
            (own >= partner).alias("answers"),
        )
    )


def _assign_block(block_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), block_count_col)


def _compare_within_tiles(
    tiles: DataFrame, contents: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = chain.from_iterable(batch.to_pylist() for batch in batches)
        edges = [
            (pivot, *edge)
            for (pivot, _), members in groupby(rows, itemgetter("pivot", "tile"))
            for edge in _find_spanning_edges(list(members), similarity)
        ]
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, 3).T), names=["pivot", "a", "b"]
        )

    sorted_tiles = (
        tiles.join(contents, "node")
        .repartition(get_shuffle_partitions(tiles), "pivot", "tile")
        .sortWithinPartitions("pivot", "tile", F.col("node") != F.col("pivot"), "node")
    )
    return materialize_narrow(
        sorted_tiles.mapInArrow(compare_tiles, "pivot bigint, a bigint, b bigint")
    )


def _find_spanning_edges(
    members: list[dict], similarity: SimilarityConfig
) -> Iterator[tuple[int, int]]:
    """Yield a tile's spanning edges, comparing each probe (``asks``) with unconnected candidates (``answers``)."""
    registers = np.array(
        [
            np.frombuffer(member["registers"], hyperminhash.REGISTER_DTYPE)
            for member in members
        ]
    )
    sizes, is_candidate = (
        np.array([member[name] for member in members])
        for name in ("n_shingles", "answers")
    )
    components = np.arange(len(members))
    shingle_cache = {}

    def get_shingles(index: int) -> np.ndarray:
        if index not in shingle_cache:
            shingle_cache[index] = hyperminhash.hash_shingles(
                members[index]["text"], similarity.words
            )
        return shingle_cache[index]

    for probe in (index for index, member in enumerate(members) if member["asks"]):
        is_candidate[probe] = False
        candidates = np.flatnonzero(is_candidate & (components != components[probe]))
        if not len(candidates):
            continue
        estimates = hyperminhash.estimate_jaccard(
            registers[probe], sizes[probe], registers[candidates], sizes[candidates]
        )
        candidates = candidates[
            hyperminhash.may_reach_threshold(similarity.percent / 100, *estimates)
        ]
        if not len(candidates):
            continue
        probe_shingles = get_shingles(probe)
        candidate_shingles = np.concatenate(
            [get_shingles(candidate) for candidate in candidates.tolist()]
        )
        is_shared = (
            probe_shingles.take(
                np.searchsorted(probe_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        overlaps = np.add.reduceat(
            is_shared, lengths_to_offsets(sizes[candidates])[:-1], dtype=np.int64
        )
        for candidate in candidates[
            100 * overlaps
            >= similarity.percent * (sizes[probe] + sizes[candidates] - overlaps)
        ]:
            if components[candidate] != components[probe]:
                components[components == components[candidate]] = components[probe]
                yield members[probe]["node"], members[candidate]["node"]
