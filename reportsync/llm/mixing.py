"""Sample a mixture of sources to match target weights, where a document may belong to several sources."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reportsync.errors import InvalidRequest
from reportsync.functions.cells import or_zero
from reportsync.functions.literals import small_frame
from reportsync.llm.flow import (
    SourcePattern,
    Source,
    compute_capped_targets,
    solve_token_flow,
)
from reportsync.llm.frames import (
    ROW_STRUCT_COLUMN,
    pack_columns,
    expand_struct,
    materialize_narrow,
    unpack_columns,
)
from reportsync.llm.text import word_count
from reportsync.operators.joins import skew_join
from reportsync.operators.ordering import top_n_per_group, with_exclusive_running_sum

Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]

# The flow is solved in driver memory, with one row per distinct combination of sources.
MAX_PATTERNS = 100_000
# Maximum number of documents near a range boundary that may be added or dropped to get closer to the target size.
ADJUSTING_DOCUMENTS = 1000

_ARC_SCHEMA = """pattern string, place int, source string, source_size bigint, target double, epochs int,
    rest bigint, loop bigint"""


def cyclic_weights(*weights: float) -> Weights:
    """Assign the weights round-robin to the sources, sorted in code point order with null last."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    total: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times to sample each document. Adds ``size``, ``copies``, ``taken`` and ``credits``.

    ``source`` is a string or an array of strings. ``total`` defaults to the corpus size and is allocated
    according to ``weights``; a source without a weight gets nothing. ``size`` defaults to the word count.
    Each copy is attributed to one source. ``credits`` lists the document's sources with their
    ``source_size``, ``target`` and ``copies``, and ``taken`` is the total number of copies times the size.

    Document sizes are aggregated by pattern (combination of sources), and a min-cost flow allocates each pattern's
    tokens to the targets with minimal repetition. A pattern's documents are then arranged in a seeded cyclic
    order, and its sources are assigned consecutive ranges of that cycle. The document on a range boundary is
    included whole or not at all, and shorter neighbours make up the difference. No document is sampled more than
    ``max_epochs`` times. Targets that overlapping sources cannot jointly satisfy are met as far as possible.

    A null source or null array is treated as a regular source; an empty array means no source. Documents of
    size 0, such as null and empty texts, are never sampled. Duplicate rows are sampled identically. The result
    depends on the seed, but not on row order or partitioning. Empty input returns no rows. Other columns are
    preserved unless their names collide with an output column.
    """
    if max_epochs < 1 or (total or 0) < 0:
        raise InvalidRequest(
            "a mix needs at least one epoch and a total that is not negative"
        )
    size = (
        word_count("text")
        if size is None
        else F.greatest(size, F.lit(0)).cast("bigint")
    )
    rows = docs.select(
        expand_struct(F.struct(size.alias("size"))),
        F.struct("*").alias(ROW_STRUCT_COLUMN),
        _source_pattern(docs).alias("pattern"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    draws = materialize_narrow(
        rows.groupBy("pattern", "draw").agg(F.sum("size").alias("size"))
    )
    capacities = dict(
        sorted(draws.groupBy("pattern").agg(F.sum("size")).take(MAX_PATTERNS + 1))
    )
    if len(capacities) > MAX_PATTERNS:
        raise InvalidRequest(
            f"the documents have more than {MAX_PATTERNS} combinations of sources; group the sources"
        )
    arcs = small_frame(
        docs.sparkSession,
        _plan_arcs(capacities, weights, total, max_epochs),
        _ARC_SCHEMA,
    )
    rows_with_ranges = skew_join(
        rows,
        _compute_sampling_ranges(draws, arcs),
        ["pattern"],
        "left",
        spread_by="draw",
    )

    def count_copies_up_to(sampling_range: Column) -> Column:
        in_last_epoch = (
            F.col("draw") <= sampling_range["last_draw"]
        ) != F.array_contains(sampling_range["flipped"], F.col("draw"))
        return sampling_range["epochs"] + in_last_epoch.eqNullSafe(True).cast("int")

    def count_cumulative_copies(n_ranges: Column) -> Column:
        return or_zero(
            F.array_max(
                F.transform(F.slice("stretches", 1, n_ranges), count_copies_up_to)
            )
        )

    def build_credit(sampling_range: Column, index: Column) -> Column:
        copies = F.when(
            F.col("size") > 0,
            count_cumulative_copies(index + 1) - count_cumulative_copies(index),
        ).otherwise(0)
        source_fields = (
            sampling_range[name].alias(name)
            for name in ("source", "source_size", "target")
        )
        return F.struct(*source_fields, copies.alias("copies"))

    mixed = (
        rows_with_ranges.withColumn(
            "credits", F.coalesce(F.transform("stretches", build_credit), F.array())
        )
        .withColumn(
            "copies",
            F.aggregate(
                "credits", F.lit(0), lambda acc, credit: acc + credit["copies"]
            ),
        )
        .withColumn("taken", F.col("copies") * F.col("size"))
    )
    return unpack_columns(mixed, "size", "copies", "taken", "credits")


def resample(
    docs: DataFrame, weights: Weights, *, size: Column | None = None, **options
) -> DataFrame:
    """Return one row per copy that ``mix_sources`` samples, with the input columns only."""
    columns = {name: F.col(name) for name in ("doc_id", "text", "source")}
    rows = pack_columns(
        docs, **columns, size=word_count("text") if size is None else size
    )
    mixed = mix_sources(rows, weights, size=F.col("size"), **options)
    return unpack_columns(
        mixed.select(ROW_STRUCT_COLUMN, F.explode(F.array_repeat(F.lit(0), "copies")))
    )


def _source_pattern(docs: DataFrame) -> Column:
    """Return a document's sorted, distinct sources as a JSON array."""
    sources = F.array(F.col("source").cast("string"))
    if isinstance(docs.select("source").schema[0].dataType, ArrayType):
        sources = F.coalesce(
            F.array_sort(F.array_distinct(F.col("source").cast("array<string>"))),
            sources,
        )
    return F.to_json(sources)


def _plan_arcs(
    capacities: Mapping[str, int], weights: Weights, total: int | None, max_epochs: int
) -> list[tuple]:
    """Compute where the sampling range of each (pattern, source) pair ends, as full epochs plus a remainder."""
    patterns: dict[str, SourcePattern] = {
        name: tuple(json.loads(name)) for name in capacities
    }
    source_sizes: Counter[Source] = Counter()
    for name, pattern in patterns.items():
        source_sizes.update(dict.fromkeys(pattern, capacities[name]))
    if callable(weights):
        weights = weights(
            sorted(source_sizes, key=lambda source: (source is None, source or ""))
        )
    if any(weight < 0 for weight in weights.values()):
        raise InvalidRequest("weights must not be negative")
    targets = compute_capped_targets(
        source_sizes,
        weights,
        sum(capacities.values()) if total is None else total,
        max_epochs,
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flows = solve_token_flow(
        {pattern: capacities[name] for name, pattern in patterns.items()},
        quotas,
        max_epochs,
    )
    arcs = []
    for name, pattern in patterns.items():
        end = 0
        for index, source in enumerate(pattern):
            end += flows.get((pattern, source), 0)
            epochs, remainder = divmod(end, max(1, capacities[name]))
            arcs.append(
                (
                    name,
                    index,
                    source,
                    source_sizes[source],
                    float(targets[source]),
                    epochs,
                    remainder,
                    capacities[name],
                )
            )
    return arcs


def _compute_sampling_ranges(draws: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return each pattern's sampling ranges, with boundaries as ``draw`` hashes so rows can be tested independently.

    In its last epoch a range extends up to ``last_draw``, except that membership is inverted for ``flipped`` draws.
    """
    draw_offsets = with_exclusive_running_sum(
        draws.filter("size > 0"), ["pattern"], ["draw"], F.col("size"), "offset"
    )
    size = F.col("size")
    offset = F.col("offset")
    remainder = F.col("rest")
    range_keys = ["pattern", "place"]

    def join_with_draws(boundaries: DataFrame) -> DataFrame:
        by_pattern = boundaries.groupBy("pattern").agg(
            F.collect_list(F.struct(*boundaries.columns[1:])).alias("ends")
        )
        joined = skew_join(
            draw_offsets, materialize_narrow(by_pattern), ["pattern"], spread_by="draw"
        )
        return joined.select(*draw_offsets.columns, F.inline("ends"))

    # Include the document spanning a boundary if that gives a smaller best-case error or, on a tie, a smaller gap.
    cost_if_included = F.array(
        F.greatest(size - remainder, F.lit(0)), offset + size - remainder
    )
    cost_if_excluded = F.array(
        F.greatest(remainder - (F.col("loop") - size), F.lit(0)), remainder - offset
    )
    boundary_docs = materialize_narrow(
        join_with_draws(arcs.select(*range_keys, "rest", "loop"))
        .filter((offset < remainder) & (remainder <= offset + size))
        .select(
            *range_keys,
            F.col("draw").alias("last_draw"),
            (cost_if_included < cost_if_excluded).alias("is_taken"),
            F.least(cost_if_included, cost_if_excluded)[1].alias("gap"),
        )
    )
    draw = F.col("draw")
    is_taken = F.col("is_taken")
    last_draw = F.col("last_draw")
    reduces_gap = F.when(is_taken, draw < last_draw).otherwise(draw > last_draw)
    candidates = join_with_draws(boundary_docs).filter(
        reduces_gap & (size <= F.col("gap"))
    )
    nearest_first = F.when(is_taken, F.bitwise_not(draw)).otherwise(draw)
    nearest = top_n_per_group(
        candidates.drop("offset"),
        range_keys,
        [nearest_first],
        ADJUSTING_DOCUMENTS,
        spread_by="draw",
    )
    sorted_by_rank = F.sort_array(F.collect_list(F.struct("rank", "size", "draw")))
    candidates_by_range = nearest.groupBy(*range_keys).agg(
        sorted_by_rank.alias("nearest")
    )

    def flip_if_within_gap(acc: Column, document: Column) -> Column:
        gap = acc["gap"] - document["size"]
        flipped = F.array_append(acc["flipped"], document["draw"])
        return F.when(
            gap >= 0, F.struct(gap.alias("gap"), flipped.alias("flipped"))
        ).otherwise(acc)

    initial_flipped = (
        F.when(is_taken, F.array())
        .otherwise(F.array(last_draw))
        .cast("array<bigint>")
        .alias("flipped")
    )
    adjusted = F.aggregate(
        F.coalesce("nearest", F.array()),
        F.struct("gap", initial_flipped),
        flip_if_within_gap,
    )
    ranges = (
        arcs.join(boundary_docs, range_keys, "left")
        .join(candidates_by_range, range_keys, "left")
        .withColumn("flipped", adjusted["flipped"])
    )
    range_struct = F.struct(
        "place", "source", "source_size", "target", "epochs", "last_draw", "flipped"
    )
    return materialize_narrow(
        ranges.groupBy("pattern").agg(
            F.sort_array(F.collect_list(range_struct)).alias("stretches")
        )
    )
