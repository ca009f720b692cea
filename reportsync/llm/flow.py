"""Data mixture planning: compute per-source token targets and allocate document tokens to meet them.

The plan's size depends on the number of sources and source patterns, not on the number of documents.
"""

from __future__ import annotations

from collections import Counter, defaultdict, deque
from collections.abc import Mapping
from fractions import Fraction

Source = str | None
SourcePattern = tuple[Source, ...]

# Number of times the per-token cost increases during each epoch over a pattern.
COST_STEPS_PER_EPOCH = 8


def compute_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: int,
    max_epochs: int,
) -> dict[Source, Fraction]:
    """Split ``total`` by weight, capping each source at ``max_epochs`` times its size and redistributing the excess."""
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    targets = dict.fromkeys(sizes, Fraction(0))
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        targets[source] = min(
            remaining * active_weights[source] / remaining_weight,
            Fraction(max_epochs * sizes[source]),
        )
        remaining = remaining - targets[source]
        remaining_weight = remaining_weight - active_weights[source]
    return targets


def solve_token_flow(
    capacities: Mapping[SourcePattern, int],
    quotas: Mapping[Source, int],
    max_epochs: int,
) -> dict[tuple[SourcePattern, Source], int]:
    """Compute a min-cost max-flow from each pattern's tokens to the quotas of its sources.

    Each successive fraction of an epoch over a pattern is an arc with a higher per-token cost, so the
    cost of repetition is convex. All other arcs have zero cost. Successive shortest paths therefore use
    these arcs in order, rerouting existing flow whenever that allows a cheaper arc to be used.
    """
    remaining_quota = Counter(quotas)
    inflows: dict[Source, Counter[SourcePattern]] = defaultdict(Counter)
    allocated: Counter[SourcePattern] = Counter()
    for step in range(1, max_epochs * COST_STEPS_PER_EPOCH + 1):
        for pattern, capacity in capacities.items():
            limit = capacity * step // COST_STEPS_PER_EPOCH
            while allocated[pattern] < limit and (
                path := _find_augmenting_path(pattern, remaining_quota, inflows)
            ):
                reverse_arcs = [
                    (next_pattern, source)
                    for (_, source), (next_pattern, _) in zip(path, path[1:])
                ]
                last_source = path[-1][1]
                residual_capacities = [
                    inflows[source][supplier] for supplier, source in reverse_arcs
                ]
                amount = min(
                    limit - allocated[pattern],
                    remaining_quota[last_source],
                    *residual_capacities,
                )
                for arcs, delta in ((path, amount), (reverse_arcs, -amount)):
                    for supplier, source in arcs:
                        inflows[source][supplier] += delta
                allocated[pattern] += amount
                remaining_quota[last_source] -= amount
    return {
        (pattern, source): flow
        for source, flows in inflows.items()
        for pattern, flow in flows.items()
        if flow
    }


def _find_augmenting_path(
    start: SourcePattern,
    remaining_quota: Mapping[Source, int],
    inflows: Mapping[Source, Counter[SourcePattern]],
) -> list[tuple[SourcePattern, Source]]:
    """Return the forward arcs of a shortest path to an unfilled quota, using breadth-first search.

    Each pattern after the first reroutes flow to free up quota for the previous one.
    """
    queue, visited = deque([(start, [])]), set()
    while queue:
        pattern, prefix = queue.popleft()
        for source in pattern:
            if source in visited:
                continue
            visited.add(source)
            path = [*prefix, (pattern, source)]
            if remaining_quota[source] > 0:
                return path
            queue.extend(
                (supplier, path)
                for supplier, flow in inflows[source].items()
                if flow > 0
            )
    return []
