"""Minimum-cost repair of a sequence of turns using weighted CYK parsing (based on Aho and Peterson, 1972).

A valid conversation is either empty, or an optional system turn followed by complete user/assistant exchanges. The
nonterminal ``(p, q)`` derives the repaired spans that take a conversation from state ``p`` to state ``q``.
The grammar is in Chomsky normal form:

    (p, r) -> (p, q) (q, r)
    (p, q) -> turn      kept or reassigned to another role, if that role transitions from p to q
    (p, p) -> turn      deleted

Inserted turns consume no input. Their closure is the chart cell for the empty span, applied on both sides of each turn.

A cell holds the minimum ``(cost, edit_script)`` for each nonterminal. Combining optimal subspans gives an optimal
result, even with lexicographic tie-breaking, because no edit script is a prefix of another with the same span and cost.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import astuple, dataclass
from functools import cache
from itertools import product

from reportsync.errors import InvalidRequest

KEEP, REROLE, DELETE, INSERT = "KRDI"
SYSTEM, USER, ASSISTANT = "sua"
# Status of a turn's text: valid, truncated, or unusable (the turn must be deleted).
SOUND, TRUNCATED, UNUSABLE = "+~-"

_EMPTY, _BRIEFED, _ASKED, _ANSWERED = _STAGES = range(4)
_TRANSITIONS = {
    (_EMPTY, _BRIEFED): SYSTEM,
    (_EMPTY, _ASKED): USER,
    (_BRIEFED, _ASKED): USER,
    (_ASKED, _ANSWERED): ASSISTANT,
    (_ANSWERED, _ASKED): USER,
}

NONTERMINALS = [
    (p, q) for p, q in product(_STAGES, _STAGES) if p <= q or (p, q) in _TRANSITIONS
]
START_SYMBOLS = [
    NONTERMINALS.index(symbol) for symbol in [(_EMPTY, _EMPTY), (_EMPTY, _ANSWERED)]
]
VALID_ROLE_PAIRS = sorted(
    {
        _TRANSITIONS[first] + _TRANSITIONS[second]
        for first, second in product(_TRANSITIONS, _TRANSITIONS)
        if first[1] == second[0]
    }
)

_BINARY_RULES = [
    (NONTERMINALS.index((p, r)), left, right)
    for (left, (p, q)), (right, (middle, r)) in product(
        enumerate(NONTERMINALS), repeat=2
    )
    if q == middle
]

Repair = tuple[int, str]
ChartCell = Sequence[Repair | None]


@dataclass(frozen=True)
class RepairCosts:
    """Cost of each edit. Keeping a turn is free; ``truncated`` is added for a truncated turn that is not deleted."""

    rerole: int = 1
    delete: int = 2
    insert: int = 5
    truncated: int = 5

    def __post_init__(self) -> None:
        if min(astuple(self)) < 0 or self.insert == 0:
            raise InvalidRequest(
                "no edit may have a negative cost, and an insertion must have a positive one"
            )


@cache
def turn_cell(terminal: str, costs: RepairCosts) -> ChartCell:
    """Build the chart cell for one turn, where ``terminal`` is its role initial followed by its text status."""
    turn_role, status = terminal
    repairs = {(state, state): (costs.delete, DELETE) for state in _STAGES}
    penalty = costs.truncated if status == TRUNCATED else 0
    for transition, role in _TRANSITIONS.items() if status != UNUSABLE else ():
        if role == turn_role:
            repairs[transition] = penalty, KEEP
        elif role != SYSTEM:
            repairs[transition] = penalty + costs.rerole, REROLE
    insertion_cell = _compute_insertion_closure(costs)
    return _combine_splits(
        [
            (
                _combine_splits([(insertion_cell, _build_chart_cell(repairs))]),
                insertion_cell,
            )
        ]
    )


def parse(cells: Sequence[ChartCell]) -> ChartCell:
    """Fill the CYK chart over consecutive cells by increasing span length and return the cell for the full span."""
    chart = {(start, start + 1): cell for start, cell in enumerate(cells)}
    for length in range(2, len(cells) + 1):
        for start in range(len(cells) - length + 1):
            end = start + length
            chart[start, end] = _combine_splits(
                (chart[start, split], chart[split, end])
                for split in range(start + 1, end)
            )
    return chart[0, len(cells)]


def _compute_insertion_closure(costs: RepairCosts) -> ChartCell:
    """Return the minimum-cost derivation of each nonterminal from empty input, using only insertions."""
    repairs = {(state, state): (0, "") for state in _STAGES}
    cell = _build_chart_cell(
        repairs
        | {
            transition: (costs.insert, INSERT)
            for transition, role in _TRANSITIONS.items()
            if role != SYSTEM
        }
    )
    while (next_cell := _combine_splits([(cell, cell)])) != cell:
        cell = next_cell
    return cell


def _build_chart_cell(repairs: dict[tuple[int, int], Repair]) -> ChartCell:
    return [repairs.get(nonterminal) for nonterminal in NONTERMINALS]


def _combine_splits(splits: Iterable[tuple[ChartCell, ChartCell]]) -> ChartCell:
    """Return the minimum-cost repair for each nonterminal over all binary rules and all splits of a span."""
    best: list[Repair | None] = [None] * len(NONTERMINALS)
    for left_cell, right_cell in splits:
        for head, left, right in _BINARY_RULES:
            if (left_repair := left_cell[left]) and (right_repair := right_cell[right]):
                repair = (
                    left_repair[0] + right_repair[0],
                    left_repair[1] + right_repair[1],
                )
                if best[head] is None or repair < best[head]:
                    best[head] = repair
    return best
