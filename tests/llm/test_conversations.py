"""Test conversation repair against brute-force and dynamic programming references. All turns are synthetic."""

import hashlib
import random
import re
from itertools import pairwise, product

import pytest
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.llm import repair_grammar as grammar
from reportsync.llm.conversations import repair_conversations, transcript_digests
from reportsync.llm.repair_grammar import RepairCosts
from tests.llm.corpus import table
from tests.support.compare import assert_same_rows
from tests.support.plain import group_by, nulls_first_key

SCHEMA = "conv_id bigint, turn bigint, role string, text string"
CHEAP_INSERTS = RepairCosts(rerole=3, delete=2, insert=1, truncated=1)


def detect_faults(turns):
    seen = set()
    for role, text in turns:
        stripped = (text or "").rstrip(" \t\n\x0b\x0c\r")
        truncation_fault = "truncated" if stripped[-1:] not in ".!?" else None
        yield (
            "blank"
            if not stripped
            else "duplicate" if (role, text) in seen else truncation_fault
        )
        seen.add((role, text))


def find_min_cost_repair(turns, costs):
    """Return the cost, audit string and repaired turns, using left-to-right dynamic programming on the last role."""
    transitions = {"": "su", "s": "u", "u": "a", "a": "u"}

    def update_best(states, last_role, repair, cost, edit, turn=None):
        role = (turn[0] or "?")[0] if turn else last_role
        if turn is None or role in transitions[last_role]:
            candidate = (
                repair[0] + cost,
                repair[1] + edit,
                repair[2] + [turn] * bool(turn),
            )
            states[role] = min(
                states.get(role, candidate), candidate, key=lambda x: x[:2]
            )

    def apply_inserts(states):
        for role in ("user", "assistant", "user"):
            for last_role, repair in list(states.items()):
                update_best(states, last_role, repair, costs.insert, "I", (role, ""))
        return states

    best = apply_inserts({"": (0, "", [])})
    for (role, text), fault in zip(turns, detect_faults(turns)):
        next_states = {}
        truncation_cost = costs.truncated * (fault == "truncated")
        for last_role, repair in best.items():
            update_best(next_states, last_role, repair, costs.delete, "D")
            if fault in (None, "truncated"):
                update_best(
                    next_states, last_role, repair, truncation_cost, "K", (role, text)
                )
                for new_role in ("user", "assistant"):
                    update_best(
                        next_states,
                        last_role,
                        repair,
                        truncation_cost + costs.rerole,
                        "R",
                        (new_role, text),
                    )
        best = apply_inserts(next_states)
    return min(best[""], best["a"], key=lambda x: x[:2])


def expected_repairs(rows, costs=RepairCosts()):
    """Yield the expected report row and repaired turns for each conversation."""
    for conv_id, conv_rows in group_by(rows, lambda row: row[0]).items():
        turns = [
            row[2:]
            for row in sorted(conv_rows, key=lambda row: nulls_first_key(*row[1:]))
        ]
        turn_numbers = {row[1] for row in conv_rows} - {None}
        faults = list(detect_faults(turns))
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        invalid_transitions = sum(
            a + b not in ("su", "ua", "au")
            for a, b in pairwise((role or " ")[0] for role, _ in turns)
        )
        cost, audit, repaired = find_min_cost_repair(turns, costs)
        yield (
            conv_id,
            gaps,
            *map(faults.count, ("blank", "duplicate", "truncated")),
            invalid_transitions,
            cost,
            audit,
        ), repaired


def digest(turns):
    return hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()


def enumerate_repairs(terminals, costs):
    """Yield the cost and audit of each valid repair with at most one insertion per gap; two in a row are redundant."""
    insert_options = [(0, "", ""), (costs.insert, "I", "u"), (costs.insert, "I", "a")]
    steps = [insert_options]
    for role, status in terminals:
        truncation_cost = costs.truncated * (status == grammar.TRUNCATED)
        keep_options = [
            (truncation_cost, "K", role),
            *(
                (truncation_cost + costs.rerole, "R", new_role)
                for new_role in "ua"
                if new_role != role
            ),
        ]
        steps += [
            [(costs.delete, "D", ""), *keep_options * (status != grammar.UNUSABLE)],
            insert_options,
        ]
    for edits in product(*steps, insert_options[::2]):
        edit_costs, audit, roles = zip(*edits)
        if re.fullmatch("(s?(ua)+)?", "".join(roles)):
            yield sum(edit_costs), "".join(audit)


@pytest.mark.parametrize(
    "costs", [RepairCosts(), CHEAP_INSERTS, RepairCosts(rerole=9, delete=4, insert=1)]
)
def test_chart_parser_matches_brute_force(costs):
    rng = random.Random(1)
    for _ in range(60):
        terminals = [
            rng.choice("suuaat") + rng.choice("+++~-") for _ in range(rng.randint(1, 3))
        ]
        root_cell = grammar.parse(
            [grammar.turn_cell(terminal, costs) for terminal in terminals]
        )
        assert min(root_cell[symbol] for symbol in grammar.START_SYMBOLS) == min(
            enumerate_repairs(terminals, costs)
        )


@pytest.mark.parametrize(
    "session, costs, width",
    [("spark", RepairCosts(), 8), ("spread_spark", CHEAP_INSERTS, 5)],
)
def test_malformed_and_long_conversations_match_reference(
    request, session, costs, width
):
    rng = random.Random(2)
    roles = ["user", "assistant"] * 5 + ["system", "agent", "tool", "", None]
    edge_case_texts = [
        None,
        "",
        " \t\n\x0b",
        " ",
        "Again.",
        "Cut sho",
        "Well?! \r\n",
        "long " * 20_000 + ".",
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, rng.randrange(num_turns), *[turn] * 8]),
            rng.choice(roles),
            rng.choice(edge_case_texts) if rng.random() < 0.3 else f"Turn {turn}.",
        )
        for conv_id, num_turns in [
            (None, 5),
            (-1, 600),
            *((n, rng.randint(1, 12)) for n in range(80)),
        ]
        for turn in range(num_turns)
    ]
    rows += rows[::9]
    turns_df = table(request.getfixturevalue(session), rows, SCHEMA)
    turns_df = turns_df.withColumns(
        dict.fromkeys(
            ["conversation", "content", "position", "fault", "audit"], F.lit("extra")
        )
    )
    repaired = repair_conversations(turns_df, costs, chart_width=width)
    expected = list(expected_repairs(rows, costs))
    assert_same_rows(repaired.report.collect(), [report for report, _ in expected])
    assert_same_rows(
        repaired.turns.drop("edit").collect(),
        [
            (report[0], turn_number, *turn)
            for report, conv_turns in expected
            for turn_number, turn in enumerate(conv_turns)
        ],
    )
    digests = [
        (report[0], digest(conv_turns)) for report, conv_turns in expected if conv_turns
    ]
    assert_same_rows(transcript_digests(repaired.turns).collect(), digests)
    assert any("I" in report[-1] for report, _ in expected) == (costs == CHEAP_INSERTS)


def test_empty_input_returns_empty_results(spark):
    repaired = repair_conversations(table(spark, [], SCHEMA))
    assert (
        repaired.report.collect() == transcript_digests(repaired.turns).collect() == []
    )


def test_rejects_zero_insert_cost():
    with pytest.raises(InvalidRequest):
        RepairCosts(insert=0)
