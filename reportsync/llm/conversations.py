"""Minimum-cost structural repair of conversations.

The parser works on one narrow row per turn, without the text. Each parse chart covers at most :data:`CHART_WIDTH`
consecutive turns. The root cells of one level become the leaf cells of the next, until a single span covers the
conversation. Because the grammar derives every repair under any bracketing, this finds the same optimum as a full
chart at linear cost, and conversations of any length are distributed across the cluster. Only the audit string,
one letter per edit, is collected into a single row.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, partial
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.functions.cells import or_zero
from reportsync.llm import repair_grammar as grammar
from reportsync.llm.arrays import byte_lengths, lengths_to_offsets
from reportsync.llm.repair_grammar import RepairCosts
from reportsync.llm.text import WHITESPACE_CHARS, or_empty
from reportsync.llm.workers import configure_session
from reportsync.operators.changes import union_all
from reportsync.operators.joins import skew_join
from reportsync.operators.ordering import with_position
from reportsync.scratch import materialize

CHART_WIDTH = 8
SENTENCE_ENDS = ".!?"

_WHITESPACE = " \t\n\x0b\x0c\r"
_CELL_SCHEMA = "array<struct<cost: bigint, audit: string>>"
_CELL_TYPE = pa.list_(pa.struct({"cost": pa.int64(), "audit": pa.string()}))
_DIGESTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class RepairResult:
    """The validation report and repaired turns returned by :func:`repair_conversations`.

    ``report`` has one row per ``conv_id``, with counts of missing turn numbers between the first and last turn
    (``gaps``), of ``blank``, ``duplicate`` and ``truncated`` turns and of ``illegal`` role transitions, plus the
    ``cost`` and ``audit`` of the repair. ``turns`` has ``conv_id``, a zero-based ``turn``, ``role``, ``text`` and
    the ``edit`` applied to the turn.
    """

    report: DataFrame
    turns: DataFrame


def repair_conversations(
    turns: DataFrame,
    costs: RepairCosts = RepairCosts(),
    *,
    sentence_ends: str = SENTENCE_ENDS,
    chart_width: int = CHART_WIDTH,
) -> RepairResult:
    """Repair each conversation so it is empty, or an optional system turn followed by user/assistant exchanges.

    ``turns`` must have ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. Roles are matched
    by their first letter. A turn is flagged with the first fault that applies: blank, duplicate (same role and text
    as an earlier turn) or truncated (not ending in one of ``sentence_ends``). Blank and duplicate turns are always
    deleted. The audit string lists the edits in order, one letter each: Keep, Rerole, Delete or Insert. Ties in cost
    are broken by the lexicographically smallest audit string.

    Turns are ordered by turn number, role and text, nulls first. Null text is blank, a null or unknown role must be
    changed, and a null ``conv_id`` is treated as a regular conversation. Repeated rows count as duplicates. Texts are
    compared by a 64-bit hash of their full content. Empty input produces empty results.
    """
    if chart_width < 2:
        raise InvalidRequest("a chart must combine at least two spans")
    configure_session(turns.sparkSession)
    hashed_turns = turns.select(
        F.struct("conv_id").alias("conversation"),
        *("turn", "role", "text"),
        F.xxhash64(F.isnull("role"), "role", "text").alias("content"),
    )
    validated_turns = _validate_turns(hashed_turns, sentence_ends)
    repairs = materialize(_parsed(validated_turns, costs, chart_width))
    fault_counts = validated_turns.groupBy("conversation").agg(
        or_zero(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias(
            "gaps"
        ),
        *(
            F.count_if(F.col("fault") == fault).alias(fault)
            for fault in ("blank", "duplicate", "truncated")
        ),
    )
    report = fault_counts.join(repairs, "conversation")
    return RepairResult(
        report.select("conversation.conv_id", *report.columns[1:]),
        _apply_edits(hashed_turns, validated_turns, repairs),
    )


def transcript_digests(turns: DataFrame) -> DataFrame:
    """Return each ``conv_id`` with the hex ``sha256`` of its turns, formatted as ordered ``role:text`` lines.

    Nulls are treated as empty strings. A conversation must be hashed sequentially, but its lines are streamed so
    that only one batch is in memory at a time.
    """
    configure_session(turns.sparkSession)
    line = F.concat(or_empty("role"), F.lit(":"), or_empty("text")).cast("binary")
    lines = turns.select("conv_id", "turn", line.alias("line"))
    schema = f"conv_id {lines.schema['conv_id'].dataType.simpleString()}, sha256 string"
    return (
        lines.repartition("conv_id")
        .sortWithinPartitions(*lines.columns)
        .mapInArrow(_hash_transcripts, schema)
    )


def _validate_turns(turns: DataFrame, sentence_ends: str) -> DataFrame:
    """Compute each turn's one-based ``position``, role ``initial`` and ``fault``, and drop its text."""
    turns = turns.withColumn("slot", F.xxhash64("conversation", "turn", "role"))
    slot_conflicts = turns.groupBy("slot").agg(
        (F.min("content") != F.max("content")).alias("contested")
    )
    last_character = F.right(F.rtrim("text", F.lit(_WHITESPACE)), F.lit(1))
    fault = F.when(~or_empty("text").rlike(f"[^{WHITESPACE_CHARS}]"), "blank").when(
        ~last_character.isin(*sentence_ends), "truncated"
    )
    # Carry the text through the sort only where it is needed as a tie-breaker.
    narrow_turns = skew_join(
        turns,
        materialize(slot_conflicts.filter("contested")),
        ["slot"],
        "left",
        spread_by="content",
    ).select(
        *("conversation", "turn", "role", "content"),
        F.when(F.col("contested"), F.col("text")).alias("tie_break"),
        fault.alias("fault"),
    )
    numbered_turns = materialize(
        narrow_turns.withColumn("row_no", F.monotonically_increasing_id())
    )
    ranked_turns = with_position(
        numbered_turns, ["conversation"], ["turn", "role", "tie_break", "row_no"]
    )
    dedup_keys = ["conversation", "content"]
    duplicates = (
        ranked_turns.groupBy(*dedup_keys)
        .agg(F.min("position").alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    is_duplicate = (F.col("position") > F.col("first")) & ~F.col("fault").eqNullSafe(
        "blank"
    )
    return materialize(
        skew_join(
            ranked_turns,
            materialize(duplicates),
            dedup_keys,
            "left",
            spread_by="position",
        ).select(
            *(*dedup_keys, "turn", "position"),
            F.rpad(or_empty("role"), 1, " ").alias("initial"),
            F.when(is_duplicate, "duplicate").otherwise(F.col("fault")).alias("fault"),
        )
    )


def _parsed(validated_turns: DataFrame, costs: RepairCosts, width: int) -> DataFrame:
    """Return each conversation's ``illegal`` transition count and the ``cost`` and ``audit`` of its cheapest repair."""

    @F.arrow_udf(_CELL_SCHEMA)
    def parse_turns(spans: pa.Array) -> pa.Array:
        return pa.array(
            map(partial(_parse_terminals, costs), map(tuple, spans.to_pylist())),
            _CELL_TYPE,
        )

    @F.arrow_udf(_CELL_SCHEMA)
    def parse_spans(spans: pa.Array) -> pa.Array:
        return pa.array(map(_parse_stored_cells, spans.to_pylist()), _CELL_TYPE)

    fault, initial = F.col("fault"), F.col("initial")
    status_code = F.when(fault.isNull(), grammar.SOUND).when(
        fault == "truncated", grammar.TRUNCATED
    )
    spans = validated_turns.select(
        "conversation",
        (F.col("position") - 1).alias("place"),
        initial.alias("opens"),
        initial.alias("closes"),
        F.lit(0).alias("illegal"),
        F.concat(initial, status_code.otherwise(grammar.UNUSABLE)).alias("cell"),
    )
    root_spans, parse_udf = [], parse_turns
    while True:
        spans = materialize(
            _merge_spans(spans, width).withColumn("cell", parse_udf("cell"))
        )
        unfinished = spans.filter("place = 1").select("conversation")
        root_spans.append(
            spans.filter("place = 0").join(unfinished, "conversation", "left_anti")
        )
        if unfinished.isEmpty():
            break
        spans, parse_udf = (
            skew_join(
                spans, unfinished, ["conversation"], "left_semi", spread_by="place"
            ),
            parse_spans,
        )
    best = F.least(*(F.col("cell")[symbol] for symbol in grammar.START_SYMBOLS))
    return union_all(root_spans).select(
        "conversation",
        "illegal",
        best["cost"].alias("cost"),
        best["audit"].alias("audit"),
    )


def _merge_spans(spans: DataFrame, width: int) -> DataFrame:
    """Merge each group of ``width`` consecutive spans into one span, collecting their cells into an array."""

    def is_illegal_transition(part: Column, index: Column) -> Column:
        return ~F.concat(F.get("parts", index - 1)["closes"], part["opens"]).isin(
            grammar.VALID_ROLE_PAIRS
        )

    parts = F.sort_array(F.collect_list(F.struct("place", "opens", "closes", "cell")))
    return (
        spans.groupBy("conversation", F.expr(f"place div {width}").alias("wider_place"))
        .agg(parts.alias("parts"), F.sum("illegal").alias("inside"))
        .select(
            "conversation",
            F.col("wider_place").alias("place"),
            F.element_at("parts.opens", 1).alias("opens"),
            F.element_at("parts.closes", -1).alias("closes"),
            (F.col("inside") + F.size(F.filter("parts", is_illegal_transition))).alias(
                "illegal"
            ),
            F.col("parts.cell").alias("cell"),
        )
    )


@lru_cache(maxsize=1 << 14)
def _parse_terminals(
    costs: RepairCosts, terminals: tuple[str, ...]
) -> grammar.ChartCell:
    return grammar.parse([grammar.turn_cell(terminal, costs) for terminal in terminals])


def _parse_stored_cells(cells: list[list[dict | None]]) -> grammar.ChartCell:
    return grammar.parse(
        [
            [repair and (repair["cost"], repair["audit"]) for repair in cell]
            for cell in cells
        ]
    )


def _apply_edits(
    hashed_turns: DataFrame, validated_turns: DataFrame, repairs: DataFrame
) -> DataFrame:
    """Apply the edits in each audit string to produce the repaired turns.

    Retained turns are unique by role and text within a conversation, so their text is joined back by content hash.
    """
    key_type = repairs.schema["conversation"].dataType.simpleString()
    schema = f"conversation {key_type}, turn bigint, position bigint, edit string, turns_after bigint"
    edits = materialize(
        repairs.select("conversation", "audit").mapInArrow(_expand_audits, schema)
    )
    join_keys = ["conversation", "content"]
    edit = F.col("edit")
    texts = hashed_turns.select(*join_keys, "role", "text").dropDuplicates(join_keys)
    retained_turns = edits.filter(edit != grammar.INSERT).join(
        validated_turns.select(*join_keys, "position"), ["conversation", "position"]
    )
    turns = retained_turns.join(texts, join_keys).unionByName(
        edits.filter(edit == grammar.INSERT), allowMissingColumns=True
    )
    expected_role = F.when(F.col("turns_after") % 2 == 0, "assistant").otherwise("user")
    role = F.when(edit == grammar.KEEP, F.col("role")).otherwise(expected_role)
    return turns.select(
        "conversation.conv_id",
        "turn",
        role.alias("role"),
        or_empty("text").alias("text"),
        edit,
    )


def _expand_audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Explode audit strings into one row per non-delete edit, with its new ``turn`` number and source ``position``."""
    for batch in batches:
        lengths = byte_lengths(batch["audit"])
        edit_codes = np.frombuffer("".join(batch["audit"].to_pylist()).encode(), "S1")
        emits_turn = edit_codes != grammar.DELETE.encode()
        input_offsets = lengths_to_offsets(edit_codes != grammar.INSERT.encode())
        output_offsets = lengths_to_offsets(emits_turn)
        edit_indices = np.flatnonzero(emits_turn)
        audit_offsets = lengths_to_offsets(lengths)
        row_indices = np.repeat(np.arange(len(batch)), lengths)[edit_indices]
        yield pa.record_batch(
            {
                "conversation": batch["conversation"].take(row_indices),
                "turn": output_offsets[edit_indices]
                - output_offsets[audit_offsets[row_indices]],
                "position": input_offsets[edit_indices + 1]
                - input_offsets[audit_offsets[row_indices]],
                "edit": pa.array(edit_codes[edit_indices], pa.string()),
                "turns_after": output_offsets[audit_offsets[row_indices + 1]]
                - output_offsets[edit_indices + 1],
            }
        )


def _hash_transcripts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def hash_lines(lines: Iterator[tuple[object, bytes]]) -> str:
        hasher = hashlib.sha256(next(lines)[1])
        for _, line in lines:
            hasher.update(b"\n" + line)
        return hasher.hexdigest()

    if (first_batch := next(batches, None)) is None:
        return
    schema = pa.schema([first_batch.schema.field("conv_id"), ("sha256", pa.string())])
    lines = (
        zip(batch["conv_id"].to_pylist(), batch["line"].to_pylist())
        for batch in chain([first_batch], batches)
    )
    by_conversation = groupby(chain.from_iterable(lines), itemgetter(0))
    digests = (
        {"conv_id": conv_id, "sha256": hash_lines(group)}
        for conv_id, group in by_conversation
    )
    while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, schema)
