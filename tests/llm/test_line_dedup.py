"""Test the minimal perfect hash, and compare line deduplication with a pure Python reference."""

import random
from collections import defaultdict

import numpy as np
import pytest

from reportsync.llm import line_dedup, line_index
from reportsync.llm.perfect_hash import PerfectHash
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, table
from tests.support.compare import assert_same_rows


def brute_force_dedup_lines(rows):
    def normalize_line(line):
        return line.encode().strip().lower().decode()

    doc_ranks_by_key = defaultdict(list)
    for doc_id, text in rows:
        for line_key in set(map(normalize_line, (text or "").split("\n"))):
            doc_ranks_by_key[line_key].append((doc_id is not None, doc_id or 0))
    for doc_id, text in rows:
        lines, rank = (text or "").split("\n"), (doc_id is not None, doc_id or 0)
        retained_lines = [
            line
            for line in lines
            if len(k := normalize_line(line)) < 20
            or len(doc_ranks_by_key[k]) < 3
            or max(doc_ranks_by_key[k]) == rank
        ]
        yield doc_id, None if text is None else "\n".join(retained_lines), len(
            lines
        ), len(lines) - len(retained_lines)


@pytest.mark.parametrize("count", [0, 1, 2, 33, 100_000])
def test_hash_is_minimal_and_perfect(count):
    keys = np.stack([np.arange(count) // 2, np.arange(count) % 2], axis=1).astype(
        np.uint64
    )
    perfect_hash = PerfectHash.build(keys)
    assert np.array_equal(np.sort(perfect_hash.slots(keys)), np.arange(count))
    assert perfect_hash.words.nbytes <= count / 2 + 64


@pytest.mark.parametrize("session, cramped", [("spark", False), ("spread_spark", True)])
def test_dedup_matches_brute_force_even_with_saturated_filter_and_small_cache(
    request, monkeypatch, session, cramped
):
    if cramped:
        monkeypatch.setattr(line_index, "KEYS_PER_SHARD", 2)
        monkeypatch.setattr(line_index, "MAX_FILTER_WORDS", 1)
    rng = random.Random(0)
    hot_line = "All rights reserved by nobody."
    lines = [
        hot_line,
        hot_line,
        f" \t{hot_line.upper()}\r",
        f"{hot_line}\u00a0",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        "short",
    ]
    lines += generate_prose(1, 1200).split("\n")
    rows = [
        (
            n - 20,
            "\n".join(rng.choices(lines, [12] * 9 + [1] * 100, k=rng.randint(1, 7))),
        )
        for n in range(120)
    ]
    rows += [(200 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 3)] + [
        (None, hot_line),
        rows[0],
        (5, "other\n" + hot_line),
    ]
    rows += [
        (300, "\n".join([hot_line] * 20_000)),
        (301, "only ever in one document\n" * 3),
    ]
    rows += [(None, "a line of rows without id")] * 3
    docs_df = table(
        request.getfixturevalue(session), rows, "doc_id bigint, text string"
    )
    assert_same_rows(
        line_dedup.dedup_lines(docs_df, cached_shards=2 if cramped else 100).collect(),
        brute_force_dedup_lines(rows),
    )


def test_index_reads_only_shards_with_duplicate_keys_and_bounds_cache_size(
    spark, monkeypatch
):
    keys_df = spark.range(200_000).selectExpr(
        "xxhash64(id) AS high",
        "xxhash64(id, id) AS low",
        "if(id < 30, 3L, 1L + id % 2) AS count",
        "id AS keeper",
    )
    monkeypatch.setattr(line_index, "KEYS_PER_FILTER_WORD", 1)
    index = line_index.LineIndex.build(keys_df, 3, cached_shards=5)
    probe_table = keys_df.filter("id < 20000").toArrow()
    probe_keys = np.stack(
        [probe_table["high"].to_numpy(), probe_table["low"].to_numpy()], axis=1
    ).view(np.uint64)
    duplicate_mask = index.kept_elsewhere(probe_keys, np.full(len(probe_keys), 7))
    assert probe_table["keeper"].filter(duplicate_mask).to_pylist() == [
        n for n in range(30) if n != 7
    ]
    cache_info = index._shard.cache_info()
    assert index.shards >= 200 and cache_info.misses < 50 and cache_info.currsize == 5
