"""Tests for the corpus queries on the sample tables, compared with reference SQL or library output."""

import zlib
from collections import Counter
from itertools import accumulate, cycle

import duckdb
import numpy as np
import pytest

from reportsync.llm import queries
from reportsync.llm.statements import get_query_sql
from tests.llm.corpus import split_words
from tests.llm.test_mixing import water_filling_targets
from tests.llm.test_quality import COUNT_COLUMNS, expected_base_counts
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.plain import group_by


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def database(folder):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        yield connection


@pytest.fixture(scope="module")
def texts(database):
    return dict(
        database.sql(
            "SELECT doc_id, coalesce(text, '') FROM documents ORDER BY doc_id"
        ).fetchall()
    )


@pytest.mark.parametrize(
    "query",
    [queries.nearest_embeddings, queries.near_duplicates, queries.deduplicated_lines],
)
def test_query_matches_reference_sql(spark, folder, database, query):
    result = query(spark, folder)
    expected = database.sql(get_query_sql(query.__name__))
    assert result.columns == expected.columns
    assert_same_rows(result.collect(), expected.fetchall())


def test_piece_ids_match_sentencepiece(spark, folder, texts, sentencepiece):
    expected = [
        (doc_id, sentencepiece.encode(text), True, True)
        for doc_id, text in texts.items()
    ]
    assert (
        collect_sorted_rows(
            queries.piece_ids(spark, folder), "doc_id", "ids", "parity", "round_trip"
        )
        == expected
    )


def test_token_counts_and_files_match_reference_tokenizer(
    spark, folder, texts, library_ids
):
    ids_per_doc = [library_ids(text) for text in texts.values()]
    expected_counts = [
        (doc_id, len(texts[doc_id].encode()), len(token_ids), len(token_ids) > 512)
        for doc_id, token_ids in zip(texts, ids_per_doc)
    ]
    assert collect_sorted_rows(queries.token_counts(spark, folder)) == expected_counts
    lengths = [len(token_ids) + 1 for token_ids in ids_per_doc]
    checksums = (
        zlib.crc32(np.array([*token_ids, 2], "<u4").tobytes())
        for token_ids in ids_per_doc
    )
    expected_contents = list(
        zip(texts, accumulate(lengths, initial=0), lengths, checksums)
    )
    assert (
        collect_sorted_rows(queries.token_file_contents(spark, folder))
        == expected_contents
    )


def test_quality_counts_match_brute_force(spark, folder, texts):
    verdicts_df = queries.quality_verdicts(spark, folder)
    assert collect_sorted_rows(verdicts_df, "doc_id", *COUNT_COLUMNS) == [
        (doc_id, *expected_base_counts(text)) for doc_id, text in texts.items()
    ]


def test_quality_verdicts_agree_with_labels(spark, data_root):
    """Only the largest sample has enough labelled low-quality documents (about 300 pass the base rules) to estimate error rates."""
    folder = str(data_root / "sf0.1")
    labelled_df = queries.quality_verdicts(spark, folder).join(
        queries.read_table(spark, folder, "labels"), "doc_id"
    )
    confusion_matrix = Counter(
        (row.quality, row.kept)
        for row in labelled_df.where("NOT base_failed").collect()
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]
    )


def test_shards_are_balanced(spark, folder, texts):
    rows = queries.shard_assignments(spark, folder).collect()
    checksums = {doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()}
    assert {row.doc_id: row.text_crc32 for row in rows} == checksums
    shards, groups = (
        group_by(rows, key).values()
        for key in (lambda row: row.shard, lambda row: texts[row.doc_id])
    )
    shard_sizes = [sum(row.size for row in shard_rows) for shard_rows in shards]
    assert len(shard_sizes) == 8 and max(shard_sizes) <= sum(shard_sizes) / 8 + max(
        sum(row.size for row in group_rows) for group_rows in groups
    )


def test_source_mix_meets_every_target(spark, folder, database, texts):
    rows = queries.source_mix(spark, folder).collect()
    sources = dict(database.sql("SELECT doc_id, source FROM documents").fetchall())
    assert {row.doc_id: row.size for row in rows} == {
        doc_id: len(split_words(text)) for doc_id, text in texts.items()
    }
    by_source = group_by(rows, lambda row: sources[row.doc_id])
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in water_filling_targets(
        sizes, dict(zip(sorted(sizes), cycle([1, 2, 3])))
    ).items():
        source_rows = by_source[source]
        assert source_rows[0].target == pytest.approx(target)
        assert abs(sum(row.taken for row in source_rows) - target) <= min(
            max(row.size for row in source_rows) / 2 + 1, target / 100
        )


@pytest.mark.parametrize("query", [queries.quality_verdicts, queries.shard_assignments])
def test_native_query_plans_contain_no_python_udfs(spark, folder, capsys, query):
    query(spark, folder).explain()
    plan = capsys.readouterr().out
    assert not any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))
