"""Tests for the range coder and token files. File corruption is synthetic."""

import os
from itertools import accumulate

import numpy as np
import pytest
from pyspark import TaskContext

from reportsync.llm import range_coder, token_files
from reportsync.llm.token_files import read_token_files, write_token_files
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose, table
from tests.support.compare import collect_sorted_rows

RNG = np.random.default_rng(0)
STREAMS = {
    "one id": np.array([0]),
    "constant": np.full(300_000, 7),
    "noise": RNG.integers(0, 250_000, 20_011),
    "skewed": np.minimum(RNG.zipf(1.3, 100_003), 50_256),
    "sudden change": np.concatenate([np.full(500, 3), RNG.integers(0, 9, 12)] * 400),
    "second order": np.tile([1, 2, 1, 3, 1, 4, 1, 5, 1, 6, 7], 20_000),
}


def bits_per_id(ids):
    return 8 * len(range_coder.encode(ids)[1]) / len(ids)


@pytest.mark.parametrize("name", STREAMS)
def test_range_coder_round_trip(name):
    ids = STREAMS[name]
    assert np.array_equal(range_coder.decode(*range_coder.encode(ids), len(ids)), ids)


def test_each_context_order_meets_compression_target():
    probs = np.unique(STREAMS["skewed"], return_counts=True)[1] / len(STREAMS["skewed"])
    assert bits_per_id(STREAMS["skewed"]) < -(probs * np.log2(probs)).sum() + 1
    assert bits_per_id(np.tile(RNG.permutation(997), 200)) < 0.5
    assert bits_per_id(STREAMS["second order"]) < 0.25


def test_writes_all_documents_sorted_by_id(
    spread_spark, tmp_path, tokenizer_path, library_ids
):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(0, 20_000),
        "# ends like a document #",
        *(generate_prose(n, 50) for n in range(20)),
    ]
    rows = [(1000 - 37 * n, text) for n, text in enumerate(texts)]
    rows += [
        (None, "no id"),
        (None, None),
        (5, "b"),
        (5, "a"),
        (5, "a"),
        (2**63 - 1, "last"),
        (-(2**63), "first"),
    ]
    docs_df = table(spread_spark, rows, "doc_id bigint, text string")
    output_dir = str(tmp_path / "token files")
    manifest = write_token_files(
        docs_df, output_dir, tokenizer_path, end_id=2, block_text_bytes=2000
    )

    sorted_rows = sorted(
        rows, key=lambda row: [(value is not None, value) for value in row]
    )
    ids = [library_ids(text) + [2] for _, text in sorted_rows]
    expected = list(
        zip(
            accumulate(map(len, ids), initial=0),
            (doc_id for doc_id, _ in sorted_rows),
            map(len, ids),
            ids,
        )
    )
    assert (
        collect_sorted_rows(
            read_token_files(spread_spark, output_dir),
            "start",
            "doc_id",
            "n_tokens",
            "ids",
        )
        == expected
    )
    packed_rows = collect_sorted_rows(
        read_token_files(spread_spark, output_dir, as_bytes=True), "start", "ids"
    )
    assert [np.frombuffer(content, "<u4").tolist() for _, content in packed_rows] == ids
    assert manifest.count() > len(list(tmp_path.rglob("*.tok"))) == 3


def test_rejects_corrupt_block_and_overwrite_of_completed_output(
    spark, tmp_path, tokenizer_path
):
    write_token_files(
        make_documents(spark, [generate_prose(0, 100)]),
        str(tmp_path),
        tokenizer_path,
        end_id=2,
    )
    [path] = tmp_path.glob("*.tok")
    content = bytearray(path.read_bytes())
    content[-20] ^= 1
    path.write_bytes(content)
    with pytest.raises(Exception, match="already exists"):
        write_token_files(
            make_documents(spark, ["other"]), str(tmp_path), tokenizer_path, end_id=2
        )
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()


def test_retries_task_that_crashes_mid_write(
    spark, tmp_path, tokenizer_path, monkeypatch
):
    def crash_on_first_attempt(doc_ids, lengths, ids):
        """Crash once, then delegate to ``pack_block``, which is unpatched in the worker process."""
        if TaskContext.get().attemptNumber() == 0 and doc_ids[0].as_py() == 2:
            os._exit(1)
        return token_files.pack_block(doc_ids, lengths, ids)

    monkeypatch.setattr(token_files, "pack_block", crash_on_first_attempt)
    write_token_files(
        make_documents(spark, ["word"] * 4),
        str(tmp_path),
        tokenizer_path,
        end_id=2,
        block_text_bytes=1,
    )
    assert collect_sorted_rows(
        read_token_files(spark, str(tmp_path)), "doc_id", "start"
    ) == [(n, 2 * n) for n in range(4)]


def test_empty_input_writes_no_token_files(spark, tmp_path, tokenizer_path):
    write_token_files(
        make_documents(spark, []), str(tmp_path), tokenizer_path, end_id=2
    )
    assert (
        read_token_files(spark, str(tmp_path)).collect()
        == []
        == list(tmp_path.glob("*.tok"))
    )
