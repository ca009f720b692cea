"""Tests for token counting and the underlying text segmentation and segment cache."""

from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reportsync.llm import segments
from reportsync.llm.arrays import rebatch_by_bytes
from reportsync.llm.encoder import TextEncoder
from reportsync.llm.queries import get_tokenizer_path
from reportsync.llm.token_counts import count_tokens
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose
from tests.support.compare import collect_sorted_rows

FRAGMENTS = [
    *" \n\t\r.,-#'sa1é\u00a0\u0085\u2003\u3000\x1c\x01汉я",
    "  ",
    "'t",
    " the",
    "<|endoftext|>",
    "x" * 23,
]


@pytest.fixture(scope="module")
def encoder(tokenizer_path):
    return TextEncoder(Path(tokenizer_path).read_text())


def test_counts_match_reference_tokenizer_for_edge_case_long_and_repeated_texts(
    spark, tokenizer_path, library_ids
):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 60_000), *[generate_prose(2, 30)] * 3]
    counts_df = count_tokens(
        make_documents(spark, texts), tokenizer_path, batch_bytes=500
    )
    assert collect_sorted_rows(counts_df, "doc_id", "n_tokens") == [
        (n, len(library_ids(text))) for n, text in enumerate(texts)
    ]


def test_tokenizer_without_safe_boundaries_encodes_whole_texts():
    path = get_tokenizer_path("word_bpe_49k.json")
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    expected = Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)
    assert TextEncoder(Path(path).read_text()).lengths(
        pa.array(texts)
    ).tolist() == list(map(len, expected))


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=2), max_size=12).map(
            "".join
        ),
        max_size=5,
    )
)
def test_segmentation_preserves_token_ids(encoder, library_ids, texts):
    assert encoder.ids(pa.array(texts, pa.string())).to_pylist() == list(
        map(library_ids, texts)
    )


@pytest.mark.parametrize("capacity", [0, 1 << 20])
def test_cache_returns_correct_values_on_hash_collisions_or_when_full(
    monkeypatch, capacity
):
    monkeypatch.setattr(segments, "_SLOT_BITS", 3)
    monkeypatch.setattr(segments, "_SEGMENTS_PER_PROBE", 7)
    cache = segments.SegmentCache(
        segments.SegmentBoundaries(" "), lambda batch: batch, capacity
    )
    for text in (
        generate_prose(1, 200),
        generate_prose(1, 300),
        "a a\x00 a\x00\x00 " + " ".join("y" * 23 + suffix for suffix in "abab"),
    ):
        values, _ = cache.lookup(pa.array([text]))
        assert "".join(values.to_pylist()) == text


def test_rebatching_balances_by_bytes_and_preserves_order():
    texts = ["a" * size for size in [1] * 200 + [900, 40, 40, 40]]
    batches = list(
        rebatch_by_bytes(
            (pa.array(texts[start : start + 4]) for start in range(0, 204, 4)), 100
        )
    )
    assert [text for batch in batches for text in batch.to_pylist()] == texts
    assert (
        all(sum(map(len, batch.to_pylist()[:-1])) <= 100 for batch in batches)
        and len(batches) < 30
    )
