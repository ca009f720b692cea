"""End-to-end test of the corpus pipeline, with one injected case for each stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.corpus import generate_prose, table


def test_pipeline_applies_every_stage(spark, tmp_path, sentencepiece):
    boilerplate = "This notice stands under many documents."
    clean_texts = {doc_id: generate_prose(doc_id, 120) for doc_id in range(30)}
    injected_texts = {
        40: "too short",
        41: generate_prose(41, 120).upper(),
        42: clean_texts[0] + " Edited.",
        **{doc_id: f"{clean_texts[doc_id]}\n{boilerplate}" for doc_id in (1, 2, 3)},
        **{doc_id: clean_texts[29] for doc_id in (-1, -2)},
    }
    rows = [
        (doc_id, text, "en", "large" if doc_id < 20 else "small")
        for doc_id, text in (clean_texts | injected_texts).items()
    ]
    docs = table(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()

    expected_texts = clean_texts | {3: injected_texts[3]}
    assert all(
        row.ids == sentencepiece.encode(expected_texts[row.doc_id]) for row in result
    )
    assert all(row.n_chars == len(expected_texts[row.doc_id]) for row in result)
    assert Counter(row.source for row in result) == {"large": 10, "small": 20}
    assert {row.doc_id for row in result if row.source == "small"} == set(range(20, 30))
