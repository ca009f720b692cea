"""Tests for secret scanning. All credentials are fake and randomly generated for these tests."""

import hashlib
import random
import string

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.llm.forest import Forest
from reportsync.llm.queries import build_secret_report
from reportsync.llm.secret_scan import (
    build_corpus_dictionary,
    fit_secret_model,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, generate_prose, table
from tests.support.compare import collect_sorted_rows

FINDING_SCHEMA = (
    "value string, before string, after string, path string, is_secret boolean"
)
HEX = "0123456789abcdef"
LETTERS = string.ascii_letters + string.digits


def make_fake_secret(rng, alphabet, length):
    return "".join(rng.choices(alphabet, k=length - 2)) + "a7"


def findings(seed, count):
    rng = random.Random(seed)
    for _ in range(count):
        token = make_fake_secret(rng, rng.choice([HEX, LETTERS]), rng.randint(20, 48))
        value, prefix, path, is_secret = rng.choice(
            [
                (
                    token,
                    rng.choice(['token = "', "password: ", "API_KEY="]),
                    rng.choice([".env", None]),
                    True,
                ),
                ("ghp_" + make_fake_secret(rng, LETTERS, 36), "", None, True),
                (token, 'token = "', "tests/fixtures.py", False),
                (
                    token,
                    rng.choice(["commit ", 'checksum = "', ""]),
                    rng.choice([".env", None]),
                    False,
                ),
                (
                    rng.choice(["your_token_here", "exampleSecretKey", "changeme"]),
                    'token = "',
                    None,
                    False,
                ),
            ]
        )
        yield value, f"{generate_prose(rng.random(), 4)} {prefix}", f" {generate_prose(rng.random(), 4)}", path, is_secret


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, "a", "b", None, True), ("x", None, None, None, None)]
    return fit_secret_model(
        table(spark, [*findings(0, 900), *invalid_rows], FINDING_SCHEMA),
        ["the"],
        max_findings=800,
    )


def test_model_classifies_held_out_findings(spark, model):
    holdout_df = table(spark, list(findings(1, 400)), FINDING_SCHEMA)
    is_correct = (model.score(*map(F.col, holdout_df.columns[:4])) >= 0.5) == F.col(
        "is_secret"
    )
    assert holdout_df.filter(is_correct).count() >= 0.97 * 400
    assert Forest.from_json(model.forest.to_json()) == model.forest


def test_locates_and_redacts_secrets_without_false_positives(spark, model):
    rng = random.Random(2)
    secret = make_fake_secret(rng, HEX, 40)
    digest = make_fake_secret(rng, HEX, 40)
    github_token = "ghp_" + make_fake_secret(rng, LETTERS, 36)
    filler = generate_prose(3, 12)
    text = f'😀 commit {digest} {filler} token = "{secret}" {filler} token = "your_token_here" {filler} {github_token}'
    texts = [
        text,
        text,
        f'{filler} token = "{secret}"\n' * 1500,
        *EDGE_CASE_TEXTS,
        generate_prose(4, 20_000),
    ]
    first_row, second_row, many_secrets_row, *clean_rows = (
        scan_secrets(make_documents(spark, texts), model).orderBy("doc_id").collect()
    )

    detected = [
        (text[finding.start : finding.start + finding.length], finding.kind)
        for finding in first_row.findings
    ]
    assert (
        detected == [(secret, "generic"), (github_token, "github_token")]
        and first_row.n_candidates == 4
    )
    assert (
        first_row.redacted
        == second_row.redacted
        == text.replace(secret, "[SECRET]").replace(github_token, "[SECRET]")
    )
    assert [
        many_secrets_row.text[finding.start : finding.start + finding.length]
        for finding in many_secrets_row.findings
    ] == [secret] * 1500
    assert all(row.findings == [] and row.redacted == row.text for row in clean_rows)


def test_detects_every_candidate_type(spark, model):
    rng = random.Random(3)
    body = make_fake_secret(rng, LETTERS, 30)
    pem_key = f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n{body}==\n-----END RSA PRIVATE KEY-----"
    encrypted_key = pem_key.replace(
        "-----\n", "-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n", 1
    )
    pgp_key = f"-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: 1.0\n{body}\n=a\n-----END PGP PRIVATE KEY BLOCK-----"
    cases = [
        ("", encrypted_key, " rest"),
        ("", encrypted_key[: encrypted_key.index("\n-----END")], "; cut off"),
        ('private_key = "', pgp_key, '" rest'),
        ("redis://:", "pw", "@host"),
        (f"https://{'user' * 40}:", "p@ss!" * 300, "@host/"),
        ('password  = "', "short,but; secret", '" rest'),
        ("password:\t'", "it\"s \\' odd", "' rest"),
        (f"TOKEN{' ' * 500}:={' ' * 500}", "abcdef", ""),
        ("", pem_key, " rest"),
        ("mysql://root:", "s3cr!t", "@host/db"),
        ('{"client_secret": "', "hunter22", '"}'),
        ("DB_PASSWORD=", "p@ss/w0rd", "\nnext"),
        ("id ", "AKIA" + "Q" * 16, "."),
        ("Bearer ", f"eyJ{body}.{body}.{body}", "."),
    ]
    scanned_df = scan_secrets(
        make_documents(spark, map("".join, cases)),
        model,
        threshold=0.0,
        replacement="<>",
    )
    assert collect_sorted_rows(scanned_df, "doc_id", "redacted") == [
        (n, f"{prefix}<>{suffix}") for n, (prefix, _, suffix) in enumerate(cases)
    ]


def test_candidate_spans_exactly_match_injected_secrets(spark, model):
    rng, texts, expected = random.Random(5), [], []
    for doc_id in range(60):
        text, spans = "", []
        for _ in range(rng.randint(0, 4)):
            padding = " " * rng.choice([0, 1, 2, 90])
            quote = rng.choice(["", '"', "'"])
            prefix, suffix = rng.choice(
                [
                    (f"apiKey{padding}={padding}{quote}", quote),
                    (f"s://{'u' * len(padding)}:", "@h"),
                ]
            )
            value = make_fake_secret(
                rng, LETTERS + "!#%", rng.choice([6, 19, 200, 5000])
            )
            text += f"{generate_prose(rng.random(), 9)} {prefix}"
            spans.append((len(text), len(value)))
            text += f"{value}{suffix} "
        texts.append(
            text
            + rng.choice(
                [" " * 50_000, "-----BEGIN " * 5000, "key" * 20_000, "://:" * 20_000]
            )
        )
        expected.append((doc_id, spans))
    scanned_rows = collect_sorted_rows(
        scan_secrets(make_documents(spark, texts), model, threshold=0.0),
        "doc_id",
        "findings",
    )
    assert [
        (doc_id, [finding[:2] for finding in doc_findings])
        for doc_id, doc_findings in scanned_rows
    ] == expected


def test_forest_predictions_match_mllib(spark):
    training_df = spark.range(400).selectExpr(
        "array(sin(id), id % 7, cos(id) / 1e5) AS values", "id"
    )
    training_df = training_df.withColumns(
        {"features": array_to_vector("values"), "label": F.expr("double(id % 3 = 0)")}
    )
    mllib_model = RandomForestRegressor(numTrees=5, maxDepth=7, seed=1).fit(training_df)
    scored_df = mllib_model.transform(training_df).select(
        "prediction", Forest.from_model(mllib_model).probability(F.col("values"))
    )
    expected, actual = zip(*scored_df.collect())
    assert actual == pytest.approx(expected) and len(set(actual)) > 20


def test_report_trains_on_provided_findings(spark):
    prefix = f'{generate_prose(1, 9)} token = "'
    docs = make_documents(
        spark, [f'{prefix}{make_fake_secret(random.Random(6), HEX, 40)}"', None]
    )
    report_df = build_secret_report(
        docs, table(spark, list(findings(2, 300)), FINDING_SCHEMA), ["the"]
    )
    digest = hashlib.sha256(f'{prefix}[SECRET]"'.encode()).hexdigest()
    assert collect_sorted_rows(report_df, "doc_id", "n_secrets", "redacted_sha256") == [
        (0, 1, digest),
        (1, 0, None),
    ]


def test_path_can_suppress_finding_and_other_columns_are_preserved(spark, model):
    text = f'{generate_prose(1, 9)} token = "{make_fake_secret(random.Random(4), HEX, 40)}" {generate_prose(2, 9)}'
    rows = [(1, text, ".env", "old"), (None, text, "tests/fixtures.py", None)]
    docs = table(spark, rows, "doc_id int, text string, _row string, FINDINGS string")
    scanned_df = scan_secrets(docs, model, path=F.col("_row"))
    assert collect_sorted_rows(scanned_df, "_row", F.size("findings")) == [
        (".env", 1),
        ("tests/fixtures.py", 0),
    ]
    assert scan_secrets(docs.limit(0), model).collect() == []


def test_dictionary_contains_most_frequent_words(spark):
    docs = make_documents(spark, ["Beta beta alpha gamma an an an x1y", None, "gamma"])
    assert (
        build_corpus_dictionary(docs, 2) == ["beta", "gamma"]
        and build_corpus_dictionary(docs.limit(0)) == []
    )


def test_rejects_single_class_training_data(spark):
    with pytest.raises(InvalidRequest):
        fit_secret_model(table(spark, [("x", "", "", "", True)], FINDING_SCHEMA), [])
