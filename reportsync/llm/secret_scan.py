"""Detect credentials in documents: regexes extract candidates, and a random forest filters out false positives.

Candidate matching, feature extraction and scoring run per row with built-in Spark SQL functions, without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reportsync.errors import InvalidRequest
from reportsync.functions.literals import nested_literal
from reportsync.llm.forest import Forest
from reportsync.llm.frames import let, with_struct_fields
from reportsync.llm.text import or_empty, split_words
from reportsync.scratch import materialize

CONTEXT_LENGTH = 48
DICTIONARY_SIZE = 2000
MAX_TRAINING_FINDINGS = 20_000

# A candidate is a password in a URL, a value assigned to a name with a credential-like suffix, a private key block,
# a cloud access key id, or any long token with both letters and digits. The first two matches include the prefix
# before the value, captured in groups 1 and 2 respectively. Candidates have no maximum length.
_TOKEN_CHARS = r"A-Za-z0-9_+/\-"
_CREDENTIAL_NAME_PATTERN = (
    r"(?i:password|passwd|passphrase|pwd|secret|token|key|credentials?|auth)"
)
_PRIVATE_KEY_PATTERN = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:(?:[^-]++|-(?!----(?:END|BEGIN) ))*+-----END [A-Z0-9 ]*+-----"
    r"|(?:\s*+[\w-]++: [^\n]*+)*+[A-Za-z0-9+/=\s\\]*+)"
)
_QUOTED_VALUE_PATTERN = "|".join(
    rf"(?<={quote})(?=[^{quote}\n]{{6}}|[^{quote}\n]*\\)(?:[^{quote}\\\n]++|\\.)++"
    for quote in "\"'"
)
_CANDIDATE_PATTERN = (
    r"(://[^\s:/]*+:)[^\s/]+(?=@)"
    rf"""|(?<=[A-Za-z])(?=["']?\h*+[:=])(?<={_CREDENTIAL_NAME_PATTERN})(["']?\h*+[:=][=>]?+\h*+["']?+)"""
    rf"""(?:{_PRIVATE_KEY_PATTERN}|{_QUOTED_VALUE_PATTERN}|[^\s"',;]{{6,}}+)"""
    rf"|(?<![{_TOKEN_CHARS}])(?:{_PRIVATE_KEY_PATTERN}|(?:AKIA|ASIA)[A-Z0-9]{{16}}\b"
    rf"|(?=[{_TOKEN_CHARS}]{{20}})(?=[A-Za-z_+/\-]*+[0-9])(?=[0-9_+/\-]*+[A-Za-z])"
    rf"[{_TOKEN_CHARS}]++(?:\.[{_TOKEN_CHARS}]{{10,}}+)*+(?:(?<!{_CREDENTIAL_NAME_PATTERN})={{1,2}})?)"
)

# Documented prefixes of well-known credential types.
_SECRET_PREFIX_PATTERNS = {
    "private_key": r"-----BEGIN",
    "aws_access_key": r"(AKIA|ASIA)[A-Z0-9]{16}",
    "github_token": r"gh[pousr]_|github_pat_",
    "gitlab_token": r"glpat-",
    "slack_token": r"xox[abprs]-",
    "google_api_key": r"AIza",
    "secret_key": r"[sr]k[-_]",
    "json_web_token": r"eyJ[^.]+\.",
}

# Keywords typically found near credentials, near benign identifiers, and in placeholder values.
SECRET_WORDS = "password passwd passphrase pwd secret token key apikey credential credentials auth bearer".split()
BENIGN_WORDS = "commit sha md checksum digest hash integrity etag uuid id revision trace public cache".split()
PLACEHOLDER_WORDS = "your my here example sample dummy placeholder changeme insert redacted todo none env get".split()

_CONFIG_PATH_PATTERN = r"(?i)\.env\b|config|settings|secret|credential|deploy|prod|\.(pem|key|ini|properties|tf|ya?ml)\b"
_BENIGN_PATH_PATTERN = r"(?i)test|example|sample|fixture|mock|docs?\b|readme|changelog|lock\b|\.(md|rst|sum)\b"


@dataclass(frozen=True)
class SecretModel:
    """A fitted random forest and the dictionary used to compute its features."""

    forest: Forest
    dictionary: list[str]

    def score(
        self, value: Column, before: Column, after: Column, path: Column
    ) -> Column:
        """Return the probability that a candidate is a secret, given its surrounding text and file path."""
        return self.forest.probability(
            _extract_features(value, before, after, path, self.dictionary)
        )


def build_corpus_dictionary(docs: DataFrame, size: int = DICTIONARY_SIZE) -> list[str]:
    """Return the ``size`` most frequent lowercased words of 3 to 12 ASCII letters, breaking ties alphabetically."""
    words_df = docs.select(F.explode(split_words("text")).alias("word")).filter(
        F.octet_length("word").between(3, 12)
    )
    counts_df = (
        words_df.filter(F.col("word").rlike(r"\A[A-Za-z]+\z"))
        .groupBy(F.lower("word").alias("word"))
        .count()
    )
    return [row.word for row in counts_df.orderBy(F.desc("count"), "word").take(size)]


def fit_secret_model(
    findings: DataFrame,
    dictionary: list[str],
    *,
    max_findings: int = MAX_TRAINING_FINDINGS,
    seed: int = 0,
) -> SecretModel:
    """Train on labelled findings with ``value``, its ``before`` and ``after`` context, ``path`` and ``is_secret``.

    At most ``max_findings`` rows are sampled using a seeded hash. Rows with a null value or label are
    dropped, and the sample must contain both classes.
    """
    dictionary = sorted({*dictionary, *SECRET_WORDS, *BENIGN_WORDS, *PLACEHOLDER_WORDS})
    columns = ["value", "before", "after", "path", "is_secret"]
    labelled_df = findings.select(*columns).dropna(subset=["value", "is_secret"])
    sample_df = labelled_df.orderBy(F.xxhash64(F.lit(seed), *columns)).limit(
        max_findings
    )
    features = _extract_features(*map(F.col, columns[:4]), dictionary)
    training_df = materialize(
        sample_df.select(
            features.alias("features"),
            F.col("is_secret").cast("boolean").alias("label"),
        )
    )
    if not training_df.select(F.bool_or("label") & ~F.bool_and("label")).first()[0]:
        raise InvalidRequest("the findings must include both secrets and false alarms")
    return SecretModel(Forest.fit(training_df, seed=seed), dictionary)


def scan_secrets(
    docs: DataFrame,
    model: SecretModel,
    *,
    path: Column | None = None,
    threshold: float = 0.5,
    replacement: str = "[SECRET]",
) -> DataFrame:
    """Add ``n_candidates``, the ``findings`` that score at least ``threshold``, and the ``redacted`` text.

    Each finding has ``start`` (0-based, in code points), ``length``, ``kind`` and ``score``, but never the
    secret itself. ``path`` is the document's source path; if omitted or null, it provides no signal to the model.

    Texts are scanned in full, and every occurrence of a secret is reported. Null or empty texts have no candidates,
    and any text without findings is left unchanged. Duplicate rows get identical results. Empty input returns
    no rows. Other columns are preserved unless they share a name with an output column.

    Candidates have no maximum length, but an assigned value needs at least 6 characters and a standalone token 20.
    A quoted value extends to its closing quote, and a key block from BEGIN to END.
    """
    text = F.col("text")
    path = F.lit(None).cast("string") if path is None else path

    def scan_candidates(values: Column, gaps: Column) -> Column:
        def score_candidate(end_offset: Column, index: Column) -> Column:
            value = F.get(values, index)
            before = F.right(
                F.regexp_replace(F.get(gaps, index), r"\h{2,}|\t", " "),
                F.lit(CONTEXT_LENGTH),
            )
            after = F.left(F.get(gaps, index + 1), F.lit(CONTEXT_LENGTH))
            return F.struct(
                (end_offset - F.length(value)).alias("start"),
                F.length(value).alias("length"),
                F.coalesce(_detect_secret_kind(value), F.lit("generic")).alias("kind"),
                model.score(value, before, after, path).alias("score"),
            )

        def build_result(candidates: Column) -> Column:
            def append_value_or_replacement(gap: Column, index: Column) -> Column:
                is_secret = F.get(candidates, index)["score"] >= threshold
                return F.concat_ws(
                    "",
                    gap,
                    F.when(is_secret, replacement).otherwise(F.get(values, index)),
                )

            return F.struct(
                F.size(candidates).alias("n_candidates"),
                F.filter(
                    candidates, lambda candidate: candidate["score"] >= threshold
                ).alias("findings"),
                F.when(
                    text.isNotNull(),
                    F.array_join(F.transform(gaps, append_value_or_replacement), ""),
                ).alias("redacted"),
            )

        offset_deltas = F.transform(
            values, lambda value, index: F.length(F.get(gaps, index)) + F.length(value)
        )
        return let(
            F.transform(let(offset_deltas, _prefix_sums), score_candidate), build_result
        )

    def extract_matches(group: int) -> Column:
        return F.regexp_extract_all(or_empty(text), F.lit(_CANDIDATE_PATTERN), group)

    def split_values_and_gaps(matches: Column, prefixes: Column) -> Column:
        """Return the candidate values with their prefixes stripped, and the text between them."""
        values = F.zip_with(
            matches,
            prefixes,
            lambda match, prefix: F.substr(match, F.length(prefix) + 1),
        )
        gaps = F.zip_with(
            F.split(text, _CANDIDATE_PATTERN),
            prefixes,
            lambda gap, prefix: F.concat_ws("", gap, prefix),
        )
        return F.struct(values.alias("values"), gaps.alias("gaps"))

    def parse_matches(matches: Column) -> Column:
        prefixes = F.zip_with(
            extract_matches(1),
            extract_matches(2),
            lambda url_prefix, assign_prefix: F.concat(url_prefix, assign_prefix),
        )
        no_match_parts = F.struct(matches.alias("values"), F.array(text).alias("gaps"))
        return F.when(
            F.size(matches) > 0, let(prefixes, partial(split_values_and_gaps, matches))
        ).otherwise(no_match_parts)

    return with_struct_fields(
        docs,
        let(
            let(extract_matches(0), parse_matches),
            lambda parts: scan_candidates(parts["values"], parts["gaps"]),
        ),
    )


def _extract_features(
    value: Column, before: Column, after: Column, path: Column, dictionary: list[str]
) -> Column:
    """Build features from length, character classes and transitions, dictionary coverage, nearby keywords and path."""
    before, after, path = map(or_empty, (before, after, path))
    length = F.greatest(F.length(value), F.lit(1))

    def match_ratio(pattern: str) -> Column:
        return F.regexp_count(value, F.lit(pattern)) / length

    def keyword_proximity(words: Column, keywords: list[str]) -> Column:
        """Return the reciprocal rank of the first keyword in ``words`` (1, 1/2, ...), or 0 if there is none."""
        position = F.array_position(
            F.transform(words, lambda word: word.isin(keywords)), True
        )
        return F.coalesce(F.try_divide(F.lit(1), position), F.lit(0))

    known_words = nested_literal(dictionary, "array<string>")
    known_parts = F.filter(
        _split_identifier(value), lambda part: F.array_contains(known_words, part)
    )
    words_before = F.reverse(_split_identifier(before))
    words_after = _split_identifier(after)
    features = [
        length,
        match_ratio("[0-9]"),
        match_ratio("[A-Z]"),
        match_ratio("[^A-Za-z0-9]"),
        match_ratio("[0-9a-fA-F]"),
        match_ratio("[a-z](?=[^a-z])|[A-Z](?=[^A-Z])|[0-9](?=[^0-9])"),
        match_ratio("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"),
        match_ratio(r"(.)(?=\1)"),
        _detect_secret_kind(value).isNotNull(),
        F.length(F.array_join(known_parts, "")) / length,
        keyword_proximity(words_before, SECRET_WORDS),
        keyword_proximity(words_before, BENIGN_WORDS),
        keyword_proximity(words_after, SECRET_WORDS),
        keyword_proximity(words_after, BENIGN_WORDS + PLACEHOLDER_WORDS),
        before.rlike(r"""[:=] ?["']?\z"""),
        after.startswith("@"),
        path.rlike(_CONFIG_PATH_PATTERN),
        path.rlike(_BENIGN_PATH_PATTERN),
    ]
    return F.array(*(feature.cast("double") for feature in features))


def _split_identifier(text: Column) -> Column:
    """Split text into lowercase alphabetic tokens, also splitting at camelCase boundaries."""
    return F.transform(
        F.regexp_extract_all(text, F.lit("[A-Z]?[a-z]+|[A-Z]+(?![a-z])"), 0),
        lambda part: F.lower(part),
    )


def _detect_secret_kind(value: Column) -> Column:
    return F.coalesce(
        *(
            F.when(value.rlike(rf"\A(?:{prefix})"), kind)
            for kind, prefix in _SECRET_PREFIX_PATTERNS.items()
        )
    )


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums with a doubling (Hillis-Steele) scan, since appending to an array copies it."""

    def add_shifted(totals: Column, exponent: Column) -> Column:
        stride = F.pow(F.lit(2), exponent).cast("int")
        return F.transform(
            totals,
            lambda total, index: total
            + F.coalesce(F.get(totals, index - stride), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(values) + 1).cast("int")),
        values,
        add_shifted,
    )
