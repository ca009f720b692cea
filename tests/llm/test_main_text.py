"""Test main text extraction. All pages, including the malformed ones, are synthetic."""

import html
import random
import re
import time

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reportsync.llm import queries
from reportsync.llm.html_tokens import WORD_KINDS
from reportsync.llm.main_text import (
    PRIOR_WEIGHTS,
    find_best_region,
    extract_main_text,
    fit_weights,
    label_by_markup,
    extract_page_text,
)
from tests.llm.corpus import generate_prose, table
from tests.support.compare import assert_same_rows, collect_sorted_rows

LEAD, BODY = (" ".join(generate_prose(seed, 40).split()) for seed in (1, 2))


def old_fashioned_page(seed):
    """Return the HTML and expected main text of a page with a table layout and no semantic markup."""
    rng = random.Random(seed)

    def generate_text(min_words, max_words):
        return " ".join(
            generate_prose(rng.random(), rng.randint(min_words, max_words)).split()
        )

    def generate_boilerplate():
        return "".join(
            f"<tr><td>{generate_text(2, 4)}</td></tr>" for _ in range(rng.randint(3, 9))
        )

    blocks = [generate_text(3, 60) for _ in range(rng.randint(2, 8))]
    article = "".join(f"<div>{block}</div>" for block in blocks)
    return (
        f"<table>{generate_boilerplate()}<tr><td>{article}</td></tr>{generate_boilerplate()}</table>",
        "\n\n".join(blocks),
    )


@given(st.lists(st.integers(-5, 5), max_size=12))
def test_find_best_region_returns_maximum_subarray(scores):
    start, end, best_score = find_best_region(scores)
    assert (
        best_score
        == sum(scores[start:end])
        == max(sum(scores[i:j]) for i in range(13) for j in range(13))
    )


@pytest.mark.parametrize(
    "source, blocks",
    [
        ("", []),
        ("just  text", ["just text"]),
        ("<nav><a href='/'>Home</a></nav><footer>Imprint and more</footer>", []),
        ("<p>a &amp; b&#33; &lt;p&gt; 1 < 2", ["a & b! <p> 1 < 2"]),
        ("<p>so\n\t<b>bo</b>ld<br>next<p>&nbsp;<p>end", ["so bold next", "end"]),
        (
            '<title>no</title><script>x="</p>no"</script><!-- <p>no --><P title="a>b">yes<style>no',
            ["yes"],
        ),
        (
            f"<div class=ad>{LEAD} {BODY}</div><article><h1>Short</h1><p>One.</article>",
            ["Short", "One."],
        ),
        (
            f"<header>Site name</header><article><header><h1>Title</h1></header><div class='shareBar'>Share</div>"
            f"<p>{LEAD}<aside>{BODY}</aside><ul><li>one<li><a href=x>a link</a> too</ul><p hidden>no<p>End.</article>"
            f"<section id=comments><article><p>{BODY} {BODY}</article></section>",
            ["Title", LEAD, "one", "a link too", "End."],
        ),
        (
            f"<form><div class=has-sidebar><h1>Title</h1><p>{LEAD}</p><div class=sidebar>no</div>",
            ["Title", LEAD],
        ),
        (
            f"<div><div><a>Home</a> | <a>News</a></div><div><p>{LEAD}<p>{BODY}</div><div>All rights kept",
            [LEAD, BODY],
        ),
        (
            f"<article class='post tag-cookies category-social comments-open'><h2>Recipe</h2><p>{LEAD}</article>"
            f"<div class=category-menu>{BODY} {BODY}</div>",
            ["Recipe", LEAD],
        ),
        (
            f"<div class='has-sidebar ad-free'><p>{LEAD}<div class='menu menu-open'>{BODY}</div></div>",
            [LEAD],
        ),
        (
            f"<p>{LEAD}<h2 id=related-work>Related work</h2><h3><span id=Search>Search</span></h3><p>{BODY}"
            "<h3 class=comments-title>Two replies so far</h3><p id=cookie-notice>We use them",
            [LEAD, "Related work", "Search", BODY],
        ),
        (
            f"<p>{LEAD}<pre><code>x = 1 <span class='token comment'># one</span></code></pre>",
            [LEAD, "x = 1 # one"],
        ),
        (
            "<div role='main'><div>first one</div><div>later one</div></div>",
            ["first one", "later one"],
        ),
        (
            "<div itemprop=articleBody><div>first one</div><div>later one</div></div>",
            ["first one", "later one"],
        ),
        ("<div>first one</div><div>later one</div>", ["first one"]),
        ("&#" + "9" * 5000 + "; &#000000000065;", ["� A"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_article_text(source, blocks):
    assert extract_page_text(source, PRIOR_WEIGHTS)[0] == "\n\n".join(blocks)


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<!--",
        "<b>x",
        "</div>",
        "<div>",
        "<script>",
        "<p><b>",
        "&",
    ],
)
def test_parses_malformed_markup_in_linear_time(piece):
    start_time = time.process_time()
    extract_page_text(piece * 50_000, PRIOR_WEIGHTS)
    assert time.process_time() - start_time < 5


def test_fitted_weights_outperform_prior_on_held_out_pages(spark):
    training_rows = [
        *map(old_fashioned_page, range(200)),
        (None, "x"),
        ("<p>x", None),
        ("<p>x", "other"),
    ]
    weights = fit_weights(table(spark, training_rows, "html string, text string"))
    assert all(
        (weight > 0) == (kind in WORD_KINDS) and weight
        for kind, weight in weights.items()
    )

    def count_exact_matches(weights):
        return sum(
            extract_page_text(source, weights)[0] == text
            for source, text in map(old_fashioned_page, range(200, 300))
        )

    assert (
        count_exact_matches(PRIOR_WEIGHTS) < 20 and count_exact_matches(weights) >= 95
    )


def test_handles_edge_cases_and_preserves_extra_columns(spark):
    long_page = "<p>word 😀</p>" * 100_000
    rows = [(1, None), (None, ""), (3, "<p>Twice."), (3, "<p>Twice."), (4, long_page)]
    pages_df = table(spark, rows, "page_id bigint, html string").withColumns(
        {"TEXT": F.lit(0), "_row": F.lit("extra")}
    )
    expected_texts = ["", "", "Twice.", "Twice.", "\n\n".join(["word 😀"] * 100_000)]
    assert fit_weights(label_by_markup(pages_df.filter("page_id < 4"))) == PRIOR_WEIGHTS
    assert_same_rows(
        collect_sorted_rows(
            extract_main_text(pages_df), "page_id", "_row", "text", "n_chars"
        ),
        [
            (page_id, "extra", text, len(text))
            for (page_id, _), text in zip(rows, expected_texts)
        ],
    )
    empty_df = pages_df.filter("page_id < 0")
    assert (
        extract_main_text(empty_df, fit_weights(label_by_markup(empty_df))).collect()
        == []
    )


def test_extracts_exact_article_text_from_sample_pages(spark, data_root):
    folder, expected = str(data_root / "sf0.1"), []
    for page in queries.read_table(spark, folder, "pages").collect():
        article = re.search("<article>(.*)</article>", page.html, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, folder).collect(), expected)
