"""Tests for main-text extraction on synthetic HTML layouts and the sample pages."""

import html
import random
import re

import pytest

from starloom.llm.extraction import (
    WORD_PRIORS,
    max_sum_subarray,
    extract_main_text,
    fit_weights,
    extract_page_text,
    weights_from_counts,
)
from starloom.llm.queries import page_texts, read_table
from tests.llm.corpora import (
    make_long_text,
    generate_words,
    read_sample_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows

FIRST, SECOND, ASIDE = (
    " ".join(generate_words(random.Random(seed), 40)) for seed in range(3)
)
ARTICLE_TEXT = f"Tea & cake\n{FIRST}\n{SECOND}\nThe end."
TITLE = "<h1>Tea &amp;\n <i>c</i>ake</h1>"
LINKS = "<ul>" + "<li><a href='/a?b>c'>Another fine story</a>" * 5 + "</ul>"
AD_HTML = (
    f"<div class='ad-slot'>{ASIDE}</div><script>if (a<b) write('<p>no</p>')</script>"
)
BODY = f"<p>{FIRST}<!-- <p>no</p> -->{AD_HTML}<P>{SECOND}<p> The&#32;end. </p>"

LAYOUTS = {
    "article": f"<header>Site<nav>{LINKS}</nav></header><article><header>{TITLE}</header>{BODY}"
    f"<section id=comments><article><p>{ASIDE}</article></section></article><p>{ASIDE}</p>",
    "main": f"<div>{ASIDE}</div><main>{TITLE}{BODY}<form><p>{ASIDE}</form></main><footer>Bye",
    "named boxes": f"<body class=has-sidebar><div id=cookieNotice>{ASIDE}</div><div class=post>"
    f"{TITLE}{BODY}</div><div class=sidebar><p>{ASIDE}</div><div class=comments>{ASIDE}</div>",
    "plain boxes": f"<div>{LINKS}</div><div><div>{TITLE}</div><div class=b>{BODY}</div></div>"
    f"<div class=c>{LINKS}</div><div class=d>All rights reserved</div>",
    "box per paragraph": f"<div>{LINKS}</div>{TITLE}<div class=p>{FIRST}</div>"
    f"<div class=p>{SECOND}</div><div class=p>The end.</div><div hidden>{ASIDE}</div>",
    "table": f"<title>No</title><table><tr><td>{LINKS}<td>{TITLE}{FIRST}<br><br>{SECOND}<br>"
    f"The end.<td>{LINKS}</table>",
    "unnamed comments": f"<div>{TITLE}{BODY}</div><div>{3 * f'<div><b>Al</b><p>{ASIDE}</div>'}",
    "titled comments": f"<div>{TITLE}{BODY}</div><div><h3>2 Comments</h3><p>{ASIDE}<p>{ASIDE}",
    "unnamed notices": f"<div><p>{ASIDE}</div><div>{TITLE}{BODY}</div><div>{ASIDE}</div>",
    "sections": f"<div>{ASIDE}</div><div>{TITLE}<section><p>{FIRST}</section><section><p>{SECOND}"
    f"<p>The end.</section></div><div><p>{ASIDE}</div>",
    "unclosed menu": f"<div class=nav>{LINKS}<div>{TITLE}{BODY}</div>",
    "wrapped": f"<form><div class=sidebar-layout><article>{TITLE}{BODY}</article>"
    "<article><h2>Next</h2><p>A teaser of another story</article></div></form>",
}


@pytest.fixture(scope="module")
def weights(spark, medium_dir):
    return fit_weights(read_table(spark, medium_dir, "pages"))


def test_max_sum_subarray_matches_brute_force():
    rng = random.Random(14)
    for _ in range(300):
        scores = [rng.randint(-4, 4) for _ in range(rng.randint(0, 12))]
        sums = [sum(scores[i:j]) for j in range(len(scores) + 1) for i in range(j + 1)]
        assert sum(scores[max_sum_subarray(scores)]) == max(sums)
    assert max_sum_subarray([2, -5, 2]) == slice(0, 1)


def test_weights_are_positive_only_for_words(weights):
    assert all(
        (weight > 0) == (kind in WORD_PRIORS) for (_, kind), weight in weights.items()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_with_fitted_and_prior_weights(weights, layout):
    assert extract_page_text(LAYOUTS[layout], weights) == ARTICLE_TEXT
    assert extract_page_text(LAYOUTS[layout], weights_from_counts({})) == ARTICLE_TEXT


def test_fitting_on_labelled_pages_changes_extracted_text(spark):
    page = f"<div>{FIRST}</div><section>Yours truly</section>"
    expected = f"{FIRST}\nYours truly"
    pages_df = spark.createDataFrame(
        [(page, expected)] * 500, "html string, main string"
    )
    assert extract_page_text(page, weights_from_counts({})) == FIRST
    assert extract_page_text(page, fit_weights(pages_df, label="main")) == expected


def test_handles_edge_case_pages(spark):
    long_text = make_long_text()
    cases = {
        None: "",
        "": "",
        "<nav>Home</nav><footer>Bye</footer>": "",
        "1 < 2 &bogus; &#"
        + "9" * 5000
        + "; <b": "1 < 2 &bogus; \N{REPLACEMENT CHARACTER}",
        "</p></div><p>text<script>never closed": "text",
        "<div>" * 20_000 + "deep" + "</span>" * 20_000: "deep",
        f"<article><p>{long_text}": long_text,
    }
    pages_df = spark.createDataFrame(
        [(page, "old") for page in cases] * 2, ["html", "text"]
    )
    rows = extract_main_text(
        with_conflicting_columns(pages_df), fit_weights(pages_df)
    ).collect()
    assert len(rows) == 2 * len(cases) and all(
        row.text == cases[row.html] for row in rows
    )


def test_empty_input_returns_prior_weights_and_no_rows(spark):
    pages_df = spark.createDataFrame([], "html string")
    assert fit_weights(pages_df) == weights_from_counts({})
    assert extract_main_text(pages_df, weights_from_counts({})).collect() == []


def test_extracts_sample_articles_with_and_without_article_tags(
    spark, large_dir, weights
):
    expected, untagged_matches = [], []
    for page in read_sample_rows(large_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            html.unescape(b) for b in re.split("<[^>]*>", article.replace("<b>", ""))
        )
        text = "\n".join(" ".join(block.split()) for block in blocks if block.strip())
        expected.append((page["page_id"], page["url"], text, len(text)))
        untagged_matches.append(
            extract_page_text(page["html"].replace("article>", "div>"), weights) == text
        )
    assert collect_sorted_rows(page_texts(spark, large_dir)) == sorted(expected)
    assert sum(untagged_matches) >= 0.99 * len(untagged_matches)
