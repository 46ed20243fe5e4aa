"""All pages in this module are synthetic test data; some are intentionally malformed."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array_intersect, lit, size, split

from fleetgauge.llm.main_text import composed_pages, extract_main_text, fit_extractor
from fleetgauge.llm.main_text.dom import parse_pages
from fleetgauge.llm.main_text.extraction import decode
from fleetgauge.llm.main_text.features import extract_node_features
from fleetgauge.llm.tables import read_corpus_table
from fleetgauge.runtime import create_small_dataframe
from tests.llm.corpus import sort_rows, generate_text, with_conflicting_columns
from tests.support import collect_sorted_rows

LINES = [generate_text(6, "title"), generate_text(60, 1), "Yes.", generate_text(35, 2)]
TITLE = f"<h1>{LINES[0]}</h1>"
BODY = "".join(f"<p>{line}</p>" for line in LINES[1:])
LINKS = (
    "<ul>"
    + "".join(f"<li><a href='/{n}'>{generate_text(2, n)}</a>" for n in range(5))
    + "</ul>"
)
BLURB = generate_text(18, "blurb")
RANT = f"<p>{generate_text(150, 'rant')}</p>"
LAYOUTS = [
    f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{TITLE}{BODY}</article>"
    f"<aside>{RANT}</aside></main><footer>{BLURB}</footer>",
    f"<div id=cookieBanner>{BLURB}</div><div class=menu>{LINKS}</div><div id=content>{TITLE}{BODY}"
    f"</div><div id=comments><h3>Two comments</h3><div class=comment>{RANT}</div>{RANT}</div>",
    f"<article>{TITLE}<div class='ad-slot'>{BLURB}</div>{BODY}<form><label>{BLURB}</label></form>"
    f"<section class=comments><article>{RANT}</article></section></article>",
    f"<div class=x1>{LINKS}</div><div class=x2>{TITLE}{BODY}</div><div class=x3>{BLURB}</div>",
    f"<table><tr><td>{LINKS}<td>{TITLE}{BODY}<tr><td colspan=2>&copy; {generate_text(5, 1)}</table>",
    f"<form><div class='page has-sidebar'><div class=post>{TITLE}{BODY}</div>"
    f"<div class=sidebar>{LINKS}<p>{BLURB}</div></div></form>",
    f"<nav>{LINKS}</nav>{TITLE}{BODY}<div class=notice>{BLURB}</div>",
    f"<main>{TITLE}<div class=text>{BODY}</div><div role=complementary>{BLURB}</div></main>",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(composed_pages(spark))


def run_extraction(spark, model, rows):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, "page_id bigint, html string")
    )
    return collect_sorted_rows(
        extract_main_text(pages_df.withColumn("text", lit(1)), model), "page_id", "text"
    )


@pytest.mark.parametrize(
    "page, runs",
    [
        ("<p>a &amp; b&#33;\n  <b>c</b>d&nbsp;e<p>f<br>g", ["a & b! cd e", "f", "g"]),
        (
            "<title>t</title><script>a='</p>'</script><style>b{}</style><!-- c -->d",
            ["d"],
        ),
        ("<p hidden>a<p style='display: none'>b<p>c<svg><text>d</text></svg>", ["c"]),
        ("</div><ul><li>a<li><b>b<p>c</b>d</ul>e</span>", ["a", "b", "cd", "e"]),
        ("<![weird]>a &lt;b&gt; <a href='cut", ["a <b>"]),
        ("a&#" + "9" * 5_000 + "; AT&T", ["a� AT&T"]),
    ],
)
def test_parser_extracts_visible_text_runs(page, runs):
    assert list(filter(None, parse_pages([page]).text)) == runs


@pytest.mark.parametrize("layout", LAYOUTS)
def test_features_are_invariant_to_wrapper_depth(layout):
    shallow, deep = (parse_pages(["", "<div class=row>" * n + layout]) for n in (1, 30))
    assert np.array_equal(extract_node_features(shallow), extract_node_features(deep))


def test_decode_returns_highest_scoring_consistent_labeling():
    forest = parse_pages(["<div><p>a</p><div><p>b</p>c</div></div><p>d</p><div></div>"])
    is_text = np.array(forest.text) != ""
    rng = random.Random(0)
    valid_masks = [
        keep_mask
        for keep_mask in map(np.array, product([False, True], repeat=len(is_text)))
        if np.array_equal(keep_mask, forest.below(keep_mask & is_text) > 0)
    ]
    for _ in range(200):
        log_odds = np.array([rng.gauss(0, 1) for _ in is_text])
        assert np.array_equal(
            decode(forest, log_odds), max(valid_masks, key=log_odds.dot)
        )


def test_extracts_main_text_from_handwritten_layouts(spark, model):
    actual = run_extraction(spark, model, list(enumerate(LAYOUTS)))
    assert actual == [(page_id, "\n".join(LINES)) for page_id in range(len(LAYOUTS))]


def test_handles_edge_case_pages(spark, model):
    lines = [generate_text(20, n) for n in range(5_000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, f"<nav>{LINKS}</nav><footer>{BLURB}</footer>", ""),
        (4, LINES[1], LINES[1]),
        (4, LINES[1], LINES[1]),
        (5, "<article><p>" + "<p>".join(lines), "\n".join(lines)),
        (None, "<div>" * 5_000 + BODY, "\n".join(LINES[1:])),
    ]
    actual = run_extraction(spark, model, [case[:2] for case in cases])
    assert actual == sort_rows([case[::2] for case in cases])
    assert run_extraction(spark, model, []) == []


def test_precision_and_recall_on_held_out_layouts(spark, model):
    pages_df = composed_pages(spark, 400, seed=1).withColumnRenamed("text", "truth")
    expected_lines = split("truth", "\n")
    extracted_lines = split("text", "\n")
    count_exprs = (
        F.sum(size(lines))
        for lines in (
            array_intersect(expected_lines, extracted_lines),
            expected_lines,
            extracted_lines,
        )
    )
    n_correct, n_expected, n_extracted = (
        extract_main_text(pages_df, model).agg(*count_exprs).first()
    )
    assert n_correct > 0.97 * max(n_expected, n_extracted)


def test_extracts_exact_article_text_from_sample_pages(spark, model, test_data):
    pages_df = read_corpus_table(spark, str(test_data / "sf0.1"), "pages")
    for page in extract_main_text(pages_df, model).collect():
        blocks = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page.html)[1]
        )
        lines = (" ".join(html.unescape(block).split()) for block in blocks)
        assert page.text == "\n".join(filter(None, lines))
