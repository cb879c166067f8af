"""Test minimum cuts against brute-force labelling, and text extraction on synthetic pages with various layouts."""

import html
import random
import re
from itertools import combinations, product

import pytest
from pyspark.sql.functions import lit, regexp_extract

from jobtrail.llm import queries
from jobtrail.llm.html_extraction import BlockClassifier, extract_text, fit_classifier
from jobtrail.llm.min_cut import find_source_side
from tests.llm.corpus import generate_text
from tests.support import frame, rows, get_sample_folder

TITLE = generate_text("title", 6)
PARAGRAPHS = [
    f"{generate_text(1, 60)}.",
    "Yes.",
    f"{generate_text(2, 45)}.",
    f"{generate_text(3, 30)}.",
]
ARTICLE = "\n".join([TITLE, *PARAGRAPHS])

HEAD = f"<head><title>{TITLE} | Site</title><style>p>a{{}}</style><script>a='</p><p>no'</script></head>"
H1 = f"<h1>{TITLE}</h1>"
BODY = "".join(f"<p>{text}</p>" for text in PARAGRAPHS)
LINKS = (
    "<ul>"
    + "".join(
        f"<li><a href='/{index}'>{generate_text(index, 3)}</a>" for index in range(6)
    )
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f"<div><b>reader{index}</b><p>{generate_text(f'chat{index}', 70)}.</p></div>"
    for index in range(6)
)
OPENING, REST = BODY.replace("</p>", "</p>|", 1).split("|")
NOTICE = f"{generate_text('notice', 14)}."

LAYOUTS = {
    "landmarks": f"<header><h1>Site</h1><nav>{LINKS}</nav></header><main><article>{H1}{BODY}</article>"
    f"<section>{COMMENTS_HTML}</section></main><aside><p>{NOTICE}</aside><footer>{NOTICE}</footer>",
    "classes": f"<div class='cookie-notice'><p>{NOTICE}</div><div id=topMenu>{LINKS}</div><div class='post'>{H1}"
    f"<div class='post-content'>{BODY}</div></div><div id='comments'>{COMMENTS_HTML}</div>",
    "furniture inside": f"<article><header>{H1}<span>by someone</span></header><div class=share>Share it</div>{BODY}"
    f"<div class='ad'>{NOTICE}</div>{LINKS}<form><p>{NOTICE}<button>Go</button></form>"
    f"<section class='comments'><article>{COMMENTS_HTML}</article></section></article>",
    "wrapped": f"<form><div class='sidebar-layout'><div>{LINKS}</div><div class=content>{H1}{BODY}</div></div></form>",
    "unmarked": f"<div>{LINKS}</div><div>{H1}{BODY}</div><div><div>{NOTICE}</div>{LINKS}</div>",
    "unmarked comments": f"<div><h1><a href='/'>Site</a></h1>{LINKS}</div><div><div class=x1>{H1}{BODY}</div>"
    f"<div class=x2>{COMMENTS_HTML}</div><div class=x3><p>{NOTICE}</div></div>",
    "unmarked sections": f"<div>{LINKS}</div><div><div>{H1}</div>{BODY.replace('p>', 'div>')}</div><p>{NOTICE}",
    "table": f"<TABLE><TR><TD>{LINKS}<TD>{H1}{'<BR><BR>'.join(PARAGRAPHS)}<TR><TD>&copy; Site</TABLE>",
    "unclosed": f"<nav>{LINKS}</nav><article>{H1}"
    + "".join(f"<p><b>{text}" for text in PARAGRAPHS),
    "flat": f"{LINKS}{H1}{BODY}<div>&copy; Site. All rights reserved.</div>",
    "cut up by an advert": f"<main>{H1}<div class=content>{OPENING}</div><div class=ad>{NOTICE}</div>"
    f"<div class=content>{REST}</div></main>",
    "intro apart": f"<div class=post>{H1}<div class=post-intro>{OPENING}</div><div class=post-body>{REST}</div>"
    f"<div class=post-more><p>{NOTICE}</p>{LINKS}</div></div>",
    "unmarked parts": f"<div>{LINKS}</div><div>{H1}<div><div>{OPENING}</div><div>{REST}</div></div></div><p>{NOTICE}",
    "sections": f"{LINKS}<section>{H1}{OPENING}</section><section>{REST}</section><section>{COMMENTS_HTML}</section>",
    "wrapped, beside long comments": f"<div class=layout-sidebar><article>{H1}{BODY}</article><aside>{NOTICE}</aside>"
    f"</div><div id=comments><h1>Comments</h1><article>{COMMENTS_HTML}</article></div>",
    "article with a furniture word": f"<article class='comments-open'>{H1}{BODY}</article><div>{COMMENTS_HTML}</div>",
    "form without h1": f"<form>{LINKS}<article><h2>{TITLE}</h2>{BODY}</article></form>",
    "lesser headline": f"<header><h1>Site</h1></header><article><header><h2>{TITLE}</h2></header>{BODY}</article>",
    "headed comments": f"<article>{H1}{BODY}<section><div><h3>6 Comments</h3></div>{COMMENTS_HTML}</section></article>",
    "inline adverts": f"<article>{H1}<span class=ad>{NOTICE}</span>{OPENING}<ins class=adsbygoogle><div>{NOTICE}</div>"
    f"</ins>{REST}<p style='Visibility : hidden'>{NOTICE}</article>",
}


@pytest.fixture(scope="module")
def trained(spark):
    return fit_classifier(
        queries.read_table(spark, get_sample_folder("sf0.01"), "pages")
    )


@pytest.mark.parametrize("seed", range(20))
def test_min_cut_matches_minimum_cost_labelling(seed):
    rng = random.Random(seed)
    terminal_weights = [rng.randint(-9, 9) for _ in range(9)]
    edges = [
        (a, b, rng.randint(0, 5))
        for a, b in combinations(range(9), 2)
        if rng.random() < 0.3
    ]

    def compute_cost(labels):
        unary_cost = sum(
            abs(weight)
            for weight, label in zip(terminal_weights, labels)
            if (weight > 0) != label
        )
        return unary_cost + sum(
            capacity for a, b, capacity in edges if labels[a] != labels[b]
        ), sum(labels)

    assert tuple(find_source_side(terminal_weights, edges)) == min(
        product((False, True), repeat=9), key=compute_cost
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts_unseen_in_training(trained, layout):
    page = f"<!DOCTYPE html><html>{HEAD}<body class='has-sidebar'>{LAYOUTS[layout]}"
    assert trained != BlockClassifier()
    assert BlockClassifier().main_text(page) == trained.main_text(page) == ARTICLE


def test_ambiguous_block_gets_label_of_neighbours():
    link = "<p><a href='/source'>source</a></p>"
    assert "source" in BlockClassifier().main_text(
        f"<article>{BODY}{link}{BODY}</article>"
    )
    assert "source" not in BlockClassifier().main_text(
        f"<article>{BODY}{link * 3}</article>"
    )


def test_keeps_article_content_with_boilerplate_keywords():
    page = f"<article>{H1}{BODY}<h2>Comments</h2><pre><span class=comment># why</span></pre>{BODY}</article>"
    assert BlockClassifier().main_text(page) == "\n".join(
        [ARTICLE, "Comments", "# why", *PARAGRAPHS]
    )


def test_text_is_unescaped_and_normalized():
    page = "<article><p title='a>b'> x&amp;lt;y\n <i>&eacute;</i>t&#233; <!-- <p> --> 1 < 2<span hidden>no</span></p>"
    assert BlockClassifier().main_text(page) == "x&lt;y été 1 < 2"


def test_edge_case_pages(spark):
    paragraphs = [f"{generate_text(seed, 12)}." for seed in range(20_000)]
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "plain words", "plain words"),
        (3, "plain words", "plain words"),
        (None, f"<nav>{LINKS}</nav><article></article><footer>{NOTICE}</footer>", ""),
        (4, "<div>" * 20_000 + "deep <a href='", "deep"),
        (5, "<p>".join(["<main>", *paragraphs]), "\n".join(paragraphs)),
    ]
    pages = frame(
        spark, [case[:2] for case in cases], "page_id long, html string"
    ).withColumn("text", lit("old"))
    assert rows(extract_text(pages)) == rows(
        frame(spark, [case[::2] for case in cases], "page_id long, text string")
    )
    assert (
        fit_classifier(pages.limit(0)) == BlockClassifier()
        and extract_text(pages.limit(0)).count() == 0
    )


def test_extracts_exact_article_text_from_sample_pages(spark):
    folder = get_sample_folder("sf0.01")
    article = regexp_extract("html", "(?s)<article>(.*)</article>", 1)
    pages = queries.extract_page_texts(spark, folder).join(
        queries.read_table(spark, folder, "pages"), "page_id"
    )
    for text, inner_html in rows(pages.select("text", article)):
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", inner_html)
        )
        assert text == "\n".join(filter(None, blocks))
