"""Tests for main content extraction from HTML. All pages are synthetic."""

import html
import random
import re

import pytest

from ratecraft.llm import html_extraction, queries
from ratecraft.llm.html_extraction import (
    find_best_region,
    learn_weights,
    extract_page_text,
)
from ratecraft.llm.tables import read_table
from tests.llm.corpus import generate_text, read_rows, with_conflicting_columns
from tests.support import assert_same_rows, make_df

LABELLED_SCHEMA = "html string, text string"
BLOCKS = ["Short title", generate_text(1, 60), generate_text(2, 45), "The end."]
BODY = "<h1>{}</h1><p>{}</p><p>{}<p>{}</p>".format(*BLOCKS)
MENU = "<ul>" + "<li><a href='/x?a>b'>Go to page</a>" * 6 + "</ul>"
REPLY = f"<div><b>Reader</b><p>{generate_text(3, 30)}</p></div>"
LAYOUTS = {
    "marked": f"<header>Site</header><nav>{MENU}</nav><main><article>{BODY}<footer>Tags</footer>"
    f"</article><section>{REPLY * 9}</section></main><aside>{generate_text(4, 300)}</aside>",
    "named": f"<div id=cookieNotice>{generate_text(5, 40)}</div><div class='page with-sidebar'><div>{BODY}"
    f"</div><div class=sidebar><p>{generate_text(6, 50)}</div></div><div id='comments'>{REPLY * 2}</div>",
    "anonymous": f"<div>{MENU}</div><div>{generate_text(7, 12)}</div><div><div>{BODY}</div></div>"
    f"<div>{REPLY * 3}</div><div>All rights reserved</div>",
    "table": f"<form><table><tr><td>{MENU}<td>{BODY}<td>Buy now<tr><td>Contact</table></form>",
    "interrupted": "<article><header><h1>{}</h1></header><div><p>{}</p></div>"
    "<div class=ad>Buy</div><script>'</p>'</script>"
    "<p>{}<form>Mail <input></form><p>{}</article>".format(*BLOCKS),
    "wrapped": f"<div class=sidebar-layout><div>{BODY}</div><div class=sidebar>{REPLY}</div></div>",
    "tagged": "<article class='post tag-cookies has-comments'>"
    f"{BODY.replace('h1>', 'h2>')}</article>",
    "anchored": f"<article>{BODY.replace('<h1>', '<h1 id=related-side-effects>')}</article>",
    "run together": f"<article><div id=cookiebar>{generate_text(8, 20)}</div>{BODY}"
    f"<ol class=commentlist><li>{REPLY}</ol></article>",
}
TEASERS = {
    "plain": f"<article><p>{generate_text(9, 5)}</p></article>",
    "card": f"<article class=card><p>{generate_text(9, 5)}</p></article>",
    "cards": f"<article class=card><h2>Read on</h2><p>{generate_text(9, 25)}</p></article>"
    * 3,
}


@pytest.fixture(scope="module", params=["learned", "priors"])
def weights(request, spark, data_dir):
    if request.param == "priors":
        return learn_weights(
            make_df(spark, [(None, "x"), ("<p>x", None)], LABELLED_SCHEMA)
        )
    return learn_weights(
        html_extraction.label_by_markup(read_table(spark, data_dir, "pages"))
    )


def test_find_best_region_returns_maximum_subarray():
    rng = random.Random(2)
    for _ in range(300):
        scores = [rng.randint(-5, 4) for _ in range(rng.randrange(12))]
        max_sum = max(
            sum(scores[start:end]) for start in range(13) for end in range(13)
        )
        assert sum(scores[index] for index in find_best_region(scores)) == max_sum


def test_only_word_and_link_weights_are_positive(weights):
    assert all(
        (value > 0) == (kind in ("word", "link"))
        for (kind, _), value in weights.items()
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_unseen_layouts(weights, layout):
    page = f"<!DOCTYPE html><html><head><title>A title</title><body>{LAYOUTS[layout]}"
    assert extract_page_text(page, weights).split("\n") == BLOCKS


@pytest.mark.parametrize("holder", ["div", "main"])
@pytest.mark.parametrize("teaser", TEASERS)
def test_prefers_main_content_over_teaser(weights, holder, teaser):
    content = f"<{holder}>{BODY}</{holder}>"
    teaser = TEASERS[teaser]
    for page in (
        content + teaser,
        teaser + content,
        f"<div role=main>{content}{teaser}</div>",
    ):
        assert extract_page_text(page, weights).split("\n") == BLOCKS


@pytest.mark.parametrize("between", ["", "<hr><div class=ad>Buy</div>"])
@pytest.mark.parametrize("lengths", [(60, 30, 10), (70,) * 9])
def test_extracts_content_split_across_article_elements(weights, between, lengths):
    lines = [generate_text(seed, num_words) for seed, num_words in enumerate(lengths)]
    page = between.join(
        f"<article class=part><p>{line}</p></article>" for line in lines
    )
    assert extract_page_text(page + TEASERS["plain"], weights).split("\n") == lines


def test_extracted_region_can_end_inside_article(weights):
    page = f"<article><div>{BODY}</div><div>{REPLY * 20}</div></article>"
    assert extract_page_text(page, weights).split("\n") == BLOCKS


@pytest.mark.parametrize("holder, depth", [("article", 1), ("div", 2)])
def test_extracts_all_individually_wrapped_paragraphs(weights, holder, depth):
    lines = [generate_text(seed, 20) for seed in range(12)]
    content = "".join(
        f"{'<div>' * depth}<p>{line}</p>{'</div>' * depth}" for line in lines
    )
    page = f"<{holder}>{content}</{holder}><div><p>All rights reserved</p></div>"
    assert extract_page_text(page, weights).split("\n") == lines


def test_many_inline_tags_do_not_truncate_article(weights):
    words = generate_text(10, 400).split()
    page = f"<article>{BODY}<pre>{' '.join(f'<i>{word}</i>' for word in words)}</pre></article>"
    assert extract_page_text(page, weights).split("\n") == [*BLOCKS, " ".join(words)]


def test_label_by_markup_ignores_teasers(spark):
    pages = [f"<{tag}>{BODY}</{tag}>{TEASERS['plain']}" for tag in ("div", "main")]
    pages_df = make_df(spark, enumerate(pages), "page_id long, html string")
    assert html_extraction.label_by_markup(pages_df).collect() == [
        (pages[1], "\n".join(BLOCKS))
    ]


def test_handles_html_entities_whitespace_and_inline_tags(weights):
    page = "<ARTICLE><p> <a href=x>A</a>\n&amp;&#x42;  <i>un</i>broken <!--x--> 1 < 2<br>&lt;p&gt;"
    assert extract_page_text(page, weights) == "A &B unbroken 1 < 2\n<p>"


def test_parses_malformed_markup_in_linear_time(weights):
    for fragment in [
        "<div>",
        "<a ",
        "<b x='",
        "<!--",
        "<script ",
        "</i>",
        "<b><p>",
        "&#" + "9" * 5000,
    ]:
        page = "<article><p>Kept</p></article>" + fragment * (100_000 // len(fragment))
        assert extract_page_text(page, weights) == "Kept"


def test_training_labels_affect_extracted_text(spark):
    def make_labelled_page(seed):
        lines = [generate_text(seed + i, 5 + i) for i in range(6)]
        return "".join(
            f"<section><p>{line}</p></section>" for line in lines
        ), "\n".join(lines)

    page, text = make_labelled_page(100)
    assert (
        extract_page_text(page, learn_weights(make_df(spark, [], LABELLED_SCHEMA)))
        != text
    )
    assert (
        extract_page_text(
            page,
            learn_weights(
                make_df(spark, map(make_labelled_page, range(20)), LABELLED_SCHEMA)
            ),
        )
        == text
    )


def test_handles_edge_case_and_long_pages(spark, weights):
    lines = [generate_text(seed, 20) for seed in range(5000)]
    cases = [
        (None, ""),
        ("", ""),
        ("<nav>x</nav>", ""),
        ("bare", "bare"),
        ("bare", "bare"),
    ]
    cases.append(("<p>".join(lines), "\n".join(lines)))
    pages_df = with_conflicting_columns(
        make_df(spark, cases, "html string, expected string"), "text"
    )
    rows = html_extraction.extract_main_text(pages_df, weights).collect()
    assert [row.text for row in rows] == [text for _, text in cases]


def test_page_texts_query_returns_each_article(spark, data_dir):
    def build_expected_row(page):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(x).split()) for x in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        return page["page_id"], page["url"], text, len(text)

    pages = read_rows(data_dir, "pages")
    assert_same_rows(
        queries.page_texts(spark, data_dir), map(build_expected_row, pages)
    )
