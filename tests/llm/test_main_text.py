import html
import math
import re

import pytest

from tests.llm.corpus import random_text
from tests.support import (
    assert_same_rows,
    collect_rows,
    sample_data_dir,
    collect_column,
)
from tripmart.llm.main_text import Densities, extract_main_text
from tripmart.llm.page_tree import parse_page
from tripmart.llm.queries import page_texts
from tripmart.sources.datasets import read_table

BLOCKS = [random_text(seed, 60) for seed in range(4)]
PARAGRAPHS = "".join(f"<p>{block}</p>" for block in BLOCKS)
ARTICLE = " ".join(BLOCKS)
LINKS = "".join(f'<li><a href="/{i}">{random_text(i, 3)}</a>' for i in range(12))
COMMENT_HTML = f"<p>{random_text(9, 400)}</p>"

PAGES = {
    "unmarked boxes": (
        f"<div><ul>{LINKS}</ul></div><div>{random_text(7, 12)}</div><div><h1>Title</h1>{PARAGRAPHS}</div>"
        f"<div><ul>{LINKS}</ul></div><div>{random_text(8, 9)} <a href=/>terms</a></div>",
        f"Title {ARTICLE}",
    ),
    "wordy notice": (
        f"<ul>{LINKS}</ul><div>{random_text(7, 90)}</div><div>{PARAGRAPHS}</div>",
        ARTICLE,
    ),
    "layout table": (
        f"<table><tr><td><ul>{LINKS}</ul><td>{'<br>'.join(BLOCKS)}<tr><td>(c) us</table>",
        ARTICLE,
    ),
    "marked furniture": (
        f"<header><h1>Site</h1></header><div class='cookieBar'>{COMMENT_HTML}</div><article><header><h1>Title</h1></header>"
        f"{PARAGRAPHS}<aside>{COMMENT_HTML}</aside><div><ul>{LINKS}</ul></div><form><p>Sign up</form>"
        f"<section id=comments><article>{COMMENT_HTML * 3}</article></section></article><footer>{COMMENT_HTML}</footer>",
        f"Title {ARTICLE}",
    ),
    "wrapped page": (
        f"<form><div class='page has-sidebar'><h1>Title</h1>{PARAGRAPHS}</div></form>",
        f"Title {ARTICLE}",
    ),
    "split article": (
        f"<div>{PARAGRAPHS}</div><ul>{LINKS}</ul><div>{PARAGRAPHS}</div>",
        f"{ARTICLE} {ARTICLE}",
    ),
    "markup": (
        "<title>no</title><script>if (a < b) '</p>'</script><!-- no --><![if x]><div><p> A&amp;B&nbsp;&#x1F600;\n\t"
        "un<b>bro</b>ken <a href=/>link</a><p hidden>no<p>1 < 2<br>three</i></div>",
        "A&B\xa0😀 unbroken link 1 < 2 three",
    ),
    "deep nesting": ("<div>" * 20_000 + "deep", "deep"),
    "endless tag": ("<p>before" + "<a " * 100_000, "before"),
    "endless number": (f"<p title='a>b'>&#{'9' * 5000};", "\N{REPLACEMENT CHARACTER}"),
    "plain text": ("just\nwords", "just words"),
    "only a menu": (f"<nav>{LINKS}</nav>", ""),
    "empty": ("", ""),
    "null": (None, ""),
}

HEADLINE = "<h1>A title</h1>"
LEAD = f"<p>{random_text(20, 15)}</p>"
ITEMS = "".join(f"<li>{random_text(seed, 20)}</li>" for seed in range(40))
# Common article layouts with no boilerplate: all of their text should be extracted.
LAYOUTS = {
    "uneven sections": f"<main>{HEADLINE}<section>{LEAD}</section><section>{PARAGRAPHS * 2}</section>"
    f"<section><h2>End</h2>{LEAD}</section></main>",
    "lead and body": f"<div>{HEADLINE}{LEAD}<div>{PARAGRAPHS * 2}</div></div>",
    "wrapped headline": f"<div><div>{HEADLINE}</div>{LEAD}<div>{PARAGRAPHS * 2}</div>{LEAD}</div>",
    "long list": f"<div>{HEADLINE}{LEAD * 2}<ul>{ITEMS}</ul></div>",
    "bare long list": f"{HEADLINE}{LEAD * 2}<ul>{ITEMS}</ul>",
    "sections named like furniture": f"<article>{HEADLINE}{PARAGRAPHS}<section id='related-work'>{LEAD}</section>"
    f"<div id='social-impact'><h2 id='advertising'>Impact</h2>{LEAD}</div></article>",
    "open for comments": f"{HEADLINE}<article class='post comments-open'>{PARAGRAPHS}</article>",
    "body named like furniture": f"{HEADLINE}<div class='story social'>{PARAGRAPHS}</div>",
    "page in a form": f"<form><h2>A title</h2>{PARAGRAPHS}</form>",
}


def strip_markup(page):
    return " ".join(html.unescape(re.sub("<[^>]*>", " ", page)).split())


@pytest.mark.parametrize("name", LAYOUTS)
def test_extracts_full_article_with_or_without_boilerplate(frame, name):
    article = LAYOUTS[name]
    with_boilerplate = f"<div><ul>{LINKS}</ul></div><div class=ad>{LEAD}</div>{article}<div>(c) us</div><footer>{LEAD}</footer>"
    with_comments = f"{article}<section class='reader-comments-list'><h2>Replies</h2>{COMMENT_HTML}</section>"
    result_df = extract_main_text(
        frame("html string", article, with_boilerplate, with_comments)
    )
    assert collect_column(result_df, "text") == [strip_markup(article)] * 3


@pytest.mark.parametrize(
    "page",
    [PAGES["unmarked boxes"][0], PAGES["layout table"][0], *LAYOUTS.values()],
    ids=len,
)
def test_densities_and_main_content_node_match_recursive_reference(page):
    nodes = parse_page(page)
    children = [
        [i for i, node in enumerate(nodes) if node.parent == index]
        for index in range(len(nodes))
    ]

    def get_descendants(index):
        return [
            i for child in children[index] for i in (child, *get_descendants(child))
        ]

    def is_inside_link(index):
        return index > 0 and (
            nodes[index].is_link or is_inside_link(nodes[index].parent)
        )

    def count_chars(index, links_only=False):
        return sum(
            len(nodes[i].text.strip())
            for i in (index, *get_descendants(index))
            if is_inside_link(i) or not links_only
        )

    def compute_density(index):
        n_chars = count_chars(index)
        n_link_chars = count_chars(index, True)
        n_tags = max(sum(bool(nodes[i].tag) for i in get_descendants(index)), 1)
        n_links = max(sum(nodes[i].is_link for i in get_descendants(index)), 1)
        page_link_ratio = max(count_chars(0, True), 1) / count_chars(0)
        log_base = max(
            math.log(
                n_chars / max(n_chars - n_link_chars, 1) * n_link_chars
                + page_link_ratio * n_chars
                + math.e
            ),
            math.e,
        )
        return n_chars and n_chars / n_tags * math.log(
            n_chars / max(n_link_chars, 1) * n_tags / n_links, log_base
        )

    actual = Densities(nodes, [1] * len(nodes))
    density_sums = [
        sum(map(compute_density, child_indices)) for child_indices in children
    ]
    assert actual.density == pytest.approx(
        list(map(compute_density, range(len(nodes))))
    ) and actual.sums == pytest.approx(density_sums)
    container_sums = [
        total
        for total, node in zip(density_sums, nodes)
        if node.tag not in ("", "a", "p", "li", "h1", "h2")
    ]
    assert density_sums[actual.heart] == max(container_sums)


@pytest.mark.parametrize("name", PAGES)
def test_extracts_main_text(frame, name):
    page, expected = PAGES[name]
    assert collect_rows(
        extract_main_text(frame("html string", page)).select("text", "n_chars")
    ) == [(expected, len(expected))]


def test_extracts_articles_from_sample_pages(spark):
    def extract_article_text(page):
        return strip_markup(re.search("(?s)<article>(.*)</article>", page)[1])

    pages = collect_rows(
        read_table(spark, sample_data_dir("sf0.01"), "pages").select("page_id", "html")
    )
    result_df = page_texts(spark, sample_data_dir("sf0.01")).select("page_id", "text")
    assert_same_rows(
        result_df, [(page_id, extract_article_text(page)) for page_id, page in pages]
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(frame):
    schema = "page_id bigint, html string, text int, n_chars string"
    assert collect_column(
        extract_main_text(frame(schema, *[(None, "<p>a", 1, "x")] * 2)), "text"
    ) == ["a", "a"]
    assert extract_main_text(frame(schema)).count() == 0
