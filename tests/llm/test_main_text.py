"""Tests for main text extraction. The pages in this file, including the malformed ones, are synthetic."""

from __future__ import annotations

import html
import re
from random import Random

import pytest

from minutebook.llm import jobs, style_tree
from minutebook.llm.html_tree import Page
from minutebook.llm.style_tree import (
    NodeStats,
    PruningConfig,
    build_style_trees,
    extract_main_text,
    prune_page,
)
from tests.llm.texts import column, corpus_frame, collect_sorted, random_prose
from tests.rows import read_rows, collect_tuples

SINGLE_PAGE_CASES = [
    ("", ""),
    ("just  text, 1 < 2", "just text, 1 < 2"),
    (
        "<P>a &amp;amp; b&nbsp;&#x1F600;<b>c</b>d<br>e<p title='x>y'>f\n g",
        "a &amp; b 😀cd\ne\nf g",
    ),
    (
        "<title>t</title><script>x='</p><p>'</script><!-- <p>no --><style>p{}</style></div>a<script>open",
        "a",
    ),
    (
        "<ul><li>one<li>two</ul><table><tr><td>a<td>b<tr><td>c</table>after",
        "one\ntwo\na\nb\nc\nafter",
    ),
    (
        "<form><div class='with-sidebar'><h1>Title</h1><p>Body</p><aside>Side</aside></div></form>",
        "Title\nBody",
    ),
    ("<div>" * 5_000 + "deep", "deep"),
    (
        "<nav>Home</nav><div class='ad'>Buy</div><article></article><footer>Legal</footer>",
        "",
    ),
    (
        "<header><h1>Site</h1></header><div class='cookie-notice'>Cookies</div><form><div class='has-sidebar'><main>"
        "<article><header><h1>Title</h1></header><p>Body with <a href='/x'>a long link</a></p><p hidden>No</p>"
        "<div class='ad'>Buy</div><h2 id='related-work'>Related work</h2><section id='comments'><article><p>First!</p>"
        "</article></section></article><div>Teaser</div></main><aside>Side</aside></div></form><footer>Legal</footer>",
        "Title\nBody with a long link\nRelated work",
    ),
    (
        "<div><a href='/'>Home</a> | <a href='/b'>About</a></div>"
        "<div><h1>Title</h1><p>Long body</p></div><div>Bye</div>",
        "Title\nLong body",
    ),
]


@pytest.mark.parametrize(
    "page, expected", SINGLE_PAGE_CASES, ids=range(len(SINGLE_PAGE_CASES))
)
def test_prunes_page_without_host_statistics(page, expected):
    parsed = Page(page)
    assert (
        prune_page(parsed, [NodeStats()] * len(parsed.elements), PruningConfig())
        == expected
    )


@pytest.mark.parametrize("trust_markup, broadcast_bytes", [(False, 0), (True, 1 << 20)])
def test_entropy_detects_boilerplate_without_semantic_markup(
    spark, monkeypatch, trust_markup, broadcast_bytes
):
    monkeypatch.setattr(style_tree, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng, pages, articles = Random(1), [], []
    for host, n_pages in (("small.example", 3), ("large.example", 60)):
        tagline, footer, sidebar = (
            random_prose(rng, n_words) for n_words in (6, 40, 60)
        )
        ads = [random_prose(rng, 25) for _ in range(1 + n_pages // 30)]
        for i in range(n_pages):
            blocks = [
                random_prose(rng, rng.randint(8, 60)) for _ in range(rng.randint(2, 5))
            ]
            body = "".join(f"<p>{block}</p>" for block in blocks)
            parts = [
                tagline,
                body,
                rng.choice(ads),
                f"<p>{sidebar}</p><div>{random_prose(rng, 3)}</div>",
                f"{footer} {i}",
            ]
            pages.append(
                (
                    len(pages),
                    f"https://{host}/{i}",
                    "".join(f"<div>{part}</div>" for part in parts),
                )
            )
            articles.append("\n".join(blocks))
    extracted_df = extract_main_text(
        corpus_frame(spark, "pages", pages), PruningConfig(trust_markup=trust_markup)
    )
    assert column(extracted_df, "text", "page_id") == articles


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_removes_small_section_boilerplate_regardless_of_host_size(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(style_tree, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = Random(2)
    notice = random_prose(rng, 20)
    bodies = [random_prose(rng, 60) for _ in range(10)]
    section = [
        f"<article><p>{body}</p><div>{notice}</div></article>" for body in bodies
    ]
    pages = [
        (f"https://{host}.example/", page)
        for host in ("small", "large", "large")
        for page in section
    ]
    pages += [
        ("https://large.example/", f"<p>{random_prose(rng, 5)}</p>")
        for _ in range(5_000)
    ]
    extracted_df = extract_main_text(
        corpus_frame(
            spark, "pages", [(page_id, *page) for page_id, page in enumerate(pages)]
        )
    )
    assert column(extracted_df, "text", "page_id")[:30] == bodies * 3


def test_node_redundancy_is_one_minus_entropy(spark):
    htmls = [
        f"<h1>same</h1><h2>{subheading}</h2><p>{body}"
        for subheading, body in zip("abab", "wxyz")
    ]
    pages = [
        (page_id, "http://A.example:80/", page) for page_id, page in enumerate(htmls)
    ]
    nodes = build_style_trees(corpus_frame(spark, "pages", pages))
    assert collect_tuples(nodes, *NodeStats._fields[:4]) == [
        (4, 1.0, 0, 0.0),
        (4, 1.0, 4, 0.0),
        (4, 1.0, 4, 0.5),
        (4, 1.0, 4, 1.0),
    ]


def test_extracts_article_from_duplicate_pages_and_pages_without_host(spark):
    page = "<nav>Home</nav><article><h1>Title</h1><p>Body</p></article><div class='ad'>{}</div>"
    rows = [
        (1, "https://copies.example/", page.format(ad))
        for ad in "abcdefghijklmnopqrstuvwxyzaa"
    ]
    rows += [
        (2, None, page),
        (3, "no host", page),
        (None, "https://copies.example/", None),
    ]
    actual = collect_tuples(
        extract_main_text(corpus_frame(spark, "pages", rows)), "page_id", "text"
    )
    assert actual == [
        (None, ""),
        *((page_id, "Title\nBody") for page_id, _, _ in rows[:-1]),
    ]


def test_keeps_heavily_duplicated_body_when_headline_varies():
    body_stats = NodeStats(99, 1.0, 99, 1.0, 900)
    headline_stats = NodeStats(99, 1.0, 99, 0.0, 40)
    page = Page("<article><h1>Title</h1><p>Body</p></article>")
    assert (
        prune_page(
            page,
            [NodeStats(), NodeStats(), headline_stats, body_stats],
            PruningConfig(),
        )
        == "Title\nBody"
    )


def article_of(page: dict) -> str:
    article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
    blocks = (
        " ".join(html.unescape(block).split()) for block in re.split("<[^>]*>", article)
    )
    return "\n".join(filter(None, blocks))


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    pages = sorted(read_rows(sample_dir, "pages"), key=lambda page: page["page_id"])
    for row, page in zip(
        collect_sorted(jobs.main_text(spark, sample_dir), "page_id"), pages, strict=True
    ):
        assert (row["url"], row["text"], row["n_chars"]) == (
            page["url"],
            article_of(page),
            len(article_of(page)),
        )


def test_style_trees_extract_articles_when_all_containers_are_plain_divs(
    spark, large_dir
):
    pages = sorted(read_rows(large_dir, "pages"), key=lambda page: page["page_id"])
    container_pattern = re.compile("<(/?)(?:nav|article|footer|div)[^>]*>")
    plain_pages = [
        (page["page_id"], page["url"], container_pattern.sub(r"<\1div>", page["html"]))
        for page in pages
    ]
    extracted_df = extract_main_text(corpus_frame(spark, "pages", plain_pages))
    assert column(extracted_df, "text", "page_id") == list(map(article_of, pages))
