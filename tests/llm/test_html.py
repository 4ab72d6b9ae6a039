"""Test HTML parsing, decoding and main-text extraction on layouts unseen in training. All pages are synthetic."""

import html
import random
import re
from itertools import product

import numpy as np
import pytest

from rulesieve.functions.literals import create_literal_df
from rulesieve.llm import queries
from rulesieve.llm.html import dom, extraction
from rulesieve.llm.html.boosting import fit_trees
from tests.helpers import read_records
from tests.llm.corpora import (
    preserves_extra_columns,
    generate_prose,
    with_clashing_columns,
)

PAGE_SCHEMA = "page_id bigint, url string, html string"


def generate_line(seed, n_words=40):
    return " ".join(generate_prose(seed, n_words).split())


TITLE = generate_line("title", 6)
FIRST = generate_line(1, 70)
SECOND = generate_line(2, 4)
THIRD = generate_line(3, 45)
ARTICLE_HTML = f"<p>{FIRST}</p><p>{SECOND}</p><p>{THIRD}</p>"
LINKS_HTML = (
    "<ul>"
    + "".join(
        f'<li><a href="/{number}">{generate_line(number, 2)}</a></li>'
        for number in range(10, 16)
    )
    + "</ul>"
)
COMMENTS_HTML = "".join(
    f'<div class="comment"><b>{generate_line(n, 1)}</b><p>{generate_line(n, 90)}</p></div>'
    for n in range(20, 24)
)
LAYOUTS = {
    "semantic": f"""<header><h1><a href=/>Site</a></h1><p>{generate_line(30, 8)}</p></header><nav>{LINKS_HTML}</nav>
        <main><article><header><h1>{TITLE}</h1></header>{ARTICLE_HTML}</article>
        <section id=comments><h2>Comments</h2><article><p>{generate_line(31, 120)}</p></article></section></main>
        <aside><p>{generate_line(32, 80)}</p></aside><footer>{generate_line(33)}</footer>""",
    "named": f"""<div class="cookie-banner">{generate_line(34)}<button>OK</button></div><div id=topNav>{LINKS_HTML}</div>
        <div class="page has-sidebar"><div class=post><h1>{TITLE}</h1><div class="entry-content">{ARTICLE_HTML}</div></div>
        <div class=sidebar><p>{generate_line(35, 70)}</p>{LINKS_HTML}</div><div class=comments>{COMMENTS_HTML}</div></div>
        <div id=footer>{generate_line(36)}</div>""",
    "chrome inside": f"""<article><h1>{TITLE}</h1><p>{FIRST}</p><div class=ad>{generate_line(37)}</div><p>{SECOND}</p>
        <form><p>{generate_line(38, 12)}</p><input name=mail></form><p>{THIRD}</p><div class=share>{LINKS_HTML}</div>
        <section class=comments>{COMMENTS_HTML}</section></article>""",
    "table": f"""<table><tr><td>{LINKS_HTML}<td><h1>{TITLE}</h1>{FIRST}<br>{SECOND}<br><br>{THIRD}</table>
        <div class=copyright>{generate_line(39, 9)}</div>""",
    "nameless": f"""<div class=x1>{LINKS_HTML}</div><div class=x2><div class=x3><h1>{TITLE}</h1>{ARTICLE_HTML}</div>
        <div class=x4><h3>{generate_line(40, 2)}</h3>{LINKS_HTML}</div></div><div class=x5>{generate_line(41, 12)}</div>""",
    "all in a form": f"""<form><div class=topnav>{LINKS_HTML}</div><div id=maincontent><h2>{TITLE}</h2>{ARTICLE_HTML}</div>
        <div class=commentlist><p>{generate_line(42, 90)}</p></div></form>""",
    "bare": f"<h1>{TITLE}</h1>{ARTICLE_HTML}",
}


@pytest.fixture(scope="module")
def model(spark, small_dir):
    return extraction.fit_extractor(
        extraction.generate_self_labelled_examples(
            queries.read(spark, small_dir, "pages")
        )
    )


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;lt; b&#33; &eacute;\n\t c<i>d</i> </p>", ["a &lt; b! é cd"]),
        (
            "<p><b>one<br><p>two<ul><li>x<li>y</ul>tail &copy",
            ["one", "two", "x", "y", "tail ©"],
        ),
        (
            '<title>t</title><script>"</p><p>no"</script><style>p{}</style><!-- <p>no --><p>yes',
            ["yes"],
        ),
        (
            '<div hidden><p>no</p></div><p style="display: none">no<p>yes <button>no</button>',
            ["yes"],
        ),
        ("</div></b>a < b<![odd]><p>cut <a href='", ["a < b", "cut"]),
        ("<div>" * 5_000 + "deep", ["deep"]),
    ],
    ids=["references", "unclosed", "raw text", "hidden", "broken", "deep"],
)
def test_parses_text_blocks(page, blocks):
    assert [node.text for node in dom.parse(page) if node.text] == blocks


def test_decode_finds_best_consistent_labelling():
    nodes = dom.parse("<div><p>a</p>b<ul><li>c<li>d</ul></div>e")
    rng = random.Random(0)

    def is_consistent(keep_mask):
        parents_of_kept = {
            node.parent for i, node in enumerate(nodes) if i and keep_mask[i]
        }
        return parents_of_kept == {
            i for i, node in enumerate(nodes) if keep_mask[i] and not node.text
        }

    candidates = [
        list(keep_mask)
        for keep_mask in product([False, True], repeat=len(nodes))
        if is_consistent(keep_mask)
    ]
    for _ in range(300):
        log_odds = [rng.gauss(0, 2) for _ in nodes]
        assert (
            extraction.decode(nodes, log_odds)
            == candidates[(np.array(candidates) @ log_odds).argmax()]
        )


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).random((5, 6_000), np.float32)
    labels = (features[0] > 0.5) ^ (features[3] > 0.3)
    trees = fit_trees(
        features[:, :5_000].copy(), labels[:5_000], trees=80, depth=3, rate=0.3, seed=0
    )
    assert ((trees.log_odds(features[:, 5_000:]) > 0) == labels[5_000:]).mean() > 0.95


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(model, layout):
    assert extraction.extract_main_texts([LAYOUTS[layout]], model) == [
        "\n".join([TITLE, FIRST, SECOND, THIRD])
    ]


def test_query_returns_article_element_text(spark, medium_dir):
    expected = {}
    for page in read_records(medium_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[
            1
        ].replace("<b>", "")
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("</?(?:p|h1|br)>", article)
        )
        expected[page["page_id"], page["url"]] = "\n".join(filter(None, blocks))
    extracted = queries.page_main_texts(spark, medium_dir).collect()
    assert {(row.page_id, row.url): row.text for row in extracted} == expected
    assert all(row.n_chars == len(row.text) for row in extracted)


def test_learns_custom_layout_from_labelled_pages(spark):
    records = [
        (
            f"<article>{generate_line(n)}</article><footer>{generate_line(-n)}</footer>",
            generate_line(-n),
        )
        for n in range(1, 60)
    ]
    labelled_df = create_literal_df(
        spark, [*records[1:], (None, "x"), ("<p>x", None)], "html string, text string"
    )
    model = extraction.fit_extractor(extraction.sample_labelled_examples(labelled_df))
    assert extraction.extract_main_texts([records[0][0]], model) == [records[0][1]]


def test_handles_edge_cases_and_clashing_columns(spark, model, as_if_large):
    blocks = [generate_line(seed) for seed in range(4_000)]
    long_html = "<nav>menu</nav><article>" + "".join(
        f"<p>{block}</p>" for block in blocks
    )
    short_record = (5, "u", "<article><p>😀 ok</p></article>")
    records = [
        (1, "u", None),
        (2, None, ""),
        (None, "u", "<html><script>x</script>"),
        (4, "u", long_html),
        short_record,
        short_record,
    ]
    pages_df = with_clashing_columns(
        create_literal_df(spark, records, PAGE_SCHEMA), "text"
    )
    extracted = extraction.extract(pages_df, model).collect()
    assert [row.text for row in extracted] == [
        "",
        "",
        "",
        "\n".join(blocks),
        "😀 ok",
        "😀 ok",
    ]
    assert extracted[-1].n_chars == 4
    assert preserves_extra_columns(extracted)


def test_boilerplate_only_page_has_no_main_text(model):
    page = f"<nav>{LINKS_HTML}</nav><div class=ad>{generate_line(50)}</div><article></article><footer>{generate_line(51)}</footer>"
    assert extraction.extract_main_texts([page], model) == [""]


def test_handles_empty_input(spark):
    empty_df = create_literal_df(spark, [], PAGE_SCHEMA)
    model = extraction.fit_extractor(
        extraction.generate_self_labelled_examples(empty_df, layouts=5), trees=2
    )
    assert extraction.extract(empty_df, model).collect() == []
