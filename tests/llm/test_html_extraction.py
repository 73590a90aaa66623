import re
from html import unescape

import numpy as np
import pytest

from orderlake.llm import queries
from orderlake.llm.dom_features import Forest
from orderlake.llm.html_extraction import extract_main_text, fit_extractor
from tests.llm.corpora import LONG_TEXT, sort_nulls_last, create_pages_df, generate_text
from tests.support import read_rows, collect_sorted_tuples

# Synthetic page templates. The last two have no semantic tags, roles or class names to identify their sections.
LAYOUTS = (
    """<header><h1>{0}</h1><nav>{menu}</nav></header>
    <main><article><header>{title}</header>{first}<aside>{1}</aside>{rest}<footer>{2}</footer></article>
    <section id=comments><article><p>{long}</article></section></main><footer>{3}</footer>""",
    """<div id=top class=menu>{menu}</div><div class='page has-sidebar'><div class='sideBar'><p>{long}</div>
    <div class=post>{title}<div class=entry-content>{first}<div class='ad slot'>{1}</div>{rest}</div>
    <div class=comment-content>{2}</div></div></div><div class=cookie-notice>{3}</div>""",
    """<form><div role=navigation>{menu}</div>
    <div role=main>{title}{first}<p hidden>{0}</p>{rest}<div>{menu}</div></div></form>""",
    "<table><tr><td>{menu}<td>{title}{first}{rest}<td>{0}<tr><td>{1}</table>",
    """<div class=x1>{menu}</div><div class=x2>{0}</div>
    <div class=x3><div>{title}{first}{rest}</div><div>{menu}</div></div><div>{1}</div>""",
)


def generate_page(seed: int, layout: str) -> tuple[str, str]:
    blocks = [
        generate_text(seed, 5),
        *[
            generate_text(100 * seed + i, 3 + (seed * 7 + i * 31) % 70)
            for i in range(3 + seed % 4)
        ],
    ]
    menu = (
        "<ul>"
        + "".join(
            f"<li><a href='/a>b'>{word}</a>"
            for word in generate_text(seed + 1, 5).split()
        )
        + "</ul>"
    )
    parts = {
        "title": f"<h1>{blocks[0]}</h1>",
        "first": f"<p>{blocks[1]}</p>",
        "rest": "<p>" + "<p>".join(blocks[2:]),
    }
    html = layout.format(
        *[generate_text(seed + i, 9) for i in range(2, 6)],
        menu=menu,
        long=generate_text(seed + 7, 150),
        **parts,
    )
    return f"<html><head><title>{blocks[0]}</title><body>{html}", "\n\n".join(blocks)


def generate_pages(layouts, seeds) -> list[tuple]:
    return [
        (seed, None, *generate_page(seed, layouts[seed % len(layouts)]))
        for seed in seeds
    ]


def compute_extraction_accuracy(spark, rows, trees) -> float:
    extracted_texts = dict(
        collect_sorted_tuples(
            extract_main_text(create_pages_df(spark, rows), trees), "page_id", "text"
        )
    )
    return np.mean([extracted_texts[page_id] == text for page_id, _, _, text in rows])


@pytest.fixture(scope="module")
def trees(spark):
    return fit_extractor(create_pages_df(spark, generate_pages(LAYOUTS, range(1, 101))))


@pytest.mark.parametrize("layout", range(len(LAYOUTS)))
def test_extracts_exact_article_text_from_unseen_pages(spark, trees, layout):
    assert (
        compute_extraction_accuracy(
            spark, generate_pages([LAYOUTS[layout]], range(200, 240)), trees
        )
        == 1
    )


def test_generalizes_to_pages_without_semantic_markup(spark):
    trees = fit_extractor(
        create_pages_df(spark, generate_pages(LAYOUTS[:3], range(1, 61)))
    )
    assert (
        compute_extraction_accuracy(
            spark, generate_pages(LAYOUTS[3:], range(200, 240)), trees
        )
        >= 0.9
    )


def test_main_text_labels_override_markup(spark):
    misleading_layouts = [
        "<article>{0}</article><div class=sidebar>{first}{rest}</div><footer>{long}</footer>"
    ]
    rows = [
        (*row[:3], row[3].partition("\n\n")[2])
        for row in generate_pages(misleading_layouts, range(1, 61))
    ]
    assert (
        compute_extraction_accuracy(
            spark,
            rows[40:],
            fit_extractor(create_pages_df(spark, rows[:40]), main_text="text"),
        )
        == 1
    )


def test_handles_edge_cases_and_malformed_html(spark):
    expected_by_html = {
        None: "",
        "": "",
        "<nav><a>Home</a></nav><!-- <p>never closed": "",
        "bare text": "bare text",
        "<p>a &amp;lt; b&nbsp;&#x1F44D;\n<b>c</b><i>d</i><br>e<br> <br>f": "a &lt; b 👍 cd e\n\nf",
        "<p>f < g<script>'</p>'</SCRIPT >h": "f < gh",
        "<article><p>one <span class=ad>buy</span> two</p><![if x]><ul><li>3<li>4</ul>": "one two\n\n3\n\n4",
        "<article></b></div>&#" + "0" * 5000 + "53;<a": "5",
        "<div><div>One.</div><div>And two.</div></div><div class=x>Else</div>": "One.\n\nAnd two.",
        "<div>" * 5000 + "deep": "deep",
        f"<article><p>{LONG_TEXT}" + "<p>More." * 3000: LONG_TEXT + "\n\nMore." * 3000,
    }
    pages_df = create_pages_df(
        spark,
        [(page_id or None, None, html) for page_id, html in enumerate(expected_by_html)]
        * 2,
    )
    expected = [
        (page_id or None, None, text, len(text))
        for page_id, text in enumerate(expected_by_html.values())
    ] * 2
    assert collect_sorted_tuples(
        extract_main_text(pages_df, fit_extractor(pages_df))
    ) == sort_nulls_last(expected)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(
            extract_main_text(
                create_pages_df(spark, []), fit_extractor(create_pages_df(spark, []))
            )
        )
        == []
    )


def test_decode_finds_optimal_selection_that_includes_all_ancestors():
    forest = Forest(["<div><p>a<p>b</div><div>c<p>d</div>"])
    selections = (
        np.arange(1 << len(forest.nodes))[:, None] >> forest.number & 1
    ).astype(bool)
    valid_selections = selections[
        (selections <= selections[:, forest.parent]).all(axis=1)
    ]
    for margins in np.random.default_rng(0).normal(size=(100, len(forest.nodes))):
        assert (
            forest.decode(margins)
            == valid_selections[(valid_selections @ margins).argmax()]
        ).all()


def test_sample_main_text_matches_article_element(spark, sample_dir):
    def extract_article_text(html: str) -> str:
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", html, re.DOTALL)[1]
        )
        return "\n\n".join(
            filter(
                None,
                (
                    " ".join(unescape(re.sub("<br?>", " ", block)).split())
                    for block in blocks
                ),
            )
        )

    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_rows(sample_dir, "pages")
    ]
    assert collect_sorted_tuples(
        queries.main_text(spark, sample_dir), "page_id", "url", "text"
    ) == sorted(expected)
