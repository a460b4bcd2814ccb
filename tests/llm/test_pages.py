"""Test message passing against brute-force enumeration, and text extraction on unseen pages. All pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from patronage.llm import cli, queries
from patronage.llm.pages.dom import parse_pages
from patronage.llm.pages.extraction import (
    LAYOUT_PAGES,
    SAMPLE_PAGE_BYTES,
    MainTextModel,
)
from patronage.llm.pages.layouts import generate_layout_pages
from patronage.llm.pages.tree_model import Forest, TreeModel
from tests.llm.support import with_conflicting_columns
from tests.support import (
    collect_by_key,
    collect_column_by_key,
    data_dir,
    create_df,
    write_parquet,
)

FIRST_PARAGRAPH = "The harbour wall was rebuilt over two winters, with stone from the quarry that had supplied the old one."
SECOND_PARAGRAPH = "Boats came back in spring, and the fish market opened again on the first Saturday of May."
COMMENT = (
    "I grew up there and remember the storm well, and I still think the council waited far too long. "
    * 3
)
ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}</p><p>Yes.</p><p>{SECOND_PARAGRAPH}</p>"
NAV_LINKS_HTML = "<ul><li><a href=/a>Home</a><li><a href=/b>Local news</a><li><a href=/c>Ten walks for autumn</a></ul>"
PAGES = {
    "elements": f"""<header><h1><a href=/>Gazette</a></h1><nav>{NAV_LINKS_HTML}</nav></header><main><article>{ARTICLE_HTML}</article>
        <section id=comments><h2>Comments</h2><article><p>{COMMENT}</article></section></main>
        <aside><p>{SECOND_PARAGRAPH}</aside><footer>Copyright, all rights kept.</footer>""",
    "classes": f"""<div class="page has-sidebar"><div id=cookie-bar>We use cookies to count visits.</div>
        <div class=topMenu>{NAV_LINKS_HTML}</div><div class="post-body category-social">{ARTICLE_HTML}<div class=share>Share this</div>
        </div><div class=user_comments><p>{COMMENT}</div><div id=footer>Imprint</div></div>""",
    "nameless": f"<div class=x1>{NAV_LINKS_HTML}</div><div class=x2>{ARTICLE_HTML}</div><div class=x3>Printed in the north.</div>",
    "table": f"<table><tr><td>{NAV_LINKS_HTML}<td>{ARTICLE_HTML}<tr><td colspan=2>Last changed in May</table>",
    "wrapped in a form": f"<form id=all><div class=nav>{NAV_LINKS_HTML}</div><div id=content>{ARTICLE_HTML}</div></form>",
    "insets": f"""<article><header><h1>Harbour reopens</h1></header><p>{FIRST_PARAGRAPH}<div class=ad-slot>Buy boots now.</div>
        <p>Yes.<aside>{COMMENT}</aside><form><label>Your address</label><button>Send</button></form><p>{SECOND_PARAGRAPH}
        <div>{NAV_LINKS_HTML}</div><footer>Filed under coast</footer><div class=comments><p>{COMMENT}</div></article>""",
    "teasers": f"""<div role=main>{ARTICLE_HTML}</div><div class=sidebar><article><h2><a href=/x>More</a></h2><p>{FIRST_PARAGRAPH}
        </article></div>""",
    "headline apart": f"""<nav>{NAV_LINKS_HTML}</nav><main>{ARTICLE_HTML.replace("</h1>", "</h1><div class=entry-content>")}</main>""",
    "prose beside the article": f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML}</article><div>{f'<p>{COMMENT}' * 4}</div>",
    "stray class": f"<nav>{NAV_LINKS_HTML}</nav><article class='post comments-open'>{ARTICLE_HTML}</article><aside>{COMMENT}</aside>",
    "flat": f"<nav>{NAV_LINKS_HTML}</nav>{ARTICLE_HTML}<div class=ad>Buy boots</div><footer>Imprint</footer>",
    "bare": ARTICLE_HTML,
}


@pytest.fixture(scope="module")
def model():
    return MainTextModel.fit(generate_layout_pages(LAYOUT_PAGES))


def extract_text_blocks(page: str) -> list[str]:
    return [text for text in parse_pages([page]).text if text]


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    parents = np.array([-1, 0, 1, 1, 0, -1, -1, 6])
    tree_model = TreeModel(rng.normal(size=(5, 3)), rng.normal(size=(2, 3, 3)))
    features = rng.integers(5, size=(8, 2))
    edge_types = rng.integers(2, size=8)
    node_scores = tree_model.node_weights[features].sum(axis=1)
    nodes = np.arange(8)
    expected = np.zeros((8, 3))
    for states in map(np.array, product(range(3), repeat=8)):
        edge_scores = tree_model.edge_weights[edge_types, states[parents], states][
            parents >= 0
        ]
        expected[nodes, states] += np.exp(
            node_scores[nodes, states].sum() + edge_scores.sum()
        )
    actual = tree_model.marginals(
        Forest(parents, np.array([0, 1, 2, 2, 1, 0, 0, 1])), features, edge_types
    )
    assert actual == pytest.approx(expected / expected.sum(axis=1, keepdims=True))


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        (
            "<p>a &amp;amp; <b>b</b>c&nbsp;\n &#233;&#x1F600; &lt;p&gt; &am",
            ["a &amp; bc é😀 <p> &am"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style><!-- <p>c --><p>a<p>b</p>c",
            ["a", "b", "c"],
        ),
        ("<p><b>a<br>b<br> <br>c</p></b></div>d<hr>e", ["a b", "c", "d", "e"]),
        (
            "<div hidden><p>a</div><P STYLE='display: none'>b<p>c<svg><text>d</text></svg>e",
            ["ce"],
        ),
        (
            "<h2>a</h3>b < c <a href='>'>d</a><ul><li>e<ul><li>f</ul>g<li>h",
            ["a", "b < c d", "e", "f", "g", "h"],
        ),
    ],
)
def test_extracts_blocks_from_malformed_html(page, blocks):
    assert extract_text_blocks(page) == blocks


TAGS = "p div li td tr table b a svg script h1 h2 br article form select".split()
HTML_FRAGMENTS = [*(f"<{t}>" for t in TAGS), *(f"</{t}>" for t in TAGS)]
HTML_FRAGMENTS += ["<p hidden>", "<a/>", "x", "&", "<", "<!--", "<![", "\0"]


@settings(deadline=None, max_examples=300)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)).map("".join))
def test_arbitrary_html_yields_valid_probabilities(model, page):
    assert all(
        0 <= probability <= 1 + 1e-9 for _, probability in model.blocks([page])[0]
    )


@pytest.mark.parametrize("layout", PAGES)
def test_extracts_main_text_from_handwritten_pages(model, layout):
    main_blocks = [
        text
        for text, probability in model.blocks([PAGES[layout]])[0]
        if probability >= 0.5
    ]
    assert main_blocks == ["Harbour reopens", FIRST_PARAGRAPH, "Yes.", SECOND_PARAGRAPH]


@pytest.mark.parametrize(
    ("inset", "kept"),
    [
        ("<h2 id=legal-challenges>Legal challenges</h2>", ["Legal challenges"]),
        ("<h2><span id=Advertising>Advertising</span></h2>", ["Advertising"]),
        ("<p class='margin-top-2 border-bottom'>Yes.</p>", ["Yes."]),
        ("<p class=commentary>Yes.</p>", ["Yes."]),
        (
            "<p>Before <span class=ad>Buy <b>boots</b></span> after.</p>",
            ["Before after."],
        ),
        ("<div aria-hidden=true>Loading</div>", []),
        (
            "<div aria-label=Advertisement>Buy boots today, and get a second pair for nothing.</div>",
            [],
        ),
        (f"<div class=commentlist><p>{COMMENT}<p>{COMMENT}</div>", []),
    ],
)
def test_attributes_distinguish_content_from_boilerplate_within_article(
    model, inset, kept
):
    page = f"<nav>{NAV_LINKS_HTML}</nav><article>{ARTICLE_HTML.replace('<p>Yes.</p>', inset)}</article>"
    main_blocks = [
        text for text, probability in model.blocks([page])[0] if probability >= 0.5
    ]
    assert main_blocks == ["Harbour reopens", FIRST_PARAGRAPH, *kept, SECOND_PARAGRAPH]


def test_learns_site_specific_layout_from_labels(spark, model, tmp_path):
    def make_page(page_id: int) -> str:
        breadcrumb = f"<nav><a href=/>Story {page_id}</a></nav>"
        return f"{breadcrumb}<article><h1>Story {page_id}</h1><p>{FIRST_PARAGRAPH}<blockquote>Give to us.</blockquote><p>{SECOND_PARAGRAPH}"

    texts = {
        page_id: f"Story {page_id}\n{FIRST_PARAGRAPH}\n{SECOND_PARAGRAPH}"
        for page_id in range(80)
    }
    assert dict(model.blocks([make_page(0)])[0])["Give to us."] >= 0.5
    source_path = write_parquet(
        tmp_path / "pages",
        "page_id bigint, html string",
        [(n, make_page(n)) for n in texts],
    )
    label_rows = [*list(texts.items())[:60], (60, None), (999, "No such page.")]
    labels_path = write_parquet(
        tmp_path / "labels", "page_id bigint, text string", label_rows
    )
    cli.main(
        [
            "extract",
            f"--source={source_path}",
            f"--labels={labels_path}",
            f"--out={tmp_path}/out",
        ],
        spark,
    )
    assert (
        collect_column_by_key(spark.read.parquet(f"{tmp_path}/out"), "text", "page_id")
        == texts
    )


def test_oversized_pages_are_not_collected_for_training(spark, monkeypatch):
    monkeypatch.setattr(MainTextModel, "fit", lambda labelled, unlabelled: unlabelled)
    pages_df = create_df(
        spark,
        "page_id bigint, html string",
        [(1, ARTICLE_HTML), (2, "<p>" * SAMPLE_PAGE_BYTES), (3, None)],
    )
    assert MainTextModel.fit_to_crawl(pages_df) == [ARTICLE_HTML]


def test_accuracy_on_held_out_layouts(model):
    pages = generate_layout_pages(300, seed=1)
    nodes = parse_pages(pages)
    labels = np.array(
        [is_main for text, is_main in zip(nodes.text, nodes.labelled_main) if text]
    )
    probabilities = np.array(
        [probability for page in model.blocks(pages) for _, probability in page]
    )
    assert ((probabilities >= 0.5) == labels).mean() > 0.98


def test_extraction_handles_edge_case_rows(spark, model):
    long_page = "<article>" + f"<p>{FIRST_PARAGRAPH}" * 8000
    nested_page = "<div>" * 3000 + ARTICLE_HTML
    rows = [
        (1, None),
        (2, ""),
        (3, f"<nav>{NAV_LINKS_HTML}</nav>"),
        (4, long_page),
        (5, nested_page),
        (None, FIRST_PARAGRAPH),
        (None, FIRST_PARAGRAPH),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "page_id bigint, html string", rows), "text", "n_chars"
    )
    article_text = "\n".join(extract_text_blocks(ARTICLE_HTML))
    expected = [
        (1, ""),
        (2, ""),
        (3, ""),
        (4, "\n".join([FIRST_PARAGRAPH] * 8000)),
        (5, article_text),
        (None, FIRST_PARAGRAPH),
        (None, FIRST_PARAGRAPH),
    ]
    assert [
        (row.page_id, row.text) for row in model.extract(pages_df).collect()
    ] == expected
    assert (
        MainTextModel.fit_to_crawl(pages_df.limit(0))
        .extract(pages_df.limit(0))
        .collect()
        == []
    )


def test_page_texts_query_on_sample_data(spark):
    pages = collect_by_key(
        queries.read_table(spark, data_dir("sf0.1"), "pages"), "page_id"
    )
    actual = collect_by_key(queries.page_texts(spark, data_dir("sf0.1")), "page_id")
    assert actual.keys() == pages.keys()
    for page_id, page in pages.items():
        parts = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        )
        text = "\n".join(
            " ".join(html.unescape(part).split()) for part in parts if part.strip()
        )
        assert actual[page_id] == {
            "page_id": page_id,
            "url": page["url"],
            "text": text,
            "n_chars": len(text),
        }
