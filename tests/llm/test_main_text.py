"""Test HTML parsing, CRF inference against enumeration, and text extraction. Pages are synthetic."""

import random
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from marketmart.llm.main_text import extract_main_text, train_content_model
from marketmart.llm.page_features import PageBatch
from marketmart.llm.page_tree import parse_page
from marketmart.llm.tree_crf import Forest, TreeCrf
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, collect_rows

LAYOUTS = [
    "<header>{site}</header><nav>{menu}</nav><article>{article}</article>"
    "<section id=comments><p>{comment}</section><footer>{site}</footer>",
    '<div class="x1">{menu}</div><div class="x2"><div class="x3">{article}</div>'
    '<div class="x4"><b>{site}</b><p>{comment}</p></div></div>',
]


def labelled_page(seed: int, n_words: int = 80) -> tuple[str, str]:
    rng = random.Random(seed)
    blocks = [
        generate_text(f"{seed}/{n}", rng.randint(1, n_words))
        for n in range(rng.randint(2, 6))
    ]
    paragraphs = [f"<p>{block}" for block in blocks[1:]]
    paragraphs.insert(
        rng.randrange(3), f'<div class="ad">{generate_text(-seed, 20)}</div>'
    )
    html = LAYOUTS[seed % 2].format(
        site=generate_text(seed, 2),
        menu='<ul><li><a href="/">home</a><li><a href="/b">about us</a></ul>',
        article=f"<h1>{blocks[0]}</h1>{''.join(paragraphs)}",
        comment=generate_text(f"comment {seed}", rng.randint(1, 150)),
    )
    return html, "\n\n".join(blocks)


def make_training_pages(spark, rows):
    return spark.createDataFrame(rows, "html string, main_text string")


@pytest.fixture(scope="module")
def model(spark):
    rows = [*map(labelled_page, range(80)), (None, "a"), ("<p>a", None), ("", "")]
    return train_content_model(make_training_pages(spark, rows))


def run_extraction(spark, model, rows) -> list[tuple]:
    pages_df = spark.createDataFrame(rows, "page_id long, url string, html string")
    conflicting_columns = dict.fromkeys(["text", "blocks", "n_chars"], lit("extra"))
    return collect_rows(
        extract_main_text(pages_df.withColumns(conflicting_columns), model)
    )


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        ("<p> a &amp;lt;\n\t<b>b</b>c&nbsp;&#233;<br>d <p>e", ["a &lt; bc é d", "e"]),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style>a<!-- <p> -->b',
            ["ab"],
        ),
        (
            '<div title="1 > 0">a<ul><li>b<li>c</ul>d</div>e < f',
            ["a", "b", "c", "d", "e < f"],
        ),
        ("<P>a<button>b</button><svg><text>c</text></svg></span></div> d</P>", ["a d"]),
    ],
)
def test_parses_html_into_text_blocks(html, blocks):
    assert [node.text for node in parse_page(html).nodes if node.text] == blocks


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            [*"<>/!-[]&#;x9 \"'=?", "<p", "</div>", "<li>", "<![", "<a href"]
        )
    )
)
def test_parser_tolerates_malformed_html(fragments):
    batch = PageBatch.of([parse_page("".join(fragments))])
    assert len(batch.features) == len(batch.nodes) >= 1


def test_belief_propagation_marginals_match_brute_force():
    rng = np.random.default_rng(0)
    forest = Forest(np.array([0, 0, 1, 1, 0, 5, 5]), np.array([0, 1, 2, 2, 1, 0, 1]))
    crf = TreeCrf(rng.normal(size=(9, 3)), rng.normal(size=(3, 3)))
    features = rng.integers(0, 9, (7, 2))
    has_parent = forest.depths > 0
    node_marginals = np.zeros((7, 3))
    edge_marginals = np.zeros((3, 3))
    for states in map(np.array, product(range(3), repeat=7)):
        edge_states = states[forest.parents[has_parent]], states[has_parent]
        weight = np.exp(
            crf.weights[features, states[:, None]].sum()
            + crf.transitions[edge_states].sum()
        )
        node_marginals[range(7), states] += weight
        np.add.at(edge_marginals, edge_states, weight)
    for actual, expected in zip(
        crf.marginals(forest, features), (node_marginals, edge_marginals)
    ):
        assert actual == pytest.approx(expected / node_marginals[0].sum())


def test_extracts_exact_text_from_unseen_pages(spark, model):
    pages = {seed: labelled_page(seed) for seed in range(100, 160)} | {
        7: labelled_page(7, 100_000)
    }
    rows = [(seed, "url", html) for seed, (html, _) in pages.items()]
    expected = [(seed, "url", text, len(text)) for seed, (_, text) in pages.items()]
    assert_same_rows(run_extraction(spark, model, rows), expected)


def test_handles_edge_case_pages(spark, model):
    html, text = labelled_page(200)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "u", "<script>only"),
        *[(None, None, html)] * 2,
    ]
    expected = [(1, None, "", 0), (2, "", "", 0), (3, "u", "", 0)]
    expected += [(None, None, text, len(text))] * 2
    assert_same_rows(run_extraction(spark, model, rows), expected)
    assert run_extraction(spark, model, [(4, "u", "<div>" * 5000 + html)]) == [
        (4, "u", text, len(text))
    ]
    assert run_extraction(spark, model, []) == []


def test_untrained_model_extracts_nothing(spark):
    untrained_model = train_content_model(make_training_pages(spark, []))
    assert run_extraction(spark, untrained_model, [(1, "u", labelled_page(0)[0])]) == [
        (1, "u", "", 0)
    ]
