import html
import itertools
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from docloom.llm import jobs
from docloom.llm.html_extraction import (
    PRIOR,
    extract_main_text,
    label_by_markup,
    train_extractor,
)
from docloom.llm.tables import SCHEMAS, read_corpus_table
from docloom.llm.tree_model import Trees
from docloom.sources.tables import create_small_df
from tests.llm.corpus import generate_text, read_table_rows, split_words

# All pages in this file, including the malformed ones, are synthetic test data.
ONE, TWO, NOISE = (
    " ".join(split_words(generate_text(seed, 50))) + "." for seed in range(3)
)
LINKS = "".join(f'<li><a href="/{i}">Section {i}</a>' for i in range(6))
LAYOUTS = {
    "semantic": (
        f"""<header><h1>Site</h1><p>{NOISE}</p></header><nav><ul>{LINKS}</ul></nav>
        <div id="cookieNotice"><p>{NOISE}</p><button>Accept</button></div>
        <main><article><h1>Title</h1><p>{ONE}</p><div class="ad">{NOISE}</div><h2>Part</h2><ul><li>A<li>B</ul>
        <p><a href="/x">A link</a></p><table><tr><td>1<td>2</table><aside><p>{NOISE}</p></aside><p>{TWO}
        <form><p>Write to us.</p><input></form></article>
        <section class="comments"><h2>Comments</h2>{f"<article><p>{NOISE}</p></article>" * 9}</section></main>
        <footer>{NOISE}</footer>""",
        f"Title {ONE} Part A B A link 1 2 {TWO}",
    ),
    "named": (
        f"""<div class="page has-sidebar"><div id="top"><ul>{LINKS}</ul></div><div class="post-body"><h2>Title</h2>
        {ONE}<br>{TWO}</div><div class="sidebar"><p>{NOISE}</p></div></div>""",
        f"Title {ONE} {TWO}",
    ),
    "unmarked": (
        f"""<div><ul>{LINKS}</ul></div><div><h1>Title</h1><p>{ONE}</p><p>Yes</p><p>{TWO}</p></div>
        <div><a href="/">Imprint</a> 2024</div>""",
        f"Title {ONE} Yes {TWO}",
    ),
    "table in a form": (
        f"<form><table><tr><td><ul>{LINKS}</ul></td><td class=content><p>{ONE}<p>{TWO}</td></tr></table></form>",
        f"{ONE} {TWO}",
    ),
    "short article": (
        f"<div class=ad>{NOISE}</div><article>Hi</article><footer>{NOISE}</footer>",
        "Hi",
    ),
    "inline markup": (
        """<ARTICLE><p title="a > b">un<b>bro</i>ken &lt;p&gt; &amp;amp; &#233;&#x1F600;\n\t 1 < 2<!-- <p>no -->
        <script>if (a < b) write("</p>no")</script><style>p {}</style><span hidden>no</span></ARTICLE>""",
        "unbroken <p> &amp; é😀 1 < 2",
    ),
    "cut off": (f"<article><p>{ONE}</p><p class='", ONE),
    "huge reference": (f"<article>&#{'9' * 5_000};</article>", "\ufffd"),
    "no markup": (ONE, ONE),
    "only chrome": (f"<nav><ul>{LINKS}</ul></nav><footer>{NOISE}</footer>", ""),
    "deep": (f"<article>{'<div>' * 3_000}{ONE}", ONE),
    "long": (f"<article>{f'<p>{ONE}' * 5_000}</article>", " ".join([ONE] * 5_000)),
    "empty": ("", ""),
    "null": (None, ""),
}


def extract_article_text(page_html: str) -> str:
    article = re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
    return " ".join(split_words(html.unescape(re.sub("<[^>]*>", " ", article))))


@pytest.fixture(scope="module")
def trained(spark, corpus_dirs):
    return train_extractor(
        label_by_markup(read_corpus_table(spark, corpus_dirs["given"], "pages")),
        max_pages=99,
    )


def test_extracts_article_text_from_every_page(spark, corpus_dirs):
    expected = {
        page["page_id"]: extract_article_text(page["html"])
        for page in read_table_rows(corpus_dirs["given"], "pages")
    }
    rows = jobs.page_texts(spark, corpus_dirs["given"]).collect()
    assert {row.page_id: row.text for row in rows} == expected
    assert all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize("is_trained", [False, True])
def test_handles_varied_layouts_and_edge_case_pages(spark, trained, is_trained):
    rows = [(None, name, page) for name, (page, _) in LAYOUTS.items()]
    pages = create_small_df(spark, rows * 2, SCHEMAS["pages"]).withColumn(
        "text", F.lit(1)
    )
    actual = (
        extract_main_text(pages, trained if is_trained else PRIOR)
        .select("url", "text")
        .collect()
    )
    assert len(actual) == 2 * len(LAYOUTS)
    assert {name: text for name, text in actual if text != LAYOUTS[name][1]} == {}


def test_training_learns_layout_misclassified_by_prior(spark):
    rows = []
    for seed in range(80):
        main_text, boilerplate = (
            " ".join(split_words(generate_text(seed + offset, 40 + seed)))
            for offset in (0, 100)
        )
        rows.append(
            (
                seed,
                f"<div><p>{main_text}</p><ul><li>{boilerplate}</li></ul></div>",
                main_text,
            )
        )
    pages = create_small_df(
        spark, rows, "page_id bigint, html string, main_text string"
    )

    def compute_accuracy(model) -> float:
        return (
            extract_main_text(pages.filter("page_id % 2 = 1"), model)
            .filter("text = main_text")
            .count()
            / 40
        )

    assert (
        compute_accuracy(PRIOR) < 0.5
        and compute_accuracy(train_extractor(pages.filter("page_id % 2 = 0"))) == 1
    )


def test_empty_input_returns_prior_and_no_rows(spark):
    pages = create_small_df(spark, [], SCHEMAS["pages"])
    assert (
        train_extractor(label_by_markup(pages)) is PRIOR
        and extract_main_text(pages).isEmpty()
    )


def test_message_passing_matches_brute_force_enumeration():
    parents = np.array([-1, 0, 0, 1, 1, 3, -1])
    depths = np.array([0, 1, 1, 2, 2, 3, 0])
    scores, pair_scores = np.vsplit(np.random.default_rng(0).normal(0, 2, (10, 3)), [7])
    marginals = np.zeros((7, 3))
    pair_counts = np.zeros((3, 3))
    children = np.flatnonzero(parents >= 0)
    for states in map(np.array, itertools.product(range(3), repeat=7)):
        edges = states[parents[children]], states[children]
        weight = np.exp(scores[range(7), states].sum() + pair_scores[edges].sum())
        marginals[range(7), states] += weight
        np.add.at(pair_counts, edges, weight)
    actual = Trees(parents, depths).marginals(scores, pair_scores)
    assert np.allclose(
        np.vstack(actual), np.vstack([marginals, pair_counts]) / marginals[0].sum()
    )
