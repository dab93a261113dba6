"""Tests for main text extraction. All pages and reader comments are synthetic."""

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postlytics.llm.html_tokens import Role, tokenize
from postlytics.llm.main_text import extract_main_text, extract_host_main_texts
from postlytics.llm.page_template import Template
from tests.comparing import assert_rows
from tests.llm.corpus import generate_text

SCHEMA = "page_id long, url string, html string"


def make_article_lines(seed):
    return [f"Headline {seed}", *generate_text(seed, 60 + 27 * (seed % 4)).split("\n")]


def make_non_semantic_page(seed):
    """Build a page with no semantic tags or class names to distinguish the article from boilerplate."""
    headline, *paragraphs = make_article_lines(seed)
    comments = "".join(
        f"<div class=f><div>Reader {n}</div><p>{generate_text(seed + n, 25)}</div>"
        for n in range(seed % 12)
    )
    return f"""<div class=a><h1>The Daily Site</h1><a href=/>Home</a> <a href=/{seed}>Section {seed}</a></div>
        <div class=b><p>{generate_text(999, 300)}</div>
        <div class=c><h1>{headline}</h1><div class=d>{"".join(f"<p>{text}</p>" for text in paragraphs)}
        <p>Sign up to get these stories by mail.</p><ul><li><a href=/x>Story {seed + 1}</a></ul></div></div>
        <div class=e>{comments}</div><div class=g>Printed at {seed} o'clock</div>"""


def test_template_separates_article_from_boilerplate_without_semantic_markup():
    assert extract_host_main_texts(
        [make_non_semantic_page(seed) for seed in range(20)], 4
    ) == ["\n\n".join(make_article_lines(s)) for s in range(20)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("plain\n text &amp; 1 < 2 &#x1F600;", "plain text & 1 < 2 😀"),
        (
            "<script>'</p><p>x'</script><!-- <p>y --><p><b>a<br>b<p title='>'>c<i>d</i><svg>e</svg>",
            "a b\n\ncd",
        ),
        (
            "<nav>Menu</nav><div class=ad>Buy</div><article></article><footer>Imprint</footer>",
            "",
        ),
        (
            "<article><header><h1>T</h1>by N</header><p>a<span class=ad>b</span><aside>c</aside><article>d",
            "T\n\na",
        ),
        (
            "<form><div class=has-sidebar><article><p>story</article><div id=sidebar>x</div></div></form>",
            "story",
        ),
        (
            "<article><h1>T</h1><ul><li>a<li>b</ul><table><tr><td>c<td>d</table></article>",
            "T\n\na\n\nb\n\nc\n\nd",
        ),
        (
            "<article><p>short</article><section id=comments><article><p>a far longer comment</article>",
            "short",
        ),
        pytest.param(
            "a&#" + "9" * 5000 + ";&#xD800;", "a\ufffd\ufffd", id="no such characters"
        ),
        pytest.param("<div>" * 20_000 + "deep" + "<svg>" * 20_000, "deep", id="deep"),
    ],
)
def test_extracts_text_from_single_page(html, text):
    assert extract_host_main_texts([html], 4) == [text]


def test_shared_paragraphs_and_duplicate_articles_are_not_boilerplate():
    def make_page(number, blocks):
        return f"<nav>{number}</nav><article><h1>{blocks[0]}</h1><p>{'<p>'.join(blocks[1:])}</article>"

    for articles in (
        [make_article_lines(1)] * 6,
        [
            make_article_lines(n) + ["A much quoted line."] * (n % 4 > 0)
            for n in range(12)
        ],
    ):
        assert extract_host_main_texts(
            [make_page(*args) for args in enumerate(articles)], 4
        ) == list(map("\n\n".join, articles))


def test_splits_equivalence_class_with_inconsistent_token_order():
    root = Role()
    parts = ["<h2>One</h2>", "<h3>Two</h3>"]
    for pages, sizes in (([parts, parts], [6]), ([parts, parts[::-1]], [3, 3])):
        template = Template.deduce(
            [tokenize("".join(page), root).tokens for page in pages], 2
        )
        assert list(map(len, template.classes)) == sizes


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(
            st.sampled_from("<div> </div> <p> </p> <h1> <li> <article> x y".split())
        ),
        max_size=5,
    )
)
def test_handles_malformed_html(pages):
    assert len(extract_host_main_texts(["".join(page) for page in pages], 1)) == len(
        pages
    )


def test_extracts_all_rows_when_large_host_is_split(spark):
    pages = [
        (
            i,
            f"https://News.example/{i}",
            make_non_semantic_page(i),
            "\n\n".join(make_article_lines(i)),
        )
        for i in range(90)
    ]
    long_text = generate_text(1, 40_000)
    pages += [
        pages[0],
        (None, None, None, ""),
        (1, "", "", ""),
        (2, "no url", "<p>é😀", "é😀"),
    ]
    pages += [
        (
            3,
            "//long.example",
            "<p>" + long_text.replace("\n", "<p>"),
            long_text.replace("\n", "\n\n"),
        )
    ]
    pages_df = spark.createDataFrame([page[:3] for page in pages], SCHEMA).selectExpr(
        "*", "0 AS text", "0 AS host"
    )
    expected = [(page_id, url, text, len(text)) for page_id, url, _, text in pages]
    assert_rows(extract_main_text(pages_df, cohort_pages=20), expected)


def assert_extracted_texts(spark, pages, **options):
    """Check the extracted text for each (host, HTML, expected text) tuple in ``pages``."""
    rows = [
        (i, f"https://{host}.example/{i}", html, text)
        for i, (host, html, text) in enumerate(pages)
    ]
    pages_df = spark.createDataFrame([row[:3] for row in rows], SCHEMA)
    assert_rows(
        extract_main_text(pages_df, **options),
        [(i, url, text, len(text)) for i, url, _, text in rows],
    )


def test_detects_template_despite_duplicate_pages(spark):
    pages = [
        ("news", make_non_semantic_page(seed), "\n\n".join(make_article_lines(seed)))
        for seed in range(20)
    ]
    assert_extracted_texts(spark, pages + pages[:1] * 3000)


def test_detects_rare_layout_on_large_host(spark):
    rare_pages = [
        ("news", make_non_semantic_page(seed), "\n\n".join(make_article_lines(seed)))
        for seed in range(20)
    ]
    assert_extracted_texts(
        spark,
        rare_pages
        + [
            ("news", f"<section><p>Note {n}</section>", f"Note {n}")
            for n in range(3000)
        ],
    )


@pytest.mark.parametrize("min_pages", [1, 3])
def test_distributed_extraction_matches_local_per_host_extraction(
    spark, many_partitions, nothing_is_small, min_pages
):
    rng, pages = random.Random(min_pages), []
    tokens = "<div> </div> <p> </p> <h1> <h2> <li> <article> </article> <form> </form> <a> </a> x y zzzzz".split()
    for host in range(300):
        fragments = [
            "".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(5)
        ]
        htmls = [
            "".join(rng.sample(fragments, rng.randint(3, 5))) + rng.choice(tokens)
            for _ in range(1 + host % 9)
        ]
        pages += [
            (f"host{host}", *page)
            for page in zip(htmls, extract_host_main_texts(htmls, min_pages))
        ]
    assert_extracted_texts(spark, pages, cohort_pages=2, min_pages=min_pages)


def test_empty_input_returns_no_rows(spark):
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).count() == 0
