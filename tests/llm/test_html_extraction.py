import re
from html import unescape

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.samples import prose, read_parquet_rows
from tests.support import assert_rows_equal, make_dataframe
from treeledger.llm import queries
from treeledger.llm.html_extraction import infer_templates, extract_main_text
from treeledger.llm.page_templates import extract_article_text
from treeledger.llm.page_tokens import tokenize_page

PAGES_SCHEMA = "page_id long, url string, html string"
TERMS_TEXT = prose(-5, words=400, line_words=400)

# Synthetic site layouts. The first two have no semantic tags or class names that distinguish article from boilerplate.
LAYOUTS = {
    "opaque": """<div class=a1><a href=/>Home</a> {teaser}</div><div class=b><div class=c><h1>{title}</h1>{paragraphs}
        <div class=d>Tell your friends</div></div><div class=e><p>{teaser}</div></div><div class=f>{terms}</div>""",
    "tabular": """<table><tr><td>Welcome<tr><td><ul><li><a href=/>{teaser}</a></ul><td><h1>{title}</h1>{paragraphs}
        <tr><td><p>{terms}<p>Imprint</table>""",
    "marked": """<body class=has-sidebar><form><header><h1>Our site</h1></header><div id=cookieNotice>{teaser}</div>
        <main><article><header><h1>{title}</h1></header><div class="ad wide">{teaser}</div>{paragraphs}
        <section id=comments><article><p>{comment}</article></section></article>
        <aside>{teaser}</aside></main></form>""",
}


def site(layout: str, num_pages: int = 12):
    """Yield page rows with their expected text. Half of the articles share a line, and one is very short."""
    for n in range(num_pages):
        blocks = [
            f"Title {n}",
            *prose(n, words=3 + 60 * n).split("\n"),
            *["A line that articles share."] * (n % 2),
        ]
        html = LAYOUTS[layout].format(
            title=blocks[0],
            paragraphs="".join(f"<p>{block}</p>" for block in blocks[1:]),
            teaser=prose(100 + n, words=12),
            comment=prose(200 + n, words=900),
            terms=TERMS_TEXT,
        )
        yield n, f"https://{layout}.example/{n}", html, "\n".join(blocks)


def wrap_pages_for_host(pages, host: str = "large", wrapper: str = "{}") -> list[tuple]:
    return [
        (n, f"https://{host}.example/{n}", wrapper.format(html), text)
        for n, (*_, html, text) in enumerate(pages)
    ]


def assert_extracted_text(spark, pages, **options):
    pages_df = make_dataframe(
        spark, f"{PAGES_SCHEMA}, text string, site string, template string", pages
    )
    assert_rows_equal(
        extract_main_text(pages_df, **options),
        [(page_id, url, text) for page_id, url, _, text in pages],
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", -1])
def test_infers_template_per_host(spark, settings, broadcast_bytes):
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert_extracted_text(
            spark, [page for layout in LAYOUTS for page in site(layout)]
        )


def test_page_without_semantic_markup_requires_template(spark):
    pages = list(site("opaque"))
    assert extract_article_text(tokenize_page(pages[0][2]), {}) != pages[0][3]
    assert_extracted_text(
        spark,
        pages[:2],
        templates=infer_templates(make_dataframe(spark, PAGES_SCHEMA, pages[2:])),
    )


@pytest.mark.parametrize("others, broadcast_bytes", [(13, "10m"), (109, -1)])
def test_infers_template_per_layout_within_host(
    spark, settings, others, broadcast_bytes
):
    pages = [*site("opaque"), *site("tabular"), *site("marked", others)]
    shared_wrapper = "<div class=top>Our site</div><div class=page><div class=middle>{}</div><p>Goodbye</div>"
    with settings({"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert_extracted_text(
            spark,
            wrap_pages_for_host(pages)
            + wrap_pages_for_host(pages, "framed", shared_wrapper),
        )


def test_rare_layout_variants_use_base_template(spark):
    base_pages = list(site("opaque"))
    unique_variant, duplicated_variant = (
        (n, url, f"<div class={class_name}></div>{html}", text)
        for class_name, (n, url, html, text) in zip("xy", base_pages)
    )
    unmatched_page = (
        0,
        "",
        "<div class=z><p>On a page<p>with three copies</div>",
        "On a page\nwith three copies",
    )
    pages = wrap_pages_for_host(
        [
            unique_variant,
            *base_pages[2:],
            *[duplicated_variant, unmatched_page] * 3,
            *site("marked", 30),
        ]
    )
    assert_extracted_text(spark, pages)
    assert_extracted_text(
        spark,
        pages[:1],
        templates=infer_templates(make_dataframe(spark, PAGES_SCHEMA, pages[1:11])),
    )


def test_duplicate_pages_are_not_treated_as_boilerplate(spark):
    def make_page(host: str, page_id: int, blocks: list[str]) -> tuple:
        html = f"<nav>Menu</nav><article><h2>{blocks[0]}</h2><p>{'<p>'.join(blocks[1:])}</article>"
        return page_id, f"http://{host}/", html, "\n".join(blocks)

    exact_duplicates = [make_page("exact", 1, prose(1).split("\n"))] * 6
    near_duplicates = [
        make_page("near", n, [*prose(2).split("\n"), f"Edition {n}"]) for n in range(6)
    ]
    mostly_duplicates = [
        make_page("mostly", n, prose(max(n, 5), 30 * max(n, 5)).split("\n"))
        for n in range(10)
    ]
    assert_extracted_text(spark, exact_duplicates + near_duplicates + mostly_duplicates)


def test_handles_edge_case_rows_and_malformed_html(spark):
    long_text = prose(3, words=60_000)
    cases = {
        None: "",
        "": "",
        "<nav>Only a menu</nav>": "",
        "plain\t text, 1 < 2": "plain text, 1 < 2",
        "<P title='a>b'>R&amp;D&nbsp; &#233;&lt;p&gt;<b>t</b>e<br>next<!-- <p>no --></span></div>": "R&D é<p>te\nnext",
        "<title>no</title><script>a = '</p><p>no'</script><style>p{}</style><p>yes<script>cut off": "yes",
        "<p>one<svg/> <button>no</button><ul><li>two<li>three</ul><p>four<a href='cut off": "one\ntwo\nthree\nfour",
        f"<p>&#{'9' * 5000};": "\ufffd",
        "<div>" * 5000 + "deep": "deep",
        "<p>" + long_text.replace("\n", "<p>"): long_text,
    }
    pages = [
        (n, f"http://host{n}/", html, text)
        for n, (html, text) in enumerate(cases.items())
    ]
    assert_extracted_text(
        spark, [*pages, (None, None, "<p>no id", "no id"), (None, "no host", None, "")]
    )
    assert_extracted_text(spark, [])


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <article> <nav> <h1> <li> <td> <a < > x = ' & <!--".split()
        )
    )
)
def test_arbitrary_markup_yields_normalized_non_empty_lines(fragments):
    text = extract_article_text(tokenize_page(" ".join(fragments)), {})
    assert not text or all(
        line and line == " ".join(line.split()) for line in text.split("\n")
    )


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_page_texts_query(spark, request, tables):
    def extract_expected_text(html: str) -> str:
        inner_html = re.sub(
            "</?b>", "", html.partition("<article>")[2].partition("</article>")[0]
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(unescape(block).split())
                    for block in re.split("<[^>]*>", inner_html)
                ),
            )
        )

    folder = request.getfixturevalue(tables)
    pages = read_parquet_rows(folder, "pages", "page_id", "url", "html")
    expected_rows = [
        (page_id, url, extract_expected_text(html)) for page_id, url, html in pages
    ]
    assert_rows_equal(
        queries.page_texts(spark, folder),
        [(*row, len(row[2])) for row in expected_rows],
    )
