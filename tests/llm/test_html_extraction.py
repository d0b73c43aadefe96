import html
import re

import pytest

from modelyard.llm.html_extraction import (
    find_dense_spans,
    extract_main_text,
    extract_page_text,
)
from modelyard.llm.queries import html_extraction
from tests.llm.corpus import (
    COLLIDING_COLUMNS,
    sort_rows,
    generate_text,
    read_table_rows,
    with_colliding_columns,
)
from tests.support import data_dir

FIRST = generate_text(1, 60)
SECOND = generate_text(2, 40)
OTHER = generate_text(3, 150)
BODY = f"<h1>Title</h1><p>{FIRST}</p><p>Yes.<p></p><p>{SECOND}</p>"
MENU = "".join(f'<li><a href="/{i}">Section number {i}</a></li>' for i in range(30))


def test_dense_spans_extend_from_density_rise_to_next_drop():
    assert find_dense_spans([9, 0, 0, 0, 5, 90, 0, 0, 7, 0, 0, 0, 30], 3, 80) == [
        slice(4, 9)
    ]
    assert find_dense_spans([2, 0, 0, 0, 6], 3, 80) == [slice(4, 5)]
    assert find_dense_spans([0, 0], 3, 80) == find_dense_spans([], 3, 80) == []


@pytest.mark.parametrize(
    "page",
    [
        f"<div>Site</div><div><ul>{MENU}</ul></div><div><div>{BODY}</div></div><div>&copy; 2020 Someone</div>",
        f"<header>{OTHER}</header><main>{BODY}<div id='comments'><p>{OTHER}</p></div></main><aside>{OTHER}</aside>",
        f"<div>{OTHER}</div><article class='tag-social'>{BODY}</article><form><p>{OTHER}</form><footer>{OTHER}",
        f"<body class='nav-open'><div class='cookie-notice'>{OTHER}</div><div class='page has-sidebar'>{BODY}</div>",
        f"<title>No</title><style>p{{}}</style><script>x='</p>{OTHER}'</script><!-- <p>{OTHER}</p> -->{BODY}",
        f"<ARTICLE><header><h1>Title</h1></header>{FIRST}<div class=ad>{OTHER}</div>Yes.<BR>{SECOND}<p hidden>No",
        f"<article>{BODY}<section class='comments'><article>{OTHER}</article></section></article>",
    ],
    ids=[
        "bare",
        "landmarks",
        "article",
        "labels",
        "scripts",
        "advert inside",
        "reader comments",
    ],
)
def test_extracts_only_article_text(page):
    assert extract_page_text(page) == f"Title {FIRST} Yes. {SECOND}"


TEASERS = "".join(
    f"<article><h2>More</h2><p>{generate_text(seed, 45)}</p></article>"
    for seed in (5, 6, 7)
)
LAYOUTS = {
    "page in a form": f"<form><nav>{MENU}</nav><div>{BODY}</div><div class=sidebar>{OTHER}</div></form>",
    "named wrappers": f"<form><div class=content-sidebar-wrap><main>{BODY}</main><aside>{OTHER}</aside></div></form>",
    "teasers beside plain text": f"<div>{BODY}</div><div>{TEASERS}</div>",
    "teasers beside an article": f"<main>{TEASERS}<article>{BODY}</article>{TEASERS}</main>",
    "camel case": f"<div>{BODY}<div id=readerComments>{OTHER}</div><p class=SideBar>{OTHER}</p></div>",
    "comments under a heading": f"<article>{BODY}<div><h3>2 Comments</h3><p>{OTHER}</p></div></article>",
    "comments as articles": f"<div>{BODY}</div><article class=comment-body>{OTHER}</article>",
    "links inside": f"<article><h1>Title</h1><ul>{MENU}</ul><p>{FIRST}<ul>{MENU}</ul>Yes.<ul>{MENU}</ul><p>{SECOND}",
    "table": f"<table><tr><td><ul>{MENU}</ul><td>{BODY}</table><div><div>&copy; 2020 Someone</div></div>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_alternative_layouts(layout):
    assert extract_page_text(LAYOUTS[layout]) == f"Title {FIRST} Yes. {SECOND}"


@pytest.mark.parametrize(
    "page",
    [
        f"<div class=header><h1>Site</h1><ul>{MENU}</ul></div>",
        f"<header><h1>Site</h1><p>{OTHER}</p></header>",
        f"<div class=cookie-wrapper>{OTHER}</div><form>{OTHER}</form>",
    ],
    ids=["labelled header", "header element", "notice and form"],
)
def test_boilerplate_only_page_yields_empty_text(page):
    assert extract_page_text(page) == ""


LONG = generate_text(8, 700)
FIGURE = "<figure><img></figure>"
SPLIT_ARTICLES = {
    "in the page": f"<div>{LONG}</div>{FIGURE}<div>{SECOND}</div>",
    "in a container": f"<div><div>{LONG}</div>{FIGURE}<div>{SECOND}</div></div><div><div>{FIRST}</div></div>",
    "deeply nested": f"<div><div><div><div>{LONG}</div></div></div><div>{SECOND}</div></div><div>{FIRST}</div>",
    "in main": f"<main><div>{LONG}</div>{FIGURE}<div>{SECOND}</div></main><div>{FIRST}</div>",
    "in sections": f"<body><section><div>{LONG}</div></section><section><div>{SECOND}</div></section>",
    "around a picture": f"<div><div>{LONG}</div></div>{FIGURE}<div><div>{SECOND}</div></div>",
    "beside a teaser": f"<div><article>{LONG}<ul>{MENU}</ul>{SECOND}</article><article>{FIRST}</article></div>",
}


@pytest.mark.parametrize("layout", SPLIT_ARTICLES)
def test_preserves_short_closing_section_of_long_article(layout):
    assert extract_page_text(SPLIT_ARTICLES[layout]) == f"{LONG} {SECOND}"


def test_preserves_short_intro_next_to_headline():
    page = f"<div><h1>Title</h1><p>{SECOND}</div><div><div>{LONG}</div></div><div><div>{FIRST}</div></div>"
    assert extract_page_text(page) == f"Title {SECOND} {LONG}"


def test_boilerplate_keywords_inside_article_do_not_truncate_it():
    code = "<pre>x = 1 <span class=comment># one</span></pre>"
    page = f"<article><h1>Title</h1><h4>3 comments</h4><p>{FIRST}<h2 id=related-work>Related work</h2>{code}</article>"
    assert (
        extract_page_text(page) == f"Title 3 comments {FIRST} Related work x = 1 # one"
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = '<p title="a > b">  Fish&nbsp;&amp;\n <b>ch</b>ips &lt;p&gt; 1 < 2 &#233;&#x41; <a href=x>here</a></p>'
    assert extract_page_text(page) == "Fish & chips <p> 1 < 2 éA here"


@pytest.mark.parametrize(
    "unit",
    ["<", "<a ", "<!--", "<div>", "</b>", "<script>", '<p a="', "<p a='>", "&#", "9"],
)
def test_malformed_markup_takes_linear_time(unit):
    assert extract_page_text(f"<p>start &#{unit * 100_000}").startswith("start")


def test_deeply_nested_wrappers_take_linear_time():
    assert extract_page_text(f"{'<form><h1></h1>' * 30_000}<p>{FIRST}") == FIRST


def test_handles_edge_case_rows(spark):
    long_text = generate_text(4, 100_000)
    rows = [
        (1, None),
        (2, ""),
        (3, "<nav>Menu</nav>"),
        *[(None, "plain")] * 2,
        (4, f"<p>{long_text}"),
    ]
    pages = with_colliding_columns(
        spark.createDataFrame(rows, "page_id bigint, html string").selectExpr(
            "*", "7 AS text"
        )
    )
    extracted = extract_main_text(pages)
    assert extracted.columns == ["page_id", "text", *COLLIDING_COLUMNS]
    expected = [(1, ""), (2, ""), (3, ""), *[(None, "plain")] * 2, (4, long_text)]
    assert sort_rows(row[:2] for row in extracted.collect()) == sort_rows(expected)
    assert extract_main_text(pages.where("page_id < 0")).collect() == []


def test_query_extracts_every_article(spark):
    expected = []
    for page_id, url, page in read_table_rows(
        "sf0.01", "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(html_extraction(spark, data_dir("sf0.01")).collect()) == sort_rows(
        expected
    )
