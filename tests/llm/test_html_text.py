"""Tests for HTML main text extraction, using synthetic pages."""

import html
import math
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from dishlane.llm import queries
from dishlane.llm.html_blocks import parse_blocks
from dishlane.llm.html_text import (
    extract_main_text,
    compute_fused_score,
    extract_page_text,
    compute_retention_weight,
    compute_smoothed_scores,
)
from dishlane.llm.tag_paths import PathTree
from dishlane.operators.frames import create_literal_table
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, read_table_rows

FIRST_PARAGRAPH = (
    "The harbour reopened on Monday, three weeks after the storm, and a ferry left at dawn. "
    * 2
    + "It was full."
)
SECOND_PARAGRAPH = "Repairs to the northern pier will take longer. The council expects them to last until spring, at least."
READER_COMMENT = (
    "I was there, and it was not like that at all. People should check first."
)

ARTICLE_HTML = f"<h1>Harbour reopens</h1><p>{FIRST_PARAGRAPH}<h2>Next</h2><p>{SECOND_PARAGRAPH}<ul><li>Pier<li>Crane</ul><p>Ends."
ARTICLE_TEXT = "\n\n".join(
    [
        "Harbour reopens",
        FIRST_PARAGRAPH,
        "Next",
        SECOND_PARAGRAPH,
        "Pier",
        "Crane",
        "Ends.",
    ]
)
LINKS = (
    "<ul>"
    + '<li><a href="/a">Another story that you may like, really.</a></li>' * 9
    + "</ul>"
)

LAYOUTS = {
    "semantic tags": f"""<header><h1>The Daily</h1></header><nav>{LINKS}</nav><main><article>{ARTICLE_HTML}
        <aside>{READER_COMMENT}</aside><form><p>Sign up, today.</p><button>Go</button></form></article>
        <section><article><p>{READER_COMMENT * 9}</p></article></section></main><footer>{READER_COMMENT}</footer>""",
    "class names": f"""<body class="has-sidebar"><div class="cookieNotice">{READER_COMMENT}</div>
        <div class="wrap with-sidebar"><div id="story">{ARTICLE_HTML}<div class="ad-slot">{READER_COMMENT}</div></div>
        <div class="sidebar"><p>{READER_COMMENT * 9}</div></div><div id="comments"><p>{READER_COMMENT * 9}</p></div>""",
    "no hints": f"""<div>{LINKS}</div><div><div>{ARTICLE_HTML}<h3>More</h3>{LINKS}</div><div><p>{READER_COMMENT}</p></div></div>
        <div>{f"<div><b>Kim</b><p>{READER_COMMENT}</p></div>" * 12}</div><div>© The Daily. All rights reserved.</div>""",
    "meaningless names": f"""<div class="aa">{READER_COMMENT}</div><div class="bb">{ARTICLE_HTML}</div>
        <div class="cc">{f'<div class="dd"><p>{READER_COMMENT}</p></div>' * 12}</div>""",
    "layout table in a form": f"<form><table><tr><td>{LINKS}<td>{ARTICLE_HTML}<td><p>{READER_COMMENT}<tr><td>Imprint</table></form>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    head = '<html><head><title>Daily</title><style>p{}</style><script>let end = "</p>";</script></head>'
    assert extract_page_text(head + LAYOUTS[layout]) == ARTICLE_TEXT


BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
WHOLE_ARTICLES = {
    "section ids": f"""<article><h1>Trial</h1>{BODY}<section id="side-effects"><h2>Side effects</h2><p>None.</section>
        <section id="related-work"><p>{SECOND_PARAGRAPH}</section></article>""",
    "heading id": f'<article><h1>Vote</h1>{BODY}<h2 id="social-policy">Social policy</h2>{BODY}</article>',
    "code": f'<article>{BODY}<div class="hl"><pre>x = 1 <span class="hljs-comment"># one</span></pre></div></article>',
    "title above a tagged article": f'<h1>Feeds</h1><article class="post tag-social-media">{BODY}</article>',
    "wrapper name": f'<div class="content has-sidebar"><h2>Harbour</h2>{BODY}</div>',
    "page-wide form": f"<form><h2>Harbour</h2>{BODY * 2}</form>",
    "two parts": f"<div><h1>Harbour</h1>{BODY * 2}<p>{FIRST_PARAGRAPH}</div><div>{BODY}</div>",
    "two untitled parts": f"<div>{BODY * 10}</div><img><div>{BODY}</div>",
    "boxed paragraphs": "<main><h1>Harbour</h1>"
    + f'<div class="p"><p>{FIRST_PARAGRAPH}</div>' * 5
    + '<div class="p"><p>Ends.',
    "lines without paragraphs": f"<div><h1>Harbour</h1>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br><br>Ends.</div>",
    "table and quote": f"<div>{BODY}<table><tr><td class=n>1<td>2</table><blockquote>Yes.</blockquote></div>",
}


@pytest.mark.parametrize("case", WHOLE_ARTICLES)
def test_keeps_full_article_despite_misleading_attributes_or_wrappers(case):
    expected = "\n\n".join(
        block.text for block in parse_blocks(WHOLE_ARTICLES[case])[1]
    )
    assert (
        extract_page_text(
            f"<div>{LINKS}</div>{WHOLE_ARTICLES[case]}<footer>{READER_COMMENT}</footer>"
        )
        == expected
    )


@pytest.mark.parametrize("names", [("werbung", "kommentare"), ("x7", "y9")])
def test_removes_embedded_adverts_and_comments_regardless_of_class_name(names):
    advert = f'<div class="{names[0]}">Jetzt kaufen und sparen!</div>'
    comments = f'<div class="{names[1]}"><p>Toller Artikel, danke!</p><p>{READER_COMMENT}</p></div>'
    page = f"<article><h1>Hafen</h1>{BODY}{advert}{BODY}{comments}</article>"
    assert extract_page_text(page) == "\n\n".join(
        ["Hafen", FIRST_PARAGRAPH, SECOND_PARAGRAPH, FIRST_PARAGRAPH, SECOND_PARAGRAPH]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_zero_threshold_keeps_all_blocks(layout):
    assert extract_page_text(LAYOUTS[layout], 0).split("\n\n") == [
        block.text for block in parse_blocks(LAYOUTS[layout])[1]
    ]


def test_text_length_and_punctuation_distinguish_similar_paths():
    def make_page(*texts):
        return "".join(f"<div><p>{text}</p></div>" for text in texts)

    unpunctuated = re.sub("[.,]", "", FIRST_PARAGRAPH)
    assert (
        extract_page_text(make_page(FIRST_PARAGRAPH, unpunctuated))
        == extract_page_text(make_page(unpunctuated, "Yes, no.", FIRST_PARAGRAPH))
        == FIRST_PARAGRAPH
    )


@pytest.mark.parametrize(
    "page",
    [*LAYOUTS.values(), *WHOLE_ARTICLES.values()],
    ids=[*LAYOUTS, *WHOLE_ARTICLES],
)
def test_smoothed_scores_match_sum_over_all_path_pairs(page):
    def get_self_and_ancestors(path):
        return {path, *get_self_and_ancestors(path.parent)} if path else set()

    elements, blocks = parse_blocks(page)
    tree = PathTree(elements, blocks)
    for path, score in compute_smoothed_scores(tree.paths).items():
        path_text = "".join(
            block.text
            for block, block_path in zip(blocks, tree.of_blocks)
            if block_path is path
        )
        assert (path.chars, path.marks) == (
            len(path_text),
            sum(map(path_text.count, ".,;:!?")),
        )
        weights = [
            math.prod(
                node.flow
                for node in get_self_and_ancestors(path) ^ get_self_and_ancestors(other)
            )
            for other in tree.paths
        ]
        total = sum(
            weight * compute_fused_score(other)
            for weight, other in zip(weights, tree.paths)
        )
        assert score == pytest.approx(compute_retention_weight(path) * total)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("plain &amp;amp; simple &#x1F642; &lt;b&gt;", "plain &amp; simple 🙂 <b>"),
        (
            "<p> a\n\t b&nbsp;<b>c</b>d<br>e<!-- no --> <p>f<br><br>g",
            "a b cd e\n\nf\n\ng",
        ),
        ("<b><p>one</b> two</p>", "one two"),
        (
            "<p>seen<span hidden>not<span>this</span>either</span><i style='display: none'>no</i></p>",
            "seen",
        ),
        (
            "<article><header><h1><a href=/>Title</a></h1><p>By Kim</header><p>Text</article>",
            "Title\n\nText",
        ),
        (
            f"<div class=post><div class=post-header><h1>Title</h1>By Kim</div><p>{SECOND_PARAGRAPH}",
            f"Title\n\n{SECOND_PARAGRAPH}",
        ),
        (
            f"<div><p>{FIRST_PARAGRAPH}</p><div class=quote><p>Yes.</div><p>{SECOND_PARAGRAPH}</div>",
            f"{FIRST_PARAGRAPH}\n\nYes.\n\n{SECOND_PARAGRAPH}",
        ),
        (f"<nav>Home</nav><article></article><footer>{READER_COMMENT}</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
        (f"<p>&#{'9' * 5000};<![if x]>", "\ufffd"),
    ],
    ids=range(10),
)
def test_text_is_decoded_and_formatted(page, text):
    assert extract_page_text(page) == text


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.sampled_from(
            [
                "<",
                ">",
                "&",
                "<!--",
                "x. ",
                "<![",
                "<a href=x>",
                "<div class=ad>",
                "<span hidden>",
                "<p/>",
            ]
        )
        | st.from_regex(
            r"</?(p|li|ul|td|tr|h1|a|b|br|div|span|body|svg|article|header|form|script)>",
            fullmatch=True,
        )
    )
)
def test_malformed_html_yields_whitespace_normalized_blocks(parts):
    text = extract_page_text("".join(parts))
    assert all(block == " ".join(block.split()) for block in text.split("\n\n"))


def test_every_page_row_is_returned(spark):
    rows = [
        (None, None),
        (1, ""),
        (2, "<p>🙂"),
        (2, "<p>🙂"),
        (3, f"<p>{SECOND_PARAGRAPH}" * 20_000),
    ]
    pages = with_conflicting_columns(
        create_literal_table(spark, rows, "page_id bigint, html string"),
        "text",
        "n_chars",
    )
    texts = ["", "", "🙂", "🙂", "\n\n".join([SECOND_PARAGRAPH] * 20_000)]
    result = extract_main_text(pages).select("page_id", "text", "n_chars")
    assert_rows(
        result, [(page_id, text, len(text)) for (page_id, _), text in zip(rows, texts)]
    )
    assert extract_main_text(pages.limit(0)).collect() == []


def extract_article_text(page):
    parts = re.split(
        "</?(?:p|h1)>", page.partition("<article>")[2].partition("</article>")[0]
    )
    blocks = [
        " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split()) for part in parts
    ]
    return "\n\n".join(filter(None, blocks))


@pytest.mark.parametrize("name", ["", ' class="k3"'])
def test_extracts_articles_without_semantic_tags_or_attributes(small_dir, name):
    for row in read_table_rows(small_dir, "pages"):
        generic_html = re.sub(
            r"(</?)(?:article|aside|footer|header|main|nav)\b", r"\1div", row["html"]
        )
        assert extract_page_text(
            re.sub(' (?:class|id)="[^"]*"', name, generic_html)
        ) == extract_article_text(row["html"])


def test_query_returns_article_text_for_each_page(spark, small_dir):
    expected = [
        (row["page_id"], row["url"], extract_article_text(row["html"]))
        for row in read_table_rows(small_dir, "pages")
    ]
    assert_rows(
        queries.page_main_text(spark, small_dir),
        [(*row, len(row[2])) for row in expected],
    )
