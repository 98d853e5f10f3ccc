"""Tests for article extraction on synthetic pages, including deliberately malformed HTML."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rillgauge.llm.html_extraction import extract_main_text, extract_article_text
from tests.llm.corpora import assert_extra_columns_preserved, with_conflicting_columns
from tests.support import assert_same_rows, create_df

FIRST_PARAGRAPH = "The river rose overnight, flooding meadows, lanes and cellars, before it fell again as quickly as it had come."
SECOND_PARAGRAPH = "Engineers, who had warned of this for years, will now raise the wall, widen the weir and dredge the basin."
THIRD_PARAGRAPH = "Residents, for their part, are drying carpets, counting losses and asking, once more, who is going to pay."
BODY = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p><p>{THIRD_PARAGRAPH}</p>"
ARTICLE = f"{FIRST_PARAGRAPH}\n\n{SECOND_PARAGRAPH}\n\n{THIRD_PARAGRAPH}"
USER_COMMENT_HTML = "<p>Well, I said so, again and again, and nobody, not one of them, ever listened, did they, now.</p>"
LINK_LIST_HTML = (
    "<ul>"
    + "<li><a href='/x'>Another story, with a long, long, tempting headline</a>" * 12
    + "</ul>"
)


@pytest.mark.parametrize(
    "html",
    [
        f"<header><h1>Site</h1></header><nav>{LINK_LIST_HTML}</nav><article>{BODY}</article><aside>{USER_COMMENT_HTML * 9}</aside>",
        f"<div>{LINK_LIST_HTML}</div><div><div>{BODY}</div><div>Open daily</div></div><div>All rights reserved.</div>",
        f"<div class='post'>{BODY}</div><div id='userComments'><article>{USER_COMMENT_HTML * 20}</article></div>",
        f"<body class='has-sidebar'><form><div class='ad-frame'><main>{BODY}</main></div></form>{USER_COMMENT_HTML}",
        f"<div class='cookie-notice'>{USER_COMMENT_HTML}</div><div class='wrap with-sidebar'>{BODY}<form>{USER_COMMENT_HTML}</form></div>",
        f"<article><p>{FIRST_PARAGRAPH}<div class='ad'>{USER_COMMENT_HTML}</div><p><b>{SECOND_PARAGRAPH}<br><p>{THIRD_PARAGRAPH}{LINK_LIST_HTML}</article>",
        f"<article><section><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</section><section><div><p>{THIRD_PARAGRAPH}</div></section></article>",
        f"<div class='part'><p>{FIRST_PARAGRAPH}<p>{SECOND_PARAGRAPH}</div><div>{LINK_LIST_HTML}</div><div class='part'><p>{THIRD_PARAGRAPH}</div>",
        f"<table><tr><td>{LINK_LIST_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<br> <br/>{THIRD_PARAGRAPH}<tr><td>Imprint</table>",
        f"<script>var a = '</p><p>x';</script><style>p {{}}</style><!-- <p>x --><div>{BODY}<p hidden>x</div>",
        f"<div>{BODY}<p><span class='share'><b>Share this</b></span></p><div role='dialog'>{USER_COMMENT_HTML}</div>",
        f"<![endif]><![bogus[ x ]]></div></p><div>{BODY}",
    ],
)
def test_extracts_article_without_boilerplate(html):
    assert extract_article_text(html) == ARTICLE


@pytest.mark.parametrize(
    "heading",
    ["Comments", "12 Responses", "Reader comments (3)", "Kommentare:", "2 comentarios"],
)
def test_detects_long_unlabelled_comment_sections_by_heading(heading):
    comments_html = (
        f"<h3>{heading}</h3>"
        + f"<div>{USER_COMMENT_HTML * 5}</div>" * 20
        + "<h3>Leave a reply</h3><form>Name</form>"
    )
    assert (
        extract_article_text(f"<div>{BODY}</div><div>{comments_html}</div>") == ARTICLE
    )
    assert extract_article_text(f"<article>{BODY}{comments_html}</article>") == ARTICLE


def test_keeps_article_section_titled_comments():
    html = f"<article><p>{FIRST_PARAGRAPH}</p><h2>Comments</h2><div>{SECOND_PARAGRAPH}</div><p>{THIRD_PARAGRAPH}</p></article>"
    assert (
        extract_article_text(html)
        == f"{FIRST_PARAGRAPH}\n\nComments\n\n{SECOND_PARAGRAPH}\n\n{THIRD_PARAGRAPH}"
    )


def test_decodes_entities_normalises_whitespace_and_preserves_block_order():
    html = "<article><h1> A &amp; B </h1>lead<p>x\n\t y<br>z &lt;b&gt; &#x1F600;<i>!</i></p><p> </p><ul><li>1<li>2</ul>"
    assert extract_article_text(html) == "A & B\n\nlead\n\nx y z <b> 😀!\n\n1\n\n2"


def test_keeps_inline_links_and_duplicate_paragraphs():
    html = "<article><p>See <a href='/a'>the map</a>.<p>Again.<p>Again."
    assert extract_article_text(html) == "See the map.\n\nAgain.\n\nAgain."


def test_keeps_story_with_headline_despite_boilerplate_class_name():
    assert (
        extract_article_text(
            f"<div class='story share-enabled'><h1>Flood</h1>{BODY}</div>Imprint"
        )
        == f"Flood\n\n{ARTICLE}"
    )


def test_selects_first_article_on_tie():
    assert (
        extract_article_text(
            "<article><p>first</p></article><article><p>other</p></article>"
        )
        == "first"
    )


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <a> <li> <br> <nav> <!-- <![ <script> & &# < > x , '".split()
        )
    )
)
def test_malformed_html_returns_trimmed_text(fragments):
    text = extract_article_text("".join(fragments))
    assert text == text.strip()


def test_handles_empty_duplicate_deeply_nested_and_long_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINK_LIST_HTML}</nav><footer>{USER_COMMENT_HTML}</footer>", ""),
        ("plain 😀", "plain 😀"),
        ("plain 😀", "plain 😀"),
        ("<div><span>" * 20_000 + FIRST_PARAGRAPH, FIRST_PARAGRAPH),
        (BODY * 5000, "\n\n".join([ARTICLE] * 5000)),
    ]
    pages_df = with_conflicting_columns(
        create_df(spark, "html string", [case[:1] for case in cases]), "text", "n_chars"
    )
    extracted_df = extract_main_text(pages_df)
    assert_same_rows(
        extracted_df.select("html", "text", "n_chars"),
        [(*case, len(case[1])) for case in cases],
    )
    assert_extra_columns_preserved(extracted_df)
