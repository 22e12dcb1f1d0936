"""All HTML pages in this module are synthetic test data."""

import html
import re
import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from deedmill.llm.jobs import page_texts
from deedmill.llm.main_text import extract_main_text, main_text
from deedmill.sources.tables import read_table
from tests.llm.corpus import VERY_LONG_TEXT

FIRST = (
    "The river rose in the night, and by the morning it had covered the lower road. "
    "It was the third flood of the year, and the people of the town were not surprised by it."
)
SECOND = (
    "A new wall is to be built in the spring, but the council has not said who will pay for it "
    "or how high it is going to be when all of the work on the bank has been done."
)
COMMENT_TEXT = (
    "I have to say that this is one of the best things that I have read in a long time, and I "
    "will be sure to tell all of my friends about it when I see them at the end of the week."
)
NAVIGATION_HTML = (
    '<ul><li><a href="/">Home</a></li><li><a href="/news">All the news</a></li></ul>'
)
ARTICLE_HTML = f"<h1>Flood</h1><p>{FIRST}</p><p>Oh dear.</p><h2>Next</h2><p>{SECOND}</p><p>The end.</p>"
EXPECTED = "\n\n".join(["Flood", FIRST, "Oh dear.", "Next", SECOND, "The end."])


@pytest.mark.parametrize(
    "page",
    [
        f"<div>{NAVIGATION_HTML}</div><div>Log in</div><div>{ARTICLE_HTML}</div><div>© 2020</div>{NAVIGATION_HTML}",
        f"<header><h1>Gazette</h1></header><main>{ARTICLE_HTML}</main><aside>{COMMENT_TEXT}</aside>",
        f"<div>{COMMENT_TEXT}</div><article>{ARTICLE_HTML}</article><footer>{COMMENT_TEXT}",
        f'<div class="cookieBanner">{COMMENT_TEXT}</div><div>{ARTICLE_HTML}</div><p id="comments">{COMMENT_TEXT}',
        f'<article>{ARTICLE_HTML}<section class="comments"><article>{COMMENT_TEXT}</article></section>',
        f'<form><div class="with-sidebar sidebar-wrap"><article>{ARTICLE_HTML}</article></div></form>',
        f"<main><article>{ARTICLE_HTML}</article><article><p>{COMMENT_TEXT}</p></article></main>",
        f'<div id="content"><div class="post">{ARTICLE_HTML}</div><div class="side">{COMMENT_TEXT}</div></div>',
        f"<article>{ARTICLE_HTML}<h3>More stories</h3>{NAVIGATION_HTML}<form><p>{COMMENT_TEXT}</p></form></article>",
        f"<article>{ARTICLE_HTML.replace('<h2>', f'<div class=ad>{COMMENT_TEXT}</div><h2>')}</article>",
        f"<article>{ARTICLE_HTML.replace('<h1>Flood</h1>', '<header><h1>Flood</h1></header>')}",
        f'<title>{COMMENT_TEXT}</title><script>a = "<p>{COMMENT_TEXT}</p>"</script>{ARTICLE_HTML}<!-- {COMMENT_TEXT} -->',
        f'{ARTICLE_HTML}<p hidden>{COMMENT_TEXT}</p><div style="display: none">{COMMENT_TEXT}</div>',
        f"<table><tr><td>{NAVIGATION_HTML}<td>{ARTICLE_HTML}<td>Weather</table>",
        f"<div><p>{COMMENT_TEXT}</div><div>{ARTICLE_HTML}</div><div><div>Ann said</div><p>{COMMENT_TEXT}</div>",
        f"<div class=x>{ARTICLE_HTML.replace('<h2>', '</div><div class=x><h2>')}</div><div>{COMMENT_TEXT}",
        f'<form>{NAVIGATION_HTML}<div id="content">{ARTICLE_HTML}</div><div class="footer">{COMMENT_TEXT}</div></form>',
        f'<div class="layout-sidebar"><div>{ARTICLE_HTML}</div><div class="sidebar">{COMMENT_TEXT}</div></div>',
        f'<div class="widget"><div class="post">{ARTICLE_HTML}</div></div><p class="widget">{COMMENT_TEXT}',
        f'<div class="post comments-open">{ARTICLE_HTML}</div><footer>{COMMENT_TEXT}</footer>',
        f"<article>{ARTICLE_HTML.replace('<h2>', '<span class=ad>Advertisement</span><h2>')}</article>",
        f"<div>{ARTICLE_HTML}<h3>2 Comments</h3><h4>Ann</h4><p>{COMMENT_TEXT}<h4>Bo</h4><p>{COMMENT_TEXT}</div>",
        f'<main>{ARTICLE_HTML}</main><div class="sidebar"><div class="content">{COMMENT_TEXT * 5}</div></div>',
    ],
)
def test_extracts_only_article_text(page):
    assert extract_main_text(page) == EXPECTED


@pytest.mark.parametrize(
    "wrapper", ['<div class="page sidebar-right">', f"<header>{NAVIGATION_HTML}"]
)
def test_extracts_untitled_article_inside_wrapper(wrapper):
    page = f"{wrapper}<article><h2>Flood</h2><p>{FIRST}</p></article><aside>{COMMENT_TEXT}</aside>"
    assert extract_main_text(page) == f"Flood\n\n{FIRST}"


@pytest.mark.parametrize(
    "furniture",
    ["<aside>", "<footer>", '<div id="comments">', '<div class="cookie"><form>'],
)
def test_boilerplate_only_page_yields_empty_text(furniture):
    assert (
        extract_main_text(
            f"<header><h1>Gazette</h1></header>{furniture}<article><p>{COMMENT_TEXT}"
        )
        == ""
    )


def test_comment_headings_do_not_truncate_article():
    page = f"<article><h1>Flood</h1><h4>3 comments</h4><p>{FIRST}<h2>Comments</h2><p>{SECOND}"
    assert extract_main_text(page).endswith(f"{FIRST}\n\nComments\n\n{SECOND}")


def test_short_blocks_inherit_label_of_nearest_classified_neighbours():
    short_blocks = "<div>42 | 17</div><div>See below</div>"
    between_prose = extract_main_text(f"<p>{FIRST}</p>{short_blocks}<p>{SECOND}</p>")
    assert between_prose == f"{FIRST}\n\n42 | 17\n\nSee below\n\n{SECOND}"
    assert (
        extract_main_text(
            f"<p>{FIRST}</p>{NAVIGATION_HTML}{short_blocks}{NAVIGATION_HTML}"
        )
        == FIRST
    )


def test_keeps_non_prose_paragraphs_under_title():
    page = f"{NAVIGATION_HTML}<div><h1>Scores</h1><p>Rovers 2 | United 1</p><p>City 0 | Town 0</p></div>Help"
    assert extract_main_text(page) == "Scores\n\nRovers 2 | United 1\n\nCity 0 | Town 0"


def test_classifies_long_blocks_by_stop_word_and_link_density():
    keywords = "cheap flights hotels cars deals " * 8
    assert (
        extract_main_text(f"<div>{keywords}</div>{NAVIGATION_HTML}<div>{FIRST}</div>")
        == FIRST
    )
    assert (
        extract_main_text(f'<p>{FIRST}</p><p><a href="/more">{SECOND}</a></p>') == FIRST
    )


def test_handles_html_entities_whitespace_and_inline_markup():
    page = (
        '<article><P title="a>b"> Caf&eacute; &amp;amp;\n <b>b</b>ar&nbsp;&#x1F600;<br>1 < 2'
        f'<p>See <a href="/x">this</a> now &#{"9" * 5_000};<br> <br>Bye'
    )
    assert extract_main_text(page) == "Café &amp; bar 😀 1 < 2\n\nSee this now �\n\nBye"


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(
        st.sampled_from("< > </ <p <a <li <![ <!-- <br <script <main = ' & x".split())
    )
)
def test_malformed_markup_does_not_raise(fragments):
    text = extract_main_text("".join(fragments))
    assert text == text.strip()


@pytest.mark.parametrize(
    "unit", ["<div>", "<b></i>", "<a b='", "<!--", "<", "<p><b>", "<main>x"]
)
def test_adversarial_pages_take_linear_time(unit):
    start_time = time.process_time()
    extract_main_text(unit * 50_000)
    assert time.process_time() - start_time < 5


def test_extracts_sample_articles_in_full(spark, sample_root):
    data_dir = str(sample_root / "sf0.01")
    pages_df = page_texts(spark, data_dir).join(
        read_table(spark, data_dir, "pages"), "page_id"
    )
    for row in pages_df.collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", row.html)[1]
        )
        block_texts = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        assert row.text == "\n\n".join(
            filter(None, block_texts)
        ) and row.n_chars == len(row.text)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    texts = [row[0] for row in odd_docs.select(main_text("text")).collect()]
    assert texts == [""] * 11 + [VERY_LONG_TEXT]
    assert no_docs.select(main_text("text")).collect() == []
