"""Layouts and malformed pages, made up for the test."""

import time

import pytest

from matchframe.llm.main_text import content_score, extract_text, page_blocks

STORY = "The river rose again last night, and the town waited for the morning. " * 4
PARAGRAPH = f"<p>{STORY}</p>"
TEXT = STORY.strip()


@pytest.mark.parametrize("page", [
    f"<form id=f><nav><a href=/>Home</a></nav><div>{PARAGRAPH}</div></form>",
    f"<div class='content has-sidebar'>{PARAGRAPH}<div class=sidebar>Other things to read today.</div></div>",
    f"<main class='post ad-free'>{PARAGRAPH}</main><section class=comments><article>{PARAGRAPH * 5}</article></section>",
    f"<div class='site comments-open'>{PARAGRAPH}</div><div class='cookie-banner'>We store cookies. Accept them all?</div>",
    f"<svg/><article>{PARAGRAPH}</article><form><p>Write your name and address here.</p></form>"])
def test_frames_keep_their_article(page):
    assert extract_text(page) == TEXT


def test_stray_quotes_and_unfinished_tags_are_no_text():
    assert extract_text(f'<article><p class="a"">{STORY}</p></article><div cla') == TEXT
    assert extract_text(f"<article><p title='a > b'>{STORY}</p><!-- > --></article>") == TEXT
    assert extract_text("<article><p>Less is written &lt; or 1 < 2 by people.</p></article>") == \
        "Less is written < or 1 < 2 by people."


def test_the_cut_keeps_a_link_between_paragraphs():
    page = f"<article>{PARAGRAPH}<p><a href=/>Read the report</a></p>{PARAGRAPH}</article>"
    assert [content_score(b) > 0 for b in page_blocks(page)] == [True, False, True]
    assert extract_text(page) == f"{TEXT}\n\nRead the report\n\n{TEXT}"


@pytest.mark.parametrize("piece", ["<a ", '<a b=">" ', '<a b="', "</a ", "<svg>", "<!", "<div>", "<select>x "])
def test_malformed_pages_take_linear_time(piece):
    begin = time.process_time()
    extract_text(piece * 20_000)
    assert time.process_time() - begin < 5
