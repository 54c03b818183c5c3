"""Custom elements and icons inside an article."""

import pytest

from tillroll.llm import main_text

BEFORE, AFTER = "The first sentence of the article is here.", "The second one follows it, and it is longer."


@pytest.mark.parametrize(
    "between",
    [
        '<svg-icon name="x"></svg-icon>',
        "<select-box></select-box>",
        '<svg class="a>b" width="1"/>',
        "<svg/>",
        "<svg><path d='M0'/><text>no</text></svg>",
        "<SVG\nwidth='1'><title>no</title></SVG>",
        "<select><option>no</select>",
    ],
)
def test_text_after_icons_and_custom_elements_stays(between):
    page = f"<nav><a href=x>x</a></nav><article><h1>Title</h1><p>{BEFORE} {between} {AFTER}</p><p>{AFTER}</p></article>"
    assert main_text.default_model().main_text(page) == f"Title {BEFORE} {AFTER} {AFTER}"


PROSE = "Some plain sentence of ordinary prose that goes on for a while, as they do. And then a second one follows it."


def test_stray_quotes_cost_no_text():
    page = f"""<div class=article><p class="a"">{PROSE}</p><p>He met <a title=Bob's href=/x>his friend</a> in town.</p><p>It isn't lost.</p></div>"""
    assert main_text.default_model().main_text(page) == f"{PROSE} He met his friend in town. It isn't lost."


def test_article_on_a_page_without_names():
    links = "<div><a href=/>Home</a> <a href=/news>News</a></div>"
    page = f"<html><body>{links}<div><div>{PROSE}</div><div>{PROSE} The end.</div><div>{PROSE}</div></div><div>&copy; 2020 <a href=/l>Legal</a></div>"
    assert main_text.default_model().main_text(page) == f"{PROSE} {PROSE} The end. {PROSE}"


def test_links_in_an_article_stay_and_comments_go():
    sources = "<ul><li><a href=/a>First source</a></li><li><a href=/b>Second source</a></li></ul>"
    page = f"<nav><ul><li><a href=/>Home</a></li></ul></nav><article><p>{PROSE}</p>{sources}<p>{PROSE}</p></article><div id=disqus_thread><p>I don't agree.</p></div>"
    assert main_text.default_model().main_text(page) == f"{PROSE} First source Second source {PROSE}"
