"""Main texts of odd and damaged pages.  All pages here are made up for the tests."""

import time

import pytest

from lading.llm.html_text import main_text

PAGE = "<body><nav>Menu</nav><article><h1>Title</h1><p>One, two, three.</p>{}</article></body>"


@pytest.mark.parametrize("part,lines", [
    ('<h2 id="related">Related work</h2><p>More.</p>', ["Related work", "More."]),
    ('<section id="notice"><h2>Notice</h2><p>Some text.</p></section>', ["Notice", "Some text."]),
    ('<p>a <span class="ad">buy <span>now</span></span> b</p>', ["a b"]),
    ('<p>a <button>x</button> b <select><option>1</select> c</p>', ["a b c"]),
    ('<p>a <button>never closed</p><p>b</p>', ["a", "b"]),
    ('<section id="comments"><p>A reader, one, two.</p></section>', []),
    ('<div class="ad">x</div><p title="a > b">c</p>', ["c"]),
    ("<ul><li>a<li>b<ul><li>c</ul><li>d</ul>", ["a", "b", "c", "d"]),
])
def test_parts_of_an_article(part, lines):
    assert main_text(PAGE.format(part)).split("\n") == ["Title", "One, two, three.", *lines]


@pytest.mark.parametrize("page", [
    '"' + "<p x " * 200_000, '<a ">" ' * 100_000, "<div>" * 50_000 + "text, text" + "</div>" * 50_000, "<div><p>a, b" * 40_000,
    "<div>" * 20_000 + "</ul>" * 100_000, "<div>" * 20_000 + "<li>x" * 20_000, "<li><ul>" + "<div>" * 20_000 + "<li>x" * 20_000,
    "<div class=comment><p>a,b,c</p></div>" * 20_000, "<" * 1_000_000, "<!--" * 200_000], ids=range(10))
def test_damaged_pages_take_no_longer_than_others(page):
    start = time.process_time()
    main_text(page)
    assert time.process_time() - start < 5
