"""Extraction of main texts: what belongs to an article, and wrappers of hosts. All pages are made up for the tests."""

from __future__ import annotations

import random

import pytest

from cityflow.llm.extraction import Wrapper, align, extract_main_text, is_aside, main_region, main_text, merged, page_blocks, page_wrapper, _as_json

WORDS = "river stone cloud window garden letter market silver winter bridge candle forest harbour island jacket kettle".split()


def prose(seed: int, n: int = 30) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.mark.parametrize(
    ("inside", "text"),
    [
        ('<p class="navy">One</p><p>Two</p>', "One\n\nTwo"),
        ('<section id="related-work"><h2>Related work</h2><p>One</p></section>', "Related work\n\nOne"),
        ('<p class="ad">Buy<p>One</p><p>Two</p>', "One\n\nTwo"),
        ('<ul><li class="related">More<li>One</ul><p>Two', "One\n\nTwo"),
        ('<p>One</p><div id="comment-list"><p>Nice!</p></div><p class="cookie-notice">Cookies</p><form><p>Mail</p></form>', "One"),
        ("<p>One <b>two<p>Three</b> four<div>Five</div>", "One two\n\nThree four\n\nFive"),
        ("<table><tr><td>One<td>Two<tr><td>Three</table><p>a < b &lt; c&nbsp;&amp;\n d", "One\n\nTwo\n\nThree\n\na < b < c & d"),
    ],
)
def test_only_what_is_no_part_of_the_article_goes(inside, text):
    assert main_text(f"<body><nav>Menu</nav><article>{inside}</article><footer>End</footer></body>", None, set()) == text


def test_names_are_read_as_a_whole():
    aside = ("ad", "ad-banner", "site-footer", "comments_list", "related-posts", "x sidebar", "widget-3")
    article = ("navy", "related-work", "share-price", "social-history", "adapter", "content", "menu-engineering", "post-17")
    assert all(is_aside(f'class="{name}"') for name in aside) and not any(is_aside(f"id={name!r}") for name in article)


def test_a_page_in_one_form_and_deep_pages():
    assert main_text("<form><nav>Menu</nav><p>Search</p><main><p>One</p></main></form>", None, set()) == "One"
    assert main_text("<div>" * 20_000 + "<p>One</p>", None, set()) == "One"


def test_wrappers_align_to_options_and_repeats():
    first, second = (page_wrapper(page_blocks(p)) for p in ("<h1>A</h1><p>b</p><p>c</p>", "<h1>A</h1><h2>x</h2><p>b</p>"))
    assert str(align(first, second)) == "(h1 #text) (h2 #text)? (p #text)+"
    parts = [page_wrapper(page_blocks(f"<div id=a{'bc'[i % 2]}><p>{prose(i)}</p></div>")) for i in range(50)]
    whole = merged([_as_json(w) for w in parts])
    halves = [merged([_as_json(w) for w in parts[i::2]]) for i in (0, 1)]
    assert whole.parts == align(*halves).parts and whole.pages == 50


def test_rare_places_count_for_what_is_around_them():
    """Every page names its element anew; the wrapper stays small and loses no words."""
    names = ["".join("abcdefghij"[int(d)] for d in str(i)) for i in range(3000)]
    whole = Wrapper(0, {})
    for name in names:
        whole = align(whole, page_wrapper(page_blocks(f"<body><div id={name}><p>one two</p></div></body>")))
    assert len(whole.parts) < 1100 and sum(p.words for p in whole.parts.values()) == 6000


def test_a_small_marked_teaser_is_not_the_main_text():
    page = f"<body><article>Read this</article><div class=story><h1>Title</h1><p>{prose(1, 60)}</p></div></body>"
    region = main_region(page_wrapper(page_blocks(page)))
    assert region == "body/div.story" and main_text(page, region, set()) == f"Title\n\n{prose(1, 60)}"


def test_pages_without_marks_lose_what_the_host_repeats(spark):
    """One page lacks the menu, one stands alone on its host, and one host has a hot share of all rows."""
    menu = "<div>Start</div><div>Our shops</div>"
    page = lambda i: f"<body>{'' if i == 3 else menu}<div>Story {i}</div><p>{prose(i)}</p><div><a href=x>More {i}</a></div></body>"
    rows = [(i, f"http://plain.example/{i}", page(i), "x") for i in range(40)] + [(99, "http://alone.example/", "<p>Only text", "x")]
    rows += [(100 + i, url, html, None) for i, (url, html) in enumerate([(None, "<p>No address"), ("bad", ""), ("http://plain.example/", None)])]
    df = spark.createDataFrame(rows + rows[:2], "page_id long, url string, html string, host string").repartition(5)
    found = [(r.row.page_id, r.text) for r in extract_main_text(df).collect()]
    assert len(found) == len(rows) + 2
    texts = dict(found)
    assert all(texts[i] == f"Story {i}\n\n{prose(i)}" for i in range(40))
    assert (texts[99], texts[100], texts[101], texts[102]) == ("Only text", "No address", "", "")
    assert extract_main_text(df.limit(0)).count() == 0
