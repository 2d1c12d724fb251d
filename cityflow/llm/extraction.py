"""Extract the main text of web pages with wrappers inferred for each host.

Pages of one host mostly come from one template. Each page is a stream of text blocks,
named by the elements that hold them. The streams of a host are aligned one after the
other: blocks that follow each other in the same place become a repeated group, places
that only some pages have become optional, and their texts become slots. The result is
a regular expression without unions. Wrappers of parts of a host are merged the same way, so
that every page counts and no task reads a whole host.

The wrapper decides which element holds the main text. An ``article`` or ``main`` tag is
evidence for it, but one with little of the text isn't chosen. Where no such tag marks the
text, blocks that most pages of the host share and rows of links around the text are left out.
"""

from __future__ import annotations

import html
import json
import re
from collections.abc import Iterator
from typing import NamedTuple

import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from cityflow.llm.frames import stored

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|<[/a-zA-Z][^<>]*\Z|[^<]+|<", re.S)
NAMES = re.compile(r"(?:class|id|role|aria-label)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED = set("head script style noscript template svg nav footer aside form button select textarea iframe dialog menu".split())
BLOCKS = set(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6 header hgroup hr"
    " html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
ARTICLE = {"article", "main"}
# Elements that may hold a whole article.
CONTAINERS = ARTICLE | set("body center div section table td".split())
# Elements whose end tag may be missing: each ends before one of these within the same parent.
ENDS_BEFORE = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"},
}
LISTS = set("ul ol dl table".split())

# What an element is by its class, id or role if it isn't part of the article. In names of several words
# the last one says what it is, once general words for a part of a page are taken off.
ASIDE = set(
    "ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies"
    " disclaimer footer gdpr menu nav navbar navigation newsletter notice notices pager pagination popup promo promotion related replies share"
    " sharing sidebar social sponsor sponsored subscribe subscription widget widgets".split()
)
GENERAL = set("area articles bar block box buttons container content form group inner items links list message outer panel posts section slot stories thread unit wrap wrapper".split())

# An element marked as the article needs this share of the words outside links; an unmarked one needs more.
MARKED_SHARE, UNMARKED_SHARE = 0.25, 0.8
# Once a wrapper stands for this many pages, places on fewer than one page in a hundred count for the element around them.
MANY_PAGES = 1000
# Marks of blocks that a task hands on at once.
MARKS_AT_ONCE = 20_000


class Block(NamedTuple):
    """A text with single spaces, the names of the elements around it, and whether most of it is links."""

    place: str
    text: str
    linked: bool


class Element(NamedTuple):
    tag: str
    place: tuple[str, ...]
    hidden: str  # the tag that hides the element's text, if any


def is_aside(attributes: str) -> bool:
    """Whether a class, id or role says that the element isn't part of the article."""
    for values in NAMES.findall(attributes):
        for name in "".join(values).lower().split():
            words = re.split(r"[-_]+", name.strip("-_"))
            while len(words) > 1 and (words[-1] in GENERAL or words[-1].isdigit()):
                words.pop()
            if words[-1] in ASIDE:
                return True
    return False


def _inner_place(outer: tuple[str, ...], tag: str, attributes: str) -> tuple[str, ...]:
    """The place of an element: elements of the same name within each other count as one."""
    name = tag
    if tag in CONTAINERS - ARTICLE and (m := NAMES.search(attributes)):
        name = ".".join([tag, *re.sub(r"[\d/]+", "", "".join(m.groups(""))).lower().split()[:1]])
    marked = max((i for i, other in enumerate(outer) if other in ARTICLE), default=0)
    return outer[: outer.index(name, marked) + 1] if name in outer[marked:] else (*outer, name)


def page_blocks(page: str | None) -> list[Block]:
    """Every text block outside menus, notices and the like, in page order, with character references decoded."""
    out: list[Block] = []
    open_tags = [Element("", (), "")]
    parts: list[str] = []
    place: tuple[str, ...] = ()
    links = linked = 0

    def end_block() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            out.append(Block("/".join(place), text, 2 * linked > sum(map(len, parts))))
        parts.clear()
        linked = 0

    def close(at: int) -> None:
        nonlocal links
        links -= sum(e.tag == "a" for e in open_tags[at:])
        del open_tags[at:]

    raw = None
    for m in TOKEN.finditer(page or ""):
        tag = (m[2] or "").lower()
        if raw:  # the text of a script or style runs to its own end tag
            if not (m[1] and tag == raw):
                continue
            raw = None
        if not tag:
            if not open_tags[-1].hidden and (m[0] == "<" or m[0][0] != "<"):
                place = place if parts else open_tags[-1].place
                parts.append(m[0])
                linked += len(m[0]) if links else 0
            continue
        block = tag in BLOCKS or tag in SKIPPED
        if block:
            end_block()
        elif tag == "br":
            parts.append(" ")
        if m[1]:
            at = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i].tag == tag), None)
            if at is not None and (block or not any(e.tag in BLOCKS for e in open_tags[at:])):
                close(at)
            continue
        if block:  # a paragraph, list item or cell without an end tag ends here
            for i in range(len(open_tags) - 1, 0, -1):
                above = open_tags[i].tag
                if above == "p" or tag in ENDS_BEFORE.get(above, ()):
                    close(i)
                if above in LISTS or (above in BLOCKS and above not in ENDS_BEFORE and above != "p"):
                    break
        if tag in VOID or m[3].endswith("/"):
            continue
        outer = open_tags[-1]
        hidden = outer.hidden
        if tag in ARTICLE:
            hidden = "" if hidden == "form" else hidden  # some sites put the whole page into one form
        elif not hidden:
            within = any(name in ARTICLE for name in outer.place)
            named = tag not in HEADINGS and tag not in ("html", "body") and is_aside(m[3])
            hidden = tag if tag in SKIPPED or named or (tag == "header" and not within) else ""
        open_tags.append(Element(tag, _inner_place(outer.place, tag, m[3]) if tag in BLOCKS else outer.place, hidden))
        links += tag == "a"
        if tag in ("script", "style"):
            raw = tag
    end_block()
    return out


class Part(NamedTuple):
    """One place of a wrapper: how many pages have it, whether it repeats, and its words outside and in links."""

    pages: int
    repeats: bool
    words: int
    links: int


class Wrapper(NamedTuple):
    """The regular expression of some pages: its parts in page order. A part that not all pages have is optional."""

    pages: int
    parts: dict[str, Part]

    def __str__(self) -> str:
        mark = {(False, False): "", (False, True): "+", (True, False): "?", (True, True): "*"}
        return " ".join(f"({place} #text){mark[part.pages < self.pages, part.repeats]}" for place, part in self.parts.items())


def page_wrapper(blocks: list[Block]) -> Wrapper:
    """The wrapper of a single page."""
    parts: dict[str, Part] = {}
    for place, text, linked in blocks:
        n, old = text.count(" ") + 1, parts.get(place)
        words, links = (0, n) if linked else (n, 0)
        parts[place] = Part(1, True, old.words + words, old.links + links) if old else Part(1, False, words, links)
    return Wrapper(1, parts)


def align(ours: Wrapper, other: Wrapper) -> Wrapper:
    """The wrapper that matches the pages of both. A part that one of them lacks comes after the part that it follows."""
    after: dict[str | None, list[str]] = {}
    last = None
    for place in other.parts:
        if place in ours.parts:
            last = place
        else:
            after.setdefault(last, []).append(place)
    order = [*after.get(None, []), *(p for place in ours.parts for p in (place, *after.get(place, [])))]
    none = Part(0, False, 0, 0)
    both = ((place, ours.parts.get(place, none), other.parts.get(place, none)) for place in order)
    parts = {place: Part(a.pages + b.pages, a.repeats or b.repeats, a.words + b.words, a.links + b.links) for place, a, b in both}
    return _without_rare_places(Wrapper(ours.pages + other.pages, parts))


def _without_rare_places(wrapper: Wrapper) -> Wrapper:
    if wrapper.pages < MANY_PAGES or all(100 * part.pages >= wrapper.pages for part in wrapper.parts.values()):
        return wrapper
    parts: dict[str, Part] = {}
    for place, part in wrapper.parts.items():
        if 100 * part.pages < wrapper.pages and "/" in place:
            place = place.rpartition("/")[0]
        old = parts.get(place)
        parts[place] = Part(max(old.pages, part.pages), True, old.words + part.words, old.links + part.links) if old else part
    return Wrapper(wrapper.pages, parts)


def _tag(place: str) -> str:
    return place.rpartition("/")[2].partition(".")[0]


def _within(place: str, region: str) -> bool:
    return not region or place == region or place.startswith(region + "/")


def main_region(wrapper: Wrapper) -> str:
    """The place of the innermost element that holds the main text; empty for the whole page."""
    words: dict[str, int] = {}
    titles: dict[str, int] = {}
    for place, part in wrapper.parts.items():
        names = place.split("/")
        for i in range(1, len(names) + 1):
            outer = "/".join(names[:i])
            words[outer] = words.get(outer, 0) + part.words
            titles[outer] = titles.get(outer, 0) + (part.words if _tag(place) in ("h1", "h2") else 0)
    total = sum(part.words for part in wrapper.parts.values())
    all_titles = sum(part.words for place, part in wrapper.parts.items() if _tag(place) in ("h1", "h2"))
    marked = {place: n for place, n in words.items() if _tag(place) in ARTICLE and n >= MARKED_SHARE * total}
    if marked:
        most = max(marked.values())
        return max((place for place, n in marked.items() if n >= UNMARKED_SHARE * most), key=lambda place: (place.count("/"), marked[place], place))
    fit = [p for p, n in words.items() if _tag(p) in CONTAINERS and n >= UNMARKED_SHARE * total and titles[p] == all_titles]
    return max(fit, key=lambda place: (place.count("/"), place), default="")


def is_marked(region: str) -> bool:
    return any(name in ARTICLE for name in region.split("/"))


def text_mark(block: Block) -> int:
    """A signed 64-bit number for the place and text of a block."""
    return xxhash.xxh64_intdigest(f"{block.place}={block.text}".encode("utf-8", "surrogatepass")) - (1 << 63)


def main_text(page: str | None, region: str | None, template: set[int]) -> str:
    """The blocks of the page in its host's region, without the template's. A page unlike its host is read by its own wrapper."""
    blocks = page_blocks(page)
    inside = [b for b in blocks if region is not None and _within(b.place, region)]
    if not inside:
        region = main_region(page_wrapper(blocks))
        inside = [b for b in blocks if _within(b.place, region)]
    if not is_marked(region):
        inside = [b for b in inside if text_mark(b) not in template] or inside
        prose = [i for i, b in enumerate(inside) if not b.linked]
        inside = inside[prose[0] : prose[-1] + 1] if prose else inside
    return "\n\n".join(b.text for b in inside)


def _as_json(wrapper: Wrapper) -> str:
    return json.dumps([wrapper.pages, wrapper.parts])


def merged(wrappers: list[str]) -> Wrapper:
    """One wrapper for the pages of all, each given as JSON."""
    whole = Wrapper(0, {})
    for text in sorted(wrappers):
        pages, parts = json.loads(text)
        whole = align(whole, Wrapper(pages, {place: Part(*part) for place, part in parts.items()}))
    return whole


def _wrappers_of_portions(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One wrapper for the pages that each host has in a batch."""
    for batch in batches:
        found: dict[str, Wrapper] = {}
        for host, page in zip(batch["host"], batch["page"]):
            if blocks := page_blocks(page):
                found[host] = align(found.get(host, Wrapper(0, {})), page_wrapper(blocks))
        yield pd.DataFrame([(host, _as_json(w)) for host, w in found.items()], columns=["host", "wrapper"])


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``(host, pages, region)`` for ``pages`` of ``host`` and ``page``: the place of the main text on each host."""

    @F.pandas_udf(StringType())
    def merge(wrappers: pd.Series) -> pd.Series:
        return wrappers.map(lambda some: _as_json(merged(list(some))))

    @F.pandas_udf("pages long, region string")
    def decide(wrappers: pd.Series) -> pd.DataFrame:
        whole = [merged(list(some)) for some in wrappers]
        return pd.DataFrame({"pages": [w.pages for w in whole], "region": [main_region(w) for w in whole]})

    portions = pages.mapInPandas(_wrappers_of_portions, "host string, wrapper string")
    portions = portions.groupBy("host", F.pmod(F.xxhash64("wrapper"), F.lit(1024)).alias("part")).agg(F.collect_list("wrapper").alias("some"))
    whole = portions.select("host", merge("some").alias("wrapper")).groupBy("host").agg(F.collect_list("wrapper").alias("some"))
    return whole.select("host", decide("some").alias("found")).select("host", "found.*")


def template_marks(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """``(host, template)``: marks of the blocks on over half of the different pages of each host without a marked article."""

    def marks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out: list[tuple[str, int, int | None]] = []
            for host, page in zip(batch["host"], batch["page"]):
                copy = xxhash.xxh64_intdigest(page.encode("utf-8", "surrogatepass")) - (1 << 63)
                found = {text_mark(b) for b in page_blocks(page)}
                out += [(host, copy, mark) for mark in ([None, *found] if found else [])]
                if len(out) > MARKS_AT_ONCE:
                    yield pd.DataFrame(out, columns=["host", "copy", "mark"], dtype=object)
                    out = []
            yield pd.DataFrame(out, columns=["host", "copy", "mark"], dtype=object)

    unmarked = wrappers.where(~F.col("region").rlike(r"(^|/)(article|main)(/|$)")).select("host")
    counts = (
        pages.join(unmarked, "host", "left_semi").mapInPandas(marks, "host string, copy long, mark long").distinct().groupBy("host", "mark").count()
    )
    totals = counts.where("mark is null").select("host", F.col("count").alias("pages"))
    shared = counts.where("mark is not null").join(totals, "host").where("pages > 2 and 2 * count > pages")
    return shared.groupBy("host").agg(F.collect_list("mark").alias("template"))


def extract_main_text(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """Add the main text of every page.

    Returns ``row`` (the whole input row) and ``text``, empty for null and empty
    pages and for pages without text. All pages of a host shape its wrapper. Pages with a null
    or malformed address count as one host; repeated rows each get their text; an empty
    table gives no rows.

    Wrappers of hosts with over a thousandth of all pages, at most a thousand, are broadcast. So
    no task has to take all pages of one of them.
    """
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[^:/?#]+://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.struct("*").alias("row"), host.alias("host"), F.col(page).alias("page"))
    texts = rows.where(F.length("page") > 0).select("host", "page")
    found = stored(infer_wrappers(texts), "wrappers")
    found = stored(found.join(template_marks(texts, found), "host", "left"), "templates")
    total = found.agg(F.sum("pages")).first()[0] or 0

    wrapper = F.struct("region", "template")
    large = found.where(F.col("pages") * 1000 > total).select(F.col("host").alias("large"), wrapper.alias("ours"))
    small = found.where(F.col("pages") * 1000 <= total).select(F.col("host").alias("site"), wrapper.alias("theirs"))
    spread = F.when(F.col("ours").isNull(), F.col("host")).otherwise(F.concat(F.lit("/"), F.xxhash64("page")))
    joined = rows.join(F.broadcast(large), F.col("host") == F.col("large"), "left").withColumn("site_key", spread)
    joined = joined.join(small, F.col("site_key") == F.col("site"), "left").withColumn("wrapper", F.coalesce("ours", "theirs"))

    @F.pandas_udf(StringType())
    def text(page: pd.Series, regions: pd.Series, templates: pd.Series) -> pd.Series:
        known = zip(page, regions, templates)
        return pd.Series([main_text(p, r, set() if t is None else set(t)) for p, r, t in known], dtype=object)

    return joined.select("row", text("page", "wrapper.region", "wrapper.template").alias("text"))
