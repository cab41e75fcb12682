"""The main text of web pages, from their markup and from what pages of a host repeat.

Markup says of many blocks that they belong to a menu, an advert or the like.  The others, inside and
outside the article, are judged by repetition: a run of whole blocks that much of a host's pages print
word for word is a passage of the site, not of the page.  Everything else stays.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from html.parser import HTMLParser
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from margincraft.llm.shared_tables import stored
from margincraft.llm.text_arrays import texts_of

MIN_WORDS = 6
MIN_PAGES = 3
#: A passage of the site is on at least this share of the host's different pages.
MIN_SHARE = 0.5

#: What an element's text is: LAYOUT is boilerplate too, but an article may stand inside it.
ARTICLE, OPEN, BOILERPLATE, LAYOUT = range(4)
_SILENT = {"script", "style", "noscript", "template", "iframe", "svg", "object", "head", "title", "textarea", "select", "button"}
_FURNITURE = {"nav", "footer", "aside", "menu", "dialog"}
#: A form around any of these is a frame that the server puts around its pages, not a form to fill in.
_PAGE_PARTS = {"article", "main", "nav", "footer", "h1"}
#: Their ids are often made from headings, so inside an article they say what the text is about.
_SECTIONS = {"section", "h1", "h2", "h3", "h4", "h5", "h6"}
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
_INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
#: Elements whose end tags are often left out; they end where the next block begins.
_LOOSE = {"p", "li", "dt", "dd", "tr", "td", "th", "option"}
#: Words in class, id or role that name a part of a page which is not its article.  The first group's parts hold
#: articles of their own, such as comments and teasers; around the second group's the page's article may still stand.
_OTHERS = r"comments?|respond|disqus|related|widget|sidebar|ads?|adverts?|advertisement|sponsor(?:ed)?|promo"
_PARTS = (
    r"banner|nav(?:bar|igation)?|menu|breadcrumbs?|cookies?|consent|notices?|alert|popup|modal|newsletter|subscribe|share|"
    r"social|footer|header|masthead|toolbar|pagination|login|signup|contentinfo|complementary"
)
#: "has-sidebar" and "no-header" describe the layout of a part, not what it is.
_NAMES = re.compile(rf"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bno[_-])(?<!\bwith[_-])(?<!\bwithout[_-])(?:({_OTHERS})|{_PARTS})(?=$|[\s_-])", re.IGNORECASE)
#: An article's own classes list its topics too, so only a class that begins with such a word makes it another's.
_OTHER_ARTICLE = re.compile(rf"(?:^|\s)(?:{_OTHERS})(?=$|[\s_-])", re.IGNORECASE)
_READERS = re.compile(r"(?:^|[\s_-])(?:comments?|respond|disqus)(?=$|[\s_-])", re.IGNORECASE)
_SPACE = re.compile(r"\s+")


def _named_role(tag: str, attrs: list[tuple[str, str | None]], role: int) -> int | None:
    """The role that an element's class, id and role attributes give it inside ``role``, if any."""
    if tag in ("html", "body", "main"):
        return None
    for key, value in attrs:
        if key not in ("class", "id", "role") or not value:
            continue
        if tag == "article":
            found = key == "class" and _OTHER_ARTICLE.search(value)
        elif key == "id" and role == ARTICLE and tag in _SECTIONS:
            found = _READERS.search(value)
        else:
            others = [name.group(1) for name in _NAMES.finditer(value)]
            if others and not any(others):
                return LAYOUT
            found = others
        if found:
            return BOILERPLATE
    return None


class _Blocks(HTMLParser):
    """Collects a page's blocks of text with their roles and the form that each stands in."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str, int]] = []
        self.stack: list[tuple[str, int | None, int]] = []  # open elements, with the role and the form around them
        self.role: int | None = OPEN  # None for no text at all
        self.form = 0  # 0 outside forms
        self.n_forms = 0
        self.frames = {0}  # forms that stand around a page
        self.parts: list[str] = []

    def end_block(self) -> None:
        if self.role is None:  # a script or the like does not divide the text around it
            return
        text = _SPACE.sub(" ", "".join(self.parts)).strip()
        if text:
            self.blocks.append((self.role, text, self.form))
        self.parts = []

    def role_of(self, tag: str, attrs: list[tuple[str, str | None]]) -> int | None:
        """The role of an element that begins here."""
        role = self.role
        if role is None or tag in _SILENT:
            return None
        named = _named_role(tag, attrs, role)
        if tag == "main" or tag == "article" and role in (OPEN, LAYOUT) and named is None:
            return ARTICLE
        if role == BOILERPLATE or tag in _FURNITURE or tag == "header" and role != ARTICLE:
            return BOILERPLATE
        return BOILERPLATE if named == BOILERPLATE else LAYOUT if LAYOUT in (role, named) else role

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag not in _INLINE and tag not in _SILENT:
            self.end_block()
        if tag in _PAGE_PARTS and self.role is not None:
            self.frames.add(self.form)
        if tag in _VOID or tag in _LOOSE and not attrs:
            return
        role = self.role_of(tag, attrs)
        if role is not None and role != self.role:
            self.end_block()
        self.stack.append((tag, self.role, self.form))
        self.role = role
        if tag == "form" and role is not None:
            self.n_forms += 1
            self.form = self.n_forms

    def handle_endtag(self, tag: str) -> None:
        if tag not in _INLINE and tag not in _SILENT:
            self.end_block()
        for at in range(len(self.stack) - 1, -1, -1):
            if self.stack[at][0] == tag:
                if self.role != self.stack[at][1]:
                    self.end_block()
                _, self.role, self.form = self.stack[at]
                del self.stack[at:]
                return
            if tag in _INLINE and self.stack[at][0] not in _INLINE:
                return

    def handle_data(self, data: str) -> None:
        if self.role is not None:
            self.parts.append(data)


def page_blocks(html: str) -> list[tuple[int, str]]:
    """(role, text) of each block of a page, in order, with white space made single spaces."""
    parser = _Blocks()
    parser.feed(html)
    parser.close()
    parser.end_block()
    return [
        (BOILERPLATE if role == LAYOUT or form not in parser.frames else role, text) for role, text, form in parser.blocks
    ]


def _runs(texts: list[str]) -> dict[tuple[int, int], int]:
    """(first, end) and hash of the shortest runs of whole blocks with MIN_WORDS words or more.

    There is one from each block onwards and one back from each block.  Every longer run is made up of
    such runs, so a block lies in a repeated run of any length exactly if one of these is repeated.
    """
    words = [0, *accumulate(text.count(" ") + 1 for text in texts)]
    runs = set()
    for at in range(len(texts)):
        runs.add((at, bisect_left(words, words[at] + MIN_WORDS)))
        runs.add((bisect_right(words, words[at + 1] - MIN_WORDS) - 1, at + 1))
    whole = [(first, end) for first, end in runs if first >= 0 and end <= len(texts)]
    return {(first, end): _hash(" ".join(texts[first:end])) for first, end in whole}


def _hash(text: str) -> int:
    """64-bit hash as a signed number."""
    return xxhash.xxh64_intdigest(text.encode("utf-8", "surrogatepass")) - (1 << 63)


def _own_text(texts: list[str], repeated: set[int]) -> str:
    """The blocks outside repeated runs, joined by blank lines."""
    gone = {at for (first, end), run in _runs(texts).items() if run in repeated for at in range(first, end)} if repeated else ()
    return "\n\n".join(text for at, text in enumerate(texts) if at not in gone)


_PARSED = "struct<blocks:array<string>,content:long,runs:array<long>>"


def extract_main_text(pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE) -> DataFrame:
    """(page_id, url, text) for each row of ``pages`` (page_id, url, html).

    ``text`` joins the page's blocks by blank lines, without those that markup names as boilerplate and
    without passages of the site: runs of whole blocks with at least MIN_WORDS words that ``min_pages``
    or more different pages of the host have, and ``min_share`` of them all.  Pages with the same blocks
    count once.  Null and empty pages, and pages of boilerplate only, have an empty text; repeated rows
    stay; pages with a null url share one nameless host.
    """

    @F.arrow_udf(_PARSED)
    def parse(column: pa.Array) -> pa.Array:
        kept, contents, runs = [], [], []
        for html in texts_of(column):
            blocks = page_blocks(html.as_py())
            texts = [text for role, text in blocks if role != BOILERPLATE]
            # what one page marks as boilerplate may stand unmarked on another
            found = {*_runs(texts).values(), *_runs([text for _, text in blocks]).values()}
            kept.append(texts)
            contents.append(_hash("\n".join(texts)))
            runs.append(np.array(sorted(found), np.int64))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.list_(pa.string())), pa.array(contents, pa.int64()), pa.array(runs, pa.list_(pa.int64()))],
            ["blocks", "content", "runs"],
        )

    host = F.coalesce(F.lower(F.regexp_extract("url", r"^(?:[^/]*//)?([^/?#:]*)", 1)), F.lit(""))
    parsed = pages.select("page_id", "url", F.monotonically_increasing_id().alias("row"), F.xxhash64(host).alias("host"), parse("html").alias("p"))
    parsed = stored(parsed.select("page_id", "url", "row", "host", "p.*"), "pages")
    sizes = parsed.select("host", "content").distinct().groupBy("host").agg(F.count("*").alias("n_pages"))
    runs = parsed.select("host", "content", F.explode("runs").alias("run")).distinct().groupBy("host", "run").agg(F.count("*").alias("n"))
    repeated = runs.where(F.col("n") >= min_pages).join(sizes, "host").where(F.col("n") >= min_share * F.col("n_pages"))
    # written first, so that their sizes are known and few of them are not a reason to move all texts
    repeated = stored(repeated.select("host", "run"), "passages")
    found = parsed.select("row", "host", F.explode("runs").alias("run")).join(repeated, ["host", "run"])
    found = stored(found.groupBy("row").agg(F.collect_set("run").alias("repeated")), "repeated")

    @F.arrow_udf("string")
    def own_text(blocks: pa.Array, repeated: pa.Array) -> pa.Array:
        return pa.array([_own_text(texts, set(gone or ())) for texts, gone in zip(blocks.to_pylist(), repeated.to_pylist())], pa.string())

    return parsed.join(found, "row", "left").select("page_id", "url", own_text("blocks", "repeated").alias("text"))
