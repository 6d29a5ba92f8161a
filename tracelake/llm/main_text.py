"""Main text of web pages: markup where it says what is what, and repetition across a host where it does not.

Blocks inside an article or main element are the article; menus, footers, adverts and the like are known by their elements, roles
and class names. Markup leaves all other blocks open. To decide these, the token streams of all pages of a host, less their
article blocks, are searched for long repeated substrings with a suffix array: all suffixes of a host are brought in order, and
those that share their first tokens stand together. An open block made up of what many pages repeat is boilerplate; all others stay.
"""

from __future__ import annotations

import html
import re

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tracelake.llm.common import prepare_workers, stored

#: Tokens that a substring must have, and different pages of the host that must hold it, to count as boilerplate.
REPEAT_TOKENS = 6
REPEAT_PAGES = 3

ARTICLE = {"article", "main"}
#: Elements whose content is never article text.
ASIDE = {"head", "nav", "aside", "footer", "form", "button", "select", "noscript", "template", "iframe", "object", "svg", "canvas", "audio", "video", "dialog"}
#: Elements that do not end a block.
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "ruby", "rp", "rt", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr",
}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: Words in a class, id or role that mark menus, page headers and footers, sidebars, notices, adverts, forms and reader comments.
MARKS = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "complementary",
    "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "form", "gdpr", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "replies", "search", "share", "sharing", "sidebar",
    "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget",
}

#: Those of them, and of the elements above, inside which an article element is a teaser or a reader's comment, never the article.
NEVER_ARTICLE = {
    "ad", "ads", "advert", "adverts", "advertisement", "advertising", "comment", "comments", "disqus", "promo", "related", "replies", "sponsor", "sponsored",
} | ASIDE - {"form", "nav"}
#: Elements of running text. Inside an article their class names tell of their topic or style, so only the marks above count.
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "li"}

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|textarea|xmp)\b[^>]*>.*?(?:</(?P=raw)\s*>|\Z)"
    r"|<(?P<end>/?)(?P<name>[a-z][^\s/>]*)(?P<attributes>(?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>"
    r"|<[/!?a-z][^>]*>",
    re.I | re.S,
)
_NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_WORD = re.compile(r"[a-z]+")


def _marks(attributes: str) -> set[str]:
    return {w for m in _NAMES.findall(attributes) for w in _WORD.findall("".join(m).lower())} & MARKS


def marked_blocks(page: str | None) -> list[tuple[str, str]]:
    """The blocks of a page in order, each with what its markup says: ``a`` for article, ``x`` for something else, ``o`` if that is open.

    A form, a marked wrapper or a menu that is never closed may enclose the article. If a page has no other, an article element inside one counts.
    """
    found: list[tuple[str, str]] = []
    inside: list[tuple[str, str]] = []  # open elements and the kind of the text around them
    text: list[str] = []
    kind = "o"  # or w for text in a wrapper that may hold the article, and r for an article element in one

    def finish() -> None:
        if text:
            if block := " ".join(html.unescape("".join(text)).split()):
                found.append((kind, block))
            text.clear()

    at, page = 0, page or ""
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            text.append(page[at : m.start()])
        at = m.end()
        name = (m["name"] or "").lower()
        if not name:
            continue
        if name == "br":
            text.append(" ")
        if name not in INLINE:
            finish()
        if name in VOID or m["attributes"].endswith("/") and not m["end"]:
            continue
        if m["end"]:
            if any(n == name for n, _ in inside):
                while inside[-1][0] != name:
                    finish() if inside[-1][0] not in INLINE else None
                    kind = inside.pop()[1]
                kind = inside.pop()[1]
            continue
        before = kind
        marks = _marks(m["attributes"]) if "=" in m["attributes"] and name not in ("html", "body") else set()
        never = name in NEVER_ARTICLE or not marks.isdisjoint(NEVER_ARTICLE)
        if name in PROSE and kind in "ar" and not never:
            marks = set()
        if kind != "x" and (never or kind != "w" and (name in ASIDE or marks or name == "header" and kind == "o")):
            finish()
            kind = "x" if never or kind in "ar" else "w"
        elif name in ARTICLE and kind != "x" and not marks:
            kind = "r" if kind in "wr" else "a"
        inside.append((name, before))
    text.append(page[at:])
    finish()
    said = {"w": "x", "r": "x" if any(k == "a" for k, _ in found) else "a"}
    return [(said.get(k, k), block) for k, block in found]


def blocks(page: str | None) -> tuple[list[str], list[str]]:
    """The blocks of a page's article, and those that its markup leaves open."""
    found = marked_blocks(page)
    return [b for kind, b in found if kind == "a"], [b for kind, b in found if kind == "o"]


def _covered(streams: DataFrame, repeat: int, min_pages: int) -> DataFrame:
    """``_row`` and the places in its stream at which a substring starts that ``min_pages`` different pages of the host hold.

    Suffixes are compared by their first ``repeat`` tokens, which finds every repeated substring of that length or more.
    Only streams with open blocks are returned.
    """
    starts = F.sequence(F.lit(0), F.size("tokens") - repeat)
    heads = F.transform(starts, lambda i: F.struct(i.alias("at"), F.xxhash64(F.array_join(F.slice("tokens", i + 1, repeat), " ")).alias("head")))
    suffixes = streams.where(F.size("tokens") >= repeat).select("host", "page", "is_open", "_row", F.explode(heads).alias("s")).select("host", "page", "is_open", "_row", "s.*")
    repeated = suffixes.groupBy("host", "head").agg(F.count_distinct("page").alias("pages")).where(F.col("pages") >= min_pages).select("host", "head")
    hits = suffixes.where("is_open").join(stored(repeated, "repeated-suffixes"), ["host", "head"])
    return hits.groupBy("_row").agg(F.collect_set("at").alias("repeated_at"))


def extract_main_text(pages: DataFrame, page_html: str = "html", url: str = "url", repeat: int = REPEAT_TOKENS, min_pages: int = REPEAT_PAGES) -> DataFrame:
    """Adds ``text``, the main text of each page, to the other columns and drops the html.

    Blocks are joined by a line feed, in page order, with character references decoded and white space inside a block turned into one blank.
    Blocks of an article element stay, repeated elsewhere or not, and those marked as something else go. Of the others a block
    goes as a whole if each of its tokens lies in a run of ``repeat`` tokens that ``min_pages`` pages of the host hold outside
    their articles. Pages of equal text count as one, whatever their addresses. Pages without a host are compared
    with none. A null or empty page has an empty text.
    """
    prepare_workers(pages.sparkSession)

    @F.pandas_udf("kinds string, blocks array<string>")
    def parsed(htmls: pd.Series) -> pd.DataFrame:
        rows = [("".join(k for k, _ in found), [b for _, b in found]) for found in map(marked_blocks, htmls)]
        return pd.DataFrame(rows, columns=["kinds", "blocks"])

    @F.pandas_udf("string")
    def main_blocks(kinds: pd.Series, block_lists: pd.Series, repeated: pd.Series) -> pd.Series:
        out = []
        for page_kinds, page_blocks, starts in zip(kinds, block_lists, repeated):
            covered = set() if starts is None else {i for s in starts for i in range(s, s + repeat)}
            at, kept = 0, []
            for kind, block in zip(page_kinds, page_blocks):
                if kind == "a":
                    kept.append(block)
                    continue
                end = at + block.count(" ") + 1
                if kind == "o" and not (covered and covered.issuperset(range(at, end))):
                    kept.append(block)
                at = end
            out.append("\n".join(kept))
        return pd.Series(out)

    row: Column = F.xxhash64(url, page_html)
    others = [c for c in pages.columns if c not in (page_html, "text")]
    read = stored(pages.select(*others, row.alias("_row"), parsed(page_html).alias("_parsed")), "page-blocks")
    host = F.lower(F.regexp_extract(url, r"^(?:[a-zA-Z][a-zA-Z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/:?#]+)", 1))
    of_kind = lambda kinds: F.filter("_parsed.blocks", lambda _, i: F.substring("_parsed.kinds", i + 1, F.lit(1)).isin(*kinds))
    tokens = F.flatten(F.transform(of_kind("ox"), lambda b: F.split(b, " ")))
    streams = read.select("_row", host.alias("host"), F.xxhash64(of_kind("ao")).alias("page"), F.contains("_parsed.kinds", F.lit("o")).alias("is_open"), tokens.alias("tokens"))
    covered = stored(_covered(streams.where("host != ''"), repeat, min_pages), "repeated-runs")
    joined = read.join(covered, "_row", "left")
    return joined.select(*others, main_blocks("_parsed.kinds", "_parsed.blocks", "repeated_at").alias("text"))
