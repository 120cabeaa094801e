"""The main text of web pages, told from boilerplate by markup and by what a host repeats.

Markup says much: text inside menus, footers, forms or adverts does not belong to an article. An element
that only wraps the whole page is none of these, whatever its class is called.

For the rest, the pages of a host are compared block by block. A block of text that stands on more than
half of a host's distinct pages is a notice and goes as a whole; headings and everything else stay. A page
that would lose all its text that way is a copy of others, and keeps it.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kgframe.session import store

_MARKUP = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<(?P<raw>script|style|noscript|template|iframe|textarea|title|svg|object)\b[^>]*+>.*?(?:</(?P=raw)\s*+>|\Z)"
    r"""|<(?P<close>/?)(?P<name>[a-z][^\s/>]*+)(?P<attrs>(?:[^>"']|"[^"]*+"|'[^']*+')*+)>"""
    r"|<(?:/?[a-z]|[!?])[^>]*+>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role|aria-label)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""", re.IGNORECASE)

#: Elements that do not interrupt a block of text.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements and names (of classes, ids or roles) whose content is not part of an article.
ASIDE = frozenset("nav footer aside menu dialog button select header head".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|adverts?|advertisement|banner|breadcrumbs?|comments?|consent|cookies?|footer|masthead|menu|modal|nav|navbar|navigation"
    r"|newsletter|notices?|popup|promo|related|share|sharing|sidebar|social|sponsor(?:ed)?|subscribe|toolbar|widget)(?:$|[\s_-])",
    re.IGNORECASE,
)

COMMENT_NAMES = re.compile(r"(?:^|[\s_-])comments?(?:$|[\s_-])", re.IGNORECASE)

#: Shares of a page's text from which an element wraps the page: one with the title or the article, any
#: other one, and one named for comments, which may be longer than the article.
WRAPPED_TITLE, WRAPPED, WRAPPED_COMMENTS = 0.2, 0.5, 0.8


@dataclass
class Element:
    name: str
    parent: Element | None
    article: bool = False  # inside an article or main element
    aside: bool = False  # holds no article text, by its name
    doubtful: bool = False  # the same by its class, id or role, or as a form; such an element may wrap the page
    comments: bool = False  # named for comments
    title: bool = False  # holds the first main heading
    main: bool = False  # holds the first article or main element
    size: int = 0  # characters of text inside


@dataclass
class Block:
    text: str  # white space folded to single spaces
    element: Element
    heading: bool


def _mark_asides(elements: list[Element], blocks: list[Block]) -> None:
    """Decide for every element whether it is an aside: by its own name or class, or inside another one.
    Elements come after those around them."""
    for block in blocks:
        block.element.size += len(block.text)
    for element in reversed(elements[1:]):
        element.parent.size += element.size
        element.parent.title |= element.title
        element.parent.main |= element.main
    page = elements[0].size
    for element in elements[1:]:
        titled = element.main or element.title and not element.comments
        least = WRAPPED_TITLE if titled else WRAPPED_COMMENTS if element.comments else WRAPPED
        element.aside |= element.parent.aside or element.doubtful and element.size <= least * page


def page_blocks(page: str | None) -> list[Block]:
    """The blocks of visible text of a page outside of asides, in page order; none for a null or empty page.

    Elements left open are closed by the end of the page, or by the element around them.
    """
    blocks: list[Block] = []
    parts: list[str] = []
    inner = Element("", None)
    elements, n_open = [inner], Counter()
    heading = titled = in_article = False

    def flush() -> None:
        if parts:
            if text := " ".join(html.unescape("".join(parts)).split()):
                blocks.append(Block(text, inner, heading))
            parts.clear()

    at = 0
    page = page or ""
    for m in _MARKUP.finditer(page):
        if m.start() > at:
            parts.append(page[at : m.start()])
        at = m.end()
        name = (m["name"] or m["raw"] or "").lower()
        if not name or name in INLINE:
            continue
        if name == "br":
            parts.append(" ")
            continue
        flush()
        if m["raw"] or name in VOID:
            continue
        if name in HEADINGS:
            heading = not m["close"]
            if name == "h1" and heading and not titled:
                titled = inner.title = True
        if m["close"]:
            if n_open[name]:
                while inner.name != name:
                    n_open[inner.name] -= 1
                    inner = inner.parent
                n_open[name] -= 1
                inner = inner.parent
        else:
            names = " ".join("".join(found) for found in _NAMES.findall(m["attrs"])) if "=" in m["attrs"] else ""
            # An article's own header holds its title; a page's header does not.
            aside = name in ASIDE and not (name == "header" and inner.article)
            doubtful = name == "form" or bool(names and name not in ("html", "body") and ASIDE_NAMES.search(names))
            if name != "p" or doubtful:  # paragraphs are often left open
                marked = name in ("article", "main")
                inner = Element(name, inner, inner.article or marked, aside, doubtful, bool(COMMENT_NAMES.search(names)), main=marked and not in_article)
                in_article |= marked
                elements.append(inner)
                n_open[name] += 1
    parts.append(page[at:])
    flush()
    _mark_asides(elements, blocks)
    return [block for block in blocks if not block.element.aside]


def body_blocks(page: str | None) -> list[Block]:
    """The blocks that can hold the main text: those in article elements, or all if there are none of these."""
    blocks = page_blocks(page)
    return [block for block in blocks if block.element.article] or blocks


def _key(block: Block) -> int:
    return int.from_bytes(hashlib.blake2b(block.text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "little", signed=True)


def main_text(page: str | None, frequent: frozenset[int]) -> str:
    """The page's main text, given the keys of the blocks that its host repeats."""
    blocks = body_blocks(page)
    own = [block for block in blocks if block.heading or _key(block) not in frequent] if frequent else blocks
    if all(block.heading for block in own):
        own = blocks
    return " ".join(block.text for block in own)


def extract_main_text(
    pages: DataFrame,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    ratio: float = 0.5,
) -> DataFrame:
    """The main text of every page: (id, url, text), text empty where there is none.

    Character references are decoded, white space inside a block becomes one space, and blocks are
    joined by one space in page order. A block counts as a notice where it stands on more than ``ratio`` of a
    host's distinct pages, and on two at least. Pages with a null url form one host. Ids may be missing or
    repeated.
    """
    host = F.lower(F.regexp_extract(F.col(url_col), r"^(?:[a-zA-Z][\w+.-]*:)?//(?:[^/?#@]*@)?([^/?#:]*)", 1))
    rows = pages.select(
        F.col(id_col).alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html"), F.coalesce(host, F.lit("")).alias("host")
    )

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            found = [[_key(block) for block in body_blocks(page) if not block.heading] for page in pdf["html"]]
            yield pd.DataFrame({"site": pdf["site"].to_numpy(), "blocks": pd.Series([sorted(set(some)) for some in found], dtype=object)})

    rows = rows.withColumn("site", F.xxhash64("host")).drop("host")
    distinct = rows.select("site", "html").mapInPandas(keys, "site long, blocks array<long>").where(F.size("blocks") > 0).distinct()
    # A null block per page stands for the page itself.
    blocks = F.explode(F.concat(F.array(F.lit(None).cast("long")), "blocks"))
    counts = distinct.select("site", blocks.alias("block")).groupBy("site", "block").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    totals = counts.where("block IS NULL").select("site", F.col("n").alias("n_pages"))
    notices = counts.where("block IS NOT NULL").join(totals, "site").where(F.col("n") > ratio * F.col("n_pages"))
    # A page has few blocks, so few can stand on half of a host's pages: the list is short for any host.
    frequent = store(notices.groupBy("site").agg(F.collect_list("block").alias("frequent")), "notices")

    @F.pandas_udf("string")
    def extract(pages: pd.Series, frequent: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, frozenset(() if some is None else some)) for page, some in zip(pages, frequent)], dtype=object)

    joined = rows.join(frequent, "site", "left")
    return joined.select(F.col("id").alias(id_col), F.col("url").alias(url_col), extract("html", "frequent").alias("text"))
