"""Main text of web pages by tag-path ratios.

Every text block of a page belongs to the path of block tags from the root
down to it. Text length and punctuation are summed for each path and divided
by the path's number of blocks: article paragraphs share a path with much
text, menus and notices have paths with little. Both ratios are smoothed over
neighbouring paths, fused and compared with a threshold. The content is the
article that holds nearly all text of the selected paths. Without one, it is
the smallest element that holds all their blocks and the headings next to
them. Parts inside it that are marked as something else are left out.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)>""",
    re.DOTALL,
)
MARKED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.IGNORECASE)
#: Elements whose text is never shown as text of the page.
HIDDEN = frozenset("head script style template noscript iframe svg math canvas object video audio textarea select button".split())
#: Elements that may stand in the head. Any other one ends it.
OF_HEAD = frozenset("title meta link base style script noscript template head".split())
#: Elements read as raw text up to their end tag.
RAW = frozenset("script style textarea title".split())
#: Elements that hold something else than the article.
ASIDE = frozenset("nav footer aside form header menu dialog".split())
#: A class, id or role that marks the same. It must match as a whole: `has-sidebar` says something about the element around one.
ASIDE_NAME = re.compile(
    r"(?:(?:site|page|main|top|bottom|left|right|global|primary|secondary|post|entry|article|blog|user|reader|cookie|email)[_-])?"
    r"(?P<word>ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|header|footer|sidebar|aside|cookies?|consent|notice|"
    r"popup|modal|newsletter|subscribe|comments?|replies|disqus|related|share|sharing|social|login|search|complementary|contentinfo)"
    r"(?:[_-](?:bar|body|box|list|links?|items?|menu|wrap|wrapper|container|section|area|block|widget|form|banner|notice|popup|modal|thread|"
    r"posts?|articles?|media|icons?|buttons?|inner|slot|unit|\d+))*",
    re.IGNORECASE,
)
#: Marks that hold even where an element has most of the page's text.
CERTAIN = re.compile(r"nav\w*|footer|comments?|replies|disqus|related|contentinfo", re.IGNORECASE)
#: Elements that run inside a line; they neither end a block nor belong to a path.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meta link input q s samp small span strike "
    "strong sub sup time tt u var wbr ruby rt rp nobr".split()
)
VOID = frozenset("hr area base col embed param source track".split())
#: An opening tag of the key closes an open element of the value, up to the next container.
CLOSES = {tag: (tag,) for tag in ("li", "tr", "option")} | {"dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th")}
CONTAINERS = frozenset("ul ol dl table tbody thead tfoot div section article main body select".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PUNCTUATION = re.compile(r"[.,;:!?。，！？]")


@dataclass
class Page:
    """Elements in the order of their opening tags, the root first, and the text blocks that they hold.

    Each list has one entry for each element. path numbers equal paths alike;
    article is the nearest article around an element, or 0.
    """

    tag: list[str]
    parent: list[int]
    path: list[int]
    article: list[int]
    hidden: list[bool]
    mark: list[str]
    blocks: list[tuple[int, str]]

    def summed(self, values: list[int]) -> list[int]:
        """`values` of each element plus those of all elements inside it."""
        total = list(values)
        for element in range(len(total) - 1, 0, -1):
            total[self.parent[element]] += total[element]
        return total

    def inherited(self, flags: list[bool]) -> list[bool]:
        """Whether an element or one around it is flagged."""
        found = list(flags)
        for element in range(1, len(found)):
            found[element] = found[element] or found[self.parent[element]]
        return found


def mark_of(tag: str, names: list[str], in_article: bool) -> str:
    """What marks an element as something else than the article, or ''. Headers inside the article belong to it."""
    if tag in ("html", "body", "main"):
        return ""
    found = [m["word"].lower() for m in map(ASIDE_NAME.fullmatch, names) if m] + [tag] * (tag in ASIDE)
    found = [word for word in found if not (in_article and word == "header")]
    return next(filter(CERTAIN.fullmatch, found), found[0] if found else "")


def parsed(text: str) -> Page:
    """Elements and visible text blocks of a page, in time proportional to its length."""
    page = Page([""], [0], [0], [0], [False], [""], [])
    paths: dict[tuple[int, str], int] = {}
    in_main = [False]
    open_tags: Counter[str] = Counter()
    here, pieces, at, end = 0, [], 0, text.rfind(">") + 1

    def end_block() -> None:
        block = " ".join(html.unescape("".join(pieces)).split())
        pieces.clear()
        if block:
            page.blocks.append((here, block))

    def close(tags: tuple[str, ...], within: frozenset[str] = frozenset()) -> int:
        """The element around the innermost open one of `tags`; `here` if there is none before an element of `within`."""
        if not any(open_tags[tag] for tag in tags):
            return here
        element = here
        while page.tag[element] not in tags:
            if page.tag[element] in within:
                return here
            element = page.parent[element]
        outside, element = page.parent[element], here
        while element != outside:
            open_tags[page.tag[element]] -= 1
            element = page.parent[element]
        return outside

    while tag := MARKUP.search(text, at, end):
        if page.tag[here] == "head" and text[at : tag.start()].strip():
            here = close(("head",))
        if not page.hidden[here]:
            pieces.append(text[at : tag.start()])
        at = tag.end()
        name = (tag[2] or tag[5] or "").lower()
        if open_tags["head"] and name and name not in OF_HEAD and not (tag[1] or tag[4]):
            here = close(("head",))
        if not name:
            continue
        if name in INLINE:
            if name == "br" or name == "img":
                pieces.append(" ")
            continue
        end_block()
        if tag[1] or tag[4]:
            here = close((name,))
        elif name not in VOID:
            if name != "p" or page.tag[here] == "p":
                here = close(("p",), CONTAINERS)
            here = close(CLOSES[name], CONTAINERS) if name in CLOSES else here
            names = " ".join(m.strip("\"'") for m in MARKED.findall(tag[3] or tag[6] or "")).split()
            element = len(page.tag)
            page.mark.append(mark_of(name, names, in_main[here] or page.article[here] > 0))
            page.tag.append(name)
            page.parent.append(here)
            page.path.append(paths.setdefault((page.path[here], " ".join([name, *names])), len(paths) + 1))
            page.article.append(element if name == "article" else page.article[here])
            page.hidden.append(page.hidden[here] or name in HIDDEN)
            in_main.append(in_main[here] or name == "main")
            open_tags[name] += 1
            if name in RAW:
                close_tag = re.compile(f"</{re.escape(name)}", re.IGNORECASE).search(text, at)
                at = close_tag.start() if close_tag else len(text)
                page.hidden[element] = True
            here = element
    if not page.hidden[here] or page.tag[here] == "head":
        pieces.append(text[at:])
    end_block()
    return page


def without_asides(page: Page, most: float) -> list[tuple[int, str]]:
    """The blocks outside of marked elements. An uncertain mark is void on an element with more than `most` of the text."""
    lengths = [0] * len(page.tag)
    certain = page.inherited([bool(CERTAIN.fullmatch(mark)) for mark in page.mark])
    for element, text in page.blocks:
        lengths[element] += 0 if certain[element] else len(text)
    held = page.summed(lengths)
    aside = page.inherited([
        bool(mark) and (certain[i] or held[i] <= most * held[0]) for i, mark in enumerate(page.mark)
    ])
    return [block for block in page.blocks if not aside[block[0]]]


def content_paths(page: Page, blocks: list[tuple[int, str]]) -> set[int]:
    """Paths whose fused ratio of text and punctuation to blocks reaches the threshold."""
    sums: dict[int, list[int]] = {}
    for element, text in blocks:
        path = sums.setdefault(page.path[element], [0, 0, 0])
        path[0] += len(text)
        path[1] += len(PUNCTUATION.findall(text))
        path[2] += 1
    values = np.array(list(sums.values()), dtype=float)
    ratios = (values[:, :2] + [0, 1]) / values[:, 2:]
    padded = np.pad(ratios, ((1, 1), (0, 0)), mode="edge")
    smooth = 0.2 * padded[:-2] + 0.6 * padded[1:-1] + 0.2 * padded[2:]
    fused = smooth.prod(axis=1) * values[:, 2]
    return {path for path, score in zip(sums, fused, strict=True) if score >= 0.5 * fused.mean()}


def main_element(page: Page, blocks: list[tuple[int, str]], nearly_all: float) -> int:
    """The article that holds nearly all selected text, else the smallest element around all selected blocks and their headings."""
    paths = content_paths(page, blocks)
    selected = [i for i, (element, _) in enumerate(blocks) if page.path[element] in paths]
    held: Counter[int] = Counter()
    for i in selected:
        held[page.article[blocks[i][0]]] += len(blocks[i][1])
    fullest, most = held.most_common(1)[0]
    if fullest and most >= nearly_all * held.total():
        return fullest
    # A short lead between the heading and the text may be on a path of its own: the heading above brings it in.
    above = next((i for i in range(selected[0], -1, -1) if page.tag[blocks[i][0]] in HEADINGS), selected[0])
    below = min(selected[-1] + 1, len(blocks) - 1)
    around = {above, *selected} | ({below} if page.tag[blocks[below][0]] in HEADINGS else set())
    counts = [0] * len(page.tag)
    for i in around:
        counts[blocks[i][0]] += 1
    whole = max(element for element, count in enumerate(page.summed(counts)) if count == len(around))
    return page.parent[whole] if page.tag[whole] == "p" else whole


def main_text(text: str | None, nearly_all: float = 0.9, most: float = 0.8) -> str:
    """Blocks of the main content, one a line; empty if there is none."""
    page = parsed(text or "")
    blocks = without_asides(page, most)
    if not blocks:
        return ""
    content = main_element(page, blocks, nearly_all)
    inside = page.inherited([element == content for element in range(len(page.tag))])
    return "\n".join(block for element, block in blocks if inside[element])


def extract_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of `folder`.

    One row for each row of pages: page_id, url, text, n_chars. A NULL or
    empty page, or one without content, gives an empty text. Text without any
    markup is content as a whole.
    """

    @F.pandas_udf("string")
    def extract(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in pages], dtype=object)

    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return pages.select("page_id", "url", extract("html").alias("text")).withColumn("n_chars", F.length("text"))
