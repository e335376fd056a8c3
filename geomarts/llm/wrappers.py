"""Main text of web pages by wrapper induction.

Pages of one host that are built alike share a template. A few of them serve as outlines;
every other page's DOM tree is aligned with theirs, matching equal subtrees first and then
elements of the same kind in order. Text that comes back at the same place on most pages
belongs to the template. What varies is content, unless it lies in a part of the page that
is never the article, such as a menu, an advert or the comments.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import defaultdict, deque
from functools import lru_cache
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from geomarts.llm.common import read_table, stored

#: Share of the compared pages on which a text must return to be template, and pages needed to tell.
CONSTANT, LEAST_PAGES = 0.5, 2
#: Pages of one host and layout that the others are aligned with.
OUTLINES = 3

#: A comment, a tag or a declaration. Quotes only count after an equals sign, and a tag that never ends goes on to the page's end.
_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+(?:"[^"]*+"|'[^']*+')|[^>])*+)(?:>|\Z)|<[!?][^>]*+(?:>|\Z)""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*+=\s*+(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

#: Elements without an end tag; elements whose content is not markup; elements that are never part of an article.
_VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
_RAW = frozenset("script style textarea title noscript iframe template".split())
_APART = frozenset("nav footer aside form script style head title noscript iframe template textarea button select dialog menu svg".split())
#: Elements within a line of text; all others begin and end a block.
_INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
#: Elements that an element of the same kind, or of the kinds named, ends.
_ENDED_BY = {"li": {"li"}, "p": {"p", "div", "ul", "ol", "table", "section", "article", "h1", "h2", "h3", "h4", "h5", "h6", "pre", "blockquote", "footer", "aside", "nav", "form", "header", "hr"}, "td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "tr": {"tr"}, "option": {"option"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}}
#: Elements that hold the parts of a page.
_PARTS = frozenset("div section article aside main nav header footer ul ol table form".split())
#: Words in a class, id or role that mark a part which is never the article.
_MARKS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer masthead menu modal nav navbar navigation "
    "newsletter notice notification pagination popup promo promoted recommended related replies respond share sharing sidebar signup skip social sponsor sponsored "
    "subscribe toolbar widget".split()
)


#: For each element, the open ones that it ends.
_ENDS = {name: [x for x, by in _ENDED_BY.items() if name in by] for name in set().union(*_ENDED_BY.values())}
#: Tags that shape a page's upper levels.
_FRAME = re.compile(r"<(/?)(div|section|article|aside|nav|main|header|footer|form)\b([^>]*+)", re.I)


class Page:
    """A page's tree and its blocks of text in order.

    Nodes are numbered in page order, the page itself being 0. ``blocks`` holds the block
    element of each text and the text.
    """

    def __init__(self, html: str, marks: frozenset[str] = _MARKS):
        self.labels, self.parents, self.children = ["#"], [-1], [[]]
        self.apart, self.in_region, self.paths = [False], [False], [0]
        self.blocks: list[tuple[int, str]] = []
        self._marks = marks
        # Open elements: node, name and the nearest block element; and how many of each name are open.
        self._open: list[tuple[int, str, int]] = [(0, "#", 0)]
        self._count: dict[str, int] = defaultdict(int)
        self._text: list[str] = []
        self._at = position = skip = 0
        for found in _TAG.finditer(html):
            if found.start() < skip:
                continue
            self._add(html[position : found.start()])
            position, name = found.end(), (found[2] or "").lower()
            if not name:
                continue
            if found[1]:
                self._end(name)
                continue
            self._start(name, found[3])
            if name in _RAW:
                end = re.compile(f"</{name}\\b", re.I).search(html, position)
                position = skip = end.start() if end else len(html)
        self._add(html[position:])
        self._finish()

    def _add(self, text: str) -> None:
        node, _, block = self._open[-1]
        if text and not self.apart[node]:
            if not self._text:
                self._at = block
            self._text.append(text)

    def _finish(self) -> None:
        if text := " ".join(unescape("".join(self._text)).split()):
            self.blocks.append((self._at, text))
        self._text = []

    def _close(self, first: int) -> None:
        for _, name, _ in self._open[first:]:
            self._count[name] -= 1
        del self._open[first:]

    def _start(self, name: str, attributes: str) -> None:
        if name == "br":
            self._text += [" "] if self._text else []
            return
        if name not in _INLINE:
            self._finish()
            for i in range(len(self._open) - 1, 0, -1) if any(self._count[x] for x in _ENDS.get(name, ())) else ():
                if name in _ENDED_BY.get(self._open[i][1], ()):
                    self._close(i)
                    break
                if self._open[i][1] in _PARTS:
                    break
        if name in _VOID:
            return
        parent, _, block = self._open[-1]
        marks = " ".join(x for found in _NAMES.findall(attributes) for x in found if x) if "=" in attributes else ""
        label = f"{name}.{re.sub(r'[0-9]+', '', marks)}" if marks else name
        inside = name == "header" and (self._count["article"] or self._count["main"])
        apart = self.apart[parent] or name in _APART or (name == "header" and not inside)
        if marks and name not in ("html", "body", "article", "main"):
            apart = apart or not self._marks.isdisjoint(re.split(r"[^a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", marks).lower()))
        node = len(self.labels)
        self.labels.append(label)
        self.parents.append(parent)
        self.children.append([])
        self.children[parent].append(node)
        self.apart.append(apart)
        self.in_region.append(self.in_region[parent] or (name in ("article", "main") and not apart))
        self.paths.append(hash_of(self.paths[parent], label))
        self._open.append((node, name, block if name in _INLINE else node))
        self._count[name] += 1

    def _end(self, name: str) -> None:
        if name not in _INLINE:
            self._finish()
        if not self._count[name]:
            return
        for i in range(len(self._open) - 1, 0, -1):
            if self._open[i][1] == name:
                self._close(i)
                return
            if self._open[i][1] in _PARTS and name not in _PARTS and name not in ("body", "html"):
                return

    def keys(self) -> list[int]:
        """For each block, a hash of its text and of the elements it lies in."""
        return [hash_of(self.paths[node], text) for node, text in self.blocks]

    def digests(self) -> list[int]:
        """For each node, a hash of all that its subtree says."""
        own: list[list[str]] = [[] for _ in self.labels]
        for node, text in self.blocks:
            own[node].append(text)
        out = [0] * len(self.labels)
        for node in range(len(self.labels) - 1, -1, -1):
            out[node] = hash_of(self.labels[node], *own[node], *(out[x] for x in self.children[node]))
        return out

    def main_text(self, template: frozenset[int]) -> str:
        """The blocks of the article.

        If the page itself marks its article, that is what the element holds; else it is all
        but the template. Parts that are never the article are left out in both cases.
        """
        if any(self.in_region):
            return "\n".join(text for node, text in self.blocks if self.in_region[node])
        keys = self.keys() if template else self.blocks
        return "\n".join(text for key, (_, text) in zip(keys, self.blocks, strict=True) if key not in template)


def layout_of(html: str) -> int:
    """A hash of the kinds of parts in the two upper levels of a page, however often each occurs."""
    depth, found = 0, set()
    for end, name, attributes in _FRAME.findall(html):
        depth = max(depth - 1, 0) if end else depth + 1
        if not end and depth <= 2:
            marks = " ".join(x for found in _NAMES.findall(attributes) for x in found if x) if "=" in attributes else ""
            found.add(f"{depth} {name.lower()} {re.sub(r'[0-9]+', '', marks)}")
    return hash_of(*sorted(found))


def hash_of(*parts: int | str) -> int:
    """A 64-bit hash that is the same in every process."""
    return xxhash.xxh64_intdigest("\0".join(map(str, parts)).encode("utf-8", "surrogatepass")) - 2**63


def matched_children(ours: list[int], theirs: list[int], own: Tree, other: Tree) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Pairs of children in order: those with equal subtrees, and between them those of the same kind.

    Equal subtrees are matched by the longest sequence that both lists share, each
    occurrence with the one of the same rank, in little more than linear time.
    """
    waiting: dict[int, deque[int]] = defaultdict(deque)
    for j, y in enumerate(theirs):
        waiting[other.digests[y]].append(j)
    ends: list[int] = []
    chains: list[tuple[int, int, tuple | None]] = []
    for i, x in enumerate(ours):
        if places := waiting.get(own.digests[x]):
            j = places.popleft()
            at = bisect_left(ends, j)
            chain = (i, j, chains[at - 1] if at else None)
            ends[at : at + 1], chains[at : at + 1] = [j], [chain]
    equal, chain = [], chains[-1] if chains else None
    while chain:
        equal.append(chain[:2])
        chain = chain[2]
    equal.reverse()
    alike, i, j = [], 0, 0
    for stop_i, stop_j in [*equal, (len(ours), len(theirs))]:
        places = defaultdict(deque)
        for k in range(j, stop_j):
            places[other.page.labels[theirs[k]]].append(k)
        least = j
        for k in range(i, stop_i):
            left = places.get(own.page.labels[ours[k]])
            while left and left[0] < least:
                left.popleft()
            if left:
                least = left.popleft() + 1
                alike.append((ours[k], theirs[least - 1]))
        i, j = stop_i + 1, stop_j + 1
    return [(ours[i], theirs[j]) for i, j in equal], alike


class Tree:
    """A page prepared for alignment."""

    def __init__(self, html: str):
        self.page = Page(html)
        self.digests = self.page.digests()
        self.own: dict[int, set[int]] = defaultdict(set)
        for (node, _), key in zip(self.page.blocks, self.page.keys(), strict=True):
            self.own[node].add(key)

    def common(self, other: Tree) -> set[int]:
        """Keys of the blocks that both pages have at matching places."""
        found: set[int] = set()
        waiting = [(0, 0)]
        while waiting:
            a, b = waiting.pop()
            found |= self.own.get(a, _NOTHING) & other.own.get(b, _NOTHING)
            equal, alike = matched_children(self.page.children[a], other.page.children[b], self, other)
            waiting += equal + alike
        return found


_NOTHING: frozenset[int] = frozenset()
_outline = lru_cache(maxsize=512)(Tree)


def returning(html: str, outlines: list[str]) -> list[int] | None:
    """Keys of the page's blocks that an outline also has at the matching place, after a zero for the page itself.

    An outline that has all that the page has is a copy of it and tells nothing; None if there is no other.
    """
    tree, found, told = Tree(html), set(), False
    every = set(tree.page.keys())
    for outline in map(_outline, outlines):
        common = tree.common(outline)
        if common != every:
            told = True
            found |= common
    return [0, *sorted(found)] if told else None


def extract_text(pages: DataFrame, marks: frozenset[str] = _MARKS) -> DataFrame:
    """The main text of each page: ``page_id, url, text, n_chars``.

    ``pages`` has ``page_id, url, html``; ``marks`` are words in a class, id or role that tell
    of a part which is never the article. Blocks of text are in page order, one a line,
    with single spaces. A null or empty page has an empty text. A page without a url or
    host is compared with the others of that kind; repeated rows each give a row; an
    empty table gives an empty result. A host of very many pages is spread over all
    tasks, since pages are aligned with the outlines one by one.
    """
    host = F.lower(F.regexp_extract(F.coalesce("url", F.lit("")), r"^[a-zA-Z][\w+.\-]*://(?:[^/@]*@)?([^/:?#]*)", 1))

    @F.pandas_udf("long")
    def layout(html: pd.Series) -> pd.Series:
        return html.map(layout_of)

    @F.pandas_udf("array<long>")
    def compare(html: pd.Series, outlines: pd.Series) -> pd.Series:
        return pd.Series([returning(*row) for row in zip(html, outlines, strict=True)], dtype=object)

    @F.pandas_udf("string")
    def extract(html: pd.Series, template: pd.Series) -> pd.Series:
        return pd.Series([Page(h, marks).main_text(frozenset(() if t is None else map(int, t))) for h, t in zip(html, template, strict=True)])

    group = ["host", "layout"]
    hosted = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"), host.alias("host")).withColumn("layout", layout("html"))
    # The pages with the smallest hashes in a few classes of hashes, so that a large host is neither sorted nor gathered.
    number = F.xxhash64("html")
    slots = hosted.where("html != ''").groupBy(*group, F.pmod(number, F.lit(OUTLINES)).alias("_slot")).agg(F.count(F.lit(1)).alias("_n"), F.min_by("html", number).alias("html"))
    outlines = slots.groupBy(*group).agg(F.sum("_n").alias("_n"), F.collect_list("html").alias("outlines")).where(F.col("_n") > LEAST_PAGES)
    outlines = stored(outlines.select(*group, "outlines"), "outlines")
    keys = hosted.join(outlines, group).select(*group, F.explode(compare("html", "outlines")).alias("key"))
    counts = stored(keys.groupBy(*group, "key").agg(F.count(F.lit(1)).alias("_same")), "returning-texts")
    compared = counts.where("key = 0").select(*group, F.col("_same").alias("_pages"))
    constant = counts.where("key != 0").join(compared, group).where((F.col("_same") >= LEAST_PAGES) & (F.col("_same") >= CONSTANT * F.col("_pages")))
    templates = stored(constant.groupBy(*group).agg(F.sort_array(F.collect_list("key")).alias("template")), "templates")
    texts = hosted.join(templates, group, "left").select("page_id", "url", extract("html", "template").alias("text"))
    return texts.select("*", F.length("text").cast("long").alias("n_chars"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return extract_text(read_table(spark, data_dir, "pages"))
