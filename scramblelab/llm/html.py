"""Main text of web pages, by boosted trees over the nodes of their element trees.

Each element is described by its own tag and attribute words, its depth, its place
among its siblings, and the text, links and elements below it.  Boosted trees give
the chance that an element opens a part without main text, given that what stands
around it has some.  Decoding goes down the tree: whatever stands below a dropped
element is dropped too, so no choice contradicts one above it.  The trees learn from
pages that this module lays out itself.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass, field
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import read_table

VOID = set("area base br col embed hr img input link meta source track wbr".split())
#: Elements whose content is never text of the page.
SILENT = set("head script style template noscript svg iframe object select option textarea button title".split())
INLINE = set("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br img".split())
#: Formulas stand in the line of text around them.
INLINE |= set("""math semantics maction menclose merror mfenced mfrac mi mmultiscripts mn mo mover mpadded mphantom mprescripts mroot mrow ms
mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover none annotation annotation-xml""".split())
#: A formula's source, which pages don't show.
SOURCE = {"annotation", "annotation-xml"}
#: Elements that an opening tag ends, and where the search for them stops.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
SCOPES = set("ul ol dl table div section article main aside nav header footer body td th".split())
SPACE = re.compile(r"\s+")
PART = re.compile(r"[a-z]+")


@dataclass
class Node:
    """An element; ``parts`` holds its text and its elements in order."""

    tag: str
    marks: tuple = ()
    parent: "Node | None" = None
    parts: list = field(default_factory=list)


class TreeBuilder(HTMLParser):
    """Builds the element tree of a page, however badly its tags are nested."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.at = self.root = Node("html")

    def end(self, tags: set, scopes: set) -> None:
        node = self.at
        while node.parent and node.tag not in tags:
            if node.tag in scopes:
                return
            node = node.parent
        if node.parent:
            self.at = node.parent

    def handle_starttag(self, tag, attrs):
        if tag in ("html", "body") and self.at is self.root:
            self.root.marks += _marks(attrs)
            return
        if tag not in INLINE:
            self.end({"p"}, SCOPES)
        if tag in CLOSES:
            self.end(CLOSES[tag], SCOPES - CLOSES[tag])
        node = Node(tag, _marks(attrs), self.at)
        self.at.parts.append(node)
        if tag not in VOID:
            self.at = node

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in VOID and tag not in ("html", "body"):
            self.end({tag}, {"td", "th"} - {tag} if tag in INLINE or tag == "p" else set())

    def handle_data(self, data):
        self.at.parts.append(data)


def _marks(attrs: list) -> tuple:
    """Lower-case words of the attributes that name an element's role."""
    return tuple(w for k, v in attrs if k in ("class", "id", "role", "aria-label", "itemprop") and v for w in PART.findall(v.lower()))


def parse(html: str) -> Node:
    """The element tree of a page.  An unfinished tag at its end is left out."""
    builder = TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.root


#: Words in tags and attributes that the trees may ask about.
WORDS = """nav ul ol li a aside header footer form table figure figcaption article main section div p h1 h2 h3 blockquote pre dl
menu sidebar side widget ad ads advert advertisement sponsored sponsor promo banner cookie notice alert consent popup modal
comment comments reply respondent discussion share social related recommended more newsletter subscribe signup login search
breadcrumb breadcrumbs pagination pager tags meta byline author date copyright legal disclaimer navigation complementary contentinfo
content post entry story text body wrapper container page row column col inner outer""".split()
ASK = {w: i for i, w in enumerate(WORDS)}
MEASURES = 12
PAGES = 256


def blocks(root: Node) -> tuple:
    """The elements that may hold text, in page order: nodes, their parents' numbers, measures, known words.

    Inline elements belong to the block around them.
    """
    nodes, parents, places, inner, sums = [], [], [], [], []
    todo: list = [(root, -1, False)]
    while todo:
        part, around, link = todo.pop()
        if isinstance(part, str):
            own, n = sums[around], len(part)
            own[0], own[1], own[2] = own[0] + n, own[1] + n * link, own[2] + part.count(". ") + part.count(",")
        elif part.tag in INLINE and part is not root:
            if part.tag not in SOURCE:
                todo += [(p, around, link or part.tag == "a") for p in reversed(part.parts)]
        elif part.tag not in SILENT:
            me = len(nodes)
            nodes.append(part)
            parents.append(around)
            places.append(inner[around] if me else 0)
            inner.append(0)
            sums.append([0] * 5)
            if me:
                inner[around] += 1
            todo += [(p, me, False) for p in reversed(part.parts)]
    depths = [0] * len(nodes)
    for k in range(1, len(nodes)):
        depths[k] = depths[parents[k]] + 1
    for k in range(len(nodes) - 1, 0, -1):  # an element comes after the one around it
        mine, up = sums[k], sums[parents[k]]
        up[:] = [up[0] + mine[0], up[1] + mine[1], up[2] + mine[2], up[3] + mine[3] + 1, up[4] + mine[4] + (nodes[k].tag == "p")]
    known = [[ASK[w] for w in (n.tag, *n.marks) if w in ASK] for n in nodes]
    return nodes, parents, [(d, p, i, *x) for d, p, i, x in zip(depths, places, inner, sums)], known


def features(pages: list) -> np.ndarray:
    """One row for each element of some pages (results of ``blocks``)."""
    sizes = [len(p[0]) for p in pages]
    first = np.repeat(np.cumsum([0, *sizes[:-1]]), sizes)
    up = first + np.maximum(0, np.concatenate([p[1] for p in pages]))
    depth, place, inner, text, links, stops, below, paragraphs = np.concatenate([np.array(p[2], float) for p in pages]).T
    filled = np.maximum(1, text)
    table = np.zeros((len(up), MEASURES + len(WORDS)), np.float32)
    table[:, :MEASURES] = np.stack([
        depth, place, inner, inner[up], place / np.maximum(1, inner[up]), np.log1p(text), np.log1p(text / (below + 1)), links / filled,
        stops / filled, np.log1p(paragraphs), text / filled[first], text / filled[up]], axis=1)
    known = [k for p in pages for k in p[3]]
    table[np.repeat(np.arange(len(known)), [len(k) for k in known]), MEASURES + np.array([w for k in known for w in k], np.int64)] = 1
    return table


@dataclass
class BoostedTrees:
    """Regression trees of equal depth; leaf values add up to log odds."""

    base: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def log_odds(self, table: np.ndarray) -> np.ndarray:
        total = np.full(len(table), self.base)
        rows = np.arange(len(table))
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves):
            at = np.zeros(len(table), np.int64)
            while at[0] < len(feature):
                at = 2 * at + 1 + (table[rows, feature[at]] > cut[at])
            total += leaf[at - len(feature)]
        return total


def boost(table: np.ndarray, y: np.ndarray, trees: int = 45, depth: int = 4, rate: float = 0.3, bins: int = 16) -> BoostedTrees:
    """Gradient boosting on the logistic loss, with features cut into quantile bins."""
    edges = [np.unique(np.quantile(c, np.linspace(0, 1, bins)[:-1])) for c in table.T]
    binned = np.stack([np.searchsorted(e, c) for e, c in zip(edges, table.T)], axis=1)
    share, inner = y.mean(), 2 ** depth - 1
    model = BoostedTrees(float(np.log(share / (1 - share))), np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32), np.zeros((trees, inner + 1)))
    total = np.full(len(y), model.base)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve, at = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, n = 2 ** level - 1, 2 ** level
            gain = np.full((n, table.shape[1], bins), -np.inf)
            for f in range(table.shape[1]):
                key = (at - first) * (bins + 1) + binned[:, f]
                g, h = (np.bincount(key, v, n * (bins + 1)).reshape(n, -1).cumsum(axis=1) for v in (slope, curve))
                left = g[:, :-1] ** 2 / (h[:, :-1] + 1)
                right = (g[:, -1:] - g[:, :-1]) ** 2 / (h[:, -1:] - h[:, :-1] + 1)
                gain[:, f] = left + right
                gain[:, f, len(edges[f]):] = -np.inf
            best = gain.reshape(n, -1).argmax(axis=1)
            for k in range(n):
                f, cut = divmod(int(best[k]), bins)
                model.features[t, first + k], model.cuts[t, first + k] = f, edges[f][cut]
            at = 2 * at + 1 + (table[np.arange(len(y)), model.features[t, at]] > model.cuts[t, at])
        leaf = at - inner
        model.leaves[t] = rate * np.bincount(leaf, slope, inner + 1) / (np.bincount(leaf, curve, inner + 1) + 1)
        total += model.leaves[t][leaf]
    return model


def text_blocks(root: Node, skip: set) -> list:
    """The text of each block outside the skipped elements, white space joined up."""
    out, open_ = [], []

    def close():
        line = SPACE.sub(" ", "".join(open_)).strip()
        open_.clear()
        if line:
            out.append(line)

    todo: list = [root]
    while todo:
        part = todo.pop()
        if part is None:
            close()
        elif isinstance(part, str):
            open_.append(part)
        elif part.tag == "br":
            open_.append(" ")
        elif part.tag in SOURCE:
            continue
        elif part.tag in INLINE:
            todo += reversed(part.parts)
        else:
            close()
            if part.tag not in SILENT and id(part) not in skip:
                todo += [None, *reversed(part.parts)]
    close()
    return out


def main_texts(model: BoostedTrees, pages: list) -> list:
    """The main text of each page, a line for each block; empty for a null or empty page."""
    out = []
    for k in range(0, len(pages), PAGES):
        roots = [parse(p or "") for p in pages[k:k + PAGES]]
        found = [blocks(r) for r in roots]
        drop = iter((model.log_odds(features(found)) > 0).tolist())
        for root, (nodes, *_) in zip(roots, found):
            skip = {id(n) for n, d in zip(nodes, drop) if d and n is not root}
            out.append("\n".join(text_blocks(root, skip)))
    return out


#: Parts of a page without main text: tags, attribute words, and whether they hold links, lines or paragraphs.
ASIDES = [
    ("nav ul div", "nav menu navigation breadcrumb pagination", "links"), ("header div", "header banner page", "lines"),
    ("footer div", "footer copyright legal contentinfo", "lines"), ("aside div section", "sidebar widget side complementary", "links"),
    ("div aside section", "ad ads advert sponsored promo banner", "lines"), ("div aside section", "cookie notice consent alert popup disclaimer", "lines"),
    ("div section ol ul", "comments comment reply discussion", "paragraphs"), ("div section ul", "related recommended more", "links"),
    ("form div", "search login newsletter subscribe signup", "lines"), ("div ul", "share social tags", "links"),
]


def sample_page(rng: random.Random) -> tuple:
    """A made-up page as an element tree, with the elements that hold its main text."""
    def words(low, high):
        return " ".join("x" * rng.randint(1, 9) + rng.choice(["", "", "", "", "", ",", "."]) for _ in range(rng.randint(low, high))) + "."

    def put(parent, tag, marks="", text=""):
        node = Node(tag, tuple(marks.split()), parent)
        node.parts += [text] * bool(text)
        parent.parts.append(node)
        return node

    def aside(parent):
        tags, marks, kind = rng.choice(ASIDES)
        tag = rng.choice(tags.split())
        node = put(parent, tag, rng.choice(marks.split()) if rng.random() < 0.85 or tag in ("div", "section", "ol", "ul") else "")
        if kind == "lines":
            node.parts.append(words(2, 30))
        elif kind == "links" and node.tag not in ("ul", "ol") and rng.random() < 0.3:  # links in a row, without a list
            for _ in range(rng.randint(1, 8)):
                put(node, "a", "", words(1, 4))
            return
        for _ in range(rng.randint(1, 8) if kind != "lines" else rng.randint(0, 2)):
            item = put(node, rng.choice(["li", "div", "p"]) if kind != "lines" else "p")
            if kind == "links":
                put(item, "a", "", words(1, 4))
            else:
                item.parts.append(words(3, 50))

    root = Node("html")
    at, main = root, {id(root)}
    for _ in range(rng.choice([0, 1, 2, 3] * 8 + [10, 40])):
        for _ in range(rng.randint(0, 2)):
            aside(at)
        at = put(at, rng.choice(["div", "main", "section"]), rng.choice(["", "wrapper", "container", "page", "row", "inner", "content"]))
        main.add(id(at))
    levels = [at, root]
    for _ in range(rng.randint(0, 4)):
        aside(at)
    article = put(at, *rng.choice([("article", ""), ("article", "post"), ("main", ""), ("div", "content"), ("div", "post content"), ("div", "entry"), ("div", "story text"), ("div", "article body"), ("section", "article")]))
    main.add(id(article))
    if rng.random() < 0.8:
        main.add(id(put(article, "h1", "", words(2, 14))))
    for _ in range(rng.choice([0, 1, 2, 5, 12, 25])):
        kind = rng.random()
        if kind < 0.06:
            aside(article)
        elif kind < 0.12:
            listing = put(article, rng.choice(["ul", "ol"]))
            main.update([id(listing), *(id(put(listing, "li", "", words(1, 20))) for _ in range(rng.randint(1, 6)))])
        elif kind < 0.17:
            table = put(article, "table")
            rows = [put(table, "tr") for _ in range(rng.randint(1, 6))]
            main.update([id(table), *map(id, rows), *(id(put(row, rng.choice(["td", "td", "th"]), "", words(1, 6))) for row in rows for _ in range(rng.randint(1, 4)))])
        elif kind < 0.22:
            figure = put(article, "figure")
            main.update([id(figure), id(put(figure, "figcaption", "", words(1, 20)))])
        else:
            block = put(article, rng.choice(["p"] * 8 + ["h2", "h3", "blockquote", "pre", "div"]), "", words(1, rng.choice([3, 20, 150])))
            main.add(id(block))
            if rng.random() < 0.1:
                put(block, "a", "", words(1, 5))
    for level in levels:
        for _ in range(rng.randint(0, 3)):
            aside(level)
    return root, main


def train(pages: int = 1500, seed: int = 5) -> BoostedTrees:
    """Trees for the chance that an element opens a part without main text, from ``pages`` made-up pages."""
    rng, found, labels, asked = random.Random(seed), [], [], []
    for _ in range(pages):
        root, main = sample_page(rng)
        found.append(blocks(root))
        labels += [id(n) not in main for n in found[-1][0]]
        asked += [n.parent is not None and id(n.parent) in main for n in found[-1][0]]
    return boost(features(found)[asked], np.array(labels, float)[asked])


def extract(spark: SparkSession, model: BoostedTrees, html: Column) -> Column:
    """The main text of a page as a column."""
    shared = spark.sparkContext.broadcast(model)

    @F.arrow_udf("string")
    def text(pages: pa.Array) -> pa.Array:
        return pa.array(main_texts(shared.value, pages.to_pylist()), pa.string())

    return text(html)


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every web page."""
    return (read_table(spark, tables_dir, "pages").select("page_id", "url", extract(spark, train(), F.col("html")).alias("text"))
            .withColumn("n_chars", F.char_length("text").cast("long")))
