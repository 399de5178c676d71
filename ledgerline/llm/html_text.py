"""Main text of web pages by gradient-boosted trees over their element tree.

Every element gets features of its own (tag, depth, words in its attributes), of its
subtree (text, links, density), of its siblings and of the elements around it. Boosted trees
score how likely an element belongs to the article. Decoding walks down from the root: inside
an accepted element a child's probability is averaged with the belief in its parent, so that a
paragraph and the article around it are not judged against each other, and clutter inside the
article is cut out with all it holds. Links and other inline elements go with the block they
stand in.

The trees learn from pages that mark their article themselves, and from made-up pages of the
same words in many layouts. An attribute word weighs as much as its place in these pages tells:
a class that mostly stands outside of articles counts as clutter inside one, too.
"""

from __future__ import annotations

import html
import math
import random
import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import read_table

# Every branch either fails at once or takes all it has read, so the time grows with the page only.
TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<(?:[!?]|/(?![a-z]))[^>]*+>?"
    r"|<(script|style|noscript|template|textarea|svg|iframe|object|title)\b[^>]*+(?<!/)>.*?(?:</\1\s*>|\Z)"
    r"|<(/?)([a-z][a-z0-9:-]*+)((?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?+)*+)(?:>|\Z)",
    re.S | re.I,
)
EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
INLINE = set("a abbr b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr br".split())
# Elements that an opening tag of these kinds closes, if they are open in the same container.
BLOCK_CLOSES_P = set("address article aside blockquote body div dl fieldset footer form h1 h2 h3 h4 h5 h6 head header hr main nav ol p pre section table ul".split())
SELF_CLOSING = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
CONTAINERS = set("article aside body div dl fieldset footer form header html main nav ol section table ul".split())
NEVER = set("head nav form button select footer".split())
TAGS = "article main section div p h1 h2 h3 ul ol li table blockquote pre header aside nav footer form figure".split()
NAMES = re.compile(r"\b(?:class|id|role)\s*+=\s*+(\"[^\"]*+\"|'[^']*+'|[^\s\"'>]++)", re.I)
NAME_WORD = re.compile(r"[A-Z]?[^\W\d_A-Z]++|[A-Z]++")


class Node(NamedTuple):
    """An element of a page; ``parent`` is the position of the element around it."""

    tag: str
    attributes: str
    parent: int
    depth: int


def parse(page: str | None) -> tuple[list[Node], list[tuple[int, str]]]:
    """Elements in page order, and (element, text) pieces; broken markup is tolerated.

    Scripts, styles, comments and the like are left out. Text that stands in the page's body
    without a block around it gets a paragraph of its own.
    """
    nodes, texts, stack = [Node("html", "", -1, 0)], [], [0]
    # Places in the stack of the open elements of each tag, and of the open containers.
    places: dict[str, list[int]] = defaultdict(list)
    containers, end = [0], 0

    def close(down_to: int) -> None:
        while len(stack) > down_to:
            places[nodes[stack.pop()].tag].pop()
        while containers[-1] >= down_to:
            containers.pop()

    def add(tag: str, attributes: str) -> None:
        nodes.append(Node(tag, attributes, stack[-1], len(stack)))
        if tag not in EMPTY and not attributes.endswith("/"):
            places[tag].append(len(stack))
            if tag in CONTAINERS:
                containers.append(len(stack))
            stack.append(len(nodes) - 1)

    def add_text(raw: str) -> None:
        if raw:
            if nodes[stack[-1]].tag in ("html", "body") and not raw.isspace():
                add("p", "")
            texts.append((stack[-1], html.unescape(raw)))

    page = page or ""
    for m in TOKEN.finditer(page):
        add_text(page[end: m.start()])
        end = m.end()
        if not m[3] or (tag := m[3].lower()) == "html":
            continue
        if m[2]:
            # The end of a paragraph or an inline element doesn't reach beyond its container.
            if places[tag] and (places[tag][-1] > containers[-1] or tag in CONTAINERS or tag not in INLINE | {"p"}):
                close(places[tag][-1])
            continue
        closes = SELF_CLOSING.get(tag, ("p",) if tag in BLOCK_CLOSES_P else ())
        opened = [places[c][-1] for c in closes if places[c] and places[c][-1] > containers[-1]]
        if opened:
            close(min(opened) if tag == "tr" else max(opened))
        if tag in INLINE and nodes[stack[-1]].tag in ("html", "body"):
            add("p", "")
        add(tag, m[4])
        if tag in ("br", "wbr"):
            texts.append((len(nodes) - 1, " " if tag == "br" else ""))
    add_text(page[end:])
    return nodes, texts


def name_words(attributes: str) -> set[str]:
    """The lower-cased words of an element's class, id and role; ``mainText`` has two."""
    if not attributes:
        return set()
    return {w.lower() for value in NAMES.findall(attributes) for w in NAME_WORD.findall(value)}


def features(nodes: list[Node], texts: list[tuple[int, str]], weights: dict[str, float]) -> np.ndarray:
    """One row of numbers for each element; ``weights`` are those of attribute words.

    The first column is the weight of the element's worst word, 0 without any known one.
    """
    n = len(nodes)
    own, links, children = [0.0] * n, [0.0] * n, [0] * n
    for i, t in texts:
        own[i] += len(t.strip())
    size, count, blocks = own.copy(), [1] * n, [float(x.tag in ("p", "h1", "h2", "h3")) for x in nodes]
    for i in range(n - 1, 0, -1):
        if nodes[i].tag == "a":
            links[i] = size[i]
        p = nodes[i].parent
        size[p] += size[i]
        count[p] += count[i]
        blocks[p] += blocks[i]
        links[p] += links[i]
        children[p] += 1
    worst, best, worst_around, best_around = np.zeros((4, n))
    marked = np.zeros(n)
    for i, node in enumerate(nodes):
        known = [weights[w] for w in name_words(node.attributes) if w in weights]
        if known:
            worst[i], best[i] = min(0.0, *known), max(0.0, *known)
        if i:
            worst_around[i] = min(worst[i], worst_around[node.parent])
            best_around[i] = max(best[i], best_around[node.parent])
            marked[i] = node.tag in ("article", "main") or marked[node.parent]
    kind = np.array([TAGS.index(x.tag) + 1 if x.tag in TAGS else 0 for x in nodes])
    depth = np.array([x.depth for x in nodes], float)
    up = np.maximum([x.parent for x in nodes], 0)
    own, size, count, blocks, links, children = (np.array(x, float) for x in (own, size, count, blocks, links, children))
    share = links / np.maximum(size, 1)
    return np.column_stack([
        worst, best, worst_around, best_around, marked, np.eye(len(TAGS) + 1)[kind], depth, np.log1p(size), size / count, share,
        share[up], np.log1p(children), blocks / count, size / np.maximum(size[up], 1), np.log1p(children[up]), own / np.maximum(size, 1),
    ])


def chosen(nodes: list[Node], rows: np.ndarray, probability: np.ndarray, sizes: list[int]) -> np.ndarray:
    """The elements whose own text is kept, decided from the root down.

    Containers around the article (the page's body, say) hold other things too, so a region
    of kept text starts at the first accepted element. Inside it an element shares the
    belief in its parent, and one that is rejected is cut out with all it holds. Inline
    elements follow their parent unless their own attributes name clutter. A form around most of
    the page's text is no form to fill in, and is judged like any other element.
    """
    kept = np.zeros(len(nodes), bool)
    cut = np.zeros(len(nodes), bool)
    belief = np.zeros(len(nodes))
    for i, node in enumerate(nodes[1:], 1):
        inside = kept[node.parent]
        if node.tag in INLINE and rows[i, 0] > -1:
            belief[i], cut[i], kept[i] = belief[node.parent], cut[node.parent], inside
            continue
        belief[i] = (probability[i] + belief[node.parent]) / 2 if inside else probability[i]
        never = node.tag in NEVER and not (node.tag == "form" and 2 * sizes[i] > sizes[0])
        cut[i] = cut[node.parent] or never or (inside and belief[i] < 0.5)
        kept[i] = belief[i] >= 0.5 and not cut[i]
    return kept


def blocks_of(nodes: list[Node], texts: list[tuple[int, str]], kept: np.ndarray) -> str:
    """Texts of kept elements, one block for each run within the same block element."""
    block = list(range(len(nodes)))
    for i, node in enumerate(nodes):
        if node.tag in INLINE and node.parent >= 0:
            block[i] = block[node.parent]
    out: list[list[str]] = []
    last = None
    for i, t in texts:
        if kept[i]:
            if block[i] != last:
                out.append([])
                last = block[i]
            out[-1].append(t)
        elif block[i] != last and t:
            last = None
    joined = (" ".join("".join(b).split()) for b in out)
    return "\n\n".join(b for b in joined if b)


class Trees(NamedTuple):
    """Boosted trees as arrays: feature (-1 for a leaf), threshold, children, value; roots and weights.

    ``words`` has the weights of attribute words, which the features need.
    """

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: list[int]
    weights: list[float]
    words: dict[str, float]


def predict(trees: Trees, rows: np.ndarray) -> np.ndarray:
    """The probability that each row's element belongs to the main text."""
    total = np.zeros(len(rows))
    every = np.arange(len(rows))
    for root, weight in zip(trees.roots, trees.weights):
        at = np.full(len(rows), root)
        while (inner := trees.feature[at] >= 0).any():
            go_left = rows[every, np.maximum(trees.feature[at], 0)] <= trees.threshold[at]
            at = np.where(inner, np.where(go_left, trees.left[at], trees.right[at]), at)
        total += weight * trees.value[at]
    return 1 / (1 + np.exp(-2 * total))


def _arrays(model, words: dict[str, float]) -> Trees:
    """The trees of a fitted Spark model as arrays."""
    rows: list[list[float]] = []

    def add(node) -> int:
        at = len(rows)
        rows.append([-1, 0.0, 0, 0, node.prediction()])
        if node.subtreeDepth() > 0:
            split = node.split()
            rows[at][:2] = [split.featureIndex(), split.threshold()]
            rows[at][2] = add(node.leftChild())
            rows[at][3] = add(node.rightChild())
        return at

    roots = [add(t._call_java("rootNode")) for t in model.trees]
    f, t, a, b, v = (np.array(c) for c in zip(*rows))
    return Trees(f.astype(int), t, a.astype(int), b.astype(int), v, roots, list(model.treeWeights), words)


# Names that pages of several languages give to what is no article. They only start the training:
# other names get their weight from where they stand in the pages.
CLUTTER = (
    "ad ads advert banner breadcrumb comment comments cookie disclaimer login menu nav newsletter notice outbrain popup promo related "
    "reply respond share sidebar signup social sponsor subscribe taboola widget "
    "anuncio barra comentarios compartir menú publicidad relacionados suscribir "
    "anzeige kommentar kommentare seitenleiste teilen werbung "
    "commentaires partager publicité réactions"
).split()
CONTENT = "article body content entry main post story text".split()
IS_MAIN, IS_CLUTTER = "data-made-main", "data-made-clutter"


def made_up_page(words: list[str], pick: random.Random) -> str:
    """A training page of given words: an article with links, lists and tables amid clutter.

    Attributes that are no features mark what is article and what is clutter.
    """

    def text(low: int, high: int) -> str:
        at = pick.randrange(len(words))
        return html.escape(" ".join(words[at: at + pick.randint(low, high)]))

    def linked(low: int, high: int) -> str:
        kind = pick.random()
        if kind < 0.15:
            return f"<a href=x>{text(low, high)}</a>"
        return f"{text(low, high)} <a href=x>{text(1, 6)}</a> {text(1, high)}" if kind < 0.5 else text(low, high)

    def links() -> str:
        return "".join(f"<li><a href=x>{text(1, 4)}</a></li>" for _ in range(pick.randint(3, 9)))

    def clutter() -> str:
        tag, name = pick.choice(["div", "div", "section", "aside", "ul"]), pick.choice(CLUTTER)
        inner = links() if tag == "ul" else pick.choice([f"<p>{linked(3, 60)}</p>", f"<h3>{text(1, 4)}</h3><ul>{links()}</ul>", linked(3, 40)])
        return f'<{tag} {IS_CLUTTER} {pick.choice(["class", "id"])}="{name}">{inner}</{tag}>'

    def block(mark: str) -> str:
        kind = pick.random()
        if kind < 0.6:
            return f"<p {mark}>{linked(1, pick.choice([2, 30, 90]))}</p>"
        if kind < 0.75:
            return f"<h2 {mark}>{linked(1, 9)}</h2>"
        if kind < 0.87:
            items = "".join(f"<li>{linked(1, 25)}</li>" for _ in range(pick.randint(2, 7)))
            return f"<ul {mark}>{items}</ul>"
        if kind < 0.92:
            return f"<table {mark}>" + f"<tr><td>{text(1, 3)}</td><td>{linked(1, 5)}</td></tr>" * 3 + "</table>"
        return pick.choice([f"<blockquote {mark}><p>{linked(5, 40)}</p></blockquote>", f"<div {mark}><p>{linked(5, 60)}</p></div>"])

    around = pick.choice(["article", "main", "named", "named", "div", "div", ""])
    mark = "" if around else IS_MAIN
    parts = [f"<h1 {mark}>{text(2, 12)}</h1>"] + [block(mark) for _ in range(pick.randint(1, 12))]
    if around and pick.random() < 0.6:
        parts.insert(pick.randint(1, len(parts)), clutter())
    inner = "".join(parts)
    if around == "named":
        inner = f'<div {IS_MAIN} class="{pick.choice(CONTENT)}">{inner}</div>'
    elif around:
        inner = f"<{around} {IS_MAIN}>{inner}</{around}>"
    before = [f"<header><h1>{text(1, 3)}</h1><p>{text(1, 8)}</p></header>", f"<nav><ul>{links()}</ul></nav>", f"<div><ul>{links()}</ul></div>", clutter()]
    after = [clutter(), clutter(), f"<div><ul>{links()}</ul></div>", f"<footer><p>{text(3, 20)}</p></footer>"]
    shown = ["".join(x for x in side if pick.random() < 0.5) for side in (before, after)]
    return f"<body>{shown[0]}{inner}{shown[1]}</body>"


def in_article(nodes: list[Node]) -> np.ndarray:
    """Which elements of a training page belong to its article, by its own marks."""
    tags = {x.tag for x in nodes}
    made_up = any(IS_MAIN in x.attributes for x in nodes)
    outer = "article" if "article" in tags else "main"
    inside = np.zeros(len(nodes), bool)
    for i, node in enumerate(nodes[1:], 1):
        clutter = IS_CLUTTER in node.attributes or node.tag in NEVER or node.tag == "aside" or not name_words(node.attributes).isdisjoint(CLUTTER)
        begins = IS_MAIN in node.attributes if made_up else node.tag == outer
        inside[i] = not clutter and (inside[node.parent] or begins)
    return inside


def training_pages(page: str) -> Iterator[tuple[list[Node], list[tuple[int, str]], np.ndarray]]:
    """Elements, texts and labels of a page, if it marks its article, and of two made-up ones."""
    nodes, texts = parse(page)
    inside = in_article(nodes)
    if inside.any():
        yield nodes, texts, inside
    words = " ".join(t for _, t in texts).split()
    pick = random.Random(len(page))
    for _ in range(2 if words else 0):
        nodes, texts = parse(made_up_page(words, pick))
        yield nodes, texts, in_article(nodes)


def _word_weights(sample: DataFrame, min_uses: int = 3, max_words: int = 20_000) -> dict[str, float]:
    """Log odds that an element with a word in its attributes belongs to an article.

    Words of fewer than ``min_uses`` elements have none, unless they start the training; of the others, at most ``max_words``
    words get one, the most frequent first.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            uses: Counter = Counter()
            for page in batch["html"]:
                for nodes, _, inside in training_pages(page):
                    uses.update((w, bool(y)) for x, y in zip(nodes, inside) for w in name_words(x.attributes))
            yield pd.DataFrame([(w, uses[w, True], uses[w, False]) for w in {w for w, _ in uses}], columns=["word", "kept", "cut"])

    totals = sample.mapInPandas(count, "word string, kept long, cut long").groupBy("word").agg(F.sum("kept").alias("kept"), F.sum("cut").alias("cut"))
    known = totals.where(F.col("kept") + F.col("cut") >= min_uses).orderBy(-F.col("kept") - F.col("cut"), "word").limit(max_words)
    start = dict.fromkeys(CLUTTER, -3.0) | dict.fromkeys(CONTENT, 3.0)
    return start | {r["word"]: math.log((r["kept"] + 0.5) / (r["cut"] + 0.5)) for r in known.collect()}


def learn(pages: DataFrame, sample_pages: int = 400, page_chars: int = 100_000) -> Trees | None:
    """Fits the trees on at most ``sample_pages`` pages, picked by a hash of their html.

    Pages that mark their article come first, and long ones last; training reads at most
    ``page_chars`` characters of a page. None if no page has any text.
    """
    unmarked = ~(F.col("html").ilike("%<article%") | F.col("html").ilike("%<main%"))
    sample = (
        pages.where("html is not null").select("html")
        .orderBy(unmarked, F.length("html") >= 20_000, F.xxhash64("html"), "html").limit(sample_pages)
        .select(F.left("html", F.lit(page_chars)).alias("html")).cache()
    )
    try:
        words = _word_weights(sample)

        def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                found = [
                    r for page in batch["html"] for nodes, texts, inside in training_pages(page)
                    for r in zip(inside.astype(float).tolist(), features(nodes, texts, words).tolist())
                ]
                yield pd.DataFrame(found, columns=["label", "row"])

        data = sample.mapInPandas(rows, "label double, row array<double>").select("label", array_to_vector("row").alias("features"))
        data = data.coalesce(1).cache()
        try:
            if data.select("label").distinct().count() < 2:
                return None
            return _arrays(GBTClassifier(maxIter=12, maxDepth=4, seed=7).fit(data), words)
        finally:
            data.unpersist()
    finally:
        sample.unpersist()


def main_text(page: str | None, trees: Trees | None) -> str:
    """The main text of a page: its blocks in page order, joined by an empty line.

    Where no element is accepted, as on a page of a few loose words, all text is taken but that of
    menus, forms and elements with clutter's names.
    """
    nodes, texts = parse(page)
    rows = features(nodes, texts, trees.words if trees else {})
    sizes = [0] * len(nodes)
    for i, t in texts:
        sizes[i] += len(t)
    for i in range(len(nodes) - 1, 0, -1):
        sizes[nodes[i].parent] += sizes[i]
    kept = chosen(nodes, rows, predict(trees, rows), sizes) if trees else np.zeros(len(nodes), bool)
    return blocks_of(nodes, texts, kept) or blocks_of(nodes, texts, chosen(nodes, rows, (rows[:, 2] > -1).astype(float), sizes))


def extract(pages: DataFrame, trees: Trees | None) -> DataFrame:
    """Adds ``text`` to pages with a column ``html`` (null: empty text)."""
    shared = pages.sparkSession.sparkContext.broadcast(trees)

    def compute(rows: pd.Series) -> pd.Series:
        return pd.Series([main_text(page, shared.value) for page in rows], dtype=object)

    return pages.withColumn("text", F.pandas_udf(compute, "string")("html"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    found = extract(pages, learn(pages))
    return found.select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))
