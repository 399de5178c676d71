"""Words that differ by one letter, grouped around their most frequent spelling.

Every word has a vector of letter counts. One inserted or deleted letter moves it by a
distance (L1) of one, one replaced letter by two, so the variants of a word lie in a small
box around it. K-d trees over these vectors find them: one set of trees for each length, as
variants differ by at most one letter in length.

Vectors are kept as 64 bits, two for each of 32 letter classes ("at least one", "at least
two"). The distance of two vectors is then the number of differing bits, a split of a tree
asks for one bit, and the box around some words is the bits that all have and the bits that
any has. Counts above two and letters that share a class only make vectors look nearer, which
the final comparison of the letters' order corrects.

The upper levels of the trees divide the vocabulary into blocks of bounded size. A word is
sent to every block that its variants can lie in, and each task builds the lower levels of one
block's tree and searches it for all words sent there.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.session import read_table

SHORTEST = 6
LEAST_COUNT = 5
TIMES = 5
ERROR_RATE = 199
BLOCK_WORDS = 8_000
_LEAF_WORDS = 32
_HELD_WORDS = 300_000
_RUN = re.compile(f"[a-zÀ-ÿ]{{{SHORTEST},}}")

# Letter classes: a to z each have their own, the others share the last six.
_CLASS = np.concatenate([np.arange(97) % 6 + 26, np.arange(26), np.arange(123, 256) % 6 + 26])


def runs_with_errors(doc_id: int, text: str) -> list[str]:
    """The letter runs of a text, some of them with one letter missing.

    Only A to Z are lower-cased. About one in ``ERROR_RATE`` pairs of document and run loses
    a letter; which pair and which letter follow from a checksum. Runs shorter than
    ``SHORTEST`` are left out.
    """
    runs = _RUN.findall(text.encode("utf-8", "replace").lower().decode("utf-8"))
    if runs:
        coded = " ".join(runs).encode("utf-8").split(b" ")
        sums = np.fromiter(map(crc32, coded, repeat(crc32(b"%d:" % doc_id))), dtype=np.int64, count=len(runs))
        for i in np.nonzero(sums % ERROR_RATE == 0)[0].tolist():
            at = int(sums[i]) % len(runs[i])
            runs[i] = runs[i][:at] + runs[i][at + 1:]
    return runs


def _count_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: Counter[str] = Counter()

    def emptied() -> pa.RecordBatch:
        found = pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])
        counts.clear()
        return found

    for batch in batches:
        for doc_id, text in zip(*(c.to_pylist() for c in batch.columns)):
            counts.update(runs_with_errors(doc_id, text))
            if len(counts) > _HELD_WORDS:
                yield emptied()
    yield emptied()


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n) of all words of ``docs`` (doc_id, text) with enough letters and occurrences.

    Null texts have no words, and rows with a null id are left out.
    """
    texts = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    counts = texts.mapInArrow(_count_runs, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return counts.where((F.char_length("word") >= SHORTEST) & (F.col("n") >= LEAST_COUNT))


def letter_vectors(words: list[str]) -> np.ndarray:
    """The letter counts of each word as 64 bits."""
    sizes = np.fromiter(map(len, words), dtype=np.int64, count=len(words))
    letters = np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8)
    cell = np.repeat(np.arange(len(words)) * 32, sizes) + _CLASS[letters]
    counts = np.bincount(cell, minlength=len(words) * 32).reshape(-1, 32)
    shift = np.arange(0, 64, 2, dtype=np.uint64)
    bits = ((counts > 0).astype(np.uint64) << shift) | ((counts > 1).astype(np.uint64) << (shift + np.uint64(1)))
    return np.bitwise_or.reduce(bits, axis=1)


def _add_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = batch.column(0).to_pylist()
        sizes = pa.array(list(map(len, words)), pa.int32())
        vectors = pa.array(letter_vectors(words).view(np.int64))
        yield pa.RecordBatch.from_arrays([*batch.columns, sizes, vectors], ["word", "n", "size", "vector"])


class BlockTree:
    """Upper levels of the k-d trees: a root for each word length, a bit for each split."""

    def __init__(self, sizes: dict[int, int]):
        self.roots = {size: node for node, size in enumerate(sorted(sizes))}
        self.splits: dict[int, tuple[int, int, int]] = {}
        self.words = {self.roots[size]: n for size, n in sizes.items()}

    def split(self, node: int, bit: int, ones: int) -> None:
        below = len(self.words)
        self.splits[node] = (bit, below, below + 1)
        self.words[below], self.words[below + 1] = self.words[node] - ones, ones

    def blocks(self, size: int, vectors: np.ndarray, distance: int) -> Iterator[tuple[int, np.ndarray]]:
        """(block, rows) for the blocks of a length that come within a distance of each vector."""
        if size not in self.roots:
            return
        open_nodes = [(self.roots[size], np.arange(len(vectors)), np.full(len(vectors), distance))]
        while open_nodes:
            node, rows, left = open_nodes.pop()
            if not len(rows):
                continue
            if node not in self.splits:
                yield node, rows
                continue
            bit, *children = self.splits[node]
            has = (vectors[rows] >> np.uint64(bit)) & np.uint64(1)
            for value, child in enumerate(children):
                rest = left - (has != value)
                open_nodes.append((child, rows[rest >= 0], rest[rest >= 0]))


def _by_size(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, rows, vectors) for each word length of a batch."""
    sizes, vectors = batch.column("size").to_numpy(), batch.column("vector").to_numpy().view(np.uint64)
    for size in np.unique(sizes).tolist():
        rows = np.nonzero(sizes == size)[0]
        yield size, rows, vectors[rows]


def block_tree(words: DataFrame, block_words: int = BLOCK_WORDS) -> BlockTree:
    """Splits the vectors of each length at the most even bit until blocks are small enough.

    One pass over the words for each level; the driver gets 64 counts for each block that is
    still too large. Words with equal vectors stay together.
    """
    tree = BlockTree({r["size"]: r["count"] for r in words.groupBy("size").count().collect()})
    large = {node for node, n in tree.words.items() if n > block_words}
    while large:

        def count_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ones = {node: np.zeros(64, dtype=np.int64) for node in large}
            for batch in batches:
                for size, _, vectors in _by_size(batch):
                    for node, rows in tree.blocks(size, vectors, 0):
                        if node in large:
                            bits = np.unpackbits(vectors[rows].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
                            ones[node] += bits.sum(axis=0, dtype=np.int64)
            nodes = np.repeat(np.array(list(ones), dtype=np.int64), 64)
            columns = [nodes, np.tile(np.arange(64), len(ones)), np.concatenate(list(ones.values()))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "bit", "ones"])

        counts = words.select("size", "vector").mapInArrow(count_bits, "node long, bit long, ones long")
        best: dict[int, tuple[int, int, int]] = {}
        for r in counts.groupBy("node", "bit").agg(F.sum("ones").alias("ones")).collect():
            uneven = abs(2 * r.ones - tree.words[r.node])
            best[r.node] = min(best.get(r.node, (tree.words[r.node], 0, 0)), (uneven, r.bit, r.ones))
        large = set()
        for node, (uneven, bit, ones) in sorted(best.items()):
            if uneven < tree.words[node]:
                tree.split(node, bit, ones)
                large |= {child for child in tree.splits[node][1:] if tree.words[child] > block_words}
    return tree


def _send_to_blocks(tree: BlockTree):
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sent, blocks, own = [], [], []
            for size, rows, vectors in _by_size(batch):
                home = np.empty(len(rows), dtype=np.int64)
                for block, found in tree.blocks(size, vectors, 0):
                    home[found] = block
                for other, distance in ((size - 1, 1), (size, 2), (size + 1, 1)):
                    for block, found in tree.blocks(other, vectors, distance):
                        sent.append(rows[found])
                        blocks.append(np.full(len(found), block))
                        own.append(home[found] == block)
            if sent:
                copies = batch.take(pa.array(np.concatenate(sent)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(blocks)), pa.array(np.concatenate(own)), *copies.columns],
                    ["block", "own", *batch.schema.names],
                )

    return send


def _within(members: np.ndarray, queries: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query rows, member rows) of vectors within a distance, by a k-d tree of the members."""
    open_nodes = [(np.arange(len(members)), np.arange(len(queries)))]
    while open_nodes:
        inside, asking = open_nodes.pop()
        points, wanted = members[inside], queries[asking]
        least, most = np.bitwise_and.reduce(points), np.bitwise_or.reduce(points)
        outside = np.bitwise_count((least & ~wanted) | (wanted & ~most))
        asking = asking[outside <= distance]
        if not len(asking):
            continue
        ones = np.unpackbits(points.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        if len(inside) > _LEAF_WORDS and least != most:
            has = (points >> np.uint64(np.abs(2 * ones - len(inside)).argmin())) & np.uint64(1) == 1
            open_nodes += [(inside[has], asking), (inside[~has], asking)]
            continue
        for i in range(0, len(asking), 1 + 4_000_000 // len(inside)):
            part = asking[i: i + 1 + 4_000_000 // len(inside)]
            q, m = np.nonzero(np.bitwise_count(queries[part][:, None] ^ points[None, :]) <= distance)
            yield part[q], inside[m]


def _letters(words: list[str], size: int) -> np.ndarray:
    return np.frombuffer("".join(words).encode("latin-1"), dtype=np.uint8).reshape(-1, size)


def one_edit_apart(short: np.ndarray, long: np.ndarray) -> np.ndarray:
    """Which rows of two letter tables differ by exactly one edit.

    The tables are equally wide, or the second one is a letter wider.
    """
    size = short.shape[1]
    if long.shape[1] == size:
        return (short != long).sum(axis=1) == 1
    stop = np.ones((len(short), 1), dtype=bool)
    front = np.hstack([short != long[:, :-1], stop]).argmax(axis=1)
    back = np.hstack([(short != long[:, 1:])[:, ::-1], stop]).argmax(axis=1)
    return front + back >= size


def _search_block(block: pa.Table) -> pa.Table:
    """Number of variants in the block, and the most frequent one, for every word sent there."""
    sizes, counts, own = (block.column(c).to_numpy() for c in ("size", "n", "own"))
    vectors = block.column("vector").to_numpy().view(np.uint64)
    words = np.array(block.column("word").to_pylist(), dtype=object)
    home = np.nonzero(own)[0]
    asking, found = [], []
    size = int(sizes[home[0]])
    members = _letters(words[home].tolist(), size)
    for other in (size - 1, size, size + 1):
        queries = np.nonzero(sizes == other)[0]
        if len(queries):
            letters = _letters(words[queries].tolist(), other)
            for q, m in _within(vectors[home], vectors[queries], 2 if other == size else 1):
                step = 1 + 8_000_000 // size
                for i in range(0, len(q), step):
                    a, b = letters[q[i: i + step]], members[m[i: i + step]]
                    near = one_edit_apart(a, b) if other <= size else one_edit_apart(b, a)
                    asking.append(queries[q[i: i + step][near]])
                    found.append(home[m[i: i + step][near]])
    none = np.zeros(0, dtype=np.int64)
    asking, found = np.concatenate([none, *asking]), np.concatenate([none, *found])
    rank = np.empty(len(words), dtype=np.int64)
    rank[np.lexsort((words, -counts))] = np.arange(len(words))
    order = np.lexsort((rank[found], asking))
    asking, found = asking[order], found[order]
    first = np.nonzero(np.diff(asking, prepend=-1))[0]
    times = np.diff(np.append(first, len(asking)))
    return pa.table({
        "word": pa.array(words[asking[first]], pa.string()), "n_near": pa.array(times),
        "near": pa.array(words[found[first]], pa.string()), "near_n": pa.array(counts[found[first]]),
    })


def near_words(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """(word, n_near, near, near_n) for words (word, n) that have a variant.

    ``near`` is the most frequent variant, of equally frequent ones the first in code-point
    order. Letters must lie in Latin-1.
    """
    words = stored(words.select("word", "n").mapInArrow(_add_vectors, "word string, n long, size int, vector long"), "words")
    sent = words.mapInArrow(
        _send_to_blocks(block_tree(words, block_words)), "block long, own boolean, word string, n long, size int, vector long"
    )
    found = sent.groupBy("block").applyInArrow(_search_block, "word string, n_near long, near string, near_n long")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), "near")).alias("best")
    found = found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    return found.select("word", "n_near", "best.near", (-F.col("best.order")).alias("near_n"))


def spelling_forms(words: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every word of ``words`` (word, n) with its form, root, n_near and form_n.

    The form of a word is its most frequent variant, if that is at least ``TIMES`` as
    frequent, else null. The root is where the chain of forms ends, the word itself if it has
    no form.
    """
    near = near_words(words, block_words)
    has_form = F.col("near_n") >= TIMES * F.col("n")
    forms = stored(words.join(near, "word", "left").select(
        "word", F.when(has_form, F.col("near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("near_n")).alias("form_n"),
    ), "forms")
    # Each step doubles how far a chain has been followed; counts grow along it, so it is short.
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        onward = steps.select(F.col("word").alias("_word"), F.col("root").alias("_root"))
        joined = steps.join(onward, steps.root == onward["_word"], "left")
        steps = stored(joined.select("word", F.coalesce("_root", "root").alias("root"), F.col("_root").isNotNull().alias("moved")), "roots")
        if steps.where("moved").isEmpty():
            break
        steps = steps.drop("moved")
    return forms.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_forms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Spelling forms of all frequent words of the documents table."""
    return spelling_forms(stored(word_counts(read_table(spark, tables_dir, "documents")), "word-counts"))
