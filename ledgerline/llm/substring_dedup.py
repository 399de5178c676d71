"""Removal of passages that an earlier document already holds.

A passage is a window of ``WINDOW`` consecutive words. Every word covered by a window that
also occurs in a document with a smaller id is removed; windows are judged on the input
texts, not on what is left of them.

Windows are grouped the way super-k-mers are. The minimiser of a window is its run of
``MINIMISER`` words with the smallest hash; neighbouring windows mostly share it, and equal
windows always have the same one. So a stretch of windows with one minimiser is handled as
one string of words, addressed to the minimiser's bucket:

1. every stretch is noted by two hashes (its minimiser, its words), with no text;
2. a bucket with one document is done, and in a bucket whose stretches are all equal the
   smallest document id owns every window;
3. for the other buckets one copy of each different stretch travels as a packed string, and
   sorting its windows inside the bucket finds the smallest document id of each;
4. owners go back to the documents, which drop the words.

Counts are pre-aggregated, so a passage shared by a third of all documents travels once per
task, and no step gathers a bucket's documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import compress, repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.storage import stored
from ledgerline.session import read_table

WINDOW = 50
MINIMISER = 12
_BASE = 0x9E3779B97F4A7C15
_MIX = 0xD6E8FEB86659FD93
_WORD_AND_SPACE = re.compile(rb"[^ \t-\r]+[ \t-\r]*")


class RollingHash:
    """Hashes of word runs by one polynomial over the words' hashes (modulo 2^64)."""

    def __init__(self, words: list[bytes]):
        n = len(words)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(7)), dtype=np.uint64, count=n)
        self.power = self._powers(_BASE, n + 1)
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(hashes * self._powers(pow(_BASE, -1, 1 << 64), n), out=self.sums[1:])

    @staticmethod
    def _powers(base: int, n: int) -> np.ndarray:
        found = np.full(n, base, dtype=np.uint64)
        found[:1] = 1
        return np.cumprod(found)

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """The hash of words[start:end] for arrays of bounds."""
        found = (self.sums[end] - self.sums[start]) * self.power[start]
        found = (found ^ (found >> np.uint64(32))) * np.uint64(_MIX)
        return found ^ (found >> np.uint64(29))


def stretches(words: list[bytes], window: int = WINDOW, size: int = MINIMISER):
    """(first window, windows, minimiser hash, hash of all words) of each stretch."""
    n = len(words) - window + 1
    if n < 1:
        none = np.zeros(0, dtype=np.int64)
        return none, none, none, none
    rolling = RollingHash(words)
    at = np.arange(len(words) - size + 1)
    runs = rolling.of(at, at + size)
    span = window - size + 1
    place = np.empty(n, dtype=np.int64)
    for i in range(0, n, 50_000):
        part = np.lib.stride_tricks.sliding_window_view(runs[i: i + 50_000 + span - 1], span)
        place[i: i + len(part)] = part.argmin(axis=1)[: n - i]
    place += np.arange(n)
    first = np.concatenate([[0], np.nonzero(np.diff(place))[0] + 1])
    count = np.diff(np.append(first, n))
    whole = rolling.of(first, first + count + window - 1)
    return first, count, runs[place[first]].view(np.int64), whole.view(np.int64)


def _note_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text_key", "first", "windows", "bucket", "code"]
    for batch in batches:
        ids, keys, texts = batch.columns
        rows, parts = [], []
        for i, text in enumerate(texts):
            first, count, bucket, code = stretches((text.as_py() or "").encode("utf-8", "replace").split())
            if len(first):
                rows.append(np.full(len(first), i))
                parts.append((first.astype(np.int32), count.astype(np.int32), bucket, code))
        if rows:
            row = pa.array(np.concatenate(rows))
            columns = [pa.array(np.concatenate(p)) for p in zip(*parts)]
            yield pa.RecordBatch.from_arrays([ids.take(row), keys.take(row), *columns], names)


def _pack_stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["bucket", "code", "low", "packed"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.string()]
    for batch in batches:
        out: list[tuple] = []
        for doc_id, text, wanted in zip(*(c.to_pylist() for c in batch.columns)):
            words = text.encode("utf-8", "replace").split()
            missing = set(wanted)
            for first, count, bucket, code in zip(*(c.tolist() for c in stretches(words))):
                if code in missing:
                    missing.remove(code)
                    packed = b" ".join(words[first: first + count + WINDOW - 1])
                    out.append((bucket, code, doc_id, packed.decode("utf-8")))
        columns = list(zip(*out)) or [()] * 4
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _window_owners(packed: DataFrame) -> DataFrame:
    """Sorts the windows of packed stretches inside their buckets.

    Returns (bucket, code, owners): the smallest document id of each window in turn. A
    window is compared by two 64-bit hashes of its words.
    """
    run = f"slice(words, i + 1, {WINDOW})"
    windows = (
        packed.repartition("bucket")
        .select("bucket", "code", "low", F.split("packed", " ").alias("words"))
        .select("bucket", "code", "low", F.posexplode(F.expr(
            f"transform(sequence(0, size(words) - {WINDOW}), i -> struct(xxhash64({run}) as a, xxhash64(1, {run}) as b))"
        )).alias("at", "window"))
    )
    equal = Window.partitionBy("bucket", "window.a", "window.b")
    return (
        windows.withColumn("owner", F.min("low").over(equal))
        .groupBy("bucket", "code")
        .agg(F.sort_array(F.collect_set(F.struct("at", "owner"))).getField("owner").alias("owners"))
    )


def _cut(keep_space: bool):
    def cut(text: pd.Series, doc_id: pd.Series, found: pd.Series) -> pd.DataFrame:
        out = []
        for t, d, marks in zip(text, doc_id, found):
            data = (t or "").encode("utf-8", "replace")
            words = data.split()
            if marks is None or not len(marks):
                out.append(((t or "") if keep_space else b" ".join(words).decode("utf-8"), len(words), 0))
                continue
            change = np.zeros(len(words) + 1, dtype=np.int64)
            for mark in marks:
                owned = np.broadcast_to(np.asarray(mark["owners"]) < d, mark["windows"])
                starts = mark["first"] + np.nonzero(owned)[0]
                np.add.at(change, starts, 1)
                np.add.at(change, starts + WINDOW, -1)
            keep = np.cumsum(change)[:-1] == 0
            if keep_space:
                kept = b"".join(compress(_WORD_AND_SPACE.findall(data), keep))
            else:
                kept = b" ".join(compress(words, keep))
            out.append((kept.decode("utf-8"), len(words), len(words) - int(keep.sum())))
        return pd.DataFrame(out, columns=["text", "n_words", "n_removed"])

    return cut


def drop_repeated_passages(docs: DataFrame, keep_space: bool = False) -> DataFrame:
    """Adds ``kept`` struct<text, n_words, n_removed> to every row of ``docs``.

    ``docs`` has doc_id (long), text and any other columns. ``kept.text`` holds the kept
    words joined by one space, or with the white space that followed them if
    ``keep_space``. Null texts count as empty. A row with a null id keeps all its words and
    removes nobody's; rows that share an id don't remove each other's words.
    """
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    texts = keyed.where("doc_id is not null and text is not null").select("doc_id", "_text_key", "text")
    notes = stored(
        texts.mapInArrow(
            _note_stretches, "doc_id long, text_key long, first int, windows int, bucket long, code long"
        ),
        "stretches",
    )
    codes = notes.groupBy("bucket", "code").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    buckets = (
        codes.groupBy("bucket")
        .agg(F.min("low").alias("least"), F.max("high").alias("most"), (F.min("code") != F.max("code")).alias("mixed"))
        .where("least < most")
        .select("bucket", "mixed")
    )
    shared = stored(codes.join(buckets, "bucket").select("bucket", "code", "low", "mixed"), "shared-stretches")
    wanted = shared.where("mixed").groupBy("low").agg(F.collect_set("code").alias("codes"))
    packed = (
        texts.join(wanted, texts.doc_id == wanted.low).select("doc_id", "text", "codes")
        .mapInArrow(_pack_stretches, "bucket long, code long, low long, packed string")
    )
    owners = shared.where("not mixed").select("bucket", "code", F.array("low").alias("owners"))
    owners = stored(owners.union(_window_owners(packed)), "window-owners")
    marks = (
        notes.join(owners, ["bucket", "code"])
        .where(F.array_min("owners") < F.col("doc_id"))
        .groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key"))
        .agg(F.collect_list(F.struct("first", "windows", "owners")).alias("_marks"))
    )
    joined = keyed.join(marks, (F.col("doc_id") == F.col("_doc")) & (F.col("_text_key") == F.col("_key")), "left")
    # Called so, a filter on the result doesn't cut every text a second time, in Python workers of its own.
    cut = F.pandas_udf(_cut(keep_space), "text string, n_words long, n_removed long").asNondeterministic()
    return joined.select(*(docs[c] for c in docs.columns), cut("text", "doc_id", "_marks").alias("kept"))


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word counts and a digest of every document after repeated passages are removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_passages(docs).select(
        "doc_id", "kept.n_words", "kept.n_removed", F.sha2("kept.text", 256).alias("kept_sha256")
    )
