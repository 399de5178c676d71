"""Removal of long byte strings that occur earlier in the corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier (in a document
with a smaller id, or further up in the same one) is removed. Strings are judged on the
input texts, not on what is left of them.

A suffix array would put equal strings next to each other, but the array of a whole corpus
is many times its size. Prefix-free parsing keeps the sorting small for repetitive text:

1. a rolling hash picks trigger strings, which cut each text into overlapping phrases. A
   trigger is the string with the smallest hash of some window of ``LENGTH`` bytes, so each
   window holds one, and equal windows hold the same one at the same place;
2. a phrase is noted with the bytes that follow it in the parse, up to the depth of
   ``LENGTH``. Equal notes are one entry of the dictionary, which belongs to the smallest
   document id; every other place with that entry is a repeat as a whole;
3. only entries that share a trigger can share a part. Their suffixes are sorted, and the
   neighbours in that order that agree on ``LENGTH`` bytes are one string.

Phrases around a trigger that occurs once, which is most of ordinary text, leave after
step 1. A trigger with very many different phrases, as at the edge of a passage that a third
of all documents hold, is not sorted in one task: its strings are compared by two hashes and
combined before they are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.session import read_table

LENGTH = 100
TRIGGER = 24
MAX_SORTED = 25_000
_SPAN = LENGTH - TRIGGER + 1
_BASE = 0x9E3779B97F4A7C15
_SLICE = 1 << 16
_NOTES = "doc_id long, text_key int, first int, windows int, trigger long, code long"
_SPANS = "doc_id long, text_key int, span long"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(29))


_BYTE_CODES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _powers(base: int, n: int) -> np.ndarray:
    found = np.full(n, base, dtype=np.uint64)
    found[:1] = 1
    return np.cumprod(found)


class RollingHash:
    """Hashes of any stretch of a byte array by one polynomial (modulo 2^64)."""

    up, down = _powers(_BASE, 1), _powers(1, 1)

    def __init__(self, data: np.ndarray):
        n = len(data)
        if n >= len(self.up):
            RollingHash.up = _powers(_BASE, max(n + 1, _SLICE))
            RollingHash.down = _powers(pow(_BASE, -1, 1 << 64), max(n + 1, _SLICE))
        self.sums = np.zeros(n + 1, dtype=np.uint64)
        codes = _BYTE_CODES[data]
        codes *= self.down[:n]
        np.cumsum(codes, out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.up[start])

    def of_all(self, size: int) -> np.ndarray:
        """The polynomial of every stretch of ``size`` bytes."""
        found = self.sums[size:] - self.sums[:-size]
        found *= self.up[: len(found)]
        return found


def _slid_minimum(values: np.ndarray, span: int) -> np.ndarray:
    width = 1
    while width * 2 <= span:
        values, width = np.minimum(values[:-width], values[width:]), width * 2
    rest = span - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def _runs(at: np.ndarray, *keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of the runs in which ``at`` counts up by one and all keys stay."""
    change = np.diff(at) != 1
    for key in keys:
        change |= np.diff(key) != 0
    start = np.concatenate([[0], np.nonzero(change)[0] + 1])
    return start, np.diff(np.append(start, len(at)))


def _ranges(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """All numbers from each start on, ``count`` of them."""
    before = np.cumsum(count) - count
    return np.repeat(start - before, count) + np.arange(count.sum())


def parse(data: np.ndarray, offsets: np.ndarray):
    """Phrases of the texts that lie in ``data`` between ``offsets``.

    Returns (text, first window, windows, trigger, code) per phrase and (text, first,
    windows) per run of windows that occurred further up in the same text. Phrases that
    consist of such windows are left out.
    """
    none = np.zeros(0, dtype=np.int64)
    if len(data) < LENGTH:
        return (none,) * 5, (none,) * 3
    rolling = RollingHash(data)
    hashes = rolling.of_all(TRIGGER)
    low_bits = np.uint64((1 << len(hashes).bit_length()) - 1)
    ranked = hashes & ~low_bits
    ranked |= np.arange(len(hashes), dtype=np.uint64)
    place = _slid_minimum(ranked, _SPAN) & low_bits
    change = np.empty(len(place) + 1, dtype=bool)
    np.not_equal(place[1:], place[:-1], out=change[1:-1])
    ends = offsets[1:] - LENGTH + 1
    change[0] = change[-1] = True
    change[offsets[:-1][offsets[:-1] < len(place)]] = True
    change[ends[ends >= 0]] = True
    bounds = np.nonzero(change)[0]
    first, count = bounds[:-1], np.diff(bounds)
    owner = np.searchsorted(offsets, first, side="right") - 1
    inside = first < ends[owner]
    first, count, owner = first[inside], count[inside], owner[inside]
    trigger = hashes[place[first].astype(np.int64)]

    # Windows can only repeat inside a text where the text repeats a trigger.
    _, which, times = np.unique(
        trigger ^ _mixed(owner.astype(np.uint64)), return_inverse=True, return_counts=True
    )
    again = np.nonzero(times[which] > 1)[0]
    windows = _ranges(first[again], count[again])
    holder = np.repeat(again, count[again])
    key = rolling.of(windows, windows + LENGTH) ^ _mixed(owner[holder].astype(np.uint64))
    order = np.argsort(key, kind="stable")
    repeated = np.zeros(len(windows), dtype=bool)
    repeated[order[1:]] = key[order[1:]] == key[order[:-1]]
    new = np.bincount(holder[repeated], minlength=len(first)) < count
    local = (none,) * 3
    if repeated.any():
        seen = windows[repeated]
        text_of = owner[holder[repeated]]
        run, size = _runs(seen, text_of)
        local = (text_of[run], seen[run] - offsets[text_of[run]], size)
    first, count, owner = first[new], count[new], owner[new]
    code = rolling.of(first, first + count + LENGTH - 1)
    return (owner, first - offsets[owner], count, trigger[new].view(np.int64), code.view(np.int64)), local


def _buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and where each begins and ends."""
    texts = texts.fill_null("" if pa.types.is_string(texts.type) else b"").cast(pa.large_binary())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset: texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0]: offsets[-1]], offsets - offsets[0]


def _slices(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, offsets) of groups of whole texts, small enough for the processor's cache, or one text."""
    data, offsets = _buffers(texts)
    row = 0
    while row < len(texts):
        last = max(int(np.searchsorted(offsets, offsets[row] + _SLICE, side="right")) - 1, row + 1)
        yield row, data[offsets[row]: offsets[last]], offsets[row: last + 1] - offsets[row]
        row = last


def _note_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc_id", "text_key", "first", "windows", "trigger", "code"]
    for batch in batches:
        ids, keys, texts = batch.columns
        for row, data, offsets in _slices(texts):
            (text, first, count, trigger, code), (where, run, size) = parse(data, offsets)
            rows = pa.array(np.concatenate([text, where]) + row)
            blank = pa.nulls(len(where), pa.int64())
            yield pa.RecordBatch.from_arrays([
                ids.take(rows), keys.take(rows),
                pa.array(np.concatenate([first, run]).astype(np.int32)),
                pa.array(np.concatenate([count, size]).astype(np.int32)),
                pa.concat_arrays([pa.array(trigger, pa.int64()), blank]),
                pa.concat_arrays([pa.array(code, pa.int64()), blank]),
            ], names)


def _phrase_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, keys, texts, wanted = batch.columns
        row, found = pc.list_parent_indices(wanted), wanted.flatten()
        trigger, many, first, windows = found.flatten()
        data, offsets = _buffers(texts)
        whole = data.tobytes()
        start = offsets[row.to_numpy()] + first.to_numpy()
        end = start + windows.to_numpy() + LENGTH - 1
        phrases = pa.array([whole[a:b] for a, b in zip(start.tolist(), end.tolist())], pa.binary())
        yield pa.RecordBatch.from_arrays(
            [trigger, many, ids.take(row), keys.take(row), first, phrases],
            ["trigger", "many", "doc_id", "text_key", "first", "phrase"],
        )


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Joins sorted batches so that no value of the first column is split between two."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        last = batch.column(0)[-1].as_py()
        cut = int(np.searchsorted(batch.column(0).to_numpy(), last))
        if cut or (kept and kept[-1].column(0)[-1].as_py() != last):
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)])
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept)


def _sort_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffix arrays of the phrases around each trigger; finds strings of earlier documents."""
    for table in _whole_groups(batches):
        _, ids, keys, firsts, phrases = (c.combine_chunks() for c in table.columns)
        doc_ids, places = ids.to_numpy(), firsts.to_numpy().astype(np.int64)
        data, offsets = _buffers(phrases)
        sizes = np.diff(offsets) - LENGTH + 1
        at, phrase = _ranges(offsets[:-1], sizes), np.repeat(np.arange(len(sizes)), sizes)
        strings = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at].view(f"S{LENGTH}").ravel()
        order = np.argsort(strings, kind="stable")
        strings = strings[order]
        start = np.concatenate([[0], np.nonzero(strings[1:] != strings[:-1])[0] + 1])
        doc = doc_ids[phrase]
        earliest = np.minimum.reduceat(doc[order], start)
        owner = np.empty_like(doc)
        owner[order] = np.repeat(earliest, np.diff(np.append(start, len(order))))
        found = np.nonzero(owner < doc)[0]
        if len(found):
            run, size = _runs(at[found], phrase[found])
            of = phrase[found[run]]
            begin = places[of] + at[found[run]] - offsets[of]
            rows = pa.array(of)
            yield pa.RecordBatch.from_arrays(
                [ids.take(rows), keys.take(rows), pa.array((begin << 32) | (begin + size + LENGTH - 1))],
                ["doc_id", "text_key", "span"],
            )


def _compare_by_hash(phrases: DataFrame) -> DataFrame:
    """What ``_sort_suffixes`` finds, for triggers with too many phrases for one task."""
    string = f"substring(phrase, i + 1, {LENGTH})"
    strings = phrases.select("doc_id", "text_key", "first", F.posexplode(F.expr(
        f"transform(sequence(0, octet_length(phrase) - {LENGTH}),"
        f" i -> struct(xxhash64({string}) as a, xxhash64(1, {string}) as b))"
    )).alias("at", "string"))
    strings = strings.select("doc_id", "text_key", (F.col("first") + F.col("at")).alias("start"), "string.a", "string.b")
    owners = strings.groupBy("a", "b").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    later = strings.join(owners.where("low < high"), ["a", "b"]).where("low < doc_id")
    return later.select("doc_id", "text_key", _span("start", F.lit(LENGTH)))


def _span(start: str, size: Column) -> Column:
    """Start and end of a removed stretch in one number."""
    begin = F.col(start).cast("long")
    return F.shiftleft(begin, 32).bitwiseOR(begin + size).alias("span")


def _cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    out = []
    for text, found in zip(texts, spans):
        data = (text or "").encode("utf-8", "replace")
        if found is None or not len(found):
            out.append((data, len(data), 0, 0))
            continue
        found = np.sort(np.asarray(found, dtype=np.int64))
        start, end = found >> 32, np.maximum.accumulate(found & 0xFFFFFFFF)
        new = np.concatenate([[True], start[1:] > end[:-1]])
        start, end = start[new], end[np.append(np.nonzero(new)[0][1:] - 1, len(end) - 1)]
        kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*start.tolist(), len(data)]))
        out.append((kept, len(data), len(data) - len(kept), len(start)))
    return pd.DataFrame(out, columns=["data", "n_bytes", "n_removed", "n_spans"])


def drop_repeated_strings(docs: DataFrame, max_sorted: int = MAX_SORTED) -> DataFrame:
    """Adds ``kept`` struct<data, n_bytes, n_removed, n_spans> to every row of ``docs``.

    ``docs`` has doc_id (long), text and any other columns. ``kept.data`` holds the bytes
    that stay; a cut may fall inside a character, so they are binary. ``n_spans`` counts the
    removed stretches. Null texts count as empty. A row with a null id keeps all its bytes
    and removes nobody's; rows that share an id don't remove each other's bytes. Triggers
    with up to ``max_sorted`` different phrases are sorted in one task, others by hash, with
    the same result. A text is parsed in one piece, which takes about 60 times its size.
    """
    keyed = docs.withColumn("_text_key", F.hash("text"))
    texts = keyed.where(f"doc_id is not null and octet_length(text) >= {LENGTH}").select(
        "doc_id", F.col("_text_key").alias("text_key"), "text"
    )
    notes = stored(texts.mapInArrow(_note_phrases, _NOTES), "phrases")
    triggers = notes.groupBy("trigger").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"))
    shared = stored(notes.join(triggers.where("low < high").select("trigger").hint("shuffle_hash"), "trigger"), "shared-phrases")
    entries = shared.groupBy("trigger", "code").agg(F.min("doc_id").alias("low"))
    copies = shared.join(entries.withColumnRenamed("trigger", "_trigger"), "code").where("low < doc_id")

    mixed = entries.groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1")
    mixed = entries.join(mixed, "trigger").select(
        F.col("low").alias("doc_id"), "code", (F.col("n") > max_sorted).alias("many")
    )
    wanted = shared.join(mixed, ["doc_id", "code"]).groupBy("doc_id", "text_key").agg(
        F.collect_list(F.struct("trigger", "many", "first", "windows")).alias("wanted")
    )
    phrases = stored(texts.join(wanted, ["doc_id", "text_key"]).select("doc_id", "text_key", "text", "wanted").mapInArrow(
        _phrase_texts, "trigger long, many boolean, doc_id long, text_key int, first int, phrase binary"
    ), "phrase-texts")
    few = phrases.where("not many").select("trigger", "doc_id", "text_key", "first", "phrase")
    parts = (
        few.repartition("trigger").sortWithinPartitions("trigger").mapInArrow(_sort_suffixes, _SPANS),
        _compare_by_hash(phrases.where("many")),
        copies.select("doc_id", "text_key", _span("first", F.col("windows") + LENGTH - 1)),
        notes.where("trigger is null").select("doc_id", "text_key", _span("first", F.col("windows") + LENGTH - 1)),
    )
    spans = parts[0].union(parts[1]).union(parts[2]).union(parts[3])
    spans = spans.groupBy(F.col("doc_id").alias("_doc"), F.col("text_key").alias("_key")).agg(
        F.collect_list("span").alias("_spans")
    )
    joined = keyed.join(spans, (F.col("doc_id") == F.col("_doc")) & (F.col("_text_key") == F.col("_key")), "left")
    cut = F.pandas_udf(_cut, "data binary, n_bytes long, n_removed long, n_spans long")
    return joined.select(*(docs[c] for c in docs.columns), cut("text", "_spans").alias("kept"))


def documents_without_repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte counts and a digest of every document after repeated strings are removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_strings(docs).select(
        "doc_id", "kept.n_bytes", "kept.n_removed", "kept.n_spans", F.sha2("kept.data", 256).alias("kept_sha256")
    )
