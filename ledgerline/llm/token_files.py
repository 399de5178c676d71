"""Files of token ids, compressed by an adaptive context-mixing range coder.

Documents are written in ascending id order. A file row is a record of whole documents: its
ids are cut into blocks of ``BLOCK`` ids that are coded from a fresh model and carry a
checksum, so each block can be read alone, with the record's table of ids, and damage is noticed.

The model predicts the next id from the last two ids, from the last id, and from how often
each id occurs in the record (orders 2, 1 and 0). A context of order 2 or 1 remembers an id
that followed it and the share of the probability that this id has earned; what the contexts
leave is shared out among all ids of the record. All blocks of a record are coded in lockstep
with array operations.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.bpe import process_encoder, tokenizer_definition
from ledgerline.session import read_table, run_dir

BLOCK = 1024
RECORD = 2048 * BLOCK
# Contexts of each order that a block tells apart. The tables of all blocks fit a core's cache.
SLOTS = 64
# Shares of a context's id are out of 2^10: that of a new id, the least that is worth keeping
# after a wrong prediction, and the limit.
NEW, LEAST, MOST = 100, 80, 960
# Bits in which the bounds of a coder are kept.
WINDOW = (1 << 48) - 1


class Model:
    """Predictions for many blocks at once; one column of each array is one block."""

    def __init__(self, blocks: int, table: np.ndarray):
        ids, widths = table[0].astype(np.int32), table[1].astype(np.int32) + 1
        # Order 0: every id of the record has its own stretch of 2^16 places.
        self.by_place = np.repeat(ids, widths)
        self.starts, self.widths = np.zeros((2, 1 << 16), dtype=np.int32)
        self.starts[ids], self.widths[ids] = np.cumsum(widths) - widths, widths
        # Orders 1 and 2: id << 10 | share for each context; at first no id, -1, with no share.
        self.memory = np.full(2 * blocks * SLOTS, -1 << 10, dtype=np.int32)
        self.first = np.arange(0, len(self.memory), SLOTS).reshape(2, blocks)
        self.context = np.zeros((2, blocks), dtype=np.int64)
        self.before = np.zeros(blocks, dtype=np.int64)

    def predict(self) -> None:
        """Sets the predicted ids and the upper bounds (of 2^26) of their probability intervals."""
        self.slot = self.first + (self.context >> 7 & (SLOTS - 1))
        self.old = self.memory.take(self.slot, mode="wrap")
        self.guess, self.share = self.old >> 10, self.old & 1023
        one, two = self.share
        one = two + ((1024 - two) * one >> 10)
        # Where both contexts say the same, their shares add up.
        self.two = np.where(self.guess[0] == self.guess[1], one, two) << 16
        self.one, self.room = one << 16, 1024 - one

    def learn(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Takes the ids that came and returns where their intervals start, and their widths."""
        right = self.guess == ids
        start = self.one + self.room * self.starts.take(ids, mode="clip")
        width = self.room * self.widths.take(ids, mode="clip")
        np.copyto(start, self.two, where=right[0])
        np.copyto(width, self.one - self.two, where=right[0])
        np.copyto(start, 0, where=right[1])
        np.copyto(width, self.two, where=right[1])
        wrong = np.where(self.share > LEAST, self.old - (self.share >> 1), (ids << 10) + NEW)
        self.memory[self.slot] = np.where(right, self.old + (MOST - self.share >> 2), wrong)
        self.context[0] = mixed = ids * 40503
        self.context[1] = mixed + self.before
        self.before = ids * 30011
        return start, width


def _shares(ids: np.ndarray) -> np.ndarray:
    """The different ids, and one less than the places (2^16 in all) that each one gets."""
    counts = np.bincount(ids)
    different = np.flatnonzero(counts)
    free = (1 << 16) - len(different)
    more = counts[different] * free // len(ids)
    more[more.argmax()] += free - more.sum()
    return np.array([different, more], dtype="<u2")


def compress(ids: np.ndarray) -> list[bytes]:
    """Codes ids below 65,536: the shares of the ids, then blocks of ``BLOCK`` ids, the last one shorter."""
    table, blocks = _shares(ids), -(-len(ids) // BLOCK)
    rows = np.full((blocks, BLOCK), ids[-1], dtype=np.int32)
    rows.ravel()[: len(ids)] = ids
    rows = np.ascontiguousarray(rows.T)[: len(ids)]
    model = Model(blocks, table)
    # A range encoder for each block puts out 16 bits at a time. Bit 16 of a word is a carry; the
    # first word takes one and stays zero.
    low, span = np.zeros(blocks, dtype=np.int64), np.full(blocks, WINDOW)
    words = np.zeros((3 * len(rows) + 2) * blocks, dtype=np.int32)
    at = np.arange(blocks) + blocks
    for row in rows:
        model.predict()
        start, width = model.learn(row)
        unit = span >> 26
        low += start * unit
        span = width * unit
        while len(short := np.flatnonzero(span < 1 << 32)):
            bits, place = low[short], at[short]
            words[place] = bits >> 32
            at[short] = place + blocks
            low[short] = bits << 16 & WINDOW
            span[short] <<= 16
    # The highest 16 bits of some value in the interval are enough: readers add zeros.
    words[at] = low + (1 << 32) - 1 >> 32
    counts = at // blocks
    words = words.reshape(-1, blocks)[: counts.max() + 1]
    for i in range(len(words) - 1, 0, -1):
        words[i - 1] += words[i] >> 16
    columns = np.ascontiguousarray(words.astype("<u2").T)
    return [table.tobytes(), *(w[1: n + 1].tobytes() for w, n in zip(columns, counts))]


def expand(coded: list[bytes], total: int) -> np.ndarray:
    """The ``total`` ids that ``compress`` coded."""
    table, *blocks = coded
    columns = np.zeros((len(blocks), max(map(len, blocks)) // 2 + 3), dtype="<u2")
    for column, data in zip(columns, blocks):
        column[: len(data) // 2] = np.frombuffer(data, dtype="<u2")
    words = np.ascontiguousarray(columns.T).astype(np.int64)
    model = Model(len(blocks), np.frombuffer(table, dtype="<u2").reshape(2, -1))
    code, span = words[0] << 32 | words[1] << 16 | words[2], np.full(len(blocks), WINDOW)
    at, words = np.arange(len(blocks)) + 3 * len(blocks), words.ravel()
    out = np.zeros((min(BLOCK, total), len(blocks)), dtype=np.int32)
    for step in range(len(out)):
        model.predict()
        unit = span >> 26
        # Below 2^53, the quotient of two floats is exact enough to round down.
        value = (code / unit).astype(np.int64)
        ids = model.by_place.take(((value - model.one) / model.room).astype(np.int64), mode="clip")
        np.copyto(ids, model.guess[0], where=value < model.one)
        np.copyto(ids, model.guess[1], where=value < model.two)
        start, width = model.learn(ids)
        out[step] = ids
        # Only damaged blocks leave the window or are read beyond their end.
        code = code - start * unit & WINDOW
        span = width * unit
        while len(short := np.flatnonzero(span < 1 << 32)):
            place = at[short]
            code[short] = (code[short] << 16 | words.take(place, mode="clip")) & WINDOW
            at[short] = place + len(blocks)
            span[short] <<= 16
    return np.ascontiguousarray(out.T).ravel()[:total]


_RECORD = "part int, record int, n_ids long, doc_ids array<long>, lengths array<long>, blocks array<binary>, checks array<long>"


def _checks(ids: np.ndarray) -> list[int]:
    return [zlib.crc32(ids[i: i + BLOCK].astype("<u4")) for i in range(0, len(ids), BLOCK)]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0, end_of_record: int = RECORD) -> None:
    """Encodes ``docs`` (doc_id, text) and writes their ids, each text followed by ``end_id``.

    Rows are ordered by doc_id, equal ids by text; null ids come first and null texts count
    as empty. Ids must be below 65,536.
    """
    spark = docs.sparkSession
    definition = spark.sparkContext.broadcast(tokenizer_definition(tokenizer))
    end = np.array([end_id], dtype="<u4")

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = process_encoder(definition.value), TaskContext.get().partitionId()
        waiting: list[np.ndarray] = []
        names: list[int | None] = []
        size = record = 0

        def packed() -> pd.DataFrame:
            ids = np.concatenate(waiting)
            lengths = [len(w) + 1 for w in waiting[::2]]
            row = [part, record, len(ids), list(names), lengths, compress(ids), _checks(ids)]
            waiting.clear()
            names.clear()
            return pd.DataFrame([row], columns=[c.split()[0] for c in _RECORD.split(", ")])

        for batch in batches:
            texts = [text or "" for text in batch["text"]]
            for doc_id, ids in zip(batch["doc_id"].astype(object), encoder.many(texts)):
                waiting += [ids, end]
                names.append(None if pd.isna(doc_id) else int(doc_id))
                size += len(ids) + 1
                if size >= end_of_record:
                    yield packed()
                    size, record = 0, record + 1
        if waiting:
            yield packed()

    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1)
    ordered = docs.select("doc_id", "text").repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInPandas(encode, _RECORD).write.parquet(folder)


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of token files: doc_id, start (ids before it), ids as 32-bit bytes.

    Fails if a block does not match its checksum.
    """

    def decode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for r in batch.itertuples():
                ids = expand(list(r.blocks), r.n_ids)
                if _checks(ids) != list(r.checks):
                    raise ValueError(f"damaged block in record {r.record} of part {r.part}")
                ends = np.cumsum(r.lengths)
                data = ids.astype("<u4")
                yield pd.DataFrame({
                    "doc_id": pd.array([None if pd.isna(d) else int(d) for d in r.doc_ids], dtype="Int64"),
                    "start": r.start + ends - r.lengths,
                    "ids": [data[e - n: e].tobytes() for e, n in zip(ends, r.lengths)],
                })

    records = spark.read.schema(_RECORD).parquet(folder)
    # One row for each part, as many as the writing job had tasks.
    parts = records.groupBy("part").agg(F.sum("n_ids").alias("n")).select(
        "part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("base")
    )
    inside = Window.partitionBy("part").orderBy("record")
    starts = records.select("part", "record", (F.sum("n_ids").over(inside) - F.col("n_ids")).alias("inside"))
    starts = starts.join(parts, "part").select("part", "record", (F.col("base") + F.col("inside")).alias("start"))
    return records.join(starts, ["part", "record"]).mapInPandas(decode, "doc_id long, start long, ids binary")


def byte_tokenizer(folder: str | None = None) -> str:
    """The byte-level tokenizer file in ``folder`` (default: TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Writes the ids of all documents and lists the documents read back from the files."""
    folder = run_dir(spark, "token-files")
    write_tokens(read_table(spark, tables_dir, "documents"), folder, byte_tokenizer())
    return read_tokens(spark, folder).select(
        "doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )
