"""Near-duplicate groups by SimHash fingerprints.

A fingerprint has 64 bits; a bit is set when more than half of the text's shingle hashes
have it set. Documents whose fingerprints differ in at most ``MAX_BITS`` bits are linked,
and links chain into groups.

Candidates come from a grid: a fingerprint is mapped to the bit counts of its 32 two-bit
segments. The Manhattan distance of two such vectors never exceeds the number of differing
bits, so fingerprints within two bits share a grid cell at distance one from both. Only
fingerprints that share such a cell are verified. Verification is exact and also needs no
pairs: two fingerprints differ in at most two bits if and only if flipping at most one bit
of each gives the same value, so all that meet in such a value are linked to the smallest
of them. The work therefore grows with the number of different fingerprints, also inside
groups of thousands of near copies.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerline.llm.components import connected_components
from ledgerline.session import checkpointed, read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
_LOW_BITS = 0x5555555555555555


def shingle_hashes(text: str | None, words: int = SHINGLE_WORDS) -> np.ndarray:
    """XXH64 (seed 42) of every run of ``words`` words, repeats included.

    Words are separated by ASCII white space and A-Z are lower-cased. A shorter text is one
    shingle; a text without words has none.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    runs = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    return np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(42)), dtype=np.uint64)


def majority_bits(hashes: np.ndarray) -> int:
    """The bits that more than half of the hashes have set, as a signed 64-bit number."""
    if not len(hashes):
        return 0
    set_bits = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 60_000):
        part = hashes[i: i + 60_000].astype(">u8").view(np.uint8).reshape(-1, 8)
        set_bits += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * set_bits > len(hashes)).view(">i8")[0])


def fingerprint(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of a text column as a long; null and empty texts give 0."""

    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([majority_bits(shingle_hashes(t, words)) for t in texts], dtype="int64")

    return F.pandas_udf(compute, "long")(text)


def _grid_cells(fp: str) -> Column:
    """The cell of a fingerprint and all cells at Manhattan distance one.

    Each of the 32 two-bit segments holds its number of set bits (0 to 2). Changing a
    count by one flips the low bit, or both bits, of its segment.
    """
    counts = (
        f"(shiftleft(shiftrightunsigned({fp}, 1) & {fp} & {_LOW_BITS}L, 1)"
        f" | ((shiftrightunsigned({fp}, 1) ^ {fp}) & {_LOW_BITS}L))"
    )
    digit = f"(shiftrightunsigned({counts}, i) & 3)"
    return F.expr(
        f"concat(array({counts}),"
        f" transform(filter(sequence(0, 62, 2), i -> {digit} < 2), i -> {counts} ^ shiftleft(1L, i)),"
        f" transform(filter(sequence(0, 62, 2), i -> {digit} > 0), i -> {counts} ^ shiftleft(3L, i)))"
    )


def _flips(fp: str) -> Column:
    """A fingerprint and the 64 values that differ from it in one bit."""
    return F.expr(f"concat(array({fp}), transform(sequence(0, 63), i -> {fp} ^ shiftleft(1L, i)))")


def _links_through(keys: DataFrame) -> DataFrame:
    """(fp, low): each fingerprint with the smallest one it shares a key with, if another.

    The sides are always merged: their size is estimated before each fingerprint becomes
    dozens of rows, so that a broadcast join could bring them all to the driver.
    """
    lowest = keys.groupBy("key").agg(F.min("fp").alias("low"), F.max("fp").alias("high")).where("low < high")
    return keys.join(lowest.select("key", "low").hint("merge"), "key").select("fp", "low")


def fingerprint_groups(fingerprints: DataFrame) -> DataFrame:
    """Groups of fingerprints (column ``fp``, each value once) linked within two bits.

    Returns (node, component) for every fingerprint that has a smaller one in its group.
    """
    # A fixed number of partitions, as adaptive execution would merge these small rows into
    # a few tasks before each becomes dozens.
    parts = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = fingerprints.repartition(parts).select("fp", F.explode(_grid_cells("fp")).alias("key"))
    near = checkpointed(_links_through(cells).select("fp").distinct())
    exact = near.repartition(parts).select("fp", F.explode(_flips("fp")).alias("key"))
    links = _links_through(exact).where("fp != low").select(F.col("fp").alias("src"), F.col("low").alias("dst"))
    return connected_components(links)


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """Every row of ``docs`` (doc_id, text, others) with a column ``near`` instead of the text.

    ``near`` is a struct<fingerprint, component_id> and replaces a column of that name.
    ``component_id`` is the smallest doc_id of the group, also for a document without any near
    copy. Texts without words have fingerprint 0 and are grouped like any other. Null ids are
    kept; they never name a group unless a group has no other id.
    """
    row = F.struct(*(c for c in docs.columns if c not in ("text", "near"))).alias("row")
    marked = checkpointed(docs.select(row, fingerprint(F.col("text"), words).alias("fp")))
    each = marked.groupBy("fp").agg(F.min("row.doc_id").alias("first_doc"))
    groups = fingerprint_groups(each.select("fp"))
    rooted = each.join(groups, each.fp == groups.node, "left").select(
        "fp", "first_doc", F.coalesce("component", "fp").alias("root")
    )
    lowest = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    named = rooted.join(lowest, "root").select("fp", "component_id")
    return marked.join(named, "fp").select("row.*", F.struct(F.col("fp").alias("fingerprint"), "component_id").alias("near"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text, others) without near copies of another row.

    The row with the smallest id of each group stays; of rows that share that id, one.
    """
    keyed = docs.withColumn("_text_key", F.xxhash64("text"))
    groups = near_duplicate_groups(keyed.select("doc_id", "_text_key", "text")).select("doc_id", "_text_key", "near.component_id")
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).groupBy("component_id").agg(
        F.min("_text_key").alias("_kept_key")
    )
    same = keyed.doc_id.eqNullSafe(first.component_id) & (keyed["_text_key"] == first["_kept_key"])
    repeats = Window.partitionBy("doc_id", "_text_key").orderBy("doc_id")
    kept = keyed.join(first, same).withColumn("_copy", F.row_number().over(repeats)).where("_copy = 1")
    return kept.select(*(F.col(c) for c in docs.columns))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("near.fingerprint")), 16, "0").alias("fingerprint"), "near.component_id")
