"""Document fingerprints: bottom-k sketches of word shingles.

A sketch keeps the ``SIZE`` smallest different hashes of a text's five-word shingles. It is
enough to estimate how many different shingles a text has, how alike two texts are
(resemblance), and how much of one is in the other (containment). Sketches of the parts of
a text merge into the sketch of the whole set of shingles.
"""

from __future__ import annotations

import base64
from itertools import repeat

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

SIZE = 128
SHINGLE_WORDS = 5


def sketch(text: str | None, words: int = SHINGLE_WORDS, size: int = SIZE) -> np.ndarray:
    """The smallest shingle hashes in ascending order; a text without words has none.

    Words are separated by white space and compared in lower case. A text shorter than a
    shingle is one shingle.
    """
    found = (text or "").lower().encode("utf-8", "replace").split()
    if not found:
        return np.zeros(0, dtype=np.uint64)
    runs = zip(*(found[i:] for i in range(words))) if len(found) > words else [found]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(0)), dtype=np.uint64)
    return merge([hashes], size)


def merge(sketches: list[np.ndarray], size: int = SIZE) -> np.ndarray:
    """The sketch of all shingles of several sketches (or hash arrays)."""
    return np.unique(np.concatenate(sketches))[:size] if sketches else np.zeros(0, dtype=np.uint64)


def distinct_shingles(a: np.ndarray, size: int = SIZE) -> float:
    """Estimated number of different shingles; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0**64 / (float(a[-1]) + 1)


def resemblance(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of common shingles among all of two texts; 1 for two empty texts."""
    both = merge([a, b], size)
    if not len(both):
        return 1.0
    return float((np.isin(both, a) & np.isin(both, b)).mean())


def containment(a: np.ndarray, b: np.ndarray, size: int = SIZE) -> float:
    """Estimated share of the shingles of ``a`` that ``b`` has too; 1 for an empty ``a``."""
    if not len(a):
        return 1.0
    union = distinct_shingles(merge([a, b], size), size)
    return min(1.0, resemblance(a, b, size) * union / distinct_shingles(a, size))


def to_text(a: np.ndarray) -> str:
    """A sketch as base64 text, so that equal sketches are equal strings."""
    return base64.b64encode(a.astype("<u8").tobytes()).decode("ascii")


def from_text(text: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(text), dtype="<u8")


def fingerprint(text: Column) -> Column:
    """The sketch of a text column as a string; empty for null texts and texts without words."""

    def compute(texts: pd.Series) -> pd.Series:
        return pd.Series([to_text(sketch(t)) for t in texts], dtype=object)

    return F.pandas_udf(compute, "string")(text)


def likeness(a: Column, b: Column) -> Column:
    """Resemblance of two fingerprint columns."""

    def compute(left: pd.Series, right: pd.Series) -> pd.Series:
        return pd.Series([resemblance(from_text(x), from_text(y)) for x, y in zip(left, right)], dtype="float64")

    return F.pandas_udf(compute, "double")(a, b)


_COMPARED = pa.struct([
    ("fingerprint", pa.string()), ("others", pa.list_(pa.struct([("fingerprint", pa.string()), ("likeness", pa.float64())]))),
])


def compared(text: Column, *others: Column) -> Column:
    """The fingerprint of a text, and those of other texts with their likeness to it.

    A struct<fingerprint, others: array<struct<fingerprint, likeness>>>. All is found in one
    pass that holds one row's texts as Python strings at a time, so long texts need little memory.
    """

    def compute(*columns: pa.Array) -> pa.Array:
        rows = []
        for texts in zip(*columns):
            first, *rest = (sketch(t.as_py()) for t in texts)
            found = [{"fingerprint": to_text(x), "likeness": resemblance(first, x)} for x in rest]
            rows.append({"fingerprint": to_text(first), "others": found})
        return pa.array(rows, _COMPARED)

    returned = "fingerprint string, others array<struct<fingerprint: string, likeness: double>>"
    return F.arrow_udf(compute, returned)(text, *others)


def merged(fingerprints: Column) -> Column:
    """Merges an array column of fingerprints, such as those of a document's parts."""

    def compute(rows: pd.Series) -> pd.Series:
        return pd.Series([to_text(merge([from_text(x) for x in r])) for r in rows], dtype=object)

    return F.pandas_udf(compute, "string")(fingerprints)
