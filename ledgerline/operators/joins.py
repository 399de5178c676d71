"""Joins to small dimension and lookup tables."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table, in rows, that is shipped whole to every task.
BROADCAST_ROW_LIMIT = 200_000
# Largest one that the driver reads to check it.
DRIVER_ROW_LIMIT = 10_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when ``df`` is proven to hold at most ``max_rows`` rows.

    The count runs on the (already small, usually aggregated) lookup table. Beyond the
    limit the table is joined by a shuffle instead.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def assert_unique_keys(dim: DataFrame, keys: Sequence[str], what: str = "dimension") -> None:
    """Fails when a key appears more than once in ``dim``; the message lists examples."""
    dups = dim.groupBy(*keys).count().where(F.col("count") > 1).limit(5).collect()
    _fail_on_repeats([tuple(r[k] for k in keys) for r in dups], what)


def _fail_on_repeats(repeated: list[tuple], what: str) -> None:
    if repeated:
        raise ValueError(f"{what} repeats key values: {', '.join(map(str, repeated))}")


def join_many_to_one(facts: DataFrame, dim: DataFrame, keys: Sequence[str], what: str = "dimension") -> DataFrame:
    """Left join of every fact row to a dimension with unique keys.

    The dimension's keys are checked first, so the join can neither add nor drop fact
    rows. Keys compare exactly, and a null key matches nothing. A small dimension is read
    once, checked on the driver and sent to every task; a larger one stays a table.
    """
    rows = dim.limit(DRIVER_ROW_LIMIT + 1).toArrow()
    if rows.num_rows > DRIVER_ROW_LIMIT:
        assert_unique_keys(dim, keys, what)
        return facts.join(broadcast_if_small(dim), on=list(keys), how="left")
    seen = Counter(zip(*(rows.column(k).to_pylist() for k in keys)))
    _fail_on_repeats([key for key, n in seen.items() if n > 1][:5], what)
    return facts.join(F.broadcast(dim.sparkSession.createDataFrame(rows, dim.schema)), on=list(keys), how="left")
