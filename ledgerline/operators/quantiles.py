"""Exact and approximate quantiles that never hold a whole group in one task.

``percentile`` and ``median`` are exact, but they merge every distinct value of a group
into one in-memory map inside a single task; a group holding a third of a 100 TB table
would not fit. The exact quantiles here are found by distributed selection instead:

1. duplicates collapse into ``(group, value, weight)`` with a partial aggregate, so a
   value repeated a billion times is one row;
2. the weighted values are range-partitioned on ``(group, value)``; a large group spans
   many partitions, and each partition's id is stored with its rows in a checkpoint;
3. per ``(group, block)`` weight totals form a small table whose running sums give the
   rank of each block's first row;
4. only the blocks that contain a wanted rank are ranked row by row, with a window
   bounded by one block.

The result is the same as sorting each group and reading positions, with memory per
task bounded by the block size rather than by the group size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import checkpointed

LINEAR = "linear"
NEAREST = "nearest"

# Largest number of distinct values per group that the single-aggregate path may hold in
# one task's memory (a value-to-count map of about 40 bytes per entry).
IN_MEMORY_DISTINCT_LIMIT = 1_000_000


def join_on_groups(
    left: DataFrame,
    right: DataFrame,
    group_cols: Sequence[str],
    how: str = "inner",
    extra=None,
) -> DataFrame:
    """Joins on ``group_cols`` treating null as an ordinary key value.

    The right side's key columns are renamed first, so the two sides may come from the
    same lineage. ``extra(l, r)`` adds a non-equi condition, where ``r(c)`` names a
    right-side column. The result keeps the left's key columns.
    """
    ren = {c: f"_r_{c}" for c in right.columns if c in left.columns}
    r = right.select(*[F.col(c).alias(ren.get(c, c)) for c in right.columns])

    def rc(c: str) -> Column:
        return r[ren.get(c, c)]

    cond = None
    for c in group_cols:
        term = left[c].eqNullSafe(r[ren[c]])
        cond = term if cond is None else cond & term
    if extra is not None:
        e = extra(left, rc)
        cond = e if cond is None else cond & e
    if cond is None:
        cond = F.lit(True)
    out = left.join(r, on=cond, how=how)
    if how in ("left_semi", "left_anti"):
        return out
    return out.drop(*[r[ren[c]] for c in group_cols])


def _partitions(df: DataFrame, num_partitions: int | None) -> int:
    if num_partitions:
        return num_partitions
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def ranked_blocks(
    weighted: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    weight_col: str,
    num_partitions: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Range-partitions ``weighted`` and returns ``(rows, blocks)``.

    ``rows`` is ``weighted`` plus a ``_blk`` block id, checkpointed. ``blocks`` has one row
    per ``(group, _blk)``: ``_bw`` (weight in the block), ``_off`` (weight of the group's
    earlier blocks) and ``_n`` (weight of the whole group).
    """
    g = list(group_cols)
    parts = _partitions(weighted, num_partitions)
    rows = checkpointed(
        weighted.repartitionByRange(parts, *[F.col(c) for c in g], F.col(order_col))
        .withColumn("_blk", F.spark_partition_id())
    )
    per_group = Window.partitionBy(*g)
    earlier = per_group.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        rows.groupBy(*g, "_blk")
        .agg(F.sum(weight_col).alias("_bw"))
        .withColumn("_off", F.coalesce(F.sum("_bw").over(earlier), F.lit(0)))
        .withColumn("_n", F.sum("_bw").over(per_group))
    )
    return rows, blocks


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    sum_cols: Sequence[str],
    num_partitions: int | None = None,
) -> DataFrame:
    """Adds ``<c>_before``: the sum of ``c`` over rows of the same group ordered before.

    ``order_col`` must be unique within a group (aggregate first). The prefix sums are
    computed per range block and offset by the totals of earlier blocks, so no task
    holds more than one block.
    """
    g = list(group_cols)
    parts = _partitions(df, num_partitions)
    rows = checkpointed(
        df.repartitionByRange(parts, *[F.col(c) for c in g], F.col(order_col))
        .withColumn("_blk", F.spark_partition_id())
    )
    per_group = Window.partitionBy(*g)
    earlier_blocks = per_group.orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy(*g, "_blk").agg(*[F.sum(c).alias(f"_bt_{c}") for c in sum_cols])
    blocks = blocks.select(
        *g,
        "_blk",
        *[F.coalesce(F.sum(f"_bt_{c}").over(earlier_blocks), F.lit(0)).alias(f"_bo_{c}") for c in sum_cols],
    )
    joined = join_on_groups(rows, blocks, g + ["_blk"])
    in_block = Window.partitionBy(*g, "_blk").orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    out = joined
    for c in sum_cols:
        out = out.withColumn(
            f"{c}_before", F.col(f"_bo_{c}") + F.coalesce(F.sum(c).over(in_block), F.lit(0))
        )
    return out.drop("_blk", *[f"_bo_{c}" for c in sum_cols])


ROWS_BOUND = "rows"
DISTINCT_BOUND = "distinct"


def _memory_bound(base: DataFrame, g: list[str], present: Column, limit: int) -> str | None:
    """How every group is proven to hold at most ``limit`` values in memory, if it is.

    ``rows``: the largest group has at most ``limit`` rows (one cheap partial aggregate
    reading only the group columns). ``distinct``: it has more rows, but a HyperLogLog
    estimate of its distinct values (2% relative error, 10% margin) is within the limit.
    ``None``: neither holds.
    """
    largest = base.groupBy(*g).agg(F.count(F.lit(1)).alias("_c")).agg(F.max("_c").alias("m")).collect()[0]["m"] or 0
    if largest <= limit:
        return ROWS_BOUND
    per_group = base.where(present).groupBy(*g).agg(F.approx_count_distinct("_v", 0.02).alias("_d"))
    estimate = per_group.agg(F.max("_d").alias("m")).collect()[0]["m"] or 0
    return DISTINCT_BOUND if estimate * 1.1 <= limit else None


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    group_cols: Sequence[str] = (),
    method: str = LINEAR,
    num_partitions: int | None = None,
    in_memory_limit: int | None = IN_MEMORY_DISTINCT_LIMIT,
) -> DataFrame:
    """Exact quantiles of ``value_col`` per group: ``group_cols..., n, names...``.

    Null and NaN values are left out. With ``n`` values sorted as x0..x(n-1):

    * ``linear``: position h = (n - 1) * q, interpolating between x(floor h) and x(ceil h);
    * ``nearest``: x(i) with i = round((n - 1) * q), half to even.

    Every group of ``df`` appears, including groups without values (n = 0, null
    quantiles).

    A first pass bounds the distinct values of the largest group (its row count, or a
    HyperLogLog estimate when that is too large). When the bound is within
    ``in_memory_limit``, linear quantiles come from one ``percentile`` aggregate, whose
    per-group state is a map of distinct values; otherwise, and always for ``nearest``,
    distributed selection is used.
    """
    if method not in (LINEAR, NEAREST):
        raise ValueError(f"unknown quantile method {method!r}")
    g = list(group_cols)
    value = F.col(value_col).cast("double")
    base = df.select(*[F.col(c) for c in g], value.alias("_v"))
    present = F.col("_v").isNotNull() & ~F.isnan("_v")
    groups = base.groupBy(*g).agg(F.count(F.when(present, F.lit(1))).alias("n"))

    bound = _memory_bound(base, g, present, in_memory_limit) if method == LINEAR and in_memory_limit else None
    if bound == ROWS_BOUND:
        # Each group's value map holds at most its rows, so one aggregate is bounded.
        qs = F.percentile(F.when(present, F.col("_v")), [float(q) for q in probs])
        res = base.groupBy(*g).agg(F.count(F.when(present, F.lit(1))).alias("n"), qs.alias("_qs"))
        return res.select(*g, "n", *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)])
    if bound == DISTINCT_BOUND:
        # Repeats collapse to weights in a distributed aggregate first, so the final
        # merge of each group's value map receives each distinct value once.
        pairs = base.withColumn("_v", F.when(present, F.col("_v"))).groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_w"))
        qs = F.percentile(F.col("_v"), [float(q) for q in probs], F.col("_w"))
        res = pairs.groupBy(*g).agg(F.sum(F.when(F.col("_v").isNotNull(), F.col("_w")).otherwise(F.lit(0))).alias("n"), qs.alias("_qs"))
        return res.select(*g, F.col("n").cast("long").alias("n"), *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)])

    weighted = base.where(present).groupBy(*g, "_v").agg(F.count(F.lit(1)).alias("_w"))
    rows, blocks = ranked_blocks(weighted, g, "_v", "_w", num_partitions)

    # Wanted ranks per group: for each probability k, the lower and upper position.
    pos = []
    for k, q in enumerate(probs):
        h = (F.col("_n") - 1).cast("double") * F.lit(float(q))
        if method == LINEAR:
            lo, hi = F.floor(h), F.ceil(h)
        else:
            lo = hi = F.bround(h, 0).cast("long")
        pos.append(F.struct(F.lit(k).alias("k"), F.lit("lo").alias("side"), lo.cast("long").alias("r")))
        pos.append(F.struct(F.lit(k).alias("k"), F.lit("hi").alias("side"), hi.cast("long").alias("r")))
    wanted = (
        blocks.select(*g, "_n").distinct()
        .select(*g, F.inline(F.array(*pos)))
    )
    # Locate the block of each wanted rank and its rank within the block.
    located = join_on_groups(
        wanted,
        blocks.select(*g, "_blk", "_off", "_bw"),
        g,
        extra=lambda l, r: (l["r"] >= r("_off")) & (l["r"] < r("_off") + r("_bw")),
    ).select(*g, "_blk", "k", "side", (F.col("r") - F.col("_off")).alias("_local"))
    needed = located.select(*g, "_blk").distinct()
    candidates = join_on_groups(rows, needed, g + ["_blk"], how="left_semi")
    in_block = Window.partitionBy(*g, "_blk").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    candidates = candidates.withColumn("_cum", F.sum("_w").over(in_block))
    picked = join_on_groups(
        located,
        candidates.select(*g, "_blk", "_v", "_w", "_cum"),
        g + ["_blk"],
        extra=lambda l, r: (l["_local"] >= r("_cum") - r("_w")) & (l["_local"] < r("_cum")),
    ).select(*g, "k", "side", "_v")

    aggs = []
    for k in range(len(probs)):
        aggs.append(F.max(F.when((F.col("k") == k) & (F.col("side") == "lo"), F.col("_v"))).alias(f"_lo{k}"))
        aggs.append(F.max(F.when((F.col("k") == k) & (F.col("side") == "hi"), F.col("_v"))).alias(f"_hi{k}"))
    per_group = picked.groupBy(*g).agg(*aggs)
    out = join_on_groups(groups, per_group, g, how="left")
    cols = []
    for k, (q, name) in enumerate(zip(probs, names)):
        lo, hi = F.col(f"_lo{k}"), F.col(f"_hi{k}")
        if method == LINEAR:
            h = (F.col("n") - 1).cast("double") * F.lit(float(q))
            # The terms and their order are those of Spark's percentile, so both ways agree to the last digit.
            between = (F.ceil(h) - h) * lo + (h - F.floor(h)) * hi
            cols.append(F.when((h == F.floor(h)) | (lo == hi), lo).otherwise(between).alias(name))
        else:
            cols.append(lo.alias(name))
    return out.select(*g, "n", *cols)


def approx_quantiles(
    df: DataFrame,
    value_col: str,
    probs: Sequence[float],
    names: Sequence[str],
    group_cols: Sequence[str] = (),
    accuracy: int = 10_000,
) -> DataFrame:
    """Approximate quantiles with ``percentile_approx``: a mergeable sketch per group.

    Each returned value is one of the group's own values whose rank is within about
    n / accuracy of the exact rank; memory per group is bounded by ``accuracy``.
    """
    g = list(group_cols)
    v = F.col(value_col).cast("double")
    v = F.when(~F.isnan(v), v)
    res = df.groupBy(*g).agg(
        F.count(v).alias("n"),
        F.percentile_approx(v, [float(p) for p in probs], accuracy).alias("_qs"),
    )
    return res.select(*g, "n", *[F.col("_qs")[i].alias(name) for i, name in enumerate(names)])


def iqr_bounds_from_quartiles(q1: Column, q3: Column, k: float = 1.5) -> tuple[Column, Column]:
    """``q1 - k * IQR`` and ``q3 + k * IQR``."""
    iqr = q3 - q1
    return q1 - F.lit(k) * iqr, q3 + F.lit(k) * iqr
