"""Statistical tests and distribution summaries as aggregates."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.functions.distributions import chi2_p, t_two_sided_p
from ledgerline.operators.joins import broadcast_if_small
from ledgerline.operators.quantiles import exact_quantiles
from ledgerline.operators.scalars import lit_double, one_row
from ledgerline.session import checkpointed


def welch_t_test(df: DataFrame, value_col: str, a: Column, b: Column, alpha: float = 0.05) -> DataFrame:
    """Two-sided Welch test between the rows selected by ``a`` and by ``b``.

    One aggregate gives n, mean and sample variance per side; rows with a null value are
    dropped. The job fails when a side has fewer than 2 values. Columns: ``n_a, n_b,
    mean_a, mean_b, t_stat, dof, p_value, significant``.
    """
    v = F.col(value_col).cast("double")
    va, vb = F.when(a, v), F.when(b, v)
    s = df.agg(
        F.count(va).alias("n_a"), F.count(vb).alias("n_b"),
        F.avg(va).alias("mean_a"), F.avg(vb).alias("mean_b"),
        F.var_samp(va).alias("_va"), F.var_samp(vb).alias("_vb"),
    )
    s = s.withColumn(
        "n_a", F.when(F.col("n_a") < 2, F.raise_error(F.lit("t-test needs at least 2 values in group A"))).otherwise(F.col("n_a"))
    ).withColumn(
        "n_b", F.when(F.col("n_b") < 2, F.raise_error(F.lit("t-test needs at least 2 values in group B"))).otherwise(F.col("n_b"))
    )
    sa, sb = F.col("_va") / F.col("n_a"), F.col("_vb") / F.col("n_b")
    s = s.withColumn("_sa", sa).withColumn("_sb", sb)
    # try_divide: two constant groups give a null statistic instead of a failed job.
    t = F.try_divide(F.col("mean_a") - F.col("mean_b"), F.sqrt(F.col("_sa") + F.col("_sb")))
    dof = F.try_divide(
        F.pow(F.col("_sa") + F.col("_sb"), 2),
        F.pow(F.col("_sa"), 2) / (F.col("n_a") - 1) + F.pow(F.col("_sb"), 2) / (F.col("n_b") - 1),
    )
    s = s.withColumn("t_stat", t).withColumn("dof", dof)
    s = s.withColumn("p_value", t_two_sided_p(F.col("t_stat"), F.col("dof")))
    return s.select(
        "n_a", "n_b", "mean_a", "mean_b", "t_stat", "dof", "p_value",
        (F.col("p_value") < F.lit(alpha)).alias("significant"),
    )


def chi_square_independence(df: DataFrame, row_col: str, col_col: str, alpha: float = 0.05) -> DataFrame:
    """Chi-square test of independence of two categorical columns.

    Null keys are dropped. ``E = R * C / N``; ``dof = (rows - 1) * (cols - 1)``; with
    ``d = |O - E|``, or ``max(|O - E| - 0.5, 0)`` (Yates) only when dof is 1, ``chi2`` is the
    sum of ``d^2 / E`` over all cells. Only cells with rows are counted; the empty ones add
    up to N less the expected counts of the others. The job fails unless both columns have
    at least 2 values. Columns: ``chi2, dof, p_value, significant``.
    """
    pairs = df.where(F.col(row_col).isNotNull() & F.col(col_col).isNotNull())
    return chi_square_of_counts(pairs.groupBy(row_col, col_col).agg(F.count("*").alias("_o")), row_col, col_col, alpha)


def chi_square_of_counts(counts: DataFrame, row_col: str, col_col: str, alpha: float = 0.05) -> DataFrame:
    """The test of :func:`chi_square_independence` on the cells' counts (column ``_o``)."""
    table = checkpointed(counts.withColumn("_o", F.col("_o").cast("double")))
    shape = one_row(table.agg(
        F.count_distinct(row_col).alias("nr"), F.count_distinct(col_col).alias("nc"), F.sum("_o").alias("n")
    ))
    if shape["nr"] < 2 or shape["nc"] < 2:
        raise ValueError(
            f"chi-square test needs at least 2 values on each side, got {shape['nr']} x {shape['nc']}"
        )
    row_tot = table.groupBy(row_col).agg(F.sum("_o").alias("_r"))
    col_tot = table.groupBy(col_col).agg(F.sum("_o").alias("_c"))
    dof = (shape["nr"] - 1) * (shape["nc"] - 1)
    cells = table.join(row_tot, row_col).join(col_tot, col_col)
    if dof == 1:
        # Two by two cells: |O - E| is the same in all of them, and 1 / E adds up to this.
        r, c, n = F.first("_r"), F.first("_c"), F.lit(shape["n"])
        diff = F.greatest(F.abs(F.first("_o") - r * c / n) - 0.5, F.lit(0.0))
        chi2 = diff * diff * n * n * n / (r * (n - r) * c * (n - c))
    else:
        e = F.col("_r") * F.col("_c") / F.lit(shape["n"])
        d = F.col("_o") - e
        chi2 = F.sum(d * d / e) + F.greatest(F.lit(shape["n"]) - F.sum(e), F.lit(0.0))
    stat = cells.agg(chi2.alias("chi2")).select("chi2", F.lit(dof).cast("long").alias("dof"))
    stat = stat.withColumn("p_value", chi2_p(F.col("chi2"), F.col("dof")))
    return stat.select("chi2", "dof", "p_value", (F.col("p_value") < F.lit(alpha)).alias("significant"))


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Pearson correlation for every ordered pair of ``columns``, pairwise complete.

    One aggregate computes each unordered pair once, over the rows where both values are
    present: the sample covariance divided by the two sample deviations. Fewer than 2
    complete rows or a constant column give null (``try_divide``, so a zero deviation
    never fails the job); the diagonal is 1 when defined and the matrix is symmetric.
    """
    cols = list(columns)
    aggs = []
    for i, a in enumerate(cols):
        for b in cols[i:]:
            x, y = F.col(a).cast("double"), F.col(b).cast("double")
            both = x.isNotNull() & y.isNotNull() & ~F.isnan(x) & ~F.isnan(y)
            xs, ys = F.when(both, x), F.when(both, y)
            corr = F.try_divide(F.covar_samp(xs, ys), F.stddev_samp(xs) * F.stddev_samp(ys))
            aggs.append(corr.alias(f"_c_{i}_{cols.index(b)}"))
    one = df.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            lo, hi = min(i, j), max(i, j)
            raw = F.col(f"_c_{lo}_{hi}")
            defined = raw.isNotNull() & ~F.isnan(raw)
            val = F.when(defined, F.lit(1.0) if i == j else raw)
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), val.alias("corr")))
    return one.select(F.inline(F.array(*entries)))


def equal_width_histogram(values: DataFrame, value_col: str, bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max]; the last bin includes max.

    One row per bin, empty bins 0. When min = max there is one bin holding every value.
    The range is computed first and enters the binning as literals. Columns: ``bin,
    lower, upper, count``.
    """
    v = F.col(value_col).cast("double")
    vals = values.select(v.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    rng = one_row(vals.agg(F.min("_x").alias("lo"), F.max("_x").alias("hi"), F.count(F.lit(1)).alias("n")))
    lo, hi, n = rng["lo"], rng["hi"], rng["n"]
    spark = values.sparkSession
    schema = "bin int, lower double, upper double, count long"
    if n == 0:
        return spark.createDataFrame([], schema)
    if lo == hi:
        return vals.agg(
            F.lit(1).alias("bin"), lit_double(lo).alias("lower"), lit_double(hi).alias("upper"),
            F.count(F.lit(1)).alias("count"),
        )
    w = (hi - lo) / bins
    binned = vals.select(F.least(F.floor((F.col("_x") - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)).cast("int").alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("_cnt"))
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
        (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
        F.coalesce(F.col("_cnt"), F.lit(0)).cast("long").alias("count"),
    ).orderBy("bin")


def gaussian_kde(values: DataFrame, value_col: str, points: int = 200, bins: int = 30) -> DataFrame:
    """Gaussian kernel density at ``points`` evenly spaced x from min to max.

    Bandwidth ``h = s * n^(-1/5)`` with the sample deviation s. Repeated values are
    collapsed to weights first; each weighted value then contributes to every grid point
    through an array it generates itself, and the per-point sums are partial aggregates,
    so the work is linear in the distinct values. ``scaled = density * n * (max - min) /
    bins``, comparable with histogram counts. No rows when n < 2 or s = 0. Columns:
    ``point, x, density, scaled``.
    """
    v = F.col(value_col).cast("double")
    vals = values.select(v.alias("_x")).where(F.col("_x").isNotNull() & ~F.isnan("_x"))
    st = one_row(vals.agg(
        F.count(F.lit(1)).alias("n"), F.min("_x").alias("lo"), F.max("_x").alias("hi"), F.stddev_samp("_x").alias("s")
    ))
    spark = values.sparkSession
    if st["n"] < 2 or not st["s"]:
        return spark.createDataFrame([], "point int, x double, density double, scaled double")
    n, lo, hi = st["n"], st["lo"], st["hi"]
    h = st["s"] * n ** -0.2
    step = (hi - lo) / (points - 1)
    xs = [lo + j * step for j in range(points - 1)] + [hi]
    grid = F.array(*[F.lit(x) for x in xs])
    weighted = vals.groupBy("_x").agg(F.count(F.lit(1)).alias("_w"))
    kernels = weighted.select(F.posexplode(F.transform(
        grid, lambda g: F.col("_w") * F.exp(F.lit(-0.5) * ((g - F.col("_x")) / F.lit(h)) * ((g - F.col("_x")) / F.lit(h)))
    )).alias("point", "_k"))
    sums = kernels.groupBy("point").agg(F.sum("_k").alias("_k"))
    norm = n * h * math.sqrt(2 * math.pi)
    return sums.select(
        F.col("point").cast("int").alias("point"),
        F.element_at(grid, F.col("point") + 1).alias("x"),
        (F.col("_k") / F.lit(norm)).alias("density"),
        (F.col("_k") / F.lit(norm) * F.lit(n * (hi - lo) / bins)).alias("scaled"),
    ).orderBy("point")


def box_stats(df: DataFrame, value_col: str, group_col: str, k: float = 1.5) -> DataFrame:
    """Box-plot statistics per group: ``n, q1, median, q3, lower_whisker, upper_whisker, outliers``.

    Rows with a null value or null group are left out. Quartiles interpolate linearly.
    Whiskers are the furthest values within ``k * IQR`` of the quartiles; outliers are
    the values beyond the whiskers. The per-group quartiles are a small table joined
    back to the values for one conditional aggregate.
    """
    v = F.col(value_col).cast("double")
    vals = df.select(F.col(group_col), v.alias("_x")).where(
        F.col(group_col).isNotNull() & F.col("_x").isNotNull() & ~F.isnan("_x")
    )
    q = exact_quantiles(vals, "_x", [0.25, 0.5, 0.75], ["q1", "median", "q3"], [group_col])
    q = q.withColumn("_lf", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))).withColumn(
        "_hf", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1"))
    )
    joined = vals.join(broadcast_if_small(q), group_col)
    x = F.col("_x")
    whiskers = joined.groupBy(group_col).agg(
        F.min(F.when(x >= F.col("_lf"), x)).alias("lower_whisker"),
        F.max(F.when(x <= F.col("_hf"), x)).alias("upper_whisker"),
        F.count(F.when((x < F.col("_lf")) | (x > F.col("_hf")), F.lit(1))).alias("outliers"),
    )
    return q.join(whiskers, group_col).select(
        group_col, "n", "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("outliers").cast("long")
    )
