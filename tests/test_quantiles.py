import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import (
    approx_quantiles,
    exact_quantiles,
    running_totals,
)


def _nearest(sorted_vals, q):
    i = round((len(sorted_vals) - 1) * q)  # Python's round is half to even
    return sorted_vals[i]


@pytest.mark.parametrize("limit", [None, 1_000_000])
def test_exact_quantiles_match_numpy_with_skew_and_nulls(spark, limit):
    rnd = random.Random(7)
    rows = []
    # one hot group with a third of the rows and many repeated values
    for _ in range(3000):
        rows.append(("hot", float(rnd.choice([1, 2, 2, 3, 50]))))
    for grp in ["a", "b", None]:
        for _ in range(rnd.randint(1, 400)):
            rows.append((grp, rnd.gauss(100, 20)))
    rows.append(("b", None))
    rows.append(("b", float("nan")))
    rows.append(("only_null", None))
    rows.append(("single", 5.0))
    df = spark.createDataFrame(rows, "g string, v double")
    res = exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["q1", "med", "q3"], ["g"], num_partitions=7, in_memory_limit=limit)
    got = {r["g"]: r for r in res.collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, [])
        if v is not None and not math.isnan(v):
            groups[g].append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        r = got[g]
        assert r["n"] == len(vals)
        if not vals:
            assert r["q1"] is None and r["med"] is None
            continue
        exp = np.quantile(np.array(vals), [0.25, 0.5, 0.75])
        for name, e in zip(["q1", "med", "q3"], exp):
            assert abs(r[name] - e) <= 1e-9 * max(1.0, abs(e)), (g, name, r[name], e)


def test_nearest_rank_quantiles(spark):
    vals = [float(x) for x in [5, 1, 9, 3, 3, 7, 8, 2]]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    res = exact_quantiles(df, "v", [0.25, 0.5, 0.75], ["a", "b", "c"], method="nearest").collect()[0]
    s = sorted(vals)
    assert [res["a"], res["b"], res["c"]] == [_nearest(s, q) for q in (0.25, 0.5, 0.75)]


def test_partitioning_does_not_change_quantiles(spark):
    df = spark.range(0, 5000).select((F.col("id") % 37).alias("g"), ((F.col("id") * 7919) % 1000).cast("double").alias("v"))
    a = exact_quantiles(df, "v", [0.1, 0.9], ["p10", "p90"], ["g"], num_partitions=3, in_memory_limit=None).orderBy("g").collect()
    b = exact_quantiles(df.repartition(11), "v", [0.1, 0.9], ["p10", "p90"], ["g"], num_partitions=13, in_memory_limit=None).orderBy("g").collect()
    assert a == b
    c = exact_quantiles(df, "v", [0.1, 0.9], ["p10", "p90"], ["g"]).orderBy("g").collect()
    assert [(r["g"], r["n"]) for r in a] == [(r["g"], r["n"]) for r in c]
    for x, y in zip(a, c):
        assert abs(x["p10"] - y["p10"]) < 1e-9 and abs(x["p90"] - y["p90"]) < 1e-9


def test_running_totals_prefix_sums(spark):
    df = spark.createDataFrame([("x", i, i * 2) for i in range(50)] + [("y", i, 1) for i in range(5)], "g string, k int, w int")
    res = running_totals(df, ["g"], "k", ["w"], num_partitions=4).collect()
    for r in res:
        if r["g"] == "x":
            assert r["w_before"] == sum(i * 2 for i in range(r["k"]))
        else:
            assert r["w_before"] == r["k"]


def test_approx_quantiles_rank_error(spark):
    df = spark.range(0, 20000).select((F.col("id") * 13 % 20000).cast("double").alias("v"))
    r = approx_quantiles(df, "v", [0.5], ["m"]).collect()[0]
    assert r["n"] == 20000
    assert abs(r["m"] - 10000) <= 200


def test_distinct_bound_path_with_many_repeats(spark):
    rows = [(f"g{i % 3}", float((i * 7) % 11)) for i in range(5000)] + [("g0", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, "v", [0.25, 0.5, 0.9], ["a", "b", "c"], ["g"], in_memory_limit=100).collect()}
    for grp in ["g0", "g1", "g2"]:
        vals = np.array([v for g, v in rows if g == grp and v is not None])
        exp = np.quantile(vals, [0.25, 0.5, 0.9])
        assert got[grp]["n"] == len(vals)
        assert [got[grp][k] for k in "abc"] == pytest.approx(list(exp))


def test_both_ways_agree_to_the_last_digit(spark):
    rows = spark.range(4_000).select((F.col("id") % 97).alias("g"), (F.rand(5) * 1e4).alias("v"))
    rows = spark.createDataFrame(rows.collect(), rows.schema)
    probs, names = [0.1, 0.25, 0.5, 0.75], ["a", "b", "c", "d"]
    small = exact_quantiles(rows, "v", probs, names, ["g"])
    large = exact_quantiles(rows, "v", probs, names, ["g"], in_memory_limit=None)
    assert sorted(small.collect()) == sorted(large.collect())
