"""Statistics checked against closed forms and brute force over small built tables."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.functions.distributions import chi_square_upper_tail, student_t_two_sided
from ledgerline.operators.aggregates import column_modes, dense_crosstab, dictionary_codes, monthly_totals, top_k
from ledgerline.operators.stats import (
    box_stats,
    chi_square_independence,
    correlation_matrix,
    equal_width_histogram,
    gaussian_kde,
    welch_t_test,
)
from ledgerline.plans.churn import exact_auc


def test_tail_probabilities_known_values():
    assert abs(student_t_two_sided(2.0, 10) - 0.0733880347707404) < 1e-12
    assert abs(chi_square_upper_tail(3.841458820694124, 1) - 0.05) < 1e-12
    assert abs(chi_square_upper_tail(10.0, 4) - 0.04042768199451279) < 1e-12
    assert student_t_two_sided(0.0, 5) == pytest.approx(1.0)


def test_welch_matches_formula(spark):
    rnd = random.Random(3)
    a = [rnd.gauss(10, 2) for _ in range(40)]
    b = [rnd.gauss(11, 5) for _ in range(25)]
    rows = [("a", x) for x in a] + [("b", x) for x in b] + [("a", None), ("c", 1.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    r = welch_t_test(df, "v", F.col("g") == "a", F.col("g") == "b").collect()[0]
    va, vb = np.var(a, ddof=1) / len(a), np.var(b, ddof=1) / len(b)
    t = (np.mean(a) - np.mean(b)) / math.sqrt(va + vb)
    dof = (va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1))
    assert r["n_a"] == 40 and r["n_b"] == 25
    assert r["t_stat"] == pytest.approx(t, rel=1e-9)
    assert r["dof"] == pytest.approx(dof, rel=1e-9)
    assert r["p_value"] == pytest.approx(student_t_two_sided(t, dof), rel=1e-9)


def test_welch_fails_with_one_value(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("b", 3.0)], "g string, v double")
    with pytest.raises(Exception):
        welch_t_test(df, "v", F.col("g") == "a", F.col("g") == "b").collect()


def _chi2(table, yates):
    t = np.array(table, dtype=float)
    e = t.sum(1, keepdims=True) * t.sum(0, keepdims=True) / t.sum()
    d = np.abs(t - e)
    if yates:
        d = np.maximum(d - 0.5, 0)
    return float((d * d / e).sum())


def test_chi_square_with_yates_and_zero_cell(spark):
    rows = [("x", "p")] * 10 + [("x", "q")] * 3 + [("y", "p")] * 2 + [(None, "p"), ("y", None)]
    df = spark.createDataFrame(rows, "a string, b string")
    r = chi_square_independence(df, "a", "b").collect()[0]
    assert r["dof"] == 1
    assert r["chi2"] == pytest.approx(_chi2([[10, 3], [2, 0]], True))
    rows3 = [("x", "p")] * 5 + [("x", "q")] * 7 + [("y", "p")] * 9 + [("z", "q")] * 4
    r3 = chi_square_independence(spark.createDataFrame(rows3, "a string, b string"), "a", "b").collect()[0]
    assert r3["dof"] == 2
    assert r3["chi2"] == pytest.approx(_chi2([[5, 7], [9, 0], [0, 4]], False))
    assert r3["p_value"] == pytest.approx(chi_square_upper_tail(r3["chi2"], 2))


def test_chi_square_needs_two_by_two(spark):
    df = spark.createDataFrame([("x", "p"), ("x", "q")], "a string, b string")
    with pytest.raises(Exception):
        chi_square_independence(df, "a", "b").collect()


def test_correlation_pairwise_complete_and_constant(spark):
    rows = [(1.0, 2.0, 5.0, None), (2.0, 4.1, 5.0, 1.0), (3.0, 6.2, 5.0, 0.0), (4.0, None, 5.0, 3.0), (5.0, 9.0, 5.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, b double, c double, d double")
    got = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_matrix(df, ["a", "b", "c", "d"]).collect()}
    assert len(got) == 16
    ab = [(x, y) for x, y, _, _ in rows if x is not None and y is not None]
    exp = np.corrcoef([p[0] for p in ab], [p[1] for p in ab])[0, 1]
    assert got[("a", "b")] == pytest.approx(exp) and got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == 1.0
    assert got[("c", "a")] is None and got[("c", "c")] is None


def test_histogram_and_kde_against_brute_force(spark):
    rnd = random.Random(11)
    xs = [round(rnd.expovariate(0.01), 2) for _ in range(500)] + [0.0, 0.0]
    df = spark.createDataFrame([(x,) for x in xs] + [(None,)], "x double")
    hist = equal_width_histogram(df, "x", 30).collect()
    lo, hi = min(xs), max(xs)
    w = (hi - lo) / 30
    exp = [0] * 30
    for x in xs:
        exp[min(int(math.floor((x - lo) / w)) + 1, 30) - 1] += 1
    assert [r["count"] for r in hist] == exp and sum(exp) == len(xs)
    kde = gaussian_kde(df, "x", 200, 30).collect()
    n, s = len(xs), float(np.std(xs, ddof=1))
    h = s * n ** (-0.2)
    for r in kde[::37]:
        d = sum(math.exp(-(((r["x"] - x) / h) ** 2) / 2) for x in xs) / (n * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(d, rel=1e-9)
        assert r["scaled"] == pytest.approx(d * n * (hi - lo) / 30, rel=1e-9)
    assert len(kde) == 200 and kde[-1]["x"] == hi


def test_histogram_single_value(spark):
    df = spark.createDataFrame([(3.0,), (3.0,)], "x double")
    rows = equal_width_histogram(df, "x", 30).collect()
    assert [(r["bin"], r["lower"], r["upper"], r["count"]) for r in rows] == [(1, 3.0, 3.0, 2)]
    assert gaussian_kde(df, "x").count() == 0


def test_box_stats_against_numpy(spark):
    rnd = random.Random(5)
    rows = [("g1", rnd.gauss(0, 1)) for _ in range(200)] + [("g1", 15.0), ("g2", 1.0), (None, 3.0), ("g2", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in box_stats(df, "v", "g").collect()}
    vals = np.array([v for g, v in rows if g == "g1" and v is not None])
    q1, med, q3 = np.quantile(vals, [0.25, 0.5, 0.75])
    lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
    r = got["g1"]
    assert r["q1"] == pytest.approx(q1) and r["median"] == pytest.approx(med) and r["q3"] == pytest.approx(q3)
    assert r["lower_whisker"] == vals[vals >= lo].min() and r["upper_whisker"] == vals[vals <= hi].max()
    assert r["outliers"] == int(((vals < lo) | (vals > hi)).sum())
    assert set(got) == {"g1", "g2"} and got["g2"]["n"] == 1


def test_exact_auc_against_all_pairs(spark):
    rnd = random.Random(9)
    rows = [(rnd.choice([1.0, 2.0, 3.0, 4.0, 5.0]), rnd.choice([0, 1])) for _ in range(300)] + [(None, 1)]
    df = spark.createDataFrame(rows, "s double, y int")
    r = exact_auc(df, "s", "y").collect()[0]
    pos = [s for s, y in rows if y == 1 and s is not None]
    neg = [s for s, y in rows if y == 0 and s is not None]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    assert (r["n_pos"], r["n_neg"]) == (len(pos), len(neg))
    assert r["auc"] == pytest.approx(wins / (len(pos) * len(neg)), rel=1e-12)
    empty = exact_auc(df.where("y = 1"), "s", "y").collect()[0]
    assert empty["auc"] is None


def test_dense_crosstab_and_modes_and_codes(spark):
    rows = [("a", "x"), ("a", "x"), ("b", "y"), (None, "x"), ("b", None), ("c", "x")]
    df = spark.createDataFrame(rows, "r string, c string")
    ct = {(x["r"], x["c"]): x["count"] for x in dense_crosstab(df, "r", "c").collect()}
    assert ct == {("a", "x"): 2, ("a", "y"): 0, ("b", "x"): 0, ("b", "y"): 1, ("c", "x"): 1, ("c", "y"): 0}
    modes = {x["column_name"]: (x["mode"], x["filled"]) for x in column_modes(df, ["r", "c"]).collect()}
    assert modes == {"r": ("a", 1), "c": ("x", 1)}
    codes = {(x["column_name"], x["value"]): x["code"] for x in dictionary_codes(df, ["r"]).collect()}
    assert codes == {("r", "a"): 0, ("r", "b"): 1, ("r", "c"): 2, ("r", None): -1}


def test_top_k_ties_by_key(spark):
    rows = [("b",)] * 3 + [("a",)] * 3 + [("c",)] * 5 + [(None,)] * 9 + [("d",)]
    df = spark.createDataFrame(rows, "k string")
    got = [(r["rank"], r["k"], r["n"]) for r in top_k(df, "k", 3, "n").orderBy("rank").collect()]
    assert got == [(1, "c", 5), (2, "a", 3), (3, "b", 3)]


def test_monthly_totals_fill_gaps(spark):
    import datetime as dt

    rows = [(dt.date(2024, 1, 5), 1.0), (dt.date(2024, 4, 2), 2.0), (None, 5.0), (dt.date(2024, 4, 30), 3.0)]
    df = spark.createDataFrame(rows, "d date, v double")
    got = [(str(r["month"]), r["amount"]) for r in monthly_totals(df, "d", "v").collect()]
    assert got == [("2024-01-01", 1.0), ("2024-02-01", 0.0), ("2024-03-01", 0.0), ("2024-04-01", 5.0)]


def test_chi_square_tail_converges_or_fails():
    for dof in (1, 40, 2_000, 100_000):
        # The median lies just below dof - 2/3, so the tail there is close to one half.
        assert abs(chi_square_upper_tail(dof * (1 - 2 / (9 * dof)) ** 3, dof) - 0.5) < 0.01
    with pytest.raises(ArithmeticError):
        chi_square_upper_tail(1e15, 1e15)
