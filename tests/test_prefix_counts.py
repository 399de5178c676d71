"""Quantiles from prefix counts against NumPy on whole columns."""

import random

import numpy as np
import pytest

from ledgerline.operators import prefix_counts
from ledgerline.operators.prefix_counts import Want, count_prefixes


@pytest.fixture(scope="module")
def rows():
    pick = random.Random(12)
    kinds = [lambda: pick.gauss(0, 5), lambda: float(pick.randrange(4)), lambda: pick.lognormvariate(8, 30), lambda: -1e300 * pick.random()]
    out = [(g, pick.choice(kinds)() if pick.random() > 0.1 else None, pick.randrange(-3, 9)) for g in ["a", "b", None] for _ in range(1500)]
    return out + [("only null", None, 1), ("nan", float("nan"), None), ("one", 7.25, 2)]


@pytest.mark.parametrize("held", [prefix_counts.DRIVER_CELLS, 1400])
def test_equal_numpy_for_groups_and_all_rows(spark, rows, held, monkeypatch):
    df = spark.createDataFrame(rows, "g string, x double, y long").repartition(6)
    counts = count_prefixes(df, ["x", "y"], "g")
    # A smaller limit makes ranges be opened in several steps.
    monkeypatch.setattr(prefix_counts, "DRIVER_CELLS", held)
    wants, want_values = [], []
    for at, column in ((1, "x"), (2, "y")):
        for group in ("a", "b", None, "only null", "nan", "one", prefix_counts.ALL):
            values = [r[at] for r in rows if (group is prefix_counts.ALL or r[0] == group) and r[at] is not None and r[at] == r[at]]
            for prob in (0.0, 0.25, 0.5, 0.9, 1.0):
                wants.append(Want(column, prob, group))
                want_values.append(float(np.quantile(values, prob)) if values else None)
    got = counts.quantiles(wants)
    for want, a, b in zip(wants, got, want_values):
        assert (a is None) == (b is None) and (a is None or a == pytest.approx(b, rel=1e-12)), want
    assert counts.missing["x", "only null"] == 1 and counts.missing["x", "nan"] == 1


def test_added_values_count_like_rows(spark, rows):
    df = spark.createDataFrame(rows, "g string, x double, y long")
    counts = count_prefixes(df, ["x"], "g")
    values = [r[1] for r in rows if r[1] is not None and r[1] == r[1]]
    added = ((0.5, 700), (3.0, 900), (-1e301, 5), (8.0, 0))
    got = counts.quantiles([Want("x", p, added=added) for p in (0.1, 0.5, 0.75)])
    full = values + [v for v, n in added for _ in range(n)]
    assert got == pytest.approx([float(np.quantile(full, p)) for p in (0.1, 0.5, 0.75)], rel=1e-12)


def test_too_many_groups_are_left_to_other_ways(spark, rows, monkeypatch):
    df = spark.createDataFrame(rows, "g string, x double, y long")
    monkeypatch.setattr(prefix_counts, "DRIVER_CELLS", 3)
    assert count_prefixes(df, ["x"], "g") is None
    monkeypatch.undo()
    assert count_prefixes(df.where("false"), ["x"], "g").quantiles([Want("x", 0.5)]) == [None]
