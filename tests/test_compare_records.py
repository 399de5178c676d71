"""Reconciliation of two results and user rules inside record validation."""
from ledgerline.operators.compare import MISSING, reconcile


def test_reconcile_lists_every_difference(spark):
    a = spark.createDataFrame(
        [("x", "p", 10.0, 2), (None, "p", 5.0, 1), ("y", None, 1.0, 1), ("only_a", "q", 3.0, 1)],
        "r string, c string, total double, cnt long",
    )
    b = spark.createDataFrame(
        [("x", "p", 10.0000000001, 3), (None, "p", 5.5, 1), ("y", None, 1.0, 1), ("only_b", "q", 4.0, 2)],
        "r string, c string, total double, cnt long",
    )
    got = {(r["r"], r["c"], r["column_name"]): (r["value_a"], r["value_b"]) for r in reconcile(a, b, ["r", "c"], ["total", "cnt"]).collect()}
    assert got == {
        ("x", "p", "cnt"): (2.0, 3.0),
        (None, "p", "total"): (5.0, 5.5),
        ("only_a", "q", MISSING): (3.0, None),
        ("only_b", "q", MISSING): (None, 4.0),
    }
    assert reconcile(a, a, ["r", "c"], ["total", "cnt"]).count() == 0
