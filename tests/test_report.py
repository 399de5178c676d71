"""Strict report cleaning, quality rules, KPIs and snapshots on built tables."""

import pytest
from pyspark.sql import functions as F

from ledgerline.functions.formatting import thousands
from ledgerline.plans.report import (
    append_snapshot,
    clean_strict,
    impute_strict,
    read_snapshots,
    report_rows,
)

SCHEMA = "order_id string, region string, category string, quantity long, unit_price string, discount double"


def test_strict_imputation_order(spark):
    rows = [
        ("o1", "A", "x", 1, "100", None),
        ("o1", "A", "x", 2, None, 0.5),
        ("o2", "B", "y", 1, "N/A", 0.0),
        ("o3", None, None, 1, "-3", 0.0),
        ("o4", "B", "y", 3, "300", 0.1),
        ("o5", "B", "z", 1, None, 0.0),
    ]
    filled = {(r["order_id"], r["quantity"], r["category"]): r for r in impute_strict(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert filled[("o1", 2, "x")]["unit_price"] == 100.0
    assert filled[("o2", 1, "y")]["unit_price"] == 300.0
    # after the category fill the prices are 100, 100, 300, 300: the second median is 200
    assert filled[("o3", 1, None)]["unit_price"] == 200.0
    assert filled[("o5", 1, "z")]["unit_price"] == 200.0
    assert filled[("o1", 1, "x")]["discount"] == 0.0


def test_kpis_and_ranking(spark):
    rows = [(f"o{i % 7}", "A", c, 1, str(p), 0.0) for i, (c, p) in enumerate(
        [("x", 10), ("x", 12), ("y", 11), ("y", 13), ("z", 9), ("x", 10), ("w", 12), ("v", 11)])]
    clean = clean_strict(spark.createDataFrame(rows, SCHEMA))
    out = {(r["kind"], r["name"]): r for r in report_rows(clean, top_n=3).collect()}
    amounts = [r["amount"] for r in clean.collect()]
    assert out[("kpi", "total_sales")]["value"] == round(sum(amounts))
    assert out[("kpi", "order_count")]["value"] == 7
    cats = sorted([k[1] for k in out if k[0] == "category"], key=lambda c: out[("category", c)]["rank"])
    assert cats == ["x", "y", "w"]


def test_snapshots_append(spark, scratch):
    import datetime as dt

    rows = spark.createDataFrame([("kpi", "total_sales", None, 5)], "kind string, name string, rank int, value long")
    append_snapshot(rows, f"{scratch}/snap", "run1", dt.datetime(2025, 1, 1, 9, 0, 0))
    append_snapshot(rows, f"{scratch}/snap", "run2", dt.datetime(2025, 1, 2, 9, 0, 0))
    got = read_snapshots(spark, f"{scratch}/snap").collect()
    assert sorted(r["run_id"] for r in got) == ["run1", "run2"]


def test_thousands_display(spark):
    df = spark.createDataFrame([(4086433016,), (5000,), (0,), (-1234567,)], "v long")
    assert [r["d"] for r in df.select(thousands(F.col("v")).alias("d")).collect()] == ["4,086,433,016", "5,000", "0", "-1,234,567"]
