"""Cleaning operators on small literal tables, including odd values."""

import math
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.functions.parse import iso_date_or_null, price_or_null, to_number_or_null
from ledgerline.functions.text import hour_from_text, normalize_text
from ledgerline.operators.cleaning import apply_cleaning_rules, fit_cleaning_rules, parse_order_lines
from ledgerline.operators import prefix_counts
from ledgerline.operators.outliers import clip, iqr_bounds
from ledgerline.plans.report import clean_strict

SALES_SCHEMA = "order_id string, order_date string, region string, category string, quantity long, unit_price string, discount double"
# Made up for the tests: a category with an even number of prices, one without any price, lines
# without a category, and equal prices.
LINES = [
    ("m-01", "2025-11-02", "North", "Garden", 4, "40", 0.1), ("m-02", "2025-11-02", "North", "Garden", 1, "10", 0.0),
    ("m-03", "02.11.2025", "South", "Garden", 2, " 30 ", None), ("m-04", "2025-11-09", None, "Garden", 7, "20", 0.25),
    ("m-05", "2025-11-09", "South", "Garden", 3, "", 0.0), ("m-06", "2025-11-10", "South", "Lamps", 2, None, 0.0),
    ("m-07", "2025-11-10", None, "Lamps", 90, "n/a", 0.5), ("m-08", None, "West", None, 5, "60", 0.0),
    ("m-09", "2025-11-11", "West", None, 5, "-60", 0.2), ("m-10", "2025-11-12", "West", "Paint", 6, "55", 0.0),
    ("m-11", "2025-11-12", "North", "Paint", 6, "5.5e1", 0.0),
]


def plain_rules(lines, fallback_after_filling=False):
    """Medians, fallback and bounds of the lines above, in plain Python."""
    prices = {r[0]: float(r[5]) if r[5] and r[5].strip()[:1].isdigit() else None for r in lines}
    by_category = {}
    for r in lines:
        by_category.setdefault(r[3], []).extend([prices[r[0]]] if prices[r[0]] is not None else [])
    medians = {c: statistics.median(v) if v else None for c, v in by_category.items() if c is not None}
    first = {r[0]: prices[r[0]] if prices[r[0]] is not None else medians.get(r[3]) for r in lines}
    known = (first if fallback_after_filling else prices).values()
    fallback = statistics.median(p for p in known if p is not None)
    filled = {k: fallback if p is None else p for k, p in first.items()}
    bounds = {}
    for column, values in (("unit_price", list(filled.values())), ("quantity", [r[4] for r in lines])):
        q1, q3 = np.quantile(values, [0.25, 0.75])
        bounds[column] = (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))
    return medians, fallback, bounds, filled


def test_price_parsing_cases(spark):
    cases = {
        "1500": 1500.0, " 1500 ": 1500.0, "1500.0": 1500.0, "1.5e3": 1500.0, "+7": 7.0, ".5": 0.5,
        "0": 0.0, "-5": None, "12,000": None, "N/A": None, "unknown": None, "": None, "1d": None,
        "NaN": None, "inf": None, "\t42 ": 42.0, None: None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r["t"]: r["p"] for r in df.select("t", price_or_null(F.col("t")).alias("p")).collect()}
    assert got == cases
    neg = df.select(to_number_or_null(F.lit("-5")).alias("x")).first()["x"]
    assert neg == -5.0


def test_iso_dates_only(spark):
    cases = ["2025-03-14", " 2025-03-14 ", "2025/03/14", "14-03-2025", "2025-02-30", "", None, "2025-3-4", "2025-03-14T00:00"]
    df = spark.createDataFrame([(c,) for c in cases], "t string")
    got = {r["t"]: r["d"] for r in df.select("t", iso_date_or_null(F.col("t")).alias("d")).collect()}
    assert str(got["2025-03-14"]) == "2025-03-14"
    assert str(got[" 2025-03-14 "]) == "2025-03-14"
    assert all(got[c] is None for c in cases[2:])


def test_normalize_text_is_idempotent_and_strips_unicode_space(spark):
    vals = [" FOOD ", "\tBook　", "food", " Toys\n", None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    once = df.select(normalize_text(F.col("t")).alias("n"))
    twice = once.select(normalize_text(F.col("n")).alias("n"))
    assert [r["n"] for r in once.collect()] == ["food", "book", "food", "toys", None]
    assert once.collect() == twice.collect()


def test_hour_from_text(spark):
    vals = ["2025-03-04T10:11:12", "2025-03-04 10:11:12.345+09:00", "2025-03-04 1", "2025-03-04 1x", "-", "", None]
    df = spark.createDataFrame([(v,) for v in vals], "t string")
    got = [r["h"] for r in df.select(hour_from_text(F.col("t")).alias("h")).collect()]
    assert got == ["10", "10", None, "1x", None, None, None]


@pytest.mark.parametrize("categories_on_driver", [True, False])
def test_rules_equal_plain_python(spark, categories_on_driver, monkeypatch):
    if not categories_on_driver:
        monkeypatch.setattr(prefix_counts, "DRIVER_CELLS", 2)
    medians, fallback, bounds, filled = plain_rules(LINES)
    raw = spark.createDataFrame(LINES, SALES_SCHEMA)
    rules = fit_cleaning_rules(parse_order_lines(raw).select("category", "unit_price", "quantity"))
    want = {("price_median", c): m for c, m in medians.items()} | {("price_fallback", "unit_price"): fallback}
    want |= {(rule, c): b[i] for c, b in bounds.items() for i, rule in enumerate(("bound_low", "bound_high"))}
    assert {(r["rule"], r["target"]): r["value"] for r in rules.collect()} == want
    clean = {r["order_id"]: r for r in apply_cleaning_rules(raw, rules).collect()}
    assert len(clean) == len(LINES)
    for order_id, _, region, _, quantity, _, discount in LINES:
        price = min(max(filled[order_id], bounds["unit_price"][0]), bounds["unit_price"][1])
        amount = min(max(quantity, bounds["quantity"][0]), bounds["quantity"][1])
        row = clean[order_id]
        assert (row["region"], row["unit_price"], row["quantity"], row["flag"]) == (region or "Unknown", price, amount, 0)
        assert row["sales"] == (None if discount is None else pytest.approx(price * amount * (1 - discount)))


@pytest.mark.parametrize("categories_on_driver", [True, False])
def test_strict_cleaning_equals_plain_python(spark, categories_on_driver, monkeypatch):
    if not categories_on_driver:
        monkeypatch.setattr(prefix_counts, "DRIVER_CELLS", 2)
    _, _, bounds, filled = plain_rules(LINES, fallback_after_filling=True)
    got = {r["order_id"]: r for r in clean_strict(spark.createDataFrame(LINES, SALES_SCHEMA)).collect()}
    assert len(got) == len(LINES)
    for r in LINES:
        price = min(max(filled[r[0]], bounds["unit_price"][0]), bounds["unit_price"][1])
        assert got[r[0]]["unit_price"] == price
        quantity = min(max(r[4], bounds["quantity"][0]), bounds["quantity"][1])
        assert got[r[0]]["amount"] == pytest.approx(price * quantity * (1 - (r[6] or 0)))


def test_clipping_keeps_rows_and_nulls(spark):
    df = spark.createDataFrame([(1.0,), (None,), (50.0,), (-3.0,), (10.0,)], "x double")
    out = df.select(clip(F.col("x"), F.lit(0.0), F.lit(10.0)).alias("x")).collect()
    assert [r["x"] for r in out] == [1.0, None, 10.0, 0.0, 10.0]


def test_rules_transfer_to_new_lines(spark):
    medians, fallback, bounds, _ = plain_rules(LINES)
    rules = fit_cleaning_rules(parse_order_lines(spark.createDataFrame(LINES, SALES_SCHEMA)).select("category", "unit_price", "quantity"))
    new = spark.createDataFrame([
        ("n-1", "2026-01-05", "East", "Garden", 5000, "?", 0.0), ("n-2", "5 Jan", None, "Boats", 1, "999999", None),
        ("n-3", None, "East", "Boats", 1, None, 1.0),
    ], SALES_SCHEMA)
    out = {r["order_id"]: r for r in apply_cleaning_rules(new, rules).collect()}
    assert (out["n-1"]["unit_price"], out["n-1"]["quantity"]) == (medians["Garden"], bounds["quantity"][1])
    assert (out["n-2"]["unit_price"], out["n-2"]["order_date"], out["n-2"]["sales"]) == (bounds["unit_price"][1], None, None)
    assert (out["n-3"]["unit_price"], out["n-3"]["sales"]) == (fallback, 0.0)


def test_iqr_bounds_zero_iqr_and_all_null(spark):
    df = spark.createDataFrame([(5.0, None), (5.0, None), (5.0, None)], "a double, b double")
    got = {r["column_name"]: r for r in iqr_bounds(df, ["a", "b"]).collect()}
    assert got["a"]["low"] == got["a"]["high"] == 5.0
    assert got["b"]["q1"] is None and got["b"]["low"] is None
    assert not math.isnan(got["a"]["q1"])
