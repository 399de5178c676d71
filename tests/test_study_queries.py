"""Hypothesis tests and report figures of whole tables, against plain pandas."""

import math
import re

import pandas as pd
import pytest

from ledgerline.plans import churn, report, retail

NULL_TOKENS = ["", " ", "NA", "N/A", "null"]


@pytest.fixture(scope="module")
def kept_sales(sf0001):
    sales = pd.read_parquet(f"{sf0001}/retail_txn.parquet")
    low, high = sales["amount"].astype(float).quantile([0.25, 0.75])
    reach = 1.5 * (high - low)
    return sales[sales["amount"].astype(float).between(low - reach, high + reach)]


@pytest.fixture(scope="module")
def subscribers(sf0001):
    rows = pd.read_parquet(f"{sf0001}/telco_customers.parquet")
    text = rows[["contract", "churn", "monthly_charges"]]
    text = text.mask(text.isin(NULL_TOKENS))
    return text.assign(
        contract=text["contract"].str.strip(),
        churn=text["churn"].str.strip(),
        monthly_charges=pd.to_numeric(text["monthly_charges"], errors="coerce"),
    )


def assert_welch(row, a, b):
    a, b = a.dropna().astype(float), b.dropna().astype(float)
    va, vb = a.var() / len(a), b.var() / len(b)
    assert (row["n_a"], row["n_b"]) == (len(a), len(b))
    assert row["mean_a"] == pytest.approx(a.mean()) and row["mean_b"] == pytest.approx(b.mean())
    assert row["t_stat"] == pytest.approx((a.mean() - b.mean()) / math.sqrt(va + vb))
    assert row["dof"] == pytest.approx((va + vb) ** 2 / (va**2 / (len(a) - 1) + vb**2 / (len(b) - 1)))
    assert row["significant"] == (row["p_value"] < 0.05)


def assert_chi_square(row, rows, columns):
    seen = pd.crosstab(rows, columns).to_numpy(dtype=float)
    expected = seen.sum(axis=1, keepdims=True) * seen.sum(axis=0) / seen.sum()
    dof = (seen.shape[0] - 1) * (seen.shape[1] - 1)
    assert dof > 1 and row["dof"] == dof
    assert row["chi2"] == pytest.approx(((seen - expected) ** 2 / expected).sum())
    assert row["significant"] == (row["p_value"] < 0.05)


def test_amounts_of_two_regions(spark, sf0001, kept_sales):
    row = retail.seoul_busan_t_test(spark, sf0001).first()
    amounts = kept_sales.groupby("region")["amount"]
    assert_welch(row, amounts.get_group(retail.SEOUL), amounts.get_group(retail.BUSAN))


def test_regions_against_categories(spark, sf0001, kept_sales):
    row = retail.region_category_chi_square(spark, sf0001).first()
    assert_chi_square(row, kept_sales["region"], kept_sales["category"])


def test_charges_of_churned_subscribers(spark, sf0001, subscribers):
    row = churn.churn_charges_t_test(spark, sf0001).first()
    label, charges = subscribers["churn"].str.lower(), subscribers["monthly_charges"]
    assert_welch(row, charges[label.isin(["yes", "1", "true"])], charges[label.isin(["no", "0", "false"])])


def test_contracts_against_churn(spark, sf0001, subscribers):
    row = churn.contract_churn_chi_square(spark, sf0001).first()
    assert_chi_square(row, subscribers["contract"], subscribers["churn"])


def test_displayed_figures_are_those_of_the_report(spark, sf0001):
    shown = {r["name"]: r for r in report.kpi_display(spark, sf0001).collect()}
    figures = {r["name"]: r["value"] for r in report.sales_report(spark, sf0001).where("kind = 'kpi'").collect()}
    when = shown.pop("generated_at")
    assert when["value"] is None and re.fullmatch(r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", when["display"])
    assert set(shown) == {"total_sales", "order_count", "average_order"}
    assert {name: r["value"] for name, r in shown.items()} == figures
    assert all(r["display"] == f"{r['value']:,}" for r in shown.values())
