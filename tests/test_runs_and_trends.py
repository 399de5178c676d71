"""Stored run counts, the daily sales trend, log exports, and lists and tables of any length."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.aggregates import dense_crosstab
from ledgerline.plans import churn, logs, report


def test_daily_trend_fills_days_and_averages_a_week(spark):
    first = dt.date(2025, 3, 1)
    lines = [(first, "a", 10.0), (first, "a", 5.0), (first, "b", 6.0), (first + dt.timedelta(8), "a", 14.0), (None, "c", 99.0)]
    clean = spark.createDataFrame(lines, "order_date date, order_id string, amount double")
    rows = report.daily_trend_of(clean).orderBy("order_date").collect()
    sales = [21.0] + [0.0] * 7 + [14.0]
    assert [r.order_date for r in rows] == [first + dt.timedelta(i) for i in range(9)]
    assert [r.total_sales for r in rows] == sales
    assert [r.order_count for r in rows] == [2] + [0] * 7 + [1]
    assert [r.average_order for r in rows] == [10.5] + [0.0] * 7 + [14.0]
    for i, r in enumerate(rows):
        week = sales[max(0, i - 6): i + 1]
        assert r.week_average == pytest.approx(sum(week) / len(week))
    assert report.daily_trend_of(clean.where("false")).count() == 0


def test_daily_trend_covers_all_dated_sales(spark, sf0001):
    clean = report.clean_strict(report.load_orders(spark, sf0001), keep=("order_date",))
    dated = clean.where(F.trim("order_date").rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$")).agg(F.sum("amount")).first()[0]
    assert report.daily_sales_trend(spark, sf0001).agg(F.sum("total_sales")).first()[0] == pytest.approx(dated)


def test_log_exports_in_any_column_order(spark, scratch):
    # Made-up log lines with characters that CSV has to quote.
    lines = [
        ("2025-01-02 10:00:00", "10.0.0.1", '/a?q="x, y"', "200"), ("2025-01-02T11:00:00", "10.0.0.1", "/b\nc", "503"),
        ("2025-02-30 10:00:00", "", " /é ", " 500"), ("-", "10.0.0.2", "/", "500"),
    ]
    for i, name in enumerate(["one", "two"]):
        part = spark.createDataFrame(lines[i::2], logs.LOG_SCHEMA)
        order = logs.LOG_FIELDS[::-1] if i else logs.LOG_FIELDS
        part.select(*order).write.options(
            header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false"
        ).csv(f"{scratch}/{name}")
    table = logs.ingest_exports(spark, [f"{scratch}/one", f"{scratch}/two"], f"{scratch}/table")
    assert {r.path for r in table.collect()} == {x[2] for x in lines}
    days = {str(r.log_date): (r.requests, r.server_errors, r.clients) for r in logs.daily_traffic(table).collect()}
    assert days == {"2025-01-02": (2, 1, 1), "None": (2, 1, 1)}


def test_dense_table_of_very_many_values(spark):
    table = spark.range(10_001).select(F.lit("a").alias("r"), F.col("id").cast("string").alias("c"))
    table = table.union(spark.createDataFrame([("b", "7")], "r string, c string"))
    counts = dense_crosstab(table, "r", "c")
    assert (counts.count(), counts.where("count = 0").count()) == (20_002, 10_000)


def test_all_unmappable_labels_are_listed(spark):
    labels = spark.range(1_001).select(F.concat(F.lit("maybe "), "id").alias("churn"))
    with pytest.raises(churn.UnmappableLabelError) as failure:
        churn.check_labels(labels)
    listed = spark.read.json(str(failure.value).rsplit(" ", 1)[1])
    assert listed.distinct().count() == 1_001
