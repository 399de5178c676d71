"""Fetch retries, dead letters, product validation and CSV round trips."""

import json
import time

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.fetch import backoff_delays, fetch_with_retry
from ledgerline.plans.products import csv_roundtrip, fetch_outcomes, product_etl_run

# Made up for the test: a source that is down for multiples of 9 and slow to start for
# other multiples of 4.
def flaky_source(row, attempt):
    key = row["id"]
    if key % 9 == 0 or (key % 4 == 0 and attempt < 3):
        raise ConnectionError(f"no answer for {key}")
    return {"id": key, "half": key / 2}


def hanging_source(row, attempt):
    time.sleep(60)


def test_backoff_doubles():
    assert backoff_delays(4, 0.5) == [0.5, 1.0, 2.0]


def test_fetch_with_retry_isolates_dead_letters(spark):
    keys = spark.range(1, 41).select(F.col("id"))
    out = {
        r["key"]: r
        for r in fetch_with_retry(keys, "id", flaky_source, max_attempts=3, base_delay=0.001, partitions=3).collect()
    }
    assert sorted(out) == list(range(1, 41))
    for key, r in out.items():
        assert r["ok"] == (key % 9 != 0)
        assert r["attempts"] == (3 if key % 9 == 0 or key % 4 == 0 else 1)
        assert r["ok"] or "ConnectionError" in r["error"]
    assert json.loads(out[7]["payload"]) == {"id": 7, "half": 3.5}


def test_hanging_call_becomes_a_dead_letter(spark):
    started = time.monotonic()
    row = fetch_with_retry(
        spark.range(1), "id", hanging_source, max_attempts=2, base_delay=0.001, timeout=0.2, partitions=1
    ).collect()[0]
    assert not row["ok"] and "TimeoutError" in row["error"]
    assert time.monotonic() - started < 30


# Made up for the test: (product, attempts' http status, category, price).
PRODUCTS = [
    (310, [200], "\tGarden ", 24.5),
    (122, [429, 503, 200], "TOYS", 9.9),
    (547, [200], "toys", 0),
    (868, [None, None, 500], "Garden", 3.0),
]


def _log(spark):
    rows = []
    for product, statuses, category, price in PRODUCTS:
        body = json.dumps({"id": product, "name": f'No. {product}, "new"', "category": category, "price": price})
        for attempt, status in enumerate(statuses, 1):
            error = None if status == 200 else f"status {status}"
            rows.append((len(rows), product, attempt, status, error, body if status == 200 else None))
    rows.append(rows[0])
    schema = "request_id long, product_id long, attempt int, http_status int, error string, body string"
    return spark.createDataFrame(rows, schema).withColumn("requested_at", F.current_timestamp())


def test_fetch_outcomes(spark):
    out = {r["product_id"]: (r["ok"], r["attempts"]) for r in fetch_outcomes(_log(spark)).collect()}
    assert out == {310: (True, 1), 122: (True, 3), 547: (True, 1), 868: (False, 3)}


def test_product_etl_keeps_every_product(spark, scratch):
    valid = product_etl_run(_log(spark), scratch)
    got = sorted((r["id"], r["category"], r["price"]) for r in valid.collect())
    assert got == [(122, "toys", 9.9), (310, "garden", 24.5)]
    assert [r["id"] for r in spark.read.json(f"{scratch}/dead_letters").collect()] == [868]
    assert [r["product_id"] for r in spark.read.json(f"{scratch}/rejects").collect()] == [547]
    back = spark.read.option("header", "true").option("escape", '"').csv(f"{scratch}/products_csv")
    assert back.count() == 2


def test_csv_roundtrip_keeps_text(spark, scratch):
    # Made up for the test: text with commas, quotes, spaces and Hangul.
    df = spark.createDataFrame(
        [(1, 'a, "b"', " padded ", 1.5), (2, "한글 이름", "x", 2.0), (3, "", "y", 3.25)],
        "id long, name string, category string, price double",
    )
    back = csv_roundtrip(df, f"{scratch}/csv")
    assert sorted(back.collect()) == sorted(df.collect())


def test_csv_roundtrip_detects_change(spark, scratch):
    df = spark.createDataFrame([(1, "x", "y", 1.5)], "id long, name string, category string, price double")
    with pytest.raises(Exception):
        csv_roundtrip(df, f"{scratch}/csv", schema="id long, name string, category string, price int")
