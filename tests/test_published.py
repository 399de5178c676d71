"""Published versions, the merged catalogue, and CSV files read by many tasks."""

import os

import pytest
from pyspark.sql import functions as F

from ledgerline.plans.catalog import merge_fetches
from ledgerline.plans.products import csv_roundtrip
from ledgerline.sources.csv import files_by_line_breaks, read_text_csv
from ledgerline.sources.published import ConflictError, Published


def test_readers_see_the_newest_complete_version(spark, scratch):
    place = Published(spark, f"{scratch}/place")
    assert place.latest() is None
    with pytest.raises(FileNotFoundError):
        place.read("sales")
    assert place.publish({"sales": spark.range(3), "notes": spark.range(1)}) == 1
    before = place.read("sales")
    assert place.publish({"sales": spark.range(5)}, replacing=1) == 2
    assert (place.read("sales").count(), place.read("sales", 1).count(), before.count()) == (5, 3, 3)


def test_failed_and_outdated_runs_change_nothing(spark, scratch):
    place = Published(spark, f"{scratch}/place")
    place.publish({"sales": spark.range(3)})
    broken = spark.range(4).select(F.when(F.col("id") < 3, F.col("id")).otherwise(F.raise_error(F.lit("no price"))).alias("id"))
    with pytest.raises(Exception, match="no price"):
        place.publish({"first": spark.range(2), "sales": broken}, replacing=1)
    with pytest.raises(ConflictError):
        place.publish({"sales": spark.range(9)})
    # A writer that stopped while entering its version leaves an empty entry.
    open(f"{scratch}/place/versions/000000002", "w").close()
    assert (place.latest(), place.read("sales").count()) == (1, 3)
    assert place.publish({"sales": spark.range(7)}, replacing=1) == 3
    assert place.read("sales").count() == 7


def test_merging_months_in_any_order_gives_one_catalogue(spark, scratch):
    # Made up for the test: (product, request, time, status, body).
    rows = [
        (1, 11, "2025-01-03 08:00:00", 200, '{"id": 1, "name": "Kite", "category": " OUTDOOR ", "price": "1200"}'),
        (1, 12, "2025-02-03 08:00:00", 200, '{"id": 1, "name": "Kite", "category": "Outdoor", "price": 1300}'),
        (1, 13, "2025-02-03 08:00:00", 200, '{"id": 1, "name": "Kite XL", "category": "Outdoor", "price": 1400}'),
        (1, 14, "2025-03-01 08:00:00", 200, '{"id": 1, "name": "Kite XL", "category": "Outdoor", "price": 0}'),
        (2, 21, "2025-01-09 09:00:00", 503, None), (3, 31, "2025-02-09 09:00:00", 200, '{"id": 3, "name"'),
        (4, 41, "2025-01-01 00:00:00", 200, '{"id": 4, "name": "Rope", "category": "Tools", "price": 3.5}'),
    ]
    log = spark.createDataFrame(rows, "product_id long, request_id long, t string, http_status int, body string").withColumn(
        "requested_at", F.col("t").cast("timestamp_ntz")
    )
    found = []
    for run, months in enumerate((["01", "02", "03"], ["03", "01", "02", "01"])):
        catalog = Published(spark, f"{scratch}/catalog-{run}")
        for month in months:
            merge_fetches(catalog, log.where(F.substring("t", 6, 2) == month))
        found.append(sorted(catalog.read("products").collect()))
        assert sorted(r["request_id"] for r in catalog.read("rejects").collect()) == [14, 31]
    assert found[0] == found[1]
    assert [(r["product_id"], r["request_id"], r["name"], r["category"], r["price"], str(r["first_seen"])) for r in found[0]] == [
        (1, 13, "Kite XL", "outdoor", 1400.0, "2025-01-03 08:00:00"), (4, 41, "Rope", "tools", 3.5, "2025-01-01 00:00:00"),
    ]


def test_only_files_with_inner_line_breaks_are_read_whole(spark, scratch):
    folder = os.path.join(scratch, "exports +1%")
    os.makedirs(folder)
    with open(os.path.join(folder, "a.csv"), "w", encoding="utf-8") as f:
        f.write("id,note\n" + "".join(f'{i},"say ""{i}"", twice"\n' for i in range(20_000)))
    with open(os.path.join(folder, "b.csv"), "w", encoding="utf-8") as f:
        f.write('id,note\n20000,"two\nlines"\n20001,""\n20002,\n')
    plain, whole = files_by_line_breaks(spark, folder)
    assert [os.path.basename(p) for p in plain + whole] == ["a.csv", "b.csv"]
    limit = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "100k")
    try:
        table = read_text_csv(spark, folder, ["note", "id"], keep_empty=True)
        assert table.rdd.getNumPartitions() > 3
        rows = {int(r["id"]): r["note"] for r in table.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", limit)
    assert len(rows) == 20_003
    assert (rows[7], rows[20000], rows[20001], rows[20002]) == ('say "7", twice', "two\nlines", "", None)


def test_csv_names_of_digits_stay_text(spark, scratch):
    df = spark.createDataFrame([(1, "007", "12", 1.5), (2, "42", "0012", 2.0)], "id long, name string, category string, price double")
    assert sorted(csv_roundtrip(df, f"{scratch}/csv").collect()) == sorted(df.collect())
