"""Churn label encoding, splits, encoders and weights on built tables and the real table."""

import pytest
from pyspark.sql import functions as F
from ledgerline.functions.tokens import infer_text_types, with_null_tokens
from ledgerline.plans import churn


def test_label_mapping_fails_with_sorted_values(spark):
    # Made up for the test: labels with two unmappable values.
    df = spark.createDataFrame([(" YES ",), ("no",), ("maybe",), ("1",), ("Later",), ("maybe",)], "churn string")
    with pytest.raises(churn.UnmappableLabelError) as err:
        churn.check_labels(df)
    assert "'later', 'maybe'" in str(err.value)
    ok = spark.createDataFrame([(" YES ",), ("FALSE",), ("0",), ("true",)], "churn string")
    assert [r["l"] for r in ok.select(churn.label_of(F.col("churn")).alias("l")).collect()] == [1, 0, 0, 1]


def test_null_token_inference(spark):
    df = spark.createDataFrame([("1", "2.5", " ", "x"), ("NA", "$3", "7", "y"), ("-4", "null", "8", "N/A")], "a string, b string, c string, d string")
    assert infer_text_types(with_null_tokens(df)) == {"a": "bigint", "b": "string", "c": "bigint", "d": "string"}


def test_customer_split_is_a_function_of_the_id(spark, sf001):
    a = churn.customer_split(spark, sf001)
    raw = spark.read.parquet(f"{sf001}/telco_customers.parquet").repartition(7).orderBy(F.rand(3))
    b = raw.select("customer_id").distinct().select("customer_id", churn.hash_split(F.col("customer_id")).alias("split"))
    assert sorted(a.collect()) == sorted(b.collect())
    assert a.count() == raw.select("customer_id").distinct().count()


def test_stratified_split_counts(spark, sf001):
    rows = churn.stratified_split(spark, sf001).collect()
    by = {}
    for r in rows:
        by.setdefault(r["label"], []).append(r["split"])
    for label, splits in by.items():
        assert abs(splits.count("test") - round(0.2 * len(splits))) <= 1
    assert len({r["customer_id"] for r in rows}) == len(rows)


def test_one_hot_and_weights(spark, sf001):
    oh = churn.one_hot_contract(spark, sf001).collect()
    width = {len(r["indicators"]) for r in oh}
    assert len(width) == 1
    for r in oh:
        assert sum(r["indicators"]) == (0 if r["contract"] is None else 1)
    w = churn.balanced_class_weights(spark, sf001).collect()
    total = sum(r["rows"] for r in w)
    for r in w:
        assert r["rows"] * r["weight"] == pytest.approx(total / len(w))
