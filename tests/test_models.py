"""Model quality floors, split sizes and save/load equality on the real tables."""

import math

import pytest

from ledgerline.ml import regression
from ledgerline.plans import retail_model
from ledgerline.session import dealt


def test_amount_regression_floor(spark, sf001):
    r = retail_model.amount_regression(spark, sf001).collect()[0]
    share = r["n_test"] / (r["n_train"] + r["n_test"])
    assert abs(share - 0.2) <= 0.01
    assert r["r2"] >= 0.8
    assert r["rmse"] >= r["mae"] >= 0


def test_many_rows_are_dealt_to_tasks_and_few_are_not(spark):
    rows = spark.range(3000).coalesce(1)
    slots = spark.sparkContext.defaultParallelism
    assert dealt(rows, 3000, 3000, 9000).rdd.getNumPartitions() == 1
    assert dealt(rows, 3000, 1500, 9000).rdd.getNumPartitions() == min(2, slots)
    assert dealt(rows, 3000, 1, 3000).rdd.getNumPartitions() == slots
    assert dealt(rows, 3000, 1, 10).rdd.getNumPartitions() == max(300, slots)


def partitions_given_to(monkeypatch, module, name, place):
    """The partitions of the table that a function gets as its argument ``place``."""
    seen, real = [], getattr(module, name)

    def watched(*args):
        seen.append(args[place].rdd.getNumPartitions())
        return real(*args)

    monkeypatch.setattr(module, name, watched)
    return seen


def test_the_regression_is_trained_in_many_tasks(spark, sf0001, scratch, monkeypatch):
    monkeypatch.setattr(retail_model, "TASK_ROWS", (1, 10))
    monkeypatch.setitem(regression.BOOSTING, "maxIter", 2)
    seen = partitions_given_to(monkeypatch, retail_model, "fit_amount_model", 0)
    retail_model.train_amount_regression(retail_model.load_retail(spark, sf0001).limit(100), f"{scratch}/model")
    assert seen[0] > 5
