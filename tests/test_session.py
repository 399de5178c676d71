"""Session helpers: shared folders, reuse, spreading, size-checked broadcasts."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.joins import assert_unique_keys, broadcast_if_small, join_many_to_one
from ledgerline.session import output_dir, reused, run_concurrently, run_dir, shared_dir, spread


def test_folders_come_from_the_session(spark):
    base = shared_dir(spark)
    assert base
    a, b = run_dir(spark, "job"), run_dir(spark, "job")
    assert a != b and a.startswith(output_dir(spark, "job"))


def test_spread_and_reuse(spark):
    one = spark.range(0, 100).coalesce(1)
    assert spread(one).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    many = spark.range(0, 100).repartition(spark.sparkContext.defaultParallelism + 1)
    assert spread(many).rdd.getNumPartitions() == spark.sparkContext.defaultParallelism + 1
    df = spark.range(0, 10)
    with reused(df) as kept:
        assert kept.count() == 10 and kept.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_run_concurrently_raises_first_failure(spark):
    results = []

    def ok():
        results.append(spark.range(5).count())

    def bad():
        raise RuntimeError("boom")

    with pytest.raises(RuntimeError):
        run_concurrently([ok, bad, ok])
    assert results == [5, 5]


def test_many_to_one_join_checks_keys(spark):
    facts = spark.createDataFrame([("a", 1), ("b", 2), (None, 3), ("a", 4)], "k string, v int")
    dim = spark.createDataFrame([("a", "A"), ("b", "B")], "k string, name string")
    out = join_many_to_one(facts, dim, ["k"])
    assert out.count() == 4
    assert {r["v"]: r["name"] for r in out.collect()} == {1: "A", 2: "B", 3: None, 4: "A"}
    dup = spark.createDataFrame([("a", "A"), ("a", "A2")], "k string, name string")
    with pytest.raises(ValueError):
        assert_unique_keys(dup, ["k"])
    small = broadcast_if_small(dim, max_rows=1)
    assert small.count() == 2
    plan = facts.join(broadcast_if_small(dim), "k")._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" in plan
    assert facts.where(F.col("k").isNull()).count() == 1


def test_command_line_runs_a_job(spark, sf001, scratch, capsys):
    from ledgerline.__main__ import main

    out = f"{scratch}/result"
    main(["logs.error_rate_5xx", sf001, "--output", out])
    assert spark.read.parquet(out).columns == ["total", "errors_5xx", "error_rate_pct"]
    main(["events.event_type_stats", sf001, "--show", "2"])
    assert "purchase" in capsys.readouterr().out
