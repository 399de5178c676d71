"""Streams stopped and restarted from their checkpoints give the batch result."""

import os


from ledgerline.operators.cleaning import apply_cleaning_rules, fit_cleaning_rules, parse_order_lines
from ledgerline.plans.events import event_type_aggregate
from ledgerline.plans.orders import CLEAN_COLUMNS
from ledgerline.streaming.event_stats import run_event_type_stream
from ledgerline.streaming.orders_clean import run_orders_stream_clean
from ledgerline.streaming.status_counts import run_status_counts, stream_status_counts


def _split_into_files(df, folder, parts):
    """Writes ``df`` as ``parts`` separate Parquet files in numbered sub-writes."""
    chunks = df.randomSplit([1.0] * parts, seed=7)
    paths = []
    for i, chunk in enumerate(chunks):
        path = os.path.join(folder, f"part{i}")
        chunk.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(src_paths, landing, upto):
    """Moves the first ``upto`` written chunks into the landing folder as the stream's new files."""
    for i, p in enumerate(src_paths[:upto]):
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                target = os.path.join(landing, f"chunk{i}-{f}")
                if not os.path.exists(target):
                    os.link(os.path.join(p, f), target)


def test_status_counts_restart_equals_batch(spark, sf001, scratch):
    logs = spark.read.parquet(f"{sf001}/web_logs.parquet")
    chunks = _split_into_files(logs, os.path.join(scratch, "chunks"), 4)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    ckpt, result = os.path.join(scratch, "ckpt"), os.path.join(scratch, "result")
    _stage(chunks, landing, 2)
    first = run_status_counts(spark, landing, ckpt, result, max_files_per_trigger=1)
    assert sum(r["lines"] for r in first.collect()) < logs.count()
    _stage(chunks, landing, 4)
    final = run_status_counts(spark, landing, ckpt, result, max_files_per_trigger=1)
    again = run_status_counts(spark, landing, ckpt, result)
    batch = {r["status"]: r["count"] for r in logs.groupBy("status").count().collect()}
    assert {r["status"]: r["lines"] for r in final.collect()} == batch
    assert {r["status"]: r["lines"] for r in again.collect()} == batch


def test_event_stream_restart_equals_batch(spark, sf001, scratch):
    events = spark.read.parquet(f"{sf001}/shop_events.parquet")
    chunks = _split_into_files(events, os.path.join(scratch, "chunks"), 3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    ckpt, result = os.path.join(scratch, "ckpt"), os.path.join(scratch, "result")
    _stage(chunks, landing, 1)
    run_event_type_stream(spark, landing, ckpt, result)
    _stage(chunks, landing, 3)
    final = {r["event_type"]: (r["cnt"], r["avg"]) for r in run_event_type_stream(spark, landing, ckpt, result).collect()}
    batch = {r["event_type"]: (r["cnt"], r["avg"]) for r in event_type_aggregate(events).collect()}
    assert final.keys() == batch.keys()
    for k in batch:
        assert final[k][0] == batch[k][0]
        assert abs(final[k][1] - batch[k][1]) <= 1e-9 * abs(batch[k][1])


def test_orders_stream_lands_each_line_once(spark, sf001, scratch):
    raw = spark.read.parquet(f"{sf001}/raw_orders.parquet")
    rules = fit_cleaning_rules(parse_order_lines(raw).select("category", "unit_price", "quantity")).checkpoint()
    chunks = _split_into_files(raw, os.path.join(scratch, "chunks"), 3)
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "out")
    _stage(chunks, landing, 2)
    run_orders_stream_clean(spark, landing, rules, ckpt, out)
    _stage(chunks, landing, 3)
    streamed = run_orders_stream_clean(spark, landing, rules, ckpt, out)
    batch = apply_cleaning_rules(raw, rules).select(*CLEAN_COLUMNS)
    assert streamed.count() == raw.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_stream_reads_tables_stored_as_folders(spark, sf0001, scratch):
    table = "web_logs"
    rows = spark.read.parquet(f"{sf0001}/{table}.parquet")
    rows.repartition(3).write.parquet(f"{scratch}/{table}.parquet")
    got = stream_status_counts(spark, scratch)
    assert {r["status"]: r["lines"] for r in got.collect()} == {
        r["status"]: r["count"] for r in rows.groupBy("status").count().collect()
    }
