"""Log reports on built logs and weather flattening against the raw JSON."""

import json
import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from ledgerline.plans.logs import LOG_SCHEMA, error_rate_of, log_counts_of, log_report_of
from ledgerline.plans.weather import flatten_hours, parse_payloads


def test_empty_log(spark):
    empty = spark.createDataFrame([], LOG_SCHEMA)
    r = error_rate_of(empty).collect()[0]
    assert (r["total"], r["errors_5xx"], r["error_rate_pct"]) == (0, 0, None)
    rows = log_report_of(empty).collect()
    assert [(x["section"], x["value"]) for x in rows if x["section"] == "total"] == [("total", 0.0)]


def test_report_reads_the_log_once(spark, tmp_path):
    # Made up for the test: 40 paths of which some tie, one client with most requests, odd statuses.
    rows = [
        (f"2025-01-01 {i % 24:02d}:00:00", f"10.0.0.{i % 7 if i % 3 else 1}", f"/{i * i % 40}", ["200", "503", None, "5", " 500"][i % 5])
        for i in range(600)
    ] + [(None, None, None, None)] * 90
    spark.createDataFrame(rows, LOG_SCHEMA).write.parquet(str(tmp_path / "log"))
    report = log_report_of(spark.read.parquet(str(tmp_path / "log")))
    got = {(r.section, r.rank, r.item): r.value for r in report.collect()}
    want = {("total", None, None): 690.0, ("error_rate_5xx", None, None): 100.0 * 240 / 690}
    want |= {("hour", None, f"{h:02d}"): 25.0 for h in range(24)}
    for section, field in [("top_path", 2), ("top_ip", 1)]:
        ranked = sorted(Counter(r[field] for r in rows if r[field]).items(), key=lambda x: (-x[1], x[0]))
        want |= {(section, k, item): float(n) for k, (item, n) in enumerate(ranked[:5], 1)}
    assert got == want
    plan = report._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1 and "WindowGroupLimit" in report._jdf.queryExecution().executedPlan().toString()


def test_log_counts_sum_to_total(spark):
    # Made up for the test: log lines with odd statuses, repeats and missing fields.
    rows = [
        ("2025-01-01 10:00:00", "10.0.0.1", "/a", "200"),
        ("2025-01-01 10:00:00", "10.0.0.1", "/a", "200"),
        ("2025-01-01T11:00:00", None, "/A", " 503"),
        ("2025-01-01 11:59:59.1+09:00", "fd00::1", "/a/", "500"),
        (None, "10.0.0.2", "/b", None),
        ("-", "10.0.0.2", "/b", ""),
    ]
    logs = spark.createDataFrame(rows, LOG_SCHEMA)
    counts = log_counts_of(logs).collect()
    total = [r["lines"] for r in counts if r["dimension"] == "total"][0]
    assert total == 6
    for dim in ["status", "path", "ip", "hour"]:
        assert sum(r["lines"] for r in counts if r["dimension"] == dim) == total
    hours = {r["value"]: r["lines"] for r in counts if r["dimension"] == "hour"}
    assert hours == {"10": 2, "11": 2, None: 2}
    rate = error_rate_of(logs).collect()[0]
    assert rate["errors_5xx"] == 1


def test_weather_rows_match_json(spark, sf001):
    payloads = spark.read.parquet(f"{sf001}/weather_payloads.parquet")
    got = flatten_hours(parse_payloads(payloads)).collect()
    con = duckdb.connect()
    src = con.sql(f"SELECT payload_id, forecast_json FROM read_parquet('{os.path.join(sf001, 'weather_payloads.parquet')}')").fetchall()
    expected = {}
    for pid, fj in src:
        try:
            fc = json.loads(fj)
        except ValueError:
            continue
        hourly = fc.get("hourly") or {}
        temps = hourly.get("temperature_2m") or []
        probs = hourly.get("precipitation_probability") or []
        for i, t in enumerate(hourly.get("time") or []):
            expected[(pid, t)] = (temps[i] if i < len(temps) else None, probs[i] if i < len(probs) else None)
    got_map = {(r["payload_id"], r["forecast_time"].strftime("%Y-%m-%dT%H:%M")): (r["temperature_c"], r["precipitation_probability"]) for r in got}
    assert got_map == expected
    skipped = parse_payloads(payloads).where(F.col("skip_reason").isNotNull()).count()
    assert skipped == len(src) - len({p for p, _ in expected})


def test_latest_forecast_wins(spark):
    import datetime as dt

    from ledgerline.plans.weather import latest_forecasts

    t = dt.datetime(2025, 1, 1, 5, 0)
    hours = spark.createDataFrame(
        [(1, 7, t, 10.0, 20), (2, 7, t, 12.0, 60), (3, 8, t, 1.0, 0)],
        "payload_id long, location_id long, forecast_time timestamp_ntz, temperature_c double, precipitation_probability int",
    )
    payloads = spark.createDataFrame(
        [(1, dt.datetime(2025, 1, 1)), (2, dt.datetime(2025, 1, 2)), (3, dt.datetime(2025, 1, 1))],
        "payload_id long, collected_at timestamp",
    )
    got = {r["location_id"]: (r["temperature_c"], r["precipitation_probability"]) for r in latest_forecasts(hours, payloads).collect()}
    assert got == {7: (12.0, 60), 8: (1.0, 0)}


def test_forecast_times_ignore_session_zone(spark):
    import datetime as dt

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        # Made up for the test: one payload whose first hour falls in a daylight-saving gap.
        payload = '{"hourly": {"time": ["2025-03-09T02:30", "2025-03-09T03:00"], "temperature_2m": [1.0, null], "precipitation_probability": [5]}}'
        df = spark.createDataFrame([(1, 1, '{"name": "a"}', None, payload)],
                                   "payload_id long, location_id long, country_json string, ip_json string, forecast_json string")
        rows = flatten_hours(parse_payloads(df)).orderBy("forecast_time").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert [r["forecast_time"] for r in rows] == [dt.datetime(2025, 3, 9, 2, 30), dt.datetime(2025, 3, 9, 3, 0)]
    assert [(r["temperature_c"], r["precipitation_probability"]) for r in rows] == [(1.0, 5), (None, None)]
