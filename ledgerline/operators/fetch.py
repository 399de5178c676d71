"""Key enrichment from an external source with retries, run inside Spark tasks.

Each task takes a partition of keys and calls a user-supplied fetcher with bounded
concurrency (a thread pool per task), retrying failures with exponential backoff. The
partition count times the per-task concurrency bounds the load on the source. Tasks
can be rerun after an executor loss, so fetchers must be idempotent reads.
"""

from __future__ import annotations

import concurrent.futures
import json
import queue
import threading
import time
from collections.abc import Callable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame

FETCH_SCHEMA = "key long, ok boolean, attempts int, payload string, error string"

# A fetcher takes a key row (a dict of the key table's columns) and the attempt number
# (1-based) and returns a JSON-serializable payload, or raises on failure.
Fetcher = Callable[[dict, int], Any]


def backoff_delays(max_attempts: int = 3, base_delay: float = 0.05) -> list[float]:
    """Waits before attempts 2..max_attempts: base * 2^(attempt - 1)."""
    return [base_delay * 2 ** (a - 1) for a in range(1, max_attempts)]


def call_within(call: Callable[[], object], timeout: float | None) -> object:
    """The result of ``call``, or TimeoutError after ``timeout`` seconds.

    A call that hangs is left behind in a daemon thread, so it blocks neither its task nor
    the end of the process.
    """
    if timeout is None:
        return call()
    done: queue.SimpleQueue = queue.SimpleQueue()

    def run() -> None:
        try:
            done.put((call(), None))
        except Exception as exc:
            done.put((None, exc))

    threading.Thread(target=run, daemon=True).start()
    try:
        result, error = done.get(timeout=timeout)
    except queue.Empty:
        raise TimeoutError(f"no answer within {timeout} s") from None
    if error is not None:
        raise error
    return result


def fetch_one(row: dict, key_col: str, fetcher: Fetcher, max_attempts: int, base_delay: float, timeout: float | None) -> dict:
    """Calls ``fetcher`` until it succeeds or ``max_attempts`` are used; never raises."""
    key = int(row[key_col])
    delays = backoff_delays(max_attempts, base_delay)
    last_error = None
    for attempt in range(1, max_attempts + 1):
        try:
            payload = call_within(lambda: fetcher(row, attempt), timeout)
            return {"key": key, "ok": True, "attempts": attempt, "payload": json.dumps(payload), "error": None}
        except Exception as exc:  # every failure is retried, then reported
            last_error = f"{type(exc).__name__}: {exc}"
            if attempt < max_attempts:
                time.sleep(delays[attempt - 1])
    return {"key": key, "ok": False, "attempts": max_attempts, "payload": None, "error": last_error}


def fetch_with_retry(
    keys: DataFrame,
    key_col: str,
    fetcher: Fetcher,
    max_attempts: int = 3,
    base_delay: float = 0.05,
    timeout: float | None = None,
    concurrency: int = 10,
    partitions: int | None = None,
) -> DataFrame:
    """One row per key: ``key, ok, attempts, payload, error``.

    A failing key never fails the batch: after the last attempt it is returned with
    ``ok = false`` and its last error, ready to be split off as a dead letter.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        with concurrent.futures.ThreadPoolExecutor(max_workers=concurrency) as pool:
            for batch in batches:
                rows = batch.to_dict("records")
                results = list(pool.map(lambda r: fetch_one(r, key_col, fetcher, max_attempts, base_delay, timeout), rows))
                yield pd.DataFrame(results, columns=["key", "ok", "attempts", "payload", "error"])

    # Keys are dealt round-robin over the task slots (or the given partition count), an
    # explicit count that adaptive execution keeps, so the per-task concurrency
    # multiplies across the cluster however few bytes the key table has.
    src = keys.repartition(partitions or keys.sparkSession.sparkContext.defaultParallelism)
    return src.mapInPandas(run, FETCH_SCHEMA)
