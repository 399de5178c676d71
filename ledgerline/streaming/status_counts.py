"""Running request counts per status over access-log rows read as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.logs import LOG_SCHEMA
from ledgerline.session import run_dir, stream_location
from ledgerline.streaming.runner import complete_result_sink, latest_complete_result, run_available, seed_result


def status_counts(logs: DataFrame) -> DataFrame:
    """``status, lines`` over exact status text; null status is its own row."""
    return logs.groupBy("status").agg(F.count(F.lit(1)).alias("lines"))


def run_status_counts(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    result: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Processes the log files under ``source`` (those matching ``file_glob``) that are new
    since the checkpoint.

    The running counts live in the checkpointed state store (one entry per status), so a
    stop and restart continues without recounting or losing rows. After each trigger the
    complete result is stored under ``result``; the newest one is returned.
    """
    reader = spark.readStream.schema(LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    logs = reader.parquet(source).select("timestamp", "ip", "path", "status")
    counts = status_counts(logs)
    seed_result(spark, result, counts.schema)
    writer = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(complete_result_sink(result))
    )
    run_available(writer)
    return latest_complete_result(spark, result).select("status", "lines")


def stream_status_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Status counts of the access log, computed by a checkpointed streaming query."""
    work = run_dir(spark, "stream_status_counts")
    source, file_glob = stream_location(spark, tables_dir, "web_logs")
    return run_status_counts(spark, source, f"{work}/checkpoint", f"{work}/result", file_glob=file_glob)


# The stream's final result equals this batch count.
STREAM_STATUS_COUNTS_SQL = "SELECT status, COUNT(*) AS lines FROM web_logs GROUP BY status"
