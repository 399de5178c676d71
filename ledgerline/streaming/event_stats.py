"""Purchase and refund statistics kept up to date while events stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.plans.events import event_type_aggregate
from ledgerline.session import run_dir, stream_location
from ledgerline.streaming.runner import complete_result_sink, latest_complete_result, run_available, seed_result


def run_event_type_stream(
    spark: SparkSession,
    source: str,
    checkpoint: str,
    result: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """Streams the event files under ``source`` into running counts and means.

    No watermark is set, so late rows are never dropped; the state is one count, sum and
    value count per reported type. The complete result of each trigger is stored under
    ``result`` (the newest is returned), and restarts continue from the checkpoint.
    """
    schema = spark.read.option("pathGlobFilter", file_glob or "*").parquet(source).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    events = reader.parquet(source)
    stats = event_type_aggregate(events)
    seed_result(spark, result, stats.schema)
    writer = (
        stats.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(complete_result_sink(result))
    )
    run_available(writer)
    return latest_complete_result(spark, result).select("event_type", "cnt", "avg").orderBy(F.col("cnt").desc(), "event_type")


def event_type_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchase and refund counts and mean amounts from a checkpointed stream."""
    work = run_dir(spark, "event_type_stream")
    source, file_glob = stream_location(spark, tables_dir, "shop_events")
    return run_event_type_stream(spark, source, f"{work}/checkpoint", f"{work}/result", file_glob=file_glob)


# The stream's final result equals this batch aggregate.
EVENT_TYPE_STREAM_SQL = """
SELECT event_type, COUNT(event_id) AS cnt, AVG(CASE WHEN NOT isnan(amount) THEN amount END) AS avg
FROM shop_events WHERE event_type IN ('purchase', 'refund') GROUP BY event_type ORDER BY cnt DESC, event_type
"""
