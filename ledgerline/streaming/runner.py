"""Running a streaming query to completion and keeping its complete results."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType


def complete_result_sink(path: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` sink keeping each trigger's complete result in a new folder.

    Results land in ``<path>/batch=<id>/attempt=<unique>``: nothing is overwritten or
    removed, and a batch replayed after a failure only adds another attempt holding the
    same rows. :func:`latest_complete_result` reads the newest one.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.parquet(f"{path}/batch={batch_id}/attempt=a{uuid.uuid4().hex}")

    return write


def seed_result(spark: SparkSession, path: str, schema: StructType) -> None:
    """Stores an empty result as batch -1, so a stream without input still has one."""
    spark.createDataFrame([], schema).write.parquet(f"{path}/batch=-1/attempt=a{uuid.uuid4().hex}")


def latest_complete_result(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest batch's first finished attempt.

    An attempt cut off by a failure has no ``_SUCCESS`` file and is never read.
    """
    pattern = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/batch=*/attempt=*/_SUCCESS")
    done = pattern.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(pattern)
    stored = spark.read.option("basePath", path).parquet(*[f.getPath().getParent().toString() for f in done])
    newest = stored.select("batch", "attempt").distinct().orderBy(F.col("batch").desc(), F.col("attempt")).limit(1)
    return stored.join(F.broadcast(newest), ["batch", "attempt"]).drop("batch", "attempt")


def run_available(writer: DataStreamWriter, max_seconds: float | None = None) -> None:
    """Starts the query with an available-now trigger and waits until it has processed
    every file present at start (in as many micro-batches as its rate limits give)."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination(max_seconds)
    finally:
        if query.isActive:
            query.stop()
    if query.exception() is not None:
        raise query.exception()
