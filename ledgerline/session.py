"""Session-level helpers: the shared work folder and table loading."""

from __future__ import annotations

import contextlib
import math
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables.

    It is read from the session (``spark.checkpoint.dir``); a job that needs to cut
    lineage or write intermediate tables refuses to run without one, because a
    machine-local temporary folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def output_dir(spark: SparkSession, job: str) -> str:
    """Stable output folder of a job under the shared folder.

    ``ledgerline.output.dir`` overrides the location. Append-only tables (report
    snapshots) live here; everything else a job writes goes to a fresh ``run_dir``, so no
    job ever overwrites or removes an earlier output.
    """
    base = spark.conf.get("ledgerline.output.dir", None) or f"{shared_dir(spark)}/outputs"
    return f"{base.rstrip('/')}/{job}"


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job (for example a stream's checkpoint)."""
    return f"{output_dir(spark, job)}/run-{uuid.uuid4().hex}"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Reads table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def file_system(spark: SparkSession, path: str):
    """The file system that holds ``path``, and the path as an object of it."""
    found = spark._jvm.org.apache.hadoop.fs.Path(path)
    return found.getFileSystem(spark._jsc.hadoopConfiguration()), found


def stream_location(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str | None]:
    """Where a stream finds table ``name``: a folder, and a filter on file names if needed.

    A table stored as a folder of part files is streamed from that folder. A single file is
    streamed from the folder around it, which holds other tables too.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    files, table = file_system(spark, path)
    return (path, None) if files.getFileStatus(table).isDirectory() else (tables_dir, f"{name}.parquet")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materializes ``df`` in the shared checkpoint folder and cuts its lineage.

    Used where a plan reads the same intermediate result several times and the result
    must stay identical between reads, and so that a lost executor recomputes from the
    checkpoint rather than from the source.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin repartitions ``df`` when it has fewer partitions than the cluster has
    task slots.

    Small inputs with expensive per-row work (JSON parsing and validation) otherwise run
    in a single task; inputs that already span enough splits are left unshuffled.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < slots:
        return df.repartition(slots)
    return df


def dealt(df: DataFrame, rows: int, least: int, most: int) -> DataFrame:
    """Deals the ``rows`` rows of ``df`` round-robin for work that is expensive per row.

    Every task slot gets rows as long as a task has ``least`` of them, and no task has more
    than ``most``. Tables of few bytes are otherwise read in one task, however many rows they
    have. Small tables stay as they are.
    """
    slots = df.sparkSession.sparkContext.defaultParallelism
    parts = min(math.ceil(rows / least), max(slots, math.ceil(rows / most)))
    return df.repartition(parts) if parts > 1 else df


@contextlib.contextmanager
def reused(df: DataFrame):
    """Keeps ``df`` (memory, spilling to disk) for the actions run inside the block.

    For deterministic intermediates read more than once, such as parsed and cleaned
    lines feeding a summary, a pivot and an audit. Cached blocks lost with an executor
    are recomputed from the lineage, so a job survives the loss; leaving the block
    releases the cache, so long sessions do not accumulate cached tables.
    """
    from pyspark import StorageLevel

    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        yield kept
    finally:
        kept.unpersist()


def run_concurrently(actions) -> None:
    """Runs independent Spark actions (callables) from driver threads at once.

    Small output jobs of one run (summaries, audits) then share the cluster instead of
    queueing one after another; the first failure is raised after all finish.
    """
    import concurrent.futures

    actions = list(actions)
    with concurrent.futures.ThreadPoolExecutor(max_workers=max(1, len(actions))) as pool:
        futures = [pool.submit(a) for a in actions]
    for f in futures:
        f.result()
