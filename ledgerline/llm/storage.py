"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerline.session import run_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as Parquet into a fresh folder and returns it read back.

    Cuts lineage like a checkpoint but keeps columns compressed, which matters for tables
    with several rows per document. A lost executor rereads the files.
    """
    path = run_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
