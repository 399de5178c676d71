"""Results that replace earlier ones in a fixed place, seen by readers only when complete.

Each version of a set of tables lies in a folder of its own. A version counts from the moment
its number is entered under ``versions``, after all its tables are written and counted. A run
that fails before that leaves the earlier version in place, and a reader in the middle of a
query keeps the version it began with. Two runs can't both enter the same number, so neither
can undo the other's work unnoticed.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerline.session import file_system


class ConflictError(RuntimeError):
    """Another run published meanwhile; the caller should start again from its result."""


@dataclass(frozen=True)
class Published:
    spark: SparkSession
    place: str

    def _numbers(self) -> list[tuple[int, bool]]:
        """All version numbers, and whether they are complete."""
        files, folder = file_system(self.spark, f"{self.place}/versions")
        if not files.exists(folder):
            return []
        return sorted((int(f.getPath().getName()), f.getLen() > 0) for f in files.listStatus(folder) if f.getPath().getName().isdigit())

    def latest(self) -> int | None:
        """The number of the newest complete version."""
        return max((number for number, complete in self._numbers() if complete), default=None)

    def read(self, table: str, version: int | None = None) -> DataFrame:
        """A table of the newest complete version, or of an earlier one."""
        version = self.latest() if version is None else version
        if version is None:
            raise FileNotFoundError(f"nothing has been published in {self.place}")
        files, entry = file_system(self.spark, f"{self.place}/versions/{version:09d}")
        stream = files.open(entry)
        try:
            folder = stream.readUTF()
        finally:
            stream.close()
        return self.spark.read.parquet(f"{self.place}/{folder}/{table}")

    def publish(self, tables: Mapping[str, DataFrame], replacing: int | None = None) -> int:
        """Writes all tables as one version and returns its number.

        ``replacing`` is the version that the tables were made from, None for the first. If
        another one is the newest by now, nothing is published and ConflictError is raised.
        """
        folder = f"run-{uuid.uuid4().hex}"
        for name, table in tables.items():
            seen = Observation()
            table.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(f"{self.place}/{folder}/{name}")
            stored = self.spark.read.schema(table.schema).parquet(f"{self.place}/{folder}/{name}").count()
            if stored != seen.get["rows"]:
                raise RuntimeError(f"{name}: wrote {seen.get['rows']} rows, read back {stored}")
        if self.latest() != replacing:
            raise ConflictError(f"{self.place} has version {self.latest()}, expected {replacing}")
        number = max((n for n, _ in self._numbers()), default=0) + 1
        files, entry = file_system(self.spark, f"{self.place}/versions/{number:09d}")
        try:
            stream = files.create(entry, False)
        except Py4JJavaError as error:
            if files.exists(entry):
                raise ConflictError(f"version {number} of {self.place} was published meanwhile") from error
            raise
        stream.writeUTF(folder)
        stream.close()
        return number
