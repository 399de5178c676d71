"""CSV readers for exported files: all-text logs and typed exports with a byte-order mark."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# The byte-order mark U+FEFF that some exports put before the header.
BOM = "\ufeff"


def files_by_line_breaks(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """The CSV files under ``path`` without and with line breaks inside quoted values.

    A line of a file without such breaks holds an even number of quotes, as quotes inside a
    value are doubled. One pass over the lines, read by as many tasks as the size calls for.
    """
    odd = (F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))) % 2 == 1
    lines = spark.read.text(path).select(F.col("_metadata.file_path").alias("file"), odd.alias("odd"))
    found = lines.groupBy("file").agg(F.bool_or("odd").alias("odd")).withColumn(
        "file", F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    ).orderBy("file").collect()
    return [r.file for r in found if not r.odd], [r.file for r in found if r.odd]


# Stands for a quoted empty value while a CSV is read.
_EMPTY = "\x01\x02"


def read_text_csv(spark: SparkSession, path: str, columns: list[str], keep_empty: bool = False) -> DataFrame:
    """The named columns of a headed CSV, in any order there, every field kept as text.

    Quoted values may hold line breaks. Only files that have such values are read whole by
    one task each; all others are split like any text. Empty fields are null; with
    ``keep_empty``, quoted ones are empty text.
    """
    plain, broken = files_by_line_breaks(spark, path)
    empty = {"emptyValue": _EMPTY} if keep_empty else {}
    parts = [
        strip_bom_names(spark.read.options(header="true", escape='"', multiLine=str(whole).lower(), **empty).csv(files)).select(*columns)
        for files, whole in ((plain, False), (broken, True)) if files
    ]
    if not parts:
        return spark.createDataFrame([], StructType([StructField(c, StringType()) for c in columns]))
    found = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])
    return found.replace(_EMPTY, "") if keep_empty else found


def read_typed_csv(spark: SparkSession, path: str, types: Mapping[str, str]) -> DataFrame:
    """A headed CSV with columns of known types. An unquoted empty field is null, a quoted one empty text."""
    text = read_text_csv(spark, path, list(types), keep_empty=True)
    return text.select(*(F.col(c) if t == "string" else F.col(c).cast(t).alias(c) for c, t in types.items()))


def strip_bom_names(df: DataFrame) -> DataFrame:
    """Removes a byte-order mark left at the start of column names."""
    return df.select(*[F.col(f"`{c}`").alias(c.lstrip(BOM)) for c in df.columns])


def read_csv_export(spark: SparkSession, path: str, infer_types: bool = True) -> DataFrame:
    """A UTF-8 CSV export with a header, possibly starting with a byte-order mark.

    Types are inferred from the data when asked (one extra pass); the first column keeps
    its plain name whether or not the reader left the mark on it.
    """
    reader = spark.read.options(header="true", escape='"', encoding="UTF-8", inferSchema=str(infer_types).lower())
    return strip_bom_names(reader.csv(path))


def read_csv_null_tokens(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV read as text, missing-value tokens turned into null, and each column
    typed from all its values (see ``ledgerline.functions.tokens``)."""
    from ledgerline.functions.tokens import read_with_null_tokens

    return read_with_null_tokens(spark.read.options(header="true", escape='"').csv(path))


def column_profile(df: DataFrame) -> DataFrame:
    """``position, column_name, non_null`` of every column, in one aggregate."""
    one = df.agg(*[F.count(F.col(f"`{c}`")).alias(f"_n{i}") for i, c in enumerate(df.columns)])
    return one.select(F.inline(F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(c).alias("column_name"), F.col(f"_n{i}").alias("non_null"))
        for i, c in enumerate(df.columns)
    ])))
