"""Missing-value tokens in text exports and type inference over all values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.functions.parse import DECIMAL_PATTERN, INTEGER_PATTERN

# Exact texts read as missing values (case and spaces matter).
NULL_TOKENS = ["", " ", "NA", "N/A", "null"]


def tokens_to_null(c: Column) -> Column:
    """Null for the exact missing-value tokens, the text otherwise."""
    return F.when(~c.isin(NULL_TOKENS), c)


def with_null_tokens(df: DataFrame) -> DataFrame:
    """Every text column with missing-value tokens turned into null."""
    return df.select(*[
        tokens_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, StringType) else F.col(f.name)
        for f in df.schema.fields
    ])


def infer_text_types(df: DataFrame) -> dict[str, str]:
    """Type of each text column inferred from all its non-null values.

    'bigint' when every value is an optional sign and digits, 'double' when every value
    is a decimal number, else 'string'. One aggregate counts the values breaking each
    pattern; only that one row reaches the driver.
    """
    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    if not text_cols:
        return {}
    aggs = []
    for c in text_cols:
        v = F.col(c)
        aggs += [
            F.count(v).alias(f"{c}__n"),
            F.count(F.when(v.isNotNull() & ~v.rlike(INTEGER_PATTERN), 1)).alias(f"{c}__not_int"),
            F.count(F.when(v.isNotNull() & ~v.rlike(DECIMAL_PATTERN), 1)).alias(f"{c}__not_dec"),
        ]
    row = df.agg(*aggs).collect()[0]
    out = {}
    for c in text_cols:
        if row[f"{c}__n"] == 0:
            out[c] = "string"
        elif row[f"{c}__not_int"] == 0:
            out[c] = "bigint"
        elif row[f"{c}__not_dec"] == 0:
            out[c] = "double"
        else:
            out[c] = "string"
    return out


def read_with_null_tokens(df: DataFrame) -> DataFrame:
    """Null tokens as null, then each text column cast to its inferred type."""
    tokened = with_null_tokens(df)
    types = infer_text_types(tokened)
    return tokened.select(*[
        F.col(f.name).cast(types[f.name]).alias(f.name) if f.name in types else F.col(f.name)
        for f in tokened.schema.fields
    ])


