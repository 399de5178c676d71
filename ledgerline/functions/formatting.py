"""Display formatting of report figures."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def thousands(value: Column) -> Column:
    """A whole number with a comma every three digits and a leading minus for negatives."""
    v = value.cast("long")
    digits = F.format_number(F.abs(v), 0)
    return F.when(v < 0, F.concat(F.lit("-"), digits)).otherwise(digits)


def local_time_text(ts: Column) -> Column:
    """Timestamp as ``YYYY-MM-DD HH:MM:SS``."""
    return F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
