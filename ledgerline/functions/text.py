"""String column functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any kind: ASCII controls such as tab and newline,
# and Unicode space separators such as U+00A0 and U+3000.
_EDGE_SPACE = r"^[\s\p{Z}\x{FEFF}]+|[\s\p{Z}\x{FEFF}]+$"


def strip_space(c: Column) -> Column:
    """Removes surrounding white space, including tabs and Unicode spaces.

    ``trim`` only removes the ASCII space, so a regular expression is used instead.
    """
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_text(c: Column) -> Column:
    """Surrounding white space removed, then lower case. Idempotent; null stays null."""
    return F.lower(strip_space(c))


def hour_from_text(ts_text: Column) -> Column:
    """Characters 12-13 of a timestamp text, without parsing or zone conversion.

    ``2025-03-04T10:11:12`` and ``2025-03-04 10:11:12.345+09:00`` both give ``10``.
    Null, or text shorter than 13 characters, gives null.
    """
    return F.when(F.length(ts_text) >= 13, F.substring(ts_text, 12, 2))


def starts_with_char(c: Column, prefix: str) -> Column:
    """True when the text starts with ``prefix`` exactly (no trimming); false for null."""
    return F.coalesce(c.startswith(prefix), F.lit(False))
