"""The fixed split between rows a classifier may learn from and held-out rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """True for the third of all documents that no classifier here learns from.

    The share is picked by the CRC-32 of the id as text, so it does not depend on the
    order or the number of rows. A null id counts as held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(True))
