"""Joins against small lookup tables whose keys can be hot.

A lookup keyed by a category, a term or a file name meets rows where one key may
hold a third of the data; a sort-merge join would send all of them to one task.
Broadcasting the lookup avoids that, but only when its size is known to be
small: the lookup is materialized once in the checkpoint folder, its rows and
bytes are measured, and it is broadcast only within the limits. Beyond them the
join stays a shuffle join, which adaptive execution splits when a key is skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from pledgeflow.session import cut_lineage

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def bounded(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS, max_bytes: int = MAX_BROADCAST_BYTES) -> DataFrame:
    """``small``, materialized, marked for broadcast when its measured size is within the limits."""
    small = cut_lineage(small)
    text = [f.name for f in small.schema.fields if isinstance(f.dataType, StringType)]
    # Strings dominate the size; other columns are counted at 8 bytes each.
    width = F.lit(8 * (len(small.columns) - len(text)))
    for c in text:
        width = width + F.coalesce(F.octet_length(F.col(c)), F.lit(0))
    stats = small.agg(F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum(width), F.lit(0)).alias("bytes")).first()
    if stats["rows"] <= max_rows and stats["bytes"] <= max_bytes:
        return F.broadcast(small)
    return small
