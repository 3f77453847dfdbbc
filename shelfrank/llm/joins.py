"""Joins of whole texts with lists of ids.

A list that is proven small travels to the texts by broadcast, so the texts are not
shuffled. A longer one is joined by a shuffle; the rows are the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows of a few integers each that may be broadcast: tens of megabytes at most.
BROADCAST_ROWS = 1_000_000


def near(rows: DataFrame) -> DataFrame:
    """``rows``, marked for broadcast if a count shows that they are few. Pass stored rows."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows


def without(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """``documents`` less the rows whose doc_id is in ``ids(doc_id)``."""
    gone = near(ids.select("doc_id").distinct().checkpoint())
    return documents.join(gone, "doc_id", "left_anti").select(documents.columns)
