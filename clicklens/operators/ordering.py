"""Previous values in session order, safe for sessions of any size.

A plain ``lag`` over ``Window.partitionBy(session)`` sends each session to a
single task; a crawler session holding a third of all rows would then be
sorted and scanned by one core. Here sessions are cut into pieces by the
hour, so a session that lasts for weeks is spread over many tasks. Lags are
taken inside each piece, and the first rows of a piece take their missing
predecessors from the ends of the pieces before it, a table of one row per
session and hour. Pieces follow from the data alone, so the result is that of
the plain window whatever the partitioning.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

MAX_DEPTH = 2
PIECE_SECONDS = 3600


def session_lags(rows: DataFrame, value: str = "page_id", depth: int = 1, session: str = "session_id",
                 order: Sequence[str] = ("action_time", "page_id"), piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """``rows`` with ``lag_1`` .. ``lag_<depth>``: the ``value`` of the rows 1..depth before, in session order.

    Rows must have a session, a value and order columns that are not NULL;
    the first order column is a timestamp. Rows equal in all order columns
    follow each other by value.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"depth must be between 1 and {MAX_DEPTH}")
    order = [*order, *([] if value in order else [value])]
    piece = F.floor(F.unix_seconds(order[0]) / F.lit(piece_seconds)).alias("_piece")
    w = Window.partitionBy(session, "_piece").orderBy(*order)
    local = rows.select("*", piece).select(
        "*", F.lag(value, 1).over(w).alias("_l1"), F.lag(value, 2).over(w).alias("_l2"),
        F.lead(F.lit(1)).over(w).isNull().alias("_last"))
    ends = local.where("_last").select(session, "_piece", F.struct(F.col(value).alias("v1"), F.col("_l1").alias("v2")).alias("t"))
    # At most one row for each hour of a session.
    pieces = Window.partitionBy(session).orderBy("_piece")
    context = ends.select(session, "_piece", F.lag("t", 1).over(pieces).alias("p1"), F.lag("t", 2).over(pieces).alias("p2"))
    joined = local.join(context, [session, "_piece"])
    before = F.col("p1.v1")
    second = F.coalesce(F.col("p1.v2"), F.col("p2.v1"))
    out = [F.coalesce("_l1", before).alias("lag_1")]
    if depth >= 2:
        out.append(F.when(F.col("_l1").isNull(), second).otherwise(F.coalesce("_l2", before)).alias("lag_2"))
    return joined.select(*rows.columns, *out)
