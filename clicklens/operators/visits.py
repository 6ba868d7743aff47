"""How users come back, what their searches lead to, and where their visits begin and end."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PAUSE_SECONDS = 30 * 60
PIECE_SECONDS = 6 * 3600


def monthly_user_retention(actions: DataFrame) -> DataFrame:
    """Per month of first visit and month since: users of that cohort, those active, and their share."""
    active = actions.where(F.col("user_id").isNotNull() & F.col("date").isNotNull()).select(
        "user_id", F.trunc("date", "month").alias("month")).distinct()
    # A user has at most one row a month, and a cohort one row for each month since.
    first = F.min("month").over(Window.partitionBy("user_id"))
    later = F.months_between("month", "cohort_month").cast("int")
    counts = active.withColumn("cohort_month", first).groupBy("cohort_month", later.alias("months_later")).agg(
        F.count(F.lit(1)).alias("active_users"))
    whole = F.max(F.when(F.col("months_later") == 0, F.col("active_users"))).over(Window.partitionBy("cohort_month"))
    return counts.withColumn("cohort_users", whole).select(
        "cohort_month", "months_later", "cohort_users", "active_users",
        (F.col("active_users") / F.col("cohort_users")).alias("retention"))


def keyword_conversion(actions: DataFrame) -> DataFrame:
    """Per search keyword, its sessions and how many of them clicked, ordered and paid from that search on.

    A session did so after its first search if its last click, order or
    payment isn't earlier, so one row per session and one per search are
    enough and no session's rows are gathered.
    """
    rows = actions.where(F.col("session_id").isNotNull() & F.col("action_time").isNotNull())
    searches = rows.where(F.col("search_keyword").isNotNull()).groupBy(
        F.lower("search_keyword").alias("keyword"), "session_id").agg(F.min("action_time").alias("searched"))

    def last(condition: F.Column) -> F.Column:
        return F.max(F.when(condition, F.col("action_time")))

    outcomes = rows.groupBy("session_id").agg(
        last(F.col("click_category_id").isNotNull()).alias("clicked"),
        last(F.size("order_category_ids") > 0).alias("ordered"),
        last(F.size("pay_category_ids") > 0).alias("paid"))
    joined = searches.join(outcomes, "session_id")
    counts = joined.groupBy("keyword").agg(F.count(F.lit(1)).alias("sessions"), *[
        F.count_if(F.col(c) >= F.col("searched")).alias(c) for c in ("clicked", "ordered", "paid")])
    return counts.withColumn("pay_rate", F.col("paid") / F.col("sessions"))


def _runs(rows: DataFrame, keys: list[str], pause_seconds: int) -> DataFrame:
    """Number the runs of ``rows(start_time, end_time)`` within ``keys``: a longer pause starts a new one."""
    w = Window.partitionBy(*keys).orderBy("start_time", "end_time")
    pause = F.unix_micros("start_time") - F.unix_micros(F.lag("end_time").over(w))
    return rows.withColumn("_new", F.when(pause <= pause_seconds * 1_000_000, 0).otherwise(1)).withColumn(
        "session_number", F.sum("_new").over(w))


def rebuild_sessions(events: DataFrame, pause_seconds: int = PAUSE_SECONDS) -> DataFrame:
    """Each shopper's visits, split at pauses longer than ``pause_seconds``, whatever the recorded session ids.

    Events are first joined into runs within pieces of a few hours, so a
    shopper who holds a large part of all events is spread over many tasks.
    Few runs are left to be joined across pieces.
    """
    piece = F.floor(F.unix_seconds("event_time") / PIECE_SECONDS)
    measures = [F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"),
                F.sum("events").alias("events"), F.sum("purchases").alias("purchases")]
    at_once = events.groupBy("user_id", piece.alias("_piece"), F.col("event_time").alias("start_time")).agg(
        F.max("event_time").alias("end_time"), F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("event_type") == "purchase").alias("purchases"))
    pieces = _runs(at_once, ["user_id", "_piece"], pause_seconds).groupBy("user_id", "_piece", "session_number").agg(*measures)
    return _runs(pieces.drop("session_number"), ["user_id"], pause_seconds).groupBy("user_id", "session_number").agg(
        *measures).select("user_id", "session_number", "start_time", "end_time", "events", "purchases")
