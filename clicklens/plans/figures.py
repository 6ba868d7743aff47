"""Daily and weekly shopper figures that follow a growing event table.

What a day contributes is stored as one row per shopper. When the table has
grown, only the events of days with new rows are read again; figures over
several days come from the stored rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions.numeric import exact_money
from clicklens.plans.deliveries import DAY, EVENTS_BY_DAY, merge_events
from clicklens.sources import parts, writers

#: Calendar days of the weekly figure, its own included.
WEEK = 7
_SHOPPERS = T.StructType().add("user_id", "long").add("events", "long").add("bought", "boolean").add(
    "spent", "decimal(28,2)").add(DAY, "date")
_FIGURES = T.StructType().add("events", "long").add("active_users", "long").add("buyers", "long").add(
    "revenue", "double").add("week_users", "long").add(DAY, "date")


def _current(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The rows of each day as they were written last."""
    rows = parts.read_all(spark, root, schema)
    last = rows.groupBy(DAY).agg(F.max(parts.PART).alias(parts.PART))  # one row for each day
    return rows.join(F.broadcast(last), [DAY, parts.PART], "left_semi").select(*schema.names)


def daily_figures(spark: SparkSession, store: str) -> DataFrame:
    """The stored figures of every day."""
    return _current(spark, f"{store}/figures", _FIGURES).select(
        DAY, "events", "active_users", "buyers", "revenue", "week_users")


def refresh_figures(spark: SparkSession, table: str, store: str) -> list[dt.date]:
    """Bring the figures in ``store`` up to date with the event table; return the days that gained rows.

    New are the table's parts since the last refresh that was completed, so a
    refresh that failed is made up for by the next one.
    """
    folder = parts.new_part(f"{store}/figures")  # named before the table is read: later additions count as new
    done = parts.whole_parts(spark, f"{store}/figures")
    seen = done[-1].rsplit("=", 1)[1] if done else ""
    events = parts.read_all(spark, table, EVENTS_BY_DAY)
    changed = [r[DAY] for r in events.where(F.col(parts.PART) > seen).select(DAY).distinct().collect()]  # one for each day
    if not changed:
        return []
    bought = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    shoppers = events.where(F.col(DAY).isin(changed)).groupBy(DAY, "user_id").agg(
        F.count(F.lit(1)).alias("events"), F.bool_or(bought).alias("bought"),
        F.sum(F.when(bought, exact_money("price")).otherwise(0)).cast("decimal(28,2)").alias("spent"))
    writers.write_table(shoppers.hint("rebalance", DAY), parts.new_part(f"{store}/shoppers"), [DAY])

    affected = sorted({day + dt.timedelta(k) for day in changed for k in range(WEEK)})
    needed = sorted({day - dt.timedelta(k) for day in affected for k in range(WEEK)})
    own = _current(spark, f"{store}/shoppers", _SHOPPERS).where(F.col(DAY).isin(needed))
    days = own.where(F.col(DAY).isin(affected)).groupBy(DAY).agg(
        F.sum("events").alias("events"), F.count("user_id").alias("active_users"),
        F.count_if(F.col("bought") & F.col("user_id").isNotNull()).alias("buyers"), F.sum("spent").cast("double").alias("revenue"))
    # An active day counts for a week or until the shopper's next one, so no day counts a shopper twice.
    following = F.lead(DAY).over(Window.partitionBy("user_id").orderBy(DAY))
    spans = own.where("user_id IS NOT NULL").select(DAY, F.least(F.date_add(DAY, WEEK), following).alias("until")).groupBy(
        DAY, "until").agg(F.count(F.lit(1)).alias("shoppers"))
    weeks = spans.select(F.explode(F.sequence(F.col(DAY), F.date_sub("until", 1))).alias(DAY), "shoppers").where(
        F.col(DAY).isin(affected)).groupBy(DAY).agg(F.sum("shoppers").alias("week_users"))
    figures = days.join(weeks, DAY, "left").withColumn("week_users", F.coalesce("week_users", F.lit(0)))
    writers.write_table(figures.repartition(DAY), folder, [DAY])
    return changed


def merge_and_refresh(delivery: DataFrame, table: str, store: str) -> DataFrame:
    """Merge a delivery into the event table and refresh the stored figures; return them.

    ``refreshed`` marks the days to which the merge added rows. Figures of the
    table as it was are stored first where they are missing.
    """
    spark = delivery.sparkSession
    refresh_figures(spark, table, store)
    merge_events(delivery, table)
    changed = refresh_figures(spark, table, store)
    return daily_figures(spark, store).withColumn("refreshed", F.col(DAY).isin(changed))
