"""Campaign audiences such as 'viewed A, never bought B', from stored summaries instead of the feed.

A summary holds, for each shopper, the categories they viewed and those they
bought: a short row however many events they left. Summaries of different
deliveries merge, so each event is read once. Counts from them are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.category import CATEGORY_BUCKETS, folded_category

SUMMARY = "user_id long, viewed array<string>, bought array<string>"


def audience_summary(events: DataFrame) -> DataFrame:
    """``(user_id, viewed, bought)`` of every shopper who viewed or bought something."""
    category = folded_category("category_code", "category_id", CATEGORY_BUCKETS)

    def categories(event_type: str) -> F.Column:
        return F.collect_set(F.when(F.col("event_type") == event_type, category))

    return events.where(F.col("event_type").isin("view", "purchase")).groupBy("user_id").agg(
        categories("view").alias("viewed"), categories("purchase").alias("bought"))


def merged_summaries(summaries: DataFrame) -> DataFrame:
    """One row per shopper from the summaries of several deliveries."""
    return summaries.groupBy("user_id").agg(*[F.array_distinct(F.flatten(F.collect_list(c))).alias(c) for c in ("viewed", "bought")])


def audience(summary: DataFrame, viewed: str, not_bought: str) -> DataFrame:
    """The shoppers who viewed one category and never bought the other."""
    return summary.where(F.array_contains("viewed", viewed) & ~F.array_contains("bought", not_bought)).select("user_id")


def audience_overlap(summary: DataFrame) -> DataFrame:
    """For every category with viewers and every one with buyers, how many of the viewers never bought the other.

    Those are the viewers without the ones who did both. A shopper adds at most
    one row for each pair of categories, and rows are counted before the shuffle.
    """
    viewers = summary.select(F.explode("viewed").alias("viewed")).groupBy("viewed").agg(F.count(F.lit(1)).alias("viewers"))
    both = summary.select(F.explode("viewed").alias("viewed"), "bought").select(
        "viewed", F.explode("bought").alias("not_bought")).groupBy("viewed", "not_bought").agg(F.count(F.lit(1)).alias("both"))
    sold = summary.select(F.explode("bought").alias("category")).agg(F.collect_set("category")).scalar()
    return viewers.withColumn("not_bought", F.explode(sold)).join(both, ["viewed", "not_bought"], "left").select(
        "viewed", "not_bought", (F.col("viewers") - F.coalesce("both", F.lit(0))).cast("double").alias("approx_shoppers"))


# DuckDB twin over the clean shop events ``events``; used by the tests.
AUDIENCE_OVERLAP_SQL = """WITH e AS (
  SELECT DISTINCT user_id, event_type, coalesce(category_code, CAST(abs(coalesce(category_id, 0) % 50) + 1 AS VARCHAR)) AS c
  FROM events WHERE event_type IN ('view', 'purchase')),
v AS (SELECT user_id, c FROM e WHERE event_type = 'view'), b AS (SELECT user_id, c FROM e WHERE event_type = 'purchase')
SELECT v.c AS viewed, s.c AS not_bought, CAST(count(*) - count(b.user_id) AS DOUBLE) AS approx_shoppers
FROM v CROSS JOIN (SELECT DISTINCT c FROM b) s LEFT JOIN b ON b.user_id = v.user_id AND b.c = s.c GROUP BY ALL"""
