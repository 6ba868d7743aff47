"""Bounded-memory estimates over the whole feed.

Distinct counts use HyperLogLog++ (``approx_count_distinct``) with a
relative standard deviation well inside a 5% budget; quantiles use Spark's
Greenwald-Khanna summary (``percentile_approx``) at a rank accuracy finer
than 1%; the most viewed products come from a frequent-items summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens.functions.category import CATEGORY_BUCKETS, folded_category
from clicklens.functions.time import utc_day

# HyperLogLog++ relative standard deviation: 1% keeps every estimate well
# within 5% of the exact count.
DISTINCT_RSD = 0.01
# percentile_approx accuracy: rank error at most N / accuracy.
QUANTILE_ACCURACY = 10_000
# Counters of the frequent-items summary, for a product that has all views.
FREQUENT_COUNTERS = 100


def approx_daily_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct shoppers per UTC day; the set of days is exact."""
    return (events.groupBy(utc_day("event_time").alias("day"))
            .agg(F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_users")))


def approx_category_reach(events: DataFrame, rsd: float = DISTINCT_RSD,
                          category_buckets: int = CATEGORY_BUCKETS) -> DataFrame:
    """Estimated distinct sessions per category; the set of categories is exact."""
    rows = events.where(F.col("user_session").isNotNull())
    return (rows.groupBy(folded_category("category_code", "category_id", category_buckets).alias("category"))
            .agg(F.approx_count_distinct("user_session", rsd).cast("double").alias("approx_sessions")))


def approx_duration_quantiles(metrics: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile session length in one pass; NULLs for no sessions."""
    q = F.percentile_approx("visit_length", [0.5, 0.9, 0.99], accuracy)
    return metrics.agg(q.alias("q")).select(
        F.col("q")[0].cast("double").alias("p50"),
        F.col("q")[1].cast("double").alias("p90"),
        F.col("q")[2].cast("double").alias("p99"))


def approx_top_products(events: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Products with at least ``min_share`` of all views, and estimates of their view counts.

    Each task counts in a frequent-items summary (Misra and Gries) of fixed
    size, and the summaries merge into one, so memory doesn't grow with the
    catalogue. An estimate is off by less than a twentieth of the share asked
    for. Products with less than half of that share are never listed.
    """
    views = events.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    tracked = int(FREQUENT_COUNTERS / min_share)
    found = views.agg(F.count(F.lit(1)).alias("views"),
                      F.call_function("approx_top_k", F.col("product_id"), F.lit(int(2 / min_share)), F.lit(tracked)).alias("top"))
    return found.select("views", F.inline("top")).where(F.col("count") >= F.col("views") * F.lit(0.75 * min_share)).select(
        F.col("item").alias("product_id"), F.col("count").cast("double").alias("approx_views"))
