"""Shopper features and the five value tiers.

Tier rules, first match wins: VIP (purchases >= 5 and spend >= 100), high
value (purchases >= 2), potential (carts >= 1, no purchase), regular
(views >= 3, no purchase), else silent. A shopper with exactly one purchase
is therefore silent however active.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.numeric import MONEY_TYPE, exact_money
from clicklens.functions.time import utc_day

# Tier labels as stored in the result tables: VIP, high value, potential,
# regular, silent.
VIP, HIGH_VALUE, POTENTIAL, REGULAR, SILENT = "VIP", "高价值", "潜力", "普通", "沉默"
VIP_MIN_PURCHASES = 5
VIP_MIN_SPEND = 100
HIGH_VALUE_MIN_PURCHASES = 2
REGULAR_MIN_VIEWS = 3


def user_features(events: DataFrame) -> DataFrame:
    """Per shopper: views, carts, purchases, exact spend, active UTC days and sessions.

    One aggregate keyed by user; the single distinct count (sessions) is
    planned as a two-level aggregate, and active days are a set bounded by
    the calendar, so a crawler account holding a large share of rows is
    combined map-side rather than landing whole on one task.
    """
    etype = F.col("event_type")
    purchase = etype == F.lit("purchase")
    agg = (events.where(F.col("user_id").isNotNull())
           .groupBy("user_id")
           .agg(F.count_if(etype == F.lit("view")).cast("bigint").alias("views"),
                F.count_if(etype == F.lit("cart")).cast("bigint").alias("carts"),
                F.count_if(purchase).cast("bigint").alias("purchases"),
                F.sum(F.when(purchase, exact_money("price")).otherwise(F.lit(0).cast(MONEY_TYPE))).alias("spend"),
                F.size(F.collect_set(utc_day("event_time"))).cast("bigint").alias("active_days"),
                F.countDistinct("user_session").cast("bigint").alias("sessions")))
    return agg.select("user_id", "views", "carts", "purchases",
                      F.col("spend").cast("double").alias("total_spend"), "active_days", "sessions")


def user_features_from_actions(actions: DataFrame) -> DataFrame:
    """Per user of the action log: distinct pages seen, order rows, payment rows; spend 0."""
    agg = (actions.where(F.col("user_id").isNotNull())
           .groupBy("user_id")
           .agg(F.countDistinct("page_id").cast("bigint").alias("views"),
                F.count_if(F.size(F.coalesce("order_product_ids", F.array())) > 0).cast("bigint").alias("carts"),
                F.count_if(F.size(F.coalesce("pay_product_ids", F.array())) > 0).cast("bigint").alias("purchases")))
    return agg.select("user_id", "views", "carts", "purchases", F.lit(0.0).alias("total_spend"))


def tier_of(vip_min_spend: float | None = VIP_MIN_SPEND) -> F.Column:
    """The tier expression over ``views``, ``carts``, ``purchases`` and ``total_spend``.

    ``vip_min_spend=None`` drops the spend test, for data without prices.
    """
    purchases, carts, views = F.col("purchases"), F.col("carts"), F.col("views")
    vip = purchases >= F.lit(VIP_MIN_PURCHASES)
    if vip_min_spend is not None:
        vip = vip & (F.col("total_spend") >= F.lit(vip_min_spend))
    return (F.when(vip, F.lit(VIP))
            .when(purchases >= F.lit(HIGH_VALUE_MIN_PURCHASES), F.lit(HIGH_VALUE))
            .when((carts >= F.lit(1)) & (purchases == F.lit(0)), F.lit(POTENTIAL))
            .when((views >= F.lit(REGULAR_MIN_VIEWS)) & (purchases == F.lit(0)), F.lit(REGULAR))
            .otherwise(F.lit(SILENT)))


def user_tiers(features: DataFrame, vip_min_spend: float | None = VIP_MIN_SPEND) -> DataFrame:
    """Each shopper's tier, with spend carried along. A projection: no shuffle."""
    return features.select("user_id", tier_of(vip_min_spend).alias("user_level"), "total_spend")


def _avg_spend() -> F.Column:
    # Exact sum of cents over the count, rounded half up once.
    cents = F.sum(F.col("total_spend").cast(MONEY_TYPE) * F.lit(100)).cast("decimal(36,0)")
    users = F.count("total_spend")
    return (F.floor((cents * 2 + users) / (users * 2)) / F.lit(100)).cast("double")


def tier_stats(tiers: DataFrame) -> DataFrame:
    """Users and mean spend (half up, 2 places) per tier that has users."""
    return (tiers.groupBy("user_level")
            .agg(F.count(F.lit(1)).cast("bigint").alias("user_count"), _avg_spend().alias("avg_spend"))
            .orderBy(F.col("user_count").desc(), F.col("user_level").asc()))


def tier_distribution(stats: DataFrame) -> DataFrame:
    """Dashboard pie: users per tier and their share of all shoppers.

    The input holds at most five rows, so the unpartitioned window is tiny.
    """
    total = F.sum("user_count").over(Window.partitionBy())
    return stats.select("user_level", F.col("user_count").cast("bigint").alias("users"),
                        (F.col("user_count").cast("double") / total.cast("double")).alias("share"))


def tiers_by_city(tiers: DataFrame, users: DataFrame) -> DataFrame:
    """Tier mix per city of the user table: users and mean spend per (city, tier)."""
    joined = tiers.join(users.select("user_id", "city"), "user_id")
    return (joined.groupBy("city", "user_level")
            .agg(F.count(F.lit(1)).cast("bigint").alias("users"), _avg_spend().alias("avg_spend")))


def _fifths(buyers: DataFrame, value: str) -> F.Column:
    """The least ``value`` of each score from 2 to 5, as a scalar array; NULL for a score that nobody reaches.

    Buyers are counted per value, and the values dealt out in order over the
    tasks: each task adds up its own, and only one sum per task is ordered as
    a whole.
    """
    counts = buyers.groupBy(F.col(value).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    dealt = counts.repartitionByRange("value").withColumn("piece", F.spark_partition_id()).checkpoint()
    pieces = dealt.groupBy("piece").agg(F.sum("n").alias("held"))
    pieces = pieces.select("piece", (F.sum("held").over(Window.orderBy("piece")) - F.col("held")).alias("before"),
                           F.sum("held").over(Window.partitionBy()).alias("buyers"))
    worse = F.col("before") + F.sum("n").over(Window.partitionBy("piece").orderBy("value")) - F.col("n")
    placed = dealt.join(F.broadcast(pieces), "piece").select("value", "buyers", worse.alias("worse"))
    return placed.agg(F.array(*[F.min(F.when(F.col("worse") * 5 >= F.col("buyers") * k, F.col("value")))
                                for k in range(1, 5)])).scalar()


def rfm_scores(events: DataFrame) -> DataFrame:
    """Recency, frequency and spend of every buyer, each scored from 1 to 5 by the share of buyers who do worse.

    Equal values get equal scores. Recency counts the days from a buyer's
    last purchase to the last purchase of all.
    """
    last = (events.where((F.col("event_type") == "purchase") & F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.max(utc_day("event_time")).alias("last_day")))
    buyers = user_features(events).where("purchases > 0").join(last, "user_id").select(
        "user_id", "last_day", "purchases", "total_spend").checkpoint()
    measures = {"recency_score": "last_day", "frequency_score": "purchases", "spend_score": "total_spend"}
    scored = buyers.select("*", buyers.agg(F.max("last_day")).scalar().alias("latest"),
                           *[_fifths(buyers, value).alias(f"{value}_steps") for value in measures.values()])

    def reached(value: str) -> F.Column:
        return 1 + F.size(F.filter(f"{value}_steps", lambda step: step <= F.col(value)))

    return scored.select("user_id", F.date_diff("latest", "last_day").alias("recency_days"), "purchases", "total_spend",
                         *[reached(value).alias(score) for score, value in measures.items()])


# ---------------------------------------------------------------------------
# DuckDB twins over the clean shop events ``events`` and the loaded action
# log ``actions``; used by the tests as independent oracles.

USER_FEATURES_SQL = """SELECT user_id, count_if(coalesce(event_type = 'view', false))::BIGINT AS views,
       count_if(coalesce(event_type = 'cart', false))::BIGINT AS carts, count_if(coalesce(event_type = 'purchase', false))::BIGINT AS purchases,
       CAST(sum(CASE WHEN event_type = 'purchase' THEN coalesce(CAST(price AS DECIMAL(18, 2)), 0) ELSE 0 END)
            AS DOUBLE) AS total_spend,
       count(DISTINCT CAST(event_time AS DATE))::BIGINT AS active_days,
       count(DISTINCT user_session)::BIGINT AS sessions
FROM events WHERE user_id IS NOT NULL GROUP BY user_id"""

RFM_SCORES_SQL = """SELECT user_id, CAST(max(last_day) OVER () - last_day AS INTEGER) AS recency_days, purchases, total_spend,
       CAST(1 + 5 * (rank() OVER (ORDER BY last_day) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY purchases) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY total_spend) - 1) // count(*) OVER () AS INTEGER) AS spend_score
FROM ({features}) f JOIN (SELECT user_id, max(CAST(event_time AS DATE)) AS last_day FROM events
                          WHERE event_type = 'purchase' GROUP BY user_id) d USING (user_id)"""

USER_FEATURES_FROM_ACTIONS_SQL = """SELECT user_id, count(DISTINCT page_id)::BIGINT AS views,
       count_if(len(order_product_ids) > 0)::BIGINT AS carts, count_if(len(pay_product_ids) > 0)::BIGINT AS purchases,
       0.0::DOUBLE AS total_spend
FROM actions WHERE user_id IS NOT NULL GROUP BY user_id"""

USER_TIERS_SQL = """SELECT user_id, CASE
    WHEN purchases >= 5 {vip_spend} THEN 'VIP'
    WHEN purchases >= 2 THEN '高价值'
    WHEN carts >= 1 AND purchases = 0 THEN '潜力'
    WHEN views >= 3 AND purchases = 0 THEN '普通'
    ELSE '沉默' END AS user_level, total_spend
FROM ({features}) f"""

TIER_STATS_SQL = """SELECT user_level, count(*)::BIGINT AS user_count,
       CAST(round(CAST(sum(CAST(total_spend AS DECIMAL(18, 2))) AS DECIMAL(38, 6)) / count(*), 2) AS DOUBLE)
         AS avg_spend
FROM ({tiers}) t GROUP BY user_level"""

TIER_DISTRIBUTION_SQL = """SELECT user_level, user_count AS users,
       CAST(user_count AS DOUBLE) / sum(user_count) OVER () AS share
FROM ({stats}) s"""
