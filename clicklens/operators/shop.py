"""Business metrics of the clean shop feed: daily activity, revenue, buyers,
traffic profile, new users, brands, category funnel and cart abandonment.

Distinct counts that share one grouping are computed by pre-aggregating to
one row per (group, user) or (group, session) first. That first aggregate
combines map-side, so a crawler account or a very long session shrinks to a
single partial row per task before any shuffle, and the second level is a
plain count without Spark's row-multiplying expand step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.category import CATEGORY_BUCKETS, folded_category
from clicklens.functions.numeric import MONEY_TYPE, exact_money, safe_ratio
from clicklens.functions.time import utc_day, utc_hour_of_day

FUNNEL_TYPES = ["view", "cart", "purchase"]
TOP_BRANDS = 20


def _is(event_type: str) -> F.Column:
    return F.coalesce(F.col("event_type") == F.lit(event_type), F.lit(False))


def _money_sum(cond: F.Column | None = None) -> F.Column:
    value = exact_money("price")
    if cond is not None:
        value = F.when(cond, value).otherwise(F.lit(0).cast(MONEY_TYPE))
    return F.sum(value)


def daily_active_users(events: DataFrame) -> DataFrame:
    """Per UTC day: events, distinct active shoppers, distinct buyers and exact revenue."""
    per_user = (events.withColumn("day", utc_day("event_time"))
                .groupBy("day", "user_id")
                .agg(F.count(F.lit(1)).alias("events"),
                     F.bool_or(_is("purchase")).alias("bought"),
                     _money_sum(_is("purchase")).alias("revenue")))
    daily = per_user.groupBy("day").agg(
        F.sum("events").cast("bigint").alias("events"),
        F.count("user_id").cast("bigint").alias("active_users"),
        F.count_if(F.col("bought") & F.col("user_id").isNotNull()).cast("bigint").alias("buyers"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    return daily.select("day", "events", "active_users", "buyers", "revenue")


def revenue_by_category_day(events: DataFrame, category_buckets: int = CATEGORY_BUCKETS) -> DataFrame:
    """Purchases, exact revenue and distinct buyers per (UTC day, category)."""
    purchases = events.where(_is("purchase")).select(
        utc_day("event_time").alias("day"),
        folded_category("category_code", "category_id", category_buckets).alias("category"),
        "user_id", "price")
    per_user = purchases.groupBy("day", "category", "user_id").agg(
        F.count(F.lit(1)).alias("purchases"), _money_sum().alias("revenue"))
    out = per_user.groupBy("day", "category").agg(
        F.sum("purchases").cast("bigint").alias("purchases"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.count("user_id").cast("bigint").alias("buyers"))
    return out.select("day", "category", "purchases", "revenue", "buyers")


def repeat_buyers(events: DataFrame) -> DataFrame:
    """Shoppers who bought on two or more UTC days, with first and last day, rows and spend."""
    purchases = events.where(_is("purchase") & F.col("user_id").isNotNull()).select(
        "user_id", utc_day("event_time").alias("day"), "price")
    per_day = purchases.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("n"), _money_sum().alias("spend"))
    per_user = per_day.groupBy("user_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("purchase_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.sum("n").cast("bigint").alias("purchases"),
        F.sum("spend").cast("double").alias("total_spend"))
    return per_user.where(F.col("purchase_days") >= F.lit(2))


def hourly_traffic_profile(events: DataFrame) -> DataFrame:
    """Rows and distinct shoppers per (UTC hour of day, event type), pooled over all days."""
    typed = events.where(F.col("event_type").isin(*FUNNEL_TYPES)).select(
        utc_hour_of_day("event_time").alias("hour"), "event_type", "user_id")
    per_user = typed.groupBy("hour", "event_type", "user_id").agg(F.count(F.lit(1)).alias("n"))
    return per_user.groupBy("hour", "event_type").agg(
        F.sum("n").cast("bigint").alias("events"),
        F.count("user_id").cast("bigint").alias("users"))


def new_users_per_day(events: DataFrame) -> DataFrame:
    """New and returning shoppers per UTC day, from each shopper's first active day.

    One row per shopper holds their set of active days (bounded by the
    calendar); the earliest is the first day.
    """
    days = (events.where(F.col("user_id").isNotNull())
            .groupBy("user_id").agg(F.array_sort(F.collect_set(utc_day("event_time"))).alias("days")))
    flagged = days.select(F.posexplode("days").alias("i", "day")).select("day", (F.col("i") == 0).alias("is_new"))
    return flagged.groupBy("day").agg(
        F.count_if("is_new").cast("bigint").alias("new_users"),
        F.count_if(~F.col("is_new")).cast("bigint").alias("returning_users"))


def sales_subtotals(events: DataFrame, category_buckets: int = CATEGORY_BUCKETS) -> DataFrame:
    """Purchases, exact revenue and distinct buyers by day, category and brand, with every subtotal and the grand total.

    ``by_day``, ``by_category`` and ``by_brand`` tell which of the three a row
    is for, so a NULL brand there means purchases without one. The feed is read
    once, and the levels are formed from one row per shopper and finest group.
    """
    levels = ["day", "category", "brand"]
    purchases = events.where(_is("purchase")).select(
        utc_day("event_time").alias("day"),
        folded_category("category_code", "category_id", category_buckets).alias("category"), "brand", "user_id", "price")
    finest = purchases.groupBy(*levels, "user_id").agg(F.count(F.lit(1)).alias("n"), _money_sum().alias("spent"))
    out = finest.cube(*levels).agg(
        *[(F.grouping(c) == 0).alias(f"by_{c}") for c in levels], F.sum("n").alias("purchases"),
        F.sum("spent").cast("double").alias("revenue"), F.countDistinct("user_id").alias("buyers"))
    return out.select(*[f"by_{c}" for c in levels], *levels, "purchases", "revenue", "buyers")


def brand_revenue(events: DataFrame, k: int = TOP_BRANDS) -> DataFrame:
    """The ``k`` brands with most exact purchase revenue, with purchases and distinct buyers."""
    purchases = events.where(_is("purchase") & F.col("brand").isNotNull()).select("brand", "user_id", "price")
    per_user = purchases.groupBy("brand", "user_id").agg(F.count(F.lit(1)).alias("n"), _money_sum().alias("rev"))
    per_brand = per_user.groupBy("brand").agg(
        F.sum("rev").alias("revenue_exact"),
        F.sum("n").cast("bigint").alias("purchases"),
        F.count("user_id").cast("bigint").alias("buyers"))
    order = [F.col("revenue_exact").desc(), F.col("brand").asc()]
    top = per_brand.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "brand",
                      F.col("revenue_exact").cast("double").alias("revenue"), "purchases", "buyers")


def category_funnel(events: DataFrame, category_buckets: int = CATEGORY_BUCKETS) -> DataFrame:
    """Per category: distinct viewers, carters and buyers, with cart and buy rates."""
    typed = events.where(F.col("user_id").isNotNull() & F.col("event_type").isin(*FUNNEL_TYPES)).select(
        folded_category("category_code", "category_id", category_buckets).alias("category"), "user_id",
        "event_type")
    per_user = typed.groupBy("category", "user_id").agg(
        F.bool_or(_is("view")).alias("viewed"), F.bool_or(_is("cart")).alias("carted"),
        F.bool_or(_is("purchase")).alias("bought"))
    out = per_user.groupBy("category").agg(
        F.count_if("viewed").cast("bigint").alias("viewers"),
        F.count_if("carted").cast("bigint").alias("carters"),
        F.count_if("bought").cast("bigint").alias("buyers"))
    return out.select("category", "viewers", "carters", "buyers",
                      safe_ratio("carters", "viewers").alias("cart_rate"),
                      safe_ratio("buyers", "carters").alias("buy_rate"))


def brand_funnel(events: DataFrame) -> DataFrame:
    """Per brand: distinct viewers, carters and buyers, with cart and buy rates.

    Like :func:`category_funnel`, pre-aggregated to one row per (brand,
    shopper) so a crawler account is combined map-side.
    """
    typed = events.where(F.col("user_id").isNotNull() & F.col("brand").isNotNull()
                         & F.col("event_type").isin(*FUNNEL_TYPES)).select("brand", "user_id", "event_type")
    per_user = typed.groupBy("brand", "user_id").agg(
        F.bool_or(_is("view")).alias("viewed"), F.bool_or(_is("cart")).alias("carted"),
        F.bool_or(_is("purchase")).alias("bought"))
    out = per_user.groupBy("brand").agg(
        F.count_if("viewed").cast("bigint").alias("viewers"),
        F.count_if("carted").cast("bigint").alias("carters"),
        F.count_if("bought").cast("bigint").alias("buyers"))
    return out.select("brand", "viewers", "carters", "buyers",
                      safe_ratio("carters", "viewers").alias("cart_rate"),
                      safe_ratio("buyers", "carters").alias("buy_rate"))


def cart_abandonment(events: DataFrame, category_buckets: int = CATEGORY_BUCKETS) -> DataFrame:
    """Per category: sessions that carted it, those that bought none of it, and the share."""
    typed = events.where(F.col("user_session").isNotNull() & F.col("event_type").isin("cart", "purchase")).select(
        folded_category("category_code", "category_id", category_buckets).alias("category"), "user_session",
        "event_type")
    per_session = typed.groupBy("category", "user_session").agg(
        F.bool_or(_is("cart")).alias("carted"), F.bool_or(_is("purchase")).alias("bought"))
    carted = per_session.where("carted")
    out = carted.groupBy("category").agg(
        F.count(F.lit(1)).cast("bigint").alias("carting_sessions"),
        F.count_if(~F.col("bought")).cast("bigint").alias("abandoned_sessions"))
    return out.select("category", "carting_sessions", "abandoned_sessions",
                      safe_ratio("abandoned_sessions", "carting_sessions").alias("abandon_rate"))


# ---------------------------------------------------------------------------
# DuckDB twins over the clean shop events ``events``; used by the tests as
# independent oracles.

_SQL_CATEGORY = "coalesce(category_code, CAST(abs(coalesce(category_id, 0) % 50) + 1 AS VARCHAR))"
_SQL_MONEY = "coalesce(CAST(price AS DECIMAL(18, 2)), 0)"

SALES_SUBTOTALS_SQL = """SELECT grouping(day) = 0 AS by_day, grouping(category) = 0 AS by_category, grouping(brand) = 0 AS by_brand,
       day, category, brand, count(*) AS purchases, CAST(sum(coalesce(CAST(price AS DECIMAL(18,2)), 0)) AS DOUBLE) AS revenue,
       count(DISTINCT user_id) AS buyers
FROM (SELECT *, CAST(event_time AS DATE) AS day,
             coalesce(category_code, CAST(abs(coalesce(category_id, 0) % 50) + 1 AS VARCHAR)) AS category
      FROM events WHERE event_type = 'purchase') p
GROUP BY CUBE (day, category, brand) HAVING count(*) > 0"""

DAILY_ACTIVE_USERS_SQL = f"""SELECT CAST(event_time AS DATE) AS day, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS active_users,
       count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END)::BIGINT AS buyers,
       CAST(sum(CASE WHEN event_type = 'purchase' THEN {_SQL_MONEY} ELSE 0 END) AS DOUBLE) AS revenue
FROM events GROUP BY 1"""

REVENUE_BY_CATEGORY_DAY_SQL = f"""SELECT CAST(event_time AS DATE) AS day, {_SQL_CATEGORY} AS category,
       count(*)::BIGINT AS purchases, CAST(sum({_SQL_MONEY}) AS DOUBLE) AS revenue,
       count(DISTINCT user_id)::BIGINT AS buyers
FROM events WHERE event_type = 'purchase' GROUP BY 1, 2"""

REPEAT_BUYERS_SQL = f"""SELECT user_id, count(DISTINCT CAST(event_time AS DATE))::BIGINT AS purchase_days,
       min(CAST(event_time AS DATE)) AS first_day, max(CAST(event_time AS DATE)) AS last_day,
       count(*)::BIGINT AS purchases, CAST(sum({_SQL_MONEY}) AS DOUBLE) AS total_spend
FROM events WHERE event_type = 'purchase' AND user_id IS NOT NULL GROUP BY user_id
HAVING count(DISTINCT CAST(event_time AS DATE)) >= 2"""

HOURLY_TRAFFIC_PROFILE_SQL = """SELECT CAST(hour(event_time) AS INTEGER) AS hour, event_type, count(*)::BIGINT AS events,
       count(DISTINCT user_id)::BIGINT AS users
FROM events WHERE event_type IN ('view', 'cart', 'purchase') GROUP BY 1, 2"""

NEW_USERS_PER_DAY_SQL = """WITH d AS (SELECT DISTINCT user_id, CAST(event_time AS DATE) AS day FROM events
           WHERE user_id IS NOT NULL),
f AS (SELECT user_id, min(day) AS first_day FROM d GROUP BY user_id)
SELECT d.day, count_if(d.day = f.first_day)::BIGINT AS new_users,
       count_if(d.day > f.first_day)::BIGINT AS returning_users
FROM d JOIN f USING (user_id) GROUP BY d.day"""

BRAND_REVENUE_SQL = f"""SELECT CAST(row_number() OVER (ORDER BY revenue_exact DESC, brand) AS INTEGER) AS rank, brand,
       CAST(revenue_exact AS DOUBLE) AS revenue, purchases, buyers
FROM (SELECT brand, sum({_SQL_MONEY}) AS revenue_exact, count(*)::BIGINT AS purchases,
             count(DISTINCT user_id)::BIGINT AS buyers
      FROM events WHERE event_type = 'purchase' AND brand IS NOT NULL GROUP BY brand) b
ORDER BY rank LIMIT 20"""

CATEGORY_FUNNEL_SQL = f"""SELECT category, viewers, carters, buyers,
       CASE WHEN viewers = 0 THEN NULL ELSE CAST(carters AS DOUBLE) / viewers END AS cart_rate,
       CASE WHEN carters = 0 THEN NULL ELSE CAST(buyers AS DOUBLE) / carters END AS buy_rate
FROM (SELECT {_SQL_CATEGORY} AS category,
             count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END)::BIGINT AS viewers,
             count(DISTINCT CASE WHEN event_type = 'cart' THEN user_id END)::BIGINT AS carters,
             count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END)::BIGINT AS buyers
      FROM events WHERE user_id IS NOT NULL AND event_type IN ('view', 'cart', 'purchase') GROUP BY 1) c"""

CART_ABANDONMENT_SQL = f"""SELECT category, count(*)::BIGINT AS carting_sessions,
       count_if(NOT bought)::BIGINT AS abandoned_sessions,
       CAST(count_if(NOT bought) AS DOUBLE) / count(*) AS abandon_rate
FROM (SELECT {_SQL_CATEGORY} AS category, user_session, bool_or(event_type = 'cart') AS carted,
             bool_or(event_type = 'purchase') AS bought
      FROM events WHERE user_session IS NOT NULL AND event_type IN ('cart', 'purchase') GROUP BY 1, 2) s
WHERE carted GROUP BY category"""


def session_funnel_by_day(events: DataFrame) -> DataFrame:
    """Per UTC day of a session's first event: sessions, and those that viewed, carted and bought.

    One row per session first (its start and three flags, combined
    map-side, so a crawler session is a single partial row per task), then
    one small aggregate per day with the step rates between.
    """
    per_session = (events.where(F.col("user_session").isNotNull())
                   .groupBy("user_session")
                   .agg(F.min("event_time").alias("start"), F.bool_or(_is("view")).alias("viewed"),
                        F.bool_or(_is("cart")).alias("carted"), F.bool_or(_is("purchase")).alias("bought")))
    daily = per_session.groupBy(utc_day("start").alias("day")).agg(
        F.count(F.lit(1)).cast("bigint").alias("sessions"),
        F.count_if("viewed").cast("bigint").alias("viewing_sessions"),
        F.count_if("carted").cast("bigint").alias("carting_sessions"),
        F.count_if("bought").cast("bigint").alias("buying_sessions"))
    return daily.select("day", "sessions", "viewing_sessions", "carting_sessions", "buying_sessions",
                        safe_ratio("carting_sessions", "viewing_sessions").alias("view_to_cart"),
                        safe_ratio("buying_sessions", "carting_sessions").alias("cart_to_purchase"))


def category_affinity_by_tier(events: DataFrame, tiers: DataFrame, k: int = 5,
                              category_buckets: int = CATEGORY_BUCKETS) -> DataFrame:
    """Per value tier, the ``k`` categories bought by most of the tier's shoppers.

    Distinct (shopper, category) purchases are joined to the shoppers'
    tiers (one row per shopper on both sides of the key), counted per (tier,
    category) and ranked within each tier; ties go to the smaller category.
    """
    bought = (events.where(_is("purchase") & F.col("user_id").isNotNull())
              .select("user_id", folded_category("category_code", "category_id", category_buckets).alias("category"))
              .distinct())
    counted = (bought.join(tiers.select("user_id", "user_level"), "user_id")
               .groupBy("user_level", "category").agg(F.count(F.lit(1)).cast("bigint").alias("buyers")))
    w = Window.partitionBy("user_level").orderBy(F.col("buyers").desc(), F.col("category").asc())
    ranked = counted.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("user_level", "rank", "category", "buyers")


SESSION_FUNNEL_BY_DAY_SQL = """SELECT CAST(start AS DATE) AS day, count(*)::BIGINT AS sessions,
       count_if(viewed)::BIGINT AS viewing_sessions, count_if(carted)::BIGINT AS carting_sessions,
       count_if(bought)::BIGINT AS buying_sessions,
       CASE WHEN count_if(viewed) = 0 THEN NULL ELSE CAST(count_if(carted) AS DOUBLE) / count_if(viewed) END
         AS view_to_cart,
       CASE WHEN count_if(carted) = 0 THEN NULL ELSE CAST(count_if(bought) AS DOUBLE) / count_if(carted) END
         AS cart_to_purchase
FROM (SELECT user_session, min(event_time) AS start, coalesce(bool_or(event_type = 'view'), false) AS viewed,
             coalesce(bool_or(event_type = 'cart'), false) AS carted,
             coalesce(bool_or(event_type = 'purchase'), false) AS bought
      FROM events WHERE user_session IS NOT NULL GROUP BY user_session) s
GROUP BY 1"""

CATEGORY_AFFINITY_BY_TIER_SQL = f"""SELECT user_level, rank, category, buyers FROM (
  SELECT user_level, category, buyers,
         CAST(row_number() OVER (PARTITION BY user_level ORDER BY buyers DESC, category) AS INTEGER) AS rank
  FROM (SELECT t.user_level, b.category, count(*)::BIGINT AS buyers
        FROM (SELECT DISTINCT user_id, {_SQL_CATEGORY} AS category FROM events
              WHERE event_type = 'purchase' AND user_id IS NOT NULL) b
        JOIN ({{tiers}}) t ON t.user_id = b.user_id
        GROUP BY t.user_level, b.category) c) r
WHERE rank <= 5"""

BRAND_FUNNEL_SQL = """SELECT brand, viewers, carters, buyers,
       CASE WHEN viewers = 0 THEN NULL ELSE CAST(carters AS DOUBLE) / viewers END AS cart_rate,
       CASE WHEN carters = 0 THEN NULL ELSE CAST(buyers AS DOUBLE) / carters END AS buy_rate
FROM (SELECT brand,
             count(DISTINCT CASE WHEN event_type = 'view' THEN user_id END)::BIGINT AS viewers,
             count(DISTINCT CASE WHEN event_type = 'cart' THEN user_id END)::BIGINT AS carters,
             count(DISTINCT CASE WHEN event_type = 'purchase' THEN user_id END)::BIGINT AS buyers
      FROM events WHERE user_id IS NOT NULL AND brand IS NOT NULL AND event_type IN ('view', 'cart', 'purchase')
      GROUP BY brand) b"""
