"""Operators over the shop event feed: reshaping into the action log, derived
users, whole-session sampling, headline counts, de-duplication and the action
log's defect report."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.functions.category import (
    CATEGORY_BUCKETS,
    PAGE_BUCKETS,
    city_slot,
    folded_category,
    product_slot,
)
from clicklens.functions.time import utc_day
from clicklens.sources.loaders import typed_shop_events

# Attribute values handed out by the hash of a derived user's id, in the
# order the hash indexes them (entry 0 first).
DERIVED_PROFESSIONS = ["学生", "白领", "工人", "自由职业", "教师", "医生", "商人", "程序员", "设计师", "运营"]
DERIVED_CITIES = ["北京", "上海", "深圳", "广州", "杭州", "成都", "武汉", "南京", "重庆", "西安"]
# Derived ages run from 18 over 50 consecutive years.
DERIVED_MIN_AGE = 18
DERIVED_AGE_SPAN = 50


def events_to_actions(events: DataFrame, page_buckets: int | None = PAGE_BUCKETS,
                      category_buckets: int = CATEGORY_BUCKETS) -> DataFrame:
    """Reshape clean shop events into the action-log layout, one row per event.

    A view becomes a click, a cart an order and a purchase a payment; other
    types (matched exactly, so ``VIEW`` included) are bare page visits.
    Products fold into ``page_buckets`` page slots; the category is the code,
    else the folded numeric id. Pure projection: no shuffle.
    """
    category = folded_category("category_code", "category_id", category_buckets)
    page = product_slot("product_id", page_buckets)
    etype = F.col("event_type")
    empty_str = F.array().cast("array<string>")
    empty_long = F.array().cast("array<bigint>")
    is_view = F.coalesce(etype == F.lit("view"), F.lit(False))
    is_cart = F.coalesce(etype == F.lit("cart"), F.lit(False))
    is_purchase = F.coalesce(etype == F.lit("purchase"), F.lit(False))
    return events.select(
        utc_day("event_time").alias("date"),
        F.col("user_id"),
        F.col("user_session").alias("session_id"),
        page.alias("page_id"),
        F.col("event_time").alias("action_time"),
        F.lit(None).cast("string").alias("search_keyword"),
        F.when(is_view, category).alias("click_category_id"),
        F.when(is_view, page).alias("click_product_id"),
        F.when(is_cart, F.array(category)).otherwise(empty_str).alias("order_category_ids"),
        F.when(is_cart, F.array(page)).otherwise(empty_long).alias("order_product_ids"),
        F.when(is_purchase, F.array(category)).otherwise(empty_str).alias("pay_category_ids"),
        F.when(is_purchase, F.array(page)).otherwise(empty_long).alias("pay_product_ids"),
        city_slot("user_id").alias("city_id"),
    )


def _hash_index(text: F.Column, modulus: int) -> F.Column:
    """``|h(text)| mod modulus`` with ``h`` Spark's 32-bit Murmur3 hash (seed 42)."""
    return F.abs(F.hash(text).cast("bigint")) % F.lit(modulus)


def derive_users(events: DataFrame) -> DataFrame:
    """One user row per shopper, attributes assigned by a fixed hash of the id text.

    The id is hashed as decimal text; names are ``kaggle_<id>`` and
    ``user_<id>``. The distinct step is a hash aggregate with map-side
    combining, so a shopper holding many rows costs nothing extra.
    """
    ids = events.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    id_text = F.col("user_id").cast("string")
    professions = F.array(*[F.lit(p) for p in DERIVED_PROFESSIONS])
    cities = F.array(*[F.lit(c) for c in DERIVED_CITIES])
    return ids.select(
        F.col("user_id"),
        F.concat(F.lit("kaggle_"), id_text).alias("username"),
        F.concat(F.lit("user_"), id_text).alias("name"),
        (_hash_index(id_text, DERIVED_AGE_SPAN) + F.lit(DERIVED_MIN_AGE)).cast("int").alias("age"),
        F.element_at(professions, (_hash_index(F.concat(F.lit("p"), id_text), len(DERIVED_PROFESSIONS)) + 1).cast("int")).alias("professional"),
        F.element_at(cities, (_hash_index(F.concat(F.lit("c"), id_text), len(DERIVED_CITIES)) + 1).cast("int")).alias("city"),
        F.when(_hash_index(F.concat(F.lit("s"), id_text), 2) == 0, F.lit("male")).otherwise(F.lit("female")).alias("sex"),
    )


def session_sample_key(session: F.Column | str, seed: int = 42) -> F.Column:
    """Unsigned value of the first 8 hex digits of ``md5('<seed>:' + session)``."""
    s = F.col(session) if isinstance(session, str) else session
    digest = F.md5(F.concat(F.lit(f"{seed}:"), s))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def sample_events(events: DataFrame, rate: float = 0.1, seed: int = 42,
                  session_col: str | None = "user_session") -> DataFrame:
    """Reproducible sample that keeps or drops whole sessions.

    A session is kept when its seeded md5 key lies below ``rate * 2^32``, so
    the choice depends only on the id, never on partitioning or order. A
    rate outside (0, 1) returns the input unchanged. A filter only: no shuffle.
    ``session_col=None`` samples single rows instead (Spark's seeded
    Bernoulli sample, which shreds sessions and depends on partitioning).
    """
    if rate <= 0 or rate >= 1:
        return events
    if session_col is None:
        return events.sample(withReplacement=False, fraction=rate, seed=seed)
    threshold = F.lit(float(rate) * float(1 << 32))
    return events.where(F.col(session_col).isNotNull() & (session_sample_key(session_col, seed) < threshold))


def dataset_counts(raw: DataFrame) -> DataFrame:
    """Headline figures of a feed: raw rows, clean rows, distinct users and sessions.

    One scan of the raw feed; the two distinct counts run over narrow
    projections of the kept rows.
    """
    typed = typed_shop_events(raw).select(
        F.col("reject_reason").isNull().alias("kept"), "user_id", "user_session"
    )
    return typed.agg(
        F.count(F.lit(1)).cast("bigint").alias("raw_rows"),
        F.count_if("kept").cast("bigint").alias("clean_rows"),
        F.countDistinct(F.when(F.col("kept"), F.col("user_id"))).cast("bigint").alias("users"),
        F.countDistinct(F.when(F.col("kept"), F.col("user_session"))).cast("bigint").alias("sessions"),
    )


def action_counts(actions: DataFrame) -> DataFrame:
    """Headline figures of an action log: rows, distinct users and distinct sessions."""
    return actions.agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.countDistinct("user_id").cast("bigint").alias("users"),
        F.countDistinct("session_id").cast("bigint").alias("sessions"),
    )


def dedupe_shop_events(events: DataFrame) -> DataFrame:
    """One row per distinct event (all nine columns, NULL equal to NULL) with its copy count."""
    return events.groupBy(*schemas.SHOP_EVENT_COLUMNS).agg(F.count(F.lit(1)).cast("bigint").alias("copies"))


# Problems counted by the action log's defect report, in report order.
ACTION_PROBLEMS = ["no_session", "no_user", "no_page", "bad_time", "bad_date", "date_mismatch", "repeated_row"]


def action_quality_report(raw_actions: DataFrame) -> DataFrame:
    """Count the defects of a raw action log delivery, one row per problem.

    Rows are loaded first, so spellings that mean the same count as
    repeated. They are then grouped by their full content (map-side combined),
    so repeated rows are counted in the same single shuffle that counts every
    other defect.
    """
    from clicklens.sources.loaders import load_visit_actions

    loaded = load_visit_actions(raw_actions)
    grouped = loaded.groupBy(*loaded.columns).agg(F.count(F.lit(1)).alias("n"))
    flags = _quality_flags(grouped)
    totals = flags.agg(*[
        F.sum(F.when(F.col(p), F.col("n")).otherwise(F.lit(0))).cast("bigint").alias(p)
        for p in ACTION_PROBLEMS if p != "repeated_row"
    ], F.sum(F.col("n") - F.lit(1)).cast("bigint").alias("repeated_row"))
    stack = ", ".join(f"'{p}', `{p}`" for p in ACTION_PROBLEMS)
    out = totals.selectExpr(f"stack({len(ACTION_PROBLEMS)}, {stack}) as (problem, row_count)")
    return out.select("problem", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


def _quality_flags(grouped: DataFrame) -> DataFrame:
    """Per distinct row: its copy count ``n`` and one boolean per problem. What can't be read is NULL once loaded."""
    session, action_time, date = F.col("session_id"), F.col("action_time"), F.col("date")
    return grouped.select(
        F.col("n"),
        session.isNull().alias("no_session"),
        F.col("user_id").isNull().alias("no_user"),
        F.col("page_id").isNull().alias("no_page"),
        action_time.isNull().alias("bad_time"),
        date.isNull().alias("bad_date"),
        F.coalesce(utc_day(action_time) != date, F.lit(False)).alias("date_mismatch"),
    )


# ---------------------------------------------------------------------------
# DuckDB twins, over the loader expressions ``events`` (clean shop events)
# and the raw ``visit_actions``; used by the tests as independent oracles.

FEED_ACTIONS_SQL = """feed_actions AS (
  SELECT CAST(event_time AS DATE) AS date, user_id, user_session AS session_id, page AS page_id,
         event_time AS action_time, CAST(NULL AS VARCHAR) AS search_keyword,
         CASE WHEN event_type = 'view' THEN cat END AS click_category_id,
         CASE WHEN event_type = 'view' THEN page END AS click_product_id,
         CASE WHEN event_type = 'cart' THEN [cat] ELSE CAST([] AS VARCHAR[]) END AS order_category_ids,
         CASE WHEN event_type = 'cart' THEN [page] ELSE CAST([] AS BIGINT[]) END AS order_product_ids,
         CASE WHEN event_type = 'purchase' THEN [cat] ELSE CAST([] AS VARCHAR[]) END AS pay_category_ids,
         CASE WHEN event_type = 'purchase' THEN [page] ELSE CAST([] AS BIGINT[]) END AS pay_product_ids,
         abs(user_id % 10) + 1 AS city_id
  FROM (SELECT *, coalesce(category_code, CAST(abs(coalesce(category_id, 0) % 50) + 1 AS VARCHAR)) AS cat,
               abs(coalesce(product_id, 0) % 200) + 1 AS page
        FROM events) e)"""

EVENTS_TO_ACTIONS_SQL = "SELECT * FROM feed_actions"


def sample_events_sql(rate: float = 0.1, seed: int = 42) -> str:
    """SQL of the whole-session sample: the 8-hex-digit key compared as fixed-width text."""
    import math

    threshold = f"{math.ceil(rate * (1 << 32)):08x}"
    return (f"SELECT * FROM events WHERE user_session IS NOT NULL "
            f"AND substr(md5('{seed}:' || user_session), 1, 8) < '{threshold}'")


DATASET_COUNTS_SQL = """SELECT (SELECT count(*) FROM shop_events)::BIGINT AS raw_rows, count(*)::BIGINT AS clean_rows,
       count(DISTINCT user_id)::BIGINT AS users, count(DISTINCT user_session)::BIGINT AS sessions
FROM events"""

DEDUPE_SHOP_EVENTS_SQL = """SELECT event_time, event_type, product_id, category_id, category_code, brand, price, user_id,
       user_session, count(*)::BIGINT AS copies
FROM events GROUP BY ALL"""


def _quality_sql() -> str:
    from clicklens.sources.loaders import sql_clean

    problems = ", ".join(f"({i + 1}, '{p}')" for i, p in enumerate(ACTION_PROBLEMS))
    return f"""SELECT p.problem, coalesce(c.row_count, 0)::BIGINT AS row_count
FROM (VALUES {problems}) p(pos, problem)
LEFT JOIN (
  SELECT 'no_session' AS problem, count_if(no_session) AS row_count FROM f
  UNION ALL SELECT 'no_user', count_if(no_user) FROM f
  UNION ALL SELECT 'no_page', count_if(no_page) FROM f
  UNION ALL SELECT 'bad_time', count_if(bad_time) FROM f
  UNION ALL SELECT 'bad_date', count_if(bad_date) FROM f
  UNION ALL SELECT 'date_mismatch', count_if(date_mismatch) FROM f
  UNION ALL SELECT 'repeated_row',
    (SELECT count(*) FROM actions) - (SELECT count(*) FROM (SELECT DISTINCT * FROM actions) d)
) c ON c.problem = p.problem
ORDER BY p.pos""".replace("FROM f", f"""FROM (
    SELECT {sql_clean('session_id')} IS NULL AS no_session, user_id IS NULL AS no_user, page_id IS NULL AS no_page,
           ts IS NULL AS bad_time, d IS NULL AS bad_date, coalesce(CAST(ts AS DATE) <> d, false) AS date_mismatch
    FROM (SELECT *, try_strptime({sql_clean('action_time')}, '%Y-%m-%d %H:%M:%S') AS ts,
                 CAST(try_strptime({sql_clean('date')}, '%Y-%m-%d') AS DATE) AS d
          FROM visit_actions) r) f""")


ACTION_QUALITY_REPORT_SQL = _quality_sql()
