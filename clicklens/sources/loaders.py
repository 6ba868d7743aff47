"""Typing and validation of the raw tables.

Each loader is a narrow projection (plus a filter for the shop feed), so it
fuses into the scan stage; nothing here shuffles except the user table's
one-row-per-user step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicklens import schemas
from clicklens.functions.text import clean_text, split_id_list, split_long_list
from clicklens.functions.time import parse_date, parse_utc_timestamp

# Reasons a raw shop event is set aside.
BAD_TIME = "bad_time"
NO_USER = "no_user"


def shop_event_time(raw_text: F.Column | str = "event_time") -> F.Column:
    """Event time of a raw shop event: first 19 characters of the trimmed text, read as UTC."""
    text = F.col(raw_text) if isinstance(raw_text, str) else raw_text
    return parse_utc_timestamp(F.substring(clean_text(text), 1, 19))


def typed_shop_events(raw: DataFrame) -> DataFrame:
    """Raw events typed, with ``reject_reason`` (NULL for valid rows) and the raw time text."""
    event_time = shop_event_time("event_time")
    reasons = F.concat_ws(
        ",",
        F.when(event_time.isNull(), F.lit(BAD_TIME)),
        F.when(F.col("user_id").isNull(), F.lit(NO_USER)),
    )
    return raw.select(
        event_time.alias("event_time"),
        clean_text("event_type").alias("event_type"),
        F.col("product_id"),
        F.col("category_id"),
        clean_text("category_code").alias("category_code"),
        clean_text("brand").alias("brand"),
        F.col("price"),
        F.col("user_id"),
        clean_text("user_session").alias("user_session"),
        F.col("event_time").alias("raw_event_time"),
        F.nullif(reasons, F.lit("")).alias("reject_reason"),
    )


def load_shop_events(raw: DataFrame) -> DataFrame:
    """Clean shop events: rows with a user and a valid event time, text trimmed, blanks NULL.

    Case is kept and exact repeats stay; the result does not depend on row
    order or partitioning.
    """
    return typed_shop_events(raw).where(F.col("reject_reason").isNull()).select(*schemas.SHOP_EVENT_COLUMNS)


def rejected_shop_events(raw: DataFrame) -> DataFrame:
    """Rows the shop loader sets aside, with the raw time text and the reason."""
    typed = typed_shop_events(raw).where(F.col("reject_reason").isNotNull())
    return typed.select(
        F.col("raw_event_time").alias("event_time"),
        *[c for c in schemas.SHOP_EVENT_COLUMNS if c != "event_time"],
        "reject_reason",
    )


def load_visit_actions(raw: DataFrame) -> DataFrame:
    """Typed action log, one row per raw row; nothing is dropped.

    ``-1`` placeholders for "no click" become NULL; id lists become arrays
    with blank elements dropped and non-numeric product ids removed.
    """
    click_category = clean_text("click_category_id")
    return raw.select(
        parse_date("date").alias("date"),
        F.col("user_id"),
        clean_text("session_id").alias("session_id"),
        F.col("page_id"),
        parse_utc_timestamp(clean_text("action_time")).alias("action_time"),
        clean_text("search_keyword").alias("search_keyword"),
        F.when(click_category != F.lit("-1"), click_category).alias("click_category_id"),
        F.when(F.col("click_product_id") != F.lit(-1), F.col("click_product_id")).alias("click_product_id"),
        split_id_list("order_category_ids").alias("order_category_ids"),
        split_long_list("order_product_ids").alias("order_product_ids"),
        split_id_list("pay_category_ids").alias("pay_category_ids"),
        split_long_list("pay_product_ids").alias("pay_product_ids"),
        F.col("city_id"),
    )


def _next_prefix(text: str) -> str:
    """The smallest text greater than every text starting with ``text``."""
    return text[:-1] + chr(ord(text[-1]) + 1)


def raw_date_prefilter(start=None, end=None, col: str = "date") -> F.Column | None:
    """A filter on raw ``yyyy-MM-dd`` text that Parquet can evaluate at the scan.

    It keeps every row whose trimmed, parsed date lies within the bounds:
    white space sorts before digits, so padded text is kept by ``< '0'``, and
    trailing characters after the last day of the range stay below the
    next prefix. The exact typed filter still runs afterwards.
    """
    cond = None
    c = F.col(col)
    if start is not None:
        cond = (c >= F.lit(str(start))) | (c < F.lit("0"))
    if end is not None:
        upper = c < F.lit(_next_prefix(str(end)))
        cond = upper if cond is None else cond & upper
    return cond


def load_user_profiles(raw: DataFrame) -> DataFrame:
    """One typed row per user.

    Rows sharing a ``user_id`` are identical copies, so any one serves; the
    de-duplication is a hash aggregate with map-side combining, which copes
    with any number of copies of one user.
    """
    typed = raw.select(
        F.col("user_id"),
        clean_text("username").alias("username"),
        clean_text("name").alias("name"),
        F.col("age"),
        clean_text("professional").alias("professional"),
        clean_text("city").alias("city"),
        clean_text("sex").alias("sex"),
    )
    others = [c for c in schemas.USER_COLUMNS if c != "user_id"]
    return typed.groupBy("user_id").agg(*[F.first(c).alias(c) for c in others]).select(*schemas.USER_COLUMNS)


__all__ = [
    "BAD_TIME",
    "NO_USER",
    "shop_event_time",
    "typed_shop_events",
    "load_shop_events",
    "rejected_shop_events",
    "load_visit_actions",
    "load_user_profiles",
    "raw_date_prefilter",
]


# ---------------------------------------------------------------------------
# DuckDB twins of the loaders, as common table expressions over the raw
# tables. Tests run them as an independent check of the Spark loaders.

# SQL text of the white space set trimmed from exported text.
SQL_WHITESPACE = "' ' || chr(9) || chr(10) || chr(13) || chr(11) || chr(12)"


def sql_clean(expr: str) -> str:
    """SQL for trimmed text with blank turned into NULL."""
    return f"nullif(trim({expr}, {SQL_WHITESPACE}), '')"


def sql_split_ids(expr: str) -> str:
    """SQL splitting a comma-joined list into trimmed, non-empty elements."""
    return (f"list_filter(list_transform(string_split(coalesce({expr}, ''), ','), "
            f"lambda e: trim(e, {SQL_WHITESPACE})), lambda e: e <> '')")


def sql_split_longs(expr: str) -> str:
    """SQL splitting a comma-joined list into its whole-number elements."""
    return (f"list_transform(list_filter({sql_split_ids(expr)}, lambda e: regexp_full_match(e, '[+-]?[0-9]+')), "
            f"lambda e: CAST(e AS BIGINT))")


LOADED_SHOP_EVENTS_SQL = f"""events AS (
  SELECT * FROM (
    SELECT try_strptime(substr({sql_clean('event_time')}, 1, 19), '%Y-%m-%d %H:%M:%S') AS event_time,
           {sql_clean('event_type')} AS event_type, product_id, category_id,
           {sql_clean('category_code')} AS category_code, {sql_clean('brand')} AS brand, price, user_id,
           {sql_clean('user_session')} AS user_session
    FROM shop_events) t
  WHERE event_time IS NOT NULL AND user_id IS NOT NULL)"""

LOADED_VISIT_ACTIONS_SQL = f"""actions AS (
  SELECT CAST(try_strptime({sql_clean('date')}, '%Y-%m-%d') AS DATE) AS date, user_id,
         {sql_clean('session_id')} AS session_id, page_id,
         try_strptime({sql_clean('action_time')}, '%Y-%m-%d %H:%M:%S') AS action_time,
         {sql_clean('search_keyword')} AS search_keyword,
         CASE WHEN {sql_clean('click_category_id')} <> '-1' THEN {sql_clean('click_category_id')} END
           AS click_category_id,
         CASE WHEN click_product_id <> -1 THEN click_product_id END AS click_product_id,
         {sql_split_ids('order_category_ids')} AS order_category_ids,
         {sql_split_longs('order_product_ids')} AS order_product_ids,
         {sql_split_ids('pay_category_ids')} AS pay_category_ids,
         {sql_split_longs('pay_product_ids')} AS pay_product_ids,
         city_id
  FROM visit_actions)"""

LOADED_USER_PROFILES_SQL = f"""users AS (
  SELECT DISTINCT user_id, {sql_clean('username')} AS username, {sql_clean('name')} AS name, age,
         {sql_clean('professional')} AS professional, {sql_clean('city')} AS city, {sql_clean('sex')} AS sex
  FROM user_profiles)"""

LOAD_SHOP_EVENTS_SQL = "SELECT * FROM events"
LOAD_VISIT_ACTIONS_SQL = "SELECT * FROM actions"
LOAD_USER_PROFILES_SQL = "SELECT * FROM users"
