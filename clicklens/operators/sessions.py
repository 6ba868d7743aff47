"""Session measures and histograms, cohort filters and whole-session matching.

A session is the set of rows sharing a ``session_id`` that the input
supplies; sessions are never inferred from time gaps. Rows without a
session id belong to no session.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions.text import normalized, trimmed
from clicklens.functions.time import seconds_between, utc_day

# Duration buckets in seconds, inclusive bounds (upper None = open); a
# duration of 0 counts in the first bucket.
DURATION_BUCKETS = [
    ("1s_3s", 0, 3), ("4s_6s", 4, 6), ("7s_9s", 7, 9), ("10s_30s", 10, 30), ("30s_60s", 31, 60),
    ("1m_3m", 61, 180), ("3m_10m", 181, 600), ("10m_30m", 601, 1800), ("30m", 1801, None),
]
# Depth buckets in distinct pages, inclusive bounds; 0 pages is in none.
STEP_BUCKETS = [
    ("1_3", 1, 3), ("4_6", 4, 6), ("7_9", 7, 9), ("10_30", 10, 30), ("30_60", 31, 60), ("60", 61, None),
]

DURATION_COLUMNS = [f"visit_length_{name}" for name, _, _ in DURATION_BUCKETS]
STEP_COLUMNS = [f"step_length_{name}" for name, _, _ in STEP_BUCKETS]
STATS_COLUMNS = ["session_count", *DURATION_COLUMNS, *STEP_COLUMNS]

# Defaults at which the age bounds switch off.
DEFAULT_MIN_AGE = 0
DEFAULT_MAX_AGE = 999


def _in_bucket(c: F.Column, low: int, high: int | None) -> F.Column:
    cond = c >= F.lit(low)
    if high is not None:
        cond = cond & (c <= F.lit(high))
    return cond


def session_metrics(actions: DataFrame, extra_aggs: Iterable[F.Column] = ()) -> DataFrame:
    """Per session: first and last action time, length in seconds and depth in distinct pages.

    ``step_length`` counts distinct pages, not actions. The distinct count is
    planned by Spark as a two-level aggregate on (session, page) and then on
    session, so even a crawler session with a huge share of all rows is
    spread over many tasks before the final per-session merge.
    """
    agg = (actions.where(F.col("session_id").isNotNull())
           .groupBy("session_id")
           .agg(F.min("action_time").alias("start_time"),
                F.max("action_time").alias("end_time"),
                F.countDistinct("page_id").cast("bigint").alias("step_length"),
                *extra_aggs))
    visit_length = F.coalesce(seconds_between("start_time", "end_time"), F.lit(0)).cast("bigint")
    extra = [c for c in agg.columns if c not in ("session_id", "start_time", "end_time", "step_length")]
    return agg.select("session_id", "start_time", "end_time", visit_length.alias("visit_length"),
                      "step_length", *extra)


def histogram_aggs() -> list[F.Column]:
    """The sixteen histogram counts over a table of session metrics."""
    d, s = F.col("visit_length"), F.col("step_length")
    cols = [F.count(F.lit(1)).cast("bigint").alias("session_count")]
    cols += [F.count_if(_in_bucket(d, lo, hi)).cast("bigint").alias(f"visit_length_{n}")
             for n, lo, hi in DURATION_BUCKETS]
    cols += [F.count_if(_in_bucket(s, lo, hi)).cast("bigint").alias(f"step_length_{n}")
             for n, lo, hi in STEP_BUCKETS]
    return cols


def session_stats(metrics: DataFrame) -> DataFrame:
    """One row: session count and the duration and depth histograms.

    A single global aggregate with partial counts per task; empty input
    gives one row of zeros.
    """
    return metrics.agg(*histogram_aggs()).select(*STATS_COLUMNS)


def session_stats_by_city(actions: DataFrame) -> DataFrame:
    """Session histograms per city, a session belonging to its smallest ``city_id``."""
    metrics = session_metrics(actions, [F.min("city_id").alias("city_id")])
    return metrics.groupBy("city_id").agg(*histogram_aggs()).select("city_id", *STATS_COLUMNS)


def daily_session_stats(actions: DataFrame) -> DataFrame:
    """Session histograms per UTC day of each session's start; sessions without a start are left out."""
    metrics = session_metrics(actions).where(F.col("start_time").isNotNull())
    return (metrics.withColumn("day", utc_day("start_time"))
            .groupBy("day").agg(*histogram_aggs()).select("day", *STATS_COLUMNS))


def drop_missing_keys(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Rows whose key columns are all present: not NULL and, for text, not blank."""
    cond = F.lit(True)
    for c in cols:
        present = F.col(c).isNotNull()
        if isinstance(df.schema[c].dataType, T.StringType):
            present = present & (trimmed(c) != F.lit(""))
        cond = cond & present
    return df.where(cond)


def filter_dates(df: DataFrame, start: date | str | None = None, end: date | str | None = None,
                 col: str = "date") -> DataFrame:
    """Keep rows whose date lies within the inclusive bounds; each bound applies alone.

    A NULL date fails any set bound. Bounds are literals on the bare typed
    column, so they reach a Parquet scan as pushed filters.
    """
    cond = F.lit(True)
    if start is not None:
        cond = cond & (F.col(col) >= F.lit(start).cast("date"))
    if end is not None:
        cond = cond & (F.col(col) <= F.lit(end).cast("date"))
    return df if start is None and end is None else df.where(cond)


def filter_users(users: DataFrame, min_age: int = DEFAULT_MIN_AGE, max_age: int = DEFAULT_MAX_AGE,
                 sex: str | None = None, professions: Iterable[str] = (),
                 cities: Iterable[str] = ()) -> DataFrame:
    """Users passing every set attribute filter.

    An age bound at its default is off; a set bound fails a NULL age. Sex
    compares ignoring case and padding; profession and city must equal one
    of the trimmed list entries exactly.
    """
    cond = F.lit(True)
    if min_age != DEFAULT_MIN_AGE:
        cond = cond & (F.col("age") >= F.lit(min_age))
    if max_age != DEFAULT_MAX_AGE:
        cond = cond & (F.col("age") <= F.lit(max_age))
    if sex is not None and sex.strip() != "":
        cond = cond & (normalized("sex") == F.lit(sex.strip().lower()))
    profs = [p.strip() for p in professions if p is not None and p.strip() != ""]
    if profs:
        cond = cond & F.col("professional").isin(*profs)
    city_list = [c.strip() for c in cities if c is not None and c.strip() != ""]
    if city_list:
        cond = cond & F.col("city").isin(*city_list)
    return users.where(F.coalesce(cond, F.lit(False)))


def cohort_actions(actions: DataFrame, users: DataFrame, min_age: int = DEFAULT_MIN_AGE,
                   max_age: int = DEFAULT_MAX_AGE, sex: str | None = None,
                   professions: Iterable[str] = (), cities: Iterable[str] = ()) -> DataFrame:
    """Actions of the users passing the attribute filters; no user column is added.

    A left semi join on ``user_id``: actions of users missing from the user
    table drop out even with no filter set. The user table grows with the
    data, so the strategy is left to Spark (AQE may broadcast it at run time
    when it measures small).
    """
    cohort = filter_users(users, min_age, max_age, sex, professions, cities).select("user_id")
    return actions.where(F.col("user_id").isNotNull()).join(cohort, "user_id", "left_semi").select(*actions.columns)


def matching_sessions(actions: DataFrame, keywords: Iterable[str] = (),
                      category_ids: Iterable[str] = ()) -> DataFrame:
    """Every row of each session that searched a listed keyword or clicked a listed category.

    Matching is exact and case-sensitive; order and payment categories do
    not count. Implemented as a semi join of the rows against the distinct
    matching session ids (a join, not a window, so AQE can split a session
    holding a huge share of the rows).
    """
    kws = [k for k in keywords if k is not None]
    cats = [c for c in category_ids if c is not None]
    with_session = actions.where(F.col("session_id").isNotNull())
    if not kws and not cats:
        return with_session
    hit = F.lit(False)
    if kws:
        hit = hit | F.coalesce(F.col("search_keyword").isin(*kws), F.lit(False))
    if cats:
        hit = hit | F.coalesce(F.col("click_category_id").isin(*cats), F.lit(False))
    hits = with_session.where(hit).select("session_id").distinct()
    return with_session.join(hits, "session_id", "left_semi").select(*actions.columns)


def long_sessions(events: DataFrame, min_events: int = 1000) -> DataFrame:
    """Shop sessions with more than ``min_events`` rows: crawlers and other extreme activity.

    A plain hash aggregate: its map-side combine collapses a hot session to
    one partial row per task before the shuffle.
    """
    agg = (events.where(F.col("user_session").isNotNull())
           .groupBy("user_session")
           .agg(F.min("user_id").alias("user_id"),
                F.count(F.lit(1)).cast("bigint").alias("events"),
                F.min("event_time").alias("first_time"),
                F.max("event_time").alias("last_time"),
                F.count_if(F.col("event_type") == F.lit("view")).cast("bigint").alias("views")))
    return agg.where(F.col("events") > F.lit(min_events))


def duration_distribution(stats: DataFrame) -> DataFrame:
    """Dashboard series: the nine duration buckets in order with counts and shares."""
    labels = ["1-3s", "4-6s", "7-9s", "10-30s", "30-60s", "1-3m", "3-10m", "10-30m", ">30m"]
    parts = ", ".join(f"{i + 1}, '{lab}', `{col}`" for i, (lab, col) in enumerate(zip(labels, DURATION_COLUMNS)))
    stacked = stats.selectExpr("session_count", f"stack(9, {parts}) as (position, bucket, sessions)")
    share = F.coalesce(F.try_divide(F.col("sessions").cast("double"), F.col("session_count").cast("double")),
                       F.lit(0.0))
    return stacked.select(F.col("position").cast("int"), "bucket", F.col("sessions").cast("bigint"),
                          share.alias("share"))


def step_distribution(stats: DataFrame) -> DataFrame:
    """Dashboard series: the six depth buckets in order with their counts."""
    labels = ["1-3", "4-6", "7-9", "10-30", "30-60", ">60"]
    parts = ", ".join(f"{i + 1}, '{lab}', `{col}`" for i, (lab, col) in enumerate(zip(labels, STEP_COLUMNS)))
    stacked = stats.selectExpr(f"stack(6, {parts}) as (position, bucket, sessions)")
    return stacked.select(F.col("position").cast("int"), "bucket", F.col("sessions").cast("bigint"))


# ---------------------------------------------------------------------------
# DuckDB twins over a loaded action table named by ``{source}``; used by the
# tests as independent oracles.

SESSION_METRICS_SQL = """SELECT session_id, min(action_time) AS start_time, max(action_time) AS end_time,
       coalesce(CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT), 0) AS visit_length,
       count(DISTINCT page_id)::BIGINT AS step_length
FROM {source} WHERE session_id IS NOT NULL GROUP BY session_id"""


def histogram_sql() -> str:
    """SQL select list of the sixteen histogram counts over columns visit_length and step_length."""
    def bucket(col: str, lo: int, hi: int | None) -> str:
        cond = f"{col} >= {lo}" + (f" AND {col} <= {hi}" if hi is not None else "")
        return f"coalesce(count_if({cond}), 0)::BIGINT"

    parts = ["count(*)::BIGINT AS session_count"]
    parts += [f"{bucket('visit_length', lo, hi)} AS visit_length_{n}" for n, lo, hi in DURATION_BUCKETS]
    parts += [f"{bucket('step_length', lo, hi)} AS step_length_{n}" for n, lo, hi in STEP_BUCKETS]
    return ", ".join(parts)


SESSION_STATS_SQL = "SELECT " + histogram_sql() + " FROM ({metrics}) m"

DAILY_SESSION_STATS_SQL = ("SELECT CAST(start_time AS DATE) AS day, " + histogram_sql()
                           + " FROM ({metrics}) m WHERE start_time IS NOT NULL GROUP BY 1")

SESSION_STATS_BY_CITY_SQL = ("SELECT city_id, " + histogram_sql() + """ FROM (
  SELECT session_id, min(city_id) AS city_id,
         coalesce(CAST(epoch(max(action_time)) - epoch(min(action_time)) AS BIGINT), 0) AS visit_length,
         count(DISTINCT page_id)::BIGINT AS step_length
  FROM actions WHERE session_id IS NOT NULL GROUP BY session_id) m GROUP BY city_id""")

DURATION_DISTRIBUTION_SQL = """SELECT b.position, b.bucket, CASE b.position """ + " ".join(
    f"WHEN {i + 1} THEN s.{c}" for i, c in enumerate(DURATION_COLUMNS)) + """ END AS sessions,
  CASE WHEN s.session_count = 0 THEN 0.0 ELSE (CASE b.position """ + " ".join(
    f"WHEN {i + 1} THEN s.{c}" for i, c in enumerate(DURATION_COLUMNS)) + """ END)::DOUBLE / s.session_count END AS share
FROM ({stats}) s, (VALUES (1, '1-3s'), (2, '4-6s'), (3, '7-9s'), (4, '10-30s'), (5, '30-60s'), (6, '1-3m'),
                  (7, '3-10m'), (8, '10-30m'), (9, '>30m')) b(position, bucket)
ORDER BY b.position"""

STEP_DISTRIBUTION_SQL = """SELECT b.position, b.bucket, CASE b.position """ + " ".join(
    f"WHEN {i + 1} THEN s.{c}" for i, c in enumerate(STEP_COLUMNS)) + """ END AS sessions
FROM ({stats}) s, (VALUES (1, '1-3'), (2, '4-6'), (3, '7-9'), (4, '10-30'), (5, '30-60'), (6, '>60')) b(position, bucket)
ORDER BY b.position"""

COHORT_ACTIONS_SQL = """SELECT * FROM actions WHERE user_id IN (
  SELECT user_id FROM users
  WHERE age BETWEEN 18 AND 60 AND lower(trim(sex, {ws})) = 'female'
    AND professional IN ('engineer', 'teacher', 'nurse') AND city IN ('Qarvessa', 'Lunmere', 'Vedaro'))"""

MATCHING_SESSIONS_SQL = """SELECT * FROM actions WHERE session_id IN (
  SELECT session_id FROM actions
  WHERE search_keyword IN ('thermos', 'kettle', 'teapot') OR click_category_id IN ('1', '2', '3', '4', '5'))"""

LONG_SESSIONS_SQL = """SELECT user_session, min(user_id) AS user_id, count(*)::BIGINT AS events,
       min(event_time) AS first_time, max(event_time) AS last_time, count_if(coalesce(event_type = 'view', false))::BIGINT AS views
FROM events WHERE user_session IS NOT NULL GROUP BY user_session HAVING count(*) > 1000"""
