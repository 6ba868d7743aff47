"""How shoppers get to a purchase: steps within a time limit, the view before it, returns, and orders of buying.

A crawler account or a very long session may hold a large part of all rows, so
rows are first reduced to what a second, a session or a day can hold, and
histories are cut into pieces by time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clicklens.functions.category import CATEGORY_BUCKETS, folded_category
from clicklens.functions.numeric import safe_ratio
from clicklens.functions.time import utc_day

FUNNEL_SECONDS = 30 * 60
PIECE_SECONDS = 6 * 3600
RETURN_DAYS = 7
SEQUENCE_SUPPORT = 0.01
MIN_SHOPPERS = 2


def page_flow_funnel(actions: DataFrame, flow: Sequence[int], limit_seconds: int = FUNNEL_SECONDS) -> DataFrame:
    """Per step of a flow of different pages, the sessions that get there in order and within the time limit.

    A session's visits are cut into pieces as long as the limit, and each
    piece also sees the next one's, so whatever starts in a piece ends in its
    sight. There, one pass over the visits keeps for each step the latest
    start of a way that leads to it: the later the start, the more time is left.
    """
    flow = list(flow)
    if len(set(flow)) < len(flow):
        raise ValueError("a page may occur only once in the flow")
    piece = F.floor(F.col("t") / F.lit(limit_seconds))
    visits = actions.where(F.col("session_id").isNotNull() & F.col("action_time").isNotNull() & F.col("page_id").isin(*flow)).select(
        "session_id", F.unix_seconds("action_time").alias("t"),
        (F.array_position(F.array(*[F.lit(p).cast("long") for p in flow]), F.col("page_id")) - 1).alias("step"))
    pieces = visits.select("session_id", F.explode(F.array(piece - 1, piece)).alias("piece"), "t", "step").groupBy(
        "session_id", "piece").agg(F.array_sort(F.collect_set(F.struct("t", "step"))).alias("visits"))

    def visit(starts: F.Column, own: F.Column) -> F.Column:
        before = F.get(starts, own["step"].cast("int") - 1)
        start = F.when(own["step"] == 0, F.when(own["t"] < (F.col("piece") + 1) * limit_seconds, own["t"])).when(
            own["t"] - before <= limit_seconds, before)
        return F.transform(starts, lambda s, i: F.when(i == own["step"], F.greatest(s, start)).otherwise(s))

    starts = F.aggregate("visits", F.array_repeat(F.lit(None).cast("long"), len(flow)), visit)
    reached = pieces.select("session_id", F.size(F.array_compact(starts)).alias("reached")).groupBy("session_id").agg(
        F.max("reached").alias("reached"))
    counts = reached.agg(*[F.count_if(F.col("reached") > k).alias(f"n{k}") for k in range(len(flow))])
    steps = [F.struct(F.lit(k + 1).alias("step"), F.lit(page).cast("long").alias("page_id"), F.col(f"n{k}").alias("sessions"),
                      safe_ratio(f"n{k}", f"n{k - 1}" if k else F.lit(None)).alias("step_rate"),
                      safe_ratio(f"n{k}", "n0").alias("total_rate")) for k, page in enumerate(flow)]
    return counts.select(F.inline(F.array(*steps)))


def _by_category(events: DataFrame, event_type: str, *columns: str) -> DataFrame:
    return events.where(F.col("event_type") == event_type).select(
        "user_id", folded_category("category_code", "category_id", CATEGORY_BUCKETS).alias("category"), *columns)


def attribute_purchases(events: DataFrame, piece_seconds: int = PIECE_SECONDS) -> DataFrame:
    """Every purchase with the shopper's latest view of its category at or before it, in any session.

    Views of one second count as one, with the smallest product id. The latest
    view is looked for within pieces of a few hours; only a purchase that has
    none there takes the last one of the pieces before.
    """
    piece = F.floor(F.unix_seconds("event_time") / F.lit(piece_seconds)).alias("piece")
    views = _by_category(events, "view", "event_time", "product_id").groupBy("user_id", "category", "event_time").agg(
        F.min("product_id").alias("viewed"))
    marks = views.select("user_id", "category", "event_time", F.lit(None).cast("long").alias("product_id"),
                         F.struct("event_time", "viewed").alias("view"), piece).unionByName(
        _by_category(events, "purchase", "event_time", "product_id").select("*", F.lit(None).alias("view"), piece))
    key = ["user_id", "category"]
    # Of a second's rows, the view comes first.
    inside = Window.partitionBy(*key, "piece").orderBy("event_time", F.col("view").isNull())
    before = Window.partitionBy(*key).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    purchases = marks.withColumn("seen", F.last("view", ignorenulls=True).over(inside)).where(F.col("view").isNull())
    earlier = marks.groupBy(*key, "piece").agg(F.max("view").alias("view")).select(
        *key, "piece", F.last("view", ignorenulls=True).over(before).alias("earlier"))
    found = purchases.join(earlier, [*key, "piece"], "left").withColumn("seen", F.coalesce("seen", "earlier"))
    return found.select("user_id", "category", "product_id", F.col("event_time").alias("purchase_time"),
                        F.col("seen.event_time").alias("view_time"), F.col("seen.viewed").alias("view_product_id"),
                        (F.unix_seconds("event_time") - F.unix_seconds("seen.event_time")).alias("seconds_between"))


def return_purchases(events: DataFrame, days: int = RETURN_DAYS) -> DataFrame:
    """Per category, purchases by shoppers who had viewed it in another session within ``days`` before.

    Views are reduced to their first and last time per session and day. Whether
    one lies in the interval then follows from the day's first view on the
    purchase's own day, from its last view on the earliest day, and from its
    mere existence between. Two sessions at each end are enough to find one
    that isn't the purchase's own, so a purchase meets at most four rows a day.
    """
    key = ["user_id", "category", "day"]
    views = _by_category(events.where(F.col("user_session").isNotNull()), "view", "event_time", "user_session").groupBy(
        "user_id", "category", utc_day("event_time").alias("day"), F.col("user_session").alias("other")).agg(
        F.min("event_time").alias("first"), F.max("event_time").alias("last"))
    views = views.select("*", F.row_number().over(Window.partitionBy(*key).orderBy("first", "other")).alias("early"),
                         F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("last"), "other")).alias("late")).where(
        "early <= 2 OR late <= 2")
    purchases = _by_category(events, "purchase", "event_time", "user_session").groupBy(
        "user_id", "category", "event_time", "user_session").agg(F.count(F.lit(1)).alias("n"))
    day = utc_day("event_time")
    met = purchases.withColumn("day", F.explode(F.sequence(F.date_sub(day, days), day))).join(views, key, "left")
    earliest = F.timestamp_seconds(F.unix_seconds("event_time") - days * 86400)
    returning = (F.col("other") != F.col("user_session")) & (F.col("first") <= F.col("event_time")) & (F.col("last") >= earliest)
    each = met.groupBy(*purchases.columns).agg(F.coalesce(F.bool_or(returning), F.lit(False)).alias("returning"))
    counts = each.groupBy("category").agg(F.sum("n").alias("purchases"),
                                          F.sum(F.when(F.col("returning"), F.col("n")).otherwise(0)).alias("returning"))
    return counts.withColumn("return_rate", F.col("returning") / F.col("purchases"))


def category_sequences(events: DataFrame, min_support: float = SEQUENCE_SUPPORT) -> DataFrame:
    """Orders of two or more categories that enough shoppers bought one after another.

    Mined by prefix projection from each shopper's purchases, those of one
    second together. At least ``MIN_SHOPPERS`` shoppers must support a
    sequence, and ``min_support`` of those with purchases at two times or more.
    """
    at_once = _by_category(events, "purchase", "event_time").groupBy("user_id", "event_time").agg(
        F.sort_array(F.collect_set("category")).alias("items"))
    histories = at_once.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("event_time", "items"))).alias("own")).where(
        F.size("own") > 1).select(F.col("own.items").alias("sequence")).persist()
    try:
        shoppers = histories.count()
        needed = max(MIN_SHOPPERS, -int(-shoppers * min_support // 1))
        if shoppers < needed:
            return events.sparkSession.createDataFrame([], "sequence array<string>, shoppers long, support double")
        # Half a shopper less, so that rounding can't raise the number that is asked for.
        miner = PrefixSpan(minSupport=(needed - 0.5) / shoppers, maxPatternLength=2 ** 31 - 1)
        found = miner.findFrequentSequentialPatterns(histories)
        single = (F.size("sequence") > 1) & F.forall("sequence", lambda items: F.size(items) == 1)
        return found.where(single).select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("shoppers"),
                                          (F.col("freq") / shoppers).alias("support"))
    finally:
        histories.unpersist()


# ---------------------------------------------------------------------------
# DuckDB twins over the clean shop events ``events`` and the loaded actions
# ``actions``; used by the tests as independent oracles.

PAGE_FLOW_FUNNEL_SQL = """WITH RECURSIVE flow(step, page_id) AS (SELECT * FROM (VALUES {steps}) f),
v AS (SELECT DISTINCT session_id, page_id, action_time AS t FROM actions
      WHERE session_id IS NOT NULL AND page_id IS NOT NULL AND action_time IS NOT NULL),
w(session_id, start, t, step) AS (
  SELECT session_id, t, t, 1 FROM v JOIN flow USING (page_id) WHERE step = 1
  UNION
  SELECT w.session_id, w.start, v.t, w.step + 1 FROM w JOIN flow f ON f.step = w.step + 1
  JOIN v ON v.session_id = w.session_id AND v.page_id = f.page_id AND v.t >= w.t AND v.t <= w.start + INTERVAL 30 MINUTE),
n AS (SELECT f.step, f.page_id, count(DISTINCT w.session_id) AS sessions FROM flow f LEFT JOIN w USING (step) GROUP BY ALL)
SELECT step, page_id::BIGINT AS page_id, sessions, sessions / nullif(lag(sessions) OVER (ORDER BY step), 0) AS step_rate,
       sessions / nullif(first(sessions) OVER (ORDER BY step), 0) AS total_rate
FROM n"""

_CATEGORY_SQL = "coalesce(category_code, CAST(abs(coalesce(category_id, 0) % 50) + 1 AS VARCHAR)) AS category"

ATTRIBUTE_PURCHASES_SQL = f"""WITH e AS (SELECT *, {_CATEGORY_SQL} FROM events),
v AS (SELECT user_id, category, event_time AS view_time, min(product_id) AS view_product_id
      FROM e WHERE event_type = 'view' GROUP BY ALL)
SELECT p.user_id, p.category, p.product_id, p.event_time AS purchase_time, v.view_time, v.view_product_id,
       CAST(epoch(p.event_time) - epoch(v.view_time) AS BIGINT) AS seconds_between
FROM (SELECT * FROM e WHERE event_type = 'purchase') p
ASOF LEFT JOIN v ON v.user_id = p.user_id AND v.category = p.category AND v.view_time <= p.event_time"""

RETURN_PURCHASES_SQL = f"""WITH e AS (SELECT *, {_CATEGORY_SQL} FROM events),
p AS (SELECT category, EXISTS (
        SELECT 1 FROM e v WHERE v.event_type = 'view' AND v.user_id = e.user_id AND v.category = e.category
        AND v.user_session <> e.user_session AND v.event_time <= e.event_time
        AND v.event_time >= e.event_time - INTERVAL 7 DAY) AS back
      FROM e WHERE event_type = 'purchase')
SELECT category, count(*) AS purchases, count_if(back)::BIGINT AS returning, count_if(back) / count(*) AS return_rate
FROM p GROUP BY category"""
