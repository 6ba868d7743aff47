"""Category touches, counts, side-by-side stats and the top-ten rankings.

Every click and every category named in an order or a payment is one touch.
All counts come from a single ``inline`` over the action log followed by one
hash aggregate; the number of categories does not grow with the data, so the
aggregate combines map-side down to a few rows per task before it shuffles.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clicklens.functions.text import normalized

CLICK, ORDER, PAY = "click", "order", "pay"
TOP_K = 10

STAT_COLUMNS = ["category_id", "click_count", "order_count", "pay_count"]


def _touch_array() -> F.Column:
    """Array of ``struct(category_id, kind)``, one per touch of the row."""
    def tagged(ids: F.Column, kind: str) -> F.Column:
        return F.transform(ids, lambda x: F.struct(x.alias("category_id"), F.lit(kind).alias("kind")))

    click = F.when(
        F.col("click_category_id").isNotNull(),
        F.array(F.struct(F.col("click_category_id").alias("category_id"), F.lit(CLICK).alias("kind"))),
    ).otherwise(F.array().cast("array<struct<category_id:string,kind:string>>"))
    return F.concat(
        click,
        tagged(F.coalesce(F.col("order_category_ids"), F.array().cast("array<string>")), ORDER),
        tagged(F.coalesce(F.col("pay_category_ids"), F.array().cast("array<string>")), PAY),
    )


def category_touches(actions: DataFrame) -> DataFrame:
    """One row per click and per category of each order and payment, repeats kept."""
    return actions.select("session_id", "date", F.inline(_touch_array()))


def category_counts(actions: DataFrame) -> DataFrame:
    """Touches per (kind, category): three separate tallies in one aggregate."""
    return (category_touches(actions)
            .groupBy("kind", "category_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("touches"))
            .select("kind", "category_id", "touches"))


def _stat_aggs() -> list[F.Column]:
    return [
        F.count_if(F.col("kind") == F.lit(CLICK)).cast("bigint").alias("click_count"),
        F.count_if(F.col("kind") == F.lit(ORDER)).cast("bigint").alias("order_count"),
        F.count_if(F.col("kind") == F.lit(PAY)).cast("bigint").alias("pay_count"),
    ]


def category_stats(actions: DataFrame) -> DataFrame:
    """Click, order and payment counts per category side by side, zero-filled, in one pass.

    Equivalent to full outer joins of the three tallies, without the joins:
    a category that was only paid still appears.
    """
    return category_touches(actions).groupBy("category_id").agg(*_stat_aggs()).select(*STAT_COLUMNS)


def _rank_order() -> list[F.Column]:
    return [F.col("click_count").desc(), F.col("order_count").desc(), F.col("pay_count").desc(),
            F.col("category_id").asc()]


def top_categories(stats: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` leading categories by clicks, then orders, then payments; ties by id.

    ``orderBy`` + ``limit`` plans as a top-k (TakeOrderedAndProject), so only
    ``k`` rows per task reach the final merge; the rank is numbered over
    those ``k`` rows alone.
    """
    leaders = stats.orderBy(*_rank_order()).limit(k)
    ranked = leaders.withColumn("rank", F.row_number().over(Window.orderBy(*_rank_order())).cast("int"))
    return ranked.select("rank", *STAT_COLUMNS)


def daily_top_categories(actions: DataFrame, k: int = TOP_K) -> DataFrame:
    """Each day's ``k`` leading categories, ranked like :func:`top_categories`.

    Stats are aggregated per (date, category) first, so the ranking window
    sees at most one row per category per day.
    """
    touches = category_touches(actions).where(F.col("date").isNotNull())
    stats = touches.groupBy("date", "category_id").agg(*_stat_aggs())
    w = Window.partitionBy("date").orderBy(*_rank_order())
    ranked = stats.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("date", "rank", *STAT_COLUMNS)


def filter_any_of(df: DataFrame, col: str, values: Iterable[str]) -> DataFrame:
    """Rows whose text column, or any element of whose list column, is one of ``values``.

    Matching ignores case and surrounding white space. An empty ``values``
    keeps every row. A row-local filter: no shuffle.
    """
    wanted = sorted({v.strip().lower() for v in values if v is not None})
    if not wanted:
        return df
    return df.where(_any_of(df, col, wanted))


def _any_of(df: DataFrame, col: str, wanted: list[str]) -> F.Column:
    lits = [F.lit(v) for v in wanted]

    def listed(x: F.Column) -> F.Column:
        return normalized(x).isin(*lits)

    if isinstance(df.schema[col].dataType, T.ArrayType):
        return F.coalesce(F.exists(F.col(col), listed), F.lit(False))
    return F.coalesce(listed(F.col(col)), F.lit(False))


def actions_touching_categories(actions: DataFrame, values: Iterable[str]) -> DataFrame:
    """Actions touching any listed category by click, order or payment.

    Matching ignores case and surrounding white space. An empty list keeps
    every row. A row-local filter: no shuffle.
    """
    wanted = sorted({v.strip().lower() for v in values if v is not None})
    if not wanted:
        return actions
    hit = (_any_of(actions, "click_category_id", wanted) | _any_of(actions, "order_category_ids", wanted)
           | _any_of(actions, "pay_category_ids", wanted))
    return actions.where(hit)


def category_series(top: DataFrame) -> DataFrame:
    """Dashboard bar series of ranked categories: Clicks, Orders and Payments rows."""
    stacked = top.selectExpr(
        "rank", "category_id",
        "stack(3, 'Clicks', click_count, 'Orders', order_count, 'Payments', pay_count) as (series, value)",
    )
    return stacked.select(F.col("rank").cast("int"), "category_id", "series", F.col("value").cast("bigint"))


# ---------------------------------------------------------------------------
# DuckDB twins, over a loaded action table named by ``{source}``; used by the
# tests as independent oracles.

CATEGORY_TOUCHES_SQL = """SELECT session_id, date, click_category_id AS category_id, 'click' AS kind
FROM {source} WHERE click_category_id IS NOT NULL
UNION ALL SELECT session_id, date, unnest(order_category_ids) AS category_id, 'order' AS kind FROM {source}
UNION ALL SELECT session_id, date, unnest(pay_category_ids) AS category_id, 'pay' AS kind FROM {source}"""

CATEGORY_COUNTS_SQL = """SELECT kind, category_id, count(*)::BIGINT AS touches
FROM ({touches}) t GROUP BY kind, category_id"""

CATEGORY_STATS_SQL = """SELECT category_id, count_if(kind = 'click')::BIGINT AS click_count,
       count_if(kind = 'order')::BIGINT AS order_count, count_if(kind = 'pay')::BIGINT AS pay_count
FROM ({touches}) t GROUP BY category_id"""

TOP_CATEGORIES_SQL = """SELECT CAST(row_number() OVER (ORDER BY click_count DESC, order_count DESC, pay_count DESC,
                                         category_id) AS INTEGER) AS rank,
       category_id, click_count, order_count, pay_count
FROM ({stats}) s ORDER BY rank LIMIT 10"""

DAILY_TOP_CATEGORIES_SQL = """SELECT date, rank, category_id, click_count, order_count, pay_count FROM (
  SELECT date, CAST(row_number() OVER (PARTITION BY date ORDER BY click_count DESC, order_count DESC,
                                       pay_count DESC, category_id) AS INTEGER) AS rank,
         category_id, click_count, order_count, pay_count
  FROM (SELECT date, category_id, count_if(kind = 'click')::BIGINT AS click_count,
               count_if(kind = 'order')::BIGINT AS order_count, count_if(kind = 'pay')::BIGINT AS pay_count
        FROM ({touches}) t WHERE date IS NOT NULL GROUP BY date, category_id) s) r
WHERE rank <= 10"""

CATEGORY_SERIES_SQL = """SELECT rank, category_id, 'Clicks' AS series, click_count AS value FROM ({top}) a
UNION ALL SELECT rank, category_id, 'Orders', order_count FROM ({top}) b
UNION ALL SELECT rank, category_id, 'Payments', pay_count FROM ({top}) c"""

ACTIONS_TOUCHING_CATEGORIES_SQL = """SELECT * FROM actions
WHERE coalesce(lower(trim(click_category_id, {ws})) IN ({values}), false)
   OR len(list_filter(order_category_ids, lambda e: lower(trim(e, {ws})) IN ({values}))) > 0
   OR len(list_filter(pay_category_ids, lambda e: lower(trim(e, {ws})) IN ({values}))) > 0"""
