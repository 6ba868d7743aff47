"""A session holding a third of all rows is split across tasks, with exact results."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from clicklens.operators import paths
from clicklens.operators.ordering import session_lags


def _rows_with_hot_session(spark, hot_rows=30_000, cold_sessions=6_000):
    # Made-up sessions: one crawler-like session plus many short ones.
    rng = random.Random(7)
    base = dt.datetime(2024, 3, 1)
    rows = [("crawler", base + dt.timedelta(seconds=rng.randint(0, 86_400 * 30)), rng.randint(1, 20))
            for _ in range(hot_rows)]
    for s in range(cold_sessions):
        start = rng.randint(0, 86_400 * 30)
        rows += [(f"s{s:05d}", base + dt.timedelta(seconds=start + 10 * j), rng.randint(1, 20))
                 for j in range(rng.randint(1, 9))]
    return spark.createDataFrame(rows, "session_id string, action_time timestamp, page_id bigint")


@pytest.mark.parametrize("reuse", ["true", "false"])
@pytest.mark.parametrize("depth", [1, 2])
def test_lags_match_a_plain_window(spark, reuse, depth):
    df = _rows_with_hot_session(spark).withColumn("extra", F.hash("action_time")).withColumn("more", F.lit("x"))
    w = Window.partitionBy("session_id").orderBy("action_time", "page_id")
    expected = df.select("*", *[F.lag("page_id", k).over(w).alias(f"lag_{k}") for k in range(1, depth + 1)])
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", reuse)
    try:
        lagged = session_lags(df, depth=depth)
        assert lagged.exceptAll(expected).count() == 0 and lagged.count() == expected.count()
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)


def test_hot_session_is_cut_into_many_pieces(spark):
    plan = session_lags(_rows_with_hot_session(spark, 100, 10))._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(session_id" in plan and "_piece" in plan and "rangepartitioning" not in plan


def test_conversion_with_hot_session_matches_plain_window(spark):
    df = _rows_with_hot_session(spark, hot_rows=20_000, cold_sessions=3_000)
    flow = [1, 2, 3, 4, 5]
    got = {r.page_flow: r.convert_rate for r in paths.page_conversion(df, flow).collect()}
    w = Window.partitionBy("session_id").orderBy("action_time", "page_id")
    t = df.select("session_id", "page_id", F.lag("page_id").over(w).alias("prev"))
    for a, b in zip(flow, flow[1:]):
        visits = t.where(F.col("page_id") == a).select("session_id").distinct().count()
        hops = t.where((F.col("prev") == a) & (F.col("page_id") == b)).select("session_id").distinct().count()
        assert got[f"{a}_{b}"] == hops / visits
