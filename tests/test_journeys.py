"""Funnels, views before purchases, returns, sequences and audiences, at the edges that the shop's data may lack."""

from __future__ import annotations

import datetime as dt
import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from clicklens import jobs, schemas
from clicklens.operators import approx, audiences, baskets, journeys, tiers

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
ACTIONS = "session_id string, page_id long, action_time timestamp"


def at(seconds):
    return START + dt.timedelta(seconds=seconds)


def shop_events(spark, rows):
    """Events ``(user, seconds, type, category, product, session)`` as the loader returns them."""
    return spark.createDataFrame([(at(t), kind, product, None, category, None, 1.0, user, session)
                                  for user, t, kind, category, product, session in rows], schemas.SHOP_EVENTS)


def reached(visits, flow, limit=1800):
    """Steps that a session reaches, by trying every start."""
    best = 0
    for start, page in visits:
        if page == flow[0]:
            time, step = start, 1
            while step < len(flow):
                later = [t for t, p in visits if p == flow[step] and time <= t <= start + limit]
                if not later:
                    break
                time, step = min(later), step + 1
            best = max(best, step)
    return best


def test_funnel_of_long_sessions(spark):
    pick, flow = random.Random(2), [3, 1, 2, 5]
    # Sessions made up for the test: some last for hours, and many visits share a second.
    sessions = {f"s{k}": [(pick.randrange(span) // 60 * 60, pick.choice([1, 2, 3, 5, 9])) for _ in range(pick.randint(1, 30))]
                for k, span in enumerate([600, 1801, 7200, 40_000] * 30)}
    sessions["edge"] = [(100, 3), (1000, 1), (1900, 2), (1901, 5)]
    rows = [(s, page, at(t)) for s, visits in sessions.items() for t, page in visits] + [(None, 3, at(0)), ("x", None, at(0)), ("x", 3, None)]
    found = journeys.page_flow_funnel(spark.createDataFrame(rows, ACTIONS), flow).collect()
    depth = [reached(visits, flow) for visits in sessions.values()]
    assert reached(sessions["edge"], flow) == 3
    assert [(r.step, r.page_id, r.sessions) for r in found] == [(k, p, sum(d >= k for d in depth)) for k, p in enumerate(flow, 1)]
    empty = journeys.page_flow_funnel(spark.createDataFrame([], ACTIONS), flow).collect()
    assert [tuple(r)[2:] for r in empty] == [(0, None, None)] * 4
    with pytest.raises(ValueError):
        journeys.page_flow_funnel(spark.createDataFrame([], ACTIONS), [1, 2, 1])


def test_latest_view_is_found_across_pieces(spark):
    pick = random.Random(3)
    rows = [(pick.randrange(4), pick.randrange(0, 3 * 86_400, 1200), pick.choice(["view", "view", "purchase", "cart"]),
             pick.choice("ab"), pick.choice([None, 1, 2, 3]), None) for _ in range(600)]
    expected = []
    for user, t, kind, category, product, _ in rows:
        if kind == "purchase":
            views = [(r[1], r[4]) for r in rows if r[:1] == (user,) and r[2:4] == ("view", category) and r[1] <= t]
            last = max((v[0] for v in views), default=None)
            expected.append((user, category, product, t, last, min((p for s, p in views if s == last and p), default=None)))
    for piece in (1800, 6 * 3600, 10 ** 7):
        found = journeys.attribute_purchases(shop_events(spark, rows), piece).select(
            "user_id", "category", "product_id", *[F.unix_seconds(c) - int(START.timestamp()) for c in ("purchase_time", "view_time")],
            "view_product_id").collect()
        assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))


def test_returns_within_exactly_seven_days(spark):
    week = 7 * 86_400
    # Each buyer made up for the test has one purchase in session "b" at the end of the eighth day.
    views = {1: [(week, "a")], 2: [(0, "a")], 3: [(-1, "a")], 4: [(week, "b"), (week + 5, "a")], 5: [(3, None)], 6: [],
             7: [(5, "b"), (6, "c"), (7, "b")], 8: [(-5, "a"), (week + 1, "a")]}
    rows = [(user, t + 50, "view", "x", 1, s) for user, own in views.items() for t, s in own]
    rows += [(user, week + 50, "purchase", "x", 1, "b") for user in views] + [(2, week + 50, "purchase", "x", 1, "b"), (1, 0, "purchase", "y", 1, None)]
    found = {r.category: (r.purchases, r.returning) for r in journeys.return_purchases(shop_events(spark, rows)).collect()}
    assert found == {"x": (9, 4), "y": (1, 0)}


def test_sequences_match_full_enumeration(spark):
    pick = random.Random(4)
    rows = [(user, 60 * pick.randrange(12), "purchase", pick.choice("abcd"), 1, None) for user in range(40) for _ in range(pick.randint(1, 6))]
    histories = defaultdict(lambda: defaultdict(set))
    for user, t, _, category, _, _ in rows:
        histories[user][t].add(category)
    supporters, shoppers = defaultdict(set), 0
    for user, own in histories.items():
        shoppers += len(own) > 1
        for size in range(2, len(own) + 1):
            for times in itertools.combinations(sorted(own), size):
                for sequence in itertools.product(*(own[t] for t in times)):
                    supporters[sequence].add(user)
    for share in (0.01, 0.2):
        found = journeys.category_sequences(shop_events(spark, rows + rows), share).collect()
        assert {tuple(r.sequence): r.shoppers for r in found} == {
            s: len(own) for s, own in supporters.items() if len(own) >= max(2, share * shoppers)}
        assert all(r.support == r.shoppers / shoppers for r in found)
    assert journeys.category_sequences(shop_events(spark, rows[:1])).collect() == []


def test_stored_summaries_answer_for_all_deliveries(spark, data_root, tmp_path):
    rows = [(1, 0, "view", "a", 1, None), (2, 0, "view", "a", 1, None), (2, 5, "purchase", "b", 1, None), (3, 0, "cart", "a", 1, None)]
    later = [(1, 9, "purchase", "b", 1, None), (4, 9, "view", "a", 1, None)]
    whole = audiences.audience_summary(shop_events(spark, rows + later))
    merged = audiences.merged_summaries(audiences.audience_summary(shop_events(spark, rows)).union(
        audiences.audience_summary(shop_events(spark, later))))
    assert [tuple(r) for r in audiences.audience_overlap(merged).collect()] == [("a", "b", 1.0)]
    assert [r.user_id for r in audiences.audience(merged, "a", "b").collect()] == [4]
    assert merged.count() == whole.count() == 3
    first = jobs.audience_overlap(spark, f"{data_root}/sf0.001", str(tmp_path / "store"))
    again = jobs.audience_overlap(spark, f"{data_root}/sf0.001", str(tmp_path / "store"))
    assert first.count() > 0 and first.exceptAll(again).count() == 0


def test_frequent_products_of_a_large_catalogue(spark):
    # Two products stand out of hundreds of thousands that are viewed once or twice.
    views = spark.range(1_000_000).selectExpr("'view' AS event_type", """CASE WHEN id % 50 = 0 THEN -1
        WHEN id % 90 = 7 THEN -2 WHEN id % 250 = 3 THEN -3 ELSE hash(id) % 400000 + 400000 END AS product_id""")
    found = {r.product_id: r.approx_views for r in approx.approx_top_products(views).collect()}
    exact = {r.product_id: r["count"] for r in views.where("product_id < 0").groupBy("product_id").count().collect()}
    assert set(found) == {-1, -2} and all(abs(n - exact[p]) <= 1000 for p, n in found.items())


def test_recommendations_for_a_category_with_a_comma(spark):
    rules = spark.createDataFrame([(["a,b"], "c", 0.1, 0.5, 1.0)], baskets.MINED_RULE_SCHEMA)
    bought = spark.createDataFrame([(1, ["a,b"]), (2, ["a", "b"])], "user_id long, items array<string>")
    assert [tuple(r) for r in baskets.recommend(bought, rules).collect()] == [(1, 1, "c", 0.5, 1.0)]


def test_related_products_leave_crawlers_out(spark):
    rows = [(1, 0, "view", "a", p, "s1") for p in (1, 2, 3, 2)] + [(2, 0, "view", "a", p, "s2") for p in (1, 3, None)]
    rows += [(3, t, "view", "a", t % 7, "crawler") for t in range(1001)] + [(4, 0, "cart", "a", 9, "s2"), (5, 0, "view", "a", 1, None)]
    found = {tuple(r) for r in baskets.related_products(shop_events(spark, rows), k=1).collect()}
    assert found == {(1, 1, 3, 2), (2, 1, 1, 1), (3, 1, 1, 2)}


def test_scores_of_equal_buyers_are_equal(spark):
    day = 86_400
    rows = [(user, user // 3 * day, "purchase", "a", 1, "s") for user in range(10)] + [(99, 0, "view", "a", 1, "s")]
    jobs.ensure_checkpoint_dir(spark)
    found = {r.user_id: r for r in tiers.rfm_scores(shop_events(spark, rows)).collect()}
    assert {u: r.recency_days for u, r in found.items()} == {u: 3 - u // 3 for u in range(10)}
    assert {u: r.recency_score for u, r in found.items()} == {u: 1 + 5 * (u // 3 * 3) // 10 for u in range(10)}
    assert {(r.frequency_score, r.spend_score) for r in found.values()} == {(1, 1)}
    assert tiers.rfm_scores(shop_events(spark, rows[-1:])).count() == 0
