"""Queries without a single fixed answer: seeded samples, mined rules, hash
assignments and estimates, each checked against a brute-force version."""

from __future__ import annotations

import itertools
import math
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clicklens import jobs
from clicklens.operators import approx, baskets, feed, sampling, sessions
from clicklens.sources.tables import Tables


@pytest.fixture(scope="module")
def sf01(data_root):
    return os.path.join(data_root, "sf0.01")


def test_sample_sessions_is_exact_size_and_stable(spark, sf01):
    actions = Tables(spark, sf01).visit_actions()
    chosen = sampling.sample_sessions(actions, 300, "2024-01-01", "2024-06-30")
    ids = [r.session_id for r in chosen.collect()]
    assert len(ids) == len(set(ids)) == 300
    reshuffled = sampling.sample_sessions(actions.repartition(7, "user_id"), 300, "2024-01-01", "2024-06-30")
    assert sorted(ids) == sorted(r.session_id for r in reshuffled.collect())
    candidates = {r.session_id for r in sessions.filter_dates(actions, "2024-01-01", "2024-06-30")
                  .where("session_id is not null").select("session_id").distinct().collect()}
    assert set(ids) <= candidates
    everything = sampling.sample_sessions(actions, 10 ** 6, "2024-01-01", "2024-06-30")
    assert everything.count() == len(candidates)


def test_summaries_and_details_cover_chosen_sessions(spark, sf01):
    actions = Tables(spark, sf01).visit_actions()
    chosen = sampling.sample_sessions(actions, 50, "2024-04-01", "2024-06-30")
    ids = {r.session_id for r in chosen.collect()}
    summaries = sampling.session_summaries(actions, chosen, 50).collect()
    details = sampling.session_details(actions, chosen, 50).collect()
    assert {r.session_id for r in summaries} == ids == {r.session_id for r in details}
    # Every row of a chosen session appears, whatever its date.
    expected = actions.where(F.col("session_id").isin(*ids)).count()
    assert len(details) == expected
    by_session = {}
    for r in details:
        by_session.setdefault(r.session_id, []).append(r)
    for s in summaries:
        rows = by_session[s.session_id]
        kws = sorted({r.search_keyword for r in rows if r.search_keyword is not None})
        cats = sorted({r.click_category_id for r in rows if r.click_category_id is not None})
        assert s.search_keywords == ",".join(kws)
        assert s.click_category_ids == ",".join(cats)
        times = [r.action_time for r in rows if r.action_time is not None]
        assert s.start_time == min(times) and s.end_time == max(times)


def test_sample_events_keeps_whole_sessions(spark, sf01):
    events = Tables(spark, sf01).shop_events()
    kept = feed.sample_events(events, 0.1)
    kept_sessions = {r.user_session for r in kept.select("user_session").distinct().collect()}
    whole = events.where(F.col("user_session").isin(*kept_sessions)).count()
    assert kept.count() == whole
    assert feed.sample_events(events, 1.0).count() == events.count()


def _brute_force_itemsets(basket_rows, min_support):
    n = len(basket_rows)
    need = math.ceil(min_support * n)
    counts = Counter()
    for items in basket_rows:
        for k in range(1, len(items) + 1):
            for combo in itertools.combinations(sorted(items), k):
                counts[combo] += 1
    return {c: f for c, f in counts.items() if f >= need}, counts, n


def test_itemsets_and_rules_match_brute_force(spark, sf01):
    b = baskets.purchase_baskets(Tables(spark, sf01).shop_events())
    rows = [tuple(r.items) for r in b.collect()]
    support, confidence = 0.02, 0.3
    frequent, counts, n = _brute_force_itemsets(rows, support)
    got = {tuple(r.items): r.freq for r in baskets.frequent_itemsets(b, support).collect()}
    assert got == frequent
    expected_rules = {}
    for itemset, f in frequent.items():
        if len(itemset) < 2:
            continue
        for y in itemset:
            x = tuple(i for i in itemset if i != y)
            conf = f / counts[x]
            if conf >= confidence:
                expected_rules[(",".join(x), y)] = (f / n, conf, conf / (counts[(y,)] / n))
    got_rules = {(r.antecedent, r.consequent): (r.support, r.confidence, r.lift)
                 for r in baskets.association_rules(b, support, confidence).collect()}
    assert set(got_rules) == set(expected_rules)
    for k, v in expected_rules.items():
        assert got_rules[k] == pytest.approx(v)


def test_bought_together_pairs_match_brute_force(spark, sf01):
    b = baskets.purchase_baskets(Tables(spark, sf01).shop_events())
    expected = Counter()
    for r in b.collect():
        for x, y in itertools.combinations(sorted(r.items), 2):
            expected[(x, y)] += 1
    got = {(r.item_a, r.item_b): r.baskets for r in baskets.bought_together_pairs(b).collect()}
    assert got == dict(expected)


def test_top_rules_order(spark, sf01):
    top = jobs.top_rules(spark, sf01).collect()
    keys = [(-r.confidence, -r.lift, r.antecedent, r.consequent) for r in top]
    assert keys == sorted(keys) and [r.rank for r in top] == list(range(1, len(top) + 1))
    assert len(top) <= 20


# Spark's 32-bit Murmur3 of a byte string (seed 42), as its SQL ``hash`` computes it
# for text: whole 4-byte words, then each remaining byte mixed on its own.
def _spark_hash(data: bytes, seed: int = 42) -> int:
    def rotl(x, r):
        return ((x << r) | (x >> (32 - r))) & 0xFFFFFFFF

    def mix_k(k):
        k = (k * 0xCC9E2D51) & 0xFFFFFFFF
        return (rotl(k, 15) * 0x1B873593) & 0xFFFFFFFF

    def mix_h(h, k):
        h ^= k
        return (rotl(h, 13) * 5 + 0xE6546B64) & 0xFFFFFFFF

    h = seed
    aligned = len(data) - len(data) % 4
    for i in range(0, aligned, 4):
        h = mix_h(h, mix_k(int.from_bytes(data[i:i + 4], "little")))
    for b in data[aligned:]:
        h = mix_h(h, mix_k((b - 256 if b > 127 else b) & 0xFFFFFFFF))
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h >= 1 << 31 else h


def test_derive_users_hash_assignment(spark, data_root):
    users = jobs.derive_users(spark, os.path.join(data_root, "sf0.001")).collect()
    assert len(users) == len({u.user_id for u in users})
    for u in users:
        idt = str(u.user_id)
        assert u.username == f"kaggle_{idt}" and u.name == f"user_{idt}"
        assert u.age == abs(_spark_hash(idt.encode())) % 50 + 18
        assert u.professional == feed.DERIVED_PROFESSIONS[abs(_spark_hash(("p" + idt).encode())) % 10]
        assert u.city == feed.DERIVED_CITIES[abs(_spark_hash(("c" + idt).encode())) % 10]
        assert u.sex == ("male" if abs(_spark_hash(("s" + idt).encode())) % 2 == 0 else "female")


def test_distinct_estimates_within_five_percent(spark, sf01):
    events = Tables(spark, sf01).shop_events()
    est = {r.day: r.approx_users for r in approx.approx_daily_users(events).collect()}
    from clicklens.functions.time import utc_day

    exact = {r.day: r.n for r in events.groupBy(utc_day("event_time").alias("day"))
             .agg(F.countDistinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    for d, n in exact.items():
        assert abs(est[d] - n) <= 0.05 * n
    reach = {r.category: r.approx_sessions for r in approx.approx_category_reach(events).collect()}
    exact_reach = {r.category: r.n for r in events.where("user_session is not null")
                   .groupBy(feed.folded_category().alias("category"))
                   .agg(F.countDistinct("user_session").alias("n")).collect()}
    assert set(reach) == set(exact_reach)
    for c, n in exact_reach.items():
        assert abs(reach[c] - n) <= 0.05 * n


def test_duration_quantiles_rank_error(spark, sf01):
    metrics = jobs.session_metrics(spark, sf01)
    values = sorted(r.visit_length for r in metrics.collect())
    n = len(values)
    q = approx.approx_duration_quantiles(metrics).first()
    for p, est in ((0.5, q.p50), (0.9, q.p90), (0.99, q.p99)):
        ranks = [i for i, v in enumerate(values) if v == est]
        assert ranks, f"estimate {est} is not a session length"
        target = p * n
        assert min(abs(r - target) for r in ranks) <= 0.01 * n + 1


def test_top_products_bounds(spark, sf01):
    events = Tables(spark, sf01).shop_events()
    views = events.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    v = views.count()
    exact = {r.product_id: r.n for r in views.groupBy("product_id").agg(F.count("*").alias("n")).collect()}
    got = {r.product_id: r.approx_views for r in approx.approx_top_products(events).collect()}
    for p, n in exact.items():
        if n >= 0.01 * v:
            assert p in got
        if n < 0.005 * v:
            assert p not in got
    for p, est in got.items():
        assert abs(est - exact[p]) <= 0.001 * v
