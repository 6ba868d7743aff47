"""Streams reach the batch result, also when stopped and restarted from their checkpoint.

The raw tables are split into several files that arrive in two waves; the
second wave is streamed after a restart from the first wave's checkpoint.
Late rows (event times before rows already seen) are in both waves.
"""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest

from clicklens import jobs, schemas
from clicklens.streaming import jobs as streams
from tests.conftest import normalized_rows

PARTS = 6


def _split(table_path: str, out_dir: str, parts: int = PARTS) -> list[str]:
    t = pq.read_table(table_path)
    n = t.num_rows
    files = []
    for i in range(parts):
        lo, hi = i * n // parts, (i + 1) * n // parts
        f = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(t.slice(lo, hi - lo), f)
        files.append(f)
    return files


def _run_in_two_waves(spark, data_root, table, schema, start, size="sf0.001"):
    src_all = tempfile.mkdtemp(prefix="clicklens-src-")
    files = _split(os.path.join(data_root, size, f"{table}.parquet"), src_all)
    incoming = tempfile.mkdtemp(prefix="clicklens-in-")
    work = tempfile.mkdtemp(prefix="clicklens-stream-")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    for f in files[: PARTS // 2]:
        os.link(f, os.path.join(incoming, os.path.basename(f)))
    first = start(streams.read_stream(spark, incoming, schema, 1), out, ck)
    first.finish()
    for f in files[PARTS // 2:]:
        os.link(f, os.path.join(incoming, os.path.basename(f)))
    return start(streams.read_stream(spark, incoming, schema, 1), out, ck).finish()


def _same(a, b):
    assert a.columns == b.columns
    assert normalized_rows(a.collect()) == normalized_rows(b.collect())


@pytest.mark.parametrize("name, table, schema, start, batch", [
    ("ingest", "shop_events", schemas.RAW_SHOP_EVENTS, streams.ingest_shop_events, jobs.load_shop_events),
    ("dedupe", "shop_events", schemas.RAW_SHOP_EVENTS, streams.dedupe_shop_events, None),
    ("category_stats", "visit_actions", schemas.RAW_VISIT_ACTIONS, streams.category_stats, jobs.category_stats),
    ("session_stats", "visit_actions", schemas.RAW_VISIT_ACTIONS, streams.session_stats, jobs.session_stats),
    ("tier_stats", "shop_events", schemas.RAW_SHOP_EVENTS, streams.tier_stats, jobs.tier_stats),
])
def test_stream_matches_batch_after_restart(spark, data_root, name, table, schema, start, batch):
    got = _run_in_two_waves(spark, data_root, table, schema, start)
    tables = os.path.join(data_root, "sf0.001")
    if batch is None:
        expected = jobs.dedupe_shop_events(spark, tables).drop("copies")
    else:
        expected = batch(spark, tables)
    _same(got, expected)


def test_hourly_active_users_counts_late_rows(spark, data_root):
    got = _run_in_two_waves(spark, data_root, "shop_events", schemas.RAW_SHOP_EVENTS,
                            streams.hourly_active_users, size="sf0.01")
    from pyspark.sql import functions as F

    from clicklens.functions.time import utc_hour_start

    events = jobs.load_shop_events(spark, os.path.join(data_root, "sf0.01"))
    expected = (events.groupBy(utc_hour_start("event_time").alias("hour_start"))
                .agg(F.count("*").cast("bigint").alias("events"),
                     F.countDistinct("user_id").cast("bigint").alias("active_users")))
    assert expected.where("year(hour_start) = 1970").count() > 0
    _same(got, expected)


def test_daily_active_users_counts_late_rows(spark, data_root):
    got = _run_in_two_waves(spark, data_root, "shop_events", schemas.RAW_SHOP_EVENTS,
                            streams.daily_active_users, size="sf0.01")
    expected = jobs.daily_active_users(spark, os.path.join(data_root, "sf0.01")).drop("events")
    assert expected.where("year(day) = 1970").count() > 0
    _same(got, expected)


def test_cart_outcomes_are_corrected_by_late_rows(spark, data_root):
    got = _run_in_two_waves(spark, data_root, "shop_events", schemas.RAW_SHOP_EVENTS, streams.cart_outcomes,
                            size="sf0.01")
    whole = jobs.stream_cart_outcomes(spark, os.path.join(data_root, "sf0.01"))
    assert whole.where("purchase_time IS NULL").count() and whole.where("purchase_time IS NOT NULL").count()
    _same(got, whole)


def test_a_purchase_counts_for_exactly_a_day(spark):
    # Made-up events that arrive one a batch: purchases before their carts, at both ends of the day, and repeated rows.
    def row(time, kind, user=1):
        return f"2024-03-{time} UTC", kind, 1, 7, "a", None, 1.0, user, "s"

    rows = [row("02 10:00:00", "purchase"), row("01 10:00:00", "cart"), row("01 09:59:59", "cart"), row("02 10:00:00", "cart"),
            row("03 00:00:00", "cart"), row("03 00:00:00", "cart"), row("03 23:59:59", "purchase"), row("03 12:00:00", "purchase", 2)]
    source, work = tempfile.mkdtemp(prefix="clicklens-src-"), tempfile.mkdtemp(prefix="clicklens-stream-")
    for k, r in enumerate(rows):
        spark.createDataFrame([r], schemas.RAW_SHOP_EVENTS).toPandas().astype({"product_id": "int64"}).to_parquet(f"{source}/{k}.parquet")
        found = streams.cart_outcomes(streams.read_stream(spark, source, schemas.RAW_SHOP_EVENTS), f"{work}/out", f"{work}/ck").finish()
    assert {(r.cart_time.strftime("%d %H:%M:%S"), r.purchase_time and r.purchase_time.strftime("%d %H:%M:%S")) for r in found.collect()} == {
        ("01 10:00:00", "02 10:00:00"), ("01 09:59:59", None), ("02 10:00:00", "02 10:00:00"), ("03 00:00:00", "03 23:59:59")}
    assert found.count() == 4


@pytest.mark.parametrize("start, table, key", [
    (streams.tier_stats, "shop_events", "user_id"), (streams.session_stats, "visit_actions", "session_id")])
def test_state_is_kept_for_groups_of_keys(spark, data_root, start, table, key, monkeypatch):
    # One call for each key takes hours on a table with millions of them.
    monkeypatch.setattr(streams, "STATE_GROUPS", 3)
    source, work = os.path.join(data_root, "sf0.001", f"{table}.parquet"), tempfile.mkdtemp(prefix="clicklens-stream-")
    raw = streams.read_stream(spark, source, schemas.RAW_SHOP_EVENTS if key == "user_id" else schemas.RAW_VISIT_ACTIONS)
    run = start(raw, f"{work}/out", f"{work}/ck")
    _same(run.finish(), getattr(jobs, start.__name__)(spark, os.path.join(data_root, "sf0.001")))
    assert sum(s["numRowsTotal"] for p in run.query.recentProgress for s in p["stateOperators"]) == 3
