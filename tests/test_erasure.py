"""Erased shoppers are gone from every loaded table and its files; all other rows stay."""

from __future__ import annotations

import os

import pytest

from clicklens.plans import erasure
from clicklens.plans.erasure import LoadedTables
from clicklens.sources import writers
from clicklens.sources.tables import Tables

NAMES = ["events", "rejected_events", "actions", "users"]


def _others(frame, request="user_id % 50 = 0"):
    return sorted(map(str, frame.where(f"user_id IS NULL OR NOT {request}").collect()))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_erasure(spark, data_root, tmp_path, folder):
    loaded = LoadedTables(Tables(spark, os.path.join(data_root, folder)), str(tmp_path))
    kept = {name: _others(loaded.read(name)) for name in NAMES}
    before = {name: loaded.read(name).count() for name in NAMES}
    requests = spark.range(-10_000, 10_000).selectExpr("id * 50 AS user_id")
    requests = requests.union(loaded.read("events").selectExpr("user_id").where("user_id % 50 = 0"))
    requests = requests.union(loaded.read("rejected_events").selectExpr("user_id").where("user_id % 50 = 0")).distinct().checkpoint()
    found = {r.table_name: r for r in loaded.erase(requests).collect()}
    assert list(found) == NAMES
    for name in NAMES:
        rows = loaded.read(name)
        assert _others(rows) == kept[name]
        assert found[name].rows_before == before[name] and found[name].rows_after == rows.count() == len(kept[name])
        assert found[name].rows_erased == before[name] - len(kept[name])
    assert spark.read.option("recursiveFileLookup", True).parquet(str(tmp_path)).where("user_id % 50 = 0").count() == 0
    assert all(r.rows_erased == 0 for r in loaded.erase(requests).collect())


@pytest.mark.parametrize("join", ["BroadcastHashJoin", "ShuffledHashJoin"])
def test_requests_are_looked_up_without_sorting(spark, data_root, tmp_path, monkeypatch, join):
    # A sort holds all rows of a task in memory.
    monkeypatch.setattr(erasure, "SENT_WHOLE", 1000 if join == "BroadcastHashJoin" else 10)
    loaded = LoadedTables(Tables(spark, os.path.join(data_root, "sf0.001")), str(tmp_path))
    kept = {name: _others(loaded.read(name)) for name in NAMES}
    loaded.erase(spark.range(1000).selectExpr("id * 50 AS user_id"))
    assert {name: _others(loaded.read(name)) for name in NAMES} == kept
    runs = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = [runs.apply(k).physicalPlanDescription() for k in range(runs.size())]
    own = [p for p in plans if str(tmp_path) in p and "LeftAnti" in p and "InsertIntoHadoopFsRelationCommand" in p]
    assert len(own) == 3 and all(join in p and "Sort" not in p for p in own)


def test_failed_erasure_loses_nothing(spark, data_root, tmp_path, monkeypatch):
    loaded = LoadedTables(Tables(spark, os.path.join(data_root, "sf0.001")), str(tmp_path))
    before = {name: loaded.read(name).count() for name in NAMES}

    def fail(*args):
        raise OSError("disk full")

    monkeypatch.setattr(writers, "write_table", fail)
    with pytest.raises(OSError):
        loaded.erase(spark.range(100).selectExpr("id AS user_id"))
    assert {name: loaded.read(name).count() for name in NAMES} == before
