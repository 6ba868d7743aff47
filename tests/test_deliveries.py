"""Importing CSV exports, merging deliveries, replacing a loaded table, and the dashboard's charts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from clicklens import jobs, schemas
from clicklens.plans import dashboard
from clicklens.sources.results import ResultStore
from clicklens.sources.tables import Tables
from tests.conftest import normalized_rows

# Made-up events: a repeated row, one with NULLs, and two rows that differ in the brand alone.
EVENTS = [
    ("2024-03-01 10:00:00", "view", 1, 7, "a.b", "acme", 1.5, 11, "s1"),
    ("2024-03-01 10:00:00", "view", 1, 7, "a.b", "acme", 1.5, 11, "s1"),
    ("2024-03-01 10:00:00", "view", 1, 7, "a.b", None, 1.5, 11, "s1"),
    ("2024-03-02 10:00:00", "cart", None, None, None, None, None, 12, None),
    ("1970-01-01 00:00:00", "view", 2, 7, "a.b", "acme", 2.5, 13, "s2"),
]


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="clicklens-deliveries-")


def _events(spark, rows):
    raw = spark.createDataFrame(rows, schemas.RAW_SHOP_EVENTS)
    return raw.withColumn("event_time", F.to_timestamp("event_time"))


def _days(df):
    return {str(r.day): tuple(r)[1:] for r in df.collect()}


def test_quoted_line_breaks_and_quotes_in_csv(spark, folder):
    os.makedirs(f"{folder}/user_profiles.csv")
    with open(f"{folder}/user_profiles.csv/a.csv", "w", encoding="utf-8") as out:  # a made-up user
        out.write('user_id,username,name,age,professional,city,sex\n1,"a ""b"", c","two\nlines",30,,x,male\n2,d,e,31,f,g,h\n')
    rows = {r.user_id: r for r in Tables(spark, folder, fmt="csv").user_profiles().collect()}
    assert (rows[1].username, rows[1].name, rows[1].professional) == ('a "b", c', "two\nlines", None) and rows[2].age == 31


def test_dashboard_is_built_from_stored_rows(spark, data_root, folder):
    tables = os.path.join(data_root, "sf0.01")
    first = jobs.refresh_dashboard(spark, tables, f"{folder}/store").collect()
    again = dashboard.charts(ResultStore(spark, f"{folder}/store"), 1, 4, 5).collect()
    assert normalized_rows(again) == normalized_rows(first)
    keys = [(r.chart, r.series, r.position) for r in first]
    assert len(set(keys)) == len(keys)
    assert {r.chart for r in first} >= {"duration", "steps", "categories", "conversion", "tiers"}
    tiers = {r.label: r.value for r in first if r.chart == "tiers"}
    assert tiers == {r.user_level: r.user_count for r in jobs.tier_stats(spark, tables).collect()}
    none = dashboard.charts(ResultStore(spark, f"{folder}/empty"), 1, 4, 5)
    assert none.count() == 0
