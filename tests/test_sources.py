"""Reading exported CSV, the quarantine, and written outputs."""

from __future__ import annotations

import os
import tempfile

import pytest

from clicklens import jobs, schemas
from clicklens.sources import writers
from clicklens.sources.tables import Tables

# Made-up CSV exports with Windows line ends, padded fields, quoted id lists
# with blank elements, non-Latin text, a non-numeric id and a bad timestamp.
ACTIONS_CSV = (
    "date,user_id,session_id,page_id,action_time,search_keyword,click_category_id,click_product_id,"
    "order_category_ids,order_product_ids,pay_category_ids,pay_product_ids,city_id\r\n"
    "2024-01-01,1, s1 ,3,2024-01-01 10:00:00,保温杯,-1,-1,\"7, ,8\",\"12,13\",,,2\r\n"
    "2024-01-01,x1,s1,4,not a time, ,5,40,,,\"9,\",\"21\",2\r\n"
)
EVENTS_CSV = (
    "event_time,event_type,product_id,category_id,category_code,brand,price,user_id,user_session\r\n"
    "2024-03-01 00:00:01 UTC,view,5,7,home.kettle,acme,9.99,11,s1\r\n"
    "N/A,view,5,7,home.kettle,acme,9.99,11,s1\r\n"
    "2024-03-01 00:00:02 UTC,purchase,5,7,,acme,,,s1\r\n"
)


def _folder(files: dict[str, str]) -> str:
    d = tempfile.mkdtemp(prefix="clicklens-csv-")
    for name, text in files.items():
        os.makedirs(os.path.join(d, f"{name}.csv"))
        with open(os.path.join(d, f"{name}.csv", "part-0.csv"), "w", encoding="utf-8", newline="") as f:
            f.write(text)
    return d


def test_dirty_csv_actions(spark):
    t = Tables(spark, _folder({"visit_actions": ACTIONS_CSV}), fmt="csv")
    rows = t.visit_actions().orderBy("page_id").collect()
    assert len(rows) == 2
    a, b = rows
    assert a.session_id == "s1" and a.search_keyword == "保温杯" and a.click_category_id is None
    assert a.order_category_ids == ["7", "8"] and a.order_product_ids == [12, 13]
    assert b.user_id is None and b.action_time is None and b.search_keyword is None
    assert b.pay_category_ids == ["9"] and b.pay_product_ids == [21] and b.city_id == 2


def test_csv_without_line_breaks_is_split_over_tasks(spark):
    head, *rows = EVENTS_CSV.splitlines(True)
    t = Tables(spark, _folder({"shop_events": head + "".join(rows) * 500}), fmt="csv")
    whole = t.raw_shop_events()
    settings = {"spark.clicklens.csvMultiLine": "false", "spark.sql.files.maxPartitionBytes": "20000", "spark.sql.files.openCostInBytes": "0"}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        split = t.raw_shop_events()
        assert split.rdd.getNumPartitions() > 1
        assert split.count() == 1500 and split.exceptAll(whole).count() == 0
    finally:
        for name in settings:
            spark.conf.unset(name)


def test_header_only_csv(spark):
    t = Tables(spark, _folder({"visit_actions": ACTIONS_CSV.split("\r\n")[0] + "\r\n"}), fmt="csv")
    assert t.visit_actions().count() == 0
    assert [f.name for f in t.visit_actions().schema.fields] == schemas.VISIT_ACTION_COLUMNS


def test_quarantine_keeps_rejected_rows_with_reasons(spark):
    folder = _folder({"shop_events": EVENTS_CSV})
    out = os.path.join(tempfile.mkdtemp(prefix="clicklens-out-"), "events")
    writers.write_shop_events(Tables(spark, folder, fmt="csv").raw_shop_events(), out)
    clean = writers.read_clean_shop_events(spark, out).collect()
    rejected = {r.event_time: r.reject_reason for r in writers.read_quarantine(spark, out).collect()}
    assert len(clean) == 1 and clean[0].user_id == 11
    assert rejected == {"N/A": "bad_time", "2024-03-01 00:00:02 UTC": "no_user"}
    # Writing again refuses the existing output; replacing it must be asked for,
    # and then replaces rather than appends.
    import pytest

    with pytest.raises(Exception):
        writers.write_shop_events(Tables(spark, folder, fmt="csv").raw_shop_events(), out)
    writers.write_shop_events(Tables(spark, folder, fmt="csv").raw_shop_events(), out, replace=True)
    assert writers.read_clean_shop_events(spark, out).count() == 1


def test_loader_jobs_write_what_they_return(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    t = Tables(spark, tables)
    assert jobs.load_shop_events(spark, tables).count() == t.shop_events().count()
    assert jobs.load_visit_actions(spark, tables).count() == t.raw_visit_actions().count()
    users = jobs.load_user_profiles(spark, tables)
    assert users.count() == users.select("user_id").distinct().count()
