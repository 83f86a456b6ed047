"""Load semantics: batched engine against one-by-one loads, replace-not-add upserts,
resumed loads, the constraint gate and reconciliation."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from conftest import data_dir
from feeds import feeds, ts
from pressroom.plans.audits import constraint_violations
from pressroom.plans.star import empty_star, fact_by_grain
from pressroom.plans.store import LoadRejected, WarehouseStore
from pressroom.plans.warehouse import (
    build_warehouse,
    incremental_load,
    load_batches,
    middle_load_time,
    replay_by_load_day,
    resume_load,
    split_at,
)
from pressroom.sources.tables import read_feeds


def _store(spark):
    return WarehouseStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_two_step_load_equals_one_batched_job(spark):
    f = read_feeds(spark, data_dir("sf0.001"))
    cut = middle_load_time(f)
    first, later = split_at(f, cut)
    store = _store(spark)
    build_warehouse(store, first)
    _, two_step = incremental_load(store, later)
    batch = F.when(F.col("load_time") > F.lit(cut), 1).otherwise(0)
    batched = load_batches(empty_star(spark), f.map(lambda df: df.withColumn("batch", batch)),
                           by=["batch"]).star
    ok, msg = same_rows(_rows(fact_by_grain(two_step).drop("load_ts")),
                        _rows(fact_by_grain(batched).drop("load_ts")))
    assert ok, msg


def _day_feeds(spark):
    """Four landing days. Made-up rows: a DC described only from day 2, a vendor that
    appears on day 3, a file sent again on day 3 with a changed line, a grain loaded on
    days 1 and 4 (replaced, not added), and a line dated 40 days before it landed."""
    meta = [
        dict(file_name="meta_1.csv", load_time=ts("2024-03-01"), row_num=1, station_id="DC1",
             station_name="One", vendor_id="V1", vendor_name="Vee", vendor_score="2.5",
             publication_ed="E1", publication_title="T1", author_id="A1",
             author_first_name="Ann"),
        dict(file_name="meta_2.csv", load_time=ts("2024-03-02"), row_num=1, station_id="DC2",
             station_name="Two", vendor_id="V0", vendor_name="Zed", vendor_score="8.0"),
        dict(file_name="meta_3.csv", load_time=ts("2024-03-03"), row_num=1, station_id="DC1",
             station_name="Renamed", vendor_id="V3", vendor_name="Three", vendor_score="7.5"),
    ]
    daily = [
        dict(file_name="d_1.csv", load_time=ts("2024-03-01"), row_num=2, dateid_raw="2024-03-01",
             stncode="DC1", pd=10, bc=D("5"), misc1="4", rv=1, rev=D("20"), tmp=D("20"),
             hmd=D("50"), vscr=D("2.5"), typ="Paperback"),
        dict(file_name="d_1.csv", load_time=ts("2024-03-01"), row_num=3, dateid_raw="2024-03-01",
             stncode="DC2", pd=7, bc=D("1"), misc1="2", rv=0, rev=D("9"), tmp=None,
             hmd=D("130"), vscr=D("8.0"), typ="Paperback"),
        dict(file_name="d_2.csv", load_time=ts("2024-03-02"), row_num=2, dateid_raw="2024-03-02",
             stncode="DC2", pd=3, bc=D("2"), misc1="1", rv=0, rev=D("6"), tmp=D("10"),
             hmd=D("40"), vscr=D("8.0"), typ="Hardcover"),
        dict(file_name="d_4.csv", load_time=ts("2024-03-04"), row_num=2, dateid_raw="2024-03-01",
             stncode="DC1", pd=99, bc=D("9"), misc1="9", rv=2, rev=D("30"), tmp=D("22"),
             hmd=D("55"), vscr=D("2.5"), typ="Paperback"),
    ]
    sales = [
        dict(file_name="s_1.csv", load_time=ts("2024-03-01"), row_num=1, sale_num="S1",
             datestamp_raw="2024-01-20", edid="E1", chnl="CH001", tqty=2, uprice=D("10"),
             curr="EUR", dscnt=D("0.1"), pd=5, bc=D("3"), vscr=D("7.5"), typ="Paperback"),
        dict(file_name="s_3.csv", load_time=ts("2024-03-02"), row_num=1, sale_num="S2",
             datestamp_raw="2024-03-02", edid="E1", chnl="CH002", tqty=1, uprice=D("10"),
             curr="EUR", dscnt=None, pd=5, bc=D("3"), vscr=D("7.5"), typ="Paperback"),
        dict(file_name="s_3.csv", load_time=ts("2024-03-03"), row_num=1, sale_num="S2",
             datestamp_raw="2024-03-02", edid="E1", chnl="CH002", tqty=4, uprice=D("10"),
             curr="EUR", dscnt=None, pd=5, bc=D("3"), vscr=D("7.5"), typ="Paperback"),
        dict(file_name="s_3.csv", load_time=ts("2024-03-03"), row_num=2, sale_num="S3",
             datestamp_raw="05-03-2024", edid="E2", chnl="CH001", tqty=3, uprice=None,
             curr="GBP", dscnt=D("1.5"), pd=5, bc=D("3"), vscr=D("2.5"), typ="Paperback"),
    ]
    return feeds(spark, daily=daily, sales=sales, meta=meta,
                 dictionary=[dict(entry_id=1, field1="CH001=Web Shop")])


def test_chunked_replay_equals_day_by_day_loads(spark):
    f = _day_feeds(spark)
    one_commit = replay_by_load_day(_store(spark), f, days_per_commit=31)[1]
    day_by_day = replay_by_load_day(_store(spark), f, days_per_commit=1)[1]
    sequential = _store(spark)
    days = ["2024-03-01", "2024-03-02", "2024-03-03", "2024-03-04"]
    for i, day in enumerate(days):
        lo, hi = ts(day, 0), ts(day, 0) + dt.timedelta(days=1)
        batch = f.map(lambda df: df.where((F.col("load_time") >= lo) & (F.col("load_time") < hi)))
        if i == 0:
            build_warehouse(sequential, batch)
        else:
            incremental_load(sequential, batch)
    seq = sequential.read(sequential.latest()[0])
    for other in (one_commit, day_by_day):
        ok, msg = same_rows(_rows(fact_by_grain(other)), _rows(fact_by_grain(seq)))
        assert ok, msg
    fact = {(r["dt"], r["dc_id"], r["edid"], r["typ"], r["channel_code"], r["vendor_id"]): r
            for r in fact_by_grain(one_commit).collect()}
    # Day 4 replaces the day-1 reading of DC1 on 2024-03-01 instead of adding to it.
    dc1 = fact[(dt.date(2024, 3, 1), "DC1", None, "Paperback", "unknown", "V1")]
    assert dc1["printrun"] == 99 and dc1["load_ts"].day == 4
    # DC2 is described only from day 2: its day-1 reading is rejected, its day-2 one loaded.
    assert not any(k[:3] == (dt.date(2024, 3, 1), "DC2", None) for k in fact)
    assert (dt.date(2024, 3, 2), "DC2", None, "Hardcover", "unknown", "V0") in fact
    # Vendor V3 (score 7.5) is known from day 3 on only: the sale's first copy (day 2) has
    # no vendor, its resent copy (day 3) has V3 and its own quantity, not a sum.
    sale = (dt.date(2024, 3, 2), "unknown", "E1", None, "CH002")
    assert fact[(*sale, "unknown")]["units_sold"] == 1
    assert fact[(*sale, "V3")]["units_sold"] == 4
    assert fact[(dt.date(2024, 1, 20), "unknown", "E1", None, "CH001", "unknown")]["units_sold"] == 2


def test_replay_resumes_after_last_committed_day(spark):
    f = _day_feeds(spark)
    store = _store(spark)
    replay_by_load_day(store, f, days_per_commit=1, stop_after=2)
    assert store.latest()[1]["applied_through"] == "2024-03-02"
    _, resumed = replay_by_load_day(store, f, days_per_commit=1)
    assert store.latest()[1]["applied_through"] == "2024-03-04"
    whole = replay_by_load_day(_store(spark), f)[1]
    ok, msg = same_rows(_rows(fact_by_grain(resumed)), _rows(fact_by_grain(whole)))
    assert ok, msg


def test_reload_and_resume_publish_the_same_star(spark):
    f = read_feeds(spark, data_dir("sf0.001"))
    store = _store(spark)
    _, first = build_warehouse(store, f)
    # A run that stopped part-way: a version with some tables and no manifest.
    partial = store.begin()
    partial.stage("clean_daily", spark.range(3))
    assert store.latest()[0] == 1
    _, resumed = resume_load(store, f, "input-1")
    assert store.latest()[0] == partial.number + 1
    _, again = resume_load(store, f, "input-1")
    assert store.latest()[0] == partial.number + 1
    for star in (resumed, again):
        ok, msg = same_rows(_rows(fact_by_grain(first)), _rows(fact_by_grain(star)))
        assert ok, msg


def test_gate_stops_a_damaged_load(spark):
    f = read_feeds(spark, data_dir("sf0.001"))
    store = _store(spark)
    _, star = build_warehouse(store, f)
    damaged = star.replace(fact_production_sales=star.fact.unionByName(star.fact.limit(1)))
    version = store.begin()
    with pytest.raises(LoadRejected) as err:
        version.publish(damaged, store.read_rejected(1), {"kind": "full"},
                        gate=constraint_violations)
    assert err.value.violations == {"fact_grain_unique": 2}
    assert store.latest()[0] == 1
