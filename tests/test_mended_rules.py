"""Publishing that survives stops and rivals, replays that catch late lines, streams over folders,
header checks and exact number rules, each with rows made up for the test."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from compare import same_rows
from conftest import data_dir
from feeds import feeds, table, ts
from pressroom import jobs
from pressroom.functions.numbers import WAREHOUSE_UNITS, guarded_decimal
from pressroom.plans.extracts import channel_date_matrix
from pressroom.plans.feed_checks import check_file_headers, net_revenue
from pressroom.plans.star import fact_by_grain
from pressroom.plans.store import CLAIM, MANIFEST, WarehouseStore
from pressroom.plans.warehouse import build_warehouse, plan_commits, replay_by_load_day
from pressroom.sources.csv_files import read_feed_csv
from pressroom.sources.landing import stage_daily_feed

LANDED = "file_name string, line_no bigint, raw_line string, load_time timestamp"


def _folder():
    return tempfile.mkdtemp(prefix="mended-", dir="/tmp")


def _sale(n, day, hour=3, edition="E1"):
    return dict(file_name=f"s{day}-{hour}.csv", load_time=ts(day, hour), row_num=n, sale_num=f"S{n}",
                datestamp_raw=day, edid=edition, chnl="CH001", tqty=2, uprice=D("10"), curr="EUR",
                dscnt=D("0.1"), pd=1, bc=D("1"), vscr=D("1"), typ="Paperback")


def test_a_stop_while_publishing_leaves_the_last_version_readable(spark):
    store = WarehouseStore(spark, _folder())
    version, _ = build_warehouse(store, feeds(spark, sales=[_sale(1, "2024-03-01")]))
    broken = store.begin()
    open(f"{broken.base}/{MANIFEST}", "w").close()  # created, but never filled
    assert store.latest()[0] == version


def test_loads_that_start_together_take_different_versions(spark):
    root = _folder()
    first, second = WarehouseStore(spark, root).begin(), WarehouseStore(spark, root).begin()
    assert first.number != second.number and os.path.exists(f"{second.base}/{CLAIM}")


def test_commits_depend_on_days_only():
    assert plan_commits([1, 2, 3, 4]) == [[1, 2, 3], [4]]
    assert plan_commits([1, 2, 3, 4], 2) == [[1, 2], [3], [4]]
    assert plan_commits([1]) == [[1]] and plan_commits([]) == []


def test_replay_applies_the_newest_day_again_when_more_of_it_lands(spark):
    early = [_sale(1, "2024-03-01"), _sale(2, "2024-03-02")]
    late = [_sale(3, "2024-03-02", hour=9, edition="E2")]
    store, fresh = WarehouseStore(spark, _folder()), WarehouseStore(spark, _folder())
    replay_by_load_day(store, feeds(spark, sales=early))
    _, star = replay_by_load_day(store, feeds(spark, sales=early + late))
    _, whole = replay_by_load_day(fresh, feeds(spark, sales=early + late))
    rows = lambda s: [tuple(r) for r in fact_by_grain(s).drop("load_ts").collect()]
    assert len(rows(star)) == 3
    ok, message = same_rows(rows(star), rows(whole))
    assert ok, message


def test_headers_are_compared_with_the_expected_columns(spark):
    good = "SaleNum,DateStamp,EdID,Chnl,TQty,UPrice,Curr,Dscnt,PD,BC,VScr,Typ"
    lines = [("sales_good.csv", 1, f"﻿ID,{good}\r"),
             ("sales_swapped.csv", 1, "ID," + good.replace("EdID,Chnl", "chnl , EDID")),
             ("sales_odd.csv", 1, "ID," + good.replace("Curr", "Coin").replace("Typ", "PD")),
             ("sales_wide.csv", 1, "ID," + good.removesuffix(",Typ") + ",x" * 70 + ',"Far, out",Typ'),
             ("sales_quoted.csv", 1, '"ID",' + good.replace("EdID", '"EdID"')),
             ("daily_short.csv", 1, "ID,Field1"), ("other.csv", 1, "x")]
    found = {r.file_name: tuple(r)[2:] for r in check_file_headers(spark.createDataFrame(
        [(*line, ts("2024-03-01")) for line in lines], LANDED)).collect()}
    assert found["sales_good.csv"] == ([], [], [], True)
    assert found["sales_swapped.csv"] == ([], [], ["chnl", "edid"], False)
    assert found["sales_odd.csv"] == (["curr", "typ"], ["coin", "pd"], [], False)
    missing, extra, moved, accepted = found["sales_wide.csv"]
    assert (missing, set(extra), moved, accepted) == ([], {"x", "far, out"}, ["typ"], False)
    assert found["sales_quoted.csv"] == ([], [], [], True)
    assert len(found["daily_short.csv"][0]) == 12 and len(found) == 6


def test_numbers_must_fit_their_field_exactly(spark):
    values = spark.createDataFrame([("12\n",), ("12",), ("12.",)], "t string")
    read = values.select(guarded_decimal("t", WAREHOUSE_UNITS).alias("n")).collect()
    assert [r.n for r in read] == [None, D("12"), D("12")]
    lines = [("daily_x.csv", 3, f"{i},2024-03-01,DC001,{pd},1,1,1,1,1,1,1,Paperback,{note}\r\r", ts("2024-03-01"))
             for i, pd, note in ((1, "7.00004", "a"), (2, "7.0", "b"))]
    staged = {r.row_num: r for r in stage_daily_feed(spark.createDataFrame(lines, LANDED)).collect()}
    assert (staged[1].pd, staged[2].pd) == (None, 7)


def test_net_revenue_keeps_every_decimal(spark):
    sales = spark.createDataFrame([("E1", "EUR", 1, D("0.3333"), D("0.1234"))],
                                  "edid string, curr string, tqty bigint, uprice decimal(18,4), dscnt decimal(18,4)")
    assert net_revenue(sales).first().net_revenue == D("0.29217078")


def test_daily_files_keep_lines_without_a_date(spark):
    path = f"{_folder()}/daily_1.csv"
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write("﻿ID,Field1\r\n1,DateID,StnCode\r\n2,,DC001\r\n3,2024-03-01,DC002\r\n")
    assert sorted(r.row_num for r in read_feed_csv(spark, path, "daily").collect()) == [2, 3]


def test_matrix_shows_dates_that_have_sales(spark):
    rows = spark.sql("select * from values ('A', date'2024-01-01', 1), ('A', date'2024-03-01', 2), "
                     "('B', date'2024-02-01', 4), ('B', null, 8) as t(channel_code, date_stamp, quantity_sold)")
    matrix = channel_date_matrix(rows, 2)
    assert matrix.columns == ["channel_code", "2024-02-01", "2024-03-01"]
    assert sorted(map(tuple, matrix.collect())) == [("A", None, 2), ("B", 4, None)]
    assert channel_date_matrix(rows.where(F.lit(False))).columns == ["channel_code"]


def test_matrix_of_the_sales_feed_counts_all_units_of_its_dates(spark):
    matrix = jobs.channel_date_matrix(spark, data_dir("sf0.001"))
    units = {r.date_stamp.isoformat(): r.units for r in jobs.daily_units(spark, data_dir("sf0.001")).collect()}
    assert matrix.columns[1:] == sorted(units)[-14:]
    shown = matrix.agg(*[F.sum(F.col(f"`{day}`")) for day in matrix.columns[1:]]).first()
    assert list(shown) == [units[day] for day in matrix.columns[1:]]
