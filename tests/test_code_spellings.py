"""Merging differently spelled codes, from raw feeds to the star. All rows are made up for the tests."""

from __future__ import annotations

import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from feeds import feeds, table, ts
from pressroom import jobs
from pressroom.plans.code_spellings import merge_codes, merged_code, spelling_effects
from pressroom.plans.star import empty_star, fact_by_grain
from pressroom.plans.store import WarehouseStore
from pressroom.plans.warehouse import build_warehouse
from pressroom.sources.tables import INPUT_TABLES


def test_merged_code(spark):
    cases = {"﻿ dc1 ": "DC1", " ﻿dc1": "﻿DC1", "  ": None, "": None, " Unknown": None, None: None, "E 1": "E 1"}
    rows = spark.createDataFrame([(c,) for c in cases], "c string").select("c", merged_code("c").alias("m")).collect()
    assert {r.c: r.m for r in rows} == cases


def _sale(n, edid, chnl, units):
    return dict(file_name="s.csv", load_time=ts("2024-03-01"), row_num=n, sale_num=f"S{n}", datestamp_raw="2024-03-01", edid=edid,
                chnl=chnl, tqty=units, uprice=D("10"), curr="EUR", pd=5, bc=D("3"), vscr=D("7.5"), typ="Paperback")


def _reading(n, dc, units):
    return dict(file_name="d.csv", load_time=ts("2024-03-01"), row_num=n, dateid_raw="2024-03-01", stncode=dc, pd=5, bc=D("3"),
                misc1=units, rv=0, rev=D("10"), tmp=D("20"), hmd=D("50"), vscr=D("7.5"), typ="Paperback")


def test_spellings_are_merged_in_the_star(spark):
    meta = [dict(file_name="m.csv", load_time=ts("2024-03-01"), row_num=1, station_id="dc1", publication_ed="e1", publication_title="Plain"),
            # The address of this line spilled over three fields, so all later values sit two fields right.
            dict(file_name="m.csv", load_time=ts("2024-03-01"), row_num=2, station_id="DC2", address_raw='"1 Road', vendor_id="Town",
                 vendor_name='Land"', publication_cat=" e2", publication_lang="Spilled")]
    raw = feeds(spark, daily=[_reading(2, "DC1 ", "4"), _reading(3, "DC2", "5"), _reading(4, "DC9", "6"), _reading(5, "dc9", "7")],
                sales=[_sale(1, "E1", "CH1", 1), _sale(2, "e1 ", "ch1", 2), _sale(3, "e2", "CH1", 3), _sale(4, None, " ", 8)], meta=meta)
    stores = [WarehouseStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp")) for _ in range(2)]
    _, before = build_warehouse(stores[0], raw)
    _, after = build_warehouse(stores[1], merge_codes(raw))
    found = {(r.kind, r.code): (r.spellings, r.units_before, r.units_after) for r in
             spelling_effects(raw.daily, raw.sales, fact_by_grain(before), fact_by_grain(after)).collect()}
    assert found == {
        ("dc", "DC1"): (["DC1 "], 0, 4), ("dc", "DC9"): (["DC9", "dc9"], 0, 0), ("edition", "E1"): (["E1", "e1 "], 1, 3),
        ("edition", "E2"): (["e2"], 0, 3), ("channel", "CH1"): (["CH1", "ch1"], 4, 6)}
    titles = {r.edid: r.title for r in after.dim_product.where("edid is not null").collect()}
    assert titles == {"E1": "Plain", "E2": "Spilled", "unknown": None}
    units = lambda star: star.fact.agg(F.sum("units_sold")).first()[0]
    assert units(after) == units(before) + 4  # only the reading of DC1 is no longer rejected


def test_spellings_are_found_without_moving_lines_to_drop_copies(spark, monkeypatch):
    folder, none = tempfile.mkdtemp(prefix="feeds-", dir="/tmp"), empty_star(spark)
    rows = {"daily_feed": [_reading(2, "dc1", "4"), _reading(2, "dc1", "4")],  # a repeated line
            "sales_feed": [_sale(1, "e1", "CH1", 1), _sale(2, "E1", "CH1", 2),
                           _sale(1, "E1 ", "ch1", 1) | {"load_time": ts("2024-02-01")}]}  # replaced by the later load
    for name in INPUT_TABLES:
        table(spark, name, rows.get(name, [])).coalesce(1).write.parquet(f"{folder}/{name}.parquet")

    def moved(*_, **__):
        raise AssertionError("copies were dropped")

    monkeypatch.setattr(jobs, "current_lines", moved)
    monkeypatch.setattr(jobs, "_build", lambda *_, **__: (1, none))
    monkeypatch.setattr(jobs, "_star", lambda *_: none)
    found = {(r.kind, r.code): r.spellings for r in jobs.merge_code_spellings(spark, folder).collect()}
    assert found == {("dc", "DC1"): ["dc1"], ("edition", "E1"): ["E1", "e1"]}
