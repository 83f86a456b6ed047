"""Ids and metadata over time: the register of ids, editions described before or after their first
sale, versions of members, and what a load leaves as it was. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from compare import same_rows
from feeds import feeds, table, ts
from pressroom.plans.cleansing import realign_meta
from pressroom.plans.history import dimension_history, fill_products, late_metadata
from pressroom.plans.star import fact_by_grain
from pressroom.plans.store import WarehouseStore
from pressroom.plans.warehouse import build_warehouse, replay_by_load_day, seeded_channels


def _sale(day, edid, **more):
    return dict(file_name=f"s_{day}_{edid}.csv", load_time=ts(day), row_num=1, sale_num="S", datestamp_raw=day, edid=edid,
                chnl="CH001", tqty=1, uprice=D("10"), curr="EUR", pd=5, bc=D("3"), vscr=D("7.5"), typ="Paperback") | more


def _meta(day, edid, title, **more):
    return dict(file_name=f"m_{day}.csv", load_time=ts(day), row_num=1, publication_ed=edid, publication_title=title) | more


def _store(spark):
    return WarehouseStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))


def _ids(df, *key):
    return {tuple(r[k] for k in key): r["product_id"] for r in df.collect()}


def test_metadata_and_ids_in_a_replay(spark):
    sales = [_sale("2024-03-01", "E0"), _sale("2024-03-05", "E1"), _sale("2024-03-05", "E2"),
             _sale("2024-04-01", "E3")]
    meta = [_meta("2024-03-02", "E1", "Early"), _meta("2024-03-03", "E1", "Later"), _meta("2024-03-06", "E2", "Late")]
    store = _store(spark)
    _, star = replay_by_load_day(store, feeds(spark, sales=sales, meta=meta), days_per_commit=2)
    titles = {r.edid: r.title for r in star.dim_product.where("edid is not null").collect()}
    assert titles == {"E0": None, "E1": "Early", "E2": None, "E3": None}
    parts = store.manifest(store.latest()[0])["fact_parts"]
    assert parts["2024-4"] == store.latest()[0] > parts["2024-3"]  # March stays where it was

    # More of the newest day lands, with codes that would sort before those there are.
    first = _ids(star.dim_product, "edid", "typ")
    more = feeds(spark, sales=[*sales, _sale("2024-04-01", "D1"), _sale("2024-04-01", "D2")], meta=meta)
    again = _ids(replay_by_load_day(store, more)[1].dim_product, "edid", "typ")
    assert again.items() >= first.items() and len(set(again.values())) == len(again) == len(first) + 2

    # A full load without E3 and with a new edition: E3's id stays taken.
    register = {(r.kind, r.code): (r.id, r.first_batch) for r in store.register().collect()}
    _, full = build_warehouse(store, feeds(spark, sales=[*sales[:3], _sale("2024-05-01", "C1")], meta=meta))
    ids = _ids(full.dim_product, "edid", "typ")
    assert all(ids[k] == again[k] for k in ids if k != ("C1", None)) and ids["C1", None] not in again.values()
    grown = {(r.kind, r.code): (r.id, r.first_batch) for r in store.register().collect()}
    assert grown.items() >= register.items()
    assert set(grown) - set(register) == {("edition", "C1"), ("date", "2024-05-01")}
    assert register["edition", "E1"][1] == dt.date(2024, 3, 5) and register["channel", "unknown"][1] == dt.date(2024, 3, 1)


def test_late_metadata_fills_editions(spark):
    sales = [_sale("2024-03-01", "E1"), _sale("2024-03-05", "E2"), _sale("2024-03-05", "E3")]
    meta = [_meta("2024-03-02", "E1", "One", author_id="A1"), _meta("2024-03-04", "E1", "Other"), _meta("2024-03-02", "E2", "Two")]
    data = feeds(spark, sales=sales, meta=meta)
    store = _store(spark)
    version, star = replay_by_load_day(store, data)
    late = late_metadata(store.register(), realign_meta(data.meta))
    assert [tuple(r) for r in late.collect()] == [
        ("E1", "One", None, None, "A1", dt.date(2024, 3, 1), dt.date(2024, 3, 2))]
    number, filled = store.begin().publish_with(version, "dim_product", fill_products(star.dim_product, late), {})
    assert store.latest()[0] == number > version
    assert _ids(filled.dim_product, "edid", "typ") == _ids(star.dim_product, "edid", "typ")
    assert {r.edid: r.title for r in filled.dim_product.collect() if r.edid} == {"E1": "One", "E2": "Two", "E3": None}
    ok, msg = same_rows(fact_by_grain(filled).collect(), fact_by_grain(star).collect())
    assert ok, msg
    # The replay goes on from the filled star.
    later = feeds(spark, sales=[*sales, _sale("2024-03-09", "E4")], meta=meta)
    titles = {r.edid: r.title for r in replay_by_load_day(store, later)[1].dim_product.collect() if r.edid}
    assert titles == {"E1": "One", "E2": "Two", "E3": None, "E4": None}


def test_versions_of_members(spark):
    rows = [_meta("2024-03-01", "E1", "A"), _meta("2024-03-01", "E1", "A"), _meta("2024-03-01", "E1", "B", row_num=2),
            _meta("2024-03-02", "E1", "A", publication_cat=""), _meta("2024-03-03", "E1", None),
            _meta("2024-03-04", "E1", None), _meta("2024-03-05", "E1", "A"), _meta("2024-03-05", None, "no id")]
    found = dimension_history(realign_meta(table(spark, "meta_feed", rows))).orderBy("kind", "id", "version").collect()
    assert [(r.kind, r.id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.attributes[0]) for r in found] == [
        ("edition", "E1", 1, 1, 3, "A"), ("edition", "E1", 2, 3, 5, None), ("edition", "E1", 3, 5, None, "A")]


def test_name_of_the_unknown_channel(spark):
    names = lambda *codes: {r.channel_code: r.channel_name for r in seeded_channels(
        spark.createDataFrame([(c,) for c in codes], "chnl string")).collect()}
    assert names("CH001") == {"CH001": "CH001", "unknown": "Unknown"}
    assert names("CH001", "unknown") == {"CH001": "CH001", "unknown": "unknown"}
