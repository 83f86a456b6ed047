"""Edge cases of the cleansing rules, vendor matching, roll-up, upsert, windows and reports,
with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from feeds import table, ts
from pressroom.functions.dates import mixed_date, warehouse_date
from pressroom.functions.numbers import WAREHOUSE_UNITS, guarded_decimal
from pressroom.operators.upsert import fact_upsert
from pressroom.operators.windows import rolling_mean_months, rolling_mean_rows
from pressroom.plans.audits import orphan_key_audit
from pressroom.plans.cleansing import clean_daily, clean_sales
from pressroom.plans.dimensions import vendor_score
from pressroom.plans.extracts import sales_extract
from pressroom.plans.facts import fact_rollup, vendor_line_counts
from pressroom.plans.reports import author_performance, channel_mix, hot_dcs
from pressroom.plans.star import empty_star
from pressroom.sources.current import current_lines


def col(spark, values, dtype="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {dtype}")


def test_warehouse_dates_accept_four_shapes_and_default_the_rest(spark):
    got = col(spark, ["2024/03/05", "2024-03-05", "05-03-2024", "05/03/2024", "2024-3-5",
                      "31-02-2024", None, "﻿2024-03-05"]) \
        .select(warehouse_date(F.regexp_replace("v", "^﻿", "")).alias("d")).collect()
    day, sentinel = dt.date(2024, 3, 5), dt.date(1900, 1, 1)
    assert [r.d for r in got] == [day, day, day, day, sentinel, sentinel, sentinel, day]


def test_extract_dates_read_month_first_when_valid(spark):
    got = col(spark, ["05-03-2024", "25-03-2024", "2024.03.05"]).select(mixed_date("v").alias("d"))
    assert [r.d for r in got.collect()] == [dt.date(2024, 5, 3), dt.date(2024, 3, 25), None]


def test_guarded_numbers(spark):
    units = col(spark, ["12", "12.", "-3", ".5", "1e3", " 12"]).select(
        guarded_decimal("v", WAREHOUSE_UNITS).alias("x")).collect()
    assert [r.x for r in units] == [D("12"), D("12"), D("-3"), None, None, None]
    scores = col(spark, [" 8.2 ", "8.", "x", None, "seven"]).select(
        vendor_score("v").alias("x")).collect()
    assert [r.x for r in scores] == [D("8.2"), D("5"), D("5"), D("5"), D("5")]


def _daily(**kw):
    base = dict(file_name="d.csv", load_time=ts("2024-03-01"), dateid_raw="2024-03-01",
                stncode="DC1", pd=1, bc=D("1"), misc1="1", rv=0, rev=D("1"), tmp=D("1"),
                hmd=D("50"), vscr=D("1"), typ="Paperback", notes="n")
    base.update(kw)
    return base


def test_clean_daily_humidity_mean_uses_in_range_values_only(spark):
    rows = [_daily(row_num=i, hmd=h) for i, h in
            enumerate([D("40"), D("61"), None, D("-5"), D("130")], start=2)]
    out = clean_daily(current_lines(table(spark, "daily_feed", rows))).orderBy("row_num")
    assert [r.hmd for r in out.collect()] == [D("40"), D("61"), D("50.5"), D("50.5"), D("50.5")]


def test_clean_daily_mean_of_nothing_stays_null_and_blanks_default(spark):
    rows = [_daily(row_num=2, tmp=None, typ="   ", notes="", stncode="﻿DC1", misc1="-7"),
            _daily(row_num=3, tmp=None, typ=None, misc1="n/a")]
    out = clean_daily(current_lines(table(spark, "daily_feed", rows))).orderBy("row_num").collect()
    assert [r.tmp for r in out] == [None, None]
    assert [r.typ for r in out] == ["unknown", "unknown"]
    assert out[0].notes == "unknown" and out[0].stncode == "DC1"
    assert [r.units_sold for r in out] == [D("7"), D("0")]


def _sale(**kw):
    base = dict(file_name="s.csv", load_time=ts("2024-03-01"), sale_num="S1",
                datestamp_raw="2024-03-01", edid="E1", chnl="CH001", tqty=1, uprice=D("10"),
                curr="EUR", dscnt=D("0.1"), pd=1, bc=D("1"), vscr=D("1"), typ="Paperback")
    base.update(kw)
    return base


def test_clean_sales_price_mean_after_signs_and_discount_reset(spark):
    prices = [D("-10"), D("20"), None]
    discounts = [D("-0.2"), D("1"), D("1.5"), D("-3"), None]
    rows = [_sale(row_num=i, uprice=prices[i] if i < 3 else D("15"), dscnt=discounts[i])
            for i in range(5)]
    rows[3]["uprice"] = D("15")
    rows[4]["uprice"] = D("15")
    out = clean_sales(current_lines(table(spark, "sales_feed", rows))).orderBy("row_num").collect()
    assert [r.uprice for r in out][:3] == [D("10"), D("20"), D("15")]
    assert [r.dscnt for r in out] == [D("0.2"), D("1"), D("0"), D("0"), D("0")]


def test_current_lines_take_the_latest_load_and_drop_copies(spark):
    rows = [_sale(row_num=1, tqty=1), _sale(row_num=1, tqty=1),
            _sale(row_num=1, tqty=5, load_time=ts("2024-03-02")),
            _sale(file_name="t.csv", row_num=1, tqty=7)]
    out = current_lines(table(spark, "sales_feed", rows)).collect()
    assert sorted((r.file_name, r.tqty) for r in out) == [("s.csv", 5), ("t.csv", 7)]


def test_sales_extract_fills_discount_with_the_diluted_mean(spark):
    rows = [_sale(row_num=i, dscnt=d) for i, d in enumerate([D("0.1"), D("0.2"), None, None])]
    rows.append(_sale(row_num=9, datestamp_raw="TBC", dscnt=D("0.9")))
    extract, aside = sales_extract(current_lines(table(spark, "sales_feed", rows)))
    assert sorted(r.discount for r in extract.collect()) == [D("0.075"), D("0.075"),
                                                              D("0.1"), D("0.2")]
    assert aside.count() == 1


def _conformed(spark, rows):
    schema = ("dt date, dc_id string, edid string, typ string, channel_code string, "
              "vendor_id string, printrun bigint, binding_cost decimal(18,4), "
              "units_sold decimal(18,4), unit_price decimal(18,4), discount decimal(18,4), "
              "revenue decimal(18,4), returns_count bigint, temperature decimal(18,4), "
              "humidity decimal(18,4), vendor_score decimal(18,4), gross_margin_pct double")
    return spark.createDataFrame(rows, schema)


def test_rollup_means_are_plain_not_weighted(spark):
    d = dt.date(2024, 1, 1)
    base = [d, "unknown", "E1", None, "CH001", "V1", 1, D("1"), D("1"), None, None]
    rows = [tuple(base + [D("100"), None, None, None, D("1"), 50.0]),
            tuple(base + [D("300"), None, None, None, D("1"), 90.0])]
    out = fact_rollup(_conformed(spark, rows)).collect()
    assert len(out) == 1 and out[0].revenue == D("400") and out[0].gross_margin_pct == 70.0


def test_upsert_replaces_touched_keys_and_keeps_the_rest(spark):
    schema = "time_id bigint, dc_id string, product_id bigint, channel_id bigint, vendor_id string, v int"
    target = spark.createDataFrame([(1, "a", 1, 1, "A", 1), (1, "a", 1, 1, None, 2)], schema)
    source = spark.createDataFrame([(1, "a", 1, 1, None, 5), (2, "a", 1, 1, "C", 7)], schema)
    out = fact_upsert(target, source).collect()
    assert sorted((r.vendor_id or "", r.v) for r in out) == [("", 5), ("A", 1), ("C", 7)]


def test_rolling_means_by_rows_and_by_calendar(spark):
    df = spark.createDataFrame([("V", dt.date(2023, 1, 1), 10.0), ("V", dt.date(2023, 2, 1), 20.0),
                                ("V", dt.date(2024, 2, 1), 60.0)], "v string, ym date, x double")
    rows = rolling_mean_rows(df, ["v"], "ym", "x", 12, "m").orderBy("ym").collect()
    cal = rolling_mean_months(df, ["v"], "ym", "x", 12, "m").orderBy("ym").collect()
    assert [r.m for r in rows] == [10.0, 15.0, 30.0]
    assert [r.m for r in cal] == [10.0, 15.0, 60.0]


def _star(spark, facts, products, dcs=None, authors=None):
    star = empty_star(spark)
    fact_schema = star.fact.schema
    full = []
    for f in facts:
        row = {c: None for c in fact_schema.fieldNames()}
        row.update(f)
        full.append(tuple(row[c] for c in fact_schema.fieldNames()))
    return star.replace(
        fact_production_sales=spark.createDataFrame(full, fact_schema),
        dim_product=spark.createDataFrame(products, star.dim_product.schema),
        dim_channel=spark.createDataFrame([(1, "CH001", "Web"), (2, "CH002", "Campus")],
                                          star.dim_channel.schema),
        dim_dc=spark.createDataFrame(dcs or [], star.dim_dc.schema),
        dim_author=spark.createDataFrame(authors or [], star.dim_author.schema),
    )


def test_channel_mix_shares_rounding_and_null_editions(spark):
    products = [(1, "E1", None, None, None, None, None), (2, "E2", None, None, None, None, None),
                (3, None, "Paperback", None, None, None, None)]
    facts = [dict(product_id=1, channel_id=1, units_sold=D("1")),
             dict(product_id=1, channel_id=2, units_sold=D("2")),
             dict(product_id=2, channel_id=1, units_sold=D("0")),
             dict(product_id=3, channel_id=1, units_sold=D("5"))]
    out = channel_mix(_star(spark, facts, products)).collect()
    assert [(r.edid, r.channel_code, r.pct_of_total_units) for r in out] == [
        ("E1", "CH002", 66.67), ("E1", "CH001", 33.33), ("E2", "CH001", None)]


def test_author_threshold_is_strict(spark):
    products = [(1, "E1", None, None, None, None, "A1"), (2, "E2", None, None, None, None, "A2")]
    facts = [dict(product_id=1, channel_id=1, revenue=D("50000")),
             dict(product_id=2, channel_id=1, revenue=D("50000.01"), discount=0.123456)]
    authors = [("A1", "Ann", "A", None, None), ("A2", "Bo", "B", None, None)]
    out = author_performance(_star(spark, facts, products, authors=authors)).collect()
    assert [(r.author_id, r.avg_discount) for r in out] == [("A2", 0.1235)]


def test_hot_dcs_compare_before_rounding(spark):
    dcs = [("D1", "One", "R", "M"), ("D2", "Two", "R", "M")]
    facts = [dict(dc_id="D1", units_sold=D("1000"), returns_count=50, gross_margin_pct=10.0),
             dict(dc_id="D2", units_sold=D("1000"), returns_count=50, gross_margin_pct=10.0),
             dict(dc_id="D2", units_sold=D("250"), returns_count=13,
                  gross_margin_pct=10.0)]
    out = hot_dcs(_star(spark, facts, [], dcs=dcs)).collect()
    assert [(r.dc_id, r.returns_pct) for r in out] == [("D2", 5.04)]


def test_orphan_audit_counts_null_dc_but_not_null_vendor(spark):
    products = [(1, "E1", None, None, None, None, None)]
    star = _star(spark, [dict(time_id=20240101, dc_id=None, product_id=1, channel_id=1,
                              vendor_id=None)], products)
    star = star.replace(dim_time=spark.createDataFrame(
        [(20240101, dt.date(2024, 1, 1), 1, 1, 2024, 1, "N")], star.dim_time.schema))
    row = orphan_key_audit(star).collect()[0]
    assert (row.bad_time_fk, row.bad_dc_fk, row.bad_product_fk, row.bad_channel_fk,
            row.bad_vendor_fk) == (0, 1, 0, 0, 0)


def test_report_sort_puts_nulls_highest_and_preview_takes_the_top(spark):
    from pressroom.operators.ordering import preview_rows, sort_report

    df = spark.createDataFrame([("a", 2), (None, 1), ("b", None)], "k string, v int")
    asc = [r.k for r in sort_report(df, [("k", "asc")]).collect()]
    desc = [r.v for r in sort_report(df, [("v", "desc")]).collect()]
    assert asc == ["a", "b", None] and desc == [None, 2, 1]
    assert [r.k for r in preview_rows(df.where("k is not null"), ["k"], 1).collect()] == ["a"]


def test_constraint_rules_each_catch_their_damage(spark):
    from pressroom.plans.audits import enforce_constraints, null_key_audit, range_check_audit

    star = empty_star(spark)
    s = {name: df.schema for name, df in star.tables().items()}
    day = dt.date(2024, 1, 6)
    damaged = star.replace(
        dim_time=spark.createDataFrame([(20240106, day, 6, 1, 2024, 1, "X"),
                                        (20240106, day, 6, 1, 2024, 1, "Y")], s["dim_time"]),
        dim_dc=spark.createDataFrame([("D1", "n", "r", "m")], s["dim_dc"]),
        dim_author=spark.createDataFrame([], s["dim_author"]),
        dim_product=spark.createDataFrame([(1, "E1", None, None, None, None, "A9")],
                                          s["dim_product"]),
        dim_vendor=spark.createDataFrame([("V1", "v", D("1"))], s["dim_vendor"]),
        dim_channel=spark.createDataFrame([(1, None, "x"), (1, "CH1", "y")], s["dim_channel"]),
    )
    fact_cols = s["fact_production_sales"].fieldNames()

    def fact(**kw):
        row = {c: None for c in fact_cols}
        row.update(kw)
        return tuple(row[c] for c in fact_cols)

    damaged = damaged.replace(fact_production_sales=spark.createDataFrame([
        fact(fact_id="a", time_id=20240106, dc_id="D1", product_id=1, channel_id=1,
             vendor_id="V9", discount=1.5, humidity=130.0),
        fact(fact_id="b", time_id=20240106, dc_id="D1", product_id=1, channel_id=1,
             vendor_id="V9"),
        fact(fact_id="c", time_id=20990101, dc_id=None, product_id=7, channel_id=5),
    ], s["fact_production_sales"]))
    got = {r.rule: r.violations for r in enforce_constraints(damaged).collect()}
    assert got == {
        "time_id_unique": 2, "dt_unique": 2, "dt_not_null": 0, "is_weekend_y_n": 1,
        "dc_id_unique": 0, "author_id_unique": 0, "product_id_unique": 0,
        "product_author_fk": 1, "vendor_id_unique": 0, "channel_id_unique": 2,
        "channel_code_unique": 0, "channel_code_not_null": 1, "fact_keys_not_null": 1,
        "fact_grain_unique": 2, "fact_time_fk": 1, "fact_dc_fk": 1, "fact_product_fk": 1,
        "fact_channel_fk": 1, "fact_vendor_fk": 2}
    nulls = null_key_audit(damaged.fact).collect()[0]
    assert (nulls.null_time_id, nulls.null_dc_id) == (0, 1)
    ranges = {r.check: r.violations for r in range_check_audit(damaged.fact).collect()}
    assert ranges == {"discount": 1, "humidity": 1, "gross_margin_pct": 0}


def test_vendor_line_counts_give_each_line_to_one_vendor(spark):
    score = "vscr decimal(18,4)"
    vendors = spark.createDataFrame(
        [("v1", "One", D("7.0")), ("v2", "Two", D("7.0")), ("v3", "Three", D("3.0")),
         ("unknown", "Unknown Vendor", D("5"))],
        "vendor_id string, vendor_name string, vendor_score decimal(18,4)")
    daily = spark.createDataFrame([(D("7.0"),), (D("7.0"),), (D("9.9"),), (None,)], score)
    sales = spark.createDataFrame([(D("3.0"),), (D("7.0"),)], score)
    got = {r.vendor_id: (r.daily_lines, r.sales_lines)
           for r in vendor_line_counts(daily, sales, vendors).collect()}
    assert got == {"v1": (2, 1), "v2": (0, 0), "v3": (0, 1), "unknown": (2, 0)}
