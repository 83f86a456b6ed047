"""Differences of two facts, the ledger check, and reports in printed order. All rows are made up."""

from __future__ import annotations

import datetime as dt
import pathlib
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from pressroom.plans.comparisons import fact_differences, vendor_match_check
from pressroom.plans.reports import print_report
from pressroom.schemas import SUMMED

FACT = ("dt date, dc_id string, edid string, typ string, channel_code string, vendor_id string, printrun bigint, "
        "binding_cost decimal(28,4), units_sold decimal(28,4), revenue decimal(28,4), returns_count bigint")


def test_fact_differences(spark):
    row = lambda edid, units, returns=None, revenue=D(1): (dt.date(2024, 1, 1), "D", edid, None, "C", None, 1, D(1), units, revenue, returns)
    old = spark.createDataFrame([row("same", D(2)), row("gone", D(3)), row("more", D(4)), row("null", D(5)), row(None, None)], FACT)
    new = spark.createDataFrame([row("same", D(2)), row("come", D(6)), row("more", D(9)), row("null", D(5), 0), row(None, None)], FACT)
    found = {r.edid: (r.state, r.units_gap, r.revenue_gap) for r in fact_differences(
        old, new, "stale", "missing", "gap", "different").collect()}
    assert found == {"gone": ("stale", -3, -1), "come": ("missing", 6, 1), "more": ("different", 5, 0), "null": ("different", 0, 0)}
    assert set(SUMMED) <= set(old.columns) and fact_differences(old, old, "a", "b", "c", "d").count() == 0


def test_a_value_that_moves_to_another_measure_is_a_difference(spark):
    row = lambda printrun, returns: (dt.date(2024, 1, 1), "D", "E", None, "C", "V", printrun, None, None, None, returns)
    old, new = spark.createDataFrame([row(7, None)], FACT), spark.createDataFrame([row(None, 7)], FACT)
    assert [r.state for r in fact_differences(old, new, "stale", "missing", "gap", "different").collect()] == ["different"]


def test_vendor_match_check(spark):
    lines = "file_name string, row_num bigint, vendor_id string, bc decimal(18,4)"
    daily = spark.createDataFrame([("f", 1, "V1", D(10)), ("f", 2, "V2", D(20))], lines)
    sales = spark.createDataFrame([("f", 1, "V1", D(1)), ("f", 3, "unknown", D(2)), ("f", 4, "V1", D(4))], lines)
    ledger = spark.createDataFrame(
        [(1, "f", None, 1, "V1"), (2, "f", None, 2, "V2"), (5, "f", None, 2, "V3"), (3, "f", 1, None, "V3"), (4, "f", 4, None, None),
         (6, "g", 3, None, "V1")], "link_id bigint, file_name string, sales_row bigint, daily_row bigint, vendor_id string")
    found = {r[0]: tuple(r)[1:] for r in vendor_match_check(daily, sales, ledger).collect()}
    assert found == {"V1": (1, 3, 1, 10, 15), "V2": (0, 1, 0, 0, 20), "V3": (2, 0, 0, 21, 0), "unknown": (2, 1, 1, 6, 2)}


def test_report_rows_stand_in_printed_order(spark):
    rows = [(f"E{i % 97:02d}" if i % 97 else None, f"CH{i}", float(i % 3) if i % 5 else None) for i in range(2000)]
    report = spark.createDataFrame(rows, "edid string, channel_code string, pct_of_total_units double").repartition(7)
    out = tempfile.mkdtemp(prefix="report-", dir="/tmp")
    placed = print_report(report, "channel_mix", out).orderBy("position").collect()
    expected = sorted(rows, key=lambda r: (r[0] is None, r[0] or "", r[2] is not None, -(r[2] or 0), r[1]))
    assert [r.position for r in placed] == list(range(1, 2001))
    assert [tuple(r.row_key) for r in placed] == [r[:2] for r in expected]
    files = sorted(pathlib.Path(out, "csv", "channel_mix").glob("part-*.csv"))
    written = [line.split(",") for f in files for line in f.read_text().splitlines()[1:]]
    assert [(r[0] or None, r[1]) for r in written] == [r[:2] for r in expected]
