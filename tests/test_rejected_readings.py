"""Readings rejected for an unknown DC, loaded once metadata names it. All rows are made up."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal as D

import pytest
from conftest import data_dir
from feeds import ts
from pressroom import jobs
from pressroom.plans import audits
from pressroom.plans.store import LoadRejected, WarehouseStore


def _reading(file, landed, row, dc, printrun, score="8.0", day="2024-03-01"):
    return dict(file_name=file, load_time=ts(landed), row_num=row, dateid_raw=day, stncode=dc, pd=printrun, bc=D("5"),
                misc1="4", rv=1, rev=D("20"), tmp=D("20"), hmd=D("50"), vscr=D(score), typ="Paperback")


def _station(landed, dc, vendor, score):
    return dict(file_name=f"m_{landed}.csv", load_time=ts(landed), row_num=1, station_id=dc, station_name=dc,
                vendor_id=vendor, vendor_name=vendor, vendor_score=score)


META = [_station("2024-03-01", "DC1", "V1", "2.5"), _station("2024-03-03", "DC2", "V2", "8.0")]
DAILY = [
    _reading("a", "2024-03-01", 1, "DC1", 1, "2.5"),
    _reading("a", "2024-03-01", 2, "DC2", 10),
    _reading("a", "2024-03-01", 2, "DC2", 10),          # a repeated line
    _reading("a", "2024-03-01", 3, "DC9", 100),         # never described
    _reading("b", "2024-03-01", 1, "DC2", 1000),        # sent again on day 2, still too early
    _reading("b", "2024-03-02", 1, "DC2", 2000),
    _reading("c", "2024-03-02", 1, "DC2", 4000, day="2024-02-01"),
    _reading("d", "2024-03-03", 1, "DC2", 20000),       # replaced by the next day's reading
    _reading("e", "2024-03-04", 1, "DC2", 40000),
]


def _store(spark):
    return WarehouseStore(spark, tempfile.mkdtemp(prefix="retry-"))


def _found(df):
    return {(r.dt, r.dc_id, r.typ, r.vendor_id): (r.recovered_lines, r.printrun) for r in df.collect()}


def test_a_failed_audit_publishes_nothing(spark, monkeypatch):
    monkeypatch.setattr(audits, "null_key_audit", lambda fact: fact.sparkSession.createDataFrame([(3,)], "null_dc_id long"))
    store = _store(spark)
    monkeypatch.setattr(jobs, "_store", lambda *_: store)
    with pytest.raises(LoadRejected) as err:
        jobs.warehouse_run(spark, data_dir("sf0.001"))
    assert err.value.violations == {"null_key_audit.null_dc_id": 3}
    assert store.latest() is None
