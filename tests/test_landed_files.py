"""Runs that start from landed files: admission by header, resent files, and files written back."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from compare import same_rows
from conftest import data_dir
from feeds import table, ts
from pressroom.plans import extracts
from pressroom.plans.landed_files import admit_loads, landed_feeds, read_files, summarise_sales, write_files
from pressroom.sources.current import current_lines, latest_loads
from pressroom.sources.landing import stage_sales_feed

HEADER = "﻿ID,SaleNum,DateStamp,EdID,Chnl,TQty,UPrice,Curr,Dscnt,PD,BC,VScr,Typ"


def _lines(name, day, lines):
    return [dict(file_name=name, line_no=i, raw_line=line + "\r", load_time=ts(day)) for i, line in enumerate(lines, 1)]


def _landing(spark):
    """Made-up files: one sent again with two columns swapped, one only ever sent so, one sent again in order."""
    swapped = HEADER.replace("EdID,Chnl", "Chnl,EdID")
    sale = lambda n, qty: f"{n},S{n},2024-03-01,E1,CH001,{qty},10.5,EUR,,1,2,3.5,Paperback"
    return table(spark, "landing_lines", [
        *_lines("sales_a.csv", "2024-03-01", [HEADER, sale(1, 2), sale(1, 2), sale(2, 3)]),
        *_lines("sales_a.csv", "2024-03-05", [swapped, sale(1, 100)]),
        *_lines("sales_b.csv", "2024-03-01", [swapped, sale(1, 100)]),
        *_lines("sales_c.csv", "2024-03-01", [HEADER, sale(1, 100)]),
        *_lines("sales_c.csv", "2024-03-02", [HEADER, sale(1, 7), '2,S2,TBC,"E,1",CH001,1,1,EUR,,1,2,3,"say ""hi"""']),
        *_lines("other.csv", "2024-03-01", ["x"])])


def test_files_with_a_wrong_header_are_set_aside(spark):
    landing = _landing(spark)
    admitted, aside = admit_loads(landing)
    assert {(r.file_name, r.load_time.day) for r in admitted.collect()} == {("sales_a.csv", 1), ("sales_c.csv", 2)}
    assert {(r.file_name, r.load_time.day, *r.moved) for r in aside.collect()} == {
        ("sales_a.csv", 5, "chnl", "edid"), ("sales_b.csv", 1, "chnl", "edid")}
    feeds = landed_feeds(landing, admitted, table(spark, "data_dictionary", []))
    assert sorted((r.file_name, r.row_num, r.tqty) for r in feeds.sales.collect()) == [
        ("sales_a.csv", 1, 2), ("sales_a.csv", 2, 3), ("sales_c.csv", 1, 7), ("sales_c.csv", 2, 1)]
    assert feeds.daily.count() == feeds.meta.count() == 0


def test_files_written_back_read_like_landed_lines(spark):
    for landing in (_landing(spark), spark.read.parquet(f"{data_dir('sf0.001')}/landing_lines.parquet")):
        lines = landing.where(F.col("file_name").startswith("sales_"))
        lines = lines.join(latest_loads(lines), ["file_name", "load_time"], "left_semi")
        path = f"{tempfile.mkdtemp(prefix='files-', dir='/tmp')}/files"
        write_files(lines, path)
        rows = read_files(spark, path, "sales")
        staged = stage_sales_feed(lines).drop("line_no", "load_time").distinct()
        ok, msg = same_rows(rows.select(staged.columns).collect(), staged.collect())
        assert ok, msg
        extract = extracts.sales_extract(rows)[0]
        summary = summarise_sales(extract)
        assert summary.agg(F.sum("lines")).first()[0] == extract.count()
        expected = summarise_sales(extracts.sales_extract(current_lines(stage_sales_feed(lines).drop("line_no")))[0])
        ok, msg = same_rows(summary.collect(), expected.collect())
        assert ok, msg
