"""Sources: CSV files with byte-order marks, CRLF line ends and quoted fields; landed lines;
extracts written as CSV and read back."""

from __future__ import annotations

import os
import tempfile
from decimal import Decimal as D

from pyspark.sql import functions as F

from feeds import table, ts
from pressroom.plans.extracts import SALES_HEADERS, sales_extract, write_extract
from pressroom.sources.csv_files import read_feed_csv
from pressroom.sources.current import current_lines
from pressroom.sources.landing import stage_daily_feed, stage_meta_feed

BOM = "﻿"

# Made-up file contents in the feeds' layout.
DAILY_FILE = (BOM + "ID,Field1,Field2,Field3,Field4,Field5,Field6,Field7,Field8,Field9,Field10,"
              "Field11,Field12\r\n"
              "1,DateID,StnCode,PD,BC,misc1,RV,Rev,Tmp,Hmd,VScr,Typ,Notes\r\n"
              "2," + BOM + "07-10-2024, DC005 ,-12,10.5,12.,3,100.25,,51.1,5.4,Paperback,"
              "\"late pallet, \"\"checked\"\" twice\"\r\n"
              "3,2024/10/08,DC001,7,1.25,x,0,9,20,40,1.5,e-Book,\r\n")


def test_daily_csv_file_reads_into_the_feed_shape(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(os.path.join(folder, "daily_001.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(DAILY_FILE)
    rows = read_feed_csv(spark, folder, "daily").orderBy("row_num").collect()
    assert [r.row_num for r in rows] == [2, 3]
    first = rows[0]
    assert first.dateid_raw == BOM + "07-10-2024" and first.stncode == " DC005 "
    assert (first.pd, first.bc, first.misc1, first.tmp) == (-12, D("10.5"), "12.", None)
    assert first.notes == 'late pallet, "checked" twice'
    assert rows[1].notes is None and rows[0].file_name == "daily_001.csv"


def test_landed_lines_parse_like_files(spark):
    lines = [(i + 1, line + "\r") for i, line in enumerate(DAILY_FILE.split("\r\n")[:-1])]
    landing = spark.createDataFrame(
        [("daily_x.csv", n, text, ts("2024-10-09")) for n, text in lines],
        "file_name string, line_no bigint, raw_line string, load_time timestamp")
    staged = stage_daily_feed(landing).orderBy("line_no").collect()
    assert [r.line_no for r in staged] == [3, 4]
    assert staged[0].notes == 'late pallet, "checked" twice' and staged[0].misc1 == "12."
    assert staged[1].misc1 == "x" and staged[1].bc == D("1.25")


def test_spilled_metadata_address_is_rejoined(spark):
    header = BOM + "ID," + ",".join(f"f{i}" for i in range(24))
    spilled = ('1,DC007,Ostfield DC,Upper Fen,MGR099,"""56 Gar Street",Ostfield,"OR16 6AR""",'
               'V137,Pelhar Supplies Ltd,9.1,Ink,A,Binding,D,E1007,The Broken Tower,Travel,NL,'
               'Har Dunøen,A1031,Har,Dunøen,CA,Science')
    plain = ('2,DC022,Cascasford DC,Lowlands,MGR195,"226 Nevgar Lane, Cascasford, HS13 3WK",'
             'V120,Dorcas Bindery Ltd,3.0,Paper,C,Design,D,,,,,,,,,,,,')
    landing = spark.createDataFrame(
        [("meta_1.csv", n + 1, text + "\r", ts("2024-10-02")) for n, text in
         enumerate([header, spilled, plain])],
        "file_name string, line_no bigint, raw_line string, load_time timestamp")
    rows = {r.row_num: r for r in stage_meta_feed(landing).collect()}
    assert rows[1].address_raw == "56 Gar Street, Ostfield, OR16 6AR"
    assert (rows[1].vendor_id, rows[1].vendor_score, rows[1].author_primary_genre) == (
        "V137", "9.1", "Science")
    assert rows[2].address_raw == "226 Nevgar Lane, Cascasford, HS13 3WK"
    assert rows[2].publication_ed is None and rows[2].vendor_name == "Dorcas Bindery Ltd"


def test_sales_extract_csv_round_trip(spark):
    rows = [dict(file_name="s.csv", load_time=ts("2024-03-01"), row_num=1, sale_num="S1",
                 datestamp_raw="2024-03-01", edid="E1", chnl="CH001", tqty=2, uprice=D("1.5"),
                 curr="EUR", dscnt=D("0.1"), pd=1, bc=D("1"), vscr=D("1"),
                 typ='Quote "and", comma')]
    extract, _ = sales_extract(current_lines(table(spark, "sales_feed", rows)))
    path = os.path.join(tempfile.mkdtemp(prefix="csv-", dir="/tmp"), "out")
    write_extract(extract, SALES_HEADERS, path)
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert back.columns == list(SALES_HEADERS.values())
    row = back.collect()[0]
    assert row["Product type"] == 'Quote "and", comma' and row["DateStamp"] == "2024-03-01"
    assert back.where(F.col("Unit price") == "1.5000").count() == 1


def test_headed_csv_reads_text_unless_given_a_schema(spark):
    folder = tempfile.mkdtemp(prefix="csv-", dir="/tmp")
    with open(os.path.join(folder, "x.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write('a,b\r\n1,"x, ""y"""\r\n2,\r\n')
    from pressroom.sources.csv_files import read_headed_csv

    text = read_headed_csv(spark, folder).orderBy("a").collect()
    assert [(r.a, r.b) for r in text] == [("1", 'x, "y"'), ("2", None)]
    typed = read_headed_csv(spark, folder, "a int, b string").orderBy("a").collect()
    assert [r.a for r in typed] == [1, 2]
