"""Lines without a copy, and grains that did not change, are told apart without moving them. All rows are made up."""

from __future__ import annotations

from pyspark.sql import functions as F

from feeds import feeds, ts
from pressroom.operators.marks import marked, marks
from pressroom.plans.cleansing import clean_daily
from pressroom.sources.current import current_lines


def test_marks_find_every_value_and_few_others(spark):
    rows = spark.range(-5000, 5000).withColumn("h", F.xxhash64("id"))
    others, suspects = marked(rows, F.col("h"), marks(rows.where("id % 100 = 0"), "h"))
    found = {r.id for r in suspects.collect()}
    assert {i for i in range(-5000, 5000) if i % 100 == 0} <= found and len(found) < 120
    assert others.count() == 10000 - len(found)


def test_every_place_can_hold_a_mark(spark):
    rows = spark.range(130).withColumn("h", F.col("id") - 65)
    others, suspects = marked(rows, F.col("h"), marks(rows.where("id % 2 = 0"), "h"))
    assert {r.id % 2 for r in suspects.collect()} == {0} and {r.id % 2 for r in others.collect()} == {1}


def test_whole_lines_move_only_when_they_may_have_a_copy(spark):
    rows = [dict(file_name="d.csv", load_time=ts("2024-03-01"), row_num=n, notes=f"n{n}") for n in (1, 2, 3, 4, 4)]
    lines = current_lines(feeds(spark, daily=rows).daily)
    assert sorted(r.row_num for r in lines.collect()) == [1, 2, 3, 4]
    plan = lines._jdf.queryExecution().optimizedPlan().toString().splitlines()
    compared = [i for i, node in enumerate(plan) if "Aggregate [" in node and "notes#" in node]
    assert len(compared) == 1 and "getbit" in plan[compared[0] + 2]
    assert clean_daily(lines).count() == 4
