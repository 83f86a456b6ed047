"""How the fact reaches its monthly files: one shuffle for new rows, none for stored ones."""

from __future__ import annotations

import datetime as dt
import re
import tempfile
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from compare import same_rows
from conftest import data_dir
from pressroom.plans import store as stores
from pressroom.plans.star import REJECTED_SCHEMA, empty_star, fact_by_grain, fact_id, table_schema
from pressroom.plans.store import WarehouseStore
from pressroom.plans.warehouse import (
    build_warehouse,
    incremental_load,
    latest_load_time,
    load_batches,
    load_day,
    middle_load_time,
    split_at,
)
from pressroom.sources.tables import read_feeds


@pytest.mark.parametrize("by", [[], ["batch"]])
def test_one_shuffle_by_date_from_lines_to_files(spark, by):
    f = read_feeds(spark, data_dir("sf0.001"))
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    version = store.begin()
    load = load_batches(empty_star(spark), f.map(lambda df: df.withColumn("batch", load_day())) if by else f, by,
                        latest_load_time(f), stage=version.stage, write_table=version.write_table)
    plan = load.star.fact._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange rangepartitioning(dt") == 1
    assert not re.search(r"hashpartitioning\([^)]*\bdt#", plan)


def test_stored_rows_are_kept_alike_however_many_grains_are_replaced(spark, monkeypatch):
    f = read_feeds(spark, data_dir("sf0.001"))
    _, later = split_at(f, middle_load_time(f))
    facts = []
    for few in (stores.FEW_GRAINS, -1):
        monkeypatch.setattr(stores, "FEW_GRAINS", few)
        store = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
        build_warehouse(store, f)
        version, star = incremental_load(store, later)
        assert store.read_staged(version, "replaced_grains").count() > 0
        facts.append([tuple(r) for r in fact_by_grain(star).collect()])
    ok, msg = same_rows(*facts)
    assert ok, msg


def test_codes_and_margins_stay_out_of_the_shuffle(spark):
    f = read_feeds(spark, data_dir("sf0.001"))
    version = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp")).begin()
    load = load_batches(empty_star(spark), f, [], latest_load_time(f), stage=version.stage, write_table=version.write_table)
    plan = load.star.fact._jdf.queryExecution().optimizedPlan().toString().splitlines()
    moved = next(plan[i + 1] for i, node in enumerate(plan) if "RepartitionByExpression [dt#" in node)
    assert "product_id#" in moved and not re.search("edid#|channel_code#|gross_margin_pct#", moved)
    assert "unpriced_revenue#" in moved and not re.search(r"[^_]revenue#\d+[,\]]", moved)


def test_ids_and_plain_margins_are_told_from_other_columns(spark):
    # Made-up rows: the margin of one line, the mean of two lines' margins, and no margin for want of revenue.
    cases = [(1, D(10), 60.0), (2, D(10), 12.5), (3, D(0), None)]
    schema = table_schema(spark, "fact_production_sales")
    row = lambda product, revenue, margin: tuple({
        "time_id": 20240229, "dc_id": "D1", "product_id": product, "channel_id": 1, "revenue": revenue,
        "binding_cost": D(4), "gross_margin_pct": margin, "year_no": 2024, "month_no": 2}.get(c) for c in schema.names)
    fact = spark.createDataFrame([row(*c) for c in cases], schema).withColumn("fact_id", fact_id(F.lit(dt.date(2024, 2, 29))))
    store = WarehouseStore(spark, tempfile.mkdtemp(prefix="store-", dir="/tmp"))
    _, star = store.begin().publish(empty_star(spark).replace(fact_production_sales=fact),
                                    spark.createDataFrame([], REJECTED_SCHEMA), {})
    assert sorted(map(tuple, star.fact.collect())) == sorted(map(tuple, fact.collect()))
    files = spark.read.parquet(f"{store.root}/v000001/fact_production_sales")
    assert "fact_id" not in files.columns
    assert [r[0] for r in files.orderBy("product_id").select("gross_margin_pct").collect()] == [None, 12.5, None]
