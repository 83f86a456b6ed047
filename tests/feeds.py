"""Small hand-built feeds for tests, in the exact schemas of the sample tables."""

from __future__ import annotations

import datetime as dt
import os

from pressroom.sources.tables import Feeds

UTC = dt.timezone.utc


def ts(day: str, hour: int = 3) -> dt.datetime:
    return dt.datetime.fromisoformat(day).replace(hour=hour, tzinfo=UTC)


def _schema(spark, name):
    path = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
    return spark.read.parquet(path).schema


def table(spark, name, rows):
    schema = _schema(spark, name)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows],
                                 schema)


def feeds(spark, daily=(), sales=(), meta=(), dictionary=()):
    return Feeds(daily=table(spark, "daily_feed", daily), sales=table(spark, "sales_feed", sales),
                 meta=table(spark, "meta_feed", meta),
                 dictionary=table(spark, "data_dictionary", dictionary))
