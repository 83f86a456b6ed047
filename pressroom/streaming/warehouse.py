"""Keeping the star current from the feed streams, one landing day at a time.

Each feed's lines are landed from its stream into a pending table (written per micro-batch
id, so replays never double them). A landing day is complete once every feed has lines
from a later day, or when the input is closed (the end of an available-now run). Complete
days are applied in order by the day-by-day replay, which records the last applied day in
the published manifest; a restart therefore continues after that day and never applies a
day twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.plans.star import Star
from pressroom.plans.store import WarehouseStore
from pressroom.plans.warehouse import load_day, replay_by_load_day
from pressroom.sources.tables import FEED_TABLES, Feeds, read_table
from pressroom.streaming.common import read_batches, run_available, stream_table, write_batch


def pending_root(root: str, feed: str) -> str:
    return f"{root}/pending/{feed}"


def land_streams(spark: SparkSession, data_dir: str, root: str) -> dict[str, DataFrame]:
    """Land every feed's available lines into its pending table; returns the tables."""
    out = {}
    for feed in FEED_TABLES:
        schema = read_table(spark, data_dir, feed).schema
        target = pending_root(root, feed)

        def handle(batch: DataFrame, batch_id: int, target=target) -> None:
            write_batch(batch, target, batch_id)

        run_available(stream_table(spark, data_dir, feed), handle, f"{root}/_checkpoint/{feed}")
        out[feed] = read_batches(spark, target, schema)
    return out


def complete_through(pending: dict[str, DataFrame], input_closed: bool) -> _dt.date | None:
    """Last landing day that is complete: every day when the input is closed, else the
    days before the earliest of the feeds' latest landing days."""
    lasts = [r[0] for r in (df.agg(F.max(load_day())).collect()[0] for df in pending.values())]
    known = [d for d in lasts if d is not None]
    if not known:
        return None
    if input_closed:
        return max(known)
    return min(known) - _dt.timedelta(days=1)


def apply_complete_days(store: WarehouseStore, pending: dict[str, DataFrame],
                        dictionary: DataFrame, input_closed: bool = False) -> tuple[int, Star]:
    """Apply the complete landing days not yet applied, in order."""
    through = complete_through(pending, input_closed)
    feeds = Feeds(daily=pending["daily_feed"], sales=pending["sales_feed"],
                  meta=pending["meta_feed"], dictionary=dictionary)
    if through is not None:
        cut = _dt.datetime.combine(through + _dt.timedelta(days=1), _dt.time(),
                                   _dt.timezone.utc)
        feeds = feeds.map(lambda df: df.where(F.col("load_time") < F.lit(cut)))
    return replay_by_load_day(store, feeds)


def stream_fact_upsert(spark: SparkSession, data_dir: str, root: str, store: WarehouseStore,
                       input_closed: bool = False) -> tuple[int, Star]:
    """Land the feed streams and apply every complete landing day to the star.

    While files still arrive, the newest day waits; with ``input_closed`` it is complete as well.
    """
    pending = land_streams(spark, data_dir, root)
    return apply_complete_days(store, pending, read_table(spark, data_dir, "data_dictionary"),
                               input_closed)
