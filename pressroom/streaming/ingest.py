"""Continuous staging of landed feed files.

Landed lines arrive as a stream; every micro-batch is split by file-name prefix and each
part is parsed by the same rules as the batch staging jobs, then appended to that feed's
staging table under the micro-batch id (see ``streaming.common``). A restart resumes from
the stream's checkpoint, so no line is lost or staged twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.sources import landing
from pressroom.streaming.common import read_batches, run_available, stream_table, write_batch

STAGERS = {
    "daily": landing.stage_daily_feed,
    "sales": landing.stage_sales_feed,
    "meta": landing.stage_meta_feed,
}


def staging_root(root: str, feed: str) -> str:
    return f"{root}/stg_{feed}"


def ingest_landing(spark: SparkSession, data_dir: str, root: str) -> dict[str, DataFrame]:
    """Stage all landed lines available now; returns the three staging tables."""
    sample = spark.read.parquet(f"{data_dir.rstrip('/')}/landing_lines.parquet").limit(0)
    schemas = {feed: stage(sample).schema for feed, stage in STAGERS.items()}

    def handle(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch feeds three writes; keep it once rather than reading it three times.
        batch.persist()
        try:
            for feed, stage in STAGERS.items():
                write_batch(stage(batch), staging_root(root, feed), batch_id)
        finally:
            batch.unpersist()

    run_available(stream_table(spark, data_dir, "landing_lines"), handle, f"{root}/_checkpoint")
    return {feed: read_batches(spark, staging_root(root, feed), schemas[feed])
            for feed in STAGERS}


def staged_line_counts(staged: dict[str, DataFrame]) -> DataFrame:
    """Per file load: its feed and the number of data lines staged (headers excluded)."""
    out = None
    for feed, rows in staged.items():
        part = rows.groupBy("file_name", "load_time").agg(
            F.count(F.lit(1)).alias("staged_lines")).withColumn("feed", F.lit(feed))
        out = part if out is None else out.unionByName(part)
    return out.select("feed", "file_name", "load_time", "staged_lines")
