"""Keeping intermediate tables where every executor can read them again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pressroom.plans.store import work_root

#: Tables with up to this many keys are sent whole to every executor.
FEW_KEYS = 500_000


def settle(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once into a new folder under the shared checkpoint folder, and read back.

    Later steps then start from files that outlive any executor, and no step runs twice.
    """
    path = f"{work_root(df.sparkSession)}/pressroom-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def without_keys(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the rows whose ``doc_id`` and ``digest`` both stand in ``dropped``.

    Few keys go to the documents, so whole texts stay where they are; more are joined by shuffling.
    """
    keys = settle(dropped.select(F.col("doc_id").alias("dropped_id"), F.col("digest").alias("dropped_digest")), "dropped-keys")
    keys = F.broadcast(keys) if keys.count() <= FEW_KEYS else keys
    same = F.col("doc_id").eqNullSafe(F.col("dropped_id")) & (F.col("digest") == F.col("dropped_digest"))
    return docs.join(keys, same, "left_anti")


def with_positions(stored: DataFrame) -> DataFrame:
    """``stored``, a folder of Parquet files as Spark writes them, with each row's ``position``
    (from 0, without gaps) in the order in which the rows were written.

    Reading keeps no order between files: Spark deals them out by size.
    """
    name = F.col("file_name")
    number = lambda pattern: F.regexp_extract(name, pattern, 1).try_cast("long")
    files = stored.select("_metadata.file_name").groupBy("file_name").agg(F.count(F.lit(1)).alias("n"))
    before = (Window.orderBy(number("^part-([0-9]+)"), number(r"-c([0-9]+)\."), name)
              .rowsBetween(Window.unboundedPreceding, -1))
    starts = files.select(name.alias("file"), F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    # The row is kept as one column, apart from the names used here.
    return (stored.select(F.struct("*").alias("stored"), "_metadata.file_name", "_metadata.row_index")
            .join(F.broadcast(starts), name == F.col("file"))
            .select("stored.*", (F.col("start") + F.col("row_index")).alias("position")))
