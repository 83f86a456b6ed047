"""From raw documents to token digests: drop toxic texts and copies, mix the sources, encode.

Each stage takes ``(spark, docs, data_dir)`` and returns a ``DataFrame``; its result is written
as Parquet and read again as the next stage's ``docs``. All stages but the last keep the columns
of ``documents``; the last returns ``position``, the place of each document in the mix.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm.exact_dedup import drop_copies
from pressroom.llm.queries import token_digests
from pressroom.llm.shingle_join import drop_near_copies
from pressroom.llm.source_mixing import in_mixed_order
from pressroom.llm.storage import settle, with_positions
from pressroom.llm.toxicity import drop_toxic
from pressroom.sources.tables import read_table


def without_toxic_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text does not read as toxic, judged by what ``labels`` teaches."""
    return drop_toxic(docs, read_table(spark, data_dir, "labels"))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, in an order that keeps the sources at their weights."""
    return in_mixed_order(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token counts and digests, by the rank file in ``TOKENIZER_DIR``, in the order in which
    ``docs`` was written and with each document's ``position`` in it."""
    # The position travels with the id, since ids may repeat.
    placed = with_positions(docs).select(F.struct("doc_id", "position").alias("doc_id"), "text")
    digests = token_digests(placed, os.environ["TOKENIZER_DIR"])
    columns = [c for c in digests.columns if c != "doc_id"]
    # Stored before the sort, which reads its input twice.
    return settle(digests.select("doc_id.*", *columns), "token-digests").orderBy("position")


STAGES = [
    ("toxicity", without_toxic_texts),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; the result is sorted into the mix."""
    docs = read_table(spark, data_dir, "documents")
    *first, (_, last) = STAGES
    for name, stage in first:
        docs = settle(stage(spark, docs, data_dir), f"pipeline-{name.replace(' ', '-')}")
    return last(spark, docs, data_dir)
