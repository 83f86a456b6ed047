"""Exact duplicates by a tree merge of digest runs.

Every text becomes a digest. The digests start as many runs, one row per digest and run, and
the runs merge in rounds: each round joins ``fan_in`` neighbouring runs into one and keeps, of
equal digests, the smallest id and the summed count. A text that fills a third of the corpus is
therefore spread over all runs first and reaches the last round as a handful of rows.

Defined results: a null text counts as empty, so null and empty texts are copies of each other.
Rows that repeat an id are one document and share its verdict. A row without an id never
replaces a row with one; where no copy has an id, all of them are kept. ``drop_copies`` looks at id
and text together, so of two texts under one id each has its own verdict, and of rows that agree in
both one stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pressroom.llm.storage import settle, without_keys

BLANKS = r"[\x20\x09-\x0D]+"


def normalised(text: Column) -> Column:
    """The text with each run of blanks as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, " ")


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id`` with the SHA-256 and the length of its normalised text."""
    return docs.select("doc_id", normalised(F.col("text")).alias("text")).select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), F.length("text").alias("size"))


def merge_runs(digests: DataFrame, runs: int = 64, fan_in: int = 8) -> DataFrame:
    """One row per text (``digest``, ``size``, ``keep_id``, ``group_size``).

    Digests count as equal only if the lengths of their texts agree as well.
    """
    level = (digests.withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(runs)))
             .groupBy("digest", "size", "run")
             .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")))
    while runs > 1:
        runs = -(-runs // fan_in)
        level = (level.withColumn("run", F.floor(F.col("run") / fan_in))
                 .groupBy("digest", "size", "run")
                 .agg(F.min("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return level.drop("run")


def find_copies(docs: DataFrame, runs: int = 64, fan_in: int = 8) -> DataFrame:
    """One row per document: the id that stays for its text, the number of copies, whether the
    document itself stays, and the digest of its normalised text."""
    digests = settle(text_digests(docs), "digests")
    merged = merge_runs(digests, runs, fan_in)
    return digests.join(merged, ["digest", "size"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text: the one with the smallest id."""
    row = F.struct("*").alias("row")
    found = settle(find_copies(docs).select("doc_id", "kept", F.unhex("text_sha256").alias("digest")), "copies")
    digest = F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest")
    left = without_keys(docs.select("doc_id", digest, row), found.where("not kept").distinct())
    again = found.where("kept").groupBy("doc_id", "digest").count().where("count > 1")
    if again.isEmpty():
        return left.select("row.*")
    once = left.join(again.select(F.col("digest").alias("repeated")), F.col("digest") == F.col("repeated"), "left_semi")
    others = without_keys(left, again)
    return others.select("row.*").unionByName(once.dropDuplicates(["digest"]).select("row.*"))
