"""The operators applied to whole tables of a data folder, each as a function of
``(spark, data_dir)``.

``data_dir`` holds ``documents`` (``doc_id``, ``text``, ``lang``, ``source``), ``labels``
(``doc_id``, ``toxic``), ``pages`` (``page_id``, ``url``, ``html``) and ``embeddings``
(``vec_id``, ``embedding``) as Parquet, and for resampling ``benchmark`` (``text``).
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pressroom.llm import byte_bpe, graph_search, language_id, personal_data, toxicity, vector_search
from pressroom.llm.collocations import find_collocations
from pressroom.llm.exact_dedup import find_copies
from pressroom.llm.host_trust import judge_urls
from pressroom.llm.resampling import resample
from pressroom.llm.shingle_join import find_near_copies
from pressroom.llm.source_mixing import mix_sources
from pressroom.sources.tables import read_table


def _fold(folds: int) -> Column:
    """A fixed number from 0 for each document, by which rows are held out from training."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that share at least three quarters of their five-word shingles, as components."""
    return find_near_copies(read_table(spark, data_dir, "documents"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of them."""
    docs = read_table(spark, data_dir, "documents")
    model = language_id.fit_languages(docs.where(_fold(4) != 2))
    return language_id.identify_languages(docs, model).select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "rejected")


def toxic_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How toxic every document reads, learnt from the labels of four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    labels = read_table(spark, data_dir, "labels")
    model = toxicity.fit_toxicity(docs, labels.where(_fold(5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def mixed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """The place of every document in a mix of the sources to smoothed weights."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source")
    return mix_sources(docs).select("row.doc_id", "source", "block", "slot", "position")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents repeat the text of another, and which one of them stays."""
    return find_copies(read_table(spark, data_dir, "documents"))


def token_digests(docs: DataFrame, folder: str) -> DataFrame:
    """Number and digest of the token ids of every text, and the digest of the decoded bytes."""
    ranks = byte_bpe.load_ranks(byte_bpe.rank_file(folder))
    return byte_bpe.encode_and_decode(docs, ranks).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, by the rank file in ``TOKENIZER_DIR``."""
    return token_digests(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best inner products for every fiftieth vector, among all others."""
    return vector_search.top_k(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages to keep by their urls."""
    return judge_urls(read_table(spark, data_dir, "pages"))


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts by kind, and spans as ``kind:start:end``."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("found", lambda x: x.kind == kind)).cast("long").alias(f"n_{kind}")
    listed = lambda spans: F.concat_ws(",", F.transform(
        spans, lambda x: F.concat_ws(":", x.kind, x.start.cast("string"), x.end.cast("string"))))
    return found.select("doc_id", *map(count, personal_data.KINDS),
                        F.sha2(listed(F.filter("found", lambda x: x.plain)), 256).alias("base_sha256"),
                        listed(F.col("found")).alias("spans"), F.size("found").cast("long").alias("n_spans"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of two to four words in each language."""
    return find_collocations(read_table(spark, data_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twentieth of the longer documents drawn for its likeness to the benchmark's texts."""
    return resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def similar_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth one."""
    return graph_search.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)
