"""Language and toxicity models on held-out texts."""

import os
import random

import pytest
from pyspark.sql import functions as F

from pressroom.llm.language_id import fit_languages, identify_languages
from pressroom.llm.queries import languages, toxic_texts
from pressroom.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm.odd_rows import documents, rows_of


@pytest.fixture(scope="module")
def data():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_held_out_languages(spark, data):
    docs = spark.read.parquet(f"{data}/documents.parquet").select("doc_id", "lang")
    held = languages(spark, data).where("held_out").join(docs, "doc_id").where("lang is not null")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_held_out_toxicity(spark, data):
    labels = spark.read.parquet(f"{data}/labels.parquet").where("toxic is not null").select("doc_id", "toxic")
    rates = dict(toxic_texts(spark, data).where("held_out").join(labels, "doc_id")
                 .groupBy("toxic").agg(F.avg("predicted")).collect())
    # Some texts here are marked as toxic without any telling word.
    assert rates[1] > 0.85 and rates[0] < 0.01


def test_odd_texts(spark):
    rng = random.Random(5)
    draw = lambda letters: " ".join("".join(rng.choices(letters, k=5)) for _ in range(30))
    train = [(i, draw("abcde") if i % 2 else draw("vwxyz"), "xa" if i % 2 else "xb") for i in range(60)]
    odd = [(100, None), (101, ""), (102, "12 34 !"), (103, draw("abcde") * 3000), (104, draw("vwxyz")), (105, "a")]
    docs = documents(spark, train + odd + odd[:1])
    found = {r.doc_id: r for r in identify_languages(docs, fit_languages(docs)).collect()}
    assert [found[i].lang_pred for i in (100, 101, 102, 103, 104)] == ["und", "und", "und", "xa", "xb"]
    assert all(0 <= r.score <= 1 for r in found.values())
    empty = documents(spark, [])
    assert fit_languages(empty).languages == []
    assert rows_of(identify_languages(documents(spark, odd), fit_languages(empty)))[105].lang_pred == "und"

    # An insult invented for the test marks the toxic texts.
    toxic = [(i, f"{text} {'zonkhead' if i % 3 == 0 else ''} {draw('abcde')}") for i, text, _ in train]
    labels = spark.createDataFrame([(i, int(i % 3 == 0), 1) for i, _ in toxic] + [(100, None, 1)], "doc_id long, toxic int, quality int")
    more = [(200, "y" * 100_000 + " Zonkhead, " + draw("abcde")), (201, draw("vwxyz"))]
    docs = documents(spark, toxic + odd + more)
    model = fit_toxicity(docs, labels)
    scores = rows_of(score_toxicity(docs, model))
    assert {i for i, r in scores.items() if r.predicted} == {i for i, _ in toxic if i % 3 == 0} | {200}
    assert set(rows_of(drop_toxic(docs, labels))) == {i for i, r in scores.items() if not r.predicted}
    assert {r.score for r in score_toxicity(docs, fit_toxicity(docs, labels.limit(0))).collect()} == {0.0}
