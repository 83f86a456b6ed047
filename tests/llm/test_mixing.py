"""The source mix: nothing is lost, and no source strays a block from its share."""

import numpy as np
from pyspark.sql import functions as F

from pressroom.llm.source_mixing import in_mixed_order, mix_sources, turn_of, turn_paths
from tests.llm.odd_rows import documents, rows_of


def test_every_source_stays_within_one_block_of_its_weight(spark):
    """Over many turns and against the weights as given; a block is two turns."""
    for shares in ({"a": 1.0}, {"a": 50.0, "b": 30.0, "c": 15.0, "d": 4.0, None: 1.0},
                   {"hot": 1000.0} | {f"s{i}": 1 + i % 7 / 10 for i in range(2000)}):
        total, turns = sum(shares.values()), 200_000
        rows = [(0, s, w, int(w / total * turns) + 2) for s, w in shares.items()]
        weights = spark.createDataFrame(rows, "late int, source string, weight double, parts long")
        given = (turn_paths(weights.drop("parts")).join(weights.select(F.col("source").alias("of"), "parts"),
                                                        F.col("source").eqNullSafe(F.col("of")))
                 .withColumn("n", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
                 .select("source", "n", turn_of("n", "path").alias("turn")).toPandas())
        taken = np.sort(given.turn[given.turn < turns - 1000].to_numpy())
        assert (taken == np.arange(len(taken))).all()  # every turn goes to one source
        share = given.source.map(lambda s: shares[None if s is None or s != s else s] / total)
        assert (share * given.turn - given.n).max() < 2 and (given.n + 1 - share * (given.turn + 1)).max() < 2


def test_every_row_has_a_place(spark):
    rows = [(i, "t", "en", None if i % 7 == 0 else "big" if i % 3 else "small") for i in range(500)]
    docs = documents(spark, rows + rows[:5])
    mixed = mix_sources(docs, block_rows=4, cells=8).collect()
    assert sorted(r.row.doc_id for r in mixed) == sorted([*range(500), *range(5)])
    assert len({r.position for r in mixed}) == 505
    assert all(r.position // 2 == r.slot for r in mixed)


def test_sources_without_weight_come_last(spark):
    docs = documents(spark, [(i, "t", "en", "ab"[i % 2]) for i in range(100)])
    weights = spark.createDataFrame([("a", 1.0)], "source string, weight double")
    order = [r.source for r in mix_sources(docs, weights).orderBy("position").collect()]
    assert order == ["a"] * 50 + ["b"] * 50


def test_sources_without_weight_share_the_end(spark):
    docs = documents(spark, [(i, "t", "en", "abc"[i % 3]) for i in range(300)])
    weights = spark.createDataFrame([("a", 1.0), ("b", 0.0), ("x", None)], "source string, weight double")
    mixed = mix_sources(docs, weights, block_rows=2).orderBy("position").collect()
    assert len({r.position for r in mixed}) == 300
    assert [r.source for r in mixed[:100]] == ["a"] * 100 and {r.source for r in mixed[100:102]} == {"b", "c"}


def test_mixed_documents_keep_their_columns(spark):
    docs = documents(spark, [(i, "t", "en", "ab"[i % 2]) for i in range(20)])
    mixed = in_mixed_order(docs)
    assert mixed.columns == docs.columns and len(rows_of(mixed)) == 20
    assert in_mixed_order(documents(spark, [])).count() == 0
