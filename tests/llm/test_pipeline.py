"""The corpus pipeline from end to end, and the order of the mix in its result."""

import os
import random

from corpus_pipeline import encoded, run
from pressroom.llm.storage import settle
from tests.llm.odd_rows import documents


def _folder(spark, tmp_path, rows, labels):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


def test_whole_run(spark, tmp_path):
    rng = random.Random(8)
    draw = lambda n: " ".join("".join(rng.choices("abcdefgh", k=5)) for _ in range(n))
    # An insult invented for the test marks every third text as toxic.
    rows = [(i, f"{draw(30)} {'zonkhead' if i % 3 == 0 else draw(1)} {draw(5)}", "en", "ab"[i % 2]) for i in range(90)]
    labels = [(i, 1, int(i % 3 == 0)) for i in range(90)]
    words = draw(60)
    rows += [(100, "", "en", None), (101, None, None, "a"), (102, words, "en", "a"), (103, words, "en", "b"),
             (104, f"{words} more", "en", "b"), (102, "another text under a used id", "en", "a"), (105, "Zonkhead!", "en", "c"),
             (106, draw(20_000), "en", "c")] + rows[1:3]
    found = run(spark, _folder(spark, tmp_path, rows, labels)).collect()
    assert sorted(r.doc_id for r in found) == [i for i in range(90) if i % 3] + [100, 102, 102, 106]
    assert [r.position for r in found] == list(range(len(found)))


def test_run_over_empty_tables(spark, tmp_path):
    assert run(spark, _folder(spark, tmp_path, [], [])).count() == 0


def test_tokens_keep_the_order_of_the_mix(spark):
    words = (1, 50, 5, 200)  # in the texts of each part file, so that the files differ in size
    rows = [(i * 37 % 400, " ".join(str(i * j) for j in range(words[i // 100]))) for i in range(400)]
    mix = settle(spark.createDataFrame(spark.sparkContext.parallelize(rows, 4), "doc_id long, text string"), "mix")
    assert mix.select("_metadata.file_name").distinct().count() == 4
    written = [doc for doc, _ in rows]
    assert [r.doc_id for r in mix.collect()] != written
    found = encoded(spark, mix, os.environ["TOKENIZER_DIR"]).collect()
    assert [r.doc_id for r in found] == written
    assert [r.position for r in found] == list(range(400))
