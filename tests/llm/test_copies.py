"""Exact and near copies against brute force over all pairs."""

import hashlib
import random
import re

from pressroom.llm.components import components
from pressroom.llm.exact_dedup import drop_copies, find_copies
from pressroom.llm.shingle_join import COMMON, drop_near_copies, find_near_copies
from tests.llm.odd_rows import documents, rows_of

BLANKS = "[\x20\x09-\x0d]+"


def _sets(rows):
    out = {}
    for doc, text in rows:
        words = [w for w in re.split(BLANKS, re.sub("[A-Z]", lambda m: m[0].lower(), text or "")) if w]
        out[doc] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    return out


def _components(rows):
    sets = _sets(rows)
    root = {doc: doc for doc in sets}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    docs = sorted(sets)
    for i, a in enumerate(docs):
        for b in docs[i + 1:]:
            both = len(sets[a] & sets[b])
            if both and 100 * both >= 75 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return {doc: (len(sets[doc]), find(doc)) for doc in docs}


def _edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.random()}"
    return " ".join(words)


def _corpus(seed):
    """Unrelated texts, chains of edits, a passage in most texts, and a group above the common size."""
    rng = random.Random(seed)
    draw = lambda n: [f"w{rng.randrange(3000)}" for _ in range(n)]
    passage = draw(40)
    texts = [None, "", " \t\n", "one", "One", "one two three", "one two three four five",
             "x " * 3000, "y" * 200_000, " ".join(draw(6000))]
    texts.append(_edited(rng, texts[-1].split(" "), 60))
    for size in (8, 30, 70, 90, 300, 1500):
        base = draw(size)
        texts += [" ".join(base)] * 2
        for edits in (1, 2, size // 60, size // 40, size // 25, size // 15):
            texts.append(_edited(rng, base, edits))
            base = texts[-1].split(" ") if edits % 2 else base
        texts += [" ".join(base[:size * 3 // 4]), " ".join(base + draw(size // 3))]
    texts += [" ".join(passage + draw(n)) for n in (3, 4, 5, 6, 7, 8, 9, 10, 12, 15, 20) * 8]
    base = draw(120)
    texts += [_edited(rng, base, rng.choice((1, 2, 3, 4))) for _ in range(3 * COMMON)]
    rng.shuffle(texts)
    return [(7 * i % 1009, text) for i, text in enumerate(texts)]


def test_near_copies_match_brute_force(spark):
    for seed in (1, 2):
        rows = _corpus(seed)
        found = rows_of(find_near_copies(documents(spark, rows)))
        assert {doc: (r.n_shingles, r.component_id) for doc, r in found.items()} == _components(rows)


def test_one_document_of_each_group_stays(spark):
    rows = _corpus(3)
    expected = {doc for doc, (_, root) in _components(rows).items() if doc == root}
    docs = documents(spark, rows)
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns and set(rows_of(kept)) == expected


def test_near_copies_of_no_documents(spark):
    assert find_near_copies(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(100)] + [(300, 200), (200, 300)], "a long, b long")
    roots = {r.node: r.root for r in components(edges).collect()}
    assert roots == {i: 0 for i in range(1, 101)} | {300: 200}


def test_exact_copies(spark):
    rows = [(5, "a  b"), (3, "a\tb"), (9, "a b "), (4, None), (2, ""), (8, "A b"), (7, "a b"),
            (20, "a b"), (1, "é" * 100_000), (6, "é" * 100_000)]
    found = rows_of(find_copies(documents(spark, rows)))
    groups = {}
    for doc, text in rows:
        groups.setdefault(re.sub(BLANKS, " ", text or ""), []).append(doc)
    for text, docs in groups.items():
        for doc in docs:
            assert found[doc] == (doc, min(docs), len(docs), doc == min(docs),
                                  hashlib.sha256(text.encode()).hexdigest())
    docs = documents(spark, rows)
    assert sorted(r.doc_id for r in drop_copies(docs).collect()) == sorted(map(min, groups.values()))
    assert drop_copies(docs).columns == docs.columns
    assert find_copies(documents(spark, [])).count() == 0


def test_documents_without_id_and_repeated_rows(spark):
    rows = documents(spark, [(None, "a"), (None, "b"), (1, "a"), (2, "c"), (2, "c")])
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in find_copies(rows).collect())
    assert found == [(0, 0, 1, True), (0, 1, 2, False), (1, 1, 2, True), (2, 2, 2, True), (2, 2, 2, True)]


def test_ids_that_repeat_with_other_texts(spark):
    words = " ".join(map(str, range(40)))
    rows = [(1, "a"), (1, "unique"), (0, "a"), (7, "z"), (7, "z"), (None, "z"), (None, "q"), (None, "q")]
    assert sorted((-1 if r.doc_id is None else r.doc_id, r.text) for r in drop_copies(documents(spark, rows)).collect()) == [
        (-1, "q"), (0, "a"), (1, "unique"), (7, "z")]
    near = [(1, words + " more"), (1, "unique"), (0, words), (3, words + " x"), (3, words + " y"), (None, words + " z")]
    kept = drop_near_copies(documents(spark, near)).collect()
    assert sorted((r.doc_id, r.text) for r in kept) == [(0, words), (1, "unique")]
    # The link between the last two texts is found although their ids repeat.
    linked = find_near_copies(documents(spark, [(5, "other words"), (5, words), (6, "no"), (6, words + " more")])).collect()
    assert sorted((r.doc_id, r.component_id) for r in linked if r.n_shingles > 1) == [(5, 5), (6, 5)]
