"""Documents that share most of their word shingles: a Jaccard join by parity sketches.

Documents whose sets of shingles are equal form a class and are joined as one. The set of each
class is folded into a sketch: a shingle's hash picks one of the sketch's words and is XORed into
it. A shingle that only one of two sets has changes one word, so the number of words in which two
sketches differ (their Hamming distance) is at most the size of the sets' symmetric difference.
For a similarity of 0.75 that difference is at most a third of the smaller set. Of the first
``third + 1 + slack`` words in an order that all sketches share, two similar sets then have more
than ``slack`` in common (the pigeonhole principle). Sketch lengths go by size bands, and a class
near a band's lower end also enters the band below, where its smaller partners are.

Words that a single class has are dropped right after the one shuffle of all words. Candidates
from the others are checked on the exact sets of their whole texts, and links become components.

Words shared by very many classes (a passage on every page, a large group of near copies) would
make quadratic numbers of candidates. Their classes are first linked to one member each. After
that, only classes that have more such words than the slack can still miss a partner, and only
among each other. They enter once more with all words of their sketches, now in the order of how
many of them share a word, rarest first: what a passage brings then comes last and drops out.
Large groups of near copies still share all their words. Within a word, classes of different
components are compared with a random neighbour, round by round, until a round links next to
nothing; a group is one component by then. What still lies across components is compared in blocks, by the
Hamming distance of short bit sketches, which no similar pair can exceed.

Defined results: a text without words has an empty set and links with nothing; a text with fewer
than five words has its whole sequence as its one shingle. Texts under one id are documents of their
own: each links by its own text and has its own row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pressroom.llm.components import components
from pressroom.llm.shingles import mix, shingle_sets, sort_each
from pressroom.llm.storage import settle, without_keys

#: Linked from this many hundredths of the union on.
SIMILARITY = 75
#: Bands start at powers of this; sets below the smallest sketch are their own sketch.
BAND, PLAIN_BELOW = 4, 64
#: Words that more classes share are handled as very common ones.
COMMON = 20
TEXTS = 128
#: Length of the bit sketches, and classes in a block.
BITS, BLOCK = 1024, 4096
#: Rounds of random neighbours end when one finds no more links than this.
FEW_LINKS = 16


def _slack(size):
    """Words above the third that a set of ``size`` shingles enters with."""
    return np.minimum(size // 10 + 1, size - size // 3 - 1)


def sketch_words(shingles: np.ndarray, sizes: np.ndarray, bands: np.ndarray,
                 whole: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """The words with which each set enters its band (``whole``: all words of its sketch), and
    the set that each belongs to."""
    # A sketch has 4 * BAND ** band places, told by a shingle's first bits: sorted shingles lie
    # together by place. Small sets keep every shingle apart.
    bits = np.where(BAND ** bands < PLAIN_BELOW, 64, 2 + 2 * bands).astype(np.uint64)
    place = shingles >> np.repeat(np.uint64(64) - bits, sizes)
    new = np.concatenate([[True], place[1:] != place[:-1]])
    new[(np.cumsum(sizes) - sizes)[sizes > 0]] = True
    start = np.flatnonzero(new)
    band = np.repeat(bands.astype(np.uint64), sizes)[start]
    word = mix(np.bitwise_xor.reduceat(shingles, start) + mix(place[start] + band))
    # The shared order: words of many shingles first, since fewer sets have them by chance.
    folded = np.minimum(np.diff(np.append(start, len(shingles))), 4).astype(np.uint64)
    word = (word >> np.uint64(2)) | ((np.uint64(4) - folded) << np.uint64(62))
    total = np.concatenate([[0], np.cumsum(new)])
    length = np.diff(total[np.concatenate([[0], np.cumsum(sizes)])])
    sort_each(word, length)
    owner = np.repeat(np.arange(len(sizes)), length)
    first = np.cumsum(length) - length
    used = whole | (np.arange(len(word)) - first[owner] < (sizes // 3 + 1 + _slack(sizes))[owner])
    return word[used], owner[used]


def _bands(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The band of each size, and that of its smallest partners."""
    band = lambda x, margin: np.floor(np.log(np.maximum(x, 1)) / np.log(BAND) + margin).astype(np.int64)
    return band(sizes, 1e-9), np.maximum(band(sizes * SIMILARITY / 100, -1e-9), 0)


def _enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each document (with its id), and one for each word of each new class."""
    seen: set[int] = set()
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            part = batch.slice(at, TEXTS)
            shingles, sizes = shingle_sets([(t or "").encode() for t in part.column(1).to_pylist()])
            start = np.cumsum(sizes) - sizes
            total = np.concatenate([[np.uint64(0)], np.cumsum(mix(shingles), dtype=np.uint64)])
            label = mix(total[start + sizes] - total[start] + sizes.astype(np.uint64)).view(np.int64)
            # Copies of a class that this task has met add nothing.
            new = np.zeros(len(sizes), bool)
            for i, x in enumerate(label.tolist()):
                if sizes[i] and x not in seen:
                    seen.add(x)
                    new[i] = True
            if len(seen) > 1_000_000:
                seen.clear()
            kept, own = shingles[np.repeat(new, sizes)], sizes[new]
            band, lower = _bands(own)
            words, of = [], []
            if len(own):
                w, o = sketch_words(kept, own, band)
                words.append(w), of.append(np.flatnonzero(new)[o])
                if (both := lower < band).any():
                    w, o = sketch_words(kept[np.repeat(both, own)], own[both], lower[both])
                    words.append(w), of.append(np.flatnonzero(new)[both][o])
            number = np.concatenate([np.arange(len(sizes)), *of]).astype(np.int64)
            ids, digests = part.column(0), part.column(2)
            # Rows of documents are grouped by nothing, so copies go to different tasks.
            spread = mix(label.view(np.uint64) + np.arange(len(sizes)).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([spread, *words]).view(np.int64)),
                 pa.array(label[number]), pa.array(sizes[number].astype(np.int32)),
                 *(pa.concat_arrays([x, pa.nulls(len(number) - len(sizes), x.type)]) for x in (ids, digests)),
                 pa.array(np.arange(len(number)) < len(sizes))],
                names=["word", "class", "size", "doc_id", "digest", "is_doc"])


def _enter_whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every word of the sketches of classes, in each band that they enter."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            part = batch.slice(at, TEXTS)
            shingles, sizes = shingle_sets([t.encode() for t in part.column(1).to_pylist()])
            band, lower = _bands(sizes)
            for bands, used in ((band, sizes > 0), (lower, lower < band)):
                if not used.any():
                    continue
                word, of = sketch_words(shingles[np.repeat(used, sizes)], sizes[used], bands[used], whole=True)
                of = np.flatnonzero(used)[of]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(word.view(np.int64)), part.column(0).take(pa.array(of)),
                     pa.array(sizes[of].astype(np.int32)), pa.array(bands[of].astype(np.int32))],
                    names=["word", "class", "size", "band"])


def _fold_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The size of each class and a bit sketch of fixed length: every shingle flips one bit."""
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            part = batch.slice(at, TEXTS)
            shingles, sizes = shingle_sets([t.encode() for t in part.column(1).to_pylist()])
            place = np.repeat(np.arange(len(sizes)) * BITS, sizes) + (shingles % np.uint64(BITS)).astype(np.int64)
            odd = np.bincount(place, minlength=len(sizes) * BITS) & 1
            bits = np.packbits(odd.astype(np.uint8)).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes.astype(np.int32)),
                 pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * (BITS // 64), pa.array(bits))],
                names=["class", "size", "bits"])


def _close(rows: pa.Table) -> pa.Table:
    """The pairs between the two blocks of a task, in different components, that may be similar:
    the distance of their bits is at most a seventh of their sizes' sum."""
    label, size, root, block = (rows[c].to_numpy() for c in ("class", "size", "root", "block"))
    bits = rows["bits"].combine_chunks().flatten().to_numpy().view(np.uint64).reshape(len(rows), -1)
    one, other = np.flatnonzero(block == rows["low"][0].as_py()), np.flatnonzero(block == rows["high"][0].as_py())
    found = [(np.empty(0, np.int64),) * 2]
    for at in range(0, len(one), 32):
        x = one[at:at + 32, None]
        fits = ((root[x] != root[other]) & (label[x] != label[other])
                & (100 * np.minimum(size[x], size[other]) >= SIMILARITY * np.maximum(size[x], size[other])))
        i, j = np.nonzero(fits)
        i, j = x[i, 0], other[j]
        for k in range(0, len(i), 1 << 16):
            a, b = i[k:k + (1 << 16)], j[k:k + (1 << 16)]
            near = 7 * np.bitwise_count(bits[a] ^ bits[b]).sum(axis=1, dtype=np.int64) <= size[a] + size[b]
            found.append((label[a[near]], label[b[near]]))
    a, b = (np.concatenate(x) for x in zip(*found))
    pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], axis=1), axis=0)
    return pa.table({"a": pairs[:, 0], "b": pairs[:, 1]})


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), TEXTS):
            part = batch.slice(at, TEXTS)
            (x, n), (y, m) = (shingle_sets([t.encode() for t in part.column(i).to_pylist()]) for i in (2, 3))
            # Both lists are distinct within a pair, so equal neighbours are common shingles.
            common = np.zeros(len(part), np.int64)
            ends = zip(np.cumsum(n).tolist(), np.cumsum(m).tolist(), n.tolist(), m.tolist())
            for i, (end_x, end_y, size_x, size_y) in enumerate(ends):
                both = np.concatenate([x[end_x - size_x:end_x], y[end_y - size_y:end_y]])
                both.sort()
                common[i] = np.count_nonzero(both[1:] == both[:-1])
            yield pa.RecordBatch.from_arrays(part.columns[:2], names=["a", "b"]).filter(
                pa.array(100 * common >= SIMILARITY * (n + m - common)))


def _linked(pairs: DataFrame, texts: DataFrame, bits: DataFrame) -> DataFrame:
    """The pairs of classes (``a``, ``b``) that are similar enough by their exact sets.

    Pairs whose bits are too far apart go first, so few texts are read and moved.
    """
    side = lambda table, *names: lambda end: table.select(
        F.col("class").alias(end), *(F.col(x).alias(f"{x}_{end}") for x in names))
    sketch = side(bits, "size", "bits")
    distance = F.aggregate(F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y))),
                           F.lit(0), lambda total, x: total + x)
    near = settle(pairs.select("a", "b").join(sketch("a"), "a").join(sketch("b"), "b")
                  .where(7 * distance <= F.col("size_a") + F.col("size_b")).select("a", "b"), "near-pairs")
    used = near.select(F.explode(F.array("a", "b")).alias("class"))
    text = side(texts.join(used, "class", "left_semi"), "text")
    return settle(near.join(text("a"), "a").join(text("b"), "b").select("a", "b", "text_a", "text_b")
                  .mapInArrow(_compare, "a long, b long"), "links")


def _slack_of(size: Column) -> Column:
    return F.least(F.floor(size / 10) + 1, size - F.floor(size / 3) - 1)


def _could_match(a: Column, b: Column) -> Column:
    return 100 * F.least(a, b) >= SIMILARITY * F.greatest(a, b)


def _placed(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``digest`` (of its text), ``size`` of its set and ``root``,
    the same for all that links lead to; null without words."""
    kind = docs.schema["doc_id"].dataType.simpleString()
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("digest"))
    entered = docs.mapInArrow(
        _enter, f"word long, class long, size int, doc_id {kind}, digest long, is_doc boolean")
    rows = settle(entered.withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("word")))
                  .where("is_doc or n > 1"), "sketch-words")
    members = rows.where("is_doc")
    # Two tasks may both have entered a class.
    words = settle(rows.where("not is_doc").select("word", "class", "size").repartition("word").distinct()
                   .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("word")))
                   .where("n > 1"), "shared-words")

    left, right = words.alias("x"), words.select("word", "class", "size").alias("y")
    few = (left.where(F.col("n") <= COMMON).join(right, "word")
           .where((F.col("x.class") < F.col("y.class")) & _could_match(F.col("x.size"), F.col("y.size")))
           .groupBy(F.col("x.class").alias("a"), F.col("y.class").alias("b"))
           .agg(F.count(F.lit(1)).alias("shared"),
                F.min(F.least(_slack_of(F.col("x.size")), _slack_of(F.col("y.size")))).alias("slack")))
    common = words.where(F.col("n") > COMMON)
    burden = common.groupBy("class").agg(F.count(F.lit(1)).alias("burden"))
    side = lambda name: burden.select(F.col("class").alias(name), F.col("burden").alias(f"burden_{name}"))
    candidates = settle(
        few.join(side("a"), "a", "left").join(side("b"), "b", "left")
        .where(F.col("shared") + F.coalesce(F.least("burden_a", "burden_b"), F.lit(0))
               * F.when(F.col("burden_a").isNull() | F.col("burden_b").isNull(), 0).otherwise(1) > F.col("slack"))
        .select("a", "b", "shared"), "candidates")
    # First each class with its likeliest partner; groups then hang together by few comparisons.
    smallest = Window.partitionBy("word").orderBy("class")
    stars = (common.select(F.first("class").over(smallest).alias("a"), F.first("size").over(smallest).alias("first_size"),
                           F.col("class").alias("b"), "size")
             .where((F.col("a") < F.col("b")) & _could_match(F.col("size"), F.col("first_size")))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared")))
    likeliest = (candidates.unionByName(stars).groupBy("b")
                 .agg(F.max(F.struct("shared", "a")).alias("best")).select(F.col("best.a").alias("a"), "b"))

    # Texts of the classes that have any candidate, one document for each.
    needed = words.select("class").distinct()
    holders = (members.join(needed, "class", "left_semi").groupBy("class")
               .agg(F.min(F.struct("doc_id", "digest")).alias("holder")))
    texts = settle(docs.join(holders, F.col("doc_id").eqNullSafe(F.col("holder.doc_id"))
                             & (F.col("digest") == F.col("holder.digest")))
                   .select("class", "text").dropDuplicates(["class"]), "class-texts")
    bits = settle(texts.mapInArrow(_fold_bits, "class long, size int, bits array<long>"), "class-bits")
    links = _linked(likeliest, texts, bits)
    roots = components(links)

    def rooted(pairs: DataFrame) -> DataFrame:
        """The pairs that lie in different components so far."""
        root = lambda name: roots.select(F.col("node").alias(name), F.col("root").alias(f"root_{name}"))
        return (pairs.join(root("a"), "a", "left").join(root("b"), "b", "left")
                .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"))

    # A pair has the slack of its smaller set.
    smaller = F.floor(F.col("size") * SIMILARITY / 100)
    burdened = (common.groupBy("class", "size").agg(F.count(F.lit(1)).alias("burden"))
                .where(F.col("burden") > _slack_of(smaller)).select("class"))
    rarest = Window.partitionBy("class", "band").orderBy("n", "word")
    again = settle(
        texts.join(burdened, "class", "left_semi").select("class", "text")
        .mapInArrow(_enter_whole, "word long, class long, size int, band int")
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("word")))
        .withColumn("nth", F.row_number().over(rarest))
        .where((F.col("nth") <= F.floor(F.col("size") / 3) + 1) & (F.col("n") > 1))
        .select("word", "class", "size"), "rare-words")
    tries = 0
    while True:
        placed = (again.join(roots, F.col("class") == F.col("node"), "left")
                  .select("word", "class", "size", F.coalesce("root", "class").alias("root")))
        split = placed.groupBy("word").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high")
        again = settle(placed.join(split, "word", "left_semi"), "split-words")
        shuffled = Window.partitionBy("word").orderBy(F.xxhash64(F.lit(tries), "word", "class"), "class")
        neighbours = (again.select("*", *(F.lag(c).over(shuffled).alias(f"last_{c}") for c in ("class", "size", "root")))
                      .where((F.col("root") != F.col("last_root")) & _could_match(F.col("size"), F.col("last_size")))
                      .select(F.least("class", "last_class").alias("a"), F.greatest("class", "last_class").alias("b"))
                      .distinct())
        more = _linked(neighbours, texts, bits)
        links, tries = links.unionByName(more), tries + 1
        if more.count() <= FEW_LINKS:
            break
        roots = components(links)
        again = again.select("word", "class", "size")

    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("word")) / BLOCK).cast("int")
    rest = (again.withColumn("blocks", blocks).join(bits.drop("size"), "class")
            .withColumn("block", F.pmod("class", F.col("blocks")).cast("int"))
            .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
            .select("word", "class", "size", "root", "bits", "block", F.least("block", "with").alias("low"),
                    F.greatest("block", "with").alias("high"))
            .groupBy("word", "low", "high").applyInArrow(_close, "a long, b long"))
    open_pairs = rooted(candidates.select("a", "b")).unionByName(rest).distinct()
    more = _linked(open_pairs.join(links, ["a", "b"], "left_anti"), texts, bits)
    roots = components(links.unionByName(more))

    return (members.join(roots, F.col("class") == F.col("node"), "left")
            .select("doc_id", "digest", "size", F.when(F.col("size") > 0, F.coalesce("root", "class")).alias("root")))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id
    among the documents that links lead to, its own included."""
    placed = _placed(docs)
    least = placed.where("root is not null").groupBy("root").agg(F.min("doc_id").alias("least"))
    return placed.join(least, "root", "left").select(
        "doc_id", F.col("size").cast("long").alias("n_shingles"),
        F.when(F.col("root").isNull(), F.col("doc_id")).otherwise(F.col("least")).alias("component_id"))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: the one with the smallest id. Rows that agree
    in id and text stay or go together."""
    placed = settle(_placed(docs).where("root is not null"), "placed-documents")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "digest"))
    kept = placed.groupBy("root").agg(first.alias("first")).select(
        F.col("root").alias("of"), F.col("first.doc_id").alias("kept_id"), F.col("first.digest").alias("kept_digest"))
    dropped = placed.join(kept, F.col("root") == F.col("of")).where(
        ~(F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))))
    rows = docs.select("doc_id", F.xxhash64("text").alias("digest"), F.struct("*").alias("row"))
    return without_keys(rows, dropped.select("doc_id", "digest").distinct()).select("row.*")
