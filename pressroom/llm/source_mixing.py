"""Interleaving the sources of a corpus to target weights.

The documents of a source are dealt into blocks. With weight ``w`` the block number ``j`` of a
source (from 1) is released after ``(j - 1) / w`` turns and due after ``j / w``, so a schedule that
keeps every block in its time keeps every source less than a block away from its share. One
sequence of turns for all sources would have to be drawn up by one task. Here the sources stand
at the leaves of a tree instead, and every node shares its turns between two sides: a side's turn
comes in the middle of its time between release and deadline. Where a block goes then follows
from the weights on its way to the root, for each block by itself, however long the corpus is.

The roundings on that way add up to little more than one turn, and never grow with the corpus.
Blocks are therefore given out in halves, one a turn, which keeps every source less than one
whole block away from its share.

No document is dropped: when a source runs out, its turns are skipped and the others go on in
their own proportions. Inside a source the order is pseudo-random but always the same.

Defined results: rows without a source are a source of their own; repeated rows each take a
place; sources without a positive target weight follow after all others, in equal shares.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from pressroom.llm.storage import settle

#: Weights become whole numbers that add up to about 2 to this power, which is exact enough for a
#: billion turns and lets products of two of them fit 64 bits.
BITS = 30


def smoothed_weights(docs: DataFrame, power: float = 0.7) -> DataFrame:
    """Target weights (``source``, ``weight``) as document counts raised to ``power``, which
    lifts small sources without making all sources equal."""
    return docs.groupBy("source").agg(F.pow(F.count(F.lit(1)), F.lit(power)).alias("weight"))


def _places(weights: DataFrame, parts: int = 256) -> DataFrame:
    """``weights`` (``late``, ``source``, ``weight``) as whole numbers (``units``), and the
    ``middle`` of each source's stretch when they lie in a row, heavy ones first, times two.

    Sources of like weight are laid out in ``parts`` groups at once.
    """
    totals = weights.groupBy("late").agg(F.sum("weight").alias("total"))
    units = (weights.join(totals, "late")
             .withColumn("units", F.greatest(F.lit(1), F.round(F.col("weight") / F.col("total") * (1 << BITS))).cast("long"))
             .withColumn("size", F.length(F.bin("units")))
             .withColumn("part", F.pmod(F.xxhash64("source"), F.lit(parts))))
    group = ["late", "size", "part"]
    before = Window.partitionBy("late").orderBy(F.desc("size"), "part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (units.groupBy(*group).agg(F.sum("units").alias("sum"))
              .select(*group, F.coalesce(F.sum("sum").over(before), F.lit(0)).alias("start")))
    inside = Window.partitionBy(*group).orderBy(F.desc("units"), "source").rowsBetween(Window.unboundedPreceding, 0)
    return units.withColumn("end", F.sum("units").over(inside)).join(starts, group).select(
        "late", "source", "units", (2 * (F.col("start") + F.col("end")) - F.col("units")).alias("middle"))


def turn_paths(weights: DataFrame) -> DataFrame:
    """``late``, ``source`` and the ``path`` from each source to the root: at every node the
    weight of the side it comes from (``own``), that of both (``both``), and whether it is the ``left`` one.

    The row of sources is halved again and again; a source belongs to the half with its middle.
    """
    places = _places(weights)
    # Rounding up may lift the sum of the weights a little, so there is a bit to spare.
    cells = places.select("*", F.posexplode(F.expr(f"transform(sequence(0, {BITS + 2}), b -> shiftright(middle, b))"))
                          .alias("level", "cell"))
    sums = cells.groupBy("late", "level", "cell").agg(F.sum("units").alias("own"))
    above = sums.select("late", (F.col("level") - 1).alias("level"), F.col("cell").alias("up"), F.col("own").alias("both"))
    nodes = (sums.withColumn("up", F.shiftright("cell", 1)).join(above, ["late", "level", "up"], "left")
             .select("late", "level", "cell", "own", "both"))
    step = F.when(F.col("own") < F.col("both"), F.struct("level", "own", "both", (F.col("cell") % 2 == 0).alias("left")))
    return (cells.join(nodes, ["late", "level", "cell"]).groupBy("late", "source")
            .agg(F.sort_array(F.collect_list(step)).alias("path")))


def turn_of(number: str, path: str) -> Column:
    """The turn, from 0, in which a source gives out its part ``number``, from 0 (both are names of columns).

    At every node that is the turn with the middle of the part's time, ``(number + 1/2) * both / own``;
    a middle between two turns goes to the later one on the right and to the earlier one on the left.
    """
    # Whole rounds are split off first, so that no product passes 64 bits.
    return F.expr(f"""
        aggregate({path}, {number}, (n, s) ->
          (2 * n + 1) div (2 * s.own) * s.both
          + ((2 * n + 1) % (2 * s.own) * s.both - if(s.left, 1, 0)) div (2 * s.own))""")


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, block_rows: int = 16,
                cells: int = 4096, seed: int = 17) -> DataFrame:
    """Every row of ``docs`` as the struct ``row``, with its ``source``, ``block`` (from 0
    within the source), ``slot`` (the turn that gives out its half of the block) and ``position`` in the mix.

    Positions are unique and ascend through the mix; they leave gaps where a source has run out.
    A source is numbered in ``cells`` parts at once, so one source with a third of all rows is
    not sorted by a single task.
    """
    weights = smoothed_weights(docs) if weights is None else weights
    half = max(1, block_rows // 2)
    cell = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(cells))
    sizes = docs.select("source", cell.alias("cell")).groupBy("source", "cell").agg(F.count(F.lit(1)).alias("n"))
    given = weights.where("weight > 0").groupBy(F.col("source").alias("of")).agg(F.sum("weight").alias("weight"))
    wanted = (sizes.select("source").distinct().join(given, F.col("source").eqNullSafe(F.col("of")), "full")
              .select(F.when(F.col("weight").isNull(), 1).otherwise(0).alias("late"),
                      F.when(F.col("weight").isNull(), F.col("source")).otherwise(F.col("of")).alias("source"),
                      F.coalesce("weight", F.lit(1.0)).alias("weight")))
    # Stored, so that the planner knows the size before it decides how to join.
    paths = settle(turn_paths(wanted).withColumnRenamed("source", "of"), "turn-paths")
    before = Window.partitionBy("source").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(F.col("source").alias("from"), F.col("cell").alias("part"),
                          F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    rows = docs.select(F.struct("*").alias("row"), "source", F.xxhash64(F.lit(seed), "doc_id").alias("draw"),
                       cell.alias("cell"))
    in_cell = Window.partitionBy("source", "cell").orderBy("draw", "row.doc_id")
    return (rows.withColumn("nth", F.row_number().over(in_cell) - 1)
            .join(starts, F.col("source").eqNullSafe(F.col("from")) & (F.col("cell") == F.col("part")))
            .withColumn("rank", F.col("start") + F.col("nth"))
            .join(paths, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("number", F.floor(F.col("rank") / half))
            .withColumn("slot", F.col("late") * F.lit(1 << 50) + turn_of("number", "path"))
            .select("row", "source", F.floor(F.col("rank") / (2 * half)).alias("block"), "slot",
                    (F.col("slot") * half + F.col("rank") % half).alias("position")))


def in_mixed_order(docs: DataFrame) -> DataFrame:
    """``docs`` with the same columns and rows, sorted into the mix."""
    return mix_sources(docs).orderBy("position").select("row.*")
