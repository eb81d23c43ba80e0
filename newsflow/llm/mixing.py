"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words; target over size is the number of
copies expected of each of its documents. The expected copies are summed up
along the source's documents, one random offset is added, and a document is
emitted once for every whole number its stretch of the sum crosses. A document
thus gets its expected copies rounded up or down, and a source its share.

Documents are summed up in order of size, roughly, so that long and short ones
are drawn in proportion. That order is by size class and by hash slot within
it: each such group is numbered on its own and starts where the groups before it
end, so no source, however large, passes through one task.

A document without text has size 0. Documents without a source form a source of
their own, sorted last. Rows that share a doc_id are drawn separately. A source
without words, and an empty table, have target 0 and give no copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsflow.llm.corpus import packed, read_table, stage, unpacked

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
SEED = 17

# Expected copies are whole numbers of this fraction, so sums are exact.
FRACTION_BITS = 24
SLOTS = 32
CLASSES_PER_DOUBLING = 3

GROUP = ["source_key", "size_class", "slot"]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """Target words of each source from (source_key, source_size).

    Sources in order of their key take the weights in turn and share all words by
    weight, but none takes more than ``most_copies`` times its size; what is over
    goes to the others by weight. That is one level of words per unit of weight
    at which the capped shares add up to the total, found by going through the
    sources in the order in which they reach their cap.
    """
    turn = F.row_number().over(Window.orderBy("source_key")) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn % len(weights) + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * float(most_copies))
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), "source_key")
    everything = Window.partitionBy()
    before = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onwards = by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    levels = (capped.withColumn("level", left / F.sum("weight").over(onwards))
              .withColumn("place", F.row_number().over(by_cap)))
    fits = F.col("level") * F.col("weight") <= F.col("cap")
    level = F.min(F.when(fits, F.struct("place", "level"))).over(everything)["level"]
    return (levels.withColumn("common_level", level)
            .select("source_key", "source_size",
                    F.least("cap", F.coalesce(F.col("common_level") * F.col("weight"), F.col("cap"))).alias("target")))


def measured(docs: DataFrame, row: Column) -> DataFrame:
    """``row`` of each document with its size, source and place in the order."""
    size = word_count(F.col("text").cast("string"))
    source = F.col("source").cast("string")
    return docs.select(
        row.alias("row"), size.alias("size"), F.col("doc_id").alias("tie_id"),
        F.xxhash64("text").alias("tie_text"),
        F.when(source.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), source)).alias("source_key"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(SLOTS)).alias("slot"),
    ).withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING))


def draw(rows: DataFrame, groups: DataFrame, weights: tuple = WEIGHTS,
         most_copies: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """Copies of each of ``rows``; ``groups`` are their sizes (or the rows themselves)."""
    counted = groups.groupBy(*GROUP).agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words"))
    # At most a few thousand groups for each source.
    in_source = Window.partitionBy("source_key")
    before = in_source.orderBy("size_class", "slot").rowsBetween(Window.unboundedPreceding, -1)
    placed = counted.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    targets = source_targets(counted.groupBy("source_key").agg(F.sum("words").alias("source_size")),
                             weights, most_copies)
    one = 1 << FRACTION_BITS
    rate = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * one)).otherwise(0)
    placed = (placed.join(targets, "source_key")
              .select(*GROUP, "before", "source_size", "target", rate.cast("long").alias("rate"),
                      F.pmod(F.xxhash64(F.lit(seed), "source_key"), F.lit(one)).alias("start")))
    place = F.row_number().over(Window.partitionBy(*GROUP).orderBy("size", "tie_id", "tie_text"))
    sum_to = lambda n: F.shiftright((F.col("before") + n) * F.col("rate") + F.col("start"), FRACTION_BITS)
    return (rows.withColumn("place", place).join(placed, GROUP)
            .withColumn("copies", sum_to(F.col("place")) - sum_to(F.col("place") - 1))
            .select("row", "size", "source_size", "target", "copies"))


def mix(docs: DataFrame, weights: tuple = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """The mixed corpus: rows of ``docs`` (doc_id, text, source, others), each as often as drawn."""
    rows = measured(docs, packed(docs.columns))
    drawn = draw(rows, measured(docs, F.lit(None)), weights, most_copies, seed)
    return (drawn.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
            .select(*unpacked(docs.columns, "row")))


def document_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of each row of the whole ``documents`` table."""
    rows = stage(measured(read_table(spark, folder, "documents"), F.struct("doc_id")), "mix-sizes")
    return draw(rows, rows).select("row.doc_id", "size", "source_size", "target",
                                   (F.col("copies") * F.col("size")).alias("taken"), "copies")
