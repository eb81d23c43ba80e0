"""Rows at given positions of a sorted table, without one big task.

Positions are found by counting. Ids are whole numbers and unique, so a range of
``2 ** RANGE_BITS`` ids holds at most as many rows. Rows are counted per range,
the running total says at which position each range starts, and only the ranges
that overlap the wanted positions are sorted and numbered, each on its own.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow.functions.paging import INT64_MAX
from newsflow.session import ensure_checkpoint_root

RANGE_BITS = 20


def rows_in_positions(df: DataFrame, key: str, first: int, last: int) -> DataFrame:
    """For each value of ``key``, its rows from position ``first`` to ``last`` by ascending ``id``.

    Adds ``position``, counted from 1 within the value, and ``total``, the rows of
    the value. ``id`` must be unique; rows without a key are left out.
    """
    last = min(last, INT64_MAX)
    if first > last:
        df, first, last = df.limit(0), 1, 1
    ranges = [key, "id_range"]
    ranged = df.withColumn("id_range", F.shiftright("id", RANGE_BITS))
    counts = ranged.groupBy(*ranges).agg(F.count(F.lit(1)).alias("n"))
    of_key = Window.partitionBy(key)
    placed = (counts.withColumn("upto", F.sum("n").over(of_key.orderBy("id_range")))
              .withColumn("total", F.sum("n").over(of_key)))
    wanted = (placed.where((F.col("upto") >= first) & (F.col("upto") - F.col("n") < last))
              .select(*ranges, (F.col("upto") - F.col("n")).alias("before"), "total"))
    place = F.row_number().over(Window.partitionBy(*ranges).orderBy("id"))
    return (ranged.join(wanted, ranges).withColumn("position", F.col("before") + place)
            .where(F.col("position").between(first, last)).drop("id_range", "before"))


# Value ranges are narrowed down by this many bits at a time.
RADIX_BITS = (42, 21, 0)


def exact_percentiles(df: DataFrame, key: str, value: str, percents: dict[str, int]) -> DataFrame:
    """Per ``key``, the smallest ``value`` that at least so many percent of its values don't exceed.

    ``percents`` names the result columns. Values are whole numbers. They are never
    sorted: values are counted per range, the range that holds the wanted rank is
    found, and only its values are counted again, in ranges 2 ** 21 times finer,
    down to single values. Counting shrinks before each shuffle, so it doesn't
    matter if all values belong to one key or are equal. ``df`` is read once for
    each step and should be stored.
    """
    sizes = df.groupBy(key).agg(F.count(F.lit(1)).alias("size"))
    ranks = F.array(*[F.struct(F.lit(name).alias("name"), F.floor((F.col("size") * percent + 99) / 100).alias("rank"))
                      for name, percent in percents.items()])
    wanted = sizes.select(key, F.inline(ranks)).withColumn("found", F.lit(0).cast("long"))
    above = 63
    for bits in RADIX_BITS:
        # Before the first step all values are in one range.
        found = F.shiftright(F.col(value), above) if above < 63 else F.lit(0).cast("long")
        rows = df.select(key, found.alias("found"), F.shiftright(F.col(value), bits).alias("next"))
        if above < 63:
            rows = rows.join(wanted.select(key, "found").distinct(), [key, "found"], "left_semi")
        counts = rows.groupBy(key, "found", "next").agg(F.count(F.lit(1)).alias("n"))
        upto = F.sum("n").over(Window.partitionBy(key, "name").orderBy("next"))
        placed = counts.join(wanted, [key, "found"]).withColumn("upto", upto)
        wanted = (placed.where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
                  .select(key, "name", (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"), F.col("next").alias("found")))
        above = bits
    return wanted.groupBy(key).agg(*[F.max(F.when(F.col("name") == name, F.col("found"))).alias(name) for name in percents])


def number_rows(df: DataFrame, keys: list[str], start: int = 1) -> DataFrame:
    """All rows of ``df`` numbered consecutively in ascending ``keys`` order.

    Adds a long column ``position`` counting from ``start``. ``keys`` must
    identify rows uniquely for the numbering to be deterministic. Rows are range-
    partitioned and sorted; each partition's count (one small row) reaches the
    driver, and each task numbers on from the partitions before it.
    """
    ensure_checkpoint_root(df.sparkSession)
    # Counting and numbering must see identical partitions.
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys).checkpoint(eager=True)
    counts = {r["pid"]: r["n"] for r in
              ordered.groupBy(F.spark_partition_id().alias("pid")).agg(F.count(F.lit(1)).alias("n"))
              .collect()}
    starts, running = {}, start
    for pid in range(ordered.rdd.getNumPartitions()):
        starts[pid] = running
        running += counts.get(pid, 0)
    out_schema = T.StructType(ordered.schema.fields + [T.StructField("position", T.LongType())])

    def number(batches):
        at = starts.get(TaskContext.get().partitionId(), start)
        for batch in batches:
            positions = pa.array(range(at, at + batch.num_rows), pa.int64())
            yield pa.RecordBatch.from_arrays(batch.columns + [positions],
                                             names=batch.schema.names + ["position"])
            at += batch.num_rows

    return ordered.mapInArrow(number, out_schema)
