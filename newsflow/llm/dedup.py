"""Exact deduplication by sorting contents.

Texts, with every run of white space as one space, are range-partitioned by
sampled splitters and sorted, so equal texts become neighbours; each text is
compared in full with the one before it, and the row with the smallest doc_id
of each run stays. Splitters include the doc_id, so a text with very many
copies spreads over several partitions; the runs at partition borders, two at
most for each partition, are then joined up.

A null text counts as empty. Rows without a doc_id come after those with one.
Of rows that share text and doc_id, one stays. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.corpus import packed, read_table, stage, unpacked

WHITE_SPACE = r"[\x20\x09-\x0D]+"
ROWS_OUT = 20_000
OPENING_CHARS = 32

FOUND = "text_sha256 string, keep_id long, kept boolean, run_size long, shard int, at_border boolean"


def _runs(batches: Iterator[pa.RecordBatch], first_only: bool) -> Iterator[pa.RecordBatch]:
    """Rows of a sorted partition of (text, row) with their run of equal texts, or the first of each run."""
    shard = TaskContext.get().partitionId()
    text = None
    held: list[pa.Array] = []  # rows of the open run
    size, first_run = 0, True

    def close(last: bool) -> Iterator[pa.RecordBatch]:
        rows = pa.concat_arrays(held)
        keep = rows.field("doc_id")[0].as_py()
        sha = hashlib.sha256(text.encode()).hexdigest()
        for at in range(0, len(rows), ROWS_OUT):
            part = rows.slice(at, ROWS_OUT)
            m = len(part)
            yield pa.RecordBatch.from_arrays(
                [part, pa.array([sha] * m), pa.array([keep] * m, pa.int64()),
                 pa.array([at == 0] + [False] * (m - 1)), pa.array([size] * m, pa.int64()),
                 pa.array([shard] * m, pa.int32()), pa.array([first_run or last] * m)],
                names=["row", "text_sha256", "keep_id", "kept", "run_size", "shard", "at_border"])

    def hold(rows: pa.Array) -> None:
        nonlocal size
        size += len(rows)
        if not first_only:
            held.append(rows)
        elif not held:
            # A copy, so that the batch it came in can go.
            held.append(rows.take(pa.array([0])))

    for batch in batches:
        texts, rows = batch.column(0).to_pylist(), batch.column(1)
        begin = 0
        for i, other in enumerate(texts):
            if other != text:
                if i > begin:
                    hold(rows.slice(begin, i - begin))
                if held:
                    yield from close(last=False)
                    first_run = False
                held, size, text, begin = [], 0, other, i
        if len(texts) > begin:
            hold(rows.slice(begin))
    if held:
        yield from close(last=True)


def find_copies(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) with the row that stays for its text.

    Returns doc_id, keep_id, group_size, kept and text_sha256 (of the text as compared).
    """
    return _find_copies(docs, [], first_only=False, name="exact-dedup").select(
        "row.doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _find_copies(docs: DataFrame, carry: list[str], first_only: bool, name: str) -> DataFrame:
    row = F.struct(F.col("doc_id").cast("long").alias("doc_id"), packed(carry).alias("carried"))
    text = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), WHITE_SPACE, " ")
    rows = (docs.select(text.alias("text"), row.alias("row"))
            .withColumns({"opening": F.left("text", F.lit(OPENING_CHARS)), "hash": F.xxhash64("text"),
                          "number": F.monotonically_increasing_id()}))
    # Splitters are sampled to the driver, so they hold the opening of a text
    # and its hash in place of the whole.
    opening = [F.col("opening"), F.col("hash")]
    # The number of a row lets even repeated rows spread over partitions.
    last = [F.col("row.doc_id").asc_nulls_last(), F.col("number")]
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    schema = f"row {rows.schema['row'].dataType.simpleString()}, {FOUND}"
    runs = stage(rows.repartitionByRange(partitions, *opening, *last)
                 .sortWithinPartitions(*opening, "text", *last).select("text", "row")
                 .mapInArrow(lambda batches: _runs(batches, first_only), schema), name)

    # Runs at partition borders: at most two for each partition.
    border = runs.where("at_border").groupBy("text_sha256", "shard").agg(
        F.first("keep_id").alias("keep_id"), F.first("run_size").alias("run_size"))
    joined = border.groupBy("text_sha256").agg(
        F.min("shard").alias("first_shard"), F.min_by("keep_id", "shard").alias("first_id"),
        F.sum("run_size").alias("total"))
    return (runs.join(F.broadcast(joined), "text_sha256", "left")
            .select("row",
                    F.when(F.col("total").isNull(), F.col("keep_id")).otherwise(F.col("first_id")).alias("keep_id"),
                    F.coalesce("total", "run_size").alias("group_size"),
                    (F.col("kept") & F.coalesce(F.col("shard") == F.col("first_shard"), F.lit(True))).alias("kept"),
                    "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that stay, with all their columns."""
    found = _find_copies(docs, docs.columns, first_only=True, name="drop-copies").where("kept")
    return found.select("row.carried").select(*unpacked(docs.columns, "carried"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group the whole ``documents`` table by equal text."""
    return find_copies(read_table(spark, folder, "documents"))
