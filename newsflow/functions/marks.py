"""Dropping rows before a shuffle that can't find a partner after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of the bit table, each with 64 bits: 16 million bits in 4 MB, for any input.
MARK_ROWS = 1 << 18


def maybe_in(df: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose ``key`` occurs in ``wanted``, and few others.

    Each wanted key sets one bit, chosen by its hash, in a table of fixed size that
    every task gets; rows whose bit isn't set go. The fuller the table, the more
    other rows stay, so an exact join must follow.
    """
    row = F.pmod(F.xxhash64(key), F.lit(MARK_ROWS))
    bit = F.pmod(F.shiftright(F.xxhash64(key), 32), F.lit(64)).cast("int")
    marks = wanted.groupBy(row.alias("mark_row")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit)).alias("marks"))
    marked = df.withColumns({"hash_row": row, "hash_bit": bit}).join(
        F.broadcast(marks), F.col("hash_row") == F.col("mark_row"))
    return marked.where(F.getbit("marks", F.col("hash_bit")) == 1).select(*df.columns)
