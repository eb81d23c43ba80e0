"""Reading the corpus tables and the work folder shared by all executors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.session import ensure_settings, work_dir

# Text columns are handed to Python in batches of this many rows, so that a
# batch of long documents still fits a worker's memory.
ROWS_PER_BATCH = 1024


def prepare(spark: SparkSession) -> None:
    """Ship the package to the workers and bound the rows of an Arrow batch."""
    ensure_settings(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", str(ROWS_PER_BATCH))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Table ``name`` of ``folder`` as stored."""
    prepare(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps then read finished files: a lost executor costs the re-reading
    of its files, not the work that made them.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    schema = df.schema
    df.write.parquet(path)
    return spark.read.schema(schema).parquet(path)


def column(name: str) -> Column:
    """Column ``name`` as it is written, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def packed(columns: list[str]) -> Column:
    """The named columns as one struct, whose field names can't clash with others."""
    return F.struct(F.lit(True).alias("present"), *[column(c).alias(f"c{i}") for i, c in enumerate(columns)])


def unpacked(columns: list[str], struct: str) -> list[Column]:
    """The columns that :func:`packed` put into column ``struct``."""
    return [F.col(struct).getField(f"c{i}").alias(c) for i, c in enumerate(columns)]
