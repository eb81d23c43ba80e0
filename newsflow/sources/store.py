"""The article table on storage: constraints, layout and snapshots.

The table is Parquet, written sorted by (symbol, id) with range partitioning,
so feed reads for one symbol skip most row groups, and with a bloom filter on
``url`` for point lookups. Before a write the job checks the table's
constraints (every column but ``text`` set, ``url`` and ``id`` unique) and
refuses the write on a violation, leaving nothing behind.

Merges never overwrite the folder they read. Each merge writes a new version
folder and marks it complete with Spark's ``_SUCCESS`` file; readers take the
newest complete version. ``v=<n>`` below the table root holds the whole table,
``changes/v=<n>`` only the rows that differ from version ``n - 1``. Re-running a
version overwrites only that half-written folder, so a replayed batch is
harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsflow import schemas
from newsflow.operators import merge
from newsflow.session import ensure_settings

NOT_NULL = [f.name for f in schemas.ARTICLES.fields if not f.nullable]
UNIQUE = ["url", "id"]
VERSION_DIGITS = 12


class ConstraintViolation(ValueError):
    """The article table breaks a NOT NULL or UNIQUE constraint."""


def null_counts(df: DataFrame) -> dict:
    """``{"null <column>": n}`` for every required column that holds NULLs."""
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in NOT_NULL]).first().asDict()
    return {f"null {c}": n for c, n in nulls.items() if n}


def constraint_violations(df: DataFrame, unique: tuple | list = UNIQUE) -> dict:
    """Counts of NULLs per required column and of repeated values of ``unique`` columns."""
    found = null_counts(df)
    if not unique:
        return found
    keys = None
    for c in unique:
        # One key keeps its own type; several share one column as strings.
        value = F.col(c) if len(unique) == 1 else F.col(c).cast("string")
        part = df.select(F.lit(c).alias("column"), value.alias("value"))
        keys = part if keys is None else keys.unionByName(part)
    repeated = (keys.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1).groupBy("column").agg(F.count(F.lit(1)).alias("n"))
                .collect())
    found.update({f"repeated {r['column']}": r["n"] for r in repeated})
    return found


def check_constraints(df: DataFrame, unique: tuple | list = UNIQUE) -> None:
    """Raise ``ConstraintViolation`` if ``df`` may not be stored as the article table.

    ``unique`` lists the key columns to check; a caller whose plan makes a
    key unique by construction (a grouping key) may leave it out.
    """
    found = constraint_violations(df, unique)
    if found:
        detail = ", ".join(f"{k}: {v}" for k, v in sorted(found.items()))
        raise ConstraintViolation(f"article table refused ({detail})")


def _layout(df: DataFrame) -> DataFrame:
    # Range bounds on (symbol, id) split a hot symbol over several files
    # instead of one, and keep each symbol's ids contiguous for feed reads.
    return df.repartitionByRange("symbol", "id").sortWithinPartitions("symbol", "id")


def write_articles(df: DataFrame, path: str, mode: str = "errorifexists",
                   keep_last_seq: bool = False, unique: tuple | list = UNIQUE) -> None:
    """Check the constraints (keys in ``unique``), then write the table to ``path``."""
    ensure_settings(df.sparkSession)
    cols = schemas.ARTICLE_COLUMNS + (["last_seq"] if keep_last_seq else [])
    table = df.select(*cols)
    check_constraints(table, unique)
    (_layout(table).write.mode(mode)
     .option("parquet.bloom.filter.enabled#url", "true")
     .parquet(path))


def read_articles(spark: SparkSession, path: str, with_last_seq: bool = False) -> DataFrame:
    """Read an article table written by :func:`write_articles`."""
    ensure_settings(spark)
    schema = schemas.STORED_ARTICLES if with_last_seq else schemas.ARTICLES
    return spark.read.schema(schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def folder_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored below ``path`` (0 when it does not exist)."""
    fs, p = _fs(spark, path)
    return fs.getContentSummary(p).getLength() if fs.exists(p) else 0


def version_path(root: str, version: int) -> str:
    return f"{root.rstrip('/')}/v={version:0{VERSION_DIGITS}d}"


def changes_root(root: str) -> str:
    """Where versions that only change an earlier one are kept."""
    return f"{root.rstrip('/')}/changes"


def complete_versions(spark: SparkSession, root: str) -> list[int]:
    """Versions below ``root`` whose write finished, ascending, whole ones and changes."""
    return sorted({*_finished(spark, root), *_finished(spark, changes_root(root))})


def _finished(spark: SparkSession, root: str) -> list[int]:
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(done):
                out.append(int(name[2:]))
    return out


def is_complete(spark: SparkSession, root: str, version: int) -> bool:
    """Whether version ``version`` below ``root`` was written to its end."""
    for place in (root, changes_root(root)):
        fs, done = _fs(spark, f"{version_path(place, version)}/_SUCCESS")
        if fs.exists(done):
            return True
    return False


def read_committed(spark: SparkSession, root: str, table_root: str, schema: T.StructType) -> DataFrame:
    """What runs wrote below ``root``, for runs whose table snapshot is complete.

    A run writes its snapshot last and under the same version as everything
    else. The snapshot's completion thus commits the run as a whole: files of a
    run that stopped before are never read, and the next run overwrites them.
    """
    paths = [version_path(root, v) for v in complete_versions(spark, table_root) if is_complete(spark, root, v)]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    versions = [v for v in complete_versions(spark, root) if before is None or v < before]
    return versions[-1] if versions else None


def read_snapshot(spark: SparkSession, root: str, version: int | None = None) -> DataFrame | None:
    """The newest complete snapshot (or ``version``) in stored form, None if there is none.

    A version is either the whole table or what changed since the version before.
    The last whole table up to ``version`` is read and the changes after it are
    merged in; they are few, as the table is written whole from time to time.
    """
    version = latest_version(spark, root) if version is None else version
    if version is None:
        return None
    whole = max((v for v in _finished(spark, root) if v <= version), default=None)
    if whole is None:
        raise ValueError(f"no whole table up to version {version} below {root}")
    table = read_articles(spark, version_path(root, whole), with_last_seq=True)
    changes = [version_path(changes_root(root), v) for v in _finished(spark, changes_root(root)) if whole < v <= version]
    return merge.with_changes(table, spark.read.schema(schemas.CHANGES).parquet(*changes)) if changes else table


def write_changes(changes: DataFrame, root: str, version: int) -> None:
    """Write what ``version`` changes in the version before; overwrites a partial attempt."""
    changes.write.mode("overwrite").parquet(version_path(changes_root(root), version))


def write_snapshot(df: DataFrame, root: str, version: int, stage: str | None = None,
                   unique: tuple | list = UNIQUE) -> str:
    """Write the stored form of the table as ``version``; overwrites a partial attempt.

    With ``stage`` the table is first written there as it comes, so the
    constraint checks and the sorted write read files instead of computing
    ``df`` (a merge with its shuffle) three times.
    """
    if stage:
        df.write.mode("overwrite").parquet(stage)
        df = df.sparkSession.read.schema(df.schema).parquet(stage)
    path = version_path(root, version)
    write_articles(df, path, mode="overwrite", keep_last_seq=True, unique=unique)
    return path
