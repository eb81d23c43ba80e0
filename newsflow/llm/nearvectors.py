"""Near-duplicate embeddings by random-hyperplane hashing.

Each vector gets a sketch, one sign bit for each of some random hyperplanes. Each
of several tables puts it into the bucket that some of these bits name. Vectors at
a small angle share a bucket in at least one table with high probability. Only
sketches travel to the buckets; vectors follow where two sketches differ in few
bits, and are compared by their exact cosine in double precision. Bits and tables
follow from the number of vectors and the share of links that may be missed.

Equal vectors are hashed once and counted. Buckets above a fixed size are split
into blocks and compared block by block, and a task returns sums and a spanning
set of links, never all pairs. Vectors that are null or zero, or hold null or
non-finite components, link with nothing; nor do vectors of different lengths.
Rows may repeat. An empty table gives no rows.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.components import components, join_trees, label
from newsflow.llm.corpus import read_table, stage

LEAST_COSINE = 0.9
MISSED_SHARE = 0.001
PER_BUCKET = 1024
SKETCH_BITS = 256
BLOCK_ROWS = 2048
SEED = 11
KEYS = ["table", "size", "bucket", "left_block", "right_block"]


class Plan(NamedTuple):
    """How many bits name a bucket, in how many tables, and how many bits of a near pair may differ."""

    bits: int
    tables: int
    most_different: int


def hash_plan(n: int, cosine: float = LEAST_COSINE, missed: float = MISSED_SHARE) -> Plan:
    """The plan for ``n`` vectors.

    At most about ``PER_BUCKET`` unrelated vectors share a bucket, and a pair at exactly
    ``cosine`` is missed with a probability of at most ``missed``: a tenth of that
    because too many bits differ, the rest because no table joins the pair.
    """
    bits = max(4, math.ceil(math.log2(max(n, 1) / PER_BUCKET)))
    differ = math.acos(cosine) / math.pi
    chance = [math.comb(SKETCH_BITS, k) * differ ** k * (1 - differ) ** (SKETCH_BITS - k) for k in range(SKETCH_BITS + 1)]
    most = next(k for k in range(SKETCH_BITS + 1) if sum(chance[k + 1:]) <= missed / 10)
    apart = [1 - math.comb(SKETCH_BITS - k, bits) / math.comb(SKETCH_BITS, bits) for k in range(most + 1)]
    tables = 1
    while sum(c * a ** tables for c, a in zip(chance, apart)) > 0.9 * missed:
        tables += 1 + tables // 50
    return Plan(bits, tables, most)


def _vector(values: list | None) -> np.ndarray | None:
    """The vector in double precision, or None where it can't have a direction."""
    if not values or None in values:
        return None
    vector = np.array(values, dtype=np.float64)
    scale = np.abs(vector).max()
    return vector / scale if np.isfinite(scale) and scale > 0 else None


def _classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_vector(v) for v in batch.column(1).to_pylist()]
        keys = [None if v is None else int.from_bytes(hashlib.blake2b(v.tobytes(), digest_size=8).digest(), "little", signed=True)
                for v in found]
        units = [None if v is None else v / np.linalg.norm(v) for v in found]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(keys, pa.int64()), pa.array(units, pa.list_(pa.float64()))],
            names=["vec_id", "node", "unit"])


def _buckets(sketches: np.ndarray, plan: Plan, seed: int) -> np.ndarray:
    """The bucket of each sketch (a row of bytes) in each table."""
    signs = np.unpackbits(sketches, axis=1)
    rng = np.random.default_rng(seed)
    chosen = np.array([rng.permutation(SKETCH_BITS)[:plan.bits] for _ in range(plan.tables)])
    buckets = np.zeros((len(signs), plan.tables), dtype=np.int64)
    for bit in range(plan.bits):
        buckets = 2 * buckets + signs[:, chosen[:, bit]]
    return buckets


def _sketches(plan: Plan, seed: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            units = batch.column(2)
            sizes = np.diff(units.offsets.to_numpy())
            found = np.zeros((len(sizes), SKETCH_BITS // 8), dtype=np.uint8)
            for size in np.unique(sizes):
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).standard_normal((size, SKETCH_BITS))
                rows = np.flatnonzero(sizes == size)
                matrix = units.take(pa.array(rows)).flatten().to_numpy().reshape(-1, size)
                found[rows] = np.packbits(matrix @ planes[size] >= 0, axis=1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([row.tobytes() for row in found], pa.binary()),
                 pa.array(list(_buckets(found, plan, seed)), pa.list_(pa.int64()))],
                names=[*batch.schema.names, "sketch", "buckets"])
    return sketch


def _first_meeting(buckets: np.ndarray, table: int, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Which of the pairs share a bucket in no table before ``table``."""
    first = np.ones(len(i), dtype=bool)
    for t in range(table):
        first &= buckets[i, t] != buckets[j, t]
    return first


def _parts(rows: pa.Table, key: tuple, plan: Plan, seed: int):
    """Buckets in each table of the rows of one bucket, and where its two blocks lie."""
    sketches = np.frombuffer(b"".join(rows.column("sketch").to_pylist()), dtype=np.uint8).reshape(len(rows), -1)
    block = rows.column("block").to_numpy()
    left, right = (np.flatnonzero(block == k.as_py()) for k in key[3:5])
    return sketches, _buckets(sketches, plan, seed), left, right


def _candidates(plan: Plan, seed: int):
    """Rows of a bucket whose sketch is near that of another, first met here."""

    def find(key: tuple, rows: pa.Table) -> pa.Table:
        sketches, buckets, left, right = _parts(rows, key, plan, seed)
        signs = np.unpackbits(sketches, axis=1).astype(np.float32) * 2 - 1
        least = SKETCH_BITS - 2 * plan.most_different
        near = np.zeros(len(rows), dtype=bool)
        for at in range(0, len(left), 256):
            part = left[at:at + 256]
            i, j = np.nonzero(signs[part] @ signs[right].T >= least)
            i, j = part[i], right[j]
            other = i != j
            i, j = i[other], j[other]
            first = _first_meeting(buckets, key[0].as_py(), i, j)
            near[i[first]] = near[j[first]] = True
        return rows.select([*KEYS, "block", "node"]).filter(pa.array(near))
    return find


def _compare(cosine: float, plan: Plan, seed: int):
    """Exact links among the candidates of one bucket."""

    def compare(key: tuple, rows: pa.Table) -> pa.Table:
        rows = rows.combine_chunks()
        _, buckets, left, right = _parts(rows, key, plan, seed)
        node, copies = rows.column("node").to_numpy(), rows.column("copies").to_numpy()
        units = rows.column("unit").combine_chunks().flatten().to_numpy().reshape(len(rows), -1)
        links, root = np.zeros(len(rows), dtype=np.int64), np.arange(len(rows))
        for at in range(0, len(left), 256):
            part = left[at:at + 256]
            i, j = np.nonzero(units[part] @ units[right].T >= cosine)
            i, j = part[i], right[j]
            near = i < j if key[3] == key[4] else np.ones(len(i), dtype=bool)
            i, j = i[near], j[near]
            first = _first_meeting(buckets, key[0].as_py(), i, j)
            i, j = i[first], j[first]
            np.add.at(links, i, copies[j])
            np.add.at(links, j, copies[i])
            join_trees(root, i, j)
        linked = np.flatnonzero(links)
        return pa.table({"node": node[linked], "links": links[linked], "other": node[root[linked]]})
    return compare


def near_vectors(vectors: DataFrame, cosine: float = LEAST_COSINE, missed: float = MISSED_SHARE,
                 seed: int = SEED) -> DataFrame:
    """vec_id, n_links, component_id and kept for each row of ``vectors`` (vec_id, embedding)."""
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"))
    classes = stage(rows.mapInArrow(_classes, "vec_id long, node long, unit array<double>"), "vector-classes")
    distinct = classes.where("node is not null").groupBy("node").agg(
        F.count(F.lit(1)).alias("copies"), F.first("unit").alias("unit"))
    distinct = stage(distinct, "vectors")
    plan = hash_plan(distinct.count(), cosine, missed)
    signed = stage(distinct.mapInArrow(
        _sketches(plan, seed), "node long, copies long, unit array<double>, sketch binary, buckets array<long>"), "sketches")

    keys = ["table", "size", "bucket"]
    size = F.size("unit").alias("size")
    sizes = (signed.select(size, F.posexplode("buckets").alias("table", "bucket"))
             .groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
             .select(*keys, F.ceil(F.col("n") / BLOCK_ROWS).cast("int").alias("blocks")))
    # Each two blocks of a large bucket are compared by a call of their own.
    placed = (signed.select("node", "sketch", size, F.posexplode("buckets").alias("table", "bucket"))
              .join(stage(sizes, "buckets"), keys)
              .withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select(*keys, F.least("block", "other").alias("left_block"),
                      F.greatest("block", "other").alias("right_block"), "block", "node", "sketch"))
    near = stage(placed.groupBy(*KEYS).applyInArrow(
        _candidates(plan, seed), "table int, size int, bucket long, left_block int, right_block int, block int, node long"),
        "vector-candidates")
    found = (near.join(signed.select("node", "copies", "unit", "sketch"), "node").groupBy(*KEYS)
             .applyInArrow(_compare(cosine, plan, seed), "node long, links long, other long"))
    found = stage(found, "vector-links")

    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    joined = components(found.select(F.col("node").alias("a"), F.col("other").alias("b")))
    about = (distinct.select("node", "copies").join(links, "node", "left").join(joined, "node", "left")
             .select("node", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("root", "node").alias("root")))
    members = classes.select("vec_id", "node").join(stage(about, "vector-groups"), "node", "left")
    return label(members, "vec_id").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "component_id",
        F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)).alias("kept"))


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near duplicates in the whole ``embeddings`` table."""
    return near_vectors(read_table(spark, folder, "embeddings"))
