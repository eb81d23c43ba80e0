"""Near-duplicate texts by the Jaccard similarity of their word shingles.

An exact similarity join with a token-group matrix. Similar documents are put
into groups, and the matrix holds which shingles occur in which group. A
document can be similar to a member of a group only if it shares enough of its
own shingles with the group's, so most groups are never opened; the members of
the others are compared with it in full.

Two sets that are similar enough share a shingle among the first fifth of each,
in any fixed order. The order here puts shingles that many documents repeat last,
so common passages and lines lead to no comparisons. The matrix needs only
those first shingles. Groups gather around the shingle that most documents have
among them, and are split into blocks of bounded size. A second bound compares
counts of shingles by hash class, kept for each document and block, before any
block is opened.

Texts with the same set are one node from the start. A null text or one without
words has an empty set and links with nothing. Rows may repeat, and doc_id may be
null; such rows are grouped by their text alone. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.components import components, join_trees, label
from newsflow.llm.corpus import read_table, stage
from newsflow.llm.textbatch import mix, shingle_sets

SHINGLE_WORDS = 5
LEAST_PERCENT = 80
BLOCK_NODES = 256
BLOCK_QUERIES = 2048
COMMON_SHINGLES = 1 << 18  # how many repeated shingles the order knows, 2 MB
COUNTED_AT_ONCE = 1 << 22
CLASSES = 128
MARK_WORDS = 1 << 18  # rows of 64 marks

NODES = "doc_id long, text_key long, node long, n long, counts binary, first array<long>"


def _repeated(width: int):
    """Shingles that several documents of a task share."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0

        def flush() -> pa.RecordBatch:
            shingles, n = np.unique(np.concatenate(held), return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(shingles[n > 1].view(np.int64)), pa.array(n[n > 1])],
                                              names=["shingle", "n"])
        for batch in batches:
            for _, _, shingles in shingle_sets(batch.column(0), width):
                held.append(shingles)
                size += len(shingles)
                if size >= COUNTED_AT_ONCE:
                    yield flush()
                    held, size = [], 0
        if held:
            yield flush()
    return count


def common_shingles(texts: DataFrame, width: int, most: int = COMMON_SHINGLES) -> np.ndarray:
    """The most repeated shingles, at most ``most``, in ascending order."""
    repeated = stage(texts.mapInArrow(_repeated(width), "shingle long, n long").groupBy("shingle").agg(
        F.sum("n").alias("n")), "repeated-shingles")
    steps = repeated.groupBy(F.floor(F.log2("n")).alias("step")).count().orderBy(F.desc("step")).collect()
    least, total = 2, 0
    for step in steps:
        total += step["count"]
        if total > most:
            least = 2 ** (step["step"] + 1)
            break
    found = repeated.where(F.col("n") >= least).select("shingle").toArrow().column(0).to_numpy()
    return np.sort(found.view(np.uint64))


def _node_numbers(sizes: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One number for each set; equal sets have equal ones."""
    ends = np.cumsum(sizes)
    sums = np.append(np.uint64(0), np.cumsum(mix(shingles)))
    return mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64)).view(np.int64)


def _describe(width: int, percent: int, common) -> object:
    """A node for each text: its set as one number, size, class counts and first shingles."""
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value
        for batch in batches:
            ids, keys = batch.column(0), batch.column(1)
            for row, sizes, shingles in shingle_sets(batch.column(2), width):
                rows = np.repeat(np.arange(len(sizes)), sizes)
                ends = np.cumsum(sizes)
                nodes = _node_numbers(sizes, shingles)
                counts = np.bincount(rows * CLASSES + (shingles >> np.uint64(57)).astype(np.int64),
                                     minlength=len(sizes) * CLASSES)
                counts = np.minimum(counts, 0xFFFF).astype("<u2").reshape(-1, CLASSES)
                at = np.minimum(np.searchsorted(known, shingles), max(len(known) - 1, 0))
                late = known[at] == shingles if len(known) else np.zeros(len(shingles), dtype=bool)
                # Rare shingles first, each part still in ascending order.
                order = np.argsort(rows * 2 + late, kind="stable")
                needed = sizes - -(-sizes * percent // 100) + 1
                place = np.arange(len(shingles)) - np.repeat(ends - sizes, sizes)
                first = order[place < np.repeat(needed, sizes)]
                taken = np.minimum(needed, sizes)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, len(sizes)), keys.slice(row, len(sizes)), pa.array(nodes, mask=sizes == 0), pa.array(sizes),
                     pa.array([c.tobytes() for c in counts], pa.binary()),
                     pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(taken)), pa.int32()),
                                              pa.array(shingles[first].view(np.int64)))],
                    names=["doc_id", "text_key", "node", "n", "counts", "first"])
    return describe


def _largest_counts(rows: pa.Table) -> pa.Table:
    counts = _class_counts(rows)
    return pa.table({"block": rows.column("block")[:1], "block_counts": pa.array([counts.max(axis=0).tobytes()], pa.binary())})


def _class_counts(rows: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(rows.column("counts").to_pylist()), dtype="<u2").reshape(-1, CLASSES)


def _plausible(percent: int):
    """Members and queries of a block that may be similar to one of its members.

    Two texts share at most the smaller count of each class.
    """
    def keep(rows: pa.Table) -> pa.Table:
        counts, member = _class_counts(rows), rows.column("member").to_numpy()
        sizes, full = counts.sum(axis=1, dtype=np.int64), (counts == 0xFFFF).any(axis=1)
        near = np.zeros(len(rows), dtype=bool)
        for i in np.flatnonzero(member):
            shared = np.minimum(counts[i], counts).sum(axis=1, dtype=np.int64)
            fits = full | full[i] | (100 * shared >= percent * (sizes[i] + sizes - shared))
            fits[i] = False
            near |= fits
            near[i] |= fits.any()
        return rows.select(["block", "part", "node", "member"]).filter(pa.array(near))
    return keep


def _within_bound(percent: int):
    """Drop queries that no member of the block can be similar to."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = lambda name: np.frombuffer(
                b"".join(batch.column(name).to_pylist()), dtype="<u2").reshape(-1, CLASSES).astype(np.int64)
            query, block = table("counts"), table("block_counts")
            shared = np.minimum(query, block).sum(axis=1)
            full = (query == 0xFFFF).any(axis=1)
            # Similar sets share at least this part of either one.
            keeps = full | (100 * shared >= percent * batch.column("n").to_numpy())
            yield batch.select(["block", "node"]).filter(pa.array(keeps))
    return keep


def _compare(percent: int, width: int):
    """Links among the members of a block and to its queries, as a spanning set."""
    def compare(rows: pa.Table) -> pa.Table:
        # Repeated rows bring the text of a node several times.
        nodes, once = np.unique(rows.column("node").to_numpy(), return_index=True)
        member = rows.column("member").to_numpy()[once]
        sets = []
        for _, sizes, shingles in shingle_sets(rows.column("text").take(pa.array(once)), width):
            sets += np.split(shingles, np.cumsum(sizes)[:-1])
        sizes = np.array([len(s) for s in sets])
        left, right = np.flatnonzero(member), np.arange(len(nodes))
        root = np.arange(len(nodes))
        for a in range(0, len(right), BLOCK_NODES):
            part = right[a:a + BLOCK_NODES]
            shared = _shared([sets[i] for i in left], [sets[j] for j in part])
            union = sizes[left][:, None] + sizes[part][None, :] - shared
            i, j = np.nonzero(100 * shared >= percent * union)
            join_trees(root, left[i], part[j])
        joined = np.flatnonzero(nodes != nodes[root])
        return pa.table({"a": nodes[joined], "b": nodes[root[joined]]})
    return compare


def _shared(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Sizes of the intersections of each set on the left with each on the right."""
    values, where = np.unique(np.concatenate(left), return_inverse=True)
    rows = np.repeat(np.arange(len(left)), [len(s) for s in left])
    other = np.concatenate(right)
    at = np.minimum(np.searchsorted(values, other), len(values) - 1)
    both = values[at] == other
    columns, owner = at[both], np.repeat(np.arange(len(right)), [len(s) for s in right])[both]
    used, columns = np.unique(columns, return_inverse=True)
    place = np.full(len(values), -1)
    place[used] = np.arange(len(used))
    where = place[where]
    rows, where = rows[where >= 0], where[where >= 0]
    shared = np.zeros((len(left), len(right)), dtype=np.float32)
    for low in range(0, len(used), width):
        a = np.zeros((len(left), width), dtype=np.float32)
        b = np.zeros((width, len(right)), dtype=np.float32)
        here = (where >= low) & (where < low + width)
        a[rows[here], where[here] - low] = 1
        here = (columns >= low) & (columns < low + width)
        b[columns[here] - low, owner[here]] = 1
        shared += a @ b
    return shared.astype(np.int64)


def _marked(texts: DataFrame, uses: DataFrame) -> DataFrame:
    """Rows of ``texts`` that ``uses`` may name, so that few others are shuffled for the join.

    The used texts are marked in a bit table of at most ``MARK_WORDS`` rows, a
    size that holds for any input; a fuller table only lets more rows through.
    """
    word = lambda key: F.pmod(key, F.lit(MARK_WORDS))
    bit = lambda key: F.pmod(F.shiftright(key, 32), F.lit(64)).cast("int")
    used = F.xxhash64("of_doc", "of_text")
    marks = uses.groupBy(word(used).alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), bit(used))).alias("marks"))
    key = F.xxhash64("doc_id", "text_key")
    return (texts.join(F.broadcast(marks), word(key) == F.col("word"))
            .where(F.getbit("marks", bit(key)) == 1).drop("word", "marks"))


def similar_texts(docs: DataFrame, percent: int = LEAST_PERCENT, width: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles and component_id of each row of ``docs`` (doc_id, text).

    Rows whose sets have a Jaccard similarity of at least ``percent`` are linked;
    a component is named by its smallest doc_id. ``first`` tells the row that
    comes first in its component by doc_id, rows without one last, and then by
    ``text_key``, the hash of its text.
    """
    sc = docs.sparkSession.sparkContext
    text = F.col("text").cast("string")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_key"), text.alias("text"))
    common = sc.broadcast(common_shingles(texts.select("text"), width))
    rows = stage(texts.mapInArrow(_describe(width, percent, common), NODES), "shingle-nodes")
    common.destroy()

    # First shingles that several nodes have, and the node's most popular one of them.
    # Both sides of the join read one shuffle.
    postings = (rows.where("node is not null").select("node", F.explode("first").alias("shingle"))
                .repartition("shingle"))
    shared = (postings.groupBy("shingle").agg(F.min("node").alias("low"), F.max("node").alias("high"),
                                              F.count(F.lit(1)).alias("popular"))
              .where("low <> high").select("shingle", "popular"))
    postings = stage(postings.join(shared, "shingle"), "postings")
    counts = stage(rows.where("node is not null").groupBy("node").agg(
        F.first("counts").alias("counts"), F.first("n").alias("n"),
        F.min(F.struct("doc_id", "text_key")).alias("source")), "node-counts")
    homes = postings.groupBy("node").agg(F.max(F.struct("popular", "shingle"))["shingle"].alias("home"))
    homes = stage(homes.join(counts.select("node", "n"), "node"), "homes")
    blocks = homes.groupBy("home").agg(F.ceil(F.count(F.lit(1)) / BLOCK_NODES).alias("blocks"))
    members = homes.join(stage(blocks, "blocks"), "home").select(
        "node", "n", F.xxhash64("home", F.pmod(F.xxhash64("node"), F.col("blocks"))).alias("block"))
    members = stage(members, "block-members")

    # The token-group matrix, and the blocks that share a first shingle with a node.
    placed = stage(postings.select("shingle", "node").distinct().join(members, "node"), "placed-postings")
    matrix = placed.groupBy("shingle", "block").agg(F.min("n").alias("least_n"), F.max("n").alias("most_n"))
    matrix = stage(matrix.withColumnRenamed("block", "group"), "token-groups")
    fits = (100 * F.col("n") >= percent * F.col("least_n")) & (100 * F.col("most_n") >= percent * F.col("n"))
    queries = (placed.join(matrix, "shingle").where((F.col("group") < F.col("block")) & fits)
               .select(F.col("group").alias("block"), "node", "n").distinct())

    block_counts = stage(members.join(counts, "node").select("block", "counts").groupBy("block")
                         .applyInArrow(_largest_counts, "block long, block_counts binary"), "block-counts")
    opened = stage(queries.join(counts.select("node", "counts"), "node").join(block_counts, "block")
                   .select("block", "node", "n", "counts", "block_counts")
                   .mapInArrow(_within_bound(percent), "block long, node long"), "opened")
    # A block's queries are dealt out in parts, each with all members.
    asking = stage(opened.groupBy("block").agg(F.ceil(F.count(F.lit(1)) / BLOCK_QUERIES).alias("parts")), "asked-blocks")
    asked = opened.join(asking, "block").select(
        "block", F.pmod(F.xxhash64("node"), F.col("parts")).alias("part"), "node", F.lit(False).alias("member"))
    parts = F.sequence(F.lit(0).cast("long"), F.coalesce("parts", F.lit(1).cast("long")) - 1)
    inside = members.join(asking, "block", "left").select(
        "block", F.explode(parts).alias("part"), "node", F.lit(True).alias("member"))
    uses = (asked.unionByName(inside).join(counts.select("node", "counts"), "node").groupBy("block", "part")
            .applyInArrow(_plausible(percent), "block long, part long, node long, member boolean"))
    uses = stage(uses.join(counts.select("node", "source"), "node").select(
        "block", "part", "node", "member", F.col("source.doc_id").alias("of_doc"), F.col("source.text_key").alias("of_text")),
        "text-uses")

    # The nodes to compare travel as text, which shuffles compress; their sets would be larger.
    links = (_marked(texts, uses)
             .join(uses, F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("text_key") == F.col("of_text")))
             .select("block", "part", "node", "member", "text").groupBy("block", "part")
             .applyInArrow(_compare(percent, width), "a long, b long"))
    links = stage(links, "text-links")
    joined = components(links)
    row = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key").alias("row")
    return label(rows.select(row, "node", F.col("n").alias("n_shingles"))
                 .join(joined, "node", "left").withColumn("root", F.coalesce("root", "node")), "row").select(
        "row.doc_id", "n_shingles", F.col("component_id.doc_id").alias("component_id"), "row.text_key",
        F.col("row").eqNullSafe(F.col("component_id")).alias("first"))


def keep_one_of_each(docs: DataFrame, percent: int = LEAST_PERCENT) -> DataFrame:
    """The rows of ``docs`` without those that a similar text stands for.

    Of a component the row with the smallest doc_id stays, with all its columns; of
    several texts under that doc_id, or if no row has one, the one with the smallest
    hash. Rows equal in doc_id and text stay or go together. Texts without words stay.
    """
    found = similar_texts(docs, percent)
    gone = stage(found.where(~F.col("first")).select("doc_id", "text_key").distinct(), "similar-ids")
    return docs.alias("docs").join(
        gone.alias("gone"), F.col("docs.doc_id").cast("long").eqNullSafe(F.col("gone.doc_id"))
        & (F.xxhash64(F.col("docs.text").cast("string")) == F.col("gone.text_key")), "left_anti")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of similar texts in the whole ``documents`` table."""
    return similar_texts(read_table(spark, folder, "documents")).select("doc_id", "n_shingles", "component_id")
