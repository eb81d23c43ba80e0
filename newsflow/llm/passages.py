"""Benchmark passages in documents, found with one Aho-Corasick automaton.

Questions and answers of a benchmark must not be trained on. Texts are compared
as words: runs of digits, letters and characters outside ASCII, with A-Z as a-z.
Every ``width`` consecutive words of an item are a window; an item of fewer
words is one window, its whole word sequence. All windows go into one automaton,
which reads the words of a document once, and each match is mapped back to
character offsets in the original text.

Windows are dealt into blocks of about ``WINDOWS_PER_BLOCK``, so that an
automaton fits a worker however large the benchmark is. Documents are read once
for each block; a benchmark of a few thousand questions has one.

A null text and one without words have no hits. Items without words or text are
never found. Items without an identifier take part under the empty identifier.
Rows may repeat, on either side, and each document row gets its own result; an
empty table on either side gives no rows or no hits. Further columns of the
documents are kept, but for those that have the name of a result column.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.corpus import column, packed, read_table, stage, unpacked

WIDTH = 10
WINDOWS_PER_BLOCK = 200_000

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# Bytes of UTF-8 text as they are compared: everything between words is a space.
COMPARED = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                 for b in range(256))

RESULTS = ["n_words", "n_hit", "items", "spans"]
FOUND = ("struct<n_words: bigint, n_hit: bigint, items: array<string>, "
         "spans: array<struct<start: bigint, end: bigint>>>")


def windows(items: DataFrame, width: int = WIDTH) -> DataFrame:
    """Distinct (window, item_id) of the benchmark items, the words of a window joined by spaces."""
    words = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"),
                         F.regexp_extract_all(F.translate(F.col("text").cast("string"), UPPER, LOWER),
                                              F.lit(WORD), F.lit(0)).alias("words")).where("size(words) > 0")
    last = F.greatest(F.size("words") - width, F.lit(0))
    starts = words.select("item_id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    return starts.select(F.array_join(F.slice("words", F.col("at") + 1, F.lit(width)), " ").alias("window"),
                         "item_id").distinct()


class Passages:
    """The automaton of one block of windows."""

    def __init__(self, rows: list[tuple[str, str]]):
        self.items: dict[str, tuple[int, set[str]]] = {}
        for window, item in rows:
            self.items.setdefault(window, (window.count(" ") + 1, set()))[1].add(item)
        self.automaton = ahocorasick.Automaton()
        for window, found in self.items.items():
            # The spaces around a window keep it to whole words.
            self.automaton.add_word(f" {window} ", found)
        self.automaton.make_automaton()

    def find(self, text: str) -> tuple[int, list[tuple[int, int]], set[str]]:
        """Number of words, merged stretches (first word, end word) that windows cover, items found."""
        words = text.encode("utf-8", "replace").translate(COMPARED).split()
        stretches: list[tuple[int, int]] = []
        items: set[str] = set()
        if not words or not self.items:
            return len(words), stretches, items
        ends = None
        for end, (size, found) in self.automaton.iter(f" {b' '.join(words).decode()} "):
            if ends is None:
                ends = (np.cumsum(np.fromiter((len(w.decode()) + 1 for w in words), np.int64, len(words)))).tolist()
            after = bisect_left(ends, end) + 1
            stretches.append((after - size, after))
            items |= found
        return len(words), merge(stretches), items


def merge(stretches: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching stretches as one, in ascending order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def word_offsets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every word, in characters of the original text."""
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), dtype=np.uint32)
    solid = np.append(np.frombuffer(COMPARED, np.uint8) != 32, True)[np.minimum(codes, 256)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], solid, [False]]).astype(np.int8)))
    return edges[::2], edges[1::2]


def _scan(docs: DataFrame, block: list[tuple[str, str]]) -> DataFrame:
    """``docs`` (row, text, found) with the hits of one block added to ``found``."""
    shared = docs.sparkSession.sparkContext.broadcast(block)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        passages = Passages(shared.value)
        for batch in batches:
            results = []
            for text, before in zip(batch.column(1), batch.column(2)):
                text = text.as_py() or ""
                n_words, stretches, items = passages.find(text)
                before = before.as_py()
                if before:
                    items |= set(before["items"])
                if stretches or items:
                    starts, ends = word_offsets(text)
                    if before:
                        stretches = merge(stretches + [
                            (int(np.searchsorted(starts, s["start"])), int(np.searchsorted(ends, s["end"])) + 1)
                            for s in before["spans"]])
                    spans = [{"start": int(starts[a]), "end": int(ends[b - 1])} for a, b in stretches]
                    results.append((n_words, sum(b - a for a, b in stretches), sorted(items), spans))
                else:
                    results.append((n_words, 0, [], []))
            found = pa.array([dict(zip(RESULTS, r)) for r in results], batch.schema.field(2).type)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), found], names=["row", "text", "found"])

    return docs.mapInArrow(scan, docs.schema)


def find_passages(docs: DataFrame, items: DataFrame, width: int = WIDTH,
                  windows_per_block: int = WINDOWS_PER_BLOCK) -> DataFrame:
    """``docs`` with the benchmark passages that each text holds.

    ``docs`` has ``text``, ``items`` has ``item_id`` and ``text``. Adds n_words,
    n_hit (words inside a window found), items (identifiers, sorted) and spans
    (start and end of each passage in characters of the text, end exclusive).
    """
    kept = [c for c in docs.columns if c != "text" and c.lower() not in RESULTS]
    known = stage(windows(items, width), "benchmark-windows")
    blocks = max(1, -(-known.count() // windows_per_block))
    known = known.withColumn("block", F.pmod(F.xxhash64("window", "item_id"), F.lit(blocks)))
    rows = docs.select(packed(kept).alias("row"), F.col("text").cast("string").alias("text"),
                       F.lit(None).cast(FOUND).alias("found"))
    for block in range(blocks):
        if block:
            rows = stage(rows, "benchmark-scan")
        # One block has about windows_per_block rows, whatever the benchmark's size.
        chosen = known.where(F.col("block") == block).select("window", "item_id").collect()
        rows = _scan(rows, [tuple(r) for r in chosen])
    return rows.select(*unpacked(kept, "row"), "text", *[F.col("found").getField(c).alias(c) for c in RESULTS])


def drop_contaminated(docs: DataFrame, items: DataFrame, width: int = WIDTH) -> DataFrame:
    """The rows of ``docs`` that hold no passage of the benchmark, with all their columns."""
    others = [c for c in docs.columns if c != "text"]
    found = find_passages(docs.select(packed(others).alias("others"), "text"), items, width).where("n_hit = 0")
    return found.select(*unpacked(others, "others"), "text").select(*map(column, docs.columns))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Look for the items of the ``benchmark`` table in the whole ``documents`` table."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = find_passages(docs, read_table(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
