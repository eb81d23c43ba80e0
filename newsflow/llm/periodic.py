"""Periodic runs of words: a stretch that repeats itself several times over.

A run is a stretch of consecutive words whose smallest period is q, that can't
be made longer on either side with that period, and that has at least
``max(LEAST_WORDS, LEAST_REPEATS * q)`` words. Crawled pages are full of them:
menus, boilerplate lines and stuck generators. All runs of a text are found:

1. Where words repeat at near distances, a stretch may hold a run; all other
   words are left out. This test of word sequences never leaves out a run.
2. The suffix trees of a stretch and of its reversal give the longest common
   extension of any two places, to the right and to the left.
3. The longest Lyndon word that begins at each place, for the order of the
   suffixes and for its reverse, is a candidate for one period. It is extended
   in both directions; each run appears in this way.

A null text has no words. Texts without words have no runs. Rows are treated one
by one, so repeated rows and missing identifiers don't matter; an empty table
gives no rows. Further columns are kept, but for those that have the name of a
result column. A worker holds one text, its words and, for a stretch with
repeats, about 300 bytes for each of its words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.corpus import packed, unpacked
from newsflow.llm.suffixtree import SuffixTree
from newsflow.llm.textbatch import mix

LEAST_WORDS = 6
LEAST_REPEATS = 4
SLICE_WORDS = 1 << 16
LONGEST_GRAM = 16

RESULTS = ["runs", "collapsed"]
FOUND = "row {row}, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def stretches(codes: np.ndarray, sizes: np.ndarray) -> list[tuple[int, int]]:
    """Stretches (start, end) of ``codes`` outside of which no run lies.

    ``codes`` holds texts of ``sizes`` words one after the other. For periods from K to
    2K - 1, a run is a row of word sequences that each occurred less than 2K
    words before; sequences of min(K, LONGEST_GRAM) words are compared by hash,
    and equal hashes of different sequences only make a stretch longer.
    """
    n = len(codes)
    longest = int(sizes.max(initial=0))
    last = np.repeat(np.cumsum(sizes), sizes)
    first = last - np.repeat(sizes, sizes)
    bits = np.uint64(n.bit_length())
    places = np.arange(n, dtype=np.uint64)
    grams, width = mix(codes.astype(np.uint64) + np.uint64(1)), 1
    least, distance = 1, None
    found = []
    while LEAST_REPEATS * least <= longest:
        if distance is None:
            # Sorted by hash, then place: equal sequences are neighbours.
            keys = np.sort((grams >> bits << bits) | places)
            where = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            same = keys[1:] >> bits == keys[:-1] >> bits
            distance = np.full(n, n + 1)
            distance[where[1:][same]] = (where[1:] - where[:-1])[same]
            # Neither sequence may reach into another text.
            distance[(np.arange(n) - distance < first) | (np.arange(n) + width > last)] = n + 1
        near = np.concatenate([[False], distance < 2 * least, [False]])
        edges = np.flatnonzero(near[1:] != near[:-1])
        begins, ends = edges[::2], edges[1::2]
        enough = max(LEAST_WORDS, LEAST_REPEATS * least) - least - width + 1
        for a, b in zip(*(e[ends - begins >= enough].tolist() for e in (begins, ends))):
            found.append((max(a - 2 * least + 1, int(first[a])), b + width - 1))
        least *= 2
        if width < LONGEST_GRAM:
            grams = mix(grams * np.uint64(0x9E3779B97F4A7C15) + np.append(grams[width:], np.zeros(width, np.uint64))[:n])
            width, distance = 2 * width, None
    merged: list[tuple[int, int]] = []
    for a, b in sorted(found):
        if merged and a < merged[-1][1]:
            merged[-1] = (merged[-1][0], max(b, merged[-1][1]))
        else:
            merged.append((a, b))
    return merged


def lyndon_ends(rank: list[int]) -> list[int]:
    """For each place, the end of the longest Lyndon word that begins there: the next smaller suffix."""
    ends = [len(rank)] * len(rank)
    waiting: list[int] = []
    for i, r in enumerate(rank):
        while waiting and rank[waiting[-1]] > r:
            ends[waiting.pop()] = i
        waiting.append(i)
    return ends


def runs(codes: np.ndarray) -> np.ndarray:
    """All runs of a sequence of words, as rows (start, length, period) by start, then period."""
    n = len(codes)
    codes = np.unique(codes, return_inverse=True)[1]
    right, left = SuffixTree(codes), SuffixTree(codes[::-1])
    rank = right.rank
    root = np.tile(np.arange(n), 2)
    end = np.concatenate([lyndon_ends(rank.tolist())[:n], lyndon_ends((-rank).tolist())[:n]])
    # Without an equal word a period further on, nothing repeats.
    root, end = root[end < n], end[end < n]
    period = end - root
    after = right.common(root, end)
    before = left.common(n - root, n - end)
    length = before + period + after
    keep = length >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)
    found = np.column_stack([root - before, length, period])[keep]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _slices(texts: list[str | None]) -> Iterator[list[list[bytes]]]:
    """The words of some texts at a time: about SLICE_WORDS, or one longer text."""
    held, size = [], 0
    for text in texts:
        words = (text or "").encode("utf-8", "replace").split()
        if held and size + len(words) > SLICE_WORDS:
            yield held
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield held


def _runs_of_texts(texts: list[list[bytes]]) -> list[np.ndarray]:
    """The runs of each text, given as its words."""
    known: dict[bytes, int] = {}
    codes = np.array([known.setdefault(w, len(known)) for words in texts for w in words], dtype=np.int64)
    sizes = np.array([len(words) for words in texts])
    starts = np.cumsum(sizes) - sizes
    found: list[list[np.ndarray]] = [[] for _ in texts]
    for a, b in stretches(codes, sizes):
        text = int(np.searchsorted(starts, a, side="right")) - 1
        found[text].append(runs(codes[a:b]) + [a - starts[text], 0, 0])
    none = np.zeros((0, 3), dtype=np.int64)
    return [np.concatenate(f) if f else none for f in found]


def collapse(words: list[bytes], found: np.ndarray) -> bytes:
    """The words joined by spaces, each run cut down to its first period."""
    if len(found):
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(edges, found[:, 0] + found[:, 2], 1)
        np.add.at(edges, found[:, 0] + found[:, 1], -1)
        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]
    return b" ".join(words)


def find_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` and ``collapsed``, the text with each run cut to one period.

    ``runs`` holds start (word number from 0), length and period in words, by
    start, then period. ``collapsed`` has one space between words.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for texts in _slices(batch.column(1).to_pylist()):
                found = _runs_of_texts(texts)
                rows = np.concatenate(found)
                values = pa.StructArray.from_arrays([pa.array(rows[:, k]) for k in range(3)],
                                                    names=["start", "length", "period"])
                offsets = np.append(0, np.cumsum([len(f) for f in found]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(row, len(texts)),
                     pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values),
                     pa.array([collapse(w, f).decode() for w, f in zip(texts, found)], pa.string())],
                    names=["row", *RESULTS])
                row += len(texts)

    kept = [c for c in docs.columns if c.lower() not in RESULTS]
    rows = docs.select(packed(kept).alias("row"), F.col("text").cast("string").alias("text"))
    found = rows.mapInArrow(find, FOUND.format(row=rows.schema["row"].dataType.simpleString()))
    return found.select(*unpacked(kept, "row"), *RESULTS)


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of runs of equal length the longest is the one with the smallest start, then
    the smallest period.
    """
    best = F.sort_array(F.transform("runs", lambda r: F.struct(
        (-r["length"]).alias("shorter"), r["start"].alias("start"), r["period"].alias("period"))))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"])), "\n")
    rows = find_runs(docs.select("doc_id", "text")).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.try_element_at(best, F.lit(1)).alias("best"),
        F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("").alias("listed"), "collapsed")
    length = -F.col("best.shorter")
    return rows.select(
        "doc_id", "n_runs", F.col("best.start").alias("start"), length.alias("length"), F.col("best.period").alias("period"),
        F.expr("-1000 * best.shorter div best.period").alias("exponent_milli"),
        F.sha2(F.col("listed").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
