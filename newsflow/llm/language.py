"""Language identification with multinomial naive Bayes over hashed character n-grams.

Texts are lower-cased, everything but letters counts as a space, and sequences
of one to three characters are hashed into a fixed number of buckets. Spark
counts the buckets of all labelled texts for each language; the smoothed log
probabilities form a matrix of fixed width, which goes to every task. A text's
score for a language is the sum of the log probabilities of its n-grams.

A null text, and one without a letter, is ``und`` with score 0, and so is every
text when nothing is labelled. Rows may repeat; an empty table gives no rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow.llm.corpus import column, packed, read_table, unpacked

BUCKET_BITS = 15
ORDERS = 3
UNKNOWN = "und"
SMOOTHING = 0.5
SLICE_CHARS = 1 << 17
FOLDS, HELD_OUT_FOLD = 3, 1

_PRIMES = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], dtype=np.uint32)
_SPACE = np.uint32(32)


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each character is a letter; kept between tasks."""
    size = sys.maxunicode + 1
    return np.fromiter((chr(c).isalpha() for c in range(size)), dtype=bool, count=size)


class Features:
    """Hashed n-grams of texts."""

    def __init__(self):
        self.letters = _letters()

    def slices(self, texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """(first row, whether each row has a letter, n-gram buckets, their row)."""
        row = 0
        while row < len(texts):
            end, size = row, 0
            while end < len(texts) and (end == row or size < SLICE_CHARS):
                size += len(texts[end] or "")
                end += 1
            chars = [np.frombuffer(f" {t or ''} ".lower().encode("utf-32-le", "replace"), dtype=np.uint32)
                     for t in texts[row:end]]
            rows = np.repeat(np.arange(end - row), [len(c) for c in chars])
            codes = np.concatenate(chars)
            codes = np.where(self.letters[codes], codes, _SPACE)
            solid = codes != _SPACE
            has_letter = np.bincount(rows[solid], minlength=end - row) > 0
            grams, of = [], []
            hashed = np.zeros(len(codes), dtype=np.uint32)
            for n in range(ORDERS):
                ends = len(codes) - n
                hashed = (hashed[:ends] ^ codes[n:]) * _PRIMES[n]
                hashed ^= hashed >> np.uint32(15)
                # n-grams inside one text that are not all space
                keep = (rows[:ends] == rows[n:]) & (solid[:ends] | solid[n:])
                grams.append(hashed[keep] >> np.uint32(32 - BUCKET_BITS))
                of.append(rows[:ends][keep])
            yield row, has_letter, np.concatenate(grams), np.concatenate(of)
            row = end


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    features, counts = Features(), {}
    for batch in batches:
        langs = np.array(batch.column(1).to_pylist(), dtype=object)
        for row, has_letter, grams, of in features.slices(batch.column(0).to_pylist()):
            here = langs[row:row + len(has_letter)]
            for lang in set(here[has_letter]):
                total = counts.setdefault(lang, np.zeros(1 << BUCKET_BITS, dtype=np.int64))
                total += np.bincount(grams[(here == lang)[of]], minlength=1 << BUCKET_BITS)
    for lang, total in counts.items():
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(at)), pa.array(at), pa.array(total[at])],
                                         names=["lang", "bucket", "n"])


def fit(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities of each bucket, from rows of (text, lang).

    The matrix has one row for each language and ``2 ** BUCKET_BITS`` columns,
    however many texts there are.
    """
    rows = labelled.where("text is not null and lang is not null").select(
        F.col("text").cast("string"), F.col("lang").cast("string"))
    sums = (rows.mapInArrow(_count, "lang string, bucket long, n long")
            .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas())
    langs = sorted(set(sums.lang))
    counts = np.full((len(langs), 1 << BUCKET_BITS), SMOOTHING)
    counts[np.searchsorted(langs, sums.lang), sums.bucket.astype(int)] += sums.n
    return langs, np.log(counts / counts.sum(axis=1, keepdims=True))


def predict(docs: DataFrame, model: tuple[list[str], np.ndarray], columns: list[str]) -> DataFrame:
    """The named columns of ``docs``, with lang_pred and score.

    The score is the probability of the language given the text, 0 to 1. Columns
    named lang_pred or score give way to it.
    """
    others = [c for c in columns if c.lower() not in ("text", "lang_pred", "score")]
    with_text = len([c for c in columns if c.lower() == "text"]) > 0
    langs, logs = model
    shared = docs.sparkSession.sparkContext.broadcast(np.ascontiguousarray(logs.T))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, table = Features(), shared.value
        for batch in batches:
            names, scores = [], []
            for _, has_letter, grams, of in features.slices(batch.column(1).to_pylist()):
                # Each n-gram of a text once, with its count.
                keys, counts = np.unique(of.astype(np.int64) << BUCKET_BITS | grams, return_counts=True)
                sums = np.zeros((len(has_letter), len(langs)))
                if len(keys) and langs:
                    text = keys >> BUCKET_BITS
                    begins = np.flatnonzero(np.append(True, text[1:] != text[:-1]))
                    sums[text[begins]] = np.add.reduceat(table[keys & ((1 << BUCKET_BITS) - 1)] * counts[:, None], begins)
                for seen, sum_ in zip(has_letter, sums):
                    if not seen or not langs:
                        names.append(UNKNOWN)
                        scores.append(0.0)
                        continue
                    best = int(sum_.argmax())
                    names.append(langs[best])
                    scores.append(float(1 / np.exp(sum_ - sum_[best]).sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1) if with_text else pa.nulls(len(names), pa.string()),
                 pa.array(names, pa.string()), pa.array(scores, pa.float64())], names=["row", "text", "lang_pred", "score"])

    rows = docs.select(packed(others).alias("row"), F.col("text").cast("string").alias("text"))
    found = rows.mapInArrow(score, f"row {rows.schema['row'].dataType.simpleString()}, text string, lang_pred string, score double")
    return found.select(*unpacked(others, "row"), *(["text"] if with_text else []), "lang_pred", "score")


def fold(doc_id):
    """Which of the folds a document is in, from its identifier."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS, F.lit(0))


def keep_identified(docs: DataFrame, least_score: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose language is recognised, with all their columns.

    Texts without a letter go, and those whose best language is less likely than
    ``least_score``. If nothing is labelled, all rows stay.
    """
    model = fit(docs)
    if not model[0]:
        return docs
    others = [c for c in docs.columns if c != "text"]
    found = predict(docs.select(packed(others).alias("others"), "text"), model, ["others", "text"])
    kept = found.where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= least_score))
    return kept.select(*unpacked(others, "others"), "text").select(*map(column, docs.columns))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of the whole ``documents`` table, learnt from two folds of three."""
    docs = read_table(spark, folder, "documents")
    held_out = fold(F.col("doc_id")) == HELD_OUT_FOLD
    model = fit(docs.where(~held_out))
    found = predict(docs, model, ["doc_id"])
    return found.select("doc_id", (fold(F.col("doc_id")) == HELD_OUT_FOLD).alias("held_out"), "lang_pred", "score")
