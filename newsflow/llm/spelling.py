"""Grouping the spelling variants of a corpus' vocabulary.

Two words are near if one edit, a letter inserted, deleted or replaced, turns one
into the other. A rare word that is near a much more frequent one is a variant of
it: its form. Forms are followed to the last one, the root of a group.

One edit leaves either the first or the second half of a word as it is. A word
therefore meets its near ones where words with an equal half come together: once
by first halves and once by second halves. There the words are an index that is
searched from both ends: an equal half is matched exactly, then the match is
extended over the other half with one edit. A half that very many words share is
dealt over several indexes, each of which all of its words are looked up in.

Null texts and texts without letters have no words; repeated rows count as often
as they occur; an empty table gives no words. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.llm.corpus import stage
from newsflow.llm.fmindex import Vocabulary

LEAST_LETTERS = 5
LEAST_COUNT = 3
FORM_RATIO = 2
WORDS_PER_INDEX = 60_000

LETTER = r"[A-Za-zÀ-ÿ]"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

NEAR = "word string, n long, n_near long, form_n long, form string"


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """Words of at least ``least_letters`` with their count ``n``, A-Z as a-z."""
    found = F.regexp_extract_all(F.col("text").cast("string"), F.lit(f"{LETTER}{{{least_letters},}}"), F.lit(0))
    return (docs.select(F.explode(found).alias("word"))
            .groupBy(F.translate("word", UPPER, LOWER).alias("word")).agg(F.count("*").alias("n"))
            .where(F.col("n") >= least_count))


def _codes(word: str) -> np.ndarray:
    return np.frombuffer(word.encode("utf-32-le"), dtype=np.uint32)


def _near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each word looked up in one index: its near words and the most frequent of them."""
    rows = pa.Table.from_batches(batches)
    from_end = not rows.column("by_start")[0].as_py()
    # A word may come by two halves; the one that looks it up is kept.
    rows = rows.select(["word", "n", "indexed", "looked_up"]).group_by("word").aggregate(
        [("n", "max"), ("indexed", "max"), ("looked_up", "max")]).sort_by("word")
    words = np.array(rows.column("word").to_pylist(), dtype=object)
    n = rows.column("n_max").to_numpy()
    indexed, looked_up = (rows.column(c).to_numpy() for c in ("indexed_max", "looked_up_max"))
    in_index, queries = np.flatnonzero(indexed), np.flatnonzero(looked_up)
    if not len(in_index) or not len(queries):
        return
    # By first halves everything is reversed, so that searches end in the other half.
    way = 1 if from_end else -1
    codes = {i: _codes(words[i])[::way] for i in np.flatnonzero(indexed | looked_up).tolist()}
    sizes = np.array([len(codes[i]) for i in queries.tolist()])
    halves = sizes // 2
    query, word = Vocabulary([codes[i] for i in in_index.tolist()]).near(
        [codes[i] for i in queries.tolist()], sizes - halves if from_end else halves, indexed[queries])
    found = in_index[word]
    if from_end:
        # Words that share the first half too are found by it.
        apart = np.fromiter((words[q][:h] != words[f][:h] for q, f, h in zip(
            queries[query].tolist(), found.tolist(), halves[query].tolist())), dtype=bool, count=len(query))
        query, found = query[apart], found[apart]
    # Most frequent first, then in code-point order, which is that of the rows.
    order = np.lexsort((found, -n[found], query))
    query, found = query[order], found[order]
    first = np.flatnonzero(np.append(True, query[1:] != query[:-1])[:len(query)])
    at = queries[query[first]]
    yield pa.RecordBatch.from_arrays(
        [pa.array(words[at], pa.string()), pa.array(n[at]), pa.array(np.diff(np.append(first, len(query)))),
         pa.array(n[found[first]]), pa.array(words[found[first]], pa.string())],
        names=["word", "n", "n_near", "form_n", "form"])


def near_words(words: DataFrame, words_per_index: int = WORDS_PER_INDEX) -> DataFrame:
    """``words`` (word, n) with n_near and the most frequent near word, as form and form_n.

    Words must be distinct, of two letters at least. Of equally frequent near
    words the smallest in code-point order is the form.
    """
    size, halves = F.length("word"), []
    for by_start, letters, end in ((True, lambda m: F.floor(m / 2), F.left), (False, lambda m: F.ceil(m / 2), F.right)):
        # A near word may be one letter longer or shorter, and its half may be too.
        for near_size in (size - 1, size, size + 1):
            half = letters(near_size).cast("int")
            halves.append(F.struct(F.lit(by_start).alias("by_start"), half.alias("letters"), end("word", half).alias("half"),
                                   (half == letters(size)).alias("looked_up")))
    rows = words.select("word", "n", F.explode(F.array_distinct(F.array(*halves))).alias("by")).select("word", "n", "by.*")
    key = ["by_start", "letters", "half"]
    # At most one half in words_per_index is listed here.
    common = (rows.groupBy(*key).count().where(F.col("count") > words_per_index)
              .select(*key, F.ceil(F.col("count") / words_per_index).cast("int").alias("parts")))
    rows = rows.join(F.broadcast(common), key, "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    own = F.pmod(F.xxhash64("word"), "parts").cast("int")
    rows = (rows.withColumn("part", F.explode(F.when(F.col("looked_up"), F.sequence(F.lit(0), F.col("parts") - 1))
                                              .otherwise(F.array(own))))
            .withColumn("indexed", F.col("part") == own))
    indexes = max(1, -(-4 * words.count() // words_per_index))
    # A divided half has indexes of its own, so that no word meets another twice.
    index = F.when(F.col("parts") > 1, F.concat_ws(" ", "part", "letters", "half")).otherwise(
        F.pmod(F.xxhash64("letters", "half"), F.lit(indexes)).cast("string"))
    found = (rows.withColumn("index", index)
             .select("by_start", "index", "word", "n", F.col("indexed").cast("int"), F.col("looked_up").cast("int"))
             .groupBy("by_start", "index").applyInArrow(_near, NEAR))
    none = words.select("word", "n", F.lit(0).cast("long").alias("n_near"),
                        F.lit(None).cast("long").alias("form_n"), F.lit(None).cast("string").alias("form"))
    best = F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("less"), "form"))
    return (none.unionByName(found).groupBy("word")
            .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min(best).alias("best"))
            .select("word", "n", "n_near", (-F.col("best.less")).alias("form_n"), F.col("best.form").alias("form")))


def roots(forms: DataFrame) -> DataFrame:
    """The last word that each word of ``forms`` (word, form) leads to, as (word, root).

    Every word has one form at most, and forms don't lead back. The way covered
    doubles with each round.
    """
    found = stage(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "variant-roots")
    while not found.where("moved").isEmpty():
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        found = stage(found.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "variant-roots")
    return found.select("word", "root")


def group_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT,
                   ratio: float = FORM_RATIO) -> DataFrame:
    """The vocabulary of ``docs`` (text) with the word that each word is a variant of.

    Returns word, form, root, n, n_near and form_n. ``form`` is the near word
    that occurs most often, if at least ``ratio`` times as often, and null for
    other words, which are their own root.
    """
    words = stage(word_counts(docs, least_letters, least_count), "vocabulary")
    near = stage(near_words(words), "near-words")
    is_variant = F.col("form_n") >= ratio * F.col("n")
    found = near.join(roots(near.where(is_variant).select("word", "form")), "word", "left")
    return found.select("word", F.when(is_variant, F.col("form")).alias("form"), F.coalesce("root", "word").alias("root"),
                        "n", "n_near", F.when(is_variant, F.col("form_n")).alias("form_n"))
