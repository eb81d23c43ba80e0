"""Similarity joins against all pairs, language ID on held-out rows, counts against the library."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F

from newsflow.llm import jaccard, language, nearvectors, tokencount
from newsflow.llm.tokens import default_path

from helpers import ODD_TEXTS, document_rows, document_table, words

MODEL = default_path("piece_bpe_32k.model")


def groups_by_links(n, links):
    root = list(range(n))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, j in links:
        a, b = sorted((find(i), find(j)))
        root[b] = a
    return [find(i) for i in range(n)]


def shingles(text):
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(found[i:i + 5]) for i in range(max(1, len(found) - 4))} if found else set()


def edited_texts(seed):
    """Invented texts in chains of small edits, around a passage that all of them share."""
    rng = random.Random(seed)
    passage = words(rng, 60)
    out = []
    for _ in range(12):
        text = words(rng, rng.choice([20, 60, 150])).split()
        for _ in range(rng.choice([1, 4, 12])):
            text = list(text)
            for _ in range(rng.randint(0, 4)):
                text[rng.randrange(len(text))] = words(rng, 1)
            out.append(" ".join(text + [passage] * rng.randint(0, 1)))
    return out


@pytest.mark.parametrize("seed, block", [(1, 256), (2, 3)])
def test_similar_texts_against_all_pairs(spark, monkeypatch, seed, block):
    monkeypatch.setattr(jaccard, "BLOCK_NODES", block)
    monkeypatch.setattr(jaccard, "BLOCK_QUERIES", 2 * block)
    rows = document_rows(20) + [(1000 + i, t, None, None, None, None, None) for i, t in enumerate(edited_texts(seed))]
    sets = [shingles(r[1]) for r in rows]
    links = [(i, j) for i in range(len(rows)) for j in range(i)
             if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])]
    root = groups_by_links(len(rows), links)
    least = {}
    for r, g in zip(rows, root):
        if r[0] is not None:
            least[g] = min(least.get(g, r[0]), r[0])
    expected = Counter((r[0], len(s), least.get(g)) for r, s, g in zip(rows, sets, root))
    got = jaccard.similar_texts(document_table(spark, rows)).select("doc_id", "n_shingles", "component_id")
    assert Counter(map(tuple, got.collect())) == expected


def test_one_of_each_group_stays(spark):
    rng = random.Random(8)
    groups = [words(rng, 60) for _ in range(4)]
    near = lambda i, n: f"{groups[i]} end{n}"
    alone = words(rng, 60)
    rows = [(1, near(0, 1)), (2, near(0, 2)), (2, alone),  # another text under the doc_id of a near copy
            (None, near(1, 1)), (None, near(1, 2)), (None, near(1, 3)),
            (5, near(2, 1)), (5, near(2, 2)), (None, near(2, 3)),
            (None, near(3, 1)), (7, near(3, 2)), (8, ""), (8, None), (None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in jaccard.keep_one_of_each(docs).collect()]
    groups_kept = Counter((i, next((g for g, text in enumerate(groups) if (t or "").startswith(text)), t)) for i, t in kept)
    assert groups_kept == Counter([(1, 0), (2, alone), (None, 1), (5, 2), (7, 3), (8, ""), (8, None), (None, None)])


def test_no_texts_no_vectors(spark):
    assert jaccard.similar_texts(document_table(spark, [])).count() == 0
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, node string")
    assert nearvectors.near_vectors(empty).count() == 0


@pytest.mark.parametrize("block", [2048, 20])
def test_near_vectors_against_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(nearvectors, "BLOCK_ROWS", block)
    rng = np.random.default_rng(3)
    centres = rng.standard_normal((40, 24))
    vectors = np.concatenate([centres + 0.25 * rng.standard_normal((40, 24)) for _ in range(6)]
                             + [np.repeat(centres[:1], 50, axis=0)]).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 24, [float("nan")] * 24, [None] + [1.0] * 23, [float("inf")] + [1.0] * 23, [1.0, 2.0]]
    rows += [(1000 + i, v, None) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, node string")
    units = vectors.astype(float)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    linked = units @ units.T >= 0.9
    root = groups_by_links(len(vectors), np.argwhere(np.triu(linked, 1)))
    got = {r.vec_id: r for r in nearvectors.near_vectors(frame).collect()}
    assert len(got) == len(rows)
    n_links = np.array([got[i].n_links for i in range(len(vectors))])
    exact = linked.sum(axis=1) - 1
    assert (n_links <= exact).all() and n_links.sum() >= 0.98 * exact.sum()
    same = np.mean([got[i].component_id == root[i] for i in range(len(vectors))])
    assert same >= 0.98
    assert all(got[1000 + i][1:] == (0, 1000 + i, True) for i in range(len(odd)))


def test_language_on_held_out_rows(spark):
    rng = random.Random(4)
    syllables = {"en": "the ing er and", "de": "der sch ung ein", "fr": "eau les ment è"}
    rows = [(i, " ".join("".join(rng.choices(syllables[lang].split(), k=2)) for _ in range(rng.randint(3, 30))), lang)
            for i in range(600) for lang in [rng.choice(list(syllables))]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs.where("doc_id < 300"))
    got = language.predict(docs.where("doc_id >= 300"), model, ["doc_id", "lang"]).collect()
    assert np.mean([r.lang == r.lang_pred for r in got]) > 0.97
    assert all(0 <= r.score <= 1 for r in got)


def test_language_of_odd_rows(spark):
    docs = document_table(spark, document_rows())
    got = language.predict(docs, language.fit(docs), ["doc_id", "text"]).collect()
    for r in got:
        assert (r.lang_pred == "und") == (not any(c.isalpha() for c in r.text or ""))
    nothing = language.fit(docs.limit(0))
    assert {r.lang_pred for r in language.predict(docs, nothing, ["doc_id"]).collect()} == {"und"}
    kept = language.keep_identified(docs)
    assert kept.schema == docs.schema and 0 < kept.count() < docs.count()


def test_language_of_letters_beyond_the_basic_plane(spark):
    rows = [(i, t, lang) for i, (t, lang) in enumerate([("𞤀𞤣𞤤𞤢𞤥 𞤨𞤵𞤤𞤢𞤪", "ff"), ("𠀀𠀁 𠮷𠀂", "zh"), ("plain words", "en"), ("🙂 12", "en")])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = language.predict(docs, language.fit(docs), ["doc_id"]).select("doc_id", "lang_pred").collect()
    assert dict(map(tuple, got)) == {0: "ff", 1: "zh", 2: "en", 3: "und"}


def test_token_counts_equal_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    rng = random.Random(6)
    mixed = ["".join(rng.choice("etaoin shrdlu  ABC\n.,;'é▁日1290") for _ in range(rng.randint(1, 700))) for _ in range(200)]
    texts = ODD_TEXTS + mixed + ["no" * 2000, "▁ ▁a ▁▁", "a\n b" * 300, "<s> </s><0x0A><unk>"]
    rows = [(i, t, None, None, None, None, None) for i, t in enumerate(texts)]
    got = tokencount.count_tokens(document_table(spark, rows), MODEL, limit=50).collect()
    expected = {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_bytes, r.n_tokens) for r in got} == expected
    assert all(r.over_limit == (r.n_tokens > 50) for r in got)


def test_full_transducer_starts_over(monkeypatch):
    monkeypatch.setattr(tokencount, "MOST_STATES", 5)
    counter = tokencount.Transducer(MODEL)
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    for text in ["one two three", "four five", "one two three"]:
        assert counter.count(pa.array([text]))[1].tolist() == [len(library.encode(text))]
