"""The whole pipeline, and its stages, over odd rows."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from llm.helpers import document_rows, words

import corpus_pipeline
from newsflow.llm import tokens
from newsflow.llm.textbatch import BYTE_VALUES, segment_hashes, shingle_sets


def made_up_documents(spark):
    """Odd rows, several near copies of one text, and columns with names that stages use themselves."""
    rng = random.Random(9)
    long = words(rng, 200)
    rows = [(*r[:4], "x", r[5], r[6]) for r in document_rows(40)]
    rows += [(1000 + i, f"{long} {i}", "en", "a", "x", 1, "r") for i in range(12)]
    return spark.createDataFrame(
        rows, "doc_id long, text string, lang string, source string, `a.b` string, similar_key int, `row` string").repartition(3)


def test_run_packs_what_the_stages_keep(spark, tmp_path):
    made_up_documents(spark).write.parquet(f"{tmp_path}/documents.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert all(r.length & (r.length - 1) == 0 and 1 <= r.length <= 1024 and len(r.ids) == 4 * r.length for r in pieces)
    kept = {r.doc_id for r in pieces}
    assert len(kept & set(range(1000, 1012))) == 1


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_columns_and_take_empty_tables(spark, tmp_path, name, stage):
    docs = made_up_documents(spark)
    kept = stage(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns and 0 < kept.count()
    assert stage(spark, docs.limit(0), str(tmp_path)).count() == 0


def test_patterned_words_stay_apart():
    """Words in which two letters alternate by the Thue-Morse sequence, and the same with the letters swapped."""
    bits = np.array([i.bit_count() & 1 for i in range(4096)], dtype=np.uint8)
    a, b = (bytes(97 + row).decode() for row in (bits, 1 - bits))
    texts = pa.array([a, b])
    sets = [s.tolist() for _, _, s in shingle_sets(texts, 5)]
    assert sum(map(len, sets)) == 2 and len(set(sum(sets, []))) == 2
    encoder = tokens.TextEncoder(tokens.default_path("byte_bpe_50k.json"))
    ids, counts = encoder.encode(texts)
    plain = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in (a, b)]
    assert ids.tolist() == plain[0] + plain[1] and counts.tolist() == list(map(len, plain))


def test_hashes_do_not_depend_on_where_a_stretch_lies():
    data = np.frombuffer(b"ab" + b"z" * 300_000 + b"ab" + b"z" * 300_000 + b"a", dtype=np.uint8)
    hashes = segment_hashes(data, np.array([0, 2, 300_002, 300_004, 600_004]), BYTE_VALUES)
    assert hashes[0] == hashes[2] and hashes[1] == hashes[3] and len(set(hashes.tolist())) == 3
