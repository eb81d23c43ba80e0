"""Token ids, packing and token files against the tokenizer library itself."""

from __future__ import annotations

import os
import tempfile
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from newsflow.llm import pack, tokenfile, tokens
from newsflow.llm.digests import joined_crc32

from helpers import ODD_TEXTS, document_rows, document_table

PATH = tokens.default_path("byte_bpe_50k.json")


@pytest.fixture(scope="module")
def plain():
    tokenizer = Tokenizer.from_file(PATH)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]


def crc(ids: list[int]) -> int:
    return zlib.crc32(np.array(ids, dtype="<u4").tobytes())


def test_ids_equal_the_library(plain):
    texts = ODD_TEXTS + [a + b for a in ("x", "é", "　", "\x1c", "\x85", " ") for b in (" y", "\n\n z", " 7", "　 .")]
    ids, counts = tokens.TextEncoder(PATH).encode(pa.array(texts))
    got = np.split(ids, np.cumsum(counts)[:-1])
    assert [g.tolist() for g in got] == [plain(t)[:-1] for t in texts]


def test_full_store_starts_over(plain, monkeypatch):
    monkeypatch.setattr(tokens, "STORE_IDS", 3)
    encoder = tokens.TextEncoder(PATH)
    for text in ["some words here", "and other words", "some words again"]:
        assert encoder.encode(pa.array([text]))[0].tolist() == plain(text)[:-1]


def test_pieces_are_powers_of_two_of_one_document(spark, plain):
    rows = document_rows()
    out = pack.pack(document_table(spark, rows), PATH, sequence_tokens=64).collect()
    assert len({r.sequence_id for r in out}) == len(out)
    assert all(r.length in (1, 2, 4, 8, 16, 32, 64) and r.offset == 0 and len(r.ids) == 4 * r.length for r in out)
    pieces = defaultdict(list)
    for r in out:
        pieces[r.doc_id].append((r.start, r.ids, r.doc_tokens))
    expected = defaultdict(list)
    for row in rows:
        expected[row[0]].append(plain(row[1]))
    assert set(pieces) == set(expected)
    for doc_id, texts in expected.items():
        if len(texts) == 1:
            got = sorted(pieces[doc_id])
            assert b"".join(p[1] for p in got) == np.array(texts[0], dtype="<u4").tobytes()
            assert {p[2] for p in got} == {len(texts[0])}
        assert sum(len(p[1]) for p in pieces[doc_id]) == 4 * sum(map(len, texts))


def test_buckets_hold_equal_lengths(spark):
    path = tempfile.mkdtemp() + "/buckets"
    pack.write_buckets(pack.pack(document_table(spark, document_rows(10)), PATH, 32), path)
    assert spark.read.parquet(path).where("bucket <> length").count() == 0
    assert set(os.listdir(path)) >= {"bucket=1", "bucket=32"}


def test_sequence_length_must_be_a_power_of_two(spark):
    with pytest.raises(ValueError):
        pack.pack(document_table(spark, []), PATH, sequence_tokens=100)


@pytest.mark.parametrize("block_ids", [7, 1000, 1 << 16])
def test_token_file_round_trip(spark, plain, block_ids):
    rows = document_rows()
    path = tempfile.mkdtemp() + "/tokens"
    tokenfile.write_tokens(document_table(spark, rows if block_ids > 7 else [r for r in rows if len(r[1] or "") < 3000]),
                           path, PATH, block_ids=block_ids)
    got = sorted(tokenfile.read_documents(spark, path).collect(), key=lambda r: r.start)
    used = rows if block_ids > 7 else [r for r in rows if len(r[1] or "") < 3000]
    ids = [r.doc_id for r in got]
    assert ids == sorted(ids, key=lambda i: (i is not None, i))
    expected = sorted((r[0] is not None, r[0] or 0, len(plain(r[1])), crc(plain(r[1]))) for r in used)
    assert sorted((r.doc_id is not None, r.doc_id or 0, r.n_tokens, r.ids_crc32) for r in got) == expected
    at = 0
    for r in got:
        assert r.start == at
        at += r.n_tokens


def test_planes_round_trip():
    ids = np.array([0, 1, 255, 256, 65_536, 2**32 - 1], dtype=np.uint32)
    same = lambda b: b
    assert tokenfile.from_planes(tokenfile.to_planes(ids, same), len(ids), same).tolist() == ids.tolist()


def test_joined_checksum():
    parts = [b"abc", b"", b"x" * 1000, b"\0\0"]
    assert joined_crc32([(zlib.crc32(p), len(p)) for p in parts]) == zlib.crc32(b"".join(parts))


def test_empty_tables(spark):
    empty = document_table(spark, [])
    assert pack.pack(empty, PATH).count() == 0
    path = tempfile.mkdtemp() + "/tokens"
    tokenfile.write_tokens(empty, path, PATH)
    assert tokenfile.read_documents(spark, path).count() == 0
