"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import hashlib
import re

import pytest
from llm.helpers import ODD_TEXTS

from newsflow.llm.passages import document_passages, drop_contaminated, find_passages

# Invented questions, with fewer than ten words, without words, repeated, without text or identifier.
QUESTION = "Which river, 650 km long, flows past the old MILL at Überlingen before it reaches the sea?"
ITEMS = [("q1", QUESTION), ("q1", QUESTION), ("q2", "One--TWO"), ("q3", " ?! "), ("q4", None), (None, "plage end"),
         ("q5", "the old mill at Überlingen before it reaches the sea? No: it ends in a lake.")]


def words(text: str | None) -> list[tuple[str, int, int]]:
    return [("".join(c.lower() if c.isascii() else c for c in m.group()), *m.span())
            for m in re.finditer(r"[0-9A-Za-z\x80-\U0010FFFF]+", text or "")]


def expected(text: str | None, items: list[tuple], width: int) -> tuple:
    found, hit = set(), set()
    have = words(text)
    for item, item_text in items:
        want = [w for w, _, _ in words(item_text)]
        for i in range(max(1, len(want) - width + 1) if want else 0):
            window = want[i:i + width]
            for at in range(len(have) - len(window) + 1):
                if [w for w, _, _ in have[at:at + len(window)]] == window:
                    found.add(item or "")
                    hit |= set(range(at, at + len(window)))
    inside = sorted(hit)
    spans = [(have[i][1], i) for i in inside if i - 1 not in hit]
    ends = [have[i][2] for i in inside if i + 1 not in hit]
    return len(have), len(hit), sorted(found), [(start, end) for (start, _), end in zip(spans, ends)]


@pytest.mark.parametrize("windows_per_block", [1000, 3])
def test_passages_equal_plain_search(spark, windows_per_block):
    texts = [*ODD_TEXTS, QUESTION, f"Quiz:\n{QUESTION.upper().replace(' ', '  ')} -- {QUESTION[:60]}",
             QUESTION.replace("mill", "mall"), "x " * 500 + ITEMS[-1][1] + " y" * 500, QUESTION, "one-two one two"]
    rows = [(i, t, "clash", 1) for i, t in enumerate(texts)] + [(None, QUESTION, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, items string, `a.b` int").repartition(2)
    found = find_passages(docs, spark.createDataFrame(ITEMS, "item_id string, text string"),
                          windows_per_block=windows_per_block).collect()
    assert found[0].asDict().keys() == {"doc_id", "a.b", "text", "n_words", "n_hit", "items", "spans"}
    got = sorted((r.text or "", r.n_words, r.n_hit, r["items"], [tuple(s) for s in r.spans]) for r in found)
    assert got == sorted((t or "", *expected(t, ITEMS, 10)) for _, t, _, _ in rows)


def test_clean_documents_stay_whole(spark):
    docs = spark.createDataFrame([(1, "nothing here", 5, "n"), (2, QUESTION, 6, "n"), (None, None, None, None)],
                                 "doc_id long, text string, n_hit int, `a.b` string")
    items = spark.createDataFrame(ITEMS[:1], "item_id string, text string")
    left = drop_contaminated(docs, items)
    assert left.columns == docs.columns
    assert sorted(map(tuple, left.collect()), key=str) == [(1, "nothing here", 5, "n"), (None, None, None, None)]
    assert drop_contaminated(docs, items.limit(0)).count() == 3
    assert drop_contaminated(docs.limit(0), items).count() == 0


def test_digests_of_documents(spark, tmp_path):
    spark.createDataFrame([(1, QUESTION), (2, "none")], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(10, QUESTION), (9, QUESTION)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = {r.doc_id: r for r in document_passages(spark, str(tmp_path)).collect()}
    assert rows[1][1:4] == (17, 17, 2) and rows[1].contaminated
    # Identifiers are sorted as strings.
    assert rows[1].items_sha256 == hashlib.sha256(b"10,9").hexdigest()
    assert rows[2][2:4] == (0, 0) and not rows[2].contaminated
