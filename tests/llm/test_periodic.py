"""Periodic runs against a search through every period."""

from __future__ import annotations

import hashlib
import random

import numpy as np
from llm.helpers import ODD_TEXTS

from newsflow.llm.periodic import find_runs, run_digests
from newsflow.llm.suffixtree import SuffixTree


def plain_runs(words: list) -> list[tuple[int, int, int]]:
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start < len(words) - period:
            end = start
            while end < len(words) - period and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period) and not any(
                    period % p == 0 and s <= start and s + n >= start + length for s, n, p in found):
                found.append((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts() -> list[str | None]:
    """Invented texts: odd ones, and random words with repeats of many periods in them."""
    rng = random.Random(3)
    made = [*ODD_TEXTS, "a " * 5, "a " * 6, "a b " * 3, "a b " * 4, "x a b c\ta b c a b c  a b c a"]
    for _ in range(150):
        few = rng.choice([1, 2, 3, 30])
        period = [str(rng.randrange(few)) for _ in range(rng.randint(1, 40))]
        parts = [[str(rng.randrange(few)) for _ in range(rng.randint(0, 5))] for _ in range(2)]
        repeated = (period * 9)[:rng.randint(1, 9 * len(period))]
        made.append(" ".join(parts[0] + repeated + parts[1] + repeated[::-1]))
    return made


def test_common_prefixes():
    codes = np.array([random.Random(1).randrange(2) for _ in range(60)])
    tree = SuffixTree(codes)
    suffixes = [codes[i:].tolist() for i in range(61)]
    assert np.argsort(tree.rank).tolist() == sorted(range(61), key=lambda i: suffixes[i])
    i, j = np.array([(a, b) for a in range(61) for b in range(61) if a != b]).T
    plain = [next((k for k, (x, y) in enumerate(zip(suffixes[a], suffixes[b])) if x != y), 60 - max(a, b)) for a, b in zip(i, j)]
    assert tree.common(i, j).tolist() == plain


def test_runs_equal_plain_search(spark):
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts())]
    rows += [rows[-1], (None, "b " * 9, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, `a.b` int").repartition(3)
    found = {r.doc_id: r for r in find_runs(docs).collect()}
    assert len(found) == len(rows) - 1 and find_runs(docs).count() == len(rows)
    for doc_id, text, _, _ in rows:
        words = (text or "").encode().split()
        runs = plain_runs(words)
        assert [tuple(r) for r in found[doc_id].runs] == runs, text
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped)
        assert found[doc_id].collapsed == kept.decode()
    assert find_runs(docs.limit(0)).count() == 0


def test_digests(spark):
    # Two runs of equal length, one without any, a null text.
    docs = spark.createDataFrame([(1, "a b a b a b a b c c c c c c c c"), (2, "a b"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: tuple(r)[1:] for r in run_digests(docs).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[1] == (2, 0, 8, 2, 4000, sha("0,8,2\n8,8,1\n"), sha("a b c"))
    assert rows[2] == (0, None, None, None, None, sha(""), sha("a b"))
    assert rows[3] == (0, None, None, None, None, sha(""), sha(""))
