"""What the merge did, checked against plain Python over the collected tables.

Each report is recomputed here from its definition, one arrival at a time,
over the arrivals and stored rows of the small tables (the odd copy holds
nulls, repeated rows and repeated keys). Times are compared as epoch
microseconds.
"""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from newsflow.operators import merge, tasks
from newsflow.sources import tables

from conftest import bag, folder

MUTABLE = ["title", "text", "site_name", "scraped_at", "symbol"]
DAY_US = 86_400_000_000


def _micros(df, *cols):
    return df.select(*[F.unix_micros(c).alias(c) if c in cols else c for c in df.columns])


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def inputs(request, spark, data_root):
    path = folder(data_root, request.param)
    stored = tables.article_store(spark, path)
    arrivals = tasks.accepted_arrivals(tables.task_log(spark, path))
    stored_rows = [r.asDict() for r in _micros(stored, "scraped_at", "created_at").collect()]
    arrival_rows = sorted((r.asDict() for r in _micros(arrivals.drop("published_at"),
                                                       "scraped_at").collect()),
                          key=lambda a: a["seq"])
    return stored, arrivals, stored_rows, arrival_rows


def _model(stored_rows, arrival_rows):
    """Per URL: the stored row (or None), its arrivals in seq order, and the final row."""
    by_url = defaultdict(lambda: {"stored": None, "arrivals": []})
    for r in stored_rows:
        by_url[r["url"]]["stored"] = r
    for a in arrival_rows:
        by_url[a["url"]]["arrivals"].append(a)
    for u in by_url.values():
        final = dict(u["stored"]) if u["stored"] else {}
        if u["arrivals"]:
            final.setdefault("id", u["arrivals"][0]["seq"])
            final.update({c: u["arrivals"][-1][c] for c in MUTABLE})
        u["final"] = final
    return by_url


def test_upsert_delta(inputs):
    stored, arrivals, stored_rows, arrival_rows = inputs
    expected = []
    for url, u in _model(stored_rows, arrival_rows).items():
        s, n = u["stored"], len(u["arrivals"])
        action = "inserted" if s is None else ("updated" if n else "unchanged")
        changed = s is None or any(s[c] != u["final"][c] for c in MUTABLE)
        expected.append((url, action, n, changed))
    assert bag(merge.upsert_delta(stored, arrivals).collect()) == bag(expected)


def test_url_version_history(inputs):
    _, arrivals, _, arrival_rows = inputs
    expected, seen = [], defaultdict(list)
    for a in arrival_rows:
        seen[a["url"]].append(a)
    for versions in seen.values():
        for i, a in enumerate(versions):
            prev = versions[i - 1] if i else None
            expected.append((a["seq"], a["url"], i + 1, i == len(versions) - 1,
                             bool(prev) and prev["title"] != a["title"],
                             bool(prev) and prev["symbol"] != a["symbol"]))
    assert bag(merge.url_version_history(arrivals).collect()) == bag(expected)


def test_symbol_reassignments(inputs):
    stored, arrivals, stored_rows, arrival_rows = inputs
    expected = []
    for url, u in _model(stored_rows, arrival_rows).items():
        if not u["arrivals"]:
            continue
        s = u["stored"]
        symbols = {a["symbol"] for a in u["arrivals"]} | ({s["symbol"]} if s else set())
        first = s["symbol"] if s else u["arrivals"][0]["symbol"]
        if len(symbols) > 1:
            expected.append((url, first, u["final"]["symbol"], len(symbols)))
    assert bag(merge.symbol_reassignments(stored, arrivals).collect()) == bag(expected)


def test_late_overwrites(inputs):
    stored, arrivals, stored_rows, arrival_rows = inputs
    expected = []
    for url, u in _model(stored_rows, arrival_rows).items():
        if not u["arrivals"]:
            continue
        times = [a["scraped_at"] for a in u["arrivals"]]
        if u["stored"]:
            times.append(u["stored"]["scraped_at"])
        final = u["final"]["scraped_at"]
        if final < max(times):
            expected.append((url, u["arrivals"][-1]["seq"], final, max(times)))
    got = _micros(merge.late_overwrites(stored, arrivals), "final_scraped_at", "newest_scraped_at")
    assert bag(got.collect()) == bag(expected)


def test_text_lost_on_overwrite(inputs):
    stored, arrivals, stored_rows, arrival_rows = inputs
    expected = []
    for url, u in _model(stored_rows, arrival_rows).items():
        s = u["stored"]
        if s and s["text"] is not None and u["arrivals"] and u["final"]["text"] is None:
            expected.append((url, s["id"], s["text"], u["arrivals"][-1]["seq"],
                             any(a["text"] is not None for a in u["arrivals"])))
    assert bag(merge.text_lost_on_overwrite(stored, arrivals).collect()) == bag(expected)


def test_symbol_count_changes(inputs):
    stored, arrivals, stored_rows, arrival_rows = inputs
    before, after = defaultdict(int), defaultdict(int)
    for r in stored_rows:
        before[r["symbol"]] += 1
    for u in _model(stored_rows, arrival_rows).values():
        after[u["final"]["symbol"]] += 1
    expected = [(s, before[s], after[s], after[s] - before[s]) for s in set(before) | set(after)]
    got = merge.symbol_count_changes(stored, merge.upsert_articles(stored, arrivals))
    assert bag(got.collect()) == bag(expected)


def test_arrival_repeat_stats_and_daily_arrivals(inputs):
    _, arrivals, _, arrival_rows = inputs
    per_symbol = defaultdict(lambda: defaultdict(int))
    per_day = defaultdict(list)
    for a in arrival_rows:
        per_symbol[a["symbol"]][a["url"]] += 1
        per_day[a["scraped_at"] // DAY_US].append(a)
    expected = [(s, sum(urls.values()), len(urls), sum(urls.values()) - len(urls),
                 max(urls.values())) for s, urls in per_symbol.items()]
    assert bag(merge.arrival_repeat_stats(arrivals).collect()) == bag(expected)
    expected_days = [(day, len(rows), len({a["url"] for a in rows}),
                      len({a["symbol"] for a in rows})) for day, rows in per_day.items()]
    got = merge.daily_arrivals(arrivals).select(F.unix_date("day").alias("day"), "arrivals",
                                                "distinct_urls", "symbols")
    assert bag(got.collect()) == bag(expected_days)
