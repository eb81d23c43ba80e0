"""Feed paging: parameter parsing, page metadata and rows."""

import datetime as dt

import pytest

from newsflow import schemas
from newsflow.functions.paging import page_params
from newsflow.operators import query
from newsflow.sources import tables

from conftest import folder


@pytest.mark.parametrize("limit, page, expected", [
    (None, None, (10, 1)), ("10", "3", (10, 3)), ("10", "4", (10, 4)), ("0", "-1", (10, 1)),
    ("abc", "2.0", (10, 1)), ("500", "2", (50, 2)), (" 5", "1", (10, 1)),
    ("99999999999999999999", "+2", (10, 2)),
])
def test_page_params(limit, page, expected):
    p = page_params(limit, page)
    assert (p.limit, p.page) == expected


def _articles(spark, n, symbol="S1"):
    t = dt.datetime(2026, 3, 1)
    rows = [(i * 3, f"t{i}", f"https://x.test/{i}", None if i % 4 == 0 else ("" if i % 5 == 0 else "b"),
             "yahoo", t, t, symbol) for i in range(n, 0, -1)]
    return spark.createDataFrame(rows, schemas.ARTICLES)


@pytest.mark.parametrize("total, limit, page, rows, per_page, current, last", [
    (23, None, None, 10, 10, 1, 3), (23, "10", "3", 3, 10, 3, 3), (23, "10", "4", 0, 10, 4, 3),
    (23, "0", "-1", 10, 10, 1, 3), (23, "abc", "2.0", 10, 10, 1, 3), (74, "500", "2", 24, 50, 2, 2),
    (0, None, None, 0, 10, 1, 0),
])
def test_news_page(spark, total, limit, page, rows, per_page, current, last):
    arts = _articles(spark, total) if total else _articles(spark, 3, symbol="OTHER")
    r = query.news_by_symbol(arts, "S1", limit, page).collect()[0]
    assert (r.total, r.per_page, r.current_page, r.last_page) == (total, per_page, current, last)
    assert len(r.data) == rows
    ids = [d.id for d in r.data]
    assert ids == sorted(ids)
    if rows:
        p = page_params(limit, page)
        assert ids[0] == 3 * p.first
    assert all(d.text is None or d.text != "" for d in r.data)


def test_page_that_spans_id_ranges(spark, monkeypatch):
    from newsflow.functions import ranking
    monkeypatch.setattr(ranking, "RANGE_BITS", 4)
    r = query.news_by_symbol(_articles(spark, 74), "S1", "10", "3").collect()[0]
    assert [d.id for d in r.data] == [3 * i for i in range(21, 31)]


def test_page_far_past_the_first_hundred_thousand_rows(spark):
    articles = spark.range(1, 3_000_000, 2).selectExpr(
        "id", "'t' as title", "concat('u', id) as url", "'' as text", "'s' as site_name",
        "timestamp '2026-03-01' as scraped_at", "timestamp '2026-03-01' as created_at", "'S1' as symbol")
    r = query.news_by_symbol(articles, "S1", "10", "150000").first()
    assert [d.id for d in r.data] == [2 * i + 1 for i in range(1_499_990, 1_500_000)]
    got = query.news_pages_all(articles, "symbol", "10", "150000").collect()
    assert sorted((r.position, r.id) for r in got) == [(i + 1, 2_999_981 + 2 * i) for i in range(10)]


def test_integers_of_any_length():
    assert page_params("0" * 5000 + "7", "9" * 5000) == page_params("7", None)


def test_pages_all_keys(spark):
    arts = _articles(spark, 23).unionByName(_articles(spark, 4, "S2").selectExpr(
        "id + 1000 as id", "title", "url", "text", "site_name", "scraped_at", "created_at", "symbol"))
    got = {(r.symbol, r.position): (r.id, r.total, r.last_page)
           for r in query.news_pages_all(arts, "symbol", "10", "3").collect()}
    assert got == {("S1", i): (3 * (20 + i), 23, 3) for i in (1, 2, 3)}


@pytest.mark.parametrize("limit", [None, "7", "50"])
def test_all_pages_together_are_the_filtered_table(spark, data_root, limit):
    articles = tables.article_store(spark, folder(data_root, "sf0.01"))
    counts = {r.symbol: r.n for r in articles.groupBy("symbol").count().withColumnRenamed(
        "count", "n").collect()}
    symbol = max(counts, key=lambda s: (counts[s], s))
    expected = sorted(r.id for r in articles.filter(articles.symbol == symbol).collect())
    first = query.news_by_symbol(articles, symbol, limit, "1").first()
    seen = []
    for page in range(1, first.last_page + 2):
        row = query.news_by_symbol(articles, symbol, limit, str(page)).first()
        assert (row.total, row.last_page) == (len(expected), first.last_page)
        seen.extend(item.id for item in row.data)
    assert seen == expected
    # The all-keys form gives the same rows, page by page, for every key.
    per_key = {}
    for page in range(1, first.last_page + 2):
        for r in query.news_pages_all(articles, "symbol", limit, str(page)).collect():
            per_key.setdefault(r.symbol, []).append((page, r.position, r.id))
    assert [i for _, _, i in sorted(per_key[symbol])] == expected
