"""Fetching through an injected transport, and one full crawl refresh, without a network.

The pages and URLs below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from newsflow import schemas
from newsflow.plans import jobs
from newsflow.sources import store
from newsflow.sources.http import fetch_pages, http_get

T = dt.datetime(2026, 3, 1)

STORY_LIST = ('<html><body><ul class="stream-items">{items}</ul></body></html>')
STORY = ('<li class="js-stream-item story-item"><h3>{title}</h3><a href="{href}">more</a>'
         '<p>{text}</p></li>')


def _requests(spark, rows):
    return spark.createDataFrame(rows, "source string, symbol string, page_url string")


def test_every_request_gives_one_row_and_failures_are_rows(spark):
    answers = {
        "https://a.test/S1": (200, "<p>one</p>", None),
        "https://a.test/S2": (503, "busy", "503 Service Unavailable"),
        "https://b.test/S1": (200, "<p>two</p>", None),
    }

    def transport(url):
        if url not in answers:
            return None, None, "connection refused"
        return answers[url]

    requests = _requests(spark, [("s", "S1", "https://a.test/S1"), ("s", "S2", "https://a.test/S2"),
                                 ("s", "S1", "https://b.test/S1"), ("s", "S3", "https://c.test/S3")])
    rows = fetch_pages(requests, transport, max_delay_s=0.0, partitions=4).collect()
    got = {r.page_url: (r.status, r.html, r.error) for r in rows}
    assert got == {**answers, "https://c.test/S3": (None, None, "connection refused")}
    assert len({r.page_id for r in rows}) == len(rows)
    assert all(r.fetched_at is not None for r in rows)
    # All requests to one host are fetched, and paced, by the same task.
    tasks_per_host = {}
    for r in rows:
        tasks_per_host.setdefault(r.page_url.split("/")[2], set()).add(r.page_id >> 32)
    assert all(len(t) == 1 for t in tasks_per_host.values())


def test_context_columns_reach_the_transport(spark):
    def transport(url, context):
        return 200, f"{url} {context['etag']} {context['tries']}", None

    requests = (_requests(spark, [("s", "S1", "https://a.test/S1"), ("s", "S2", "https://a.test/S2")])
                .withColumn("etag", F.concat(F.lit("e-"), "symbol"))
                .withColumn("tries", F.lit(3)))
    rows = fetch_pages(requests, transport, max_delay_s=0.0, context=["etag", "tries"]).collect()
    assert sorted(r.html for r in rows) == ["https://a.test/S1 e-S1 3", "https://a.test/S2 e-S2 3"]
    assert set(rows[0].asDict()) == set(schemas.LISTING_PAGES.fieldNames())


def test_crawl_refresh_end_to_end(spark):
    pages = {
        "https://news.test/S1": STORY_LIST.format(items="".join([
            STORY.format(title="Known story, new title", href="/a/known", text=""),
            STORY.format(title="Fresh story", href="https://news.test/a/fresh", text="teaser")])),
        "https://news.test/S2": STORY_LIST.format(items=STORY.format(
            title="Other", href="/a/other", text="x")),
    }

    def transport(url):
        return (200, pages[url], None) if url in pages else (404, "gone", "404 Not Found")

    sites = spark.createDataFrame(
        [(1, "yahoo", "https://news.test/&1", ["news.test"], "ul", "h3", "a", "p", None, True)],
        schemas.SITE_RULES)
    stocks = spark.createDataFrame([("S1", "One", True), ("S2", "Two", True), ("S3", "Three", True),
                                    ("S4", "Four", False)], schemas.WATCHLIST)
    stored = spark.createDataFrame(
        [(7, "Old title", "https://news.test/a/known", "old teaser", "yahoo", T, T, "S9")],
        schemas.ARTICLES)
    root = os.path.join(tempfile.mkdtemp(prefix="newsflow-test-"), "refresh")
    feeds = jobs.crawl_refresh(stocks, sites, stored, root, transport, max_delay_s=0.0)
    by_symbol = {r.symbol: (r.total, r.last_page, list(r.ids)) for r in feeds.collect()}
    assert by_symbol["S3"] == (0, 0, [])
    assert "S4" not in by_symbol
    assert by_symbol["S2"][0] == 1 and by_symbol["S1"][0] == 2

    table = {r.url: r for r in store.read_snapshot(spark, f"{root}/articles").collect()}
    assert set(table) == {"https://news.test/a/known", "https://news.test/a/fresh",
                          "https://news.test/a/other"}
    known = table["https://news.test/a/known"]
    # Last arrival wins, even without a teaser; identity stays with the stored row.
    assert (known.id, known.title, known.text, known.symbol) == (7, "Known story, new title",
                                                                 None, "S1")
    assert known.created_at == T
    new_ids = {table[u].id for u in table if u != "https://news.test/a/known"}
    assert min(new_ids) > 7 and len(new_ids) == 2
    fetched = spark.read.parquet(f"{root}/pages").collect()
    assert sorted((r.symbol, r.status) for r in fetched) == [("S1", 200), ("S2", 200), ("S3", 404)]


def test_lanes_split_one_host_and_fetch_each_request_once(spark):
    urls = [f"https://a.test/S{i}" for i in range(40)]

    def transport(url):
        return 200, url, None

    requests = _requests(spark, [("s", url.rsplit("/", 1)[1], url) for url in urls])
    rows = fetch_pages(requests, transport, max_delay_s=0.0, partitions=8,
                       lanes_per_host=4).collect()
    assert sorted(r.html for r in rows) == sorted(urls)
    assert 1 < len({r.page_id >> 32 for r in rows}) <= 4


def test_http_get_turns_a_failure_into_an_error_row():
    # A URL urllib refuses before any connection is made.
    status, body, error = http_get("not a url")
    assert status is None and body is None and error


def test_a_raising_transport_gives_error_rows(spark):
    def transport(url):
        if url.endswith("S2"):
            raise RuntimeError("socket closed")
        return 200, "ok", None

    requests = _requests(spark, [("s", "S1", "https://a.test/S1"), ("s", "S2", "https://a.test/S2")])
    rows = {r.symbol: (r.status, r.html, r.error)
            for r in fetch_pages(requests, transport, max_delay_s=0.0).collect()}
    assert rows == {"S1": (200, "ok", None), "S2": (None, None, "socket closed")}
