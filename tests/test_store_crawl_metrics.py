"""Article store constraints, crawl planning rules, counters and extraction totals."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from newsflow import schemas
from newsflow.operators import crawl, metrics
from newsflow.plans import jobs
from newsflow.sources import store, tables

from conftest import bag, folder

T = dt.datetime(2026, 3, 1)


def test_roundtrip_keeps_rows(spark, data_root):
    arts = tables.article_store(spark, folder(data_root, "odd"))
    path = os.path.join(tempfile.mkdtemp(prefix="newsflow-test-"), "articles")
    back = jobs.articles_roundtrip(arts, path)
    assert bag(back.collect()) == bag(arts.collect())


@pytest.mark.parametrize("rows, problem", [
    ([(1, "t", "u", None, "yahoo", T, T, "S"), (2, "t", "u", None, "yahoo", T, T, "S")], "repeated url"),
    ([(1, "t", "u", None, "yahoo", T, T, "S"), (1, "t", "v", None, "yahoo", T, T, "S")], "repeated id"),
    ([(1, None, "u", None, "yahoo", T, T, "S")], "null title"),
])
def test_write_refused_on_violation(spark, rows, problem):
    schema = schemas.ARTICLES
    loose = type(schema)([type(f)(f.name, f.dataType, True) for f in schema.fields])
    df = spark.createDataFrame(rows, loose)
    path = os.path.join(tempfile.mkdtemp(prefix="newsflow-test-"), "articles")
    with pytest.raises(store.ConstraintViolation, match=problem):
        store.write_articles(df, path)
    assert not os.path.exists(path)


def _sites(spark, rows):
    full = [(pos, name, url, domains, "ul", "h3", "a", "p", None, enabled)
            for pos, name, url, domains, enabled in rows]
    return spark.createDataFrame(full, schemas.SITE_RULES)


def _stocks(spark, rows):
    return spark.createDataFrame(rows, schemas.WATCHLIST)


def test_template_filled_everywhere_and_first_rule_wins(spark):
    sites = _sites(spark, [
        (1, "yahoo", "https://a.test/&1", ["a.test"], False),
        (2, "yahoo", "https://news.example.com/&1?q=&1", ["news.example.com"], True),
        (3, "yahoo", "https://c.test/&1", None, True)])
    stocks = _stocks(spark, [("S1", "n", True), ("S1", "n", True), ("S2", "m", False)])
    plan = [(r.pos, r.page_url) for r in crawl.plan_crawl(stocks, sites).collect()]
    assert plan == [(2, "https://news.example.com/S1?q=S1")] * 2


def test_unknown_source_is_an_error(spark):
    sites = _sites(spark, [(1, "briefs", "https://b.test/&1", None, False)])
    stocks = _stocks(spark, [("S1", "n", True)])
    with pytest.raises(ValueError, match="briefs"):
        crawl.plan_crawl(stocks, sites, ["briefs"])
    assert [r.source for r in crawl.unknown_sources(sites, ["briefs", "Briefs"]).collect()] \
        == sorted(["briefs", "Briefs"], key=["briefs", "Briefs"].index)


def test_allow_list_is_exact(spark):
    sites = _sites(spark, [
        (1, "a", "https://Sub.a.test/&1", ["a.test", "sub.a.test"], True),
        (2, "b", "https://b.test/&1", [], True)])
    stocks = _stocks(spark, [(" s", "n", True)])
    got = {r.pos: (r.host, r.allowed) for r in crawl.filter_allowed_domains(stocks, sites).collect()}
    assert got == {1: ("Sub.a.test", False), 2: ("b.test", True)}


def test_counters(spark):
    rows = [(1, "task:consume", "Consumer0", True, T, 5), (2, "task:consume", "Consumer0", False,
                                                           T + dt.timedelta(hours=1), 7)]
    outcomes = spark.createDataFrame(rows, schemas.WORKER_OUTCOMES)
    r = metrics.ingest_stats(outcomes).collect()[0]
    assert (r.processed, r.successful, r.failed, r.total_ns) == (2, 1, 1, 12)
    hourly = metrics.worker_throughput_hourly(outcomes).collect()
    assert sorted((x.processed, x.failed) for x in hourly) == [(1, 0), (1, 1)]


def test_merge_into_snapshot_refuses_a_reused_id(spark):
    root = tempfile.mkdtemp(prefix="newsflow-test-")
    stored = spark.createDataFrame([(5, "t", "u", None, "yahoo", T, T, "S", 0)],
                                   schemas.STORED_ARTICLES)
    arrivals = spark.createDataFrame(
        [(5, "n", "v", None, "yahoo", "S", T, None)],
        "seq long, title string, url string, text string, site_name string, symbol string, "
        "scraped_at timestamp, published_at timestamp")
    store.write_snapshot(stored, f"{root}/articles", 0)
    with pytest.raises(store.ConstraintViolation, match="new id already stored"):
        jobs.merge_into_snapshot(stored, arrivals, f"{root}/articles", 1, f"{root}/stage")
    assert store.latest_version(spark, f"{root}/articles") == 0
    ok = arrivals.withColumn("seq", F.lit(6).cast("long"))
    jobs.merge_into_snapshot(stored, ok, f"{root}/articles", 1, f"{root}/stage")
    got = sorted((r.id, r.url, r.last_seq) for r in store.read_snapshot(spark, f"{root}/articles")
                 .collect())
    assert got == [(5, "u", 0), (6, "v", 6)]


def test_merge_into_snapshot_of_an_empty_batch_keeps_the_table(spark):
    root = tempfile.mkdtemp(prefix="newsflow-test-")
    stored = spark.createDataFrame([(5, "t", "u", None, "yahoo", T, T, "S", 3),
                                    (9, "v", "w", "x", "yahoo", T, T, "R", 0)],
                                   schemas.STORED_ARTICLES)
    arrivals = spark.createDataFrame(
        [], "seq long, title string, url string, text string, site_name string, symbol string, "
            "scraped_at timestamp, published_at timestamp")
    store.write_snapshot(stored, f"{root}/articles", 3)
    jobs.merge_into_snapshot(stored, arrivals, f"{root}/articles", 4, f"{root}/stage")
    back = store.read_snapshot(spark, f"{root}/articles", 4)
    assert bag(back.collect()) == bag(stored.collect())


def test_more_rules_than_symbols(spark):
    stocks = spark.createDataFrame([("A", "a", True), ("B", "b", False)], "symbol string, name string, enabled boolean")
    sites = spark.range(10_001).selectExpr(
        "cast(id as int) as pos", "concat('site', id) as name", "'https://x.example/&1' as url",
        "cast(null as array<string>) as allowed_domains", "true as enabled")
    built = crawl.build_urls(stocks, sites)
    assert built.count() == 10_001 and built.select("page_url").distinct().first()[0] == "https://x.example/A"
