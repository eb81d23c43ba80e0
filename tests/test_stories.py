"""Related symbols, delivery audits, delays and deep feed pages against plain Python models."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from newsflow import schemas
from newsflow.functions.marks import maybe_in
from newsflow.functions.ranking import exact_percentiles
from newsflow.operators import metrics, query

DAY = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def test_rows_without_a_partner_are_dropped_before_the_shuffle(spark):
    rows = spark.range(20_000).select(F.col("id").cast("string").alias("url"), F.lit(1).alias("n"))
    wanted = rows.where("n = 1 and cast(url as int) % 1000 = 0").select("url")
    kept = maybe_in(rows, wanted, "url")
    assert kept.columns == rows.columns
    assert kept.join(wanted, "url").count() == 20 and kept.count() < 60


def test_percentiles_are_values_that_occur(spark):
    rng = random.Random(5)
    values = {"many": [rng.choice([-1, 1]) * rng.randrange(1 << rng.randrange(1, 60)) for _ in range(999)],
              "equal": [7] * 400, "one": [-(1 << 62)], "few": [5, -5, 0, 1 << 61], "hundred": list(range(100))}
    rows = spark.createDataFrame([(k, v) for k, vs in values.items() for v in vs], "k string, v long").repartition(4)
    got = {r.k: (r.p50, r.p95) for r in exact_percentiles(rows, "k", "v", {"p50": 50, "p95": 95}).collect()}
    rank = lambda vs, percent: sorted(vs)[-(-len(vs) * percent // 100) - 1]
    assert got == {k: (rank(vs, 50), rank(vs, 95)) for k, vs in values.items()}


def test_delivery_delays_by_day(spark):
    at = lambda minutes: DAY + dt.timedelta(minutes=minutes)
    arrivals = spark.createDataFrame([(1, at(0)), (2, at(10)), (3, at(20)), (4, at(0)), (5, at(0))], "seq long, scraped_at timestamp")
    # Message 6 has no scrape time.
    arrivals = arrivals.unionByName(spark.sql("select 6L as seq, timestamp_micros(-62135596800000000) as scraped_at"))
    outcomes = spark.createDataFrame(
        [(1, True, at(30)), (1, True, at(20)), (1, False, at(1)), (2, True, at(5)), (3, True, at(1500)),
         (4, False, at(7)), (6, True, at(8)), (9, True, at(9))], "task_seq long, ok boolean, finished_at timestamp")
    found = metrics.delivery_delay_daily(metrics.delivery_delays(arrivals, outcomes)).collect()
    minute = 60_000_000
    assert {r.day: tuple(r)[1:] for r in found} == {
        DAY.date(): (2, -5 * minute, 20 * minute, 20 * minute),
        DAY.date() + dt.timedelta(days=1): (1, 1480 * minute, 1480 * minute, 1480 * minute)}


def test_feed_rows_at_any_depth(spark):
    rng = random.Random(8)
    ids = sorted(rng.sample(range(1 << 24), 230))
    rows = [(i, f"t{i}", f"u{i}", rng.choice(["", "x", None]), "site", DAY, DAY, "HOT") for i in ids]
    rows += [(5 << 30, "t", "u", None, "site", DAY, DAY, "hot")]
    articles = spark.createDataFrame(rows, schemas.ARTICLES).repartition(3)
    pages = {page: query.feed_rows(articles, "HOT", page).orderBy("position").collect() for page in range(1, 7)}
    assert [r.id for page in pages.values() for r in page] == ids
    assert [r.position for page in pages.values() for r in page] == list(range(1, 231))
    assert {(r.total, r.last_page) for page in pages.values() for r in page} == {(230, 5)} and not pages[6]
    assert [r.id for r in query.feed_rows(articles, "HOT").orderBy("position").collect()] == ids[200:]
    assert all(r.text in ("x", None) for r in pages[1])
    for page in ((1 << 63) - 1, 1 << 58):
        assert query.feed_rows(articles, "HOT", page).count() == 0
        assert query.news_pages_all(articles, "symbol", "50", str(page)).count() == 0
