"""Seeding a queue, exporting articles as JSON, and rebuilding the table from the log."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from newsflow.operators import merge, metrics, query, tasks
from newsflow.plans import jobs
from newsflow.sources import tables

from conftest import bag, folder

EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def _micros_of(text: str) -> int:
    t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return (t - EPOCH) // dt.timedelta(microseconds=1)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_seed_only_an_idle_queue(spark, data_root, scale):
    path = folder(data_root, scale)
    stocks = tables.watchlist(spark, path)
    backlog = metrics.task_backlog(tables.task_log(spark, path), tables.worker_outcomes(spark, path))
    pending = {r.queue: r.pending for r in backlog.collect()}
    enabled = sorted(r.symbol for r in stocks.filter("enabled").collect())
    for task_type in ("scrape", "refresh"):
        rows = tasks.seed_tasks(stocks, backlog, task_type, "yahoo").collect()
        if pending.get(f"task:{task_type}", 0) > 0:
            assert rows == []
            continue
        assert sorted(r.symbol for r in rows) == enabled
        for r in rows:
            doc = json.loads(r.payload)
            assert (r.queue, r.source) == (f"task:{task_type}", "yahoo")
            assert doc["type"] == task_type
            assert doc["params"] == {"symbol": r.symbol, "source": "yahoo"}
            assert _micros_of(doc["created_at"]) > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_export_parses_back_to_the_rows(spark, data_root, scale):
    articles = tables.article_store(spark, folder(data_root, scale))
    times = articles.select("id", "title", "url", "text", "site_name", "symbol",
                            F.unix_micros("scraped_at").alias("scraped_at"),
                            F.unix_micros("created_at").alias("created_at"))
    rows = {r.id: r.asDict() for r in times.collect()}
    docs = query.export_articles(articles).collect()
    assert len(docs) == len(rows)
    for d in docs:
        doc, row = json.loads(d.json), rows[d.id]
        assert doc["id"] == row["id"] == d.id
        for c in ("title", "url", "site_name", "symbol"):
            assert doc[c] == row[c]
        assert _micros_of(doc["scraped_at"]) == row["scraped_at"]
        assert _micros_of(doc["created_at"]) == row["created_at"]
        if row["text"] in (None, ""):
            assert "text" not in doc
        else:
            assert doc["text"] == row["text"]


def test_rebuild_from_log_alone(spark, data_root):
    log = tables.task_log(spark, folder(data_root, "odd"))
    root = tempfile.mkdtemp(prefix="newsflow-test-")
    got = jobs.rebuild_articles_from_log(
        log, *[os.path.join(root, k) for k in ("articles", "quarantine", "outcomes", "work")])
    empty = jobs.empty_table(spark)
    expected = merge.upsert_articles(empty, tasks.accepted_arrivals(log))
    cols = ["id", "title", "url", "text", "site_name", "symbol"]
    assert bag(got.select(*cols, F.unix_micros("scraped_at")).collect()) == bag(
        expected.select(*cols, F.unix_micros("scraped_at")).collect())
    assert got.filter(F.col("created_at").isNull()).count() == 0
    first_seq = (tasks.accepted_arrivals(log).groupBy("url").agg(F.min("seq").alias("id")))
    assert bag(got.select("url", "id").collect()) == bag(first_seq.collect())
