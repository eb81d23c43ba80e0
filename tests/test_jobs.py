"""The batch ingest job: table, quarantine and outcomes it writes, and a re-run."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from newsflow.operators import merge, metrics, tasks
from newsflow.plans import jobs
from newsflow.sources import store, tables

from conftest import bag, folder


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_consume_upsert_batch_outputs_and_rerun(spark, data_root, scale):
    path = folder(data_root, scale)
    log, stored = tables.task_log(spark, path), tables.article_store(spark, path)
    root = tempfile.mkdtemp(prefix="newsflow-test-")
    out = {k: os.path.join(root, k) for k in ("articles", "quarantine", "outcomes", "work")}
    got = jobs.consume_upsert_batch(log, stored, out["articles"], out["quarantine"],
                                    out["outcomes"], out["work"])
    expected = merge.upsert_articles(stored, tasks.accepted_arrivals(log))
    # created_at of new URLs is the insert time chosen by the job; compare the rest.
    cols = ["id", "title", "url", "text", "site_name", "scraped_at", "symbol"]
    assert bag(got.select(*cols).collect()) == bag(expected.select(*cols).collect())

    quarantine = spark.read.parquet(store.version_path(out["quarantine"], 0))
    assert bag(quarantine.collect()) == bag(tasks.rejected_tasks(log).collect())

    outcomes = jobs.read_outcomes(spark, out["outcomes"], out["articles"])
    consume = log.filter(F.col("queue") == tasks.CONSUME_QUEUE)
    assert outcomes.count() == consume.count()
    assert outcomes.select("task_seq").distinct().count() == consume.count()
    rejected_seqs = {r.seq for r in quarantine.select("seq").collect()}
    assert {r.task_seq for r in outcomes.filter(~F.col("ok")).collect()} == rejected_seqs

    again = jobs.consume_upsert_batch(log, stored, out["articles"], out["quarantine"],
                                      out["outcomes"], out["work"])
    assert store.complete_versions(spark, out["articles"]) == [0]
    assert store.complete_versions(spark, out["outcomes"]) == [0]
    assert bag(again.collect()) == bag(got.collect())


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_resumed_ingestion_takes_only_pending_messages(spark, data_root, scale):
    path = folder(data_root, scale)
    log, stored = tables.task_log(spark, path), tables.article_store(spark, path)
    earlier = tables.worker_outcomes(spark, path)
    root = tempfile.mkdtemp(prefix="newsflow-test-")
    where = [f"{root}/{k}" for k in ("articles", "quarantine", "outcomes", "work")]
    got = jobs.resume_ingest(log, stored, *where, earlier=earlier)
    handled = {r.task_seq for r in earlier.select("task_seq").collect()}
    pending = log.filter((F.col("queue") == tasks.CONSUME_QUEUE) & ~F.col("seq").isin(handled))
    expected = merge.upsert_articles(stored, tasks.accepted_arrivals(pending)).drop("created_at")
    assert 0 < pending.count() < log.count()
    assert bag(got.drop("created_at").collect()) == bag(expected.collect())

    outcomes = jobs.read_outcomes(spark, where[2], where[0])
    assert outcomes.columns == earlier.columns
    assert bag(outcomes.select("task_seq").collect()) == bag(pending.select("seq").collect())
    backlog = {r.queue: r for r in metrics.task_backlog(log, earlier.unionByName(outcomes)).collect()}
    assert backlog[tasks.CONSUME_QUEUE].pending == 0

    again = jobs.resume_ingest(log, stored, *where, earlier=earlier)
    assert bag(again.collect()) == bag(got.collect())
    assert jobs.read_outcomes(spark, where[2], where[0]).count() == outcomes.count()


def test_a_run_that_stopped_half_way_leaves_nothing_visible(spark, data_root, monkeypatch):
    path = folder(data_root, "sf0.001")
    log, stored = tables.task_log(spark, path), tables.article_store(spark, path)
    root = tempfile.mkdtemp(prefix="newsflow-test-")
    where = [f"{root}/{k}" for k in ("articles", "quarantine", "outcomes", "work")]
    with monkeypatch.context() as stopped:
        stopped.setattr(store, "write_snapshot", lambda *_, **__: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            jobs.consume_upsert_batch(log, stored, *where)
    assert jobs.read_outcomes(spark, where[2], where[0]).isEmpty()
    assert jobs.read_quarantine(spark, where[1], where[0]).isEmpty()
    jobs.consume_upsert_batch(log, stored, *where)
    consume = log.filter(F.col("queue") == tasks.CONSUME_QUEUE).count()
    assert jobs.read_outcomes(spark, where[2], where[0]).count() == consume


def test_failed_saves_are_recovered_once(spark, data_root):
    path = folder(data_root, "odd")
    log, stored = tables.task_log(spark, path), tables.article_store(spark, path)
    earlier = tables.worker_outcomes(spark, path)
    root = tempfile.mkdtemp(prefix="newsflow-test-")
    where = [f"{root}/{k}" for k in ("articles", "outcomes", "work")]
    got = jobs.recover_failed_saves(log, stored, *where, earlier=earlier)

    ok = {}
    for r in earlier.where(F.col("queue") == tasks.CONSUME_QUEUE).collect():
        ok[r.task_seq] = ok.get(r.task_seq, False) or r.ok
    messages = tasks.to_article_rows(log).select("seq", "url").collect()
    failed = {r.seq for r in messages if ok.get(r.seq) is False}
    saved = {}
    for r in messages:
        if ok.get(r.seq):
            saved[r.url] = max(r.seq, saved.get(r.url, 0))
    current = [r.seq for r in messages if r.seq in failed and saved.get(r.url, 0) < r.seq]
    assert 0 < len(current) < len(failed)
    arrivals = tasks.accepted_arrivals(log.where(F.col("seq").isin(current)))
    expected = merge.upsert_articles(stored, arrivals).drop("created_at")
    assert bag(got.drop("created_at").collect()) == bag(expected.collect())

    jobs.recover_failed_saves(log, stored, *where, earlier=earlier)
    outcomes = jobs.read_outcomes(spark, where[1], where[0]).collect()
    assert sorted(r.task_seq for r in outcomes) == sorted(failed) and all(r.ok for r in outcomes)
