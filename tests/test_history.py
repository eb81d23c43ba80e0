"""Article states over time, and tables kept as changes."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from newsflow import schemas
from newsflow.operators import merge, tasks
from newsflow.plans import jobs
from newsflow.sources import store, tables

from conftest import bag, folder


@pytest.mark.parametrize("slice_size", [2, 1 << 20])
def test_history_gives_the_table_as_of_any_message(spark, data_root, slice_size):
    path = folder(data_root, "odd")
    stored = tables.article_store(spark, path)
    made = tempfile.mkdtemp(prefix="newsflow-test-history-")
    tasks.accepted_arrivals(tables.task_log(spark, path)).write.parquet(f"{made}/arrivals")
    arrivals = spark.read.parquet(f"{made}/arrivals")
    # Few urls, so that each has many states; and every third message repeats the one before.
    busy = arrivals.withColumn("url", F.concat(F.lit("https://x.example/"), F.col("seq") % 5))
    for messages in (arrivals, busy.unionByName(busy.filter("seq % 3 = 0").withColumn("seq", F.col("seq") + 5))
                     .dropDuplicates(["seq"])):
        merge.article_history(stored, messages, slice_size).write.mode("overwrite").parquet(f"{made}/history")
        history = spark.read.parquet(f"{made}/history")
        rows = sorted(history.collect(), key=lambda r: (r.url, r.state))
        for a, b in zip(rows, rows[1:]):
            if a.url == b.url:
                assert b.state == a.state + 1 and a.to_seq == b.from_seq
                assert any(a[c] != b[c] for c in merge.STATE)
            else:
                assert b.state == 1 and a.to_seq is None
        seqs = sorted(r.seq for r in messages.select("seq").collect())
        for seq in (0, seqs[len(seqs) // 3], seqs[-1]):
            expected = merge.upsert_articles(stored, messages.filter(F.col("seq") <= seq))
            assert bag(merge.as_of(history, seq).collect()) == bag(expected.select("id", "url", *merge.STATE).collect())


def test_versions_of_changes_give_the_merged_table(spark, data_root):
    path = folder(data_root, "sf0.001")
    root = tempfile.mkdtemp(prefix="newsflow-test-changes-")
    stored, log = tables.article_store(spark, path), tables.task_log(spark, path)
    seqs = sorted(r.seq for r in log.select("seq").collect())
    middle = len(seqs) // 2
    cuts = [0, seqs[middle], seqs[middle + 20], seqs[-1]]
    for low, high in zip(cuts, cuts[1:]):
        part = log.filter((F.col("seq") > low) & (F.col("seq") <= high))
        jobs.resume_ingest(part, stored, f"{root}/articles", f"{root}/q", f"{root}/o", f"{root}/w")
    kept = [c for c in schemas.ARTICLE_COLUMNS if c != "created_at"]
    for version, high in enumerate(cuts[1:]):
        expected = merge.upsert_articles(stored, tasks.accepted_arrivals(log.filter(F.col("seq") <= high)))
        got = store.read_snapshot(spark, f"{root}/articles", version)
        assert bag(got.select(*kept).collect()) == bag(expected.select(*kept).collect())
    changes = spark.read.parquet(store.version_path(store.changes_root(f"{root}/articles"), 1))
    assert changes.count() <= 20
    with pytest.raises(ValueError):
        store.read_snapshot(spark, store.changes_root(f"{root}/articles") + "/none", 3)
