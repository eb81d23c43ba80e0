"""The command-line runner: listing, running one query, refusing to overwrite."""

from __future__ import annotations

import os
import tempfile

import pytest

from newsflow.__main__ import available, main
from newsflow.plans import runs

from conftest import bag, folder


def test_list_names_every_query(capsys):
    assert main(["--list"]) == 0
    names = {line.split("\t")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"news_by_symbol", "upsert_articles", "decode_tasks", "plan_crawl"} <= names
    assert "latest_news_for_busiest_symbol" in available()


def test_runs_a_query_and_keeps_existing_output(spark, data_root):
    path = folder(data_root, "sf0.001")
    out = os.path.join(tempfile.mkdtemp(prefix="newsflow-test-"), "counts")
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    assert main(["counts_all_symbols", path, out]) == 0
    # The running session is used as it is configured.
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions
    written = spark.read.parquet(out)
    assert bag(written.collect()) == bag(runs.counts_all_symbols(spark, path).collect())
    with pytest.raises(Exception, match="already exists"):
        main(["counts_all_symbols", path, out])
    assert bag(spark.read.parquet(out).collect()) == bag(written.collect())


def test_unknown_query_is_an_error():
    with pytest.raises(SystemExit):
        main(["no_such_query", "a", "b"])
