"""News by company name: the best articles, and what the search moves."""

from __future__ import annotations

import pytest

from newsflow.operators import search


@pytest.fixture
def no_small_tables(spark):
    """Spark takes no table for small enough to send to every task by itself."""
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    yield
    spark.conf.set(key, before)


def test_articles_are_not_shuffled_once_per_word(spark, no_small_tables, capsys):
    titles = ["Acme Steel opens a mill", "Steel is up", "Nothing new", "ACME, acme!"]
    articles = spark.createDataFrame([(i, t, None, "X") for i, t in enumerate(titles)],
                                     "id long, title string, text string, symbol string")
    names = search.company_names(spark.createDataFrame([("AC", "Acme Steel", True), ("NO", "Nobody", True)],
                                                       "symbol string, name string, enabled boolean"))
    found = search.company_news(articles, names, search.word_weights(articles, names))
    assert {(r.name, r.id) for r in found.collect()} == {("Acme Steel", 0), ("Acme Steel", 1), ("Acme Steel", 3)}
    found.explain()
    assert "BroadcastHashJoin [word#" in capsys.readouterr().out
