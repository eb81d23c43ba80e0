"""The merge: hand-written cases, a row-by-row fold, and batch-split laws."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsflow import schemas
from newsflow.operators import merge, tasks
from newsflow.sources import tables

from conftest import bag, folder

T0 = dt.datetime(2026, 3, 1, 10, 0)
ARRIVALS = "seq long, title string, url string, text string, site_name string, symbol string, " \
           "scraped_at timestamp, published_at timestamp"


def h(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def art(id_, title, url, text, symbol, scraped, created):
    """A stored article row in table column order."""
    return (id_, title, url, text, "yahoo", scraped, created, symbol)


def test_fixture_case(spark):
    arrivals = spark.createDataFrame([
        (1, "old", "u", "body", "yahoo", "S1", h(0), h(60)),
        (2, "new", "u", None, "yahoo", "S2", h(-60), h(61)),
        (3, "other", "u?x=1", "body", "yahoo", "S1", h(0), h(62)),
    ], ARRIVALS)
    empty = spark.createDataFrame([], schemas.ARTICLES)
    got = {r.url: r for r in merge.upsert_articles(empty, arrivals).collect()}
    assert set(got) == {"u", "u?x=1"}
    u = got["u"]
    assert (u.id, u.title, u.text, u.symbol, u.scraped_at, u.created_at) == (
        1, "new", None, "S2", h(-60), h(60))
    assert got["u?x=1"].id == 3


def fold(stored_rows, arrival_rows):
    """The merge applied one arrival at a time, in seq order."""
    table = {r["url"]: dict(r) for r in stored_rows}
    for a in sorted(arrival_rows, key=lambda a: a["seq"]):
        if a["url"] in table:
            row = table[a["url"]]
        else:
            row = table[a["url"]] = {"id": a["seq"], "url": a["url"],
                                     "created_at": a["published_at"] or a["scraped_at"]}
        for c in merge.MUTABLE:
            row[c] = a[c]
    return [tuple(r[c] for c in schemas.ARTICLE_COLUMNS) for r in table.values()]


def test_matches_row_by_row_fold_on_tables(spark, data_root):
    for scale in ("sf0.001", "odd"):
        path = folder(data_root, scale)
        stored = tables.article_store(spark, path)
        arrivals = tasks.accepted_arrivals(tables.task_log(spark, path)).withColumn(
            "scraped_at", F.unix_micros("scraped_at")).withColumn(
            "published_at", F.unix_micros("published_at"))
        stored_rows = [r.asDict() for r in stored.select(
            *[F.unix_micros(c).alias(c) if c in ("scraped_at", "created_at") else c
              for c in schemas.ARTICLE_COLUMNS]).collect()]
        expected = fold(stored_rows, [r.asDict() for r in arrivals.collect()])
        merged = merge.upsert_articles(stored, tasks.accepted_arrivals(tables.task_log(spark, path)))
        got = merged.select(*[F.unix_micros(c).alias(c) if c in ("scraped_at", "created_at") else c
                              for c in schemas.ARTICLE_COLUMNS]).collect()
        assert bag(got) == bag(expected), scale


URLS = st.sampled_from(["u1", "u2", "U1", "u1/", "u3?x=1", ""])
ARRIVAL = st.tuples(URLS, st.sampled_from(["t", "T", ""]), st.sampled_from([None, "x", "y"]),
                    st.sampled_from(["S1", "S2", "s1"]), st.integers(-5, 5))


@settings(max_examples=12, deadline=None)
@given(st.lists(ARRIVAL, min_size=1, max_size=12, unique_by=lambda a: a), st.integers(1, 4),
       st.booleans())
def test_batch_split_and_replay_do_not_matter(spark, arrivals, cut, replay):
    rows = [(i + 1, title, url, text, "yahoo", symbol, h(m), h(i)) for i, (url, title, text, symbol, m)
            in enumerate(arrivals)]
    df = spark.createDataFrame(rows, ARRIVALS)
    stored = spark.createDataFrame([art(100, "s", "u2", "keep", "S9", h(0), h(-1))],
                                   schemas.ARTICLES)
    at_once = merge.upsert_stored(stored, df)
    k = min(cut, len(rows))
    first = merge.upsert_stored(stored, df.filter(F.col("seq") <= k))
    if replay:
        first = merge.upsert_stored(first, df.filter(F.col("seq") <= k))
    split = merge.upsert_stored(first, df.filter(F.col("seq") > k))
    if replay:
        split = merge.upsert_stored(split, df.filter(F.col("seq") <= k))
    assert bag(split.collect()) == bag(at_once.collect())


def test_history_slices_agree_with_one_window(spark, data_root):
    arrivals = tasks.accepted_arrivals(tables.task_log(spark, folder(data_root, "sf0.01")))
    whole = merge.url_version_history(arrivals, slice_size=1 << 40)
    sliced = merge.url_version_history(arrivals, slice_size=7)
    assert bag(sliced.collect()) == bag(whole.collect())


def test_delta_and_reassignments(spark):
    stored = spark.createDataFrame([
        art(10, "a", "u1", "txt", "S1", h(0), h(0)),
        art(11, "b", "u2", "txt", "S1", h(0), h(0)),
        art(12, "c", "u3", None, "S1", h(0), h(0))], schemas.ARTICLES)
    arrivals = spark.createDataFrame([
        (1, "a", "u1", "txt", "yahoo", "S1", h(0), None),
        (2, "b2", "u2", None, "yahoo", "S2", h(-5), None),
        (3, "n", "u4", "x", "yahoo", "S1", h(0), None)], ARRIVALS)
    delta = {r.url: (r.action, r.arrivals, r.changed)
             for r in merge.upsert_delta(stored, arrivals).collect()}
    assert delta == {"u1": ("updated", 1, False), "u2": ("updated", 1, True),
                     "u3": ("unchanged", 0, False), "u4": ("inserted", 1, True)}
    moved = {r.url: (r.first_symbol, r.final_symbol, r.symbols)
             for r in merge.symbol_reassignments(stored, arrivals).collect()}
    assert moved == {"u2": ("S1", "S2", 2)}
    lost = [(r.url, r.stored_text, r.last_seq, r.had_text_later)
            for r in merge.text_lost_on_overwrite(stored, arrivals).collect()]
    assert lost == [("u2", "txt", 2, False)]
    late = [(r.url, r.final_seq) for r in merge.late_overwrites(stored, arrivals).collect()]
    assert late == [("u2", 2)]
    counts = {r.symbol: (r.before, r.after, r.delta) for r in merge.symbol_count_changes(
        stored, merge.upsert_articles(stored, arrivals)).collect()}
    assert counts == {"S1": (3, 3, 0), "S2": (0, 1, 1)}


def test_url_variants(spark):
    merged = spark.createDataFrame([
        art(1, "t", "https://X.test/a/", None, "S", h(0), h(0)),
        art(2, "t", "https://x.test/a?y=1#f", None, "S", h(0), h(0)),
        art(3, "t", "https://x.test/A", None, "S", h(0), h(0)),
        art(4, "t", "https://x.test/", None, "S", h(0), h(0)),
        art(5, "t", "https://x.test", None, "S", h(0), h(0))], schemas.ARTICLES)
    got = {r.norm_url: (r.variants, list(r.urls)) for r in merge.url_variants(merged).collect()}
    assert got == {"https://x.test/a": (2, ["https://X.test/a/", "https://x.test/a?y=1#f"]),
                   "https://x.test": (2, ["https://x.test", "https://x.test/"])}


def _in_place(stored, arrivals):
    return merge.with_changes(stored, merge.changes_of(stored, merge.fold_arrivals(arrivals)))


def test_in_place_merge_equals_full_merge_on_tables(spark, data_root):
    for scale in ("sf0.01", "odd"):
        path = folder(data_root, scale)
        stored = tables.article_store(spark, path)
        arrivals = tasks.accepted_arrivals(tables.task_log(spark, path))
        expected = bag(merge.upsert_stored(stored, arrivals).collect())
        assert bag(_in_place(stored, arrivals).collect()) == expected, scale
        # Three batches, each merged into the result of the one before.
        step = stored
        for lo, hi in ((0, 200), (200, 2000), (2000, 1 << 62)):
            part = arrivals.filter((F.col("seq") > lo) & (F.col("seq") <= hi))
            step = _in_place(step, part)
        assert bag(step.collect()) == expected, scale


@settings(max_examples=10, deadline=None)
@given(st.lists(ARRIVAL, min_size=1, max_size=12, unique_by=lambda a: a), st.integers(1, 4),
       st.booleans())
def test_in_place_merge_split_and_replay_do_not_matter(spark, arrivals, cut, replay):
    rows = [(i + 1, title, url, text, "yahoo", symbol, h(m), h(i)) for i, (url, title, text, symbol, m)
            in enumerate(arrivals)]
    df = spark.createDataFrame(rows, ARRIVALS)
    stored = merge.upsert_stored(spark.createDataFrame(
        [art(100, "s", "u2", "keep", "S9", h(0), h(-1))], schemas.ARTICLES), df.limit(0))
    at_once = merge.upsert_stored(stored, df)
    k = min(cut, len(rows))
    first = _in_place(stored, df.filter(F.col("seq") <= k))
    if replay:
        first = _in_place(first, df.filter(F.col("seq") <= k))
    split = _in_place(first, df.filter(F.col("seq") > k))
    if replay:
        split = _in_place(split, df.filter(F.col("seq") <= k))
    assert bag(split.collect()) == bag(at_once.collect())
