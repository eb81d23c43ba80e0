"""Merge of arrivals into the article table, and what the merge did.

The article table is unique on the exact URL. A merge inserts URLs it has not
seen, with the smallest arrival ``seq`` as id, and overwrites title, text,
site_name, scraped_at and symbol of known URLs with the values of the arrival
with the largest ``seq`` — unconditionally, even when that arrival is older by
scrape time or has no text. ``id`` and ``created_at`` never change once set.

The merge is one aggregation by URL over the union of stored rows and
arrivals, so it needs no MERGE-capable table format. The mutable columns travel
as one struct keyed by the sequence number that set them (``last_seq``, kept in
the stored form), so all five come from the same arrival and the result does
not depend on how arrivals are split into batches, nor on a batch being
replayed. The partial aggregation before the shuffle folds a URL's repeats
map-side, so a story that arrives very often costs one row per task, not one
per arrival.

For a small batch merged into a table already unique on url,
:func:`fold_arrivals` and :func:`changes_of` give what the batch changes, one row
per URL, and :func:`with_changes` merges such changes into the table when it is
read. Together they give the same result, and writing moves the batch alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow import schemas

MUTABLE = ["title", "text", "site_name", "scraped_at", "symbol"]

# Arrivals per seq-range slice in the version history; bounds the rows one task
# sorts for a single URL however often that URL arrives.
HISTORY_SLICE = 1 << 20


def _stored_form(stored: DataFrame) -> DataFrame:
    if "last_seq" not in stored.columns:
        stored = stored.withColumn("last_seq", F.lit(0).cast("long"))
    return stored


def _arrival_form(arrivals: DataFrame) -> DataFrame:
    if "published_at" not in arrivals.columns:
        arrivals = arrivals.withColumn("published_at", F.lit(None).cast("timestamp"))
    return arrivals


def merge_summary(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """One row per URL of the merged table with everything the merge decided.

    Columns: url; stored (struct of the stored row, NULL for new URLs);
    arrivals (count), first_seq, last_arrival_seq, first_symbol of arrivals,
    newest_scraped_at over arrivals, any_text (an arrival had text),
    arrival_symbols (distinct arrival symbols); and the winning ``version``
    struct (k, title, text, site_name, scraped_at, symbol) with its
    ``created`` time for new URLs.
    """
    stored = _stored_form(stored)
    arrivals = _arrival_form(arrivals)
    null_long = F.lit(None).cast("long")
    s = stored.select(
        "url",
        F.struct(*schemas.ARTICLE_COLUMNS).alias("stored_row"),
        F.struct(F.col("last_seq").alias("k"), *MUTABLE).alias("version"),
        F.lit(None).cast("struct<seq:bigint,created:timestamp,symbol:string>").alias("first"),
        null_long.alias("seq"), F.lit(None).cast("timestamp").alias("a_scraped_at"),
        F.lit(None).cast("string").alias("a_symbol"), F.lit(None).cast("string").alias("a_text"))
    a = arrivals.select(
        "url",
        F.lit(None).cast(s.schema["stored_row"].dataType).alias("stored_row"),
        F.struct(F.col("seq").alias("k"), *MUTABLE).alias("version"),
        F.struct("seq", F.coalesce("published_at", "scraped_at").alias("created"), "symbol")
        .alias("first"),
        "seq", F.col("scraped_at").alias("a_scraped_at"), F.col("symbol").alias("a_symbol"),
        F.col("text").alias("a_text"))
    return s.unionByName(a).groupBy("url").agg(
        F.max("stored_row").alias("stored"),
        F.max_by("version", F.col("version.k")).alias("version"),
        F.min("first").alias("first"),
        F.count("seq").alias("arrivals"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_arrival_seq"),
        F.max("a_scraped_at").alias("newest_arrival_scraped_at"),
        F.max(F.col("a_text").isNotNull()).alias("any_text"),
        F.collect_set("a_symbol").alias("arrival_symbols"))


def merged_from_summary(summary: DataFrame) -> DataFrame:
    """The stored form of the merged table (eight columns plus last_seq)."""
    v = F.col("version")
    return summary.select(
        F.coalesce(F.col("stored.id"), F.col("first_seq")).alias("id"),
        v["title"].alias("title"), "url", v["text"].alias("text"),
        v["site_name"].alias("site_name"), v["scraped_at"].alias("scraped_at"),
        F.coalesce(F.col("stored.created_at"), F.col("first.created")).alias("created_at"),
        v["symbol"].alias("symbol"), v["k"].alias("last_seq"))


def upsert_stored(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge ``arrivals`` into ``stored``; keeps the ``last_seq`` column."""
    stored = _stored_form(stored)
    arrivals = _arrival_form(arrivals)
    null_long = F.lit(None).cast("long")
    s = stored.select(
        "url", F.col("id").alias("stored_id"), F.col("created_at").alias("stored_created"),
        F.struct(F.col("last_seq").alias("k"), *MUTABLE).alias("version"),
        null_long.alias("seq"),
        F.lit(None).cast("struct<seq:bigint,created:timestamp>").alias("first"))
    a = arrivals.select(
        "url", null_long.alias("stored_id"), F.lit(None).cast("timestamp").alias("stored_created"),
        F.struct(F.col("seq").alias("k"), *MUTABLE).alias("version"), "seq",
        F.struct("seq", F.coalesce("published_at", "scraped_at").alias("created")).alias("first"))
    g = s.unionByName(a).groupBy("url").agg(
        F.max("stored_id").alias("stored_id"), F.max("stored_created").alias("stored_created"),
        F.max_by("version", F.col("version.k")).alias("version"),
        F.min("first").alias("first"))
    v = F.col("version")
    return g.select(
        F.coalesce("stored_id", F.col("first.seq")).alias("id"), v["title"].alias("title"), "url",
        v["text"].alias("text"), v["site_name"].alias("site_name"),
        v["scraped_at"].alias("scraped_at"),
        F.coalesce("stored_created", F.col("first.created")).alias("created_at"),
        v["symbol"].alias("symbol"), v["k"].alias("last_seq"))


def fold_arrivals(arrivals: DataFrame) -> DataFrame:
    """Arrivals folded per URL: the winning ``version`` and the ``first`` arrival.

    ``version`` is struct(k, title, text, site_name, scraped_at, symbol) of the
    largest seq; ``first`` is struct(seq, created) of the smallest. Repeats of
    a URL fold map-side before the shuffle, which carries the batch only.
    """
    a = _arrival_form(arrivals)
    return a.groupBy("url").agg(
        F.max_by(F.struct(F.col("seq").alias("k"), *MUTABLE), "seq").alias("version"),
        F.min(F.struct("seq", F.coalesce("published_at", "scraped_at").alias("created")))
        .alias("first"))


def updated_in_place(stored: DataFrame, folded: DataFrame) -> DataFrame:
    """Every stored row, with the five mutable columns of URLs that have a newer arrival.

    ``stored`` must be unique on url. A left join with the folded arrivals
    overwrites a URL's mutable columns when its arrival is newer than the
    version it holds (``last_seq``); id and created_at stay.
    """
    stored = _stored_form(stored)
    joined = stored.join(folded.select("url", "version"), "url", "left")
    newer = F.coalesce(F.col("version.k") > F.col("last_seq"), F.lit(False))

    def pick(c):
        return F.when(newer, F.col(f"version.{c}")).otherwise(F.col(c)).alias(c)
    return joined.select(
        "id", pick("title"), "url", pick("text"), pick("site_name"), pick("scraped_at"),
        "created_at", pick("symbol"),
        F.when(newer, F.col("version.k")).otherwise(F.col("last_seq")).alias("last_seq"))


def folded_rows(folded: DataFrame) -> DataFrame:
    """Folded arrivals in stored form, as they would enter the table (id = first seq)."""
    v = F.col("version")
    return folded.select(
        F.col("first.seq").alias("id"), v["title"].alias("title"), "url", v["text"].alias("text"),
        v["site_name"].alias("site_name"), v["scraped_at"].alias("scraped_at"),
        F.col("first.created").alias("created_at"), v["symbol"].alias("symbol"),
        v["k"].alias("last_seq"))


def changes_of(stored: DataFrame, folded: DataFrame) -> DataFrame:
    """What folded arrivals change in ``stored``: rows of :data:`schemas.CHANGES`."""
    held = stored.select("url").join(folded.select("url"), "url", "left_semi").withColumn("held", F.lit(True))
    rows = folded_rows(folded).join(held, "url", "left")

    def if_new(c):
        return F.when(F.col("held").isNull(), F.col(c)).alias(c)
    return rows.select(*[if_new(c) if c in ("id", "created_at") else c for c in schemas.CHANGES.fieldNames()])


def with_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """``stored`` after all ``changes`` of later versions, in any order; keeps ``last_seq``.

    The changes are folded per URL. Stored rows stay where they are and take newer
    values through a left join; a URL that some change brought in is appended.
    """
    folded = changes.groupBy("url").agg(
        F.max("id").alias("id"), F.max("created_at").alias("created_at"),
        F.max_by(F.struct(F.col("last_seq").alias("k"), *MUTABLE), "last_seq").alias("version"))
    new = folded.filter(F.col("id").isNotNull()).select(
        "id", "url", "created_at", *[F.col(f"version.{c}").alias(c) for c in MUTABLE], F.col("version.k").alias("last_seq"))
    return updated_in_place(stored, folded).unionByName(new)


def upsert_articles(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The article table after merging ``arrivals``: the eight public columns."""
    return upsert_stored(stored, arrivals).select(*schemas.ARTICLE_COLUMNS)


def upsert_delta(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Per merged URL: inserted, updated or unchanged, and whether values changed."""
    sm = merge_summary(stored, arrivals)
    is_stored = F.col("stored").isNotNull()
    differs = F.lit(False)
    for c in MUTABLE:
        differs = differs | ~F.col(f"stored.{c}").eqNullSafe(F.col(f"version.{c}"))
    action = (F.when(~is_stored, "inserted").when(F.col("arrivals") > 0, "updated")
              .otherwise("unchanged"))
    return sm.select("url", action.alias("action"), "arrivals",
                     (~is_stored | differs).alias("changed"))


def symbol_reassignments(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Stories whose symbol moved because a later arrival listed them elsewhere."""
    sm = merge_summary(stored, arrivals).filter(F.col("arrivals") > 0)
    symbols = F.array_union(
        F.col("arrival_symbols"),
        F.when(F.col("stored").isNotNull(), F.array(F.col("stored.symbol")))
        .otherwise(F.array().cast("array<string>")))
    return (sm.select(
        "url",
        F.coalesce(F.col("stored.symbol"), F.col("first.symbol")).alias("first_symbol"),
        F.col("version.symbol").alias("final_symbol"),
        F.size(symbols).cast("long").alias("symbols"))
        .filter(F.col("symbols") > 1))


def late_overwrites(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """URLs whose final values come from an arrival older than another version."""
    sm = merge_summary(stored, arrivals).filter(F.col("arrivals") > 0)
    newest = F.greatest(F.col("newest_arrival_scraped_at"), F.col("stored.scraped_at"))
    return (sm.select("url", F.col("last_arrival_seq").alias("final_seq"),
                      F.col("version.scraped_at").alias("final_scraped_at"),
                      newest.alias("newest_scraped_at"))
            .filter(F.col("final_scraped_at") < F.col("newest_scraped_at")))


def text_lost_on_overwrite(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Stored teasers that the merge replaced with NULL."""
    sm = merge_summary(stored, arrivals)
    return (sm.filter(F.col("stored.text").isNotNull() & (F.col("arrivals") > 0)
                      & F.col("version.text").isNull())
            .select("url", F.col("stored.id").alias("id"), F.col("stored.text").alias("stored_text"),
                    F.col("last_arrival_seq").alias("last_seq"),
                    F.coalesce("any_text", F.lit(False)).alias("had_text_later")))


def symbol_count_changes(stored: DataFrame, merged: DataFrame) -> DataFrame:
    """Article counts per symbol before and after the merge, and the change."""
    before = stored.groupBy("symbol").agg(F.count(F.lit(1)).alias("before"))
    after = merged.groupBy("symbol").agg(F.count(F.lit(1)).alias("after"))
    zero = F.lit(0).cast("long")
    return (before.join(after, "symbol", "full_outer")
            .select("symbol", F.coalesce("before", zero).alias("before"),
                    F.coalesce("after", zero).alias("after"))
            .withColumn("delta", F.col("after") - F.col("before")))


def arrival_repeat_stats(arrivals: DataFrame) -> DataFrame:
    """Per envelope symbol: arrivals, distinct URLs, repeats and the busiest URL."""
    per_url = arrivals.groupBy("symbol", "url").agg(F.count(F.lit(1)).alias("n"))
    return (per_url.groupBy("symbol")
            .agg(F.sum("n").alias("arrivals"), F.count(F.lit(1)).alias("distinct_urls"),
                 F.max("n").alias("max_per_url"))
            .select("symbol", "arrivals", "distinct_urls",
                    (F.col("arrivals") - F.col("distinct_urls")).alias("repeats"), "max_per_url"))


def utc_date(ts) -> F.Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    days = F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int")
    return F.date_from_unix_date(days)


def daily_arrivals(arrivals: DataFrame) -> DataFrame:
    """Accepted arrivals, distinct stories and symbols per UTC scrape date."""
    return (arrivals.select(utc_date(F.col("scraped_at")).alias("day"), "url", "symbol")
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("arrivals"),
                 F.countDistinct("url").alias("distinct_urls"),
                 F.countDistinct("symbol").alias("symbols")))


def url_version_history(arrivals: DataFrame, slice_size: int = HISTORY_SLICE) -> DataFrame:
    """Every arrival numbered within its URL, with title and symbol change flags.

    Arrivals are windowed per (url, seq slice) rather than per url, and slice
    counts and last values are carried across slices by a second, much smaller
    window, so one URL's arrivals never have to fit in one task.
    """
    a = arrivals.select("seq", "url", "title", "symbol",
                        F.floor(F.col("seq") / F.lit(slice_size)).cast("long").alias("slice"))
    local = Window.partitionBy("url", "slice").orderBy("seq")
    whole = Window.partitionBy("url", "slice")
    a = a.select("*", F.row_number().over(local).alias("local_rn"),
                 F.lag("title").over(local).alias("local_prev_title"),
                 F.lag("symbol").over(local).alias("local_prev_symbol"),
                 F.count(F.lit(1)).over(whole).alias("n"),
                 F.max_by(F.struct("title", "symbol"), "seq").over(whole).alias("last"))
    # One row per slice, taken from the same windowed rows, so the arrivals are
    # computed once for both sides of the join below.
    across = Window.partitionBy("url").orderBy("slice")
    per_slice = a.filter(F.col("local_rn") == 1).select(
        "url", "slice",
        F.coalesce(F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("before"),
        F.sum("n").over(across.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("total"),
        F.lag("last").over(across).alias("prev_last"))
    a = a.drop("n", "last")
    j = a.join(per_slice, ["url", "slice"])
    version = (F.col("before") + F.col("local_rn")).cast("long")
    prev_title = F.when(F.col("local_rn") > 1, F.col("local_prev_title")).otherwise(
        F.col("prev_last.title"))
    prev_symbol = F.when(F.col("local_rn") > 1, F.col("local_prev_symbol")).otherwise(
        F.col("prev_last.symbol"))
    first = version == 1
    return j.select(
        "seq", "url", version.alias("version"), (version == F.col("total")).alias("is_last"),
        F.when(first, F.lit(False)).otherwise(~F.col("title").eqNullSafe(prev_title))
        .alias("title_changed"),
        F.when(first, F.lit(False)).otherwise(~F.col("symbol").eqNullSafe(prev_symbol))
        .alias("symbol_changed"))


STATE = ["title", "text", "site_name", "symbol"]


def article_history(stored: DataFrame, arrivals: DataFrame, slice_size: int = HISTORY_SLICE) -> DataFrame:
    """Every state each article has had: the table as of any message can be filtered from it.

    A state holds from message ``from_seq`` (NULL: from the start) until before
    ``to_seq`` (NULL: still). Arrivals that change none of title, text, site_name and
    symbol begin no state. As in :func:`url_version_history`, arrivals are compared
    within slices of the log, and the slices of a URL through one row each.
    """
    values = F.struct(*STATE).alias("values")
    # Stored rows come before every message, in a slice of their own.
    rows = stored.select("url", F.col("id").alias("stored_id"), F.lit(None).cast("long").alias("seq"),
                         F.lit(-1).cast("long").alias("slice"), values)
    rows = rows.unionByName(arrivals.select(
        "url", F.lit(None).cast("long").alias("stored_id"), "seq",
        F.floor(F.col("seq") / F.lit(slice_size)).cast("long").alias("slice"), values))

    local = Window.partitionBy("url", "slice").orderBy("seq")
    opening = F.row_number().over(local) == 1
    changed = (rows.select("*", opening.alias("opening"), F.lag("values").over(local).alias("previous"))
               .filter(F.col("opening") | ~F.col("values").eqNullSafe(F.col("previous")))
               .select("*", F.row_number().over(local).alias("number"), F.lead("seq").over(local).alias("next_seq"),
                       F.count(F.lit(1)).over(Window.partitionBy("url", "slice")).alias("changes"),
                       F.last("values").over(local.rowsBetween(0, Window.unboundedFollowing)).alias("closing"))
               .drop("previous"))

    # The first row of a slice begins a state only if it differs from the last of the slice before.
    across = Window.partitionBy("url").orderBy("slice")
    every = Window.partitionBy("url")
    before = F.lag("closing").over(across)
    slices = (changed.filter("opening")
              .select("url", "slice", "changes", "stored_id", "seq", "next_seq",
                      (before.isNull() | ~F.col("values").eqNullSafe(before)).alias("begins"))
              .withColumn("states", F.col("changes") - F.when(F.col("begins"), 0).otherwise(1))
              .select("url", "slice", "begins",
                      F.coalesce(F.max("stored_id").over(every), F.min("seq").over(every)).alias("id"),
                      (F.coalesce(F.sum("states").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                       - F.when(F.col("begins"), 0).otherwise(1)).alias("earlier"),
                      F.first(F.when(F.col("begins"), F.col("seq")).otherwise(F.col("next_seq")), ignorenulls=True)
                      .over(across.rowsBetween(1, Window.unboundedFollowing)).alias("next_slice_seq")))
    return (changed.join(slices, ["url", "slice"]).filter(~F.col("opening") | F.col("begins"))
            .select("url", (F.col("earlier") + F.col("number")).cast("long").alias("state"), "id",
                    F.col("seq").alias("from_seq"), F.coalesce("next_seq", "next_slice_seq").alias("to_seq"),
                    *[F.col(f"values.{c}").alias(c) for c in STATE]))


def as_of(history: DataFrame, seq: int) -> DataFrame:
    """The articles of :func:`article_history` as they stood after message ``seq``."""
    return (history.filter((F.col("from_seq").isNull() | (F.col("from_seq") <= seq))
                           & (F.col("to_seq").isNull() | (F.col("to_seq") > seq)))
            .select("id", "url", *STATE))


_URL_PARTS = r"^([A-Za-z][A-Za-z0-9+.\-]*://)([^/?#]*)([^?#]*)"


def normalized_url(url) -> F.Column:
    """Scheme and host lower-cased, query and fragment dropped, one trailing '/' removed."""
    has_authority = url.rlike(_URL_PARTS)
    scheme = F.lower(F.regexp_extract(url, _URL_PARTS, 1))
    host = F.lower(F.regexp_extract(url, _URL_PARTS, 2))
    path = F.when(has_authority, F.regexp_extract(url, _URL_PARTS, 3)).otherwise(
        F.regexp_extract(url, r"^([^?#]*)", 1))
    path = F.regexp_replace(path, r"/$", "")
    return F.when(has_authority, F.concat(scheme, host, path)).otherwise(path)


def url_variants(merged: DataFrame) -> DataFrame:
    """Stored URLs that probably name the same story, grouped by normalized URL."""
    return (merged.select(normalized_url(F.col("url")).alias("norm_url"), "url")
            .groupBy("norm_url")
            .agg(F.count(F.lit(1)).alias("variants"), F.sort_array(F.collect_list("url")).alias("urls"))
            .filter(F.col("variants") >= 2))
