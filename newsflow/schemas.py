"""Fixed schemas of the tables the engine reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, B, TS = T.StringType(), T.LongType(), T.IntegerType(), T.BooleanType(), T.TimestampType()


def _struct(*fields: tuple) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields])


SITE_RULES = _struct(
    ("pos", I, False), ("name", S, False), ("url", S, False),
    ("allowed_domains", T.ArrayType(S), True), ("container_path", S, False),
    ("title_path", S, False), ("link_path", S, False), ("text_path", S, False),
    ("image_path", S, True), ("enabled", B, False))

WATCHLIST = _struct(("symbol", S, False), ("name", S, False), ("enabled", B, False))

LISTING_PAGES = _struct(
    ("page_id", L, False), ("source", S, False), ("symbol", S, False), ("page_url", S, False),
    ("status", I, True), ("error", S, True), ("fetched_at", TS, False), ("html", S, True))

TASK_LOG = _struct(("seq", L, False), ("queue", S, False), ("payload", S, False))

# The article table: eight public columns; only ``text`` may be NULL.
ARTICLE_COLUMNS = ["id", "title", "url", "text", "site_name", "scraped_at", "created_at", "symbol"]
ARTICLES = _struct(
    ("id", L, False), ("title", S, False), ("url", S, False), ("text", S, True),
    ("site_name", S, False), ("scraped_at", TS, False), ("created_at", TS, False),
    ("symbol", S, False))

# The stored form adds ``last_seq``: the task-log position of the arrival that
# set the mutable columns (0 for rows no arrival has touched). It makes the
# merge order-independent under replay and is dropped from every result.
STORED_ARTICLES = T.StructType(ARTICLES.fields + [T.StructField("last_seq", L, False)])

# A changed article: the columns that arrivals set. New articles also have id and
# created_at; where these are NULL, the stored ones stay.
CHANGES = T.StructType([T.StructField(f.name, f.dataType) for f in STORED_ARTICLES.fields])

WORKER_OUTCOMES = _struct(
    ("task_seq", L, False), ("queue", S, False), ("worker", S, False), ("ok", B, False),
    ("finished_at", TS, False), ("duration_ns", L, True))

QUARANTINE = _struct(("seq", L, False), ("queue", S, False), ("payload", S, False), ("reject_reason", S, False))

TABLES = {
    "site_rules": SITE_RULES,
    "watchlist": WATCHLIST,
    "listing_pages": LISTING_PAGES,
    "task_log": TASK_LOG,
    "article_store": ARTICLES,
    "worker_outcomes": WORKER_OUTCOMES,
    "article_archive": ARTICLES,
}

# Columns returned by the decoder, one row per message.
DECODED = _struct(
    ("seq", L, False), ("queue", S, False), ("reject_reason", S, True), ("symbol", S, True),
    ("source", S, True), ("title", S, True), ("url", S, True), ("text", S, True),
    ("site_name", S, True), ("scraped_at", TS, True))

# Rows the merge consumes: accepted consume-queue messages in arrival order.
ARRIVAL_COLUMNS = ["seq", "title", "url", "text", "site_name", "symbol", "scraped_at"]

# One matched story item of a listing page, before incomplete items are dropped.
PAGE_ITEMS = _struct(
    ("page_id", L, False), ("item_pos", I, False), ("title", S, False), ("href", S, False),
    ("url", S, False), ("text", S, False))

# Per-page counts of the extraction.
PAGE_YIELD = _struct(
    ("page_id", L, False), ("containers", L, False), ("matched", L, False), ("extracted", L, False))
