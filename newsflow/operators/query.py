"""Lookups, counts and paged feeds over the article table.

Equality filters on ``id``, ``url``, ``symbol`` and ``site_name`` reach the
Parquet scan as pushed filters, and the stored layout (sorted by symbol and id,
with a bloom filter on url) lets the scan skip row groups. Counts for all keys
at once aggregate partially before the shuffle, so a hot symbol costs one row
per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsflow import schemas
from newsflow.functions.paging import DEFAULT_LIMIT, INT64_MAX, MAX_LIMIT, page_params
from newsflow.functions.ranking import rows_in_positions
from newsflow.functions.timefmt import JSON_TIME_OPTIONS

FEED_FIELDS = ["id", "title", "url", "text", "site_name", "symbol", "scraped_at", "created_at"]


def _public(articles: DataFrame) -> DataFrame:
    return articles.select(*schemas.ARTICLE_COLUMNS)


def article_by_id(articles: DataFrame, article_id: int) -> DataFrame:
    """The article with this id; no row when there is none."""
    return _public(articles).filter(F.col("id") == F.lit(article_id).cast("long"))


def article_by_url(articles: DataFrame, url: str) -> DataFrame:
    """The article whose URL equals ``url`` byte for byte; no row when absent."""
    return _public(articles).filter(F.col("url") == F.lit(url))


def articles_by_symbol(articles: DataFrame, symbol: str) -> DataFrame:
    """All articles of one symbol, compared exactly (case and spaces count)."""
    return _public(articles).filter(F.col("symbol") == F.lit(symbol))


def articles_by_site(articles: DataFrame, site: str) -> DataFrame:
    """All articles of one site name, compared exactly."""
    return _public(articles).filter(F.col("site_name") == F.lit(site))


def count_by(articles: DataFrame, column: str, value: str, label: str) -> DataFrame:
    """One row: the parameter and the number of articles whose ``column`` equals it."""
    matching = articles.filter(F.col(column) == F.lit(value))
    return matching.agg(F.count(F.lit(1)).alias("articles")).select(
        F.lit(value).alias(label), "articles")


def count_by_symbol(articles: DataFrame, symbol: str) -> DataFrame:
    return count_by(articles, "symbol", symbol, "symbol")


def count_by_site(articles: DataFrame, site: str) -> DataFrame:
    return count_by(articles, "site_name", site, "site")


def _ceil_div(total, per_page: int):
    return F.floor((total + F.lit(per_page - 1)) / F.lit(per_page)).cast("long")


def counts_all_symbols(articles: DataFrame, per_page: int = DEFAULT_LIMIT) -> DataFrame:
    """Per symbol: articles, the last feed page at ``per_page`` and the newest id."""
    return (articles.groupBy("symbol")
            .agg(F.count(F.lit(1)).alias("articles"), F.max("id").alias("newest_id"))
            .select("symbol", "articles", _ceil_div(F.col("articles"), per_page).alias("last_page"),
                    "newest_id"))


def counts_all_sites(articles: DataFrame) -> DataFrame:
    """Per site name: articles, distinct symbols and articles with a teaser."""
    has_text = F.col("text").isNotNull() & (F.col("text") != "")
    return articles.groupBy("site_name").agg(
        F.count(F.lit(1)).alias("articles"),
        F.countDistinct("symbol").alias("symbols"),
        F.count_if(has_text).alias("with_text"))


def _feed_struct():
    return F.struct(*[F.nullif(F.col("text"), F.lit("")).alias("text") if c == "text" else F.col(c)
                      for c in FEED_FIELDS])


def news_page(articles: DataFrame, column: str, value: str, limit: str | None = None,
              page: str | None = None) -> DataFrame:
    """One feed page for ``column == value``, ordered by id, with its metadata.

    One row: total, per_page, current_page, last_page and ``data``, the rows of
    the requested page. Total and rows come from the same scan of the same
    files. A page past the end has empty data and still reports the total.
    """
    p = page_params(limit, page)
    matching = articles.filter(F.col(column) == F.lit(value))
    total = matching.count()
    if p.first > total:
        rows = matching.limit(0)
    else:
        feed = matching.select(*FEED_FIELDS, F.col(column).alias("feed_key"))
        rows = rows_in_positions(feed, "feed_key", p.first, p.last)
    last_page = -(-total // p.limit)
    data = rows.agg(F.sort_array(F.collect_list(_feed_struct())).alias("data"))
    return data.select(
        F.lit(total).cast("long").alias("total"), F.lit(p.limit).cast("int").alias("per_page"),
        F.lit(p.page).cast("long").alias("current_page"),
        F.lit(last_page).cast("long").alias("last_page"), "data")


def news_by_symbol(articles: DataFrame, symbol: str, limit: str | None = None,
                   page: str | None = None) -> DataFrame:
    return news_page(articles, "symbol", symbol, limit, page)


def news_by_site(articles: DataFrame, site: str, limit: str | None = None,
                 page: str | None = None) -> DataFrame:
    return news_page(articles, "site_name", site, limit, page)


def news_pages_all(articles: DataFrame, column: str, limit: str | None = None,
                   page: str | None = None) -> DataFrame:
    """The same feed page for every value of ``column`` in one job.

    One row per article on the page: the key, its 1-based position on the page,
    id, the key's total and last page. However deep the page and however long the
    feed of a key, only rows near the page are sorted.
    """
    p = page_params(limit, page)
    rows = rows_in_positions(articles.select(column, "id"), column, p.first, p.last)
    return rows.select(
        column, (F.col("position") - F.lit(min(p.first - 1, INT64_MAX))).cast("int").alias("position"), "id", "total",
        _ceil_div(F.col("total"), p.limit).alias("last_page"))


def feed_rows(articles: DataFrame, symbol: str, page: int | None = None, per_page: int = MAX_LIMIT) -> DataFrame:
    """The articles on one page of a symbol's feed, one row each, however deep the page is.

    ``page`` defaults to nine tenths of the way to the last one. Adds position (in
    the whole feed), total and last_page. A page past the end has no rows.
    """
    feed = articles.select(*schemas.ARTICLE_COLUMNS).where(F.col("symbol") == F.lit(symbol))
    if page is None:
        page = max(1, -(-9 * -(-feed.count() // per_page) // 10))
    rows = rows_in_positions(feed, "symbol", (page - 1) * per_page + 1, page * per_page)
    columns = [F.nullif("text", F.lit("")).alias("text") if c == "text" else c for c in schemas.ARTICLE_COLUMNS]
    return rows.select("position", *columns, "total", _ceil_div(F.col("total"), per_page).alias("last_page"))


def recent_articles_per_symbol(articles: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` newest articles (largest ids) of every symbol, ranked from 1."""
    w = Window.partitionBy("symbol").orderBy(F.col("id").desc())
    return (articles.select("symbol", "id", "title", "url", F.row_number().over(w).alias("rank"))
            .filter(F.col("rank") <= k)
            .select("symbol", F.col("rank").cast("int").alias("rank"), "id", "title", "url"))


def first_pages(articles: DataFrame, symbols: DataFrame, per_page: int = DEFAULT_LIMIT) -> DataFrame:
    """First feed page of every symbol in ``symbols`` (one column ``symbol``).

    Columns: symbol, total, per_page, last_page and ids, the ``per_page``
    smallest ids ascending. Symbols with no article get total 0 and no ids.
    """
    w = Window.partitionBy("symbol").orderBy("id")
    top = (articles.select("symbol", "id", F.row_number().over(w).alias("rn"))
           .filter(F.col("rn") <= per_page)
           .groupBy("symbol").agg(F.sort_array(F.collect_list("id")).alias("ids")))
    totals = articles.groupBy("symbol").agg(F.count(F.lit(1)).alias("total"))
    zero = F.lit(0).cast("long")
    return (symbols.join(totals, "symbol", "left").join(top, "symbol", "left")
            .select("symbol", F.coalesce("total", zero).alias("total"),
                    F.lit(per_page).cast("int").alias("per_page"),
                    _ceil_div(F.coalesce("total", zero), per_page).alias("last_page"),
                    F.coalesce("ids", F.array().cast("array<bigint>")).alias("ids")))


def export_articles(articles: DataFrame) -> DataFrame:
    """One JSON document per article; ``text`` omitted when NULL or empty.

    Times are RFC 3339 in UTC with six fraction digits, so parsing them gives
    back the stored microsecond.
    """
    doc = F.struct("id", "title", "url", F.nullif(F.col("text"), F.lit("")).alias("text"),
                   "site_name", "symbol", "scraped_at", "created_at")
    return articles.select("id", F.to_json(doc, JSON_TIME_OPTIONS).alias("json"))


# Reference SQL (DuckDB) over the input tables, for checking the operators above.
# Parameters are the values the query runners pick: the smallest id and its URL,
# the most frequent symbol or site name (ties to the smaller value), 'yahoo'.
_BUSIEST_SYMBOL = ("(SELECT symbol FROM article_store GROUP BY symbol "
                   "ORDER BY count(*) DESC, symbol LIMIT 1)")
_BUSIEST_SITE = ("(SELECT site_name FROM article_store GROUP BY site_name "
                 "ORDER BY count(*) DESC, site_name LIMIT 1)")

ARTICLE_BY_ID_SQL = "SELECT * FROM article_store WHERE id = (SELECT min(id) FROM article_store)"
ARTICLE_BY_URL_SQL = """
SELECT * FROM article_store
WHERE url = (SELECT url FROM article_store ORDER BY id LIMIT 1)
"""
ARTICLES_BY_SYMBOL_SQL = f"SELECT * FROM article_store WHERE symbol = {_BUSIEST_SYMBOL}"
ARTICLES_BY_SITE_SQL = "SELECT * FROM article_store WHERE site_name = 'yahoo'"
COUNT_BY_SYMBOL_SQL = f"""
SELECT {_BUSIEST_SYMBOL} AS symbol, count(*) AS articles
FROM article_store WHERE symbol = {_BUSIEST_SYMBOL}
"""
COUNT_BY_SITE_SQL = """
SELECT 'yahoo' AS site, count(*) AS articles FROM article_store WHERE site_name = 'yahoo'
"""
COUNTS_ALL_SYMBOLS_SQL = """
SELECT symbol, count(*) AS articles, CAST((count(*) + 9) // 10 AS BIGINT) AS last_page,
       max(id) AS newest_id
FROM article_store GROUP BY symbol
"""
COUNTS_ALL_SITES_SQL = """
SELECT site_name, count(*) AS articles, count(DISTINCT symbol) AS symbols,
       count(*) FILTER (WHERE text IS NOT NULL AND text <> '') AS with_text
FROM article_store GROUP BY site_name
"""


def _pages_all_sql(key: str) -> str:
    return f"""
SELECT {key}, CAST(rn AS INTEGER) AS position, id, total, CAST((total + 9) // 10 AS BIGINT) AS last_page
FROM (SELECT {key}, id, row_number() OVER (PARTITION BY {key} ORDER BY id) AS rn,
             count(*) OVER (PARTITION BY {key}) AS total
      FROM article_store)
WHERE rn BETWEEN 1 AND 10
"""


NEWS_PAGES_ALL_SYMBOLS_SQL = _pages_all_sql("symbol")
NEWS_PAGES_ALL_SITES_SQL = _pages_all_sql("site_name")


def _news_page_sql(key: str, value_sql: str) -> str:
    return f"""
WITH m AS (SELECT * FROM article_store WHERE {key} = {value_sql}),
page AS (SELECT * FROM m ORDER BY id LIMIT 10)
SELECT (SELECT count(*) FROM m) AS total, CAST(10 AS INTEGER) AS per_page,
       CAST(1 AS BIGINT) AS current_page,
       CAST(((SELECT count(*) FROM m) + 9) // 10 AS BIGINT) AS last_page,
       coalesce((SELECT list({{'id': id, 'title': title, 'url': url, 'text': nullif(text, ''),
                               'site_name': site_name, 'symbol': symbol,
                               'scraped_at': scraped_at, 'created_at': created_at}} ORDER BY id)
                 FROM page), []) AS data
"""


NEWS_BY_SYMBOL_SQL = _news_page_sql("symbol", _BUSIEST_SYMBOL)
NEWS_BY_SITE_SQL = _news_page_sql("site_name", _BUSIEST_SITE)

RECENT_ARTICLES_PER_SYMBOL_SQL = """
SELECT symbol, CAST(rank AS INTEGER) AS rank, id, title, url
FROM (SELECT symbol, id, title, url,
             row_number() OVER (PARTITION BY symbol ORDER BY id DESC) AS rank
      FROM article_store)
WHERE rank <= 5
"""

FEED_SNAPSHOT_SQL = """
WITH symbols AS (SELECT DISTINCT symbol FROM watchlist WHERE enabled),
ranked AS (SELECT symbol, id, row_number() OVER (PARTITION BY symbol ORDER BY id) AS rn,
                  count(*) OVER (PARTITION BY symbol) AS total
           FROM article_store)
SELECT s.symbol, coalesce(max(r.total), 0) AS total, CAST(10 AS INTEGER) AS per_page,
       CAST((coalesce(max(r.total), 0) + 9) // 10 AS BIGINT) AS last_page,
       coalesce(list(r.id ORDER BY r.id) FILTER (WHERE r.rn <= 10), []) AS ids
FROM symbols s LEFT JOIN ranked r USING (symbol)
GROUP BY s.symbol
"""

ARTICLES_ROUNDTRIP_SQL = "SELECT * FROM article_store"

NEWS_DEEP_PAGE_SQL = """
WITH hot AS (SELECT symbol FROM article_archive GROUP BY symbol ORDER BY count(*) DESC, symbol LIMIT 1),
feed AS (
  SELECT row_number() OVER (ORDER BY id) AS position, *, count(*) OVER () AS total
  FROM article_archive WHERE symbol = (SELECT symbol FROM hot)),
paged AS (SELECT *, (total + 49) // 50 AS last_page FROM feed)
SELECT position, id, title, url, nullif(text, '') AS text, site_name, scraped_at, created_at, symbol,
       total, last_page
FROM paged WHERE (position - 1) // 50 + 1 = (9 * last_page + 9) // 10
"""
