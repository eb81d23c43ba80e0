"""Processing counters, queue backlog and fetch health.

Each is one grouped aggregation that runs as a partial aggregate before the
shuffle and a final one after it, so hot groups (the busiest worker, the hot
symbol) shrink to one row per task before they move. The same expressions
serve the streaming versions in ``newsflow.streaming``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow.functions.ranking import exact_percentiles
from newsflow.functions.timefmt import zero_time
from newsflow.operators.crawl import enabled_stocks, host_of
from newsflow.operators.merge import utc_date


def _success(status) -> F.Column:
    return F.coalesce((status >= 200) & (status <= 299), F.lit(False))


def ingest_stats(outcomes: DataFrame) -> DataFrame:
    """Per queue and worker: processed, successful, failed, total time, last finish."""
    return outcomes.groupBy("queue", "worker").agg(
        F.count(F.lit(1)).alias("processed"),
        F.count_if(F.col("ok")).alias("successful"),
        F.count_if(~F.col("ok")).alias("failed"),
        F.coalesce(F.sum("duration_ns"), F.lit(0)).cast("long").alias("total_ns"),
        F.max("finished_at").alias("last_finished"))


def utc_hour(ts) -> F.Column:
    """Timestamp truncated to the hour in UTC, independent of the session zone."""
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour).cast("long") * hour)


def worker_throughput_hourly(outcomes: DataFrame) -> DataFrame:
    """Processed and failed counts and processing time per worker and UTC hour."""
    return (outcomes.select("worker", utc_hour(F.col("finished_at")).alias("hour"), "ok",
                            "duration_ns")
            .groupBy("worker", "hour").agg(
                F.count(F.lit(1)).alias("processed"), F.count_if(~F.col("ok")).alias("failed"),
                F.coalesce(F.sum("duration_ns"), F.lit(0)).cast("long").alias("total_ns")))


def scraper_stats(pages: DataFrame) -> DataFrame:
    """Per source: pages tried, succeeded (2xx), failed, last fetch and hosts."""
    ok = _success(F.col("status"))
    return pages.groupBy("source").agg(
        F.count(F.lit(1)).alias("pages"), F.count_if(ok).alias("succeeded"),
        F.count_if(~ok).alias("failed"), F.max("fetched_at").alias("last_fetched"),
        F.countDistinct(host_of(F.col("page_url"))).alias("hosts"))


def handled_seqs(outcomes: DataFrame) -> DataFrame:
    """Distinct task seqs that have at least one outcome."""
    return outcomes.select(F.col("task_seq").alias("seq")).distinct()


def pending_tasks(tasks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Task-log rows no worker has processed yet, oldest first."""
    return (tasks.select("seq", "queue").join(handled_seqs(outcomes), "seq", "left_anti")
            .orderBy("seq"))


def task_backlog(tasks: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per queue: published, consumed, pending and whether nothing is pending."""
    handled = handled_seqs(outcomes).select("seq", F.lit(True).alias("handled"))
    joined = tasks.select("seq", "queue").join(handled, "seq", "left")
    return backlog_counts(joined.groupBy("queue").agg(
        F.count(F.lit(1)).alias("published"),
        F.count_if(F.coalesce(F.col("handled"), F.lit(False))).alias("consumed")))


def backlog_counts(counts: DataFrame) -> DataFrame:
    pending = F.col("published") - F.col("consumed")
    return counts.select("queue", "published", "consumed", pending.alias("pending"),
                         (pending == 0).alias("empty"))


def delivery_delays(arrivals: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per ingested message its UTC day of ingestion and its delay in microseconds.

    The delay runs from the scrape to the earliest successful outcome; messages
    without a scrape time or such an outcome are left out.
    """
    done = outcomes.where("ok").groupBy(F.col("task_seq").alias("seq")).agg(F.min("finished_at").alias("finished_at"))
    timed = arrivals.where(F.col("scraped_at") != zero_time()).select("seq", "scraped_at")
    return timed.join(done, "seq").select(
        utc_date(F.col("finished_at")).alias("day"),
        (F.unix_micros("finished_at") - F.unix_micros("scraped_at")).alias("delay_us"))


def delivery_delay_daily(delays: DataFrame) -> DataFrame:
    """Messages per day with the exact median, 95th percentile and maximum of their delays.

    ``delays`` comes from :func:`delivery_delays` and should be stored, as it is
    read several times.
    """
    days = delays.groupBy("day").agg(F.count(F.lit(1)).alias("messages"), F.max("delay_us").alias("max_us"))
    percentiles = exact_percentiles(delays, "day", "delay_us", {"median_us": 50, "p95_us": 95})
    return days.join(percentiles, "day").select("day", "messages", "median_us", "p95_us", "max_us")


def fetch_failures_by_host(pages: DataFrame) -> DataFrame:
    """Failed fetches per host and status, with first and last time and the errors."""
    failed = pages.filter(~_success(F.col("status")))
    return (failed.select(host_of(F.col("page_url")).alias("host"), "status", "fetched_at", "error")
            .groupBy("host", "status").agg(
                F.count(F.lit(1)).alias("failures"), F.min("fetched_at").alias("first_at"),
                F.max("fetched_at").alias("last_at"),
                F.sort_array(F.collect_set("error")).alias("errors")))


def fetch_gaps_per_symbol(stocks: DataFrame, pages: DataFrame) -> DataFrame:
    """Enabled symbols without any successful page, with attempts and latest error."""
    per_symbol = pages.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(_success(F.col("status"))).alias("successes"),
        F.max_by("error", F.struct("fetched_at", "page_id")).alias("last_error"))
    symbols = enabled_stocks(stocks).select("symbol").distinct()
    return (symbols.join(per_symbol, "symbol", "left")
            .filter(F.coalesce(F.col("successes"), F.lit(0)) == 0)
            .select("symbol", F.coalesce("attempts", F.lit(0).cast("long")).alias("attempts"),
                    "last_error"))


# Reference SQL (DuckDB) over the input tables, for checking the operators above.
_HOST_SQL = ("nullif(regexp_replace(regexp_replace(regexp_extract(page_url, "
             "'^[A-Za-z][A-Za-z0-9+.\\-]*://([^/?#]*)', 1), '^.*@', ''), "
             "'^(\\[[^\\]]*\\]|[^:]*):[0-9]*$', '\\1'), '')")

INGEST_STATS_SQL = """
SELECT queue, worker, count(*) AS processed, count(*) FILTER (WHERE ok) AS successful,
       count(*) FILTER (WHERE NOT ok) AS failed,
       CAST(coalesce(sum(duration_ns), 0) AS BIGINT) AS total_ns, max(finished_at) AS last_finished
FROM worker_outcomes GROUP BY queue, worker
"""

WORKER_THROUGHPUT_HOURLY_SQL = """
SELECT worker, make_timestamptz(CAST(floor(epoch_us(finished_at) / 3600000000) AS BIGINT)
                                * 3600000000) AS hour,
       count(*) AS processed, count(*) FILTER (WHERE NOT ok) AS failed,
       CAST(coalesce(sum(duration_ns), 0) AS BIGINT) AS total_ns
FROM worker_outcomes GROUP BY ALL
"""

SCRAPER_STATS_SQL = f"""
SELECT source, count(*) AS pages,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS succeeded,
       count(*) FILTER (WHERE status IS NULL OR status NOT BETWEEN 200 AND 299) AS failed,
       max(fetched_at) AS last_fetched, count(DISTINCT {_HOST_SQL}) AS hosts
FROM listing_pages GROUP BY source
"""

TASK_BACKLOG_SQL = """
SELECT queue, published, consumed, published - consumed AS pending,
       published = consumed AS empty
FROM (SELECT queue, count(*) AS published,
             count(*) FILTER (WHERE seq IN (SELECT task_seq FROM worker_outcomes)) AS consumed
      FROM task_log GROUP BY queue)
"""

PENDING_TASKS_SQL = """
SELECT seq, queue FROM task_log
WHERE seq NOT IN (SELECT task_seq FROM worker_outcomes) ORDER BY seq
"""

FETCH_FAILURES_BY_HOST_SQL = f"""
SELECT {_HOST_SQL} AS host, status, count(*) AS failures, min(fetched_at) AS first_at,
       max(fetched_at) AS last_at, list_sort(list_distinct(list(error))) AS errors
FROM listing_pages WHERE status IS NULL OR status NOT BETWEEN 200 AND 299
GROUP BY ALL
"""

FETCH_GAPS_PER_SYMBOL_SQL = """
WITH symbols AS (SELECT DISTINCT symbol FROM watchlist WHERE enabled),
attempts AS (
  SELECT symbol, count(*) AS attempts,
         count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS successes
  FROM listing_pages GROUP BY symbol),
latest AS (
  SELECT symbol, error AS last_error FROM (
    SELECT symbol, error, row_number() OVER (
      PARTITION BY symbol ORDER BY fetched_at DESC, page_id DESC) AS rn
    FROM listing_pages) WHERE rn = 1)
SELECT s.symbol, coalesce(a.attempts, 0) AS attempts, l.last_error
FROM symbols s LEFT JOIN attempts a USING (symbol) LEFT JOIN latest l USING (symbol)
WHERE coalesce(a.successes, 0) = 0
"""
