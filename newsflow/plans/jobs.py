"""Batch jobs that write their results: publish, consume, rebuild, export, crawl.

Each job takes its inputs as DataFrames and its output folders as paths, and
returns a DataFrame over what it wrote, so callers read results from storage
rather than recomputing the plan (the extraction pass and the decoder run once
per job). Outputs written per version or per run are overwritten as a unit,
which makes a re-run of the same job harmless.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsflow import schemas
from newsflow.operators import extract, merge, query, tasks
from newsflow.operators.coverage import enabled_symbols
from newsflow.operators.crawl import plan_crawl
from newsflow.functions.ranking import number_rows
from newsflow.session import ensure_settings
from newsflow.sources import store
from newsflow.sources.http import MAX_DELAY_S, Transport, fetch_pages, http_get

INGEST_WORKER = "batch_ingest"

# Every this many versions the article table is written whole and sorted. Versions
# between hold only changes, which readers merge.
COMPACT_EVERY = 32


def queue_folder(task_root: str, queue: str) -> str:
    """Folder of one queue below ``task_root``: ``task:consume`` lives in ``consume``."""
    return f"{task_root.rstrip('/')}/{queue.split(':', 1)[-1]}"


def publish_envelopes(envelopes: DataFrame, task_root: str, queue: str) -> None:
    """Append the ``payload`` column as JSON lines to the queue's task folder."""
    envelopes.select("payload").write.mode("append").text(queue_folder(task_root, queue))


def scrape_publish_batch(pages: DataFrame, task_root: str, work: str) -> DataFrame:
    """Turn listing pages into consume envelopes and append them to the task folder.

    Failed fetches are skipped. The envelopes are written once as a table in
    ``work`` (so pages are parsed once), then published from that table.
    """
    envelopes = tasks.publish_tasks(extract.extract_articles(pages))
    path = f"{work.rstrip('/')}/envelopes"
    envelopes.write.mode("overwrite").parquet(path)
    written = pages.sparkSession.read.parquet(path)
    publish_envelopes(written, task_root, tasks.CONSUME_QUEUE)
    return written


def publish_version(pages: DataFrame, log_root: str, work: str, version: int, first_seq: int = 1) -> DataFrame:
    """Publish the stories of ``pages`` as part ``version`` of a task log; returns that part.

    Messages are numbered by page and item, on from the part before (from
    ``first_seq`` in the first one). The next free number is written before the
    messages, so a part that is complete is left as it is, and one that isn't gets
    the same numbers again: no message is lost or numbered twice.
    """
    spark = pages.sparkSession
    path, numbers = store.version_path(log_root, version), f"{work.rstrip('/')}/numbers"
    if not store.is_complete(spark, log_root, version):
        before = store.latest_version(spark, numbers, before=version)
        start = first_seq if before is None else spark.read.parquet(store.version_path(numbers, before)).first()["next_seq"]
        staged = f"{work.rstrip('/')}/envelopes/v={version}"
        (tasks.publish_tasks(extract.extract_articles(pages)).select("page_id", "item_pos", "queue", "payload")
         .write.mode("overwrite").parquet(staged))
        envelopes = spark.read.parquet(staged)
        (spark.range(1).select(F.lit(start + envelopes.count()).cast("long").alias("next_seq"))
         .write.mode("overwrite").parquet(store.version_path(numbers, version)))
        (number_rows(envelopes, ["page_id", "item_pos"], start)
         .select(F.col("position").alias("seq"), "queue", "payload").write.mode("overwrite").parquet(path))
    return spark.read.schema(schemas.TASK_LOG).parquet(path)


def empty_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], schemas.STORED_ARTICLES)


def resume_ingest(log: DataFrame, stored: DataFrame, table_root: str, quarantine: str,
                  outcomes: str, work: str, earlier: DataFrame | None = None,
                  finished_at: dt.datetime | None = None) -> DataFrame:
    """Ingest the consume messages of ``log`` that no run has handled yet.

    A message is handled if a committed run wrote an outcome for it, good or bad,
    or if ``earlier`` has one (rows of worker_outcomes, of workers that wrote
    elsewhere). The table goes on from its newest snapshot below ``table_root``,
    or from ``stored`` if there is none. With nothing pending nothing is written.
    Returns the table after the run (public columns).
    """
    spark = log.sparkSession
    ensure_settings(spark)
    latest = store.latest_version(spark, table_root)
    handled = read_outcomes(spark, outcomes, table_root).select("task_seq")
    if earlier is not None:
        handled = handled.unionByName(earlier.select("task_seq"))
    pending = (log.filter(F.col("queue") == tasks.CONSUME_QUEUE)
               .join(handled.select(F.col("task_seq").alias("seq")).distinct(), "seq", "left_anti"))
    base = stored if latest is None else store.read_snapshot(spark, table_root, latest)
    if pending.isEmpty():
        return base.select(*schemas.ARTICLE_COLUMNS)
    version = 0 if latest is None else latest + 1
    return ingest_version(pending, base, table_root, quarantine, outcomes, work, version, finished_at,
                          version % COMPACT_EVERY > 0)


def consume_upsert_batch(log: DataFrame, stored: DataFrame, table_root: str, quarantine: str,
                         outcomes: str, work: str, finished_at: dt.datetime | None = None) -> DataFrame:
    """Decode, validate, quarantine and upsert the consume queue of ``log``.

    Running it again over the same log and folders changes nothing: only messages
    without an outcome are ingested, see :func:`resume_ingest`.
    """
    return resume_ingest(log, stored, table_root, quarantine, outcomes, work, finished_at=finished_at)


def read_outcomes(spark: SparkSession, outcomes: str, table_root: str) -> DataFrame:
    """Outcomes of all committed runs, in the form of worker_outcomes."""
    return store.read_committed(spark, outcomes, table_root, schemas.WORKER_OUTCOMES)


def read_quarantine(spark: SparkSession, quarantine: str, table_root: str) -> DataFrame:
    """Messages that committed runs rejected, with the reason."""
    return store.read_committed(spark, quarantine, table_root, schemas.QUARANTINE)


def ingest_version(log: DataFrame, stored: DataFrame, table_root: str, quarantine: str,
                   outcomes: str, work: str, version: int, finished_at: dt.datetime | None = None,
                   verified_base: bool = False) -> DataFrame:
    """Ingest all consume messages of ``log`` as run ``version``, unless that run is complete.

    Writes the rejected messages (seq, queue, payload, reject_reason) to
    ``quarantine/v=<n>``, one outcome for each message to ``outcomes/v=<n>``, and
    last, which commits all three, the merged table as snapshot ``v=<n>`` of
    ``table_root``. Returns the new table (public columns).

    ``verified_base`` says ``stored`` is a snapshot this engine wrote, so it
    already meets the table's constraints: the batch is then merged by
    :func:`merge_into_snapshot`, which checks and writes only what the batch
    changes. Otherwise, and after ``COMPACT_EVERY`` such versions, the whole merged
    table is checked and laid out again.
    """
    spark = log.sparkSession
    ensure_settings(spark)
    if store.is_complete(spark, table_root, version):
        return store.read_snapshot(spark, table_root, version).select(*schemas.ARTICLE_COLUMNS)
    consume = log.filter(F.col("queue") == tasks.CONSUME_QUEUE)
    decoded_path = f"{work.rstrip('/')}/decoded/v={version}"
    # Only the quarantine needs a message's payload, so accepted rows drop it.
    decoded_full = tasks.decode_messages(consume)
    (decoded_full.withColumn("payload", F.when(F.col("reject_reason").isNotNull(),
                                               F.col("payload")))
     .write.mode("overwrite").parquet(decoded_path))
    decoded = spark.read.parquet(decoded_path)
    arrivals, rejected = tasks.validate_tasks(decoded)

    rejected.write.mode("overwrite").parquet(store.version_path(quarantine, version))
    results = decoded.select("seq", "queue", F.col("reject_reason").isNull().alias("ok"))
    return commit_version(stored, arrivals, results, table_root, outcomes, work, version, finished_at, verified_base)


def commit_version(stored: DataFrame, arrivals: DataFrame, results: DataFrame, table_root: str,
                   outcomes: str, work: str, version: int, finished_at: dt.datetime | None = None,
                   verified_base: bool = False) -> DataFrame:
    """Write the outcomes of ``results`` (seq, queue, ok), then ``stored`` merged with ``arrivals``."""
    spark = stored.sparkSession
    finished_at = finished_at or dt.datetime.now(dt.timezone.utc)
    (results.select(F.col("seq").alias("task_seq"), "queue", F.lit(INGEST_WORKER).alias("worker"), "ok",
                    F.lit(finished_at).cast("timestamp").alias("finished_at"),
                    F.lit(None).cast("long").alias("duration_ns"))
     .write.mode("overwrite").parquet(store.version_path(outcomes, version)))
    if verified_base:
        merge_into_snapshot(stored, arrivals, table_root, version,
                            f"{work.rstrip('/')}/delta/v={version}")
    else:
        # The merge groups by url, so only id needs its uniqueness checked.
        store.write_snapshot(merge.upsert_stored(stored, arrivals), table_root, version,
                             stage=f"{work.rstrip('/')}/merged/v={version}", unique=["id"])
    return store.read_snapshot(spark, table_root, version).select(*schemas.ARTICLE_COLUMNS)


def recover_failed_saves(log: DataFrame, stored: DataFrame, table_root: str, outcomes: str, work: str,
                         earlier: DataFrame, finished_at: dt.datetime | None = None) -> DataFrame:
    """Store the articles of messages that workers handled but never saved.

    A message has failed if it has outcomes (in ``earlier`` or of committed runs)
    and none is good. It is merged into the newest snapshot below ``table_root``,
    or into ``stored`` if there is none, unless a later message about the same url
    was saved. Each failed message gets one good outcome, so a second run changes
    nothing. Rejected messages and those without outcomes are left alone.
    """
    spark = log.sparkSession
    ensure_settings(spark)
    latest = store.latest_version(spark, table_root)
    version = 0 if latest is None else latest + 1
    known = earlier.unionByName(read_outcomes(spark, outcomes, table_root)).where(F.col("queue") == tasks.CONSUME_QUEUE)
    handled = known.groupBy(F.col("task_seq").alias("seq")).agg(F.max("ok").alias("saved"))
    path = f"{work.rstrip('/')}/handled/v={version}"
    tasks.accepted_arrivals(log).join(handled, "seq").write.mode("overwrite").parquet(path)
    messages = spark.read.parquet(path)
    failed = messages.where("not saved")
    base = stored if latest is None else store.read_snapshot(spark, table_root, latest)
    if failed.isEmpty():
        return base.select(*schemas.ARTICLE_COLUMNS)
    last_saved = messages.where("saved").groupBy("url").agg(F.max("seq").alias("last_saved"))
    current = failed.join(last_saved, "url", "left").where("last_saved is null or last_saved < seq")
    results = failed.select("seq", F.lit(tasks.CONSUME_QUEUE).alias("queue"), F.lit(True).alias("ok"))
    return commit_version(base, current.drop("saved", "last_saved"), results, table_root, outcomes, work, version,
                          finished_at, version % COMPACT_EVERY > 0)


def merge_into_snapshot(stored: DataFrame, arrivals: DataFrame, table_root: str, version: int,
                        stage: str) -> None:
    """Write version ``version``: what ``arrivals`` change in ``stored``, the version before.

    The arrivals are folded per URL and staged, so Spark knows how many there are
    when it picks the joins with the stored table. Only changed rows are written;
    readers merge them. Before that, they are checked for NULLs where the table
    forbids them, and new ones for ids a stored row already uses.
    """
    spark = stored.sparkSession
    folded_path, changes_path = f"{stage}/folded", f"{stage}/changes"
    merge.fold_arrivals(arrivals).write.mode("overwrite").parquet(folded_path)
    folded = spark.read.parquet(folded_path)
    merge.changes_of(stored, folded).write.mode("overwrite").parquet(changes_path)
    changes = spark.read.schema(schemas.CHANGES).parquet(changes_path)
    found = store.null_counts(merge.folded_rows(folded))
    reused = stored.select("id").join(changes.select("id"), "id", "left_semi").limit(1).count()
    if reused:
        found["new id already stored"] = reused
    if found:
        detail = ", ".join(f"{k}: {v}" for k, v in sorted(found.items()))
        raise store.ConstraintViolation(f"article table refused ({detail})")
    store.write_changes(changes, table_root, version)


def rebuild_articles_from_log(log: DataFrame, table_root: str, quarantine: str, outcomes: str,
                              work: str) -> DataFrame:
    """Rebuild the article table from the task log alone, from an empty table."""
    return consume_upsert_batch(log, empty_table(log.sparkSession), table_root, quarantine,
                                outcomes, work)


def articles_roundtrip(articles: DataFrame, path: str) -> DataFrame:
    """Write the table under its constraints to ``path`` and read it back."""
    store.write_articles(articles, path)
    return store.read_articles(articles.sparkSession, path)


def export_articles(articles: DataFrame, path: str) -> DataFrame:
    """Write one JSON document per article as JSON lines to ``path``."""
    docs = query.export_articles(articles)
    docs.select("json").write.mode("overwrite").text(path)
    return docs


def feed_snapshot_export(stocks: DataFrame, articles: DataFrame, path: str,
                         per_page: int = 10) -> DataFrame:
    """Write the first feed page of every enabled symbol as one JSON document each."""
    pages = query.first_pages(articles, enabled_symbols(stocks), per_page)
    tmp = f"{path.rstrip('/')}/feeds"
    pages.write.mode("overwrite").json(tmp)
    return pages.sparkSession.read.schema(pages.schema).json(tmp)


def fetch_and_store(requests: DataFrame, path: str, transport: Transport = http_get,
                    max_delay_s: float = MAX_DELAY_S, context: list[str] | None = None,
                    lanes_per_host: int = 1) -> DataFrame:
    """Fetch the planned requests once and keep the pages as a table at ``path``.

    ``context`` names request columns handed to the transport with each call;
    ``lanes_per_host`` is the number of independently paced lanes per host.
    """
    (fetch_pages(requests, transport, max_delay_s, context=context or [],
                 lanes_per_host=lanes_per_host)
     .write.mode("overwrite").parquet(path))
    return requests.sparkSession.read.schema(schemas.LISTING_PAGES).parquet(path)


def crawl_refresh(stocks: DataFrame, sites: DataFrame, stored: DataFrame, root: str,
                  transport: Transport = http_get, sources: list[str] | None = None,
                  max_delay_s: float = MAX_DELAY_S,
                  request_context: DataFrame | None = None,
                  lanes_per_host: int = 1) -> DataFrame:
    """One scheduled refresh: plan, fetch, extract, publish, consume, upsert, serve.

    Everything lands below ``root``: ``pages``, ``task_log``, ``articles``
    (snapshots), ``quarantine``, ``outcomes`` and ``feeds``. A later refresh with
    the same ``root`` goes on from its newest snapshot. Returns the first feed page
    of every enabled symbol over the refreshed table.

    ``request_context`` (optional) is keyed by ``page_url``; it is left-joined
    to the planned requests and its other columns reach the transport.
    ``lanes_per_host`` is the number of independently paced lanes per host.
    """
    root = root.rstrip("/")
    requests = plan_crawl(stocks, sites, sources)
    context = []
    if request_context is not None:
        requests = requests.join(request_context, "page_url", "left")
        context = [c for c in request_context.columns if c != "page_url"]
    pages = fetch_and_store(requests, f"{root}/pages", transport, max_delay_s, context,
                            lanes_per_host)
    # The first messages are numbered after every id of the given table, later ones
    # after those of the refresh before, so new ids cannot collide with stored ones.
    spark = stored.sparkSession
    part = store.latest_version(spark, f"{root}/task_log")
    log = publish_version(pages, f"{root}/task_log", f"{root}/work", 0 if part is None else part + 1,
                          (stored.agg(F.max("id")).first()[0] or 0) + 1)
    merged = consume_upsert_batch(log, stored, f"{root}/articles", f"{root}/quarantine",
                                  f"{root}/outcomes", f"{root}/work/consume")
    return feed_snapshot_export(stocks, merged, f"{root}/feeds")

