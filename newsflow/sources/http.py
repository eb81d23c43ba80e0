"""Fetching listing pages over HTTP, paced per host.

Requests are hash-partitioned by host, so all requests to one host fall in one
task and that task can pace them: a random pause of up to ``max_delay_s``
before each request, as the scraper does. Different hosts are fetched in
parallel. One host usually serves most requests, so ``lanes_per_host`` (the
scraper's parallelism setting) can split a host's requests by URL hash into
that many lanes, each a task paced on its own; the default, one lane, fetches
each host strictly one request at a time. A failed request never stops the
job: it becomes a row with ``status`` (NULL when there was no answer) and
``error`` set.

Fetching has side effects and Spark may run a task again, so callers should
write the fetched pages out once (see ``newsflow.plans.jobs.fetch_and_store``)
and work from that copy.
"""

from __future__ import annotations

import random
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsflow import schemas
from newsflow.operators.crawl import host_of

USER_AGENT = "Mozilla/5.0 (compatible; newsflow/1.0)"
MAX_DELAY_S = 10.0
TIMEOUT_S = 15.0

# A transport takes a URL and returns (status, body, error): status NULL when
# no answer came back, error NULL on a 2xx answer. When a fetch names context
# columns, the transport also receives a dict of those columns of the request.
Transport = Callable[..., tuple]


def http_get(url: str, context: dict | None = None, user_agent: str = USER_AGENT,
             timeout: float = TIMEOUT_S) -> tuple:
    """Plain GET with the standard library; request context is not used."""
    try:
        # Building the request is inside the guard too: a malformed URL is a
        # failed request, not a failed job.
        req = urllib.request.Request(url, headers={"User-Agent": user_agent})
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            body = resp.read().decode(resp.headers.get_content_charset() or "utf-8", "replace")
            return resp.status, body, None
    except urllib.error.HTTPError as err:
        body = err.read().decode("utf-8", "replace") if err.fp else None
        return err.code, body, f"{err.code} {err.reason}"
    except Exception as err:  # transport failures become rows, not job failures
        return None, None, str(err) or type(err).__name__


def fetch_pages(requests: DataFrame, transport: Transport = http_get,
                max_delay_s: float = MAX_DELAY_S, partitions: int | None = None,
                context: Sequence[str] = (), lanes_per_host: int = 1) -> DataFrame:
    """Fetch every request (source, symbol, page_url); one listing_pages row each.

    ``context`` names further request columns that travel with the request and
    are handed to the transport as a dict, for instance validators kept from an
    earlier crawl. ``page_id`` combines the task's partition with the row's
    place in it, so it is unique within one run.
    """
    context = list(context)
    lane = (F.pmod(F.xxhash64("page_url", "symbol", "source"), F.lit(lanes_per_host))
            if lanes_per_host > 1 else F.lit(0))
    todo = requests.select("source", "symbol", "page_url", *context,
                           F.coalesce(host_of(F.col("page_url")), F.lit("")).alias("host"),
                           lane.alias("lane"))
    todo = (todo.repartition(partitions, "host", "lane") if partitions
            else todo.repartition("host", "lane"))
    todo = todo.sortWithinPartitions("host", "lane")

    def fetch(batches):
        part = TaskContext.get().partitionId()
        rng = random.Random()
        n = 0
        for batch in batches:
            out = {f.name: [] for f in schemas.LISTING_PAGES.fields}
            extra = {c: batch.column(c).to_pylist() for c in context}
            for i, (source, symbol, url) in enumerate(zip(batch.column("source").to_pylist(),
                                                          batch.column("symbol").to_pylist(),
                                                          batch.column("page_url").to_pylist())):
                if max_delay_s > 0:
                    time.sleep(rng.uniform(0, max_delay_s))
                try:
                    if context:
                        status, body, error = transport(url, {c: v[i] for c, v in extra.items()})
                    else:
                        status, body, error = transport(url)
                except Exception as err:  # a failing transport gives an error row
                    status, body, error = None, None, str(err) or type(err).__name__
                out["page_id"].append((part << 32) + n)
                out["source"].append(source)
                out["symbol"].append(symbol)
                out["page_url"].append(url)
                out["status"].append(status)
                out["error"].append(error)
                out["fetched_at"].append(int(time.time() * 1_000_000))
                out["html"].append(body)
                n += 1
            yield pa.RecordBatch.from_arrays(
                [pa.array(out["page_id"], pa.int64()), pa.array(out["source"], pa.string()),
                 pa.array(out["symbol"], pa.string()), pa.array(out["page_url"], pa.string()),
                 pa.array(out["status"], pa.int32()), pa.array(out["error"], pa.string()),
                 pa.array(out["fetched_at"], pa.timestamp("us", tz="UTC")),
                 pa.array(out["html"], pa.string())],
                names=schemas.LISTING_PAGES.fieldNames())

    return todo.mapInArrow(fetch, schemas.LISTING_PAGES)
