"""The streaming report job: six queries that keep the report tables current.

avg_spent is a complete-mode aggregate that replaces its table on every
trigger; the other five are append-mode outputs of the enriched stream,
each window written once when the watermark passes its end. Every report
has a stable checkpoint folder under the job's checkpoint root, so a
restart resumes where the last run committed.

Each query plans its own joins and keeps its own state. That repeats the
join work five times, but keeps the queries independent: one can be
restarted or changed without touching the others.
"""

from __future__ import annotations

import datetime as dt
import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from adweave.plans import reports
from adweave.plans.batch_job import REPORT_PARTITIONS, ReportPaths
from adweave.sinks.writers import DEFAULT_FORMAT, FILES_PER_VALUE, stream_write_append, stream_write_complete
from adweave.session import scoped_conf, shuffle_partitions
from adweave.sources.feeds import Feeds
from adweave.streaming.enrich import stream_clean_bids, stream_enrich_impressions
from adweave.streaming.imputation import snapshot_fill_value

DEFAULT_STREAM_LOOKBACK = "1 hour"
# State store that keeps join and window state in RocksDB, off the JVM heap,
# so state can outgrow executor memory.
ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"

# A site has one row per window and conversion type, so one file per trigger holds them.
# Profiles spread over some seventy ages; only those without an age are many, and two tasks share them.
FILES_PER_VALUE_OF = {"website_conversion_rate": 1, "user": 2}

# Builders of the five joined reports from the enriched stream.
_JOINED_REPORTS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "user": reports.user_profiles,
    "funnel": reports.conversion_funnel,
    "campaign_ctr": reports.campaign_ctr,
    "website_conversion_rate": reports.website_conversion_rate,
    "user_performance": reports.user_performance,
}


def report_streams(
    feeds: Feeds,
    *,
    fill_value: float | None,
    lookback: str | dt.timedelta = DEFAULT_STREAM_LOOKBACK,
    spend_bids: DataFrame | None = None,
) -> dict[str, DataFrame]:
    """The six report streams, keyed by table name, not yet started."""
    spend = stream_clean_bids(feeds.bids if spend_bids is None else spend_bids, fill_value)
    out = {"avg_spent": reports.avg_spent(spend, ordered=False)}
    for name, build in _JOINED_REPORTS.items():
        enriched = stream_enrich_impressions(
            feeds.impressions, feeds.conversions, feeds.bids, fill_value=fill_value, lookback=lookback
        )
        out[name] = build(enriched)
    return out


def start_streaming_reports(
    feeds: Feeds,
    outputs: ReportPaths,
    checkpoint_root: str,
    *,
    lookback: str | dt.timedelta = DEFAULT_STREAM_LOOKBACK,
    fmt: str = DEFAULT_FORMAT,
    trigger: dict | None = None,
    fill_value: float | None | str = "snapshot",
    state_partitions: int | None = None,
    state_store_provider: str | None = ROCKSDB_STATE_STORE,
    spend_bids: DataFrame | None = None,
) -> dict[str, StreamingQuery]:
    """Start the six report queries; return their handles by table name.

    ``fill_value='snapshot'`` takes the bid-price fill value once from the
    bids available at first start (kept under ``checkpoint_root``).
    Checkpoints live at ``checkpoint_root/<report>``. ``state_partitions``
    sets the number of state partitions of queries started for the first
    time (restarts keep the number in their checkpoint); size it to the
    state the joins and windows hold, not to the session's batch setting.
    ``state_store_provider`` (RocksDB by default) is likewise fixed in each
    new checkpoint; None keeps the session's provider, whose state on the heap takes
    less disk where the feeds arrive in order and triggers are small.
    ``spend_bids`` is the same bid feed for ``avg_spent`` alone: that table is
    replaced on every trigger, so it gains from larger triggers than the joins.
    """
    root = checkpoint_root.rstrip("/")
    if fill_value == "snapshot":
        fill_value = snapshot_fill_value(feeds.bids, f"{root}/imputation")
    streams = report_streams(feeds, fill_value=fill_value, lookback=lookback, spend_bids=spend_bids)
    queries = {}
    spark = feeds.bids.sparkSession
    store = {STATE_STORE_PROVIDER_KEY: state_store_provider} if state_store_provider else {}
    with shuffle_partitions(spark, state_partitions), scoped_conf(spark, store):
        try:
            for name, path in outputs.items():
                target = (streams[name], path, f"{root}/{name}", REPORT_PARTITIONS[name], fmt)
                if name == "avg_spent":
                    queries[name] = stream_write_complete(*target, trigger=trigger)
                else:
                    files = FILES_PER_VALUE_OF.get(name, FILES_PER_VALUE)
                    queries[name] = stream_write_append(*target, trigger=trigger, files_per_value=files)
        except Exception:
            for query in queries.values():
                query.stop()
            raise
    return queries


def await_all(queries: dict[str, StreamingQuery], timeout_s: float | None = None) -> None:
    """Wait until every query has ended; raise the first failure as soon as it happens.

    With ``timeout_s`` the wait ends after that many seconds at the latest.
    """
    end = None if timeout_s is None else time.monotonic() + timeout_s
    while True:
        running = [q for q in queries.values() if q.isActive]
        for q in queries.values():
            exc = q.exception()
            if exc is not None:
                raise exc
        if not running or (end is not None and time.monotonic() >= end):
            return
        time.sleep(0.2)
