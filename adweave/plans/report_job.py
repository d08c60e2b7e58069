"""One entry point for the report job, in batch or streaming mode.

Takes the three feed folders (impressions as JSON arrays, conversions
and bid requests as CSV with a header), the six report folders, the
mode and the checkpoint root.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adweave.plans.batch_job import ReportPaths, feed_checks, run_batch_reports
from adweave.session import use_utc
from adweave.sinks.writers import DEFAULT_FORMAT
from adweave.sources.feeds import ingest_feeds
from adweave.streaming.pipeline import DEFAULT_STREAM_LOOKBACK, start_streaming_reports
from adweave.streaming.quality import record_stream_findings


def run_report_job(
    spark: SparkSession,
    impressions_path: str,
    conversions_path: str,
    bid_requests_path: str,
    outputs: ReportPaths,
    *,
    mode: str = "batch",
    checkpoint_root: str,
    write_mode: str = "append",
    fmt: str = DEFAULT_FORMAT,
    lookback: str | dt.timedelta | None = None,
    trigger: dict | None = None,
    state_partitions: int | None = None,
    json_arrays: bool = True,
) -> DataFrame | dict[str, StreamingQuery]:
    """Run the report job.

    ``mode='batch'`` validates, enriches and writes the six tables, then
    returns their row counts. ``mode='streaming'`` starts the six report
    queries with stable checkpoints under ``checkpoint_root`` and returns
    their handles, after writing findings and alerts for the rows delivered so
    far; stream joins need a finite ``lookback`` (one hour by default). Five of
    the six tables then grow in a folder of their own beside the batch one;
    :func:`adweave.sources.reports.read_report` returns both parts. Any other mode raises ``ValueError`` before reading.
    ``json_arrays=False`` reads impressions as JSON Lines.
    """
    use_utc(spark)
    feeds = ingest_feeds(
        spark, impressions_path, conversions_path, bid_requests_path, mode, json_arrays
    )
    if mode == "batch":
        return run_batch_reports(
            spark,
            feeds,
            outputs,
            checkpoint_root=checkpoint_root,
            write_mode=write_mode,
            fmt=fmt,
            lookback=lookback,
        )
    root = checkpoint_root.rstrip("/")
    record_stream_findings(
        feed_checks(feeds), f"{root}/validation", f"{root}/validation_findings", f"{root}/validation_alerts", fmt
    )
    return start_streaming_reports(
        feeds,
        outputs.streamed(),
        checkpoint_root,
        lookback=DEFAULT_STREAM_LOOKBACK if lookback is None else lookback,
        fmt=fmt,
        trigger=trigger,
        state_partitions=state_partitions,
    )
