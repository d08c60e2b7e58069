"""Validation of feeds that arrive as streams.

Schema checks compare the stream's schema and need no rows. NULL counts
come from a streaming global aggregate (one row of state) run until the
input available now is consumed and then stopped; its result is written
to a shared folder and read back. A failure of that counting stream is
returned as a ``stream_error`` finding, never raised.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from adweave.operators import quality
from adweave.sinks.writers import DEFAULT_FORMAT, write_report
from adweave.streaming.snapshot import stream_totals

log = logging.getLogger(__name__)


def stream_null_counts(stream: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """One row of per-column NULL counts over all rows the stream has delivered."""
    return stream_totals(quality.null_counts(stream), folder, checkpoint)


def stream_null_profile(stream: DataFrame, feed: str, root: str) -> DataFrame:
    """``(feed, column, nulls)`` over the rows delivered so far."""
    counts = stream_null_counts(stream, f"{root}/null_counts", f"{root}/null_counts_checkpoint")
    return quality.unpivot_null_counts(counts, feed)


def _error_finding(stream: DataFrame, feed: str, exc: Exception) -> DataFrame:
    detail = f"NULL count stream failed: {type(exc).__name__}: {exc}"
    return quality.literal_table(
        stream.sparkSession, [(feed, quality.STREAM_ERROR, None, detail, None)], quality.FINDINGS_SCHEMA
    )


def stream_validation_report(stream: DataFrame, schema: StructType, feed: str, root: str) -> DataFrame:
    """Findings for one streamed feed; a failed count becomes a ``stream_error`` finding."""
    findings = quality.schema_findings(stream, schema, feed)
    try:
        nulls = quality.null_findings(stream_null_profile(stream, feed, root))
    except Exception as exc:  # advisory: record the failure as a finding
        log.warning("NULL count stream for %s failed: %s", feed, exc)
        nulls = _error_finding(stream, feed, exc)
    return findings.unionByName(nulls)


def record_stream_findings(
    checks: list[tuple[DataFrame, StructType, str]],
    root: str,
    findings_path: str,
    alerts_path: str,
    fmt: str = DEFAULT_FORMAT,
) -> bool:
    """Write findings and alerts for streamed feeds; log any failure instead of raising it.

    ``root`` keeps the NULL counts of each feed over all rows delivered so far.
    Returns True when validation ran.
    """
    try:
        parts = [stream_validation_report(df, schema, feed, f"{root}/{feed}") for df, schema, feed in checks]
        findings = parts[0]
        for part in parts[1:]:
            findings = findings.unionByName(part)
        write_report(findings.coalesce(1), findings_path, mode="overwrite", fmt=fmt)
        write_report(quality.validation_alerts(findings).coalesce(1), alerts_path, mode="overwrite", fmt=fmt)
        return True
    except Exception as exc:  # advisory step: record and continue
        log.warning("validation of the streamed feeds failed and was skipped: %s", exc)
        return False
