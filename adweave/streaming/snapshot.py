"""Bounded snapshots of streams.

A snapshot runs the stream until all input available at the start has
been consumed, writing the rows to a fresh Parquet folder, and then
reads that folder back as an ordinary table. Each snapshot has its own
folder and checkpoint, so it never mixes with another stream's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adweave.sinks.writers import stream_write_complete


def stream_snapshot(stream: DataFrame, path: str, checkpoint: str) -> DataFrame:
    """The rows ``stream`` delivers now, as a bounded table stored at ``path``."""
    query = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return stream.sparkSession.read.schema(stream.schema).parquet(path)


def stream_totals(totals: DataFrame, folder: str, checkpoint: str) -> DataFrame:
    """The result of a streaming aggregate over the rows delivered so far, stored at ``folder``."""
    query = stream_write_complete(totals, folder, checkpoint, trigger={"availableNow": True})
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return totals.sparkSession.read.schema(totals.schema).parquet(folder)
