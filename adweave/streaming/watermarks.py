"""Allowed lateness of each feed.

Stateful steps (joins and windowed aggregates) drop rows older than the
watermark, which trails the largest event time seen by the delay. One
watermark is declared per source, on its cleaned time column, and
propagates through the joins; it is never declared again downstream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adweave.schemas import BID_TS, CONVERSION_TS, IMPRESSION_TS

IMPRESSION_DELAY = "10 minutes"
CONVERSION_DELAY = "5 minutes"
BID_DELAY = "10 minutes"


def with_impression_watermark(df: DataFrame, delay: str = IMPRESSION_DELAY) -> DataFrame:
    """Watermark on the cleaned impression time (10 minutes by default)."""
    return df.withWatermark(IMPRESSION_TS, delay)


def with_conversion_watermark(df: DataFrame, delay: str = CONVERSION_DELAY) -> DataFrame:
    """Watermark on the cleaned conversion time (5 minutes by default)."""
    return df.withWatermark(CONVERSION_TS, delay)


def with_bid_watermark(df: DataFrame, delay: str = BID_DELAY) -> DataFrame:
    """Watermark on the cleaned bid time (10 minutes by default)."""
    return df.withWatermark(BID_TS, delay)
