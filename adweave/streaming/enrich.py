"""Stream-stream attribution and enrichment.

The batch joins, applied to streams. Each source carries its own
watermark. Both joins must be bounded on both sides (``lookback`` before
the impression, ``tolerance`` after it) so that Spark can evict join
state and can emit an impression without a match once no match can
arrive any more. Unmatchable impressions (NULL key or time) skip the
joins and are emitted at once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from adweave.operators.cleaning import clean_bid_requests, clean_conversions, clean_impressions
from adweave.operators.joins import (
    DEFAULT_TOLERANCE,
    Duration,
    attribute_conversions,
    enrich_impressions,
)
from adweave.streaming.watermarks import (
    BID_DELAY,
    CONVERSION_DELAY,
    IMPRESSION_DELAY,
    with_bid_watermark,
    with_conversion_watermark,
    with_impression_watermark,
)


def _require_lookback(lookback: Duration | None) -> Duration:
    if lookback is None:
        raise ValueError("stream joins need a finite lookback to bound their state")
    return lookback


def stream_attribute_conversions(
    impressions: DataFrame,
    conversions: DataFrame,
    *,
    lookback: Duration,
    tolerance: Duration = DEFAULT_TOLERANCE,
    impression_delay: str = IMPRESSION_DELAY,
    conversion_delay: str = CONVERSION_DELAY,
) -> DataFrame:
    """Raw impression stream attributed to the raw conversion stream.

    Output columns as in :func:`adweave.operators.joins.attribute_conversions`.
    """
    imps = impressions.withWatermark("timestamp", impression_delay)
    convs = conversions.withWatermark("event_timestamp", conversion_delay)
    return attribute_conversions(imps, convs, tolerance=tolerance, lookback=_require_lookback(lookback))


def stream_clean_bids(
    bids: DataFrame, fill_value: float | None, bid_delay: str = BID_DELAY
) -> DataFrame:
    """Cleaned, watermarked bid stream with prices filled by a fixed value."""
    return with_bid_watermark(clean_bid_requests(bids, fill=fill_value), bid_delay)


def stream_enrich_impressions(
    impressions: DataFrame,
    conversions: DataFrame,
    bids: DataFrame,
    *,
    fill_value: float | None,
    lookback: Duration,
    tolerance: Duration = DEFAULT_TOLERANCE,
    impression_delay: str = IMPRESSION_DELAY,
    conversion_delay: str = CONVERSION_DELAY,
    bid_delay: str = BID_DELAY,
) -> DataFrame:
    """The enriched relation from three raw feed streams, as a stream."""
    return enrich_impressions(
        with_impression_watermark(clean_impressions(impressions), impression_delay),
        with_conversion_watermark(clean_conversions(conversions), conversion_delay),
        stream_clean_bids(bids, fill_value, bid_delay),
        tolerance=tolerance,
        lookback=_require_lookback(lookback),
    )
