"""Time-bounded outer joins on the auction id.

An impression is matched to conversions and bids that share its
``bid_req_id`` and whose time lies no later than a tolerance after the
impression (two minutes by default). By default there is no lower bound,
so earlier rows match too; ``lookback`` adds one, which also bounds
streaming state. Every impression row survives: a side with no match
contributes one row of NULLs. An impression with m matching conversions
and n matching bids becomes max(1, m) x max(1, n) rows.

Scale notes. Both joins use the same join-key column, so the second join
reuses the hash partitioning of the first and only the bid side is
shuffled for it. Impressions with a NULL key or a NULL time can never
match. In batch they get a salted key from a disjoint key space (a hash
of the row), so the NULL key, a common hot value, spreads over all
reducers instead of landing in one, while the impressions are scanned
only once. Streams instead route those rows around the joins, so they
are emitted at once and never held in join state. A batch join without a
lower time bound first looks for auctions with very many conversions or
bids and deals their rows over many tasks (see ``hot_keys``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweave.functions.scalar import within_tolerance
from adweave.operators import hot_keys
from adweave.operators.cleaning import (
    clean_bid_requests,
    clean_conversions,
    clean_impressions,
    drop_incomplete,
)
from adweave.schemas import BID_FIELDS, BID_TS, CONVERSION_TS, IMPRESSION_TS

JOIN_KEY = "bid_req_id"
DEFAULT_TOLERANCE = "2 minutes"
_RIGHT_KEY = "_match_bid_req_id"
_LEFT_KEY = "_probe_bid_req_id"
# Prefixes of the join-key space: real auction ids and salts never collide.
_REAL_PREFIX = "k:"
_SALT_PREFIX = "s:"

Duration = str | dt.timedelta


def _can_match(ts: str) -> Column:
    """Rows with a key and a time; only those can ever match."""
    return F.col(JOIN_KEY).isNotNull() & F.col(ts).isNotNull()


def _matchable(df: DataFrame, ts: str) -> DataFrame:
    return df.where(_can_match(ts))


def _unmatchable(df: DataFrame, ts: str) -> DataFrame:
    return df.where(~_can_match(ts))


def _salted_key(df: DataFrame, ts: str) -> DataFrame:
    """Add the probe key: the real id, or for unmatchable rows a salt.

    The salt hashes only columns the joins and nearly every report read
    anyway (key, time and user), so it does not defeat column pruning of
    the scan; microsecond times spread the salted rows across reducers.
    """
    salted = [c for c in (JOIN_KEY, ts, "user_id") if c in df.columns]
    salt = F.concat(F.lit(_SALT_PREFIX), F.xxhash64(*[F.col(c) for c in salted]).cast("string"))
    key = F.when(_can_match(ts), F.concat(F.lit(_REAL_PREFIX), F.col(JOIN_KEY))).otherwise(salt)
    return df.withColumn(_LEFT_KEY, key)


def _with_null_columns(df: DataFrame, right: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``df`` plus NULL columns typed like ``right[src]``, named per ``columns``."""
    return df.withColumns(
        {dst: F.lit(None).cast(right.schema[src].dataType) for src, dst in columns.items()}
    )


def time_bounded_join(
    left: DataFrame,
    right: DataFrame,
    *,
    left_ts: str,
    right_ts: str,
    columns: dict[str, str],
    tolerance: Duration = DEFAULT_TOLERANCE,
    lookback: Duration | None = None,
    unmatchable: str = "auto",
) -> DataFrame:
    """Left outer join of ``left`` to ``right`` on the auction id and time.

    ``columns`` maps right-hand column names to output names; only those
    are attached. A right row matches when its key equals the left key
    (neither NULL) and ``within_tolerance(left_ts, right_ts, tolerance,
    lookback)`` holds. ``unmatchable`` says how left rows that cannot
    match are handled: ``'salt'`` (the batch default) or ``'bypass'``
    (the stream default).
    """
    if unmatchable == "auto":
        unmatchable = "bypass" if left.isStreaming else "salt"
    out_cols = list(left.columns) + list(columns.values())
    joined = _join_on_probe_key(
        _probe(left, left_ts, unmatchable),
        right,
        left_ts=left_ts,
        right_ts=right_ts,
        columns=columns,
        tolerance=tolerance,
        lookback=lookback,
    ).select(*out_cols)
    if unmatchable == "salt":
        return joined
    rest = _with_null_columns(_unmatchable(left, left_ts), right, columns).select(*out_cols)
    return joined.unionByName(rest)


def _probe(left: DataFrame, left_ts: str, unmatchable: str) -> DataFrame:
    """The left rows that enter the join, with the probe key added."""
    if unmatchable == "salt":
        return _salted_key(left, left_ts)
    if unmatchable == "bypass":
        real = F.concat(F.lit(_REAL_PREFIX), F.col(JOIN_KEY))
        return _matchable(left, left_ts).withColumn(_LEFT_KEY, real)
    raise ValueError(f"unknown handling of unmatchable rows: {unmatchable!r}")


def _join_on_probe_key(
    probe: DataFrame,
    right: DataFrame,
    *,
    left_ts: str,
    right_ts: str,
    columns: dict[str, str],
    tolerance: Duration,
    lookback: Duration | None,
) -> DataFrame:
    rhs = _matchable(right, right_ts).select(
        F.concat(F.lit(_REAL_PREFIX), F.col(JOIN_KEY)).alias(_RIGHT_KEY),
        *[F.col(src).alias(dst) for src, dst in columns.items() if src != right_ts],
        F.col(right_ts),
    )
    cond = (F.col(_LEFT_KEY) == F.col(_RIGHT_KEY)) & within_tolerance(
        F.col(left_ts), F.col(right_ts), tolerance, lookback
    )
    # With a lower time bound the earliest right time no longer tells whether a row has a match.
    spread = lookback is None and not (probe.isStreaming or rhs.isStreaming)
    hot = hot_keys.frequent_values(rhs, _RIGHT_KEY, hot_keys.HOT_ROWS) if spread else []
    if hot:
        joined = hot_keys.spread_left_join(
            probe, rhs, hot, left_key=_LEFT_KEY, right_key=_RIGHT_KEY, left_ts=left_ts, right_ts=right_ts,
            tolerance=tolerance, part_rows=hot_keys.HOT_ROWS,
        )
    else:
        joined = probe.join(rhs, cond, "left")
    joined = joined.drop(_RIGHT_KEY)
    if right_ts in columns:
        joined = joined.withColumnRenamed(right_ts, columns[right_ts])
    return joined


def attribute_conversions(
    impressions: DataFrame,
    conversions: DataFrame,
    *,
    tolerance: Duration = DEFAULT_TOLERANCE,
    lookback: Duration | None = None,
    impression_ts: str = "timestamp",
    conversion_ts: str = "event_timestamp",
    conversion_ts_as: str | None = None,
) -> DataFrame:
    """Attach to every impression the types of conversions on its auction.

    Conversions with no type are dropped first. A conversion matches when
    it shares the impression's non-NULL ``bid_req_id`` and its time is at
    most ``tolerance`` after the impression (and, with ``lookback``, no
    earlier than ``lookback`` before it). Adds ``conversion_type`` as
    stored, and the conversion time as ``conversion_ts_as`` if given. The
    conversion's own user and campaign are never compared or returned.
    """
    columns = {"conversion_type": "conversion_type"}
    if conversion_ts_as:
        columns[conversion_ts] = conversion_ts_as
    return time_bounded_join(
        impressions,
        drop_incomplete(conversions, ["conversion_type"]),
        left_ts=impression_ts,
        right_ts=conversion_ts,
        columns=columns,
        tolerance=tolerance,
        lookback=lookback,
    )


def forward_attribution(
    impressions: DataFrame,
    conversions: DataFrame,
    horizon: Duration = "24 hours",
    *,
    impression_ts: str = "timestamp",
    conversion_ts: str = "event_timestamp",
) -> DataFrame:
    """Conversions from the impression time up to ``horizon`` after it.

    Ordinary forward attribution: both ends inclusive, no conversion
    before its impression. Adds ``conversion_type`` and ``conversion_ts``.
    """
    return attribute_conversions(
        impressions,
        conversions,
        tolerance=horizon,
        lookback=dt.timedelta(0),
        impression_ts=impression_ts,
        conversion_ts=conversion_ts,
        conversion_ts_as="conversion_ts",
    )


def attach_bids(
    impressions: DataFrame,
    bids: DataFrame,
    *,
    tolerance: Duration = DEFAULT_TOLERANCE,
    lookback: Duration | None = None,
    impression_ts: str = "timestamp",
    bid_ts: str = BID_TS,
    unmatchable: str = "auto",
) -> DataFrame:
    """Attach the bid requests of each impression's auction.

    ``bids`` are cleaned bids (see ``clean_bid_requests``). Adds the bid's
    demographics, price, device fields and time as ``bid_req_ts_est``. The
    bid's own user and campaign are dropped, never compared. Retried
    auctions give several rows.
    """
    columns = {c: c for c in BID_FIELDS}
    columns[bid_ts] = BID_TS
    return time_bounded_join(
        impressions,
        bids,
        left_ts=impression_ts,
        right_ts=bid_ts,
        columns=columns,
        tolerance=tolerance,
        lookback=lookback,
        unmatchable=unmatchable,
    )


ENRICHED_COLUMNS = (
    "ad_creative_id",
    "user_id",
    "website",
    "ad_format",
    "geo_location",
    "ad_campaign_id",
    "bid_req_id",
    IMPRESSION_TS,
    "hour_of_day",
    "day_of_week",
    "month",
    "year",
    "country",
    "region",
    "city",
    "conversion_type",
    *BID_FIELDS,
    BID_TS,
)


def enrich_impressions(
    impressions: DataFrame,
    conversions: DataFrame,
    bids: DataFrame,
    *,
    tolerance: Duration = DEFAULT_TOLERANCE,
    lookback: Duration | None = None,
) -> DataFrame:
    """The enriched impression relation behind the joined reports.

    Inputs are cleaned feeds: ``clean_impressions``, ``clean_conversions``
    and ``clean_bid_requests``. Each impression row is joined to its
    conversions, then the result to its bids, both under the same time
    condition relative to the impression time, on one probe key so the
    second join reuses the first join's partitioning. Unmatchable
    impressions (NULL key or time) carry a salted key in batch and bypass
    both joins in streams. Returns the 25 columns of ``ENRICHED_COLUMNS``.
    """
    conv_cols = {"conversion_type": "conversion_type"}
    bid_cols = {c: c for c in BID_FIELDS}
    bid_cols[BID_TS] = BID_TS
    cols = list(ENRICHED_COLUMNS)
    streaming = impressions.isStreaming
    joined = _probe(impressions, IMPRESSION_TS, "bypass" if streaming else "salt")
    for right, right_ts, columns in ((conversions, CONVERSION_TS, conv_cols), (bids, BID_TS, bid_cols)):
        joined = _join_on_probe_key(
            joined,
            right,
            left_ts=IMPRESSION_TS,
            right_ts=right_ts,
            columns=columns,
            tolerance=tolerance,
            lookback=lookback,
        )
    joined = joined.select(*cols)
    if not streaming:
        return joined
    rest = _unmatchable(impressions, IMPRESSION_TS)
    rest = _with_null_columns(rest, conversions, conv_cols)
    rest = _with_null_columns(rest, bids, bid_cols)
    return joined.unionByName(rest.select(*cols))


def enriched_from_feeds(
    impressions: DataFrame,
    conversions: DataFrame,
    bids: DataFrame,
    *,
    tolerance: Duration = DEFAULT_TOLERANCE,
    lookback: Duration | None = None,
    bid_fill: object = "mean",
) -> DataFrame:
    """Clean the three raw feeds and enrich the impressions."""
    return enrich_impressions(
        clean_impressions(impressions),
        clean_conversions(conversions),
        clean_bid_requests(bids, fill=bid_fill),
        tolerance=tolerance,
        lookback=lookback,
    )
