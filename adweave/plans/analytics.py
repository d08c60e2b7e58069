"""Audits and breakdowns built on the cleaned feeds and the enriched relation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.functions.scalar import rounded_ratio
from adweave.operators.aggregates import (
    REPORT_WINDOW,
    count_conversions,
    distinct_users,
    tumbling_aggregate,
)
from adweave.operators.joins import DEFAULT_TOLERANCE, JOIN_KEY, Duration, attach_bids
from adweave.plans import reports
from adweave.schemas import BID_TS, IMPRESSION_TS


def _sum_tagged(parts: list[DataFrame], keys: list[str], measures: list[str]) -> DataFrame:
    """Union partial aggregates that each fill some measures, then add them up per key.

    Missing measures count as 0, so a key absent from one part still gets
    a row with zeros there.
    """
    aligned = [
        p.select(*keys, *[(F.col(m) if m in p.columns else F.lit(0)).cast("long").alias(m) for m in measures])
        for p in parts
    ]
    union = aligned[0]
    for p in aligned[1:]:
        union = union.unionByName(p)
    return union.groupBy(*keys).agg(*[F.sum(m).cast("long").alias(m) for m in measures])


def attribution_coverage(
    clean_impressions: DataFrame,
    enriched: DataFrame,
    clean_bids: DataFrame,
    *,
    tolerance: Duration = DEFAULT_TOLERANCE,
    lookback: Duration | None = None,
) -> DataFrame:
    """Per UTC day of the impression: how many rows the joins matched and kept.

    ``impression_rows`` counts impressions; ``enriched_rows``,
    ``converted_rows`` and ``with_bid_rows`` count enriched rows;
    ``unmatched_bid_impressions`` counts impressions with no bid under the
    time condition. Those are kept by the user profiles but fall out of
    the windowed reports. They are counted on the impression-to-bid join
    alone, where each unmatched impression is exactly one row with no bid
    time however many conversions it has; that join shuffles the same
    columns as the enrichment, so Spark reuses its shuffles. A NULL
    impression time forms the NULL day.
    """
    day = F.to_date(F.col(IMPRESSION_TS)).alias("day")
    impressions = clean_impressions.groupBy(day).agg(F.count(F.lit(1)).alias("impression_rows"))
    joined = enriched.groupBy(day).agg(
        F.count(F.lit(1)).alias("enriched_rows"),
        F.count("conversion_type").alias("converted_rows"),
        F.count(BID_TS).alias("with_bid_rows"),
    )
    with_bids = attach_bids(
        clean_impressions, clean_bids, tolerance=tolerance, lookback=lookback, impression_ts=IMPRESSION_TS
    )
    unmatched = (
        with_bids.where(F.col(BID_TS).isNull())
        .groupBy(day)
        .agg(F.count(F.lit(1)).alias("unmatched_bid_impressions"))
    )
    measures = [
        "impression_rows",
        "enriched_rows",
        "converted_rows",
        "with_bid_rows",
        "unmatched_bid_impressions",
    ]
    return _sum_tagged([impressions, joined, unmatched], ["day"], measures)


def conversions_by_geo(enriched: DataFrame) -> DataFrame:
    """Rows, conversions, exact distinct users and conversion share per country and region."""
    df = enriched.groupBy("country", "region").agg(
        F.count(F.lit(1)).alias("enriched_rows"),
        count_conversions().alias("conversions"),
        distinct_users("user_id", exact=True).alias("users"),
    )
    return df.withColumn("conversion_share", rounded_ratio(F.col("conversions"), F.col("enriched_rows")))


def hourly_conversion_profile(enriched: DataFrame) -> DataFrame:
    """Rows, conversions and bid-matched rows per weekday and hour of the impression."""
    return enriched.groupBy("day_of_week", "hour_of_day").agg(
        F.count(F.lit(1)).alias("enriched_rows"),
        count_conversions().alias("conversions"),
        F.count(BID_TS).alias("with_bid_rows"),
    )


def spend_by_device(clean_bids: DataFrame, window: str = REPORT_WINDOW) -> DataFrame:
    """Bid count and mean imputed price per window, device type and browser."""
    return tumbling_aggregate(
        clean_bids,
        BID_TS,
        ["device_type", "browser"],
        [F.count(F.lit(1)).alias("bids"), F.avg("bid_price").alias("avg_bid_price")],
        window,
    )


def approx_daily_reach(impressions: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Impression rows (exact) and approximate distinct users per UTC day and campaign."""
    return (
        impressions.where(F.col(ts).isNotNull())
        .groupBy(F.to_date(F.col(ts)).alias("day"), F.col("ad_campaign_id"))
        .agg(
            F.count(F.lit(1)).alias("impression_rows"),
            distinct_users("user_id").alias("reach"),
        )
    )


def campaign_ctr_daily(enriched: DataFrame) -> DataFrame:
    """The campaign click-through measures over UTC days, with exact distinct users."""
    return reports.campaign_ctr(enriched, exact=True, window="1 day", stamp=False)


def report_reconciliation(enriched: DataFrame) -> DataFrame:
    """Per window, the conversions each windowed report counts, and whether they agree.

    Builds the funnel, campaign, website and user reports from the same
    enriched relation (Spark reuses its scans and shuffles across them),
    sums each per window, and lines the sums up with one more small
    aggregate.
    """
    funnel = reports.conversion_funnel(enriched).groupBy("window").agg(
        F.sum(F.size("conversion_type_list")).alias("funnel_conversions")
    )
    campaign = reports.campaign_ctr(enriched, stamp=False).groupBy("window").agg(
        F.sum("conversions").alias("campaign_conversions")
    )
    website = reports.website_conversion_rate(enriched).groupBy("window").agg(
        F.sum("conversions").alias("website_conversions")
    )
    user = reports.user_performance(enriched).groupBy("window").agg(
        F.sum("conversions").alias("user_conversions")
    )
    measures = ["funnel_conversions", "campaign_conversions", "website_conversions", "user_conversions"]
    df = _sum_tagged([funnel, campaign, website, user], ["window"], measures)
    agree = (
        (F.col("funnel_conversions") == F.col("campaign_conversions"))
        & (F.col("campaign_conversions") == F.col("website_conversions"))
        & (F.col("website_conversions") == F.col("user_conversions"))
    )
    return df.withColumn("agree", agree)


def bid_win_rate(bids: DataFrame, impressions: DataFrame, bid_ts: str = "event_timestamp") -> DataFrame:
    """Auctions bid, auctions won and the win rate per UTC day and campaign of the bid.

    An auction (a non-NULL ``bid_req_id`` with a bid time) is won when any
    impression names it. Retried auctions count once per group. The won
    ids are deduplicated (map-side first) and attached with a left join,
    so each bid is flagged without collecting anything. Auctions are then
    reduced to one row per (day, campaign, auction) and counted, two plain
    aggregates with map-side combining, so the counts are exact.
    """
    won = (
        impressions.where(F.col(JOIN_KEY).isNotNull())
        .select(F.col(JOIN_KEY).alias("_won_key"))
        .distinct()
        .withColumn("_won", F.lit(True))
    )
    auctions = bids.where(F.col(JOIN_KEY).isNotNull() & F.col(bid_ts).isNotNull()).select(
        F.to_date(F.col(bid_ts)).alias("day"), "ad_campaign_id", JOIN_KEY
    )
    flagged = auctions.join(won, F.col(JOIN_KEY) == F.col("_won_key"), "left")
    per_auction = flagged.groupBy("day", "ad_campaign_id", JOIN_KEY).agg(
        F.max(F.coalesce(F.col("_won"), F.lit(False))).alias("_won")
    )
    df = per_auction.groupBy("day", "ad_campaign_id").agg(
        F.count(F.lit(1)).alias("auctions"),
        F.count_if(F.col("_won")).alias("won_auctions"),
    )
    return df.withColumn("win_rate", rounded_ratio(F.col("won_auctions"), F.col("auctions")))


def conversion_lag_profile(impressions: DataFrame, conversions: DataFrame) -> DataFrame:
    """How far conversions on an auction fall from its impression, per whole minute.

    Pairs an impression with each conversion that has a type and names the
    same auction (both with times), and counts pairs per ``lag_minute`` =
    floor((conversion time - impression time) / 60 s); negative when the
    conversion came first. This is the evidence for choosing the
    attribution tolerance and lookback. Pairs exist only within one
    auction, an equi-join on the auction id; NULL keys never pair. Rows of
    one auction and time are counted before the join and their counts
    multiplied, so a hot auction's copies are never paired one by one.
    """
    imps = (
        impressions.where(F.col(JOIN_KEY).isNotNull() & F.col("timestamp").isNotNull())
        .groupBy(JOIN_KEY, F.col("timestamp").alias("_imp_ts"))
        .agg(F.count(F.lit(1)).alias("_imps"))
    )
    convs = (
        conversions.where(
            F.col(JOIN_KEY).isNotNull()
            & F.col("event_timestamp").isNotNull()
            & F.col("conversion_type").isNotNull()
        )
        .groupBy(F.col(JOIN_KEY).alias("_conv_key"), F.col("event_timestamp").alias("_conv_ts"))
        .agg(F.count(F.lit(1)).alias("_convs"))
    )
    pairs = imps.join(convs, F.col(JOIN_KEY) == F.col("_conv_key"), "inner")
    lag_us = F.unix_micros(F.col("_conv_ts")) - F.unix_micros(F.col("_imp_ts"))
    minute = F.floor(lag_us / F.lit(60_000_000)).cast("long").alias("lag_minute")
    return pairs.groupBy(minute).agg(F.sum(F.col("_imps") * F.col("_convs")).alias("pairs"))
