"""Cleaning, enrichment and the six reports over a folder of feed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adweave.operators import cleaning, joins
from adweave.plans import reports
from adweave.session import use_utc
from adweave.sources.feeds import Feeds, read_feed_tables

# Lookback used by the bounded attribution query and the streaming jobs.
DEFAULT_LOOKBACK = "1 hour"


def feed_tables(spark: SparkSession, tables_dir: str) -> Feeds:
    """The three feed tables of ``tables_dir``, in a UTC session."""
    use_utc(spark)
    return read_feed_tables(spark, tables_dir)


def enriched(spark: SparkSession, tables_dir: str, lookback: str | dt.timedelta | None = None) -> DataFrame:
    """The enriched impression relation, optionally with a lookback bound on both joins."""
    f = feed_tables(spark, tables_dir)
    return joins.enriched_from_feeds(f.impressions, f.conversions, f.bids, lookback=lookback)


def clean_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions with the standard time column, calendar parts and place parts."""
    return cleaning.clean_impressions(feed_tables(spark, tables_dir).impressions)


def clean_bid_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bids with browser marked and prices imputed with the rounded global mean."""
    return cleaning.clean_bid_requests(feed_tables(spark, tables_dir).bids)


def clean_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions that have a type, with the standard time column."""
    return cleaning.clean_conversions(feed_tables(spark, tables_dir).conversions)


def bid_price_mean(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Priced-row count, global mean bid price and the rounded fill value."""
    return cleaning.price_stats(feed_tables(spark, tables_dir).bids)


def enriched_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every impression joined to its conversions and bids under the two-minute condition."""
    return enriched(spark, tables_dir)


def converted_impressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The enriched rows that carry a conversion."""
    return enriched(spark, tables_dir).where(F.col("conversion_type").isNotNull())


def attribute_conversions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions with the types of conversions on their auction up to two minutes after."""
    f = feed_tables(spark, tables_dir)
    return joins.attribute_conversions(f.impressions, f.conversions)


def bounded_attribution(
    spark: SparkSession, tables_dir: str, lookback: str = DEFAULT_LOOKBACK
) -> DataFrame:
    """Attribution also bounded below by a lookback (one hour by default)."""
    f = feed_tables(spark, tables_dir)
    return joins.attribute_conversions(f.impressions, f.conversions, lookback=lookback)


def forward_attribution(spark: SparkSession, tables_dir: str, horizon: str = "24 hours") -> DataFrame:
    """Conversions from the impression time up to a horizon (24 hours by default)."""
    f = feed_tables(spark, tables_dir)
    return joins.forward_attribution(f.impressions, f.conversions, horizon)


def attach_bids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impressions with the bids of their auction up to two minutes after, demographics and price."""
    f = feed_tables(spark, tables_dir)
    return joins.attach_bids(f.impressions, cleaning.clean_bid_requests(f.bids))


def avg_spent(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean imputed bid price and spend tier per ten-minute window and bidding user."""
    return reports.avg_spent(cleaning.clean_bid_requests(feed_tables(spark, tables_dir).bids))


def top_spenders(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k highest-spending (window, user) pairs, fully ordered and ranked."""
    return reports.top_spenders(cleaning.clean_bid_requests(feed_tables(spark, tables_dir).bids), k)


def user_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One demographic profile row per enriched row."""
    return reports.user_profiles(enriched(spark, tables_dir))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Campaign and conversion-type lists of converted impressions per window and user."""
    return reports.conversion_funnel(enriched(spark, tables_dir))


def campaign_ctr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct users, conversions and their ratio per window and campaign (approximate users)."""
    return reports.campaign_ctr(enriched(spark, tables_dir))


def campaign_ctr_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """campaign_ctr with exact distinct user counts."""
    return reports.campaign_ctr(enriched(spark, tables_dir), exact=True)


def website_conversion_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversions, distinct users and their ratio per window, website and type (approximate users)."""
    return reports.website_conversion_rate(enriched(spark, tables_dir))


def website_conversion_rate_exact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """website_conversion_rate with exact distinct user counts."""
    return reports.website_conversion_rate(enriched(spark, tables_dir), exact=True)


def user_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click-through measures per window and user."""
    return reports.user_performance(enriched(spark, tables_dir))
