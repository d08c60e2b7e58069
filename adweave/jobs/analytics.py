"""Audit and breakdown queries over a folder of feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adweave.jobs.core import enriched, feed_tables
from adweave.operators import cleaning
from adweave.plans import analytics


def attribution_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day: impressions, enriched, converted and bid-matched rows, and impressions without a bid."""
    f = feed_tables(spark, tables_dir)
    imps = cleaning.clean_impressions(f.impressions)
    bids = cleaning.clean_bid_requests(f.bids)
    joined = enriched(spark, tables_dir)
    return analytics.attribution_coverage(imps, joined, bids)


def conversions_by_geo(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, conversions, distinct users and conversion share per country and region."""
    return analytics.conversions_by_geo(enriched(spark, tables_dir))


def hourly_conversion_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, conversions and bid-matched rows per weekday and hour of the impression."""
    return analytics.hourly_conversion_profile(enriched(spark, tables_dir))


def spend_by_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bid count and mean imputed price per window, device type and browser."""
    return analytics.spend_by_device(cleaning.clean_bid_requests(feed_tables(spark, tables_dir).bids))


def approx_daily_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impression rows and approximate distinct users per day and campaign."""
    return analytics.approx_daily_reach(feed_tables(spark, tables_dir).impressions)


def campaign_ctr_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The campaign click-through measures over UTC days, exact users."""
    return analytics.campaign_ctr_daily(enriched(spark, tables_dir))


def report_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per window, the conversions each windowed report counts and whether they agree."""
    return analytics.report_reconciliation(enriched(spark, tables_dir))




def bid_win_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Auctions bid, auctions won and the win rate per day and campaign of the bid."""
    f = feed_tables(spark, tables_dir)
    return analytics.bid_win_rate(f.bids, f.impressions)


def conversion_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Impression-conversion pairs on one auction per whole minute of lag."""
    f = feed_tables(spark, tables_dir)
    return analytics.conversion_lag_profile(f.impressions, f.conversions)
