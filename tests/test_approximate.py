"""Approximate distinct counts stay within their stated error bound of the exact counts."""

from __future__ import annotations

from adweave.jobs import analytics, core
from adweave.sources.feeds import read_feed_tables
from pyspark.sql import functions as F


def _within(approx_rows, exact_rows, keys, measure):
    exact = {tuple(r[k] for k in keys): r[measure] for r in exact_rows}
    assert len(exact) == len(approx_rows)
    bad = 0
    for r in approx_rows:
        e = exact[tuple(r[k] for k in keys)]
        if abs(r[measure] - e) > 0.15 * e:
            bad += 1
    assert bad <= 0.01 * len(approx_rows)


def test_campaign_ctr_within_bound(spark, sf01):
    approx = core.campaign_ctr(spark, sf01).collect()
    exact = core.campaign_ctr_exact(spark, sf01).collect()
    _within(approx, exact, ["window", "ad_campaign_id"], "impressions")
    for r in approx:
        want = None if r.impressions == 0 else round(r.conversions / r.impressions + 1e-12, 3)
        assert r.ctr == want


def test_website_rate_within_bound(spark, sf01):
    approx = core.website_conversion_rate(spark, sf01).collect()
    exact = core.website_conversion_rate_exact(spark, sf01).collect()
    _within(approx, exact, ["window", "website", "conversion_type"], "unique_users")


def test_daily_reach_within_bound(spark, sf01):
    approx = analytics.approx_daily_reach(spark, sf01).collect()
    imps = read_feed_tables(spark, sf01).impressions.where(F.col("timestamp").isNotNull())
    exact = (
        imps.groupBy(F.to_date("timestamp").alias("day"), "ad_campaign_id")
        .agg(F.count_distinct("user_id").alias("reach"), F.count(F.lit(1)).alias("impression_rows"))
        .collect()
    )
    _within(approx, exact, ["day", "ad_campaign_id"], "reach")
    rows = {(r.day, r.ad_campaign_id): r.impression_rows for r in exact}
    assert all(rows[(r.day, r.ad_campaign_id)] == r.impression_rows for r in approx)


def test_daily_ctr_adds_up_ten_minute_conversions(spark, sf001):
    daily = analytics.campaign_ctr_daily(spark, sf001)
    ten = core.campaign_ctr_exact(spark, sf001)
    per_day = {
        (r.d, r.ad_campaign_id): r.c
        for r in ten.groupBy(F.to_date("window.start").alias("d"), "ad_campaign_id")
        .agg(F.sum("conversions").alias("c"))
        .collect()
    }
    for r in daily.collect():
        assert per_day[(r.window.start.date(), r.ad_campaign_id)] == r.conversions


def test_reconciliation_agrees_on_tables(spark, sf001):
    rows = analytics.report_reconciliation(spark, sf001).collect()
    assert rows and all(r.agree for r in rows)


def test_coverage_laws(spark, sf001):
    for r in analytics.attribution_coverage(spark, sf001).collect():
        assert r.enriched_rows >= r.impression_rows
        assert r.converted_rows <= r.enriched_rows and r.with_bid_rows <= r.enriched_rows
