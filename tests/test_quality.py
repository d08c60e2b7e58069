"""Validation findings fire on broken frames and never raise."""

from __future__ import annotations

from adweave.jobs import quality as quality_jobs
from adweave.sources.feeds import read_stored_tables
from tests import frames


def test_validation_report_equals_null_profile_on_tables(spark, sf001):
    report = quality_jobs.feed_validation_report(spark, sf001)
    profile = quality_jobs.feed_null_profile(spark, sf001)
    assert {r.check for r in report.collect()} == {"null_values"}
    assert {(r.feed, r.column, r.n) for r in report.collect()} == {
        (r.feed, r.column, r.nulls) for r in profile.collect()
    }
    alerts = quality_jobs.validation_alerts(spark, sf001).collect()
    assert {a.feed for a in alerts} == {r.feed for r in profile.collect()}


def test_report_sees_the_columns_a_table_really_has(spark, sf001, scratch_dir):
    feeds = read_stored_tables(spark, sf001)
    feeds.impressions.drop("geo_location").write.parquet(f"{scratch_dir}/ad_impressions.parquet")
    feeds.conversions.write.parquet(f"{scratch_dir}/conversions.parquet")
    aged = feeds.bids.withColumn("user_age", feeds.bids["user_age"].cast("string"))
    aged.write.parquet(f"{scratch_dir}/bid_requests.parquet")
    found = {(r.check, r.column) for r in quality_jobs.feed_validation_report(spark, scratch_dir).collect()}
    assert ("missing_column", "geo_location") in found and ("type_mismatch", "user_age") in found
