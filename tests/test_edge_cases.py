"""Semantics that are easy to get wrong, each checked on a few hand-built rows."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from adweave.functions.scalar import spend_tier
from adweave.operators import cleaning, joins
from adweave.plans import analytics, reports
from tests import frames
from tests.frames import ts


def _enrich(spark, imps, convs, bids, **kw):
    return joins.enriched_from_feeds(imps, convs, bids, **kw)


def test_two_minute_limit_is_inclusive_to_the_microsecond(spark):
    imps = frames.impressions(spark, [{"timestamp": ts("2025-03-03 08:00:00")}])
    convs = frames.conversions(
        spark,
        [
            {"conversion_type": "sale", "event_timestamp": ts("2025-03-03 08:02:00")},
            {"conversion_type": "signup", "event_timestamp": ts("2025-03-03 08:02:00.000001")},
        ],
    )
    got = joins.attribute_conversions(imps, convs).select("conversion_type").collect()
    assert [r.conversion_type for r in got] == ["sale"]


def test_earlier_conversions_match_unless_a_lookback_is_set(spark):
    imps = frames.impressions(spark, [{"timestamp": ts("2025-03-04 08:00:00")}])
    convs = frames.conversions(spark, [{"event_timestamp": ts("2025-03-03 08:00:00")}])
    assert joins.attribute_conversions(imps, convs).first().conversion_type == "sale"
    bounded = joins.attribute_conversions(imps, convs, lookback="1 hour").collect()
    assert len(bounded) == 1 and bounded[0].conversion_type is None


def test_forward_attribution_never_looks_back(spark):
    imps = frames.impressions(spark, [{"timestamp": ts("2025-03-03 08:00:00")}])
    convs = frames.conversions(
        spark,
        [
            {"conversion_type": "before", "event_timestamp": ts("2025-03-03 07:59:59")},
            {"conversion_type": "at", "event_timestamp": ts("2025-03-03 08:00:00")},
            {"conversion_type": "edge", "event_timestamp": ts("2025-03-04 08:00:00")},
            {"conversion_type": "after", "event_timestamp": ts("2025-03-04 08:00:01")},
        ],
    )
    got = sorted(r.conversion_type for r in joins.forward_attribution(imps, convs, "24 hours").collect())
    assert got == ["at", "edge"]


def test_impressions_counts_distinct_users_so_ctr_can_exceed_one(spark):
    imps = frames.impressions(
        spark, [{"bid_req_id": f"B{i}", "timestamp": ts("2025-03-03 08:00:00")} for i in range(3)]
    )
    convs = frames.conversions(spark, [{"bid_req_id": f"B{i}"} for i in range(3)])
    bids = frames.bids(spark, [{"bid_req_id": f"B{i}"} for i in range(3)])
    enriched = _enrich(spark, imps, convs, bids)
    row = reports.campaign_ctr(enriched, exact=True).first()
    assert (row.impressions, row.conversions, row.ctr) == (1, 3, 3.0)
    perf = reports.user_performance(enriched).first()
    assert (perf.impressions, perf.conversions, perf.ctr) == (1, 3, 3.0)


def test_impressions_without_a_bid_appear_only_in_user_profiles(spark):
    imps = frames.impressions(
        spark,
        [
            {"bid_req_id": "B1", "user_id": "with-bid"},
            {"bid_req_id": "NOBID", "user_id": "no-bid"},
            {"bid_req_id": None, "user_id": "null-key"},
        ],
    )
    convs = frames.conversions(spark, [{"bid_req_id": "NOBID"}, {"bid_req_id": None}])
    bids = frames.bids(spark, [{"bid_req_id": "B1"}])
    enriched = _enrich(spark, imps, convs, bids)
    profiles = {r["user_id"]: r for r in frames.as_dicts(reports.user_profiles(enriched))}
    assert set(profiles) == {"with-bid", "no-bid", "null-key"}
    assert profiles["no-bid"]["user_age"] is None and profiles["null-key"]["user_gender"] is None
    for report in (
        reports.conversion_funnel(enriched),
        reports.campaign_ctr(enriched),
        reports.website_conversion_rate(enriched),
        reports.user_performance(enriched),
    ):
        if "user_id" in report.columns:
            assert {r.user_id for r in report.collect()} <= {"with-bid"}
        assert report.count() <= 1


def test_user_and_campaign_come_from_the_impression_side(spark):
    imps = frames.impressions(spark, [{"user_id": "IMP-USER", "ad_campaign_id": "IMP-CAM"}])
    convs = frames.conversions(spark, [{"user_id": "CONV-USER", "ad_campaign_id": "CONV-CAM"}])
    bids = frames.bids(spark, [{"user_id": "BID-USER", "ad_campaign_id": "BID-CAM"}])
    enriched = _enrich(spark, imps, convs, bids)
    assert reports.avg_spent(cleaning.clean_bid_requests(bids)).first().user_id == "BID-USER"
    assert reports.user_profiles(enriched).first().user_id == "IMP-USER"
    assert reports.conversion_funnel(enriched).first().user_id == "IMP-USER"
    assert reports.user_performance(enriched).first().user_id == "IMP-USER"
    assert reports.campaign_ctr(enriched).first().ad_campaign_id == "IMP-CAM"


def test_m_conversions_times_n_bids_rows(spark):
    imps = frames.impressions(spark, [{}])
    convs = frames.conversions(spark, [{"conversion_type": "a"}, {"conversion_type": "b"}])
    bids = frames.bids(spark, [{"bid_price": 0.1}, {"bid_price": 0.2}])
    assert _enrich(spark, imps, convs, bids).count() == 4


def test_website_rate_is_per_conversion_type(spark):
    imps = frames.impressions(
        spark, [{"bid_req_id": "B1", "user_id": "U1"}, {"bid_req_id": "B2", "user_id": "U2"}]
    )
    convs = frames.conversions(spark, [{"bid_req_id": "B1"}])
    bids = frames.bids(spark, [{"bid_req_id": "B1"}, {"bid_req_id": "B2"}])
    rows = reports.website_conversion_rate(_enrich(spark, imps, convs, bids), exact=True).collect()
    rates = sorted((r.conversion_type or "", r.conversion_rate) for r in rows)
    assert rates == [("", 0.0), ("sale", 1.0)]


def test_null_campaign_shortens_only_the_campaign_list(spark):
    imps = frames.impressions(
        spark,
        [{"bid_req_id": "B1", "ad_campaign_id": None}, {"bid_req_id": "B2", "ad_campaign_id": "CAM2"}],
    )
    convs = frames.conversions(spark, [{"bid_req_id": "B1"}, {"bid_req_id": "B2"}])
    bids = frames.bids(spark, [{"bid_req_id": "B1"}, {"bid_req_id": "B2"}])
    row = reports.conversion_funnel(_enrich(spark, imps, convs, bids)).first()
    assert row.ad_campaign_list == ["CAM2"]
    assert sorted(row.conversion_type_list) == ["sale", "sale"]


def test_geo_parts(spark):
    imps = frames.impressions(
        spark,
        [
            {"geo_location": None},
            {"geo_location": "A-B"},
            {"geo_location": "A-B-C-D"},
            {"geo_location": "A--C"},
        ],
    )
    got = {
        (r.geo_location, r.country, r.region, r.city)
        for r in cleaning.clean_impressions(imps).collect()
    }
    assert got == {
        ("Unknown", "Unknown", None, None),
        ("A-B", "A", "B", None),
        ("A-B-C-D", "A", "B", "C"),
        ("A--C", "A", "", "C"),
    }


def test_time_features_in_utc(spark):
    imps = frames.impressions(spark, [{"timestamp": ts("2025-03-09 23:30:00")}, {"timestamp": None}])
    rows = {
        r.hour_of_day: r for r in cleaning.clean_impressions(imps).collect() if r.hour_of_day is not None
    }
    r = rows[23]
    assert (r.day_of_week, r.month, r.year) == (1, 3, 2025)  # 2025-03-09 is a Sunday


def test_price_imputation_with_mean_nan_and_all_null(spark):
    bids = frames.bids(
        spark,
        [
            {"bid_req_id": "a", "bid_price": 0.2},
            {"bid_req_id": "b", "bid_price": 0.6},
            {"bid_req_id": "c", "bid_price": None},
            {"bid_req_id": "d", "bid_price": float("nan")},
        ],
    )
    prices = {r.bid_req_id: r.bid_price for r in cleaning.clean_bid_requests(bids).collect()}
    assert prices == {"a": 0.2, "b": 0.6, "c": 0.4, "d": 0.4}
    stats = cleaning.price_stats(bids).first()
    assert (stats.priced_rows, stats.fill_value) == (2, 0.4)
    empty = frames.bids(spark, [{"bid_price": None}, {"bid_price": float("nan")}])
    assert [r.bid_price for r in cleaning.clean_bid_requests(empty).collect()] == [None, None]
    assert cleaning.price_stats(empty).first().fill_value is None


def test_fill_value_rounds_half_up(spark):
    bids = frames.bids(spark, [{"bid_price": 0.125}])
    assert cleaning.price_stats(bids).first().fill_value == 0.13


def test_all_null_users_give_zero_and_null_ratio(spark):
    imps = frames.impressions(spark, [{"user_id": None}])
    enriched = _enrich(spark, imps, frames.conversions(spark, [{}]), frames.bids(spark, [{}]))
    for exact in (False, True):
        row = reports.campaign_ctr(enriched, exact=exact).first()
        assert (row.impressions, row.conversions, row.ctr) == (0, 1, None)
    perf = reports.user_performance(enriched).first()
    assert (perf.user_id, perf.impressions, perf.ctr) == (None, 0, None)


def test_spend_tier_edges(spark):
    df = spark.createDataFrame([(0.39,), (0.4,), (0.69,), (0.7,), (None,)], "x double")
    got = [r.t for r in df.select(spend_tier(F.col("x")).alias("t")).collect()]
    assert got == ["low", "moderate", "moderate", "high", "moderate"]


def test_window_boundaries(spark):
    bids = frames.bids(
        spark,
        [
            {"user_id": "U", "event_timestamp": ts("2025-03-03 08:09:59")},
            {"user_id": "U", "event_timestamp": ts("2025-03-03 08:10:00")},
            {"user_id": "U", "event_timestamp": None},
        ],
    )
    starts = sorted(r.window.start for r in reports.avg_spent(cleaning.clean_bid_requests(bids)).collect())
    assert starts == [dt.datetime(2025, 3, 3, 8, 0), dt.datetime(2025, 3, 3, 8, 10)]


def test_conversion_without_type_is_dropped_and_impression_kept(spark):
    imps = frames.impressions(spark, [{}])
    convs = frames.conversions(spark, [{"conversion_type": None}])
    rows = joins.attribute_conversions(imps, convs).collect()
    assert len(rows) == 1 and rows[0].conversion_type is None


def test_case_and_padding_are_distinct_values(spark):
    imps = frames.impressions(spark, [{"bid_req_id": "B1"}])
    convs = frames.conversions(
        spark, [{"conversion_type": "sale"}, {"conversion_type": "Sale"}, {"conversion_type": " sale "}]
    )
    bids = frames.bids(spark, [{}])
    rows = reports.website_conversion_rate(_enrich(spark, imps, convs, bids), exact=True).collect()
    assert sorted(r.conversion_type for r in rows) == [" sale ", "Sale", "sale"]


def test_avg_spent_is_sorted_descending(spark):
    bids = frames.bids(
        spark,
        [{"user_id": f"U{i}", "bid_price": p} for i, p in enumerate([0.3, 0.9, 0.5, 0.1])],
    )
    got = [r.avg_spent for r in reports.avg_spent(cleaning.clean_bid_requests(bids)).collect()]
    assert got == sorted(got, reverse=True)


def test_top_spenders_order_and_rank(spark):
    bids = frames.bids(
        spark,
        [
            {"user_id": "b", "bid_price": 0.9},
            {"user_id": "a", "bid_price": 0.9},
            {"user_id": None, "bid_price": 0.9},
            {"user_id": "c", "bid_price": 0.1},
        ],
    )
    rows = reports.top_spenders(cleaning.clean_bid_requests(bids), k=3).collect()
    assert [(r["rank"], r.user_id) for r in rows] == [(1, "a"), (2, "b"), (3, None)]


def test_reconciliation_agrees(spark):
    imps = frames.impressions(spark, [{"bid_req_id": f"B{i}", "user_id": f"U{i % 2}"} for i in range(4)])
    convs = frames.conversions(spark, [{"bid_req_id": f"B{i}"} for i in range(3)])
    bids = frames.bids(spark, [{"bid_req_id": f"B{i}"} for i in range(4)])
    rows = analytics.report_reconciliation(_enrich(spark, imps, convs, bids)).collect()
    assert rows and all(r.agree for r in rows)
    assert sum(r.funnel_conversions for r in rows) == 3


@pytest.mark.parametrize("bad", ["Batch", "stream", ""])
def test_unknown_mode_is_an_error(spark, bad):
    from adweave.sources.feeds import ingest_feeds

    with pytest.raises(ValueError):
        ingest_feeds(spark, "/nonexistent/a", "/nonexistent/b", "/nonexistent/c", bad)
