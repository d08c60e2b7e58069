"""A 20-auction fixture with known shape gives known report counts.

Every id, user, site and time here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from adweave.operators import cleaning, joins
from adweave.plans import reports
from tests import frames

SITES = ["example.com", "sample.com", "test.com"]
# Four low, four moderate and twelve high prices, two of them exactly 0.7.
PRICES = [0.2, 0.3, 0.35, 0.39, 0.4, 0.5, 0.6, 0.69, 0.7, 0.7] + [0.75, 0.8, 0.85, 0.9] * 2 + [0.72, 0.88]
# Sixteen distinct ages, three repeats and one NULL.
AGES = [25, 26, 27, 28, 29, 30, 31, 32, 33, 34, 35, 36, 37, 38, 39, 40, 25, 30, 35, None]


@pytest.fixture(scope="module")
def sample(spark):
    start = dt.datetime(2024, 2, 18, 8, 0, tzinfo=dt.timezone.utc)
    imps, convs, bids = [], [], []
    for i in range(1, 21):
        t = start + dt.timedelta(hours=i - 1, minutes=15 * ((i - 1) % 4))
        click = t - dt.timedelta(minutes=45) if i % 4 == 0 else t + dt.timedelta(minutes=15)
        key = f"BID{i:03d}"
        imps.append(
            {"bid_req_id": key, "user_id": f"USR{(i - 1) % 15 + 1:03d}", "timestamp": t,
             "website": SITES[(i - 1) % 3], "ad_campaign_id": f"CAM{(i - 1) % 3 + 1:03d}"}
        )
        convs.append({"bid_req_id": key, "user_id": f"USR{i:03d}", "event_timestamp": click})
        bids.append(
            {"bid_req_id": key, "user_id": f"USR{i:03d}", "event_timestamp": t, "bid_price": PRICES[i - 1],
             "user_age": AGES[i - 1], "user_gender": None if i == 2 else "Male"}
        )
    i_df = frames.impressions(spark, imps)
    c_df = frames.conversions(spark, convs)
    b_df = frames.bids(spark, bids)
    return cleaning.clean_bid_requests(b_df), joins.enriched_from_feeds(i_df, c_df, b_df)


def test_avg_spent_tiers(sample):
    clean_bids, _ = sample
    rows = reports.avg_spent(clean_bids).collect()
    assert len(rows) == 20
    assert Counter(r.avg_spent_threshold for r in rows) == {"high": 12, "moderate": 4, "low": 4}


def test_user_profiles_and_age_partitions(sample):
    _, enriched = sample
    rows = reports.user_profiles(enriched).collect()
    assert len(rows) == 20
    assert len({r.user_age for r in rows}) == 17


def test_funnel_windows(sample):
    _, enriched = sample
    rows = sorted(reports.conversion_funnel(enriched).collect(), key=lambda r: r.window.start)
    assert len(rows) == 5
    assert rows[0].window.start == dt.datetime(2024, 2, 18, 11, 40)
    assert rows[-1].window.start == dt.datetime(2024, 2, 19, 3, 40)


def test_campaign_and_user_reports(sample):
    _, enriched = sample
    for report in (reports.campaign_ctr(enriched), reports.user_performance(enriched)):
        rows = report.collect()
        assert len(rows) == 20
        assert {r.impressions for r in rows} == {1}
        assert {r.ctr for r in rows} == {0.0, 1.0}


def test_website_rows_per_site(sample):
    _, enriched = sample
    rows = reports.website_conversion_rate(enriched).collect()
    assert len(rows) == 20
    assert Counter(r.website for r in rows) == {"example.com": 7, "sample.com": 7, "test.com": 6}
    nulls = Counter(r.website for r in rows if r.conversion_type is None)
    assert nulls == {"example.com": 5, "sample.com": 5, "test.com": 5}
