"""Properties of the joins and reports on generated feeds, checked against brute force.

Generated ids, users and times are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from adweave.operators import joins
from adweave.plans import reports
from tests import frames

BASE = dt.datetime(2025, 3, 3, 8, 0, tzinfo=dt.timezone.utc)
KEYS = st.sampled_from(["B0", "B1", "B2", None])
OFFSETS = st.one_of(st.none(), st.integers(min_value=-90, max_value=30).map(lambda m: m * 60))
USERS = st.sampled_from(["U0", "U1", None])


def _time(offset):
    return None if offset is None else BASE + dt.timedelta(seconds=offset)


imp_rows = st.lists(st.tuples(KEYS, OFFSETS, USERS), min_size=1, max_size=8)
conv_rows = st.lists(st.tuples(KEYS, OFFSETS, st.sampled_from(["sale", "Sale", None])), max_size=8)
bid_rows = st.lists(st.tuples(KEYS, OFFSETS), max_size=8)


def _brute_force(imps, convs, bids, tolerance_s=120):
    """Expected enriched (user, conversion_type, bid time) rows by nested loops."""
    out = Counter()
    for key, t, user in imps:
        def ok(k, rt):
            return key is not None and k == key and t is not None and rt is not None and rt <= t + tolerance_s

        cs = [c for k, ct, c in convs if c is not None and ok(k, ct)] or [None]
        bs = [bt for k, bt in bids if ok(k, bt)] or [None]
        for c in cs:
            for b in bs:
                out[(user, c, b)] += 1
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(imps=imp_rows, convs=conv_rows, bids=bid_rows)
def test_enrichment_matches_brute_force_and_laws(spark, imps, convs, bids):
    i_df = frames.impressions(
        spark, [{"bid_req_id": k, "timestamp": _time(t), "user_id": u} for k, t, u in imps]
    )
    c_df = frames.conversions(
        spark,
        [{"bid_req_id": k, "event_timestamp": _time(t), "conversion_type": c} for k, t, c in convs]
        or [{"bid_req_id": "none", "conversion_type": None}],
    )
    b_df = frames.bids(
        spark, [{"bid_req_id": k, "event_timestamp": _time(t)} for k, t in bids] or [{"bid_req_id": "none"}]
    )
    enriched = joins.enriched_from_feeds(i_df, c_df, b_df)
    rows = enriched.select("user_id", "conversion_type", "bid_req_ts_est").collect()
    got = Counter(
        (r.user_id, r.conversion_type, None if r.bid_req_ts_est is None else
         int((r.bid_req_ts_est.replace(tzinfo=dt.timezone.utc) - BASE).total_seconds()))
        for r in rows
    )
    assert got == _brute_force(imps, convs, bids)
    assert len(rows) >= len(imps)

    conversions = enriched.where(F.col("bid_req_ts_est").isNotNull()).where(
        F.col("conversion_type").isNotNull()).count()
    totals = [
        reports.campaign_ctr(enriched, exact=True).agg(F.sum("conversions")).first()[0] or 0,
        reports.website_conversion_rate(enriched, exact=True).agg(F.sum("conversions")).first()[0] or 0,
        reports.user_performance(enriched).agg(F.sum("conversions")).first()[0] or 0,
        reports.conversion_funnel(enriched).agg(F.sum(F.size("conversion_type_list"))).first()[0] or 0,
    ]
    assert totals == [conversions] * 4
