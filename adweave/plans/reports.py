"""The six report tables and their exact and ranked variants.

The funnel, campaign, website and user-performance reports read the
enriched impression relation and bucket it by
the ten-minute window of the **bid** time, so impressions without a
matching bid appear only in the user profiles. Counts of "impressions"
count distinct users, not rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweave.functions.scalar import audit_stamp, rounded_ratio, spend_tier
from adweave.operators.aggregates import (
    REPORT_WINDOW,
    collect_ordered_lists,
    count_conversions,
    distinct_users,
    tumbling_aggregate,
)
from adweave.schemas import BID_TS


def avg_spent(
    clean_bids: DataFrame,
    *,
    as_of: dt.datetime | None = None,
    ordered: bool = True,
    window: str = REPORT_WINDOW,
) -> DataFrame:
    """Mean imputed bid price per window and bidding user, with a spend tier.

    Input: cleaned bids (prices imputed). Groups by the window of the bid
    time and the **bid's** user (NULL user is a group); rows without a time
    are left out. ``avg_spent_threshold`` is 'low' below 0.4, 'high' from
    0.7, otherwise 'moderate' (also for a NULL mean). With ``ordered`` the
    result is sorted by ``avg_spent`` descending, which needs a global
    range shuffle; writers pass ``ordered=False``.
    """
    df = tumbling_aggregate(
        clean_bids, BID_TS, ["user_id"], [F.avg("bid_price").alias("avg_spent")], window
    )
    df = df.withColumn("avg_spent_threshold", spend_tier(F.col("avg_spent")))
    df = audit_stamp(df, as_of)
    return df.orderBy(F.desc("avg_spent")) if ordered else df


def top_spenders(
    clean_bids: DataFrame, k: int = 100, *, window: str = REPORT_WINDOW
) -> DataFrame:
    """The ``k`` highest-spending (window, user) pairs of ``avg_spent``.

    Order: ``avg_spent`` descending with NULL last, window start
    ascending, ``user_id`` ascending with NULL last. Spark keeps a top-k
    heap per partition, so only ``k`` rows per task reach the final
    merge; the rank is numbered over those ``k`` rows alone.
    """
    spend = avg_spent(clean_bids, ordered=False, window=window)
    order = [
        F.col("avg_spent").desc_nulls_last(),
        F.col("window.start").asc(),
        F.col("user_id").asc_nulls_last(),
    ]
    top = spend.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        F.col("rank").cast("int"),
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "user_id",
        "avg_spent",
        "avg_spent_threshold",
    )


def user_profiles(enriched: DataFrame, *, as_of: dt.datetime | None = None) -> DataFrame:
    """One demographic row per enriched row: the impression's user and place, the bid's demographics.

    Not deduplicated; impressions without a bid keep NULL demographics.
    """
    df = enriched.select("user_id", "geo_location", "user_age", "user_gender", "user_interests")
    return audit_stamp(df, as_of)


def conversion_funnel(
    enriched: DataFrame, *, as_of: dt.datetime | None = None, window: str = REPORT_WINDOW
) -> DataFrame:
    """Campaigns and conversion types of converted impressions per window and user.

    Both lists skip their own NULLs, so a NULL campaign makes
    ``ad_campaign_list`` shorter than ``conversion_type_list``. Elements
    are ordered by bid time, then campaign, then type.
    """
    converted = enriched.where(F.col("conversion_type").isNotNull())
    rows_agg, lists = collect_ordered_lists(
        [BID_TS, "ad_campaign_id", "conversion_type"],
        {"ad_campaign_list": "ad_campaign_id", "conversion_type_list": "conversion_type"},
    )
    df = tumbling_aggregate(converted, BID_TS, ["user_id"], [rows_agg], window)
    df = df.select("window", "user_id", *[c.alias(n) for n, c in lists.items()])
    return audit_stamp(df, as_of)


def campaign_ctr(
    enriched: DataFrame,
    *,
    exact: bool = False,
    as_of: dt.datetime | None = None,
    window: str = REPORT_WINDOW,
    stamp: bool = True,
) -> DataFrame:
    """Distinct users, conversions and their ratio per window and campaign.

    ``impressions`` counts distinct non-NULL users (approximate unless
    ``exact``), so ``ctr`` = conversions / impressions can exceed 1; it is
    NULL when a group has no user.
    """
    df = tumbling_aggregate(
        enriched,
        BID_TS,
        ["ad_campaign_id"],
        [
            distinct_users("user_id", exact).alias("impressions"),
            count_conversions().alias("conversions"),
        ],
        window,
    )
    df = df.withColumn("ctr", rounded_ratio(F.col("conversions"), F.col("impressions")))
    return audit_stamp(df, as_of) if stamp else df


def website_conversion_rate(
    enriched: DataFrame,
    *,
    exact: bool = False,
    as_of: dt.datetime | None = None,
    window: str = REPORT_WINDOW,
) -> DataFrame:
    """Conversions, distinct users and their ratio per window, website and conversion type.

    The NULL type is a group with 0 conversions, so this is not a
    per-site rate: each type's rate is conversions of that type over its
    own converting users.
    """
    df = tumbling_aggregate(
        enriched,
        BID_TS,
        ["website", "conversion_type"],
        [
            count_conversions().alias("conversions"),
            distinct_users("user_id", exact).alias("unique_users"),
        ],
        window,
    )
    df = df.withColumn(
        "conversion_rate", rounded_ratio(F.col("conversions"), F.col("unique_users"))
    )
    return audit_stamp(df, as_of)


def user_performance(
    enriched: DataFrame, *, as_of: dt.datetime | None = None, window: str = REPORT_WINDOW
) -> DataFrame:
    """The click-through measures per window and user.

    ``impressions`` is the number of distinct non-NULL users in a group
    keyed by user, so it is 1 for a user and 0 for the NULL group; it is
    derived from the key instead of a per-group sketch. ``ctr`` therefore
    equals ``conversions`` for a user and is NULL for the NULL group.
    """
    df = tumbling_aggregate(
        enriched, BID_TS, ["user_id"], [count_conversions().alias("conversions")], window
    )
    df = df.select(
        "window",
        "user_id",
        F.when(F.col("user_id").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("long").alias(
            "impressions"
        ),
        "conversions",
    )
    df = df.withColumn("ctr", rounded_ratio(F.col("conversions"), F.col("impressions")))
    return audit_stamp(df, as_of)
