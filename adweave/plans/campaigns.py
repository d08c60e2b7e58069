"""Campaign queries: shared conversion credit, overlapping audiences, spend and clicks."""

from __future__ import annotations

import datetime as dt

from itertools import combinations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adweave.functions.scalar import rounded_ratio, within_tolerance
from adweave.operators.cleaning import impute_price, price_fill_value
from adweave.operators.ranges import range_sums

CREDIT_LOOKBACK = "7 days"
CUBE_COLUMNS = ("day", "ad_campaign_id", "ad_format")


def multi_touch_credit(
    impressions: DataFrame, conversions: DataFrame, lookback: str | dt.timedelta = CREDIT_LOOKBACK
) -> DataFrame:
    """Share each conversion's credit equally among the ads its user saw before it.

    An impression touches a conversion of the same user and campaign if it came no
    more than ``lookback`` earlier and not later. Per campaign and creative:
    ``touching_impressions``, those that touch any conversion, and ``credit``, the
    sum of their shares. Repeated rows count once, conversions without a type not at
    all. Touches are counted by running totals over time, never as pairs of rows.
    """
    keys = ["user_id", "ad_campaign_id"]
    # Rows with equal keys and times have equal touches, so they go on as one with a count.
    ads = impressions.distinct().groupBy(*keys, "timestamp", "ad_creative_id").agg(F.count("*").alias("ads"))
    sold = (
        conversions.where("conversion_type IS NOT NULL").distinct().groupBy(*keys, "event_timestamp").agg(F.count("*").alias("sales"))
    )
    touched = range_sums(
        sold, ads, keys=keys, rows_ts="event_timestamp", events_ts="timestamp", before=lookback, after="0 seconds", sums=["ads"]
    ).where("ads > 0")
    shares = touched.select(*keys, "event_timestamp", "sales", (F.col("sales") / F.col("ads")).alias("share"))
    credited = range_sums(
        ads, shares, keys=keys, rows_ts="timestamp", events_ts="event_timestamp", before="0 seconds", after=lookback, sums=["sales", "share"]
    ).where("sales > 0")
    return credited.groupBy("ad_campaign_id", "ad_creative_id").agg(
        F.sum("ads").alias("touching_impressions"), F.sum(F.col("ads") * F.col("share")).alias("credit")
    )


def campaign_audience_overlap(impressions: DataFrame) -> DataFrame:
    """Users that any two campaigns share, and the share of their joint audience that this is.

    Users who saw the same set of campaigns are counted together, so pairs are made
    once for each different set; a set has at most as many members as there are
    campaigns, whatever the number of impressions.
    """
    seen = impressions.where("user_id IS NOT NULL AND ad_campaign_id IS NOT NULL").select("user_id", "ad_campaign_id").distinct()
    sets = (
        seen.groupBy("user_id").agg(F.array_sort(F.collect_list("ad_campaign_id")).alias("campaigns"))
        .groupBy("campaigns").agg(F.count("*").alias("users"))
    )
    sizes = sets.select(F.explode("campaigns").alias("campaign"), "users").groupBy("campaign").agg(F.sum("users").alias("users"))
    first = sets.where("size(campaigns) > 1").select(F.posexplode("campaigns").alias("place", "campaign_a"), "campaigns", "users")
    later = F.slice("campaigns", F.col("place") + 2, F.size("campaigns"))
    shared = (
        first.select("campaign_a", F.explode(later).alias("campaign_b"), "users")
        .groupBy("campaign_a", "campaign_b").agg(F.sum("users").alias("shared_users"))
    )
    return (
        shared.join(sizes.select(F.col("campaign").alias("campaign_a"), F.col("users").alias("users_a")), "campaign_a")
        .join(sizes.select(F.col("campaign").alias("campaign_b"), F.col("users").alias("users_b")), "campaign_b")
        .select(
            "campaign_a", "campaign_b", "users_a", "users_b", "shared_users",
            (F.col("shared_users") / (F.col("users_a") + F.col("users_b") - F.col("shared_users"))).alias("overlap"),
        )
    )


def auction_prices(bids: DataFrame) -> DataFrame:
    """``bid_req_id`` and its latest bid: ``event_timestamp, bid_price, ad_campaign_id``.

    Missing prices are filled first. Ties go to the higher price, then to the last
    campaign; NULL ranks lowest. One aggregate finds the bid, so an auction with very
    many bids costs one row per task.
    """
    filled = impute_price(bids, price_fill_value(bids)).where("bid_req_id IS NOT NULL")
    latest = F.max(F.struct("event_timestamp", "bid_price", "ad_campaign_id")).alias("latest")
    return filled.groupBy("bid_req_id").agg(latest).select("bid_req_id", "latest.*")


def campaign_spend_daily(bids: DataFrame, impressions: DataFrame) -> DataFrame:
    """Won auctions, what they cost and their mean price, per UTC day and campaign of the latest bid.

    An auction is won if an impression names it.
    """
    won = auction_prices(bids).join(impressions.select("bid_req_id"), "bid_req_id", "left_semi")
    return won.groupBy(F.to_date("event_timestamp").alias("day"), "ad_campaign_id").agg(
        F.count("*").alias("won_auctions"), F.sum("bid_price").alias("spend"), (F.sum("bid_price") / F.count("*")).alias("mean_price")
    )


def campaign_click_through(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Auctions shown, auctions clicked, clicks and the click-through rate per UTC day and campaign.

    Clicks are counted per auction before the join, so one auction with very many of
    them stays one row.
    """
    shown = impressions.select(F.to_date("timestamp").alias("day"), "ad_campaign_id", "bid_req_id").distinct()
    clicked = clicks.where("bid_req_id IS NOT NULL").groupBy("bid_req_id").agg(F.count("*").alias("clicks"))
    df = shown.join(clicked, "bid_req_id", "left").groupBy("day", "ad_campaign_id").agg(
        F.count("bid_req_id").alias("shown_auctions"),
        F.count("clicks").alias("clicked_auctions"),
        F.coalesce(F.sum("clicks"), F.lit(0)).alias("clicks"),
    )
    return df.withColumn("click_through_rate", rounded_ratio(F.col("clicked_auctions"), F.col("shown_auctions")))


def exposure_frequency(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """Click rate of a campaign's first, second, third, ... showing to a user.

    A showing is an auction, at the time of its earliest impression; rows without a
    user, campaign, auction or time are left out. Showings are numbered within each
    hour and then moved on by those of earlier hours, so a user with very many of
    them is not numbered in one task.
    """
    viewer, hour = ["user_id", "ad_campaign_id"], F.date_trunc("hour", "shown_at")
    shown = (
        impressions.select(*viewer, "bid_req_id", "timestamp").dropna()
        .groupBy(*viewer, "bid_req_id").agg(F.min("timestamp").alias("shown_at"))
        .withColumn("hour", hour)
    )
    earlier = Window.partitionBy(*viewer).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        shown.groupBy(*viewer, "hour").agg(F.count("*").alias("in_hour"))
        .select(*viewer, "hour", F.coalesce(F.sum("in_hour").over(earlier), F.lit(0)).alias("before"))
    )
    in_hour = F.row_number().over(Window.partitionBy(*viewer, "hour").orderBy("shown_at", "bid_req_id"))
    numbered = (
        shown.withColumn("in_hour", in_hour).join(before, [*viewer, "hour"])
        .select("ad_campaign_id", "bid_req_id", (F.col("before") + F.col("in_hour")).alias("exposure"))
    )
    clicked = clicks.select("bid_req_id").dropna().distinct().withColumn("clicked", F.lit(1))
    counts = numbered.join(clicked, "bid_req_id", "left").groupBy("ad_campaign_id", "exposure").agg(
        F.count("*").alias("users"), F.count("clicked").alias("clicked")
    )
    return counts.withColumn("click_rate", rounded_ratio(F.col("clicked"), F.col("users")))


def performance_cube(
    impressions: DataFrame,
    clicks: DataFrame,
    conversions: DataFrame,
    bids: DataFrame,
    tolerance: str | dt.timedelta = "2 minutes",
) -> DataFrame:
    """Reach, auctions, clicks, conversions and spend at every level of day, campaign and ad format.

    ``level`` names the columns a row is grouped by; the others are NULL. Users and
    auctions count once in each group. An auction is converted in a group if one of the
    group's impressions has a conversion no more than ``tolerance`` later, which its
    latest impression and the first conversion decide. What is known of an auction is
    joined once, before the levels are formed.
    """
    rows = impressions.withColumn("day", F.to_date("timestamp"))
    sets = [list(s) for n in range(len(CUBE_COLUMNS) + 1) for s in combinations(CUBE_COLUMNS, n)]
    level = F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in CUBE_COLUMNS]).alias("level")
    keys = ["level", *CUBE_COLUMNS]

    def at_each_level(df: DataFrame, once: str, *measures) -> DataFrame:
        """One row for each level, group and value of ``once``."""
        return df.groupingSets([[*s, once] for s in sets], *CUBE_COLUMNS, once).agg(level, *measures)

    reach = at_each_level(rows.select(*CUBE_COLUMNS, "user_id").distinct(), "user_id").groupBy(*keys).agg(
        F.count("user_id").alias("users")
    )
    sold = conversions.where("conversion_type IS NOT NULL AND bid_req_id IS NOT NULL")
    auctions = (
        rows.groupBy(*CUBE_COLUMNS, "bid_req_id").agg(F.max("timestamp").alias("shown_at"))
        .join(clicks.select("bid_req_id").dropna().distinct().withColumn("clicked", F.lit(True)), "bid_req_id", "left")
        .join(sold.groupBy("bid_req_id").agg(F.min("event_timestamp").alias("sold_at")), "bid_req_id", "left")
        .join(auction_prices(bids).select("bid_req_id", "bid_price"), "bid_req_id", "left")
        .withColumn("converted", within_tolerance(F.col("shown_at"), F.col("sold_at"), tolerance))
    )
    facts = [F.max(c).alias(c) for c in ("clicked", "converted", "bid_price")]
    results = at_each_level(auctions, "bid_req_id", *facts).groupBy(*keys).agg(
        F.count("bid_req_id").alias("auctions"),
        F.count_if("clicked").alias("clicked"),
        F.count_if("converted").alias("converted"),
        F.sum("bid_price").alias("spend"),
    )
    # Both have the same groups; adding them up joins them, NULL keys included.
    measures = ["users", "auctions", "clicked", "converted", "spend"]
    return (
        reach.unionByName(results, allowMissingColumns=True).groupBy(*keys)
        .agg(*[F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in measures])
    )
