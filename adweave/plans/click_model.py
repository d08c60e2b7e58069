"""The probability that an auction's ad gets clicked, learned from earlier auctions.

Formats differ in how often their ads are clicked, and so do websites. The forecast
is the click rate of the format times a factor for the website: clicks seen there
over clicks that its mix of formats would lead one to expect. Small sites say little,
so the factor is drawn towards 1 the fewer clicks were expected; how strongly follows
from how much the sites really differ (a gamma-Poisson model fitted by moments). All
of it is aggregates and joins on columns with few values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def shown_auctions(impressions: DataFrame, clicks: DataFrame) -> DataFrame:
    """``bid_req_id, timestamp, ad_format, website, clicked`` of each auction with a known time.

    Time, format and site are those of its earliest impression; among several at that
    time the first in byte order counts, NULL last.
    """
    parts = ["ad_format", "website"]
    order = F.struct("timestamp", *[c for p in parts for c in (F.col(p).isNull().alias(f"no_{p}"), F.col(p))])
    shown = impressions.where("bid_req_id IS NOT NULL AND timestamp IS NOT NULL").groupBy("bid_req_id").agg(F.min(order).alias("first"))
    clicked = clicks.where("bid_req_id IS NOT NULL").select("bid_req_id").distinct().withColumn("clicked", F.lit(True))
    return shown.join(clicked, "bid_req_id", "left").select(
        "bid_req_id", "first.timestamp", "first.ad_format", "first.website", F.coalesce("clicked", F.lit(False)).alias("clicked")
    )


def click_prediction(impressions: DataFrame, clicks: DataFrame, learn_until: dt.datetime) -> DataFrame:
    """``bid_req_id, clicked, click_probability`` of the auctions from ``learn_until`` on.

    All auctions before it are learned from, none of the others. A format that was not
    seen gets the overall rate, a website that was not seen the factor 1. With nothing
    to learn from, the probability is 0.5.
    """
    auctions = shown_auctions(impressions, clicks)
    early = F.col("timestamp") < F.lit(learn_until)
    one = F.col("clicked").cast("int")
    known = auctions.where(early)
    formats = known.groupBy("ad_format").agg(F.avg(one).alias("rate"))
    overall = known.agg(((F.sum(one) + 0.5) / (F.count("*") + 1)).alias("overall"))
    sites = (
        known.join(formats, known["ad_format"].eqNullSafe(formats["ad_format"]))
        .groupBy("website").agg(F.sum(one).alias("clicks"), F.sum("rate").alias("expected"))
    )
    # Variance of the true factors: what the counts vary beyond chance.
    beyond = F.sum((F.col("clicks") - F.col("expected")) ** 2 - F.col("expected"))
    spread = sites.agg(F.greatest(F.try_divide(beyond, F.sum(F.col("expected") ** 2)), F.lit(0.0)).alias("spread"))
    factors = sites.crossJoin(F.broadcast(spread)).select(
        F.col("website").alias("site"),
        ((1 + F.col("spread") * F.col("clicks")) / (1 + F.col("spread") * F.col("expected"))).alias("factor"),
    )
    formats = formats.withColumnRenamed("ad_format", "format")
    scored = (
        auctions.where(~early)
        .join(formats, F.col("ad_format").eqNullSafe(F.col("format")), "left")
        .join(factors, F.col("website").eqNullSafe(F.col("site")), "left")
        .crossJoin(F.broadcast(overall))
    )
    forecast = F.coalesce("rate", "overall", F.lit(0.5)) * F.coalesce("factor", F.lit(1.0))
    return scored.select("bid_req_id", "clicked", F.least(forecast, F.lit(1.0)).alias("click_probability"))
