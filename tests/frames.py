"""Builders of small feed frames for tests.

All ids, users, sites and times here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from adweave.schemas import BID_REQUEST_SCHEMA, CONVERSION_SCHEMA, IMPRESSION_SCHEMA

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    """A UTC instant from ``YYYY-MM-DD HH:MM:SS[.ffffff]``."""
    fmt = "%Y-%m-%d %H:%M:%S.%f" if "." in text else "%Y-%m-%d %H:%M:%S"
    return dt.datetime.strptime(text, fmt).replace(tzinfo=UTC)


def impressions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Impression rows; unspecified fields take plain defaults."""
    base = {
        "ad_creative_id": "AD1",
        "user_id": "U1",
        "website": "site.example",
        "ad_format": "banner",
        "geo_location": "C-R-T",
        "ad_campaign_id": "CAM1",
        "timestamp": ts("2025-03-03 08:00:00"),
        "bid_req_id": "B1",
    }
    return spark.createDataFrame([{**base, **r} for r in rows], IMPRESSION_SCHEMA)


def conversions(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {
        "user_id": "U1",
        "ad_campaign_id": "CAM1",
        "conversion_type": "sale",
        "event_timestamp": ts("2025-03-03 08:01:00"),
        "bid_req_id": "B1",
    }
    return spark.createDataFrame([{**base, **r} for r in rows], CONVERSION_SCHEMA)


def bids(spark: SparkSession, rows: list[dict]) -> DataFrame:
    base = {
        "bid_req_id": "B1",
        "user_id": "U1",
        "user_age": 30,
        "user_gender": "Female",
        "user_interests": "Sports",
        "user_location": "C-R",
        "bid_price": 0.5,
        "device_type": "Mobile",
        "browser": "Chrome",
        "application": "App1",
        "ad_campaign_id": "CAM1",
        "event_timestamp": ts("2025-03-03 08:00:00"),
    }
    return spark.createDataFrame([{**base, **r} for r in rows], BID_REQUEST_SCHEMA)


def as_dicts(df: DataFrame, drop: tuple[str, ...] = ("updated_ts",)) -> list[dict]:
    cols = [c for c in df.columns if c not in drop]
    return [r.asDict(recursive=True) for r in df.select(*cols).collect()]
