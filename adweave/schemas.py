"""Declared schemas of the three advertising feeds.

Schemas are applied on read and never inferred. Every field is nullable:
the feeds declare no required field.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Feed names as they appear in validation findings and alerts.
IMPRESSIONS_FEED = "Ad Impressions"
CONVERSIONS_FEED = "Clicks and Conversions"
BID_REQUESTS_FEED = "Bidding Request"

# Table names of the feeds in a folder of tables.
IMPRESSIONS_TABLE = "ad_impressions"
CONVERSIONS_TABLE = "conversions"
BID_REQUESTS_TABLE = "bid_requests"

IMPRESSION_SCHEMA = StructType(
    [
        StructField("ad_creative_id", StringType(), True),
        StructField("user_id", StringType(), True),
        StructField("website", StringType(), True),
        StructField("ad_format", StringType(), True),
        StructField("geo_location", StringType(), True),
        StructField("ad_campaign_id", StringType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("bid_req_id", StringType(), True),
    ]
)

CONVERSION_SCHEMA = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("ad_campaign_id", StringType(), True),
        StructField("conversion_type", StringType(), True),
        StructField("event_timestamp", TimestampType(), True),
        StructField("bid_req_id", StringType(), True),
    ]
)

BID_REQUEST_SCHEMA = StructType(
    [
        StructField("bid_req_id", StringType(), True),
        StructField("user_id", StringType(), True),
        StructField("user_age", IntegerType(), True),
        StructField("user_gender", StringType(), True),
        StructField("user_interests", StringType(), True),
        StructField("user_location", StringType(), True),
        StructField("bid_price", DoubleType(), True),
        StructField("device_type", StringType(), True),
        StructField("browser", StringType(), True),
        StructField("application", StringType(), True),
        StructField("ad_campaign_id", StringType(), True),
        StructField("event_timestamp", TimestampType(), True),
    ]
)

# Clicks on ads, which the reports do not read but the click queries do.
CLICKS_TABLE = "ad_clicks"
CLICK_SCHEMA = StructType(
    [
        StructField("user_id", StringType(), True),
        StructField("ad_creative_id", StringType(), True),
        StructField("event_timestamp", TimestampType(), True),
        StructField("bid_req_id", StringType(), True),
    ]
)

# Declared schemas by table name, for work that treats all feeds alike.
TABLE_SCHEMAS = {
    BID_REQUESTS_TABLE: BID_REQUEST_SCHEMA,
    IMPRESSIONS_TABLE: IMPRESSION_SCHEMA,
    CONVERSIONS_TABLE: CONVERSION_SCHEMA,
    CLICKS_TABLE: CLICK_SCHEMA,
}

# Standard names of the event-time columns after cleaning.
IMPRESSION_TS = "ad_impressions_ts"
CONVERSION_TS = "conversions_ts_est"
BID_TS = "bid_req_ts_est"

# Bid fields that the enrichment attaches to an impression.
BID_FIELDS = (
    "user_age",
    "user_gender",
    "user_interests",
    "user_location",
    "bid_price",
    "device_type",
    "browser",
    "application",
)
