"""Campaign, click and copy queries over a folder of feed tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adweave.jobs.core import feed_tables
from adweave.operators.copies import write_records
from adweave.operators.quality import literal_table
from adweave.plans import campaigns, click_model
from adweave.schemas import CLICK_SCHEMA, CLICKS_TABLE, TABLE_SCHEMAS
from adweave.session import new_work_dir, use_utc
from adweave.sources.feeds import read_table

# The click model learns from the first week of the feeds.
LEARN_UNTIL = dt.datetime(2025, 3, 10, tzinfo=dt.timezone.utc)

COPIES_SCHEMA = StructType(
    [
        StructField("feed", StringType(), False),
        *[StructField(c, LongType(), False) for c in ("rows", "records", "repeated_records", "most_copies")],
    ]
)


def _clicks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CLICKS_TABLE, CLICK_SCHEMA)


def multi_touch_credit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each conversion's credit shared among the ads its user saw in the week before, per creative."""
    f = feed_tables(spark, tables_dir)
    return campaigns.multi_touch_credit(f.impressions, f.conversions)


def campaign_audience_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shared users of any two campaigns that have some."""
    return campaigns.campaign_audience_overlap(feed_tables(spark, tables_dir).impressions)


def campaign_spend_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Won auctions and their cost per UTC day and campaign."""
    f = feed_tables(spark, tables_dir)
    return campaigns.campaign_spend_daily(f.bids, f.impressions)


def campaign_click_through(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Shown and clicked auctions and the click-through rate per UTC day and campaign."""
    return campaigns.campaign_click_through(feed_tables(spark, tables_dir).impressions, _clicks(spark, tables_dir))


def exposure_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click rate by how often the user had been shown the campaign."""
    return campaigns.exposure_frequency(feed_tables(spark, tables_dir).impressions, _clicks(spark, tables_dir))


def performance_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reach, clicks, conversions and spend by day, campaign and ad format, with all totals."""
    f = feed_tables(spark, tables_dir)
    return campaigns.performance_cube(f.impressions, _clicks(spark, tables_dir), f.conversions, f.bids)


def click_prediction(spark: SparkSession, tables_dir: str, learn_until: dt.datetime = LEARN_UNTIL) -> DataFrame:
    """The click probability of every auction from ``learn_until`` on, learned from those before."""
    return click_model.click_prediction(feed_tables(spark, tables_dir).impressions, _clicks(spark, tables_dir), learn_until)


def redelivery_cleanup(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Write every feed without its redelivered rows; report per feed how many there were.

    The tables go to ``folder``, by default a new one in the shared checkpoint folder.
    """
    use_utc(spark)
    folder = folder or new_work_dir(spark, "records")
    rows = []
    for name, schema in TABLE_SCHEMAS.items():
        seen = write_records(read_table(spark, tables_dir, name, schema), f"{folder}/{name}.parquet")
        rows.append((name, *[seen[f.name] for f in COPIES_SCHEMA.fields[1:]]))
    return literal_table(spark, rows, COPIES_SCHEMA)
