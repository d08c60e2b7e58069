"""Validation queries over a folder of feed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adweave.jobs.core import feed_tables
from adweave.operators import quality
from adweave.plans.batch_job import feed_checks
from adweave.sources.feeds import Feeds, read_stored_tables


def feed_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL counts of every column with any NULL, per feed."""
    parts = [quality.null_profile(df, feed) for df, _, feed in feed_checks(feed_tables(spark, tables_dir))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def feed_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation findings of the three feeds; advisory, never raises."""
    return quality.validate_feeds(feed_checks(read_stored_tables(spark, tables_dir)))


def validation_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One alert (subject, body, finding count) per feed with findings."""
    return quality.validation_alerts(feed_validation_report(spark, tables_dir))


def missing_columns_check(feeds: Feeds) -> DataFrame:
    """Missing declared columns of each of the three feed frames."""
    parts = [quality.missing_columns(df, schema, feed) for df, schema, feed in feed_checks(feeds)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def column_type_check(feeds: Feeds) -> DataFrame:
    """Declared columns of each feed frame whose type differs in kind."""
    parts = [quality.column_type_mismatches(df, schema, feed) for df, schema, feed in feed_checks(feeds)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
