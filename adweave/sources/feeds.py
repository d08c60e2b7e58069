"""Feed readers.

Schemas are always declared, never inferred. CSV cells bind to columns
by position whatever the header says; empty or unparsable cells become
NULL (Spark's permissive mode). Impression files are multi-line JSON
arrays; JSON Lines files are read by the same reader with
``multiline=False``, which also lets Spark split large files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from adweave.schemas import (
    BID_REQUEST_SCHEMA,
    BID_REQUESTS_TABLE,
    CONVERSION_SCHEMA,
    CONVERSIONS_TABLE,
    IMPRESSION_SCHEMA,
    IMPRESSIONS_TABLE,
)

MODES = ("batch", "streaming")


def table_path(tables_dir: str, name: str) -> str:
    """Path of the Parquet table ``name`` in a folder of tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, schema: StructType) -> DataFrame:
    """Read one Parquet table of a folder of tables with its declared schema."""
    return spark.read.schema(schema).parquet(table_path(tables_dir, name))


@dataclass(frozen=True)
class Feeds:
    """The three feeds as DataFrames (bounded or streaming)."""

    impressions: DataFrame
    conversions: DataFrame
    bids: DataFrame


def read_feed_tables(spark: SparkSession, tables_dir: str) -> Feeds:
    """The three feeds from Parquet tables in ``tables_dir``."""
    return Feeds(
        impressions=read_table(spark, tables_dir, IMPRESSIONS_TABLE, IMPRESSION_SCHEMA),
        conversions=read_table(spark, tables_dir, CONVERSIONS_TABLE, CONVERSION_SCHEMA),
        bids=read_table(spark, tables_dir, BID_REQUESTS_TABLE, BID_REQUEST_SCHEMA),
    )


def read_stored_tables(spark: SparkSession, tables_dir: str) -> Feeds:
    """The three feeds with the columns and types that their files really have, for validation."""
    names = (IMPRESSIONS_TABLE, CONVERSIONS_TABLE, BID_REQUESTS_TABLE)
    return Feeds(*[spark.read.parquet(table_path(tables_dir, name)) for name in names])


def scan_json(spark: SparkSession, path: str, schema: StructType, multiline: bool = True) -> DataFrame:
    """Read JSON feed files (one JSON array per file by default) with ``schema``."""
    return spark.read.schema(schema).option("multiLine", multiline).json(path)


def scan_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV feed files with a header row, binding cells by position."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def stream_json(
    spark: SparkSession,
    path: str,
    schema: StructType,
    multiline: bool = True,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Watch ``path`` for new JSON feed files and read them as a stream."""
    reader = spark.readStream.schema(schema).option("multiLine", multiline)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)


def stream_csv(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Watch ``path`` for new CSV feed files and read them as a stream."""
    reader = (
        spark.readStream.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(path)


def stream_parquet(
    spark: SparkSession, path: str, schema: StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Watch ``path`` (a folder or a glob) for new Parquet files as a stream."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def ingest_feeds(
    spark: SparkSession,
    impressions_path: str,
    conversions_path: str,
    bid_requests_path: str,
    mode: str = "batch",
    json_arrays: bool = True,
) -> Feeds:
    """The three feeds from their files, bounded (``'batch'``) or as streams (``'streaming'``).

    Impressions are multi-line JSON arrays (``json_arrays=False`` reads
    JSON Lines instead, which Spark can split across tasks); conversions
    and bid requests are CSV with a header. Any other mode, including
    another case, raises ``ValueError`` before any file is touched.
    """
    if mode not in MODES:
        raise ValueError(f"invalid mode {mode!r}: use 'batch' or 'streaming'")
    if mode == "batch":
        return Feeds(
            impressions=scan_json(spark, impressions_path, IMPRESSION_SCHEMA, json_arrays),
            conversions=scan_csv(spark, conversions_path, CONVERSION_SCHEMA),
            bids=scan_csv(spark, bid_requests_path, BID_REQUEST_SCHEMA),
        )
    return Feeds(
        impressions=stream_json(spark, impressions_path, IMPRESSION_SCHEMA, json_arrays),
        conversions=stream_csv(spark, conversions_path, CONVERSION_SCHEMA),
        bids=stream_csv(spark, bid_requests_path, BID_REQUEST_SCHEMA),
    )
