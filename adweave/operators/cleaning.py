"""Cleaning steps for the three feeds.

Each step keeps one output row per input row (repeated rows included),
except :func:`drop_incomplete`, which removes rows by design.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adweave.functions.scalar import geo_features, time_features
from adweave.schemas import BID_TS, CONVERSION_TS, IMPRESSION_TS

# Values that stand in for missing text: an unknown place and an
# unreported browser.
UNKNOWN_GEO = "Unknown"
UNKNOWN_BROWSER = "NA"
# Decimal places of the bid-price fill value.
PRICE_FILL_SCALE = 2


def fill_constants(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each named column with its constant."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v)) for c, v in values.items()})


def drop_incomplete(df: DataFrame, columns: list[str]) -> DataFrame:
    """Drop rows with a NULL in any of ``columns``."""
    return df.na.drop(how="any", subset=list(columns))


def number_or_null(col: str | Column) -> Column:
    """The double value, with NaN turned into NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.nanvl(c, F.lit(None).cast("double"))


def price_stats(bids: DataFrame, col: str = "bid_price", scale: int = PRICE_FILL_SCALE) -> DataFrame:
    """One row: ``priced_rows``, ``mean_bid_price`` and the rounded ``fill_value``.

    Only prices that are neither NULL nor NaN count, so a NaN never turns
    the mean into NaN. Rounding is half up. With no priced row the mean and
    the fill value are NULL.
    """
    price = number_or_null(col)
    return bids.agg(
        F.count(price).alias("priced_rows"),
        F.avg(price).alias("mean_bid_price"),
    ).withColumn("fill_value", F.round("mean_bid_price", scale))


def price_fill_value(bids: DataFrame, col: str = "bid_price", scale: int = PRICE_FILL_SCALE) -> Column:
    """The rounded global mean price as a scalar subquery column.

    The value stays inside the query plan: Spark runs the aggregate once
    (reading only the price column) and uses the single result as a
    constant, with no collect to the driver.
    """
    return bids.select(F.round(F.avg(number_or_null(col)), scale)).scalar()


def impute_price(df: DataFrame, fill: Column | float | None, col: str = "bid_price") -> DataFrame:
    """Replace NULL or NaN in ``col`` with ``fill``; with no fill value, NaN becomes NULL."""
    price = number_or_null(col)
    if fill is None:
        return df.withColumn(col, price)
    fill_col = fill if isinstance(fill, Column) else F.lit(float(fill))
    return df.withColumn(col, F.coalesce(price, fill_col.cast("double")))


def standardize_timestamp(df: DataFrame, src: str, dst: str, last: bool = False) -> DataFrame:
    """Replace the raw time column ``src`` with ``dst``, in place or placed last.

    Timestamps keep their instant. Text input is parsed as ISO 8601 in the
    session zone; text that does not parse becomes NULL.
    """
    value = F.col(src)
    if df.schema[src].dataType.typeName() == "string":
        value = F.try_to_timestamp(value)
    value = value.cast("timestamp").alias(dst)
    others = [F.col(c) for c in df.columns if c != src]
    if last:
        return df.select(*others, value)
    return df.select(*[value if c == src else F.col(c) for c in df.columns])


def clean_impressions(impressions: DataFrame) -> DataFrame:
    """Impressions with the standard time column, calendar parts and place parts.

    NULL ``geo_location`` becomes 'Unknown'; ``timestamp`` is renamed
    ``ad_impressions_ts``; ``hour_of_day``, ``day_of_week``, ``month`` and
    ``year`` of it, and ``country``, ``region`` and ``city`` from the
    location, are added.
    """
    df = fill_constants(impressions, {"geo_location": UNKNOWN_GEO})
    df = standardize_timestamp(df, "timestamp", IMPRESSION_TS, last=True)
    df = time_features(df, IMPRESSION_TS)
    return geo_features(df, "geo_location")


def clean_conversions(conversions: DataFrame) -> DataFrame:
    """Conversions with a type, with ``event_timestamp`` renamed ``conversions_ts_est``."""
    df = drop_incomplete(conversions, ["conversion_type"])
    return standardize_timestamp(df, "event_timestamp", CONVERSION_TS)


def clean_bid_requests(bids: DataFrame, fill: Column | float | None | str = "mean") -> DataFrame:
    """Bids with browser marked, prices imputed and the standard time column.

    ``fill='mean'`` (the default) imputes NULL or NaN prices with the
    table's own mean rounded to two places, kept in the plan as a scalar
    subquery. Pass a number to use a fixed value (streams take it once
    from a snapshot), or None to only turn NaN into NULL.
    """
    if isinstance(fill, str):
        if fill != "mean":
            raise ValueError(f"unknown fill {fill!r}; use 'mean', a number or None")
        fill = price_fill_value(bids)
    df = fill_constants(bids, {"browser": UNKNOWN_BROWSER})
    df = impute_price(df, fill)
    return standardize_timestamp(df, "event_timestamp", BID_TS)
