"""Aggregation building blocks for the windowed reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Length of the report time buckets.
REPORT_WINDOW = "10 minutes"
# Relative standard deviation of the approximate distinct counts (Spark's
# default for approx_count_distinct).
DISTINCT_RSD = 0.05


def tumbling_window(ts: str, duration: str = REPORT_WINDOW) -> Column:
    """The epoch-aligned ``[start, end)`` bucket of ``ts`` as ``window``.

    Rows whose time is NULL fall in no bucket and leave the aggregate.
    """
    return F.window(F.col(ts), duration).alias("window")


def tumbling_aggregate(
    df: DataFrame,
    ts: str,
    keys: list[str],
    aggs: list[Column],
    duration: str = REPORT_WINDOW,
) -> DataFrame:
    """Group by the time bucket of ``ts`` and ``keys`` (NULL keys form groups)."""
    return (
        df.where(F.col(ts).isNotNull())
        .groupBy(tumbling_window(ts, duration), *[F.col(k) for k in keys])
        .agg(*aggs)
    )


def distinct_users(col: str = "user_id", exact: bool = False, rsd: float = DISTINCT_RSD) -> Column:
    """Distinct non-NULL values of ``col``: HyperLogLog++ or exact.

    The approximate count keeps a fixed-size sketch per group, so its
    partial aggregates merge without shuffling raw values. The exact count
    is planned by Spark as a two-level aggregate that removes repeated
    (group, user) pairs map-side first, so a hot user costs one row per
    task.
    """
    if exact:
        return F.count_distinct(F.col(col))
    return F.approx_count_distinct(F.col(col), rsd)


def count_conversions(col: str = "conversion_type") -> Column:
    """Rows with a non-NULL conversion type."""
    return F.count(F.col(col))


def collect_ordered_lists(
    order_by: list[str], lists: dict[str, str]
) -> tuple[Column, dict[str, Column]]:
    """Collect rows as one sorted array and project per-column lists from it.

    Returns the aggregate (``_rows``) and, for each output name, an
    expression over it that keeps that column's non-NULL values in row
    order. Sorting makes the element order reproducible; repeats are kept.
    """
    fields = list(dict.fromkeys([*order_by, *lists.values()]))
    agg = F.array_sort(F.collect_list(F.struct(*[F.col(f) for f in fields]))).alias("_rows")
    projections = {name: _non_null_field(F.col("_rows"), src) for name, src in lists.items()}
    return agg, projections


def _non_null_field(rows: Column, field: str) -> Column:
    """The non-NULL values of one struct field across an array of structs."""
    return F.filter(F.transform(rows, lambda r: r.getField(field)), lambda x: x.isNotNull())
