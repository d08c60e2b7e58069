"""Redelivered records: rows that equal another one in every column."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def counted_records(feed: DataFrame, count: str = "copies") -> DataFrame:
    """Each record once, with the number of its copies.

    Records are equal if all columns are, NULL to NULL and NaN to NaN. Copies are
    counted before the shuffle, so a record with very many of them is one row per task.
    """
    return feed.groupBy(*[F.col(f"`{c}`") for c in feed.columns]).agg(F.count("*").alias(count))


def write_records(feed: DataFrame, path: str) -> dict[str, int]:
    """Write each record of ``feed`` once to the new table ``path``; say how many copies there were.

    Returns ``rows``, ``records``, ``repeated_records`` and ``most_copies``, counted
    while the table is written.
    """
    seen = Observation(f"records_{uuid.uuid4().hex}")
    copies = F.col("_copies")
    counted = counted_records(feed, "_copies").observe(
        seen,
        F.sum(copies).alias("rows"),
        F.count(copies).alias("records"),
        F.count_if(copies > 1).alias("repeated_records"),
        F.max(copies).alias("most_copies"),
    )
    counted.drop("_copies").write.parquet(path)
    return {name: int(n or 0) for name, n in seen.get.items()}
