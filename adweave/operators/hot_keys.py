"""A left outer join whose right side holds very frequent keys.

Adaptive execution splits a frequent key of the left side over many tasks, but not
one of the right side: each left row must know whether it found any match. Here
the earliest right time of such a key tells that beforehand. Its right rows can
then be dealt over many parts, and each left row that has a match goes to all of
them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adweave.functions.scalar import within_tolerance
from adweave.operators.copies import counted_records

# A key with more rows than this is dealt over several parts of about this size.
HOT_ROWS = 1_000_000
# At most this many keys are dealt out; each of them holds over a 5,000th of all rows.
_MOST_KEYS = 1_000
_TRACKED = 10_000


def frequent_values(df: DataFrame, column: str, more_than: int) -> list[str]:
    """The values that more than ``more_than`` rows hold, at most a thousand.

    One pass with a sketch of fixed size and no shuffle by value. Values below
    a 5,000th of all rows can be missed.
    """
    top = df.agg(F.expr(f"approx_top_k(`{column}`, {_MOST_KEYS}, {_TRACKED})").alias("top")).first().top or []
    return [seen["item"] for seen in top if seen["item"] is not None and seen["count"] > more_than]


def spread_left_join(
    left: DataFrame,
    right: DataFrame,
    hot: list[str],
    *,
    left_key: str,
    right_key: str,
    left_ts: str,
    right_ts: str,
    tolerance: str | dt.timedelta,
    part_rows: int = HOT_ROWS,
) -> DataFrame:
    """``left`` with the rows of ``right`` of equal key and a time at most ``tolerance`` later.

    Returns what the plain left outer join returns; the rows of the ``hot`` keys are
    dealt over parts of about ``part_rows``. Equal rows travel as one with a count
    and are repeated after the join.
    """
    is_hot = F.col(right_key).isin(hot)
    keys = F.broadcast(
        right.where(is_hot).groupBy(F.col(right_key).alias("_hot_key")).agg(
            F.min(right_ts).alias("_first_ts"), F.ceil(F.count("*") / part_rows).alias("_parts")
        )
    )

    def part(number, key: str):
        return F.concat(F.lit("part "), number.cast("string"), F.lit(" of "), F.col(key))

    content = F.xxhash64(*[F.col(f"`{c}`") for c in right.columns])
    dealt = (
        counted_records(right.where(is_hot), "_copies")
        .join(keys, F.col(right_key) == F.col("_hot_key"))
        .withColumn("_piece", F.explode(F.sequence(F.lit(0).cast("long"), F.least("_parts", "_copies") - 1)))
        # The copies of a record are shared out evenly, the first pieces taking the remainder.
        .withColumn("_share", F.expr("_copies div _parts + if(_piece < _copies % _parts, 1, 0)"))
        .withColumn(right_key, part(F.pmod(F.pmod(content, F.col("_parts")) + F.col("_piece"), F.col("_parts")), right_key))
        .select(*[F.col(f"`{c}`") for c in right.columns], F.col("_share").alias("_copies"))
    )
    others = right.where(~is_hot).withColumn("_copies", F.lit(1).cast("long"))

    has_match = within_tolerance(F.col(left_ts), F.col("_first_ts"), tolerance)
    every_part = F.transform(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1), lambda n: part(n, left_key))
    sent = (
        left.join(keys, F.col(left_key) == F.col("_hot_key"), "left")
        .withColumn("_dealt", F.coalesce(has_match, F.lit(False)))
        .withColumn("_part_key", F.explode(F.when(F.col("_dealt"), every_part).otherwise(F.array(left_key))))
        .drop("_hot_key", "_first_ts", "_parts")
    )
    on = (F.col("_part_key") == F.col(right_key)) & within_tolerance(F.col(left_ts), F.col(right_ts), tolerance)
    return (
        sent.join(others.unionByName(dealt), on, "left")
        .where(~F.col("_dealt") | F.col(right_key).isNotNull())
        .withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.coalesce("_copies", F.lit(1)))))
        .drop("_dealt", "_part_key", "_copies", "_copy")
    )
