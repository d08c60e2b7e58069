"""Sums over a range of time without pairing rows.

How many ads did a user see in the week before each purchase? Joining purchases to
ads and counting makes a row for every pair, and a user with very many of both makes
that quadratic. A running total over time answers the same question with one row
each: the total at the end of the range less the total before its start.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adweave.functions.scalar import interval

# Running totals are kept within pieces of this length and carried from piece to
# piece, so that one key with very many rows is spread over many tasks.
PIECE_SECONDS = 3600


def _moment(order: int, sign: int, at: Column) -> Column:
    return F.struct(F.unix_micros(at).alias("_at"), F.lit(order).alias("_order"), F.lit(sign).alias("_sign"))


def range_sums(
    rows: DataFrame,
    events: DataFrame,
    *,
    keys: list[str],
    rows_ts: str,
    events_ts: str,
    before: str | dt.timedelta,
    after: str | dt.timedelta,
    sums: list[str],
) -> DataFrame:
    """Add to each row the sums over events of its keys in ``[time - before, time + after]``.

    ``rows`` must be distinct; they keep all their columns and gain one for each of
    ``sums``, the numeric columns of ``events`` to add up. Both ends of the range
    count. Rows and events with a NULL key or time are left out; a row without an
    event gets 0. Sums of whole numbers are exact; sums of doubles are differences
    of running totals, so they can be off in the last digits.
    """
    known = [F.col(k).isNotNull() for k in keys]
    usable = known[0]
    for k in known[1:]:
        usable = usable & k
    # At equal times: the start of a range, then events, then the end of a range.
    ends = F.array(
        _moment(0, -1, F.col(rows_ts) - interval(before)), _moment(2, 1, F.col(rows_ts) + interval(after))
    )
    asked = rows.where(usable & F.col(rows_ts).isNotNull()).select(
        *keys, F.struct(*rows.columns).alias("_row"), F.inline(ends), *[F.lit(0).cast(events.schema[s].dataType).alias(s) for s in sums]
    )
    given = events.where(usable & F.col(events_ts).isNotNull()).select(
        *keys, F.lit(None).cast(asked.schema["_row"].dataType).alias("_row"), F.inline(F.array(_moment(1, 0, F.col(events_ts)))), *sums
    )
    piece = F.floor(F.col("_at") / (PIECE_SECONDS * 1_000_000)).alias("_piece")
    both = given.unionByName(asked).select("*", piece)
    totals = both.groupBy(*keys, "_piece").agg(*[F.sum(s).alias(s) for s in sums])
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(*keys, "_piece", *[F.coalesce(F.sum(s).over(earlier), F.lit(0)).alias(f"_before_{s}") for s in sums])
    within = Window.partitionBy(*keys, "_piece").orderBy("_at", "_order").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    running = both.select(*keys, "_piece", "_row", "_sign", *[F.sum(s).over(within).alias(s) for s in sums])
    signed = [F.sum(F.col("_sign") * (F.col(s) + F.col(f"_before_{s}"))).alias(s) for s in sums]
    return (
        running.where("_row IS NOT NULL")
        .join(carried, [*keys, "_piece"])
        .groupBy("_row")
        .agg(*signed)
        .select("_row.*", *sums)
    )
