"""Shuffle a table of documents at random and write it as shards of equal length.

A table larger than memory is shuffled in two passes. The first scatters the rows
over buckets by a seeded hash, so that each bucket is a random sample that fits one
task. The second puts the rows of each bucket in random order (Fisher-Yates) and
writes them. The buckets laid end to end are one random order of all rows; cutting
it into equal parts gives shards whose row counts differ by one at most.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

BUCKET_BYTES = 32 << 20
ROW_BYTES = 64
_PLACES = ("shard", "slot", "_draw", "_bucket", "_before")


def write_shuffled(docs: DataFrame, folder: str, shards: int = 16, seed: int = 0, bucket_bytes: int = BUCKET_BYTES) -> None:
    """Write ``docs`` to the new folder ``folder`` in random order, one subfolder per shard.

    ``docs`` has ``doc_id`` and ``text``. All its columns are written, and with them
    ``shard`` (from 0) and ``slot``, the row's place in its shard (from 0, without
    gaps); input columns of these names are replaced. The order depends only on the
    seed, the ids and the texts, not on how the input is split into files. NULLs and
    repeated rows are rows like any other; rows equal in both id and text meet in one
    bucket. A table with fewer rows than shards leaves some shards empty, an empty
    one all of them.
    """
    docs = docs.drop(*_PLACES)
    bytes_, rows = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_BYTES), F.count("*")).first()
    buckets = (bytes_ or 0) // bucket_bytes + 1
    draw = F.xxhash64(F.lit(seed), "doc_id", "text")
    dealt = docs.withColumn("_draw", draw).withColumn("_bucket", F.pmod("_draw", F.lit(buckets)))
    # One row per bucket: how many rows lie in the buckets before it.
    ahead = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = dealt.groupBy("_bucket").agg(F.count("*").alias("n")).select(
        "_bucket", F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias("_before")
    )
    schema = StructType([*docs.schema.fields]).add("shard", IntegerType()).add("slot", LongType())

    def shuffle(bucket: pa.Table) -> pa.Table:
        number, first = bucket["_bucket"][0].as_py(), bucket["_before"][0].as_py()
        # Rows arrive in any order; sorting them first makes a repeated task give the same result.
        known = bucket.sort_by([("_draw", "ascending")]).drop_columns(["_draw", "_bucket", "_before"])
        order = np.random.default_rng([seed, number]).permutation(len(known))
        place = first + np.arange(len(known))
        shard = place * shards // rows
        slot = place + (-shard * rows) // shards
        return known.take(pa.array(order)).append_column("shard", pa.array(shard, pa.int32())).append_column("slot", pa.array(slot))

    shuffled = dealt.join(before, "_bucket").groupBy("_bucket").applyInArrow(shuffle, schema)
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(folder)


def read_shards(docs: DataFrame, folder: str) -> DataFrame:
    """The shards that :func:`write_shuffled` made of ``docs``, with ``shard`` and ``slot``."""
    schema = StructType([*docs.drop(*_PLACES).schema.fields]).add("slot", LongType()).add("shard", IntegerType())
    return docs.sparkSession.read.schema(schema).parquet(folder)
