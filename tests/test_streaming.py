"""Streams agree with batch once windows close; restarts neither lose nor repeat rows.

The feed rows and the far-future closing auction are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adweave.operators import cleaning
from adweave.plans import reports
from adweave.schemas import BID_REQUEST_SCHEMA, CONVERSION_SCHEMA, IMPRESSION_SCHEMA
from adweave.session import scoped_conf
from adweave.sinks.writers import (
    FILE_MANAGER_KEY,
    PLAIN_FILE_MANAGER,
    stream_settings,
    stream_write_append,
    stream_write_complete,
)
from adweave.sources.feeds import Feeds, stream_parquet
from adweave.streaming.enrich import stream_clean_bids
from adweave.streaming.pipeline import FILES_PER_VALUE_OF, await_all
from adweave.streaming.quality import stream_validation_report
from tests import frames
from tests.frames import ts

ONCE = {"availableNow": True}
FAR = ts("2099-01-01 00:00:00")


def _deliver(feeds: Feeds, root: str) -> None:
    for name, df in (("imp", feeds.impressions), ("conv", feeds.conversions), ("bids", feeds.bids)):
        df.write.mode("append").parquet(f"{root}/{name}")


def _streams(spark, root: str) -> Feeds:
    return Feeds(
        stream_parquet(spark, f"{root}/imp", IMPRESSION_SCHEMA),
        stream_parquet(spark, f"{root}/conv", CONVERSION_SCHEMA),
        stream_parquet(spark, f"{root}/bids", BID_REQUEST_SCHEMA),
    )


def _closing(spark) -> Feeds:
    return Feeds(
        frames.impressions(spark, [{"bid_req_id": "CLOSE", "user_id": "CLOSE", "timestamp": FAR}]),
        frames.conversions(spark, [{"bid_req_id": "CLOSE", "event_timestamp": FAR}]),
        frames.bids(spark, [{"bid_req_id": "CLOSE", "event_timestamp": FAR, "bid_price": None}]),
    )


def _feeds(spark) -> Feeds:
    imps = frames.impressions(
        spark,
        [
            {"bid_req_id": "B1", "user_id": "U1", "timestamp": ts("2025-03-03 08:00:00")},
            {"bid_req_id": "B2", "user_id": "U2", "timestamp": ts("2025-03-03 08:25:00")},
            {"bid_req_id": "B3", "user_id": "U3", "timestamp": ts("2025-03-03 09:00:00")},
            {"bid_req_id": None, "user_id": "U4", "timestamp": ts("2025-03-03 09:00:00")},
        ],
    )
    convs = frames.conversions(
        spark,
        [
            {"bid_req_id": "B1", "event_timestamp": ts("2025-03-03 08:01:00")},
            {"bid_req_id": "B3", "event_timestamp": ts("2025-03-03 08:30:00")},
        ],
    )
    bids = frames.bids(
        spark,
        [
            {"bid_req_id": "B1", "event_timestamp": ts("2025-03-03 08:00:00"), "bid_price": 0.2},
            {"bid_req_id": "B2", "event_timestamp": ts("2025-03-03 08:25:00"), "bid_price": None},
            {"bid_req_id": "B3", "event_timestamp": ts("2025-03-03 08:59:59"), "bid_price": 0.8},
        ],
    )
    return Feeds(imps, convs, bids)


def _real(df):
    if "user_id" not in df.columns:
        return df
    return df.where(F.col("user_id").isNull() | (F.col("user_id") != "CLOSE"))


def test_restart_resumes_without_duplicates(spark, scratch_dir):
    batch = _feeds(spark)
    first = Feeds(batch.impressions.limit(2), batch.conversions.limit(1), batch.bids.limit(2))
    _deliver(Feeds(*(df.where(F.lit(False)) for df in (batch.impressions, batch.conversions, batch.bids))), f"{scratch_dir}/in")
    streams = _streams(spark, f"{scratch_dir}/in")
    spend_path, ck = f"{scratch_dir}/out/spend", f"{scratch_dir}/ck/spend"
    rest = Feeds(
        batch.impressions.subtract(first.impressions),
        batch.conversions.subtract(first.conversions),
        batch.bids.subtract(first.bids),
    )
    for delivery in (first, rest, _closing(spark)):
        _deliver(delivery, f"{scratch_dir}/in")
        spend = reports.avg_spent(stream_clean_bids(streams.bids, 0.5), ordered=False)
        stream_write_append(spend, spend_path, ck, trigger=ONCE).awaitTermination()
    got = _real(spark.read.parquet(spend_path)).drop("updated_ts")
    want = reports.avg_spent(cleaning.clean_bid_requests(batch.bids, fill=0.5), ordered=False).drop("updated_ts")
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect()))


def test_stream_validation_never_raises(spark, scratch_dir):
    frames.bids(spark, [{"user_age": None}]).write.parquet(f"{scratch_dir}/bids")
    stream = stream_parquet(spark, f"{scratch_dir}/bids", BID_REQUEST_SCHEMA)
    rows = stream_validation_report(stream, BID_REQUEST_SCHEMA, "Bidding Request", f"{scratch_dir}/v").collect()
    assert [(r.check, r.column, r.n) for r in rows] == [("null_values", "user_age", 1)]
    broken = stream.withColumn("user_age", F.assert_true(F.lit(False)))
    rows = stream_validation_report(broken, BID_REQUEST_SCHEMA, "Bidding Request", f"{scratch_dir}/w").collect()
    assert "stream_error" in {r.check for r in rows}


def test_first_failure_ends_the_wait(spark, scratch_dir):
    landed = f"{scratch_dir}/landed"
    spark.range(3).write.parquet(landed)
    stream = spark.readStream.schema("id long").parquet(landed)
    waiting = stream.writeStream.format("noop").option("checkpointLocation", f"{scratch_dir}/a").start()
    broken = stream.select(F.assert_true(F.col("id") < 0)).writeStream.format("noop")
    failing = broken.option("checkpointLocation", f"{scratch_dir}/b").start()
    try:
        with pytest.raises(Exception):
            await_all({"waiting": waiting, "failing": failing}, timeout_s=60)
        assert waiting.isActive
    finally:
        waiting.stop()


def test_finished_triggers_leave_no_history(spark, scratch_dir):
    landed, checkpoint = f"{scratch_dir}/landed", f"{scratch_dir}/ck"
    for i in range(6):
        spark.range(i, i + 1).write.mode("append").parquet(landed)
    stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(landed)
    stream_write_append(stream, f"{scratch_dir}/out", checkpoint, trigger=ONCE).awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 6
    kept = [int(name) for name in os.listdir(f"{checkpoint}/offsets") if name.isdigit()]
    assert max(kept) >= 5 and len(kept) <= 3


def test_counts_go_on_from_the_last_trigger_alone(spark, scratch_dir):
    landed, out, checkpoint = f"{scratch_dir}/landed", f"{scratch_dir}/out", f"{scratch_dir}/ck"
    for files in (6, 2):
        for _ in range(files):
            spark.range(10).write.mode("append").parquet(landed)
        stream = spark.readStream.schema("id long").option("maxFilesPerTrigger", 1).parquet(landed)
        stream_write_complete(stream.groupBy("id").count(), out, checkpoint, trigger=ONCE).awaitTermination()
        kept = [name for name in os.listdir(f"{checkpoint}/offsets") if name.isdigit()]
        assert len(kept) <= 2
    landed_rows = spark.read.parquet(landed).groupBy("id").count()
    assert sorted(spark.read.parquet(out).collect()) == sorted(landed_rows.collect())


def test_small_partition_values_get_one_file(spark, scratch_dir):
    landed, out = f"{scratch_dir}/landed", f"{scratch_dir}/out"
    rows = spark.range(60).withColumn("site", F.col("id") % 3)
    rows.write.parquet(landed)
    stream = spark.readStream.schema(rows.schema).parquet(landed)
    stream_write_append(stream, out, f"{scratch_dir}/ck", "site", trigger=ONCE, files_per_value=1).awaitTermination()
    written = spark.read.parquet(out)
    assert written.count() == 60
    assert written.select(F.input_file_name()).distinct().count() == 3


def test_checkpoints_on_local_files_are_written_without_system_commands(spark, scratch_dir):
    assert stream_settings(spark, f"{scratch_dir}/c")[FILE_MANAGER_KEY] == PLAIN_FILE_MANAGER
    assert FILE_MANAGER_KEY not in stream_settings(spark, "hdfs://127.0.0.1:9/c")
    with scoped_conf(spark, {FILE_MANAGER_KEY: "chosen.by.the.Session"}):
        assert FILE_MANAGER_KEY not in stream_settings(spark, f"{scratch_dir}/c")


def test_profiles_take_few_files_per_age(spark, scratch_dir):
    rows = spark.range(200).select(F.lit(30).alias("user_age"), F.col("id").cast("string").alias("user_id"))
    rows.coalesce(1).write.parquet(f"{scratch_dir}/in")
    stream = stream_parquet(spark, f"{scratch_dir}/in", rows.schema)
    stream_write_append(
        stream, f"{scratch_dir}/out", f"{scratch_dir}/c", "user_age", trigger=ONCE, files_per_value=FILES_PER_VALUE_OF["user"]
    ).awaitTermination()
    assert spark.read.parquet(f"{scratch_dir}/out").count() == 200
    assert len([f for f in os.listdir(f"{scratch_dir}/out/user_age=30") if f.startswith("part-")]) <= 2
