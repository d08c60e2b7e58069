"""Reports kept up to date from new files equal one full run, however the rows were delivered."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from adweave.functions.scalar import spend_tier
from adweave.operators.cleaning import clean_bid_requests
from adweave.plans import incremental_job, reports
from adweave.plans.batch_job import ReportPaths, run_batch_reports
from adweave.plans.incremental_job import report_days, run_incremental_reports
from adweave.sources.feeds import Feeds, read_feed_tables
from tests.frames import bids, conversions, impressions, ts
from tests.oracle import spark_rows

NAMES = ("avg_spent", "user", "funnel", "campaign_ctr", "website_conversion_rate", "user_performance")


def paths(folder: str) -> ReportPaths:
    return ReportPaths(**{name: f"{folder}/{name}" for name in NAMES})


def land(feeds: Feeds, folder: str) -> None:
    """JSON Lines and CSV files as the feeds deliver them."""
    stamp = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
    csv = stamp | {"header": True, "quoteAll": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    feeds.impressions.write.options(**stamp).mode("append").json(f"{folder}/impressions")
    feeds.conversions.write.options(**csv).mode("append").csv(f"{folder}/conversions")
    feeds.bids.write.options(**csv).mode("append").csv(f"{folder}/bids")


def update(spark, folder: str) -> bool:
    places = [f"{folder}/{name}" for name in ("impressions", "conversions", "bids")]
    return run_incremental_reports(spark, *places, paths(f"{folder}/out"), state=f"{folder}/state", json_arrays=False)


def files(folder: str) -> set[str]:
    return {os.path.join(at, name) for at, _, names in os.walk(folder) for name in names}


def assert_same_tables(spark, got: ReportPaths, want: ReportPaths) -> None:
    for (name, path), (_, full) in zip(got.items(), want.items()):
        assert spark_rows(spark.read.parquet(path), ("updated_ts",)) == spark_rows(spark.read.parquet(full), ("updated_ts",)), name


@pytest.mark.parametrize("tables, parts", [("odd", 3), ("sf0.001", 4)])
def test_any_delivery_gives_the_rows_of_one_run(spark, odd_dir, scratch_dir, tables, parts):
    feeds = read_feed_tables(spark, os.path.join(os.path.dirname(odd_dir), tables))
    run_batch_reports(spark, feeds, paths(f"{scratch_dir}/full"), checkpoint_root=f"{scratch_dir}/c", stage_input=False)
    for part in range(parts):
        mine = [f.where(F.pmod(F.xxhash64(*f.columns), F.lit(parts)) == part) for f in (feeds.impressions, feeds.conversions, feeds.bids)]
        land(Feeds(*mine), scratch_dir)
        assert update(spark, scratch_dir)
    assert_same_tables(spark, paths(f"{scratch_dir}/out"), paths(f"{scratch_dir}/full"))
    before = files(f"{scratch_dir}/out")
    assert not update(spark, scratch_dir) and files(f"{scratch_dir}/out") == before
    per_day = report_days(spark, paths(f"{scratch_dir}/out"))
    sums = {r["report"]: r["n"] for r in per_day.groupBy("report").agg(F.sum("conversions").alias("n")).collect()}
    assert sums["funnel"] == sums["campaign_ctr"] == sums["user_performance"] == sums["website_conversion_rate"]
    assert sums["user"] is None and sums["avg_spent"] is None


def test_late_rows_move_an_auction_and_a_failed_run_is_repeated(spark, scratch_dir, monkeypatch):
    late = ts("2025-03-02 23:59:00")
    first = Feeds(impressions(spark, [{}]), conversions(spark, []), bids(spark, [{"bid_price": None}]))
    land(first, scratch_dir)
    assert update(spark, scratch_dir)
    assert spark.read.parquet(f"{scratch_dir}/out/avg_spent").first()["avg_spent"] is None
    second = Feeds(impressions(spark, []), conversions(spark, [{}]), bids(spark, [{"event_timestamp": late, "bid_price": 0.75}]))
    land(second, scratch_dir)

    def fail(*_):
        raise OSError("made up for the test")

    with monkeypatch.context() as broken:
        broken.setattr(incremental_job, "_record_progress", fail)
        with pytest.raises(OSError):
            update(spark, scratch_dir)
    assert update(spark, scratch_dir)
    days = {(r["report"], r["day"]): (r["rows"], r["conversions"]) for r in report_days(spark, paths(f"{scratch_dir}/out")).collect()}
    both = [dt.date(2025, 3, 2), dt.date(2025, 3, 3)]
    assert days[("user", None)] == (2, None)
    assert all(days[(name, day)] == (1, 1) for name in NAMES[2:] for day in both)
    spent = {r["avg_spent"] for r in spark.read.parquet(f"{scratch_dir}/out/avg_spent").collect()}
    assert spent == {0.75}


def test_price_sums_give_the_spend_report(spark, odd_dir):
    table = read_feed_tables(spark, odd_dir).bids
    got = incremental_job.spend_from_sums(incremental_job._spend_sums(table))
    want = reports.avg_spent(clean_bid_requests(table), ordered=False)
    assert spark_rows(got, ("updated_ts",)) == spark_rows(want, ("updated_ts",))
    assert got.select("avg_spent_threshold").subtract(want.select(spend_tier(F.col("avg_spent")))).isEmpty()
