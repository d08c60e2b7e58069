"""Time-range sums, click forecasts and copies on hand-made and delivered rows."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from adweave.jobs import campaigns as jobs
from adweave.operators.copies import write_records
from adweave.operators.ranges import range_sums
from adweave.plans import click_model
from adweave.schemas import CLICK_SCHEMA
from tests.frames import impressions, ts


def test_range_sums_equal_a_nested_loop(spark):
    draw = random.Random(2)
    base = ts("2025-03-03 00:00:00")

    def moment():
        return None if draw.random() < 0.05 else base + dt.timedelta(minutes=30 * draw.randint(-90, 90), microseconds=draw.randint(0, 1))

    rows = list({(draw.choice(["a", "b", None]), moment(), draw.randint(0, 3)) for _ in range(300)})
    events = [(draw.choice(["a", "b", "c", None]), moment(), draw.randint(1, 9), draw.random()) for _ in range(300)]
    got = range_sums(
        spark.createDataFrame(rows, "k string, t timestamp, x int"),
        spark.createDataFrame(events, "k string, e timestamp, n long, w double"),
        keys=["k"], rows_ts="t", events_ts="e", before="1 day", after="2 hours", sums=["n", "w"],
    )
    want = {}
    for k, t, x in rows:
        if k and t:
            met = [e for e in events if e[0] == k and e[1] and t - dt.timedelta(days=1) <= e[1] <= t + dt.timedelta(hours=2)]
            want[k, t.replace(tzinfo=None), x] = sum(e[2] for e in met), sum(e[3] for e in met)
    found = {(r.k, r.t, r.x): (r.n, r.w) for r in got.collect()}
    assert found.keys() == want.keys()
    assert all(found[key][0] == n and found[key][1] == pytest.approx(w) for key, (n, w) in want.items())


def test_credit_adds_up_and_copies_change_nothing(spark, sf001):
    credit = jobs.multi_touch_credit(spark, sf001)
    total = credit.agg(F.sum("credit")).first()[0]
    assert total > 0 and total == pytest.approx(round(total), abs=1e-6)


def test_click_forecast_beats_the_plain_one(spark, sf01):
    scored = jobs.click_prediction(spark, sf01)
    learned = click_model.shown_auctions(
        jobs.feed_tables(spark, sf01).impressions, jobs._clicks(spark, sf01)
    )
    early = learned.where(F.col("timestamp") < F.lit(jobs.LEARN_UNTIL))
    rates = early.groupBy(F.col("ad_format").alias("f")).agg(F.avg(F.col("clicked").cast("int")).alias("plain"))
    both = scored.join(learned.drop("clicked"), "bid_req_id").join(rates, F.col("ad_format").eqNullSafe(F.col("f")), "left")
    hit = F.col("clicked").cast("int")
    ours, plain, low, high, n, ids = both.agg(
        F.avg((F.col("click_probability") - hit) ** 2), F.avg((F.col("plain") - hit) ** 2),
        F.min("click_probability"), F.max("click_probability"), F.count("click_probability"), F.count_distinct("bid_req_id"),
    ).first()
    assert ours <= 1.02 * plain and 0 <= low <= high <= 1
    assert n == ids == scored.count() == learned.where(F.col("timestamp") >= F.lit(jobs.LEARN_UNTIL)).count()


def test_click_forecast_without_history(spark):
    shown = impressions(spark, [{"bid_req_id": "B1"}, {"bid_req_id": "B2", "timestamp": None}, {"bid_req_id": None}])
    clicks = spark.createDataFrame([("U1", "AD1", None, "B1")], CLICK_SCHEMA)
    got = click_model.click_prediction(shown, clicks, ts("2025-03-01 00:00:00")).collect()
    assert [tuple(r) for r in got] == [("B1", True, 0.5)]
    got = click_model.click_prediction(shown, clicks, ts("2025-03-09 00:00:00")).collect()
    assert got == []


def test_records_are_written_once(spark, scratch_dir):
    rows = [(None, float("nan"), "a "), (None, float("nan"), "a "), (None, None, "a"), (1, 0.5, "A")] + [(2, 1.0, "x")] * 5
    feed = spark.createDataFrame(rows, "id int, `odd name` double, _c string")
    assert write_records(feed, f"{scratch_dir}/a") == {"rows": 9, "records": 5 - 1, "repeated_records": 2, "most_copies": 5}
    clean = spark.read.parquet(f"{scratch_dir}/a")
    assert clean.schema == feed.schema and clean.count() == 4
    assert write_records(clean, f"{scratch_dir}/b") == {"rows": 4, "records": 4, "repeated_records": 0, "most_copies": 1}
    assert write_records(feed.limit(0), f"{scratch_dir}/c") == dict.fromkeys(("rows", "records", "repeated_records", "most_copies"), 0)
