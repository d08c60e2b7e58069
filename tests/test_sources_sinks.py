"""Feed files in, report tables out: declared schemas, position binding, round trips."""

from __future__ import annotations

import datetime as dt
import math
import os
import time

import pytest
from pyspark.sql import functions as F

from adweave.operators import cleaning, joins
from adweave.plans import reports
from adweave.plans.batch_job import ReportPaths, run_batch_reports
from adweave.schemas import BID_REQUEST_SCHEMA, CONVERSION_SCHEMA, IMPRESSION_SCHEMA
from adweave.sinks.writers import stream_folder, write_partitioned, write_table
from adweave.sources.feeds import Feeds, ingest_feeds, read_feed_tables, scan_csv, scan_json
from tests import frames


def _write(path: str, text: str) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


# Made-up feed files for the tests.
IMPRESSIONS_JSON = """[
  {"ad_creative_id": "AD1", "user_id": " U1 ", "website": "Straße.example",
   "ad_format": "video", "geo_location": "C-R-T", "ad_campaign_id": "CAM1",
   "timestamp": "2025-03-03T08:00:00.123456", "bid_req_id": "B1", "unknown_key": 5},
  {"ad_creative_id": "AD2", "user_id": null, "timestamp": "not a time", "bid_req_id": "B2"}
]
"""
BIDS_CSV = (
    "BID_REQ_ID,USER_ID,AGE,GENDER,INTERESTS,LOCATION,PRICE,DEVICE,BROWSER,APP,CAMPAIGN,TS\n"
    'B1,U1,abc," Male ",Sports,C-R,NaN,Mobile,,App1,CAM1,2025-03-03T08:00:00.000001\n'
    "B2,U2,41,Female,Food,C-R,0.5,Desktop,Chrome,,CAM2,\n"
)
CONVERSIONS_CSV = "u,c,t,ts,b\nU1,CAM1, sale ,2025-03-03T08:01:00,B1\n,,,,\n"


def test_json_arrays_with_declared_schema(spark, scratch_dir):
    _write(f"{scratch_dir}/imp/a.json", IMPRESSIONS_JSON)
    rows = scan_json(spark, f"{scratch_dir}/imp", IMPRESSION_SCHEMA).orderBy("ad_creative_id").collect()
    assert len(rows) == 2
    assert rows[0].user_id == " U1 " and rows[0].website == "Straße.example"
    assert rows[0].timestamp == dt.datetime(2025, 3, 3, 8, 0, 0, 123456)
    assert rows[1].user_id is None and rows[1].timestamp is None and rows[1].geo_location is None


def test_csv_binds_by_position_and_nulls_bad_cells(spark, scratch_dir):
    _write(f"{scratch_dir}/bids/a.csv", BIDS_CSV)
    df = scan_csv(spark, f"{scratch_dir}/bids", BID_REQUEST_SCHEMA)
    assert df.columns == [f.name for f in BID_REQUEST_SCHEMA.fields]
    rows = {r.bid_req_id: r for r in df.collect()}
    assert set(rows) == {"B1", "B2"}
    b1, b2 = rows["B1"], rows["B2"]
    assert b1.user_age is None and b1.user_gender == " Male " and math.isnan(b1.bid_price)
    assert b1.browser is None and b1.event_timestamp == dt.datetime(2025, 3, 3, 8, 0, 0, 1)
    assert b2.user_age == 41 and b2.event_timestamp is None and b2.application is None


def test_ingest_feeds_batch(spark, scratch_dir):
    _write(f"{scratch_dir}/imp/a.json", IMPRESSIONS_JSON)
    _write(f"{scratch_dir}/conv/a.csv", CONVERSIONS_CSV)
    _write(f"{scratch_dir}/bids/a.csv", BIDS_CSV)
    feeds = ingest_feeds(spark, f"{scratch_dir}/imp", f"{scratch_dir}/conv", f"{scratch_dir}/bids", "batch")
    assert feeds.conversions.schema == CONVERSION_SCHEMA
    conv = feeds.conversions.collect()
    assert len(conv) == 2 and conv[0].conversion_type == " sale "
    assert all(v is None for v in conv[1])


def test_partitioned_write_keeps_null_and_odd_values(spark, scratch_dir):
    df = spark.createDataFrame(
        [("a.example", 1), ("www.A.example", 2), (None, 3), ("x" * 160 + ".test", 4), ("123", 5)],
        "website string, n bigint",
    )
    write_partitioned(df, f"{scratch_dir}/t", "website", mode="overwrite")
    back = spark.read.schema(df.schema).parquet(f"{scratch_dir}/t").select(*df.columns)
    assert sorted(back.collect(), key=lambda r: r.n) == sorted(df.collect(), key=lambda r: r.n)


def test_append_accumulates_and_overwrite_replaces(spark, scratch_dir):
    df = spark.createDataFrame([(1,), (2,)], "n int")
    write_table(df, f"{scratch_dir}/t")
    write_table(df, f"{scratch_dir}/t")
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 4
    write_table(df, f"{scratch_dir}/t", mode="overwrite")
    assert spark.read.parquet(f"{scratch_dir}/t").count() == 2


def _batch_inputs(spark, scratch_dir):
    imps = frames.impressions(
        spark,
        [{"bid_req_id": f"B{i}", "user_id": f"U{i % 3}", "website": f"s{i % 2}.example"} for i in range(6)]
        + [{"bid_req_id": None}],
    )
    convs = frames.conversions(spark, [{"bid_req_id": f"B{i}"} for i in range(0, 6, 2)])
    bids = frames.bids(
        spark,
        [{"bid_req_id": f"B{i}", "bid_price": 0.1 * i if i else None, "user_age": 20 + i % 2} for i in range(6)],
    )
    imps.write.json(f"{scratch_dir}/src/imp")
    convs.write.option("header", True).csv(f"{scratch_dir}/src/conv")
    bids.write.option("header", True).csv(f"{scratch_dir}/src/bids")
    outputs = ReportPaths(*[f"{scratch_dir}/sink/{n}" for n in (
        "avg_spent", "user", "funnel", "campaign_ctr", "website_conversion_rate", "user_performance")])
    return imps, convs, bids, outputs


def test_batch_job_writes_query_results_and_reruns_cleanly(spark, scratch_dir):
    imps, convs, bids, outputs = _batch_inputs(spark, scratch_dir)
    feeds = ingest_feeds(
        spark, f"{scratch_dir}/src/imp", f"{scratch_dir}/src/conv", f"{scratch_dir}/src/bids", json_arrays=False
    )
    as_of = dt.datetime(2025, 3, 17, tzinfo=dt.timezone.utc)
    counts = {r.report: r.rows for r in run_batch_reports(
        spark, feeds, outputs, checkpoint_root=f"{scratch_dir}/ck", as_of=as_of).collect()}
    enriched = joins.enriched_from_feeds(imps, convs, bids)
    expected = {
        "avg_spent": reports.avg_spent(cleaning.clean_bid_requests(bids)).count(),
        "user": reports.user_profiles(enriched).count(),
        "funnel": reports.conversion_funnel(enriched).count(),
        "campaign_ctr": reports.campaign_ctr(enriched).count(),
        "website_conversion_rate": reports.website_conversion_rate(enriched).count(),
        "user_performance": reports.user_performance(enriched).count(),
    }
    assert counts == expected
    again = {r.report: r.rows for r in run_batch_reports(
        spark, feeds, outputs, checkpoint_root=f"{scratch_dir}/ck", write_mode="overwrite").collect()}
    assert again == expected
    user = spark.read.parquet(outputs.user)
    assert {r.user_age for r in user.collect()} == {20, 21, None}
    assert user.select(F.countDistinct("updated_ts")).first()[0] == 1
    leftovers = [p for p in os.listdir(f"{scratch_dir}/ck") if p.startswith("adweave-")]
    assert leftovers == []


def _shuffle_files(spark) -> set[str]:
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    files = disk.getAllFiles()
    names = {files.apply(i).getName() for i in range(files.size())}
    return {name for name in names if name.startswith("shuffle_")}


def test_batch_job_leaves_no_shuffle_files(spark, scratch_dir):
    imps, convs, bids, outputs = _batch_inputs(spark, scratch_dir)
    before = _shuffle_files(spark)
    run_batch_reports(
        spark, Feeds(imps, convs, bids), outputs, checkpoint_root=f"{scratch_dir}/ck", write_mode="overwrite"
    )
    for _ in range(20):  # they are removed in the background
        left = _shuffle_files(spark) - before
        if not left:
            break
        time.sleep(0.5)
    assert not left


def test_overwrite_is_refused_beside_streamed_rows(spark, sf001, scratch_dir):
    names = ("avg_spent", "user", "funnel", "campaign_ctr", "website_conversion_rate", "user_performance")
    outputs = ReportPaths(**{name: f"{scratch_dir}/{name}" for name in names})
    spark.range(1).write.parquet(stream_folder(outputs.user))
    with pytest.raises(ValueError, match="streams have written"):
        run_batch_reports(
            spark, read_feed_tables(spark, sf001), outputs, checkpoint_root=f"{scratch_dir}/c", write_mode="overwrite"
        )
    assert not os.path.exists(f"{scratch_dir}/c")
