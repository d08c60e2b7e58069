"""The report job on new files only.

Each run takes in the feed files that landed since the last one and brings the six
report tables up to date. What a full run would recompute is kept between runs in a
state folder:

* ``feeds``: every row taken in, in columns, by delivery and day of the event. A
  checkpointed file stream per feed makes sure that a file is read once.
* ``spend``: for each delivery, sums and counts of bid prices per window and user,
  and how many prices were missing. Sums add up over deliveries, and the fill value
  of missing prices is applied when the report is read off them, so a changed mean
  corrects all earlier windows without reading a bid again.
* ``enriched``: impressions with their conversions and bids, by day of the bid.
* ``funnel``, ``campaign_ctr``, ``website_conversion_rate``, ``user_performance``:
  the windowed reports, by day.

A new row can only change what belongs to its auction. The auctions named by new
rows are joined again, over all their rows old and new; then the days that held or
now hold one of them are written anew, and only these days are aggregated.

Nothing is changed in place: a run writes new versions of the days it touches, and a
small record, written last, says which version of each day counts and which
deliveries are in it. A run that fails leaves the old record valid, and the next one
does its work again. Versions that no record names are left for a clean-up by age.

The report tables are replaced as a whole from the stored days, since folders of
plain files offer no way to exchange some of their rows; this is a copy without
joins or aggregates.
"""

from __future__ import annotations

import datetime as dt
import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from adweave.functions.scalar import audit_stamp, spend_tier
from adweave.operators import cleaning, joins
from adweave.operators.aggregates import REPORT_WINDOW
from adweave.plans import reports
from adweave.plans.batch_job import REPORT_COLUMNS, ReportPaths, record_findings, write_tables
from adweave.schemas import (
    BID_REQUEST_SCHEMA,
    BID_REQUESTS_TABLE,
    BID_TS,
    CONVERSION_SCHEMA,
    CONVERSIONS_TABLE,
    IMPRESSION_SCHEMA,
    IMPRESSIONS_TABLE,
)
from adweave.session import new_work_dir, path_exists, remove_own_folder, use_utc
from adweave.sources.feeds import Feeds, ingest_feeds

KEY = "bid_req_id"
NO_DAY = "none"
FEED_TABLES = {
    IMPRESSIONS_TABLE: (IMPRESSION_SCHEMA, "timestamp"),
    CONVERSIONS_TABLE: (CONVERSION_SCHEMA, "event_timestamp"),
    BID_REQUESTS_TABLE: (BID_REQUEST_SCHEMA, "event_timestamp"),
}
# The windowed reports that are read off the enriched relation, without the run time.
DAILY_REPORTS = {
    "funnel": reports.conversion_funnel,
    "campaign_ctr": reports.campaign_ctr,
    "website_conversion_rate": reports.website_conversion_rate,
    "user_performance": reports.user_performance,
}


@dataclass
class Progress:
    """What the last finished run left: its number, deliveries per feed, and each day's version."""

    run: int = 0
    deliveries: dict[str, int] = field(default_factory=lambda: dict.fromkeys(FEED_TABLES, -1))
    days: dict[str, int] = field(default_factory=dict)


def read_progress(spark: SparkSession, state: str) -> Progress:
    """The record of the last finished run; a fresh one before the first."""
    if not path_exists(spark, f"{state}/runs"):
        return Progress()
    last = spark.read.text(f"{state}/runs").orderBy(F.desc("run")).first()
    return Progress(**json.loads(last["value"])) if last else Progress()


def _record_progress(spark: SparkSession, state: str, progress: Progress) -> None:
    line = spark.range(1).select(F.lit(json.dumps(vars(progress))).alias("value"))
    line.coalesce(1).write.mode("overwrite").text(f"{state}/runs/run={progress.run}")


def _day(ts: str) -> Column:
    return F.coalesce(F.date_format(ts, "yyyy-MM-dd"), F.lit(NO_DAY))


def take_in(feeds: Feeds, state: str) -> None:
    """Store the rows of files that no earlier run has read, one delivery per feed and run.

    ``feeds`` are streams over the landing folders. A delivery that is written
    twice after a failure replaces itself.
    """
    started = []
    for name, stream in zip(FEED_TABLES, (feeds.impressions, feeds.conversions, feeds.bids)):
        ts = FEED_TABLES[name][1]

        def store(rows: DataFrame, delivery: int, folder: str = f"{state}/feeds/{name}", ts: str = ts) -> None:
            dated = rows.withColumn("day", _day(ts)).hint("rebalance", "day")
            dated.write.mode("overwrite").partitionBy("day").parquet(f"{folder}/delivery={delivery}")

        writer = stream.writeStream.option("checkpointLocation", f"{state}/landing/{name}").trigger(availableNow=True)
        started.append(writer.foreachBatch(store).start())
    for query in started:
        query.awaitTermination()


def _stored_feed(spark: SparkSession, state: str, name: str) -> DataFrame:
    schema = StructType([*FEED_TABLES[name][0].fields]).add("delivery", IntegerType()).add("day", StringType())
    folder = f"{state}/feeds/{name}"
    return spark.read.schema(schema).parquet(folder) if path_exists(spark, folder) else spark.createDataFrame([], schema)


def _current(spark: SparkSession, folder: str, schema: StructType, days: dict[str, int]) -> DataFrame:
    """The rows of each day's valid version; other versions are not read."""
    if not days:
        return spark.createDataFrame([], schema)
    version = F.create_map(*[F.lit(x) for pair in days.items() for x in pair])
    rows = spark.read.schema(StructType([*schema.fields]).add("version", IntegerType())).parquet(folder)
    return rows.where(version[F.col("day")] == F.col("version")).drop("version")


def _days_of(rows: DataFrame) -> set[str]:
    """The days that occur, at most one per day of history."""
    return {r["day"] for r in rows.select("day").distinct().collect()}


def _rows_of(feed: DataFrame, auctions: DataFrame) -> DataFrame:
    """All rows of the given auctions: their days by the narrow columns first, then these days alone."""
    days = _days_of(feed.select(KEY, "day").join(auctions, KEY, "left_semi"))
    return feed.where(F.col("day").isin(sorted(days))).join(auctions, KEY, "left_semi")


def _spend_sums(bids: DataFrame) -> DataFrame:
    """Sum, count and gaps of the prices per window and user; bids without a time have no window."""
    price = cleaning.number_or_null("bid_price")
    timed = bids.where("event_timestamp IS NOT NULL").withColumn("window", F.window("event_timestamp", REPORT_WINDOW))
    untimed = bids.where("event_timestamp IS NULL").withColumn("window", F.lit(None).cast(timed.schema["window"].dataType))
    return timed.unionByName(untimed).groupBy("window", "user_id").agg(
        F.sum(price).alias("total"), F.count(price).alias("priced"), F.count_if(price.isNull()).alias("missing")
    )


def spend_from_sums(sums: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The ``avg_spent`` report from the price sums of all deliveries.

    Missing prices count as the mean of all others, rounded to two places.
    """
    fill = sums.select(F.round(F.sum("total") / F.sum("priced"), cleaning.PRICE_FILL_SCALE)).scalar()
    merged = sums.where("window IS NOT NULL").groupBy("window", "user_id").agg(
        F.sum("total").alias("total"), F.sum("priced").alias("priced"), F.sum("missing").alias("missing")
    )
    filled = F.when(F.col("missing") > 0, F.col("missing") * fill).otherwise(0.0)
    spent = F.try_divide(F.coalesce("total", F.lit(0.0)) + filled, F.col("priced") + F.col("missing"))
    df = merged.select("window", "user_id", spent.alias("avg_spent"))
    return audit_stamp(df.withColumn("avg_spent_threshold", spend_tier(F.col("avg_spent"))), as_of)


def _joined_again(stored: Feeds, new: Feeds, auctions: DataFrame) -> DataFrame:
    """Enriched rows of the touched auctions, and of new impressions that name none."""
    plain = [f.drop("delivery", "day") for f in (
        _rows_of(stored.impressions, auctions).unionByName(new.impressions.where(F.col(KEY).isNull())),
        _rows_of(stored.conversions, auctions),
        _rows_of(stored.bids, auctions),
    )]
    enriched = joins.enriched_from_feeds(*plain, bid_fill=None)
    return enriched.select(*REPORT_COLUMNS, KEY, _day(BID_TS).alias("day"))


def _daily(name: str, enriched: DataFrame) -> DataFrame:
    """A windowed report without its run time, with the day of each window."""
    return DAILY_REPORTS[name](enriched).drop("updated_ts").withColumn("day", _day("window.start"))


def _published(
    spark: SparkSession, state: str, schema: StructType, days: dict[str, int], as_of: dt.datetime
) -> dict[str, DataFrame]:
    """The six report tables as the state folder has them; ``schema`` is that of the enriched rows."""
    enriched = _current(spark, f"{state}/enriched", schema, days)
    tables = {
        "avg_spent": spend_from_sums(spark.read.parquet(f"{state}/spend").drop("run"), as_of),
        "user": reports.user_profiles(enriched, as_of=as_of),
    }
    for name in DAILY_REPORTS:
        rows = _current(spark, f"{state}/{name}", _daily(name, enriched).schema, days)
        tables[name] = audit_stamp(rows.drop("day"), as_of)
    return tables


def _update_days(spark: SparkSession, state: str, work: str, stored: Feeds, new: Feeds, before: Progress) -> tuple[StructType, set[str]]:
    """Write the next version of every day that new rows touch; return the enriched schema and the days."""
    keys = [f.select(KEY).where(F.col(KEY).isNotNull()) for f in (new.impressions, new.conversions, new.bids)]
    keys[0].unionByName(keys[1]).unionByName(keys[2]).distinct().write.parquet(f"{work}/auctions")
    auctions = spark.read.parquet(f"{work}/auctions")
    joined = _joined_again(stored, new, auctions)
    joined.write.parquet(f"{work}/enriched")
    fresh = spark.read.schema(joined.schema).parquet(f"{work}/enriched")
    old = _current(spark, f"{state}/enriched", joined.schema, before.days)
    days = _days_of(fresh) | _days_of(old.select(KEY, "day").join(auctions, KEY, "left_semi"))
    rest = old.where(F.col("day").isin(sorted(days))).join(auctions, KEY, "left_anti")
    version = f"version={before.run + 1}"
    rest.select(fresh.columns).unionByName(fresh).hint("rebalance", "day").write.mode("overwrite").partitionBy("day").parquet(
        f"{state}/enriched/{version}"
    )
    touched = _current(spark, f"{state}/enriched", joined.schema, dict.fromkeys(days, before.run + 1))

    def write(name: str) -> None:
        _daily(name, touched).write.mode("overwrite").partitionBy("day").parquet(f"{state}/{name}/{version}")

    with ThreadPoolExecutor(max_workers=len(DAILY_REPORTS)) as pool:
        list(pool.map(write, DAILY_REPORTS))
    return joined.schema, days


def run_incremental_reports(
    spark: SparkSession,
    impressions_path: str,
    conversions_path: str,
    bid_requests_path: str,
    outputs: ReportPaths,
    *,
    state: str,
    as_of: dt.datetime | None = None,
    json_arrays: bool = True,
) -> bool:
    """Take in new feed files and bring the six report tables up to date.

    Afterwards the tables hold the rows that one batch run over all files so far
    would write, however the rows were spread over the runs. ``state`` is a folder
    that belongs to this job and its outputs. Findings about the new rows go to
    ``validation_findings`` and ``validation_alerts`` in it and never stop the job.
    Returns whether there was anything new; without new rows nothing is written.
    """
    use_utc(spark)
    state = state.rstrip("/")
    take_in(ingest_feeds(spark, impressions_path, conversions_path, bid_requests_path, "streaming", json_arrays), state)
    before = read_progress(spark, state)
    feeds = {name: _stored_feed(spark, state, name) for name in FEED_TABLES}
    latest = {name: feed.agg(F.max("delivery")).first()[0] for name, feed in feeds.items()}
    deliveries = {name: before.deliveries[name] if n is None else n for name, n in latest.items()}
    if deliveries == before.deliveries:
        return False
    stored = Feeds(*feeds.values())
    new = Feeds(*[feed.where(F.col("delivery") > before.deliveries[name]) for name, feed in feeds.items()])
    record_findings(
        Feeds(*[f.drop("delivery", "day") for f in (new.impressions, new.conversions, new.bids)]),
        f"{state}/validation_findings",
        f"{state}/validation_alerts",
    )
    now = Progress(before.run + 1, deliveries)
    _spend_sums(new.bids).write.mode("overwrite").parquet(f"{state}/spend/run={now.run}")
    work = new_work_dir(spark, "incremental", state)
    try:
        schema, days = _update_days(spark, state, work, stored, new, before)
    finally:
        remove_own_folder(spark, work)
    now.days = before.days | dict.fromkeys(sorted(days), now.run)
    tables = _published(spark, state, schema, now.days, as_of or dt.datetime.now(dt.timezone.utc))
    write_tables(tables, outputs, "overwrite")
    _record_progress(spark, state, now)
    return True


def report_days(spark: SparkSession, outputs: ReportPaths) -> DataFrame:
    """``report, day, rows, conversions`` of written report tables, one row per table and UTC day.

    ``conversions`` is NULL for tables that count none, ``day`` for the one without
    windows. Tables without rows are left out.
    """
    use_utc(spark)
    parts = []
    for name, path in outputs.items():
        table = spark.read.parquet(path)
        day = F.to_date("window.start") if "window" in table.columns else F.lit(None).cast("date")
        converted = {"funnel": F.size("conversion_type_list"), "avg_spent": F.lit(None), "user": F.lit(None)}.get(name, F.col("conversions"))
        parts.append(
            table.groupBy(day.alias("day")).agg(F.count("*").alias("rows"), F.sum(converted.cast("long")).alias("conversions"))
            .select(F.lit(name).alias("report"), "day", "rows", "conversions")
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
