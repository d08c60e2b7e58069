"""The daily batch job: feeds in, findings and six report tables out.

Steps: read the three feeds, validate them (findings are written, never
raised), clean and enrich the impressions, then write the six reports.

Two staging steps keep the work proportional to one pass over the input.
Feed files (JSON and CSV) are parsed once into a columnar copy, which
validation, imputation and the joins then read with column pruning,
instead of parsing the text up to three times. The enriched relation,
which feeds five reports, is written once as a Parquet table and read
back, instead of being recomputed per report or cached in executor
memory: each report scans only the columns it needs, and a lost executor
costs a re-read of files rather than a recomputation of both joins. Both
live in a folder of this run under the checkpoint root and are removed
when the run ends.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from adweave.operators import cleaning, joins, quality
from adweave.plans import reports
from adweave.schemas import (
    BID_TS,
    BID_REQUEST_SCHEMA,
    BID_REQUESTS_FEED,
    CONVERSION_SCHEMA,
    CONVERSIONS_FEED,
    IMPRESSION_SCHEMA,
    IMPRESSIONS_FEED,
)
from adweave.session import FREE_SHUFFLES, new_work_dir, path_exists, remove_own_folder, scoped_conf, use_utc
from adweave.sinks.writers import DEFAULT_FORMAT, FILE_FORMATS, stream_folder, write_report, write_report_counted
from adweave.sources.feeds import Feeds
from adweave.sources.reports import read_report

log = logging.getLogger(__name__)

REPORT_COUNTS_SCHEMA = StructType(
    [StructField("report", StringType(), False), StructField("rows", LongType(), False)]
)


@dataclass(frozen=True)
class ReportPaths:
    """Output folders of the six report tables."""

    avg_spent: str
    user: str
    funnel: str
    campaign_ctr: str
    website_conversion_rate: str
    user_performance: str

    def streamed(self) -> ReportPaths:
        """Where the streaming job writes: its own folders for the tables it appends to.

        ``avg_spent`` is replaced as a whole on every trigger and keeps its folder.
        """
        return ReportPaths(**{n: p if n == "avg_spent" else stream_folder(p) for n, p in self.items()})

    def items(self) -> list[tuple[str, str]]:
        return [(f.name, getattr(self, f.name)) for f in fields(self)]


# Partition column of each report table (None: unpartitioned).
REPORT_PARTITIONS = {
    "avg_spent": "avg_spent_threshold",
    "user": "user_age",
    "funnel": None,
    "campaign_ctr": None,
    "website_conversion_rate": "website",
    "user_performance": None,
}


# What the five joined reports read of the enriched relation.
REPORT_COLUMNS = [
    "user_id", "geo_location", "user_age", "user_gender", "user_interests",
    BID_TS, "ad_campaign_id", "conversion_type", "website",
]


def feed_checks(feeds: Feeds) -> list[tuple[DataFrame, StructType, str]]:
    """(frame, declared schema, feed name) for the three feeds."""
    return [
        (feeds.impressions, IMPRESSION_SCHEMA, IMPRESSIONS_FEED),
        (feeds.conversions, CONVERSION_SCHEMA, CONVERSIONS_FEED),
        (feeds.bids, BID_REQUEST_SCHEMA, BID_REQUESTS_FEED),
    ]


def validate(feeds: Feeds, now: bool = False) -> DataFrame:
    """Findings for the three feeds against their declared schemas."""
    return quality.validate_feeds(feed_checks(feeds), now=now)


def stage_feeds(feeds: Feeds, folder: str) -> Feeds:
    """Parse each feed once into a Parquet copy under ``folder`` and read the copies."""
    staged = []
    for name, df in (
        ("ad_impressions", feeds.impressions),
        ("conversions", feeds.conversions),
        ("bid_requests", feeds.bids),
    ):
        path = f"{folder}/{name}"
        df.write.mode("errorifexists").parquet(path)
        staged.append(df.sparkSession.read.schema(df.schema).parquet(path))
    return Feeds(*staged)


def record_findings(
    feeds: Feeds, findings_path: str, alerts_path: str, fmt: str = DEFAULT_FORMAT
) -> bool:
    """Write findings and alerts; report any failure instead of raising it.

    Returns True when validation ran. Validation is advisory: the job goes
    on whatever it finds, and even when the check itself fails.
    """
    try:
        findings = validate(feeds, now=True)
        write_report(findings.coalesce(1), findings_path, mode="overwrite", fmt=fmt)
        alerts = quality.validation_alerts(findings)
        write_report(alerts.coalesce(1), alerts_path, mode="overwrite", fmt=fmt)
        return True
    except Exception as exc:  # advisory step: record and continue
        log.warning("feed validation failed and was skipped: %s", exc)
        return False


def report_counts(
    spark: SparkSession, outputs: ReportPaths, schemas: dict[str, StructType], fmt: str = DEFAULT_FORMAT
) -> DataFrame:
    """Rows held by each report table, read back from storage; a table may be empty."""
    parts = [
        read_report(spark, path, schemas[name], fmt).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("report"), F.col("rows").cast("long")
        )
        for name, path in outputs.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_batch_reports(
    spark: SparkSession,
    feeds: Feeds,
    outputs: ReportPaths,
    *,
    checkpoint_root: str,
    write_mode: str = "append",
    fmt: str = DEFAULT_FORMAT,
    findings_path: str | None = None,
    alerts_path: str | None = None,
    as_of: dt.datetime | None = None,
    lookback: str | dt.timedelta | None = None,
    stage_input: bool = True,
) -> DataFrame:
    """Validate, enrich and write the six reports; return their row counts.

    ``stage_input`` parses text feeds once into a columnar copy; pass
    False when the feeds are already columnar tables.

    ``write_mode='append'`` accumulates runs;
    ``'overwrite'`` replaces each table, partitions included, so a rerun
    after a failure leaves exactly one run's rows. It is refused, before
    anything is read, where streams have added rows to a table: they belong to
    a running job with its checkpoint, and readers would see them beside the new
    ones. All six reports carry the same ``updated_ts`` (``as_of``, default: now).
    """
    use_utc(spark)
    if write_mode == "overwrite" and fmt in FILE_FORMATS:
        for _, path in outputs.items():
            if path_exists(spark, stream_folder(path)):
                raise ValueError(f"streams have written to {path}: append to it, or name new output folders")
    as_of = as_of or dt.datetime.now(dt.timezone.utc)
    root = checkpoint_root.rstrip("/")
    run_dir = new_work_dir(spark, "batch-run", root)
    try:
        with scoped_conf(spark, FREE_SHUFFLES):
            if stage_input:
                feeds = stage_feeds(feeds, f"{run_dir}/feeds")
            record_findings(
                feeds,
                findings_path or f"{root}/validation_findings",
                alerts_path or f"{root}/validation_alerts",
                fmt,
            )
            written, schemas = _write_reports(
                spark, feeds, outputs, f"{run_dir}/enriched", write_mode, fmt, as_of, lookback
            )
    finally:
        remove_own_folder(spark, run_dir)
    if write_mode == "overwrite":
        # Each table now holds exactly the rows this run wrote.
        rows = [(name, written[name]) for name, _ in outputs.items()]
        return quality.literal_table(spark, rows, REPORT_COUNTS_SCHEMA)
    return report_counts(spark, outputs, schemas, fmt)


def _write_reports(
    spark: SparkSession,
    feeds: Feeds,
    outputs: ReportPaths,
    staging: str,
    write_mode: str,
    fmt: str,
    as_of: dt.datetime,
    lookback: str | dt.timedelta | None,
) -> tuple[dict[str, int], dict[str, StructType]]:
    clean_bids = cleaning.clean_bid_requests(feeds.bids)
    enriched = joins.enrich_impressions(
        cleaning.clean_impressions(feeds.impressions),
        cleaning.clean_conversions(feeds.conversions),
        clean_bids,
        lookback=lookback,
    )
    enriched.select(*REPORT_COLUMNS).write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    tables = {
        "avg_spent": reports.avg_spent(clean_bids, as_of=as_of, ordered=False),
        "user": reports.user_profiles(staged, as_of=as_of),
        "funnel": reports.conversion_funnel(staged, as_of=as_of),
        "campaign_ctr": reports.campaign_ctr(staged, as_of=as_of),
        "website_conversion_rate": reports.website_conversion_rate(staged, as_of=as_of),
        "user_performance": reports.user_performance(staged, as_of=as_of),
    }
    return write_tables(tables, outputs, write_mode, fmt), {name: table.schema for name, table in tables.items()}


def write_tables(
    tables: dict[str, DataFrame], outputs: ReportPaths, write_mode: str = "append", fmt: str = DEFAULT_FORMAT
) -> dict[str, int]:
    """Write the report tables, partitioned as declared; return the rows written to each.

    The writes are independent jobs: submitting them together lets the small
    ones run beside the largest instead of after it. Each table is written
    whole or fails on its own; a failure does not undo the others.
    """
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        futures = {
            name: pool.submit(
                write_report_counted, tables[name], path, REPORT_PARTITIONS[name], write_mode, fmt
            )
            for name, path in outputs.items()
        }
        wait(list(futures.values()))
    return {name: future.result() for name, future in futures.items()}
