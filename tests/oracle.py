"""Compare Spark results with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

FEED_TABLES = ("ad_impressions", "conversions", "bid_requests", "ad_clicks")


def _norm(value, sort_lists: bool):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, dict):
        return tuple(_norm(v, sort_lists) for v in value.values())
    if isinstance(value, list):
        items = [_norm(v, sort_lists) for v in value]
        return tuple(sorted(items, key=repr)) if sort_lists else tuple(items)
    return value


def rows_of_arrow(table, drop: tuple[str, ...] = (), sort_lists: bool = True) -> Counter:
    cols = [c for c in table.column_names if c not in drop]
    data = table.select(cols).to_pylist()
    return Counter(tuple(_norm(r[c], sort_lists) for c in cols) for r in data)


def spark_rows(df: DataFrame, drop: tuple[str, ...] = ()) -> Counter:
    return rows_of_arrow(df.toArrow(), drop)


def duckdb_rows(sql: str, tables_dir: str, drop: tuple[str, ...] = ()) -> Counter:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return rows_of_arrow(con.sql(sql).to_arrow_table(), drop)


def assert_same_rows(df: DataFrame, sql: str, tables_dir: str, drop: tuple[str, ...] = ("updated_ts",)):
    got = spark_rows(df, drop)
    want = duckdb_rows(sql, tables_dir, drop)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
