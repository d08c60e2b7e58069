"""Take in feed files that hold broken records.

Reading with a typed schema turns a value of the wrong type into NULL, and a
line with a missing cell into a row that looks complete. Here every value is
first read as text, so each record can be judged: good ones go to typed tables,
the others to a quarantine table, as they were delivered.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

ACCEPTED, BAD_VALUE, WRONG_SHAPE = OUTCOMES = ("accepted", "bad_value", "wrong_shape")
_LINE = "_delivered_line"


def scan_delivered(spark: SparkSession, path: str, schema: StructType, file_format: str) -> DataFrame:
    """The records of ``path`` with all values as text, and the whole line of misshapen ones.

    ``file_format`` is ``'csv'`` (with a header row, cells bound by position) or
    ``'json'`` (one array per file). A JSON file that cannot be parsed is one
    misshapen record.
    """
    text = StructType([StructField(f.name, StringType()) for f in schema.fields] + [StructField(_LINE, StringType())])
    reader = spark.read.schema(text).option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", _LINE)
    if file_format == "json":
        return reader.option("multiLine", True).json(path)
    if file_format == "csv":
        # Without all cells of a line, the parser would not notice a missing one.
        return reader.option("header", True).option("enforceSchema", True).option("columnPruning", False).csv(path)
    raise ValueError(f"unknown file format {file_format!r}: use 'csv' or 'json'")


def _outcome(schema: StructType) -> Column:
    """``wrong_shape``, else ``bad_value`` if a value that is not empty does not fit its type, else ``accepted``."""
    unfit = [
        (F.coalesce(F.col(f.name), F.lit("")) != "") & F.col(f.name).try_cast(f.dataType).isNull()
        for f in schema.fields
        if f.dataType != StringType()
    ]
    any_unfit = reduce(lambda a, b: a | b, unfit, F.lit(False))
    return F.when(F.col(_LINE).isNotNull(), WRONG_SHAPE).when(any_unfit, BAD_VALUE).otherwise(ACCEPTED)


def take_in_feeds(
    spark: SparkSession, feeds: dict[str, tuple[str, str, StructType]], folder: str
) -> list[tuple[str, str, int]]:
    """Write the good records of each feed to a table of its own, the broken ones to ``quarantine``.

    ``feeds`` maps a table name to the path, format and declared schema of its
    files. The tables are new folders in ``folder``. ``quarantine`` has ``feed``,
    ``outcome``, ``values`` (each column's text) and ``line`` (the whole line of a
    misshapen record, which may hold more cells than there are columns). Repeated
    records stay repeated. Returns feed, outcome and number of records for each
    outcome that occurs, counted while the tables are written.
    """
    counts, broken = [], []
    for name, (path, file_format, schema) in feeds.items():
        judged = scan_delivered(spark, path, schema, file_format).withColumn("_outcome", _outcome(schema))
        seen = Observation(f"records_{uuid.uuid4().hex}")
        (
            judged.observe(seen, *[F.count_if(F.col("_outcome") == o).alias(o) for o in OUTCOMES])
            .where(F.col("_outcome") == ACCEPTED)
            .select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in schema.fields])
            .write.parquet(f"{folder}/{name}")
        )
        counts += [(name, outcome, int(seen.get[outcome])) for outcome in OUTCOMES if seen.get[outcome]]
        values = F.create_map(*[part for f in schema.fields for part in (F.lit(f.name), F.col(f.name))])
        broken.append(
            judged.where(F.col("_outcome") != ACCEPTED).select(
                F.lit(name).alias("feed"), F.col("_outcome").alias("outcome"), values.alias("values"), F.col(_LINE).alias("line")
            )
        )
    reduce(DataFrame.unionByName, broken).write.parquet(f"{folder}/quarantine")
    return counts
