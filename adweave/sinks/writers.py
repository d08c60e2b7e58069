"""Report table writers.

Tables are addressed by path. The format is a parameter (Parquet by
default); any format Spark has on its class path, such as ``delta``,
passes straight through.

Partitioned batch writes first ``rebalance`` on the partition column:
adaptive execution then splits a large partition value across several
tasks and merges small ones, so one hot value never lands in a single
task and small values do not scatter into many tiny files. Report rows
carry no order into storage, so writers never sort.
"""

from __future__ import annotations

from collections.abc import Callable

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adweave.session import FREE_SHUFFLES, is_local_path, path_exists, scoped_conf

DEFAULT_FORMAT = "parquet"
WRITE_MODES = ("append", "overwrite")
# Formats of plain files, for which a stream's output needs a folder of its own.
FILE_FORMATS = ("parquet", "orc", "json", "csv")
STREAM_LOG = "_spark_metadata"
# Files that a stream writes per trigger and partition value, at most, unless told otherwise.
FILES_PER_VALUE = 8
# A restart needs the last finished trigger only. Older state would otherwise stay for a
# hundred triggers and add up to every row that ever passed through a join. In memory the
# latest version is enough: a task that is tried again reads its version from the files.
# State holds auction ids above all, which lz4 hardly shortens.
STREAM_RETENTION = {
    "spark.sql.streaming.minBatchesToRetain": "1",
    "spark.sql.streaming.maxBatchesToRetainInMemory": "1",
    "spark.sql.streaming.stateStore.compression.codec": "zstd",
    "spark.sql.streaming.stateStore.minDeltasForSnapshot": "2",
    "spark.sql.streaming.stateStore.maintenanceInterval": "10s",
    **FREE_SHUFFLES,
}
FILE_MANAGER_KEY = "spark.sql.streaming.checkpointFileManagerClass"
PLAIN_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


def stream_settings(spark: SparkSession, checkpoint: str) -> dict[str, str]:
    """Session settings under which a stream with this ``checkpoint`` starts.

    On a ``file:`` path Spark's usual checkpoint writer starts several system commands
    per file, and joins write dozens of state files a trigger. There the writer that
    renames files itself is used, unless the session names one. Other stores keep the
    usual writer.
    """
    if is_local_path(spark, checkpoint) and not spark.conf.get(FILE_MANAGER_KEY, None):
        return {**STREAM_RETENTION, FILE_MANAGER_KEY: PLAIN_FILE_MANAGER}
    return STREAM_RETENTION


def stream_folder(path: str) -> str:
    """Where streams append the rows of the report table at ``path``."""
    return path.rstrip("/") + "_stream"


def _check_folder(df: DataFrame, path: str, fmt: str, streaming: bool) -> None:
    """Refuse to mix files of batch runs and of streams, which would hide the former."""
    spark = df.sparkSession
    if fmt not in FILE_FORMATS or not path_exists(spark, path):
        return
    streamed = path_exists(spark, f"{path}/{STREAM_LOG}")
    if streaming and not streamed and path_exists(spark, f"{path}/_SUCCESS"):
        raise ValueError(f"{path} holds batch output, which a stream would hide: use stream_folder(path)")
    if not streaming and streamed:
        raise ValueError(f"{path} belongs to a stream, whose readers would not see these rows")


def _check_mode(mode: str) -> None:
    if mode not in WRITE_MODES:
        raise ValueError(f"invalid write mode {mode!r}: use 'append' or 'overwrite'")


def write_table(df: DataFrame, path: str, mode: str = "append", fmt: str = DEFAULT_FORMAT) -> None:
    """Write ``df`` to the table folder ``path``; ``append`` accumulates runs."""
    _check_mode(mode)
    _check_folder(df, path, fmt, streaming=False)
    df.write.format(fmt).mode(mode).save(path)


def write_partitioned(
    df: DataFrame, path: str, column: str, mode: str = "append", fmt: str = DEFAULT_FORMAT
) -> None:
    """Write ``df`` partitioned by ``column``; NULL goes to the default partition.

    ``overwrite`` replaces the whole table, partitions included.
    """
    _check_mode(mode)
    _check_folder(df, path, fmt, streaming=False)
    df.hint("rebalance", column).write.format(fmt).mode(mode).partitionBy(column).save(path)


def write_report(
    df: DataFrame,
    path: str,
    partition_column: str | None = None,
    mode: str = "append",
    fmt: str = DEFAULT_FORMAT,
) -> None:
    """Write a report, partitioned when ``partition_column`` is given."""
    if partition_column:
        write_partitioned(df, path, partition_column, mode, fmt)
    else:
        write_table(df, path, mode, fmt)


def write_report_counted(
    df: DataFrame,
    path: str,
    partition_column: str | None = None,
    mode: str = "append",
    fmt: str = DEFAULT_FORMAT,
) -> int:
    """Write a report and return the number of rows written.

    The rows are counted as they are written (an observed metric in the
    final write stage, so a retried task is not counted twice), with no
    second pass over the data.
    """
    _check_mode(mode)
    _check_folder(df, path, fmt, streaming=False)
    observation = Observation(f"rows_written_{uuid.uuid4().hex}")
    if partition_column:
        staged = df.hint("rebalance", partition_column)
    else:
        staged = df
    counted = staged.observe(observation, F.count(F.lit(1)).alias("rows"))
    writer = counted.write.format(fmt).mode(mode)
    if partition_column:
        writer = writer.partitionBy(partition_column)
    writer.save(path)
    return int(observation.get["rows"])


def stream_write_append(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_column: str | None = None,
    fmt: str = DEFAULT_FORMAT,
    query_name: str | None = None,
    trigger: dict | None = None,
    files_per_value: int = FILES_PER_VALUE,
) -> StreamingQuery:
    """Append a stream's rows to a table, with a stable checkpoint.

    Restarting with the same ``checkpoint`` resumes where the last run
    committed, so no input file is read twice and no row is written twice.
    A partitioned stream is first dealt by the partition column and a hash of
    the row, so each trigger writes at most ``files_per_value`` files per
    partition value and a value with most of the rows still has several tasks
    (adaptive rebalancing is not available in streams). One file is enough where
    a value has few rows per trigger, as in a windowed report of many values.
    """
    _check_folder(df, path, fmt, streaming=True)
    if partition_column:
        spread = F.pmod(F.xxhash64(*[F.col(f"`{c}`") for c in df.columns]), F.lit(files_per_value))
        df = df.repartition(partition_column, spread)
    writer = df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if partition_column:
        writer = writer.partitionBy(partition_column)
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    with scoped_conf(df.sparkSession, stream_settings(df.sparkSession, checkpoint)):
        return writer.start(path)


def replace_table_batch(
    path: str, partition_column: str | None = None, fmt: str = DEFAULT_FORMAT
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that replaces the table with each batch.

    For complete-mode aggregates on file formats without complete-mode
    support: every trigger overwrites the whole table with the current
    full result, so no earlier trigger's or earlier run's rows remain.
    """

    def replace(batch: DataFrame, epoch_id: int) -> None:
        write_report(batch, path, partition_column, "overwrite", fmt)

    return replace


def stream_write_complete(
    df: DataFrame,
    path: str,
    checkpoint: str,
    partition_column: str | None = None,
    fmt: str = DEFAULT_FORMAT,
    query_name: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Keep ``path`` equal to a streaming aggregate's full current result.

    Uses complete output mode; each trigger's result overwrites the table
    through ``foreachBatch``.
    """
    writer = (
        df.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace_table_batch(path, partition_column, fmt))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if trigger:
        writer = writer.trigger(**trigger)
    with scoped_conf(df.sparkSession, stream_settings(df.sparkSession, checkpoint)):
        return writer.start()
