"""Session helpers: time zone, shared work folders and removal of staged data."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Shuffle files go as soon as the query that wrote them has ended. They would otherwise stay
# until the driver next collects garbage, and add up over the many writes of a job.
FREE_SHUFFLES = {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}


def use_utc(spark: SparkSession) -> None:
    """Render and parse timestamps in UTC.

    Calendar parts (hour, weekday, day) and timestamp text in the feeds are
    defined in UTC, so every job runs with a UTC session zone. Ten-minute
    windows are epoch-aligned and do not depend on the zone.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names for this session.

    Read from ``SparkContext.getCheckpointDir()`` or the
    ``spark.checkpoint.dir`` setting. A job that needs to stage tables or
    keep streaming checkpoints uses this folder, which every executor can
    reach. Only a session in local mode, where all tasks share one machine,
    gets a new temporary folder if none is set.
    """
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder and spark.sparkContext.master.partition("[")[0] == "local":
        folder = tempfile.mkdtemp(prefix="run-")
        spark.sparkContext.setCheckpointDir(folder)
    if not folder:
        raise RuntimeError(
            "no shared checkpoint folder: set spark.checkpoint.dir or call "
            "SparkContext.setCheckpointDir before running this job"
        )
    return folder.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str, root: str | None = None) -> str:
    """A fresh, unused folder path under ``root`` or the shared checkpoint folder."""
    base = (root or checkpoint_root(spark)).rstrip("/")
    return f"{base}/adweave-{purpose}-{uuid.uuid4().hex}"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    fs, hpath = _fs_path(spark, path)
    return bool(fs.exists(hpath))


def is_local_path(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` lies on a ``file:`` file system rather than HDFS or an object store."""
    fs, _ = _fs_path(spark, path)
    return fs.getUri().getScheme() == "file"


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this job created earlier in the same run.

    Only for paths returned by :func:`new_work_dir`; never call it on a
    path that came from a caller, a setting or the data.
    """
    if "/adweave-" not in path:
        raise ValueError(f"refusing to remove {path!r}: not a folder made by this job")
    fs, hpath = _fs_path(spark, path)
    fs.delete(hpath, True)


@contextmanager
def scoped_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Apply session settings inside the block, then restore the old values."""
    before = {k: spark.conf.get(k, None) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


@contextmanager
def shuffle_partitions(spark: SparkSession, n: int | None) -> Iterator[None]:
    """Use ``n`` shuffle partitions inside the block, then restore the setting.

    A stateful stream fixes its number of state partitions from this
    setting when it first starts and keeps it in its checkpoint, so the
    value only needs to hold while queries are started. ``None`` leaves the
    setting alone.
    """
    if n is None:
        yield
        return
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(n))
    try:
        yield
    finally:
        spark.conf.set(key, before)
