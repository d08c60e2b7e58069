"""Session helpers: shared work folders, removal guard, temporary settings."""

from __future__ import annotations

import os

import pytest

from adweave.session import (
    checkpoint_root,
    new_work_dir,
    path_exists,
    remove_own_folder,
    scoped_conf,
    shuffle_partitions,
)


def test_work_dirs_live_under_the_shared_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    a, b = new_work_dir(spark, "x"), new_work_dir(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_only_own_folders_are_removed(spark, scratch_dir):
    keep = os.path.join(scratch_dir, "keep")
    os.makedirs(keep)
    with pytest.raises(ValueError):
        remove_own_folder(spark, keep)
    assert os.path.isdir(keep)
    own = new_work_dir(spark, "tmp", root=scratch_dir)
    spark.range(3).write.parquet(own)
    assert path_exists(spark, own)
    remove_own_folder(spark, own)
    assert not path_exists(spark, own)


def test_shuffle_partitions_is_restored(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    with shuffle_partitions(spark, 3):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"
    assert spark.conf.get("spark.sql.shuffle.partitions") == before
    with shuffle_partitions(spark, None):
        assert spark.conf.get("spark.sql.shuffle.partitions") == before


def test_scoped_conf_restores_and_unsets(spark):
    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key, None)
    with scoped_conf(spark, {key: "example.Provider"}):
        assert spark.conf.get(key) == "example.Provider"
    assert spark.conf.get(key, None) == before
