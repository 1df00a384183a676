"""Shared scratch space: where it may lie and what it holds."""

from __future__ import annotations

import types

import pytest

from batchlens.session import checkpoint_root, is_single_machine, stored


def test_only_masters_without_separate_executors_are_single_machines():
    assert is_single_machine("local") and is_single_machine("local[8]")
    assert not any(map(is_single_machine, ["local-cluster[3,2,1024]", "yarn", "spark://host:7077", "k8s://host"]))


def test_a_cluster_without_a_shared_folder_is_refused():
    context = types.SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = types.SimpleNamespace(sparkContext=context, conf=types.SimpleNamespace(get=lambda key, default: default))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(session)


def test_a_stored_table_reads_back_whole(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "id int, name string")
    assert sorted(stored(df, "test").collect()) == sorted(df.collect())
