"""Tests for shared folder resolution and concurrent Spark actions."""

from types import SimpleNamespace

import pytest

from runsheet.session import SHARED_FOLDER_CONF, run_concurrently, get_shared_folder


def create_mock_session(master, conf):
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context), checkpoint_dirs


def test_get_shared_folder_uses_configured_path():
    session, checkpoint_dirs = create_mock_session(
        "yarn", {SHARED_FOLDER_CONF: "hdfs:///shared"}
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_folder_raises_on_cluster_when_not_configured(master):
    with pytest.raises(ValueError, match=SHARED_FOLDER_CONF):
        get_shared_folder(create_mock_session(master, {})[0])


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]
