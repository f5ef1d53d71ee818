"""Tests for the shared directory and Spark session configuration."""

from types import SimpleNamespace

import pytest

from stallwise import session


def make_fake_session(master: str, conf: dict[str, str]) -> SimpleNamespace:
    """Build a fake SparkSession, since a real session cannot change its master."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_dirs_are_unique_and_under_configured_checkpoint_dir():
    cluster_session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://shared/work/"}
    )
    first_dir = session.new_scratch_dir(cluster_session)
    second_dir = session.new_scratch_dir(cluster_session)
    assert first_dir != second_dir
    assert first_dir.startswith("hdfs://shared/work/stallwise-")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_dir(make_fake_session(master, {}))


def test_local_session_reuses_temp_dir():
    local_session = make_fake_session("local[2]", {})
    assert session.get_shared_dir(local_session) == session.get_shared_dir(
        local_session
    )


def test_default_settings_keep_existing_values_and_revert_on_exit(spark, configure):
    configure({"stallwise.test.chosen": "own"})
    keys = ("stallwise.test.chosen", "stallwise.test.open")
    with session.default_settings(spark, dict.fromkeys(keys, "default")):
        assert [spark.conf.get(key) for key in keys] == ["own", "default"]
    assert [spark.conf.get(key, None) for key in keys] == ["own", None]


def test_concurrent_actions_inherit_callers_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("stallwise.test", "nightly")
    results = session.run_concurrently(
        spark, lambda name: context.getLocalProperty("stallwise.test"), "ab"
    )
    context.setLocalProperty("stallwise.test", None)
    assert results == {"a": "nightly", "b": "nightly"}
