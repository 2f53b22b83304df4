"""Test checkpoint directory selection and the materialization of intermediate results."""

from types import SimpleNamespace

import pytest
from stagewise.sources.scratch import get_shared_dir, stash


def make_fake_session(master, **conf):
    """Build a SparkSession stub with only the attributes that ``get_shared_dir`` uses."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", **{"spark.checkpoint.dir": "hdfs:///shared/"})
    assert get_shared_dir(session) == "hdfs:///shared"


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(make_fake_session(master))


def test_local_session_sets_and_reuses_checkpoint_dir():
    session = make_fake_session("local[2]")
    assert (
        get_shared_dir(session)
        == get_shared_dir(session)
        == session.sparkContext.getCheckpointDir()
    )


def test_materialized_df_is_read_from_shared_dir(spark):
    materialized_df = stash(spark.range(3))
    assert materialized_df.count() == 3
    assert all(
        get_shared_dir(spark).removeprefix("file:") in path
        for path in materialized_df.inputFiles()
    )
