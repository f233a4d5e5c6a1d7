import os
from types import SimpleNamespace

import pytest

from paywarden.session import (
    run_in_parallel,
    materialize,
    scratch_folder,
    shared_folder,
)
from paywarden.sources.files import temporary_folder


def make_fake_session(master, conf):
    """Return a fake session with no checkpoint directory and a list recording paths passed to setCheckpointDir."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf), checkpoint_dirs


def test_scratch_folder_uses_configured_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///scratch/"}
    )
    assert scratch_folder(session, "sample").startswith(
        "hdfs:///scratch/sample-"
    ) and checkpoint_dirs == ["hdfs:///scratch/"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_fake_session(master, {})[0])


def test_materialized_dataframe_is_not_recomputed(spark):
    df = materialize(
        spark.range(5).selectExpr("reflect('java.lang.System', 'nanoTime')")
    )
    assert df.collect() == df.select("*").collect()


def test_temporary_folder_is_deleted_on_exit(spark):
    with temporary_folder(spark, "test") as folder:
        assert os.path.isdir(folder.removeprefix("file:"))
    assert not os.path.exists(folder.removeprefix("file:"))


def test_run_in_parallel_preserves_order_and_inherits_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "risk")
    try:
        assert run_in_parallel(
            spark, lambda n: (n, context.getLocalProperty("team")), [2, 1]
        ) == [(2, "risk"), (1, "risk")]
    finally:
        context.setLocalProperty("team", None)
