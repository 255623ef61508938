"""Test session defaults and resolution of the shared directory for intermediate results."""

from unittest.mock import Mock

import pytest

from cloakfeed.session import set_default_conf, get_shared_dir


def make_session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_shared_dir_uses_configured_checkpoint_dir():
    assert (
        get_shared_dir(make_session("yarn", "hdfs://cluster/scratch/"))
        == "hdfs://cluster/scratch"
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(make_session(master))


def test_set_default_conf_preserves_existing_value(spark):
    isolated_session = spark.newSession()
    for value in (1, 2):
        set_default_conf(isolated_session, "spark.sql.files.minPartitionNum", value)
    assert isolated_session.conf.get("spark.sql.files.minPartitionNum") == "1"
