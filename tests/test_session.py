from unittest.mock import Mock

import pytest

from reelwright.session import (
    checkpoint_root,
    collect_small,
    create_isolated_session,
    run_concurrently,
)
from reelwright.sources.store import Store


def mock_cluster_session(conf: dict) -> Mock:
    spark_context = Mock(master="yarn", getCheckpointDir=lambda: None)
    return Mock(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    session = mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
    checkpoint_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


def test_cluster_does_not_fall_back_to_local_checkpoint_dir():
    with pytest.raises(RuntimeError, match="all executors share"):
        checkpoint_root(mock_cluster_session({}))


def test_temporary_store_is_created_under_checkpoint_dir(spark):
    assert Store(spark).folder.root.startswith(spark.sparkContext.getCheckpointDir())


def test_collect_small_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_small(spark.range(4), 3, "things")


def test_isolated_session_inherits_config_but_not_temp_views(spark, settings):
    settings({"spark.sql.shuffle.partitions": "3"})
    spark.range(1).createOrReplaceTempView("hidden")
    session = create_isolated_session(spark, {})
    assert session.conf.get("spark.sql.shuffle.partitions") == "3"
    assert not session.catalog.tableExists("hidden")


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(1).count, lambda: 1 / 0)
