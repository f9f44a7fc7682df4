"""Tests for the shared working directory, package distribution and concurrent Spark actions."""

import sys
import zipfile
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from sidelined.runtime.concurrency import parallel_map
from sidelined.runtime.folders import get_shared_dir
from sidelined.runtime.shipping import ship_package


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_dir_requires_checkpoint_dir_on_cluster(master):
    session = Mock(
        conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session)

    session.conf["spark.checkpoint.dir"] = "hdfs:///work/"
    assert get_shared_dir(session) == "hdfs:///work"


def test_package_is_shipped_to_executors_once(spark):
    @F.udf("int")
    def count_package_archives():
        archives = {path for path in sys.path if zipfile.is_zipfile(path)}
        return sum(
            zipfile.Path(path, "sidelined/models/network.py").exists()
            for path in archives
        )

    parallel_map(spark, ship_package, [spark] * 3)
    assert spark.range(1).select(count_package_archives()).first()[0] == 1


def test_parallel_map_preserves_order_and_propagates_errors(spark):
    assert parallel_map(spark, lambda size: spark.range(size).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        parallel_map(spark, lambda divisor: 1 / divisor, [1, 0])
