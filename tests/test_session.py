"""Where a session keeps its checkpoints and job state."""

from __future__ import annotations

from unittest.mock import MagicMock

import pytest

from eventide.session import shared_dir


def session(master: str, folder: str | None = None) -> MagicMock:
    """Stands in for a session of another master, which a test can't start."""
    spark = MagicMock()
    spark.conf.get.return_value = spark.sparkContext.getConf().get.return_value = folder
    spark.sparkContext.master, spark.sparkContext.getCheckpointDir.return_value = master, None
    return spark


@pytest.mark.parametrize("master", ["local-cluster[2,1,1024]", "spark://host:7077", "yarn"])
def test_clusters_must_name_a_shared_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(session(master))
    assert shared_dir(session(master, "hdfs://store/work")) == "hdfs://store/work"


def test_one_machine_gets_a_folder_of_its_own():
    assert shared_dir(session("local[8]")) != shared_dir(session("local"))
