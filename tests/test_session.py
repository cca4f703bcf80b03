"""Where jobs keep their intermediate results."""

from types import SimpleNamespace

import pytest

from ledgerlens.session import checkpoint_dir


def session(master, **conf):
    """Stands in for a session on a cluster, which tests cannot start."""
    folders = []
    context = SimpleNamespace(master=master, setCheckpointDir=folders.append,
                              getCheckpointDir=lambda: folders[-1] if folders else None)
    settings = {k.replace("_", "."): v for k, v in conf.items()}
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))


def test_cluster_needs_a_shared_checkpoint_folder():
    warehouse = "file:/data/warehouse"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_dir(session("yarn", spark_sql_warehouse_dir=warehouse))
    assert checkpoint_dir(session("local[8]", spark_sql_warehouse_dir=warehouse)).startswith(warehouse)


def test_shared_folders_are_used_on_a_cluster():
    assert checkpoint_dir(session("yarn", spark_sql_warehouse_dir="hdfs://name/warehouse")).startswith("hdfs://name/")
    assert checkpoint_dir(session("yarn", spark_checkpoint_dir="/shared", spark_sql_warehouse_dir="/data")) == "/shared"
