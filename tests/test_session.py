"""The shared folder: required on a cluster, the warehouse folder locally."""

from types import SimpleNamespace

import pytest

from brewlens.session import shared_dir


def session(master, **settings):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None, setCheckpointDir=lambda path: None)
    return SimpleNamespace(sparkContext=context, conf=SimpleNamespace(get=lambda key, default=None: settings.get(key, default)))


def test_cluster_needs_a_shared_folder():
    for master in ("yarn", "spark://host:7077", "local-cluster[2,1,1024]"):
        with pytest.raises(ValueError, match="spark.checkpoint.dir"):
            shared_dir(session(master, **{"spark.sql.warehouse.dir": "/warehouse"}))
        assert shared_dir(session(master, **{"spark.checkpoint.dir": "hdfs:/shared/"})) == "hdfs:/shared"


def test_local_session_uses_the_warehouse():
    for master in ("local", "local[4]", "local[*]"):
        assert shared_dir(session(master, **{"spark.sql.warehouse.dir": "/warehouse"})).startswith("/warehouse/")
