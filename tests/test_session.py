"""Where jobs keep state: the session's checkpoint folder, never a local one on a cluster."""

from __future__ import annotations

import pytest

from streamlens.session import checkpoint_root, work_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self.checkpoint = checkpoint

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in with only what the folder lookup reads."""

    def __init__(self, master, conf_value=None):
        self.conf = _Conf(conf_value)
        self.sparkContext = _Context(master)


def test_cluster_session_without_checkpoint_folder_refuses():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("spark://cluster:7077"))


def test_named_folder_is_used():
    assert checkpoint_root(_Session("yarn", "hdfs:///shared/ckpt/")) == "hdfs:///shared/ckpt"
    assert work_dir(_Session("yarn", "hdfs:///shared/ckpt"), "job", "r1") == "hdfs:///shared/ckpt/streamlens/job/r1"


def test_local_session_gets_a_fresh_folder():
    session = _Session("local[4]")
    root = checkpoint_root(session)
    assert root and session.sparkContext.getCheckpointDir() == root
