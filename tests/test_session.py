"""Choice of the checkpoint folder, with stand-in session objects."""

import os

import pytest

from ledgerlens.session import checkpoint_root, remove_scratch, scratch_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise AssertionError("the checkpoint setting cannot change in a running session")


class _Context:
    def __init__(self, master, folder=None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, master, conf=None, folder=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, folder)


def test_setting_is_used_and_given_to_the_context():
    s = _Session("local[2]", {"spark.checkpoint.dir": "/shared/ckpt"})
    assert checkpoint_root(s) == "/shared/ckpt"
    assert s.sparkContext.folder == "/shared/ckpt"


def test_context_folder_is_used_when_the_setting_is_absent():
    s = _Session("spark://cluster:7077", folder="hdfs://nn/ckpt/abc")
    assert checkpoint_root(s) == "hdfs://nn/ckpt/abc"


def test_local_master_gets_a_fresh_folder_without_touching_the_setting():
    s = _Session("local[2]")
    root = checkpoint_root(s)
    assert os.path.isdir(root) and s.sparkContext.folder == root


def test_cluster_without_a_shared_folder_is_refused():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("spark://cluster:7077"))


def test_only_folders_of_this_run_are_removed(spark, tmp_path):
    own = scratch_dir(spark, "test")
    spark.range(3).write.mode("overwrite").parquet(own)
    remove_scratch(spark, own)
    assert not os.path.exists(own.removeprefix("file:"))
    with pytest.raises(ValueError, match="not made by this run"):
        remove_scratch(spark, str(tmp_path))
    assert tmp_path.exists()
