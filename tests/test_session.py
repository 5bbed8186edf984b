"""Scratch folders come from the session's checkpoint folder, fresh for every run."""

import os

from tillstar.session import new_scratch_dir, scratch_path, scratch_root


def test_scratch_root_is_the_checkpoint_folder(spark):
    assert scratch_root(spark) == spark.sparkContext.getCheckpointDir().rstrip("/")
    assert scratch_path(spark, "a", "b") == scratch_root(spark) + "/a/b"


def test_new_scratch_dirs_are_fresh(spark):
    first, second = new_scratch_dir(spark, "t"), new_scratch_dir(spark, "t")
    assert first != second
    assert os.path.isdir(first) and not os.listdir(first)
    root = scratch_root(spark)
    root = root[len("file:"):] if root.startswith("file:") else root
    assert os.path.commonpath([first, root]) == root
