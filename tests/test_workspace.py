"""Iterative jobs delete the checkpoints of earlier iterations and nothing else."""

from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import collect_sorted_rows
from wordtide.store.filesystem import Folder
from wordtide.store.workspace import IterationCheckpointer, materialize


def get_storage_dir(df) -> Path:
    return Path(urlparse(df.inputFiles()[0]).path).parent


def test_only_latest_checkpoint_is_retained(spark):
    initial_df = state_df = materialize(spark.range(3), "state")
    checkpointer = IterationCheckpointer("state")
    checkpoint_dirs = []
    for _ in range(3):
        state_df = checkpointer.store(state_df.select((F.col("id") * 2).alias("id")))
        checkpoint_dirs.append(get_storage_dir(state_df))
    assert [path.exists() for path in checkpoint_dirs] == [False, False, True]
    assert collect_sorted_rows(state_df) == [(0,), (8,), (16,)]
    assert collect_sorted_rows(initial_df) == [(0,), (1,), (2,)]


def test_failed_iteration_preserves_previous_checkpoint(spark):
    checkpointer = IterationCheckpointer("state")
    state_df = checkpointer.store(spark.range(2))
    with pytest.raises(Exception, match="broken step"):
        checkpointer.store(
            state_df.filter(F.assert_true(F.col("id") < 0, "broken step").isNull())
        )
    assert collect_sorted_rows(checkpointer.store(state_df)) == [(0,), (1,)]


def test_make_temporary_rejects_existing_directory(spark, tmp_path):
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).make_temporary()
