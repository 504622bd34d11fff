"""Test versioned outputs, keyed tables and scratch storage."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from barcast.cli import main
from barcast.runtime import (
    checkpoint,
    map_in_parallel,
    materialize,
    scratch_scope,
    get_shared_folder,
)
from barcast.sources.versions import (
    VersionStore,
    publish_table,
    read_batches,
    read_table,
)


def _make_key_value_df(spark, **values):
    rows_sql = ", ".join(f"('{key}', int({value}))" for key, value in values.items())
    return spark.sql(f"SELECT * FROM VALUES {rows_sql} AS pairs(key, value)")


def _make_failing_df(spark):
    return spark.range(1).selectExpr(
        "'x' AS key", "int(raise_error('stopped')) AS value"
    )


def test_publish_replaces_output_only_on_success(spark, tmp_path):
    folder = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_table(spark, folder)
    publish_table(_make_key_value_df(spark, a=1), folder)
    with pytest.raises(SparkRuntimeException):
        publish_table(_make_failing_df(spark), folder)
    assert dict(read_table(spark, folder).collect()) == {"a": 1}
    publish_table(_make_key_value_df(spark, b=2), folder)
    assert dict(read_table(spark, folder).collect()) == {"b": 2}
    assert dict(read_table(spark, folder, version=1).collect()) == {"a": 1}


def test_append_batch_is_idempotent(spark, tmp_path):
    for batch_id in (0, 1, 1):
        VersionStore(spark, str(tmp_path)).append_batch(
            _make_key_value_df(spark, a=batch_id), batch_id
        )
    assert sorted(
        row.value for row in read_batches(spark, str(tmp_path)).collect()
    ) == [0, 1]


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_dfs = map_in_parallel(
            spark, lambda size: materialize(spark.range(size)), [1, 2]
        )
        paths = [Path(df.inputFiles()[0].removeprefix("file:")) for df in scoped_dfs]
        assert all(
            path.exists() and get_shared_folder(spark) in str(path) for path in paths
        )
    assert not any(path.parent.exists() for path in paths)
    assert outer_df.count() == 3


def test_scratch_scope_cleans_up_only_its_own_checkpoints(spark):
    outer_df = checkpoint(spark.range(3))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.iterdir())
    with scratch_scope(spark):
        assert [checkpoint(spark.range(size)).count() for size in (0, 2)] == [0, 2]
        assert len(set(checkpoint_dir.iterdir()) - existing_checkpoints) == 2
    assert set(checkpoint_dir.iterdir()) == existing_checkpoints
    assert outer_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))
