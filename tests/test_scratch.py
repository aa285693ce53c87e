from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from skymart import scratch
from tests.rows import collect_sorted_tuples


def test_materialize_writes_to_checkpoint_dir_and_avoids_recomputation(spark):
    df = scratch.materialize(
        spark.range(3).withColumn("now", F.current_timestamp()), "clock"
    )
    checkpoint_uri = Path(spark.conf.get(scratch.CHECKPOINT_DIR_SETTING)).as_uri()
    assert all(file.startswith(checkpoint_uri) for file in df.inputFiles())
    assert collect_sorted_tuples(df.select("now")) == collect_sorted_tuples(
        df.select("now")
    )


def test_cluster_requires_checkpoint_dir():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR_SETTING):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=sc))


def test_workspace_deletes_intermediate_tables_and_keeps_result(spark):
    with scratch.Workspace(spark, "steps") as workspace:
        first_df = workspace.store(spark.range(3))
        second_df = workspace.store(first_df.selectExpr("id + 1 AS id"))
        result_df = workspace.result(second_df.filter("id > 1"))
        table_dirs = [
            df.inputFiles()[0].rpartition("/")[0]
            for df in (first_df, second_df, result_df)
        ]
        workspace.release(first_df)
        assert [scratch.has_files(spark, table_dir) for table_dir in table_dirs] == [
            False,
            True,
            True,
        ]
    assert [scratch.has_files(spark, table_dir) for table_dir in table_dirs] == [
        False,
        False,
        True,
    ]
    assert collect_sorted_tuples(result_df) == [(2,), (3,)]
