from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from billfold.operators.columns import create_literal_table
from billfold.storage.files import exists
from billfold.storage.publish import (
    publish_table,
    read_back,
    replace_slice,
    overwrite_partitions,
)
from billfold.storage.scratch import (
    materialize,
    materialize_result,
    scratch_scope,
    get_shared_folder,
)
from tests.support.frames import assert_rows


def sum_by_key(df):
    return df.groupBy("key").agg(F.sum("n").alias("n"))


def test_publish_overwrites_previous_output(spark, output):
    publish_table(spark.range(5), output)
    assert_rows(publish_table(spark.range(1), output), [(0,)])


def test_failed_write_preserves_previous_table(spark, output):
    publish_table(spark.range(2), output)
    failing_df = spark.range(9).selectExpr(
        "if(id < 8, id, raise_error('on purpose')) AS id"
    )
    with pytest.raises(Exception, match="on purpose"):
        publish_table(failing_df, output)
    assert_rows(spark.read.parquet(output), [(0,), (1,)])


def test_replacing_one_partition_does_not_rewrite_others(spark, output):
    df = create_literal_table(spark, sheet=["Q1/Q2: 50%", "Notes", "Old"], n=[1, 2, 3])
    overwrite_partitions(df, output, "sheet")
    original_files = set(Path(output, "sheet=Notes").iterdir())
    replace_slice(create_literal_table(spark, n=[9]), output, "sheet", "Q1/Q2: 50%")
    replace_slice(df.limit(0), output, "sheet", "Old")
    assert_rows(read_back(df, output), [("Q1/Q2: 50%", 9), ("Notes", 2)])
    assert set(Path(output, "sheet=Notes").iterdir()) == original_files


def test_overwrite_clears_target_partitions_with_no_new_rows(spark, output):
    overwrite_partitions(
        create_literal_table(spark, sheet=["a", "b", "c"], n=[1, 2, 3]), output, "sheet"
    )
    target_partitions_df = create_literal_table(spark, sheet=["a", "b", "d"])
    result_df = overwrite_partitions(
        create_literal_table(spark, sheet=["a"], n=[9]),
        output,
        "sheet",
        target_partitions_df,
    )
    assert_rows(result_df, [("a", 9), ("c", 3)])


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_file = materialize(spark.range(1)).inputFiles()[0]
    with scratch_scope(spark):
        scoped_file = materialize(spark.range(1)).inputFiles()[0]
    assert get_shared_folder(spark) in scoped_file
    assert exists(spark, outer_file) and not exists(spark, scoped_file)


def test_materialized_result_is_readable_after_scratch_cleanup(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 1")

    assert_rows(materialize_result(spark, compute), [(2,)])
    assert not exists(spark, intermediate_dfs[0].inputFiles()[0])


def test_cluster_requires_checkpoint_dir():
    def make_mock_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    assert (
        get_shared_folder(make_mock_session({"spark.checkpoint.dir": "hdfs:///work"}))
        == "hdfs:///work"
    )
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_shared_folder(make_mock_session({}))
