"""Test scratch directory management and concurrent Spark actions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from casemart.workspace import (
    materialize,
    materialize_result,
    resolve_output_folder,
    run_concurrently,
    scratch_scope,
    get_shared_root,
)


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_scratch_files_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )
    assert Path(resolve_output_folder(spark)).parent == Path(checkpoint_dir)
    assert resolve_output_folder(spark) != resolve_output_folder(spark)


def is_on_disk(df):
    return Path(df.inputFiles()[0].removeprefix("file://")).exists()


def test_materialize_result_keeps_output_and_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert materialize_result(build).count() == 2 and not is_on_disk(
        intermediate_dfs[0]
    )


def test_scratch_scope_deletes_only_its_own_files(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        assert is_on_disk(scoped_df)
    assert is_on_disk(outer_df) and not is_on_disk(scoped_df)


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(session_without_shared_folder(master))


def test_local_mode_falls_back_to_temp_dir():
    session = session_without_shared_folder("local[4]")
    get_shared_root(session)
    assert Path(session.sparkContext.setCheckpointDir.call_args.args[0]).is_dir()


def test_concurrent_actions_preserve_result_order_and_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "epidemiology")
    assert run_concurrently(
        spark, [spark.range(5).count, lambda: sc.getLocalProperty("team")]
    ) == [5, "epidemiology"]


def test_exception_is_raised_only_after_all_actions_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, [lambda: 1 / 0, lambda: results.append(spark.range(5).count())]
        )
    assert results == [5]
