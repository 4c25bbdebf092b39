"""Test the disk and memory footprint of running jobs."""

import time
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession
from pyspark.sql.classic.dataframe import DataFrame

from lumenfold.operators.batches import Batches
from lumenfold.operators.feature_set import FeatureSet
from lumenfold.operators.stored_batches import StoredBatches
from lumenfold.queries import features
from lumenfold.runtime import MAX_TASK_ROWS, materialize, cleanup_shuffle_files
from lumenfold.sources.reports import write_feature_tables
from lumenfold.sources.tables import write_table
from tests.helpers import assert_same_rows


def list_shuffle_files(spark):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir).glob("*/shuffle_*.data")
    }


def get_last_write_plan(spark):
    """Return the final physical plan of the latest write as a tree of operator names."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    plans = (
        executions.apply(i).physicalPlanDescription()
        for i in reversed(range(executions.size()))
    )
    plan = next(plan for plan in plans if "WriteFiles" in plan)
    return plan.partition("\n\n")[0].partition("== Initial Plan ==")[0]


@pytest.fixture
def wide_copies(monkeypatch):
    """Track StoredBatches checkpoint directories. A new checkpoint fails if an earlier one still exists."""
    original_init = StoredBatches.__init__
    checkpoint_dirs = []

    def init_and_record(self, *args):
        assert not any(map(Path.exists, checkpoint_dirs))
        original_init(self, *args)
        checkpoint = self._stored._jdf.logicalPlan().rdd().getCheckpointFile().get()
        checkpoint_dirs.append(Path(urlparse(checkpoint).path))
        assert checkpoint_dirs[-1].exists()

    monkeypatch.setattr(StoredBatches, "__init__", init_and_record)
    return checkpoint_dirs


def test_wide_tables_are_compressed_with_zstd(spark, tmp_path):
    df = spark.range(0, 50, 1, 1).selectExpr(
        "id", *(f"id / {n} AS x{n}" for n in range(1, 40))
    )
    assert_same_rows(write_table(df, str(tmp_path), "wide"), df)
    (file,) = tmp_path.glob("wide/*.parquet")
    assert pq.read_metadata(file).row_group(0).column(1).compression == "ZSTD"


def test_cleanup_removes_shuffle_files_of_materialized_result(spark):
    existing_files = list_shuffle_files(spark)
    materialized_df = materialize(spark.range(100).repartition(3))
    new_files = list_shuffle_files(spark) - existing_files
    assert new_files and materialized_df.count() == 100
    cleanup_shuffle_files(spark, MAX_TASK_ROWS + 1)
    deadline = time.monotonic() + 60
    while any(map(Path.exists, new_files)) and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not any(map(Path.exists, new_files)) and materialized_df.count() == 100


def test_feature_tables_are_written_without_sorting_wide_rows(spark, tmp_path):
    df = spark.range(0, 90, 1, 2).selectExpr(
        "id % 3 > 0 AS is_train", "id", "id / 7 AS x"
    )
    original_conf = spark.conf.getAll
    saved_df = write_feature_tables(
        df, FeatureSet.of("x"), ["is_train", "id"], str(tmp_path)
    )
    assert "Sort" not in get_last_write_plan(spark)
    assert spark.conf.getAll == original_conf and saved_df.sparkSession is spark
    assert_same_rows(saved_df, df)
    train_df = spark.read.parquet(f"{tmp_path}/features/data_set=train")
    assert_same_rows(train_df, df.where("is_train"))


def test_imputation_removes_intermediate_feature_checkpoint(
    spark, sample_dir, wide_copies
):
    assert features.feature_fill_values(spark, sample_dir).count() == 338
    assert [checkpoint_dir.exists() for checkpoint_dir in wide_copies] == [False]


def test_worker_releases_free_memory_after_last_batch(monkeypatch):
    events = []
    monkeypatch.setattr(
        "lumenfold.operators.batches.return_free_memory", lambda: events.append(0)
    )
    stub_df = SimpleNamespace(mapInArrow=lambda func, _: func([1, 2]))
    for batch in Batches(stub_df, None).map(iter, None):
        events.append(batch)
    assert events == [1, 2, 0]


def test_unsorted_write_works_after_get_or_create_with_different_app_name(
    spark, tmp_path
):
    session = SparkSession.builder.appName("fetched again").getOrCreate()
    df = session.range(10).selectExpr("id", "int(id % 2) AS side")
    assert_same_rows(
        write_table(df, str(tmp_path), "sides", ["side"], n_partitions=2), df
    )
