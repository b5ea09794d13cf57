"""Tests for intermediate table storage and cleanup, and for leaving caller-provided sessions unchanged."""

from __future__ import annotations

from unittest.mock import Mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from cartlens import scratch, storage
from cartlens.operators.graph import Graph, pagerank
from cartlens.scratch import (
    IterationCheckpoints,
    materialize,
    shared_folder,
    temporary_tables,
)
from cartlens.session import default_settings, job_session
from cartlens.streaming.job import foreach_batch
from tests.support import frame, sorted_rows


def test_intermediate_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_only_latest_checkpoints_are_retained(spark):
    checkpoints = IterationCheckpoints(latest=2)
    tables = [materialize(spark.range(1, numPartitions=1))]
    for _ in range(4):
        tables.append(
            checkpoints.store(tables[-1].select((F.col("id") + 1).alias("id")))
        )
    assert [storage.exists(spark, table.inputFiles()[0]) for table in tables] == [
        True,
        False,
        False,
        True,
        True,
    ]
    assert sorted_rows(tables[-1]) == [(4,)]


def test_temporary_tables_cleans_up_only_its_own_scope(spark):
    df = spark.range(1, numPartitions=1)
    result_checkpoints = IterationCheckpoints()
    files = {"before": materialize(df).inputFiles()[0]}

    def get_remaining_tables() -> set[str]:
        return {name for name, file in files.items() if storage.exists(spark, file)}

    with temporary_tables():
        files["outer"] = materialize(df).inputFiles()[0]
        with pytest.raises(InterruptedError), temporary_tables():
            files["inner"] = IterationCheckpoints().store(df).inputFiles()[0]
            files["result"] = result_checkpoints.store(df).inputFiles()[0]
            raise InterruptedError
        assert get_remaining_tables() == {"before", "outer", "result"}
    files["after"] = materialize(df).inputFiles()[0]
    assert get_remaining_tables() == {"before", "result", "after"}


def test_foreach_batch_cleans_up_temporary_tables(spark, tmp_path):
    spark.range(2, numPartitions=2).write.parquet(f"{tmp_path}/inbox")
    stream = (
        spark.readStream.schema("id long")
        .option("maxFilesPerTrigger", 1)
        .parquet(f"{tmp_path}/inbox")
    )
    files = []
    writer = foreach_batch(
        stream, lambda batch_df, _: files.extend(materialize(batch_df).inputFiles())
    )
    writer.option("checkpointLocation", f"{tmp_path}/progress").trigger(
        availableNow=True
    ).start().awaitTermination()
    assert len(files) == 2 and not any(storage.exists(spark, file) for file in files)


def test_write_temp_table_rejects_and_preserves_existing_directory(spark, tmp_path):
    (tmp_path / "kept.txt").write_text("kept")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        storage.write_temp_table(spark.range(1), str(tmp_path))
    assert (tmp_path / "kept.txt").read_text() == "kept"


def test_retained_table_count_does_not_grow_with_iterations(
    spark, tmp_path, monkeypatch
):
    graph = Graph.numbered(
        frame(
            spark,
            [("a", "b", 1), ("b", "a", 2)],
            "source string, target string, weight long",
        )
    )

    def count_retained_tables(iterations: int) -> int:
        scratch_dir = tmp_path / str(iterations)
        monkeypatch.setattr(scratch, "shared_folder", lambda _: str(scratch_dir))
        assert pagerank(graph, iterations, 0.85).count() == 2
        return len(list(scratch_dir.glob("*/*")))

    assert 0 < count_retained_tables(1) == count_retained_tables(11)


def test_cluster_session_requires_checkpoint_dir():
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    cluster_session = Mock(
        sparkContext=spark_context, **{"conf.get.return_value": None}
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(cluster_session)


def test_default_settings_respect_explicit_config_and_revert_on_exit(spark):
    configured_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.streaming.noDataMicroBatches.enabled"
    with default_settings(spark, {configured_key: "3", unset_key: "false"}):
        assert (spark.conf.get(configured_key), spark.conf.get(unset_key)) == (
            "8",
            "false",
        )
    assert spark.conf.get(unset_key) == "true"


def test_job_session_does_not_stop_caller_provided_session(spark):
    with job_session("borrower", spark) as session:
        assert session is spark
    assert spark.range(1).count() == 1
