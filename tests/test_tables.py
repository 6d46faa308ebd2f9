"""Tests for stored tables, metadata files and scratch directories."""

from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from playmart.operators.concurrency import run_concurrently
from playmart.sources import workspace
from playmart.sources.files import Location
from playmart.sources.tables import TableLayout, StoredTable
from tests.comparing import assert_same_rows, data_files, list_partition_folders
from tests.interrupting import Interruption, run_with_injected_failure
from tests.made_up import to_arrow_table

COLUMNS = {"month": "int", "code": "string", "plays": "bigint"}
MONTH_PARTITIONED_LAYOUT = TableLayout(
    "table.parquet", COLUMNS, partition_by=("month",)
)
ROWS = [(1, "a", 1), (2, "b", 2), (2, "b", 2), (None, "", 3)]


def create_df(spark, rows):
    return spark.createDataFrame(
        to_arrow_table((dict(zip(COLUMNS, row)) for row in rows), COLUMNS)
    )


@pytest.fixture
def table(spark, tmp_path):
    stored_table = StoredTable(spark, tmp_path / "out [1]", MONTH_PARTITIONED_LAYOUT)
    stored_table.write(create_df(spark, ROWS))
    return stored_table


def test_read_preserves_partition_column_types_and_order(spark, tmp_path):
    table = StoredTable(
        spark,
        tmp_path,
        TableLayout("table.parquet", COLUMNS, partition_by=("month", "code")),
    )
    table.write(
        create_df(spark, [(1, "007", 1), (None, "A/2=%3", 2), (1, "", 3), (1, None, 4)])
    )
    assert table.read().dtypes == list(COLUMNS.items())
    assert_same_rows(
        table.read(), [(1, "007", 1), (None, "A/2=%3", 2), (1, None, 3), (1, None, 4)]
    )


def test_many_small_partitions_match_spark_layout_with_one_file_each(
    spark, tmp_path, configure
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    edge_case_rows = [
        (None, "a", 1),
        (-1, None, 2),
        (-1, "", 3),
        (1, "A/2=%3", 4),
        (1, "a b", 5),
        (1, "a\n", 6),
    ]
    df = create_df(spark, [(7, f"{i:03d}", i) for i in range(30)] * 5 + edge_case_rows)
    baseline_table, table = (
        StoredTable(
            spark,
            tmp_path / "out [1]%20",
            TableLayout(name, COLUMNS, ("month", "code"), distribute_by),
        )
        for name, distribute_by in (("ordinary", ()), ("spread", ("plays",)))
    )
    baseline_table.write(df)
    table.write(create_df(spark, ROWS))
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        table.write(df)
    table.write(df, "overwrite")

    assert table.is_complete() and list_partition_folders(
        table.path
    ) == list_partition_folders(baseline_table.path)
    assert_same_rows(table.read(), baseline_table.read())
    assert len(list(Path(table.path, "month=7").glob("*/*"))) == 30


def test_small_partitions_from_failed_write_are_not_visible(
    spark, tmp_path, monkeypatch
):
    table = StoredTable(
        spark,
        tmp_path,
        TableLayout("table.parquet", COLUMNS, ("month", "code"), ("plays",)),
    )
    monkeypatch.setattr(Location, "move_child", Mock(side_effect=Interruption))
    with pytest.raises(Interruption):
        table.write(create_df(spark, ROWS))
    assert not table.is_complete() and table.read().isEmpty()


def test_empty_table_preserves_schema(spark, tmp_path):
    table = StoredTable(spark, tmp_path, MONTH_PARTITIONED_LAYOUT)
    table.write(table.no_rows())
    assert table.is_complete()
    assert table.read().dtypes == list(COLUMNS.items()) and table.read().isEmpty()


def test_write_modes(spark, table):
    new_df = create_df(spark, [(5, "c", 5)])
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        table.write(new_df)
    with pytest.raises(ValueError, match="mode"):
        table.write(new_df, "ignore")
    table.write(new_df, "append")
    assert_same_rows(table.read(), [*ROWS, (5, "c", 5)])


def test_overwrite_replaces_all_partitions_even_in_dynamic_mode(
    spark, table, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    table.write(create_df(spark, [(5, "c", 5)]), "overwrite")
    assert_same_rows(table.read(), [(5, "c", 5)])


def test_read_scans_only_requested_partitions(table):
    pruned_df = table.read(
        [
            MONTH_PARTITIONED_LAYOUT.folder(1),
            MONTH_PARTITIONED_LAYOUT.folder(None),
            MONTH_PARTITIONED_LAYOUT.folder(9),
        ]
    )
    assert_same_rows(pruned_df, [ROWS[0], ROWS[3]])
    assert not any("month=2" in file for file in pruned_df.inputFiles())


def test_revision_can_empty_a_partition_and_leaves_unselected_partitions_unchanged(
    table,
):
    null_partition_files = data_files(
        Path(table.path, MONTH_PARTITIONED_LAYOUT.folder(None))
    )
    partitions = ["month=1", "month=2"]
    table.revise(table.read(partitions).where("month = 2").distinct(), partitions)
    assert_same_rows(table.read(), ROWS[2:])
    assert (
        data_files(Path(table.path, MONTH_PARTITIONED_LAYOUT.folder(None)))
        == null_partition_files
    )


@pytest.mark.parametrize("writes", [1, 2, 3, 4])
def test_interrupted_revision_is_applied_exactly_once(table, writes):
    def double_play_counts():
        table.recover()
        if table.last_revision() != "doubled":
            table.revise(
                table.read().withColumn("plays", col("plays") * 2), label="doubled"
            )

    assert run_with_injected_failure(double_play_counts, writes)
    double_play_counts()
    assert_same_rows(
        table.read(), [(month, code, plays * 2) for month, code, plays in ROWS]
    )


def test_recovery_restores_table_truncated_by_interrupted_revision(table):
    assert run_with_injected_failure(
        lambda: table.revise(table.read().distinct()), after_writes=2
    )
    table.no_rows().write.partitionBy("month").parquet(table.path, mode="overwrite")
    table.recover()
    assert_same_rows(table.read(), set(ROWS))


def test_metadata_survives_interrupted_write(spark, tmp_path):
    metadata_file = Location(spark, tmp_path, "note")
    assert metadata_file.read_note() == {}
    metadata_file.write_note(last_id=7)
    metadata_file.file_system.create(metadata_file.path, True).close()
    assert metadata_file.read_note() == {"last_id": 7}


def test_materialize_writes_under_configured_checkpoint_dir(spark):
    (file,) = workspace.materialize(spark.range(3, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file


def test_cluster_requires_checkpoint_dir():
    cluster_spark = Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    cluster_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_root(cluster_spark)


def test_temporary_steps_clean_up_only_their_own_tables(spark):
    outer_df = workspace.materialize(spark.range(3))
    paths_before = set(Path(workspace.get_shared_root(spark)).iterdir())
    with workspace.temporary_steps():
        (temp_df,) = run_concurrently(spark, lambda: workspace.materialize(outer_df))
        assert temp_df.count() == 3
    assert set(Path(workspace.get_shared_root(spark)).iterdir()) == paths_before
    assert outer_df.count() == 3


def test_dataframe_is_unpersisted_only_by_context_that_cached_it(spark):
    df = spark.range(5)
    with workspace.cached(df):
        with workspace.cached(df):
            pass
        assert df.storageLevel != StorageLevel.NONE
    assert df.storageLevel == StorageLevel.NONE
