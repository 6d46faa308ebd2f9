"""Tests that closed months are counted exactly once, even if partition deletion is delayed or partial."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from playmart.cli import main
from playmart.maintenance import erasure, facts
from playmart.maintenance.retention import Retention
from playmart.plans import load
from playmart.plans.events import extract_plays
from tests.comparing import assert_same_rows, data_files, list_partition_folders
from tests.interrupting import run_with_injected_failure
from tests.made_up import at, create_catalog_df, event, create_log_df, record

JANUARY, FEBRUARY, MARCH = (
    event(ts=at(f"2019-0{month}-15 12:00")) for month in (1, 2, 3)
)
# February in UTC, but still January in the service's time zone.
END_OF_JANUARY = event(ts=at("2019-02-01 07:59:59"), level=None)
HISTORY = (JANUARY, JANUARY, END_OF_JANUARY, FEBRUARY, MARCH)


@pytest.fixture
def catalog(spark):
    return create_catalog_df(spark, [record()])


@pytest.fixture
def tables(spark, tmp_path, catalog):
    return load.write_tables(
        spark,
        tmp_path,
        ["songplays", "time"],
        catalog=catalog,
        log=create_log_df(spark, HISTORY),
    )


@pytest.fixture
def retention(spark, tmp_path, tables):
    return Retention(spark, tmp_path)


def expire(retention, cutoff_month):
    for partition_dir in retention.close_before(cutoff_month):
        shutil.rmtree(partition_dir.uri)


def count_facts_by_month(retention):
    return dict(retention.totals.read().groupBy("month").sum("facts").collect())


def test_expiry_aggregates_old_months_and_is_idempotent(tmp_path, tables, retention):
    march_files = {
        path: mtime for path, mtime in data_files(tmp_path).items() if "month=3" in path
    }
    for cutoff_month in ((2019, 2), (2019, 3)):
        expire(retention, cutoff_month)
    expected_totals = [
        (date(2019, 1, 15), "free", 2),
        (date(2019, 1, 31), None, 1),
        (date(2019, 2, 15), "free", 1),
    ]
    assert_same_rows(
        retention.totals.read().select("play_date", "level", "facts"), expected_totals
    )
    assert [list_partition_folders(table.path) for table in tables.values()] == [
        {"year=2019/month=3"}
    ] * 2

    files_before = data_files(tmp_path)
    for cutoff_month in ((2019, 2), (2019, 3)):
        expire(retention, cutoff_month)
    assert march_files.items() <= files_before.items() == data_files(tmp_path).items()


@pytest.mark.parametrize("writes", range(2, 7))
def test_late_arriving_facts_are_counted_once_after_interrupted_run(
    spark, tables, retention, catalog, writes
):
    retention.close_before((2019, 2))
    facts.append_plays(
        tables["songplays"],
        "late",
        extract_plays(create_log_df(spark, [JANUARY])),
        catalog,
    )
    assert run_with_injected_failure(
        lambda: retention.close_before((2019, 3)), after_writes=writes
    )
    expire(retention, (2019, 3))
    assert count_facts_by_month(retention) == {1: 4, 2: 1}


def test_totals_are_preserved_after_partial_deletion_and_account_erasure(
    spark, tmp_path, retention
):
    shutil.rmtree(retention.close_before((2019, 3))[0].uri)
    erasure.erase_accounts(
        str(tmp_path), spark.createDataFrame([("1",)], "user_id string")
    )
    expire(retention, (2019, 4))
    assert count_facts_by_month(retention) == {1: 3, 2: 1, 3: 1}


def test_expired_fact_ids_are_not_reused(spark, tables, retention, catalog):
    expire(retention, (2020, 1))
    facts.append_plays(
        tables["songplays"],
        "late",
        extract_plays(create_log_df(spark, [MARCH])),
        catalog,
    )
    assert_same_rows(tables["songplays"].read().select("songplay_id"), [(6,)])


def test_closed_months_are_neither_stale_nor_reloaded(
    spark, tables, retention, catalog
):
    expire(retention, (2019, 2))
    table = tables["songplays"]
    log = create_log_df(spark, HISTORY)
    assert (
        facts.stale_months(table, log, catalog)
        .where("missing_facts + surplus_facts > 0")
        .isEmpty()
    )
    facts.reload_month(table, log, catalog, 2019, 2)
    assert_same_rows(table.read().select("month"), [(2,), (3,)])


def test_full_reload_replaces_totals_of_restored_months(
    spark, tmp_path, retention, catalog
):
    expire(retention, (2019, 3))
    load.write_tables(
        spark,
        tmp_path,
        ["songplays"],
        catalog=catalog,
        log=create_log_df(spark, [JANUARY]),
        mode="overwrite",
    )
    expire(retention, (2019, 3))
    assert count_facts_by_month(retention) == {1: 1, 2: 1}


def test_closing_months_fails_while_append_is_incomplete(
    spark, tables, retention, catalog
):
    plays_df = extract_plays(create_log_df(spark, [JANUARY]))
    assert run_with_injected_failure(
        lambda: facts.append_plays(tables["songplays"], "late", plays_df, catalog),
        after_writes=1,
    )
    with pytest.raises(ValueError, match="Finish the interrupted append"):
        retention.close_before((2019, 2))


def test_expire_command_lists_partitions_without_deleting_them(
    tmp_path, tables, capsys
):
    files_before = data_files(tmp_path)
    main(["expire", str(tmp_path), "2019-02"])
    listed_paths = capsys.readouterr().out.splitlines()
    assert listed_paths == [
        str(Path(tables[name].path, "year=2019/month=1"))
        for name in ("songplays", "time")
    ]
    assert files_before.items() < data_files(tmp_path).items()
