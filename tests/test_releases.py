"""Tests for the nightly incremental file load and for publishing complete versions of the star schema."""

import random

import pytest
from playmart.maintenance.new_files import load_new_files
from playmart.plans.load import write_tables
from tests.comparing import assert_same_rows, data_files
from tests.interrupting import run_with_injected_failure
from tests.made_up import make_event_json, record, make_catalog_record_json, write_lines


def test_each_file_is_loaded_once_despite_failures_and_late_arrivals(spark, tmp_path):
    def run_load():
        return load_new_files(spark, tmp_path, tmp_path / "out")

    write_lines(tmp_path / "song_data/A/A/A/a.json", make_catalog_record_json())
    write_lines(
        tmp_path / "log_data/2018/12/a.json", make_event_json(), make_event_json()
    )
    run_load()
    write_lines(
        tmp_path / "log_data/2018/11/late [1]+.json",
        make_event_json(),
        make_event_json(userid="2"),
    )
    write_lines(tmp_path / "log_data/2018/11/empty.json")
    assert run_with_injected_failure(run_load, after_writes=7)
    write_lines(
        tmp_path / "log_data/2018/11/meanwhile.json", make_event_json(userid="0")
    )
    assert run_with_injected_failure(run_load, after_writes=5)
    tables = run_load()

    assert_same_rows(
        tables["songplays"].read().select("songplay_id", "user_id"),
        enumerate("11120", 1),
    )
    assert (tables["users"].read().count(), tables["time"].read().count()) == (3, 5)
    expected_ledger = [
        ("12/a", 1, 2),
        ("11/late [1]+", 2, 2),
        ("11/empty", 2, 0),
        ("11/meanwhile", 3, 1),
    ]
    assert_same_rows(
        tables["ledger"].read(),
        [(f"log_data/2018/{name}.json", *rest) for name, *rest in expected_ledger],
    )
    files_before = data_files(tmp_path / "out")
    run_load()
    assert data_files(tmp_path / "out") == files_before
