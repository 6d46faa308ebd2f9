"""Tests for loading the star schema: table contents, partition layout and rerun behavior."""

from datetime import datetime
from functools import partial
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from playmart.operators.rowsets import run_sql
from playmart.plans import load, star
from playmart.plans.events import event_digest, extract_plays
from playmart.plans.landed import (
    read_landed_catalog,
    read_landed_log,
    read_landed_plays,
)
from playmart.plans.queries import FACTS_BY_ARTIST_AND_LEVEL
from playmart.sources import json_feed
from playmart.sources.workspace import get_shared_root
from tests.comparing import (
    assert_matches_reference_sql,
    assert_same_rows,
    data_files,
    list_partition_folders,
    get_physical_plan,
)
from tests.interrupting import Interruption
from tests.made_up import (
    NAN,
    at,
    create_catalog_df,
    event,
    make_event_json,
    create_log_df,
    record,
    make_catalog_record_json,
    write_lines,
)


@pytest.fixture
def feeds(tmp_path):
    root = tmp_path / "feeds"
    write_lines(root / "song_data/A/A/A/a.json", make_catalog_record_json())
    write_lines(
        root / "song_data/B/A/A/a.json",
        make_catalog_record_json(song_id="S2", title="Other", artist_id="A2", year=0),
    )
    write_lines(
        root / "log_data/2018/11/a.json",
        make_event_json(ts=at("2018-11-01 00:00")),
        make_event_json(song="Other"),
    )
    write_lines(
        root / "log_data/2018/12/a.json",
        make_event_json(ts=at("2018-12-24 12:00"), userid="2"),
    )
    return str(root)


@pytest.fixture
def output(tmp_path):
    return tmp_path / "star"


def test_writes_expected_partition_layout(spark, feeds, output):
    load.load_star_schema(
        spark, feeds, output, catalog_prefix="A/A", months=[(2018, 11)]
    )
    assert list_partition_folders(output) == {
        "songs.parquet/year=2001/artist_id=A1",
        "artist.parquet",
        "users.parquet",
        "time.parquet/year=2018/month=10",
        "time.parquet/year=2018/month=11",
        "songplays.parquet/year=2018/month=10",
    }


def test_load_cleans_up_cached_rdds_and_temp_directories(spark, feeds, output):
    def snapshot_resources():
        return set(Path(get_shared_root(spark)).iterdir()), set(
            spark.sparkContext._jsc.getPersistentRDDs()
        )

    dirs_before, rdds_before = snapshot_resources()
    load.load_activity(spark, feeds, output)
    dirs_after, rdds_after = snapshot_resources()
    assert dirs_after <= dirs_before and rdds_after <= rdds_before


def test_time_zone_determines_timestamps_and_partitions(spark, feeds, output):
    tables = load.load_activity(
        spark, feeds, output, months=[(2018, 11)], zone="Asia/Tokyo"
    )
    november_df = load.read_month(tables["songplays"], 2018, 11).select(
        "songplay_id", "start_time"
    )
    assert_same_rows(
        november_df, [(1, datetime(2018, 11, 1, 9)), (2, datetime(2018, 11, 15, 21))]
    )
    october_df = load.read_month(tables["songplays"], 2018, 10)
    assert october_df.isEmpty() and october_df.dtypes == list(
        star.SONGPLAYS.columns.items()
    )


def test_catalog_loads_without_log_data(spark, tmp_path, output):
    write_lines(
        tmp_path / "song_data/A/A/A/a.json",
        make_catalog_record_json(),
        make_catalog_record_json(),
    )
    tables = load.load_catalog(spark, tmp_path, output)
    assert_same_rows(tables["songs"].read(), [("S1", "Tune", "A1", 2001, 200.5)])
    assert_same_rows(tables["artists"].read(), [("A1", "Band", "City", 10.5, -20.5)])


def test_load_writes_nothing_when_validation_fails(spark, feeds, output):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        load.load_star_schema(spark, feeds, output, months=[(2020, 1)])
    with pytest.raises(ValueError, match="mode"):
        load.load_star_schema(spark, feeds, output, mode="append")
    with pytest.raises(ValueError, match="need a catalog"):
        load.write_tables(spark, output, log=create_log_df(spark, []))
    (output / "time.parquet").mkdir(parents=True)
    with pytest.raises(FileExistsError, match="time.parquet"):
        load.load_star_schema(spark, feeds, output)
    assert not data_files(output)


def test_resume_skips_completed_tables_and_rewrites_partial_table(
    spark, odd_landing, output
):
    inputs = {
        "catalog": read_landed_catalog(spark, odd_landing),
        "log": read_landed_log(spark, odd_landing),
    }
    load.write_tables(spark, output, ["songs", "users"], **inputs)
    completed_files = data_files(output)
    partial_writer = (
        star.time(read_landed_plays(spark, odd_landing))
        .where("day = 1")
        .write.partitionBy(*star.MONTH_PARTITION_COLUMNS)
    )
    partial_writer.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    ).parquet(f"{output}/time.parquet")

    tables = load.write_tables(spark, output, mode="resume", **inputs)
    assert_matches_reference_sql(load.read_tables(tables), odd_landing, "star_tables")
    files_after_resume = data_files(output)
    assert completed_files.items() <= files_after_resume.items()
    load.write_tables(spark, output, mode="resume", **inputs)
    assert data_files(output) == files_after_resume


def test_resumed_overwrite_retains_no_data_from_previous_load(spark, feeds, output):
    run_load = partial(load.load_activity, spark, feeds, output)
    run_load(months=[(2018, 11)])
    with patch.object(star, "number_rows", side_effect=Interruption), pytest.raises(
        Interruption
    ):
        run_load(months=[(2018, 12)], mode="overwrite")
    user_files = data_files(output / "users.parquet")
    tables = run_load(months=[(2018, 12)], mode="resume")
    assert_same_rows(
        tables["songplays"].read().select("songplay_id", "month", "user_id"),
        [(1, 12, "2")],
    )
    assert data_files(output / "users.parquet") == user_files


def test_users_dimension_includes_only_users_with_valid_plays(spark):
    events = [
        event(),
        event(level="paid"),
        event(userid=""),
        event(userid="unmatched", artist=None, length=None),
        event(userid="browsing", page="Home"),
        event(userid="other case", page="nextsong"),
        *(
            event(userid="incomplete", **{field: None})
            for field in ("ts", "song", "firstname", "lastname", "page")
        ),
    ]
    users_df = star.users(extract_plays(create_log_df(spark, events))).select(
        "user_id", "level"
    )
    assert_same_rows(
        users_df, [("1", "free"), ("1", "paid"), ("", "free"), ("unmatched", "free")]
    )


def test_event_digests_match_iff_all_event_fields_are_equal(spark):
    equal_events = [event(length=0.0), event(length=-0.0, file_date=None)]
    distinct_events = [
        event(gender=None, level="F"),
        event(gender="F", level=None),
        event(gender="F", level=""),
        {},
    ]
    digests = [
        row[0]
        for row in create_log_df(spark, equal_events + distinct_events)
        .select(F.hex(event_digest()))
        .collect()
    ]
    assert digests[0] == digests[1] and len(set(digests)) == 1 + len(distinct_events)


def test_catalog_join_is_exact_and_fans_out_on_duplicate_records(spark):
    records = [
        record(),
        record(),
        record(song_id="S2", duration=NAN),
        record(song_id="S3", artist_name=None),
    ]
    near_misses = [
        event(length=200.50001),
        event(song="tune"),
        event(artist="Band "),
        event(artist=None),
    ]
    plays_df = extract_plays(
        create_log_df(spark, [event(length=NAN), event(), *near_misses])
    )
    facts_df = star.songplays(plays_df, create_catalog_df(spark, records))
    assert_same_rows(
        facts_df.select("songplay_id", "song_id"), [(1, "S1"), (2, "S1"), (3, "S2")]
    )
    assert star.time(plays_df).count() == 6


def test_songplay_ids_are_independent_of_input_partitioning(spark, odd_landing):
    plays_df = read_landed_plays(spark, odd_landing)
    catalog_df = read_landed_catalog(spark, odd_landing)
    assert_same_rows(
        star.songplays(plays_df.repartition(7), catalog_df.repartition(3)),
        star.songplays(plays_df, catalog_df),
    )


@pytest.mark.parametrize("source", ["json", "parquet"])
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, feeds, odd_landing, source
):
    log_df = (
        json_feed.read_log(spark, feeds)
        if source == "json"
        else read_landed_log(spark, odd_landing)
    )
    pushed_filters, read_schema = (
        get_physical_plan(star.time(extract_plays(log_df)))
        .lower()
        .partition("pushedfilters:")[2]
        .split("readschema:")
    )
    assert (
        "equalto(page,nextsong)" in pushed_filters
        and "isnotnull(lastname)" in pushed_filters
    )
    assert (
        read_schema.strip()
        == "struct<firstname:string,lastname:string,page:string,song:string,ts:bigint,userid:string>"
    )


def test_sql_uses_aqe_skew_join_for_hot_key(spark, large_tables, configure):
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    hot_key_events = [event(userid=str(i)) for i in range(20_000)]
    log_df = create_log_df(
        spark, [*hot_key_events, *(event(song=str(i)) for i in range(50))]
    )
    tables = {
        "plays": extract_plays(log_df),
        "song_data": create_catalog_df(spark, [record()] * 2),
    }
    result_df = run_sql(spark, FACTS_BY_ARTIST_AND_LEVEL, tables)
    assert_same_rows(result_df, [("A1", "free", 40_000, 20_000)])
    assert "skew=true" in get_physical_plan(result_df)
