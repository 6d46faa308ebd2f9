"""Tests for reading the JSON feeds and storing them as line archives. The malformed lines are synthetic."""

from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, SparkRuntimeException

from playmart import schemas
from playmart.plans import load
from playmart.sources import json_feed
from playmart.sources.line_archive import (
    archive_files,
    matches_globs,
    restore_files,
    restore_tree,
)
from tests.comparing import assert_same_rows
from tests.made_up import (
    create_archive_df,
    make_event_json,
    make_catalog_record_json,
    write_lines,
)


@pytest.mark.parametrize(
    ("line", "titles_and_years"),
    [
        ('{"title": 7, "year": 2001}', [("7", 2001)]),
        ('{"title": {"en": "Tune"}}', [('{"en": "Tune"}', None)]),
        ('{"year": "3", "title": "Tune"}', [("Tune", None)]),
        ('{"year": 1.5, "title": "Tune"}', [("Tune", None)]),
        ('{"Title": "Tune", "extra": 1, "year": 2001}', [(None, 2001)]),
        ('{"title": " Caf\\u00e9"}', [(" Café", None)]),
        ('[{"title": "A"}, {"title": "B", "year": "x"}]', [("A", None), ("B", None)]),
        ('{"title": "Tune", "ye', [(None, None)]),
        ("not json", [(None, None)]),
        ("  ", []),
    ],
)
def test_parses_json_lines_permissively(spark, tmp_path, line, titles_and_years):
    write_lines(tmp_path / "song_data/A/A/A/a.json", line)
    records = json_feed.read_catalog(spark, tmp_path).collect()
    assert [(record.title, record.year) for record in records] == titles_and_years


def test_quoted_non_finite_values_are_null_in_batch_and_streaming_and_do_not_join(
    spark, tmp_path
):
    literals = ["NaN", "Infinity", "-INF"]
    write_lines(
        tmp_path / "song_data/A/A/A/a.json",
        *(make_catalog_record_json(duration=x, artist_latitude=x) for x in literals),
    )
    write_lines(
        tmp_path / "log_data/2018/11/a.json",
        *(make_event_json(length=x, registration=x) for x in literals),
    )
    writer = (
        json_feed.stream_log(spark, tmp_path)
        .writeStream.format("memory")
        .queryName("streamed_log")
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()

    expected = [("Tune", None, None)] * 3
    assert_same_rows(
        json_feed.read_catalog(spark, tmp_path).select(
            "title", "duration", "artist_latitude"
        ),
        expected,
    )
    for log_df in (json_feed.read_log(spark, tmp_path), spark.table("streamed_log")):
        assert_same_rows(log_df.select("song", "length", "registration"), expected)
    tables = load.load_activity(spark, tmp_path, tmp_path / "out")
    assert (tables["time"].read().count(), tables["songplays"].read().count()) == (3, 0)


def test_catalog_prefix_selects_directories_under_root_with_glob_characters(
    spark, tmp_path
):
    root = tmp_path / "feed [1]"
    for path in (
        "A/A/A/a.json",
        "A/A/B/a.json",
        "A/B/A/a.json",
        "A/A/A/a.json.tmp",
        "A/A/shallow.json",
    ):
        write_lines(root / "song_data" / path, make_catalog_record_json(title=path))

    def read_titles(prefix):
        return sorted(
            record.title
            for record in json_feed.read_catalog(spark, f"{root}/", prefix).collect()
        )

    assert read_titles("A/A/B") == ["A/A/B/a.json"]
    assert read_titles("A/A/") == ["A/A/A/a.json", "A/A/B/a.json"]
    assert read_titles("") == ["A/A/A/a.json", "A/A/B/a.json", "A/B/A/a.json"]


def test_read_log_reads_each_selected_month_once(spark, tmp_path):
    for month_dir in ("2018/11", "2018/12", "2019/01"):
        write_lines(
            tmp_path / "log_data" / month_dir / "a.json",
            make_event_json(song=month_dir),
        )
    log_df = json_feed.read_log(spark, tmp_path, [(2019, 1), (2018, 11), (2019, 1)])
    assert log_df.dtypes == list(schemas.EVENT.items())
    assert_same_rows(
        log_df.select("song", "userid"), [("2018/11", "1"), ("2019/01", "1")]
    )
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        json_feed.read_log(spark, tmp_path, [(2018, 11), (2020, 1)])


def test_rejects_too_deep_prefix_and_empty_month_list():
    with pytest.raises(ValueError, match="at most 3 levels"):
        json_feed.catalog_glob("A/A/A/A")
    with pytest.raises(ValueError, match="at least one month"):
        json_feed.log_globs([])


def test_archive_preserves_line_numbers_across_input_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 500)
    files = {
        "log_data/2018/11/long.json": [
            f"line {i}" if i % 7 else "" for i in range(600)
        ],
        "log_data/2018/12/a+b 100%.json": ["Été", "Été"],
    }
    for path, lines in files.items():
        write_lines(tmp_path / path, *lines)
    archive_df = archive_files(spark, tmp_path, json_feed.log_globs())
    assert archive_df.dtypes == list(schemas.ARCHIVED_LINE.items())
    assert_same_rows(
        archive_df,
        [
            (path, *line)
            for path, lines in files.items()
            for line in enumerate(lines, 1)
        ],
    )


def test_archive_round_trip_preserves_records(spark, tmp_path):
    write_lines(
        tmp_path / "log_data/2018/11/a.json",
        make_event_json(song="Été"),
        "",
        "{broken",
        make_event_json(),
    )
    write_lines(tmp_path / "log_data/2018/11/b.json", make_event_json())
    write_lines(tmp_path / "log_data/2018/12/a.json", make_event_json(song="Later"))
    restored_root = restore_tree(archive_files(spark, tmp_path, json_feed.log_globs()))
    for months in (None, [(2018, 12)]):
        assert_same_rows(
            json_feed.read_log(spark, restored_root, months),
            json_feed.read_log(spark, tmp_path, months),
        )


def test_restore_keeps_temp_files_separate_from_data_files(spark):
    root = restore_tree(
        create_archive_df(spark, [("a/x.json", "real"), ("a/x.json.tmp", "leftover")])
    )
    assert [file.read_text() for file in Path(root).glob("a/*.json")] == ["real\n"]


def test_restores_selected_files_with_original_names(spark, tmp_path):
    paths = [
        f"log_data/2018/{name}"
        for name in ("11/é 1%.json", "11/a.json.tmp", "11/b/a.json", "12/a.json")
    ]
    archive_df = create_archive_df(
        spark, [(path, line) for line in ("first", "", "Été") for path in paths]
    )
    restore_files(
        archive_df.where(matches_globs(json_feed.log_globs([(2018, 11)]))),
        tmp_path / "my feed",
    )
    files = {
        file: file.read_text(encoding="utf-8")
        for file in tmp_path.rglob("*")
        if file.is_file()
    }
    assert files == {tmp_path / "my feed" / paths[0]: "first\n\nÉté\n"}


def test_restore_rejects_path_traversal(spark):
    with pytest.raises(SparkRuntimeException, match="leaves the input root"):
        restore_tree(create_archive_df(spark, [("log_data/../../x.json", "{}")]))
