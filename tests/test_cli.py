"""End-to-end tests for the CLI commands, in typical order of use."""

from pathlib import Path

import pytest

from playmart.cli import main
from playmart.registry import discover_queries
from tests.comparing import assert_same_rows, data_files, list_partition_folders
from tests.interrupting import run_with_injected_failure
from tests.made_up import at, make_event_json, make_catalog_record_json, write_lines

pytestmark = pytest.mark.usefixtures("spark")


@pytest.fixture
def roots(tmp_path):
    feeds_dir = tmp_path / "feeds"
    write_lines(feeds_dir / "song_data/A/A/A/a.json", make_catalog_record_json())
    # The malformed line is synthetic test data.
    write_lines(
        feeds_dir / "log_data/2018/11/a.json",
        make_event_json(),
        make_event_json(),
        "{broken",
    )
    december_events = make_event_json(
        userid="2", ts=at("2018-12-05 12:00")
    ), make_event_json(userid="2", page="CloseAccount")
    write_lines(
        feeds_dir / "log_data/2018/12/a.json", make_event_json(), *december_events
    )
    return str(feeds_dir), str(tmp_path / "out")


def test_star_schema_lifecycle(spark, roots, tmp_path):
    def run_and_read(*arguments):
        main([*arguments, "--save", str(tmp_path / arguments[0])])
        return spark.read.parquet(str(tmp_path / arguments[0]))

    with pytest.raises(SystemExit, match="run the load first"):
        main(["reload-month", *roots, "2018-11"])
    main(["load", *roots, "--catalog-prefix", "A/A", "--months", "2018-11"])
    with pytest.raises(SystemExit, match="Already there"):
        main(["load", *roots])
    main(["load", *roots, "--resume"])
    main(["load", *roots, "--tables", "users", "--overwrite"])
    main(["append", *roots, "2018-12", "--loaded", "2018-11"])
    assert_same_rows(
        run_and_read("stale-months", *roots),
        [(2018, 11, 2, 1, 0, 1), (2018, 12, 1, 1, 0, 0)],
    )
    main(["reload-month", *roots, "2018-11"])
    main(["erase", *roots])
    statement = "SELECT songplay_id, month, first_name FROM songplays FULL JOIN users USING (user_id)"
    assert_same_rows(
        run_and_read("sql", roots[1], statement), [(4, 11, "Ann"), (3, 12, None)]
    )
    assert_same_rows(run_and_read("compact", roots[1]), [(2001, 1, 1, 1, 1, 1)])


def test_merge_creates_then_updates_tables(spark, roots, tmp_path):
    for month in ("2018-11", "2018-12"):
        main(["merge", *roots, "--months", month])
    statement = (
        "SELECT user_id FROM current_users UNION ALL SELECT user_id FROM level_history"
    )
    main(["sql", roots[1], statement, "--save", str(tmp_path / "accounts")])
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "accounts")), [("1",), ("2",)] * 2
    )
    assert_same_rows(
        spark.read.parquet(f"{roots[1]}/start_times.parquet").select("month"),
        [(11,), (12,)],
    )


def test_repeated_append_loads_only_new_files(spark, roots):
    def run_append(month="2018-12"):
        main(["append", *roots, month, "--loaded", "2018-11"])
        songplays_df = spark.read.parquet(f"{roots[1]}/songplays.parquet")
        return songplays_df.where("songplay_id > 2").select("songplay_id", "user_id")

    main(["load", *roots, "--months", "2018-11", "--tables", "songplays"])
    assert_same_rows(run_append(), [(3, "2")])
    new_file = Path(roots[0], "log_data/2018/12/b.json")
    duplicate_event = make_event_json(userid="2", ts=at("2018-12-05 12:00"))
    write_lines(new_file, duplicate_event, make_event_json(userid="3"))
    assert run_with_injected_failure(run_append, after_writes=3)
    write_lines(
        new_file.with_name("c.json"),
        make_event_json(userid="3"),
        make_event_json(userid="4"),
    )
    assert_same_rows(run_append(), [(3, "2"), (4, "3"), (5, "4")])

    files_before = data_files(roots[1])
    run_append()
    assert data_files(roots[1]) == files_before
    write_lines(new_file, duplicate_event, duplicate_event, duplicate_event)
    for month, reason in (("2018-12", "Grown since"), ("2018-11", "loaded whole")):
        with pytest.raises(ValueError, match=reason):
            run_append(month)


def test_append_skips_rows_written_by_reload(spark, roots):
    def read_songplay_users():
        return spark.read.parquet(f"{roots[1]}/songplays.parquet").select(
            "month", "user_id"
        )

    late_file = Path(roots[0], "log_data/2018/12/b.json")
    write_lines(late_file, make_event_json(userid="3"))
    main(["load", *roots, "--months", "2018-11", "--tables", "songplays"])
    main(["reload-month", *roots, "2018-11"])
    assert_same_rows(read_songplay_users(), [(11, "1"), (11, "3")])
    write_lines(
        late_file.with_name("c.json"),
        make_event_json(userid="3"),
        make_event_json(userid="4"),
    )
    main(["append", *roots, "2018-12", "--loaded", "2018-11"])
    assert_same_rows(
        read_songplay_users(), [(11, "1"), (11, "3"), (11, "4"), (12, "2")]
    )


def test_reload_and_append_raise_when_new_rows_cannot_be_identified(roots):
    append_args = ["append", *roots, "2018-12", "--loaded", "2018-11"]
    reload_args = ["reload-month", *roots, "2018-11"]
    late_file = Path(roots[0], "log_data/2018/12/b.json")
    write_lines(late_file, make_event_json(userid="3"))
    main(["load", *roots, "--months", "2018-11", "--tables", "songplays"])
    main(reload_args)
    write_lines(late_file, make_event_json(userid="3"), make_event_json(userid="4"))
    assert run_with_injected_failure(lambda: main(append_args), after_writes=3)
    for command, reason in (
        (reload_args, "interrupted append"),
        (append_args, "Grown since"),
    ):
        with pytest.raises(ValueError, match=reason):
            main(command)


def test_incremental_load_export_and_full_load_after_erasure(
    spark, roots, tmp_path, capsys
):
    # Dummy secret used only by this test.
    (tmp_path / "secret").write_text("not a real secret")
    main(["load-new", *roots])
    main(["export", roots[1], str(tmp_path / "secret"), "--min-listeners", "2"])
    assert_same_rows(
        spark.read.parquet(f"{roots[1]}/masked_songplays.parquet").select("place"),
        [("Town",)] * 4,
    )
    main(["stream", "plays", *roots])
    main(["erase", *roots])
    assert f"not erased: {roots[1]}/plays.parquet" in capsys.readouterr().out
    main(["load", *roots, "--tables", "songplays", "--overwrite"])
    assert_same_rows(
        spark.read.parquet(f"{roots[1]}/songplays.parquet").select("user_id"),
        [*[("1",)] * 3, (None,)],
    )
    with pytest.raises(SystemExit, match="Another load"):
        main(["load-new", *roots])


def test_quarantine_records_file_and_line_number(spark, roots, capsys):
    main(["quarantine", *roots])
    assert "malformed" in capsys.readouterr().out
    quarantined_df = spark.read.parquet(f"{roots[1]}/quarantined_lines.parquet")
    assert_same_rows(
        quarantined_df,
        [("log", "log_data/2018/11/a.json", 3, "malformed", None, "{broken")],
    )


@pytest.mark.parametrize(
    "table",
    ["plays", "songplays", "unique-events", "listeners", "stretches", "trending"],
)
def test_stream_populates_output_table(roots, capsys, table):
    main(["stream", table, *roots])
    assert list_partition_folders(
        capsys.readouterr().out.strip().removeprefix(f"{table}: ")
    )


def test_list_describes_each_query_in_one_line(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(discover_queries())
    assert all(line.endswith(".") for line in lines)


def test_readme_lists_every_query():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert [name for name in discover_queries() if f"- `{name}`" not in readme] == []


@pytest.mark.parametrize(
    "arguments",
    [["load", "in", "out", "--months", "2018-13"], ["query", "unknown", "in"], []],
)
def test_invalid_arguments_exit_with_usage_message(capsys, arguments):
    with pytest.raises(SystemExit):
        main(arguments)
    assert "usage: playmart" in capsys.readouterr().err
