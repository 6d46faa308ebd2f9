"""Tests for the tables that data quality jobs write alongside their reports. Malformed lines are synthetic."""

from playmart import schemas
from playmart.plans.landed import read_landed_log
from playmart.quality import arrivals, quarantine, screening
from playmart.sources.tables import StoredTable
from tests.comparing import assert_same_rows, fetch_reference_rows
from tests.made_up import (
    create_archive_df,
    event,
    make_event_json,
    create_log_df,
    make_catalog_record_json,
)

VALIDATION_CASES = {
    '{"year": 2001, "title": 7, "extra": "x", "Duration": "x"}': (None, None),
    '{"year": null, "duration": 3}': (None, None),
    '[{"year": 1}, {}]': (None, None),
    "[]": (None, None),
    '{"year": "2001"}': ("mistyped", "year"),
    '{"year": 2147483648}': ("mistyped", "year"),
    '{"year": 1.5, "duration": ""}': ("mistyped", "duration,year"),
    '{"duration": "NaN"}': ("mistyped", "duration"),
    '{"duration": {"year": "x"}, "year": 1}': ("mistyped", "duration"),
    '[{"year": true}, {"year": 1}, {"year": [1], "duration": "x"}]': (
        "mistyped",
        "duration,year",
    ),
    '{"year": "x", "title": "cut': ("malformed", None),
    '[{"year": 1}, 2]': ("malformed", None),
    '[{"year": 1}, null]': ("malformed", None),
    '[[{"year": 1}]]': ("malformed", None),
    '[{"year": 1}': ("malformed", None),
    "null": ("malformed", None),
    '""': ("malformed", None),
}


def test_validate_lines_classifies_valid_mistyped_and_malformed_lines(spark):
    validated_df = quarantine.validate_lines(
        create_archive_df(spark, (("a.json", line) for line in VALIDATION_CASES)),
        schemas.CATALOG,
    )
    assert {
        row.line_text: (row.reason, row.bad_fields) for row in validated_df.collect()
    } == VALIDATION_CASES


def test_valid_lines_are_parsed_and_invalid_lines_are_quarantined_verbatim(
    spark, tmp_path
):
    partially_valid_line = (
        f"[{make_catalog_record_json(title='B')}, {make_catalog_record_json(year='x')}]"
    )
    archives = {
        "catalog": create_archive_df(
            spark,
            [
                ("a.json", make_catalog_record_json()),
                ("a.json", partially_valid_line),
                ("a.json.tmp", "{"),
            ],
        ),
        "log": create_archive_df(
            spark,
            [
                ("b.json", f"[{make_event_json()}, {make_event_json(userid=7)}]"),
                ("b.json", " "),
            ],
        ),
    }
    quarantined_df = quarantine.quarantine_lines(archives, tmp_path).read()
    catalog, log = (
        StoredTable(spark, tmp_path, layout).read()
        for layout in quarantine.RECORD_LAYOUTS.values()
    )
    assert_same_rows(
        quarantined_df,
        [("catalog", "a.json", 2, "mistyped", "year", partially_valid_line)],
    )
    assert_same_rows(catalog.select("title", "year"), [("Tune", 2001)])
    assert_same_rows(log.select("userid", "firstname"), [("1", "Ann"), ("7", "Ann")])


def test_screening_writes_clean_plays_and_quarantines_incomplete_plays(
    spark, tmp_path, odd_landing
):
    screening.write_classified_plays(
        screening.classify_events(read_landed_log(spark, odd_landing)), tmp_path
    )
    assert_same_rows(
        StoredTable(spark, tmp_path, screening.CLEAN_PLAYS).read(),
        fetch_reference_rows(odd_landing, "plays"),
    )
    reference_rows = fetch_reference_rows(
        odd_landing, "screen_log_events", "ts, missing, verdict"
    )
    incomplete_df = (
        StoredTable(spark, tmp_path, screening.INCOMPLETE_PLAYS)
        .read()
        .select("ts", "missing")
    )
    assert_same_rows(
        incomplete_df,
        [
            (ts, missing)
            for ts, missing, status in reference_rows
            if status == "incomplete"
        ],
    )


def test_duplicate_events_do_not_mask_missing_events(spark):
    log = create_log_df(
        spark,
        [
            *(event(iteminsession=sequence_number) for sequence_number in (1, 1, 1, 3)),
            event(sessionid=2),
        ],
    )
    assert_same_rows(arrivals.lost_events(log).drop("file_date"), [(2, 1, 3, 2)])
