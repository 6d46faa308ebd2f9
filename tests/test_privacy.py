"""Tests for raw log redaction and the masked extract. All names, secrets and malformed lines are synthetic."""

import hmac

import pytest

from playmart.maintenance.redaction import redact_log
from playmart.plans import star
from playmart.plans.landed import read_landed_catalog, read_landed_plays
from playmart.reports import queries
from playmart.reports.masked import export_masked
from tests.comparing import assert_same_rows, fetch_reference_rows
from tests.made_up import event, make_event_json, record, write_landing, write_lines

REDACTION_CASES = [
    (
        '{"userId": "7", "page": "CloseAccount"}',
        '{"userId": "", "page": "CloseAccount"}',
    ),
    (
        '{"FIRSTNAME" : "Zoë \\"}", "userId":7, "lastName": null, "ts": 1.50, "x": {"gender": "é"}, "location": [1]}',
        '{"FIRSTNAME" : "", "userId":"", "lastName": null, "ts": 1.50, "x": {"gender": "é"}, "location": null}',
    ),
    (
        '[{"userId": "8", "gender": "{"}, {}, {"UserID": "7", "s\\u0065ssionId": "3"}]',
        '[{"userId": "8", "gender": "{"}, {}, {"UserID": "", "s\\u0065ssionId": null}]',
    ),
    ('{"userId": null, "userid": "7", "gender": "F"}',) * 2,
    ("", ""),
    ('{"userId": "7", "firstName": "Zo',) * 2,
]


def test_redacts_only_pii_of_closed_accounts(spark, tmp_path):
    raw_lines, redacted_lines = zip(*REDACTION_CASES)
    log_dir = tmp_path / "feed/log_data/2018/11"
    write_lines(log_dir / "a.json", *raw_lines)
    write_lines(
        log_dir / "other.json",
        make_event_json(userid="", page="CloseAccount"),
        make_event_json(userid="70"),
    )
    original_mtime = (log_dir / "other.json").stat().st_mtime_ns

    unchecked_lines = redact_log(spark, tmp_path / "feed", tmp_path / "out")
    assert (log_dir / "a.json").read_text(encoding="utf-8").splitlines() == list(
        redacted_lines
    )
    assert_same_rows(unchecked_lines, [("log_data/2018/11/a.json", 6)])

    # Simulate a run interrupted before this file: the CloseAccount event's user ID is already redacted.
    write_lines(log_dir / "b.json.tmp", raw_lines[1])
    redact_log(spark, tmp_path / "feed", tmp_path / "out")
    assert (log_dir / "b.json.tmp").read_text(
        encoding="utf-8"
    ) == f"{redacted_lines[1]}\n"
    assert sorted(file.name for file in log_dir.iterdir()) == [
        "a.json",
        "b.json.tmp",
        "other.json",
    ]
    assert (log_dir / "other.json").stat().st_mtime_ns == original_mtime


def test_masked_extract_pseudonymizes_user_ids_and_suppresses_rare_locations(
    spark, large_tables, tmp_path
):
    locations = [
        *["Big, North"] * 5,
        "Small, North",
        *(f"Hamlet {n}, x,  South " for n in range(5)),
        *["", None, "A,"] * 2,
    ]
    log = [
        event(userid=str(i), location=location) for i, location in enumerate(locations)
    ]
    log += [
        event(userid=user_id, location="Few, East")
        for user_id in ["", "a", "a", "b", "c", "d"]
    ]
    landing = write_landing(tmp_path, activity_log=log, song_catalog=[record()])
    facts_df = star.facts(
        read_landed_plays(spark, landing), read_landed_catalog(spark, landing)
    )
    masked_df = export_masked(tmp_path / "out", facts_df, b"secret").read()

    def pseudonymize(user_id):
        return user_id and hmac.digest(b"secret", user_id.encode(), "sha256").hex()

    assert_same_rows(
        masked_df,
        [
            (pseudonymize(user_id), *rest)
            for user_id, *rest in fetch_reference_rows(landing, "masked_facts")
        ],
    )
    assert_same_rows(
        masked_df.groupBy("place").count(),
        [("Big, North", 5), ("South", 5), (None, 13)],
    )


@pytest.mark.parametrize("kind", ["typical", "odd", "empty"])
def test_masked_extract_matches_reference_except_for_pseudonyms(spark, request, kind):
    landing = request.getfixturevalue(f"{kind}_landing")
    rows = queries.export_masked_songplays(spark, landing).collect()
    expected = fetch_reference_rows(landing, "masked_facts")
    assert_same_rows(
        [(not row[0], *row[1:]) for row in rows],
        [(not row[0], *row[1:]) for row in expected],
    )
    assert len({row[0] for row in rows}) == len({row[0] for row in expected})
