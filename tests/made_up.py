"""Test data builders. All names, accounts and malformed lines are synthetic."""

import json
import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from playmart import schemas
from playmart.sources.landing import TABLE_SCHEMAS

NAN, INFINITY = float("nan"), float("inf")
MINUTE_MS = 60_000

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
}


def at(utc_text: str) -> int:
    """Epoch milliseconds of a UTC time such as `2018-11-15 12:00`."""
    return round(
        datetime.fromisoformat(utc_text).replace(tzinfo=timezone.utc).timestamp() * 1000
    )


def event(**overrides: object) -> dict:
    """Build a complete play event for the song in `record()`, with optional field overrides."""
    return {
        "artist": "Band",
        "auth": "Logged In",
        "firstname": "Ann",
        "gender": "F",
        "iteminsession": 0,
        "lastname": "Lee",
        "length": 200.5,
        "level": "free",
        "location": "Town",
        "method": "PUT",
        "page": "NextSong",
        "registration": 1.5e12,
        "sessionid": 1,
        "song": "Tune",
        "status": 200,
        "ts": at("2018-11-15 12:00"),
        "useragent": "Player (Desk; 1)",
        "userid": "1",
        "file_date": date(2018, 11, 15),
        **overrides,
    }


def record(**overrides: object) -> dict:
    """Build a valid catalog record, with optional field overrides."""
    return {
        "artist_id": "A1",
        "artist_latitude": 10.5,
        "artist_location": "City",
        "artist_longitude": -20.5,
        "artist_name": "Band",
        "duration": 200.5,
        "song_id": "S1",
        "title": "Tune",
        "year": 2001,
        "file_date": date(2019, 4, 1),
        **overrides,
    }


def make_event_json(**overrides: object) -> str:
    values = event(**overrides)
    return _to_json({key: values[key.lower()] for key in schemas.LOG_JSON}, escape=True)


def make_catalog_record_json(**overrides: object) -> str:
    values = record(**overrides)
    return _to_json({key: values[key] for key in schemas.CATALOG}, escape=False)


def _to_json(fields: dict, escape: bool) -> str:
    """Serialize to JSON with compact nested values: read as text, Spark preserves their spacing but DuckDB cannot."""
    serialize = partial(json.dumps, ensure_ascii=escape, separators=(",", ":"))
    return (
        "{"
        + ", ".join(
            f"{serialize(key)}: {serialize(value)}" for key, value in fields.items()
        )
        + "}"
    )


def to_arrow_table(rows: Iterable[dict], columns: schemas.Columns) -> pa.Table:
    return pa.Table.from_pylist(
        list(rows),
        pa.schema({name: _ARROW_TYPES[dtype] for name, dtype in columns.items()}),
    )


def create_log_df(spark: SparkSession, events: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(events, schemas.DELIVERED_EVENT))


def create_catalog_df(spark: SparkSession, records: Iterable[dict]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(records, schemas.DELIVERED_CATALOG))


def create_archive_df(
    spark: SparkSession, lines: Iterable[tuple[str, str]]
) -> DataFrame:
    """Create a line archive DataFrame from (path, text) pairs."""
    rows = (
        {"file_path": path, "line_no": line_no, "line_text": text}
        for line_no, (path, text) in enumerate(lines, 1)
    )
    return spark.createDataFrame(to_arrow_table(rows, schemas.ARCHIVED_LINE))


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def write_landing(landing_dir: Path, **tables: list[dict]) -> str:
    """Write the tables to a landing directory and return its path. Omitted tables are written empty."""
    landing_dir.mkdir(parents=True, exist_ok=True)
    for name, columns in TABLE_SCHEMAS.items():
        pq.write_table(
            to_arrow_table(tables.get(name, []), columns),
            landing_dir / f"{name}.parquet",
        )
    return str(landing_dir)


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every landing table from a small pool of edge-case values, so that ties,
    duplicates, nulls and near matches are common.
    """
    rng = random.Random(seed)
    catalog = _add_duplicates(
        rng,
        [_generate_catalog_record(rng) for _ in range(90)]
        + [{"file_date": date(2019, 4, 1)}],
    )
    catalog_batch = _add_duplicates(
        rng,
        [_generate_catalog_record(rng) for _ in range(40)] + rng.sample(catalog, 10),
    )
    songs = catalog + catalog_batch
    log = _add_duplicates(
        rng,
        [_generate_event(rng, songs) for _ in range(1500)]
        + [{"file_date": date(2019, 1, 1)}] * 2,
    )
    log += [_make_single_play_event(field) for field in schemas.EVENT]
    batch = _add_duplicates(
        rng, [_generate_event(rng, songs) for _ in range(300)] + rng.sample(log, 60)
    )
    log_paths = [
        "log_data/2018/11/a.json",
        "log_data/2018/11/b.json",
        "log_data/2018/12/a.json",
    ]
    catalog_paths = [
        "song_data/A/A/A/a.json",
        "song_data/A/A/B/a.json",
        "song_data/A/B/A/a.json",
    ]
    return {
        "activity_log": log,
        "activity_batch": batch,
        "song_catalog": catalog,
        "catalog_batch": catalog_batch,
        "log_lines": _generate_archive_lines(
            rng,
            log_paths,
            [make_event_json(**_inject_type_errors(rng, row)) for row in log[:400]],
        ),
        "catalog_lines": _generate_archive_lines(
            rng,
            catalog_paths,
            [
                make_catalog_record_json(**_inject_type_errors(rng, row))
                for row in catalog
            ],
        ),
    }


# U+FF5E sorts before the emoji by code point, but after it in UTF-16.
_ARTISTS = [
    "Band",
    "band",
    " Band",
    "Café",
    "Café",
    "The  Duo",
    "The Duo",
    "～",
    "\U0001f3b5",
    "",
]
_TITLES = [
    "Tune",
    "TUNE",
    "Tune ",
    "Tuen",
    "Tunes",
    "Été",
    "Été",
    "\U0001f3b5",
    "a",
    "",
]
_DURATIONS = [
    200.5,
    200.5,
    200.0,
    201.0,
    201.5,
    120.0,
    1.0,
    0.0,
    -0.0,
    -1.0,
    86_400.0,
    86_400.5,
    NAN,
    INFINITY,
]
_PAGES = ["NextSong"] * 14 + [
    "nextsong",
    " NextSong",
    "Home",
    "Like",
    "Dislike",
    "Plans",
    "Checkout",
    "Upgrade",
]
_USER_AGENTS = [
    "Player (Desk; 1)",
    '"Player ( Pad ) (Desk)"',
    "Player (",
    "Player ( ; 2)",
    "Player (desk",
    "Player",
    "",
]
# DST transitions, and the boundaries of UTC and local days, weeks, months and years.
_TIMESTAMPS = [
    "1970-01-01 00:00",
    "2018-10-06 15:30",
    "2018-10-07 02:15",
    "2018-11-01 00:00",
    "2018-11-01 07:00",
    "2018-11-04 09:00",
    "2018-11-05 08:00",
    "2018-12-31 08:00",
    "2019-01-01 08:00",
    "2019-02-01 00:00",
    "2019-03-01 00:00",
    "2019-03-10 10:00",
    "2019-04-01 00:00",
]


def _choose_or_null(rng: random.Random, values: list) -> object:
    return None if rng.random() < 0.04 else rng.choice(values)


def _generate_catalog_record(rng: random.Random) -> dict:
    return {
        "artist_id": _choose_or_null(
            rng,
            ["A1", "a1", "007", "7", "A/2=%3", " ", "", *(f"B{n}" for n in range(9))],
        ),
        "artist_latitude": _choose_or_null(rng, [10.5, 10.9, -0.5, 90.0, -90.5, NAN]),
        "artist_location": _choose_or_null(rng, ["City", "city", ""]),
        "artist_longitude": _choose_or_null(rng, [-20.5, -20.5, 180.0, 181.0]),
        "artist_name": _choose_or_null(rng, _ARTISTS),
        "duration": _choose_or_null(rng, _DURATIONS),
        "song_id": _choose_or_null(rng, ["", *(f"S{n}" for n in range(70))]),
        "title": _choose_or_null(rng, _TITLES),
        "year": _choose_or_null(rng, [0, -1, 1900, 2001, 2101]),
        "file_date": date(2019, 4, rng.randint(1, 3)),
    }


def _generate_event(rng: random.Random, songs: list[dict]) -> dict:
    song = rng.choice(songs) if rng.random() < 0.7 else _generate_catalog_record(rng)
    offset_minutes = rng.choice([-61, -60, -30, -1, 0, 0, 1, 2, 30, 60, 24 * 60])
    ts = (
        at(rng.choice(_TIMESTAMPS))
        + offset_minutes * MINUTE_MS
        + rng.choice([0, 0, 0, -1, 1, 999])
    )
    userid = _choose_or_null(rng, ["1", "1", "1", "2", "3", "10", "010", ""])
    return event(
        artist=song.get("artist_name"),
        song=song.get("title"),
        length=song.get("duration"),
        firstname=_choose_or_null(rng, ["Ann", "Ann", "ann", ""]),
        lastname=_choose_or_null(rng, ["Lee", "Lee", "Ng"]),
        gender=_choose_or_null(rng, ["F", "M", None]),
        iteminsession=_choose_or_null(rng, [0, 1]),
        level=_choose_or_null(rng, ["free", "free", "paid", "paid", "Paid", ""]),
        location=_choose_or_null(rng, ["Town", "Village", "town", "", None]),
        page=_choose_or_null(
            rng, _PAGES + ["CloseAccount"] * (userid in ("3", "", None))
        ),
        sessionid=_choose_or_null(rng, [1, 1, 2, ts // 10**9, ts // 10**7]),
        status=_choose_or_null(rng, [200, 200, 200, 200, 399, 400, 500]),
        ts=_choose_or_null(rng, [ts]),
        useragent=_choose_or_null(rng, _USER_AGENTS),
        userid=userid,
        file_date=date(1970, 1, 1)
        + timedelta(milliseconds=ts)
        + timedelta(days=rng.choice([0, 0, 0, 1, 7, 8, -1])),
    )


def _make_single_play_event(missing_field: str) -> dict:
    """Build an event with `missing_field` set to null, for a user with no other events."""
    return event(**{"userid": f"without {missing_field}", missing_field: None})


def _add_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    duplicates = rng.choices(rows, k=len(rows) // 8)
    rows = rows + [
        {**row, "file_date": row["file_date"] + timedelta(days=rng.choice([0, 3]))}
        for row in duplicates
    ]
    return rng.sample(rows, len(rows))


def _inject_type_errors(rng: random.Random, row: dict) -> dict:
    """Copy the row, nulling NaN and infinity (invalid in JSON) and occasionally giving one field the wrong type."""
    values = {
        name: None if str(value) in ("nan", "inf") else value
        for name, value in row.items()
    }
    if rng.random() < 0.3:
        values[rng.choice(list(values))] = rng.choice(
            ["3", "", 7, 1.5, 2**40, True, [1], {"ts": 1}]
        )
    return values


def _generate_archive_lines(
    rng: random.Random, paths: list[str], json_objects: list[str]
) -> list[dict]:
    json_arrays = [f"[{', '.join(rng.sample(json_objects, 3))}]" for _ in range(15)]
    truncated_lines = [
        line[: rng.randrange(1, len(line))]
        for line in rng.sample(json_objects + json_arrays, 25)
    ]
    edge_case_lines = [
        "",
        "  ",
        "{}",
        "[]",
        "[1]",
        "42",
        "null",
        '"text"',
        "not json",
        '{"TS": 1, "extra": {"year": null}}',
    ]
    unexpected_paths = [f"{paths[0]}.tmp", f"{paths[0].partition('/')[0]}/top.json"]
    return [
        {
            "file_path": rng.choice(paths * 4 + unexpected_paths),
            "line_no": line_no,
            "line_text": line,
        }
        for line_no, line in enumerate(
            json_objects + json_arrays + truncated_lines + edge_case_lines * 3, start=1
        )
    ]
