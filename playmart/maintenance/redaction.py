"""Redact the personal data of closed accounts from the raw log, so that no load can reintroduce it."""

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    from_json,
    get,
    isnotnull,
    lit,
    lower,
    map_contains_key,
    map_filter,
    map_values,
    posexplode,
    when,
)

from playmart.functions.values import is_non_empty
from playmart.maintenance.suppression import SuppressionList
from playmart.operators.joins import skew_join
from playmart.sources import json_feed
from playmart.sources.line_archive import archive_files, is_blank, restore_files
from playmart.sources.tables import TableLayout, StoredTable
from playmart.sources.task_side import ship_package
from playmart.sources.workspace import materialize, temporary_steps

# Match any extension, since leftover upload files also contain personal data.
LOG_FILES = "log_data/*/*/*"
UNCHECKED_LINES = TableLayout(
    "unchecked_lines.parquet", {"file_path": "string", "line_no": "bigint"}
)

# Replacement value for each PII field. Fields required for a play stay non-null, so the play is still counted.
_REDACTED_VALUES = {
    **dict.fromkeys(("userid", "firstname", "lastname"), '""'),
    **dict.fromkeys(
        ("gender", "location", "registration", "sessionid", "useragent"), "null"
    ),
}
_JSON_SEPARATORS = re.compile(r"[ \t\r\n,:]*")
_STRICT_JSON_OPTIONS = {**json_feed.PARSER_OPTIONS, "allowSingleQuotes": "false"}


@temporary_steps()
def redact_log(spark: SparkSession, input_root: str, output_root: str) -> DataFrame:
    """Rewrite log files that contain data of closed accounts, and return the lines that could not be parsed.

    Only PII values change, with keys matched case-insensitively; all other text is preserved. The account
    closure event is redacted too, so the accounts are first saved to a suppression list under `output_root`.
    The next run uses that list to recover from an interruption or redact late-arriving files.
    """
    ship_package(spark)
    lines = archive_files(spark, input_root, [LOG_FILES])
    line_key = ["file_path", "line_no"]
    objects = materialize(_parse_objects(lines))
    closed_accounts = SuppressionList(spark, output_root, "redacted_accounts.parquet")
    closed_accounts.add(objects.where(col("is_closing") & is_non_empty("user_id")))

    targets = materialize(
        closed_accounts.listed(objects)
        .groupBy(*line_key)
        .agg(collect_list("place").alias("places"))
    )
    affected = skew_join(
        lines,
        materialize(targets.select("file_path").distinct()),
        ["file_path"],
        "left_semi",
    )
    with_targets = affected.join(targets, line_key, "left")
    target_bytes = when(isnotnull("places"), col("line_text").cast("binary"))
    redacted = arrow_udf(_redact_lines, "binary")(target_bytes, "places").cast("string")
    restore_files(
        with_targets.withColumn("line_text", coalesce(redacted, "line_text")),
        input_root,
    )

    unchecked = StoredTable(spark, output_root, UNCHECKED_LINES)
    unchecked.write(
        objects.where("is_unparsable").select(*line_key).distinct(), "overwrite"
    )
    return unchecked.read()


def _parse_objects(lines: DataFrame) -> DataFrame:
    """Return a row per JSON object, with its `user_id` and index in the line (`place`), and one per unparsable line."""
    text = col("line_text")
    json_array = when(text.rlike(r"^\s*\["), text).otherwise(
        concat(lit("["), text, lit("]"))
    )
    parsed = from_json(json_array, "array<map<string, string>>", _STRICT_JSON_OPTIONS)
    members = col("members")
    fallback_id = get(
        map_values(map_filter(members, lambda key, _: lower(key) == "userid")), 0
    )
    exploded = posexplode(coalesce(parsed, array(lit(None)))).alias("place", "members")
    return (
        lines.where(~is_blank())
        .select("file_path", "line_no", exploded)
        .withColumn(
            "user_id",
            when(map_contains_key(members, "userId"), members["userId"]).otherwise(
                fallback_id
            ),
        )
        .withColumns(
            {
                "is_closing": members["page"] == "CloseAccount",
                "is_unparsable": members.isNull(),
            }
        )
        .drop("members")
    )


def _redact_lines(lines: pa.Array, places: pa.Array) -> pa.Array:
    """Redact a batch of lines, passed as bytes so that all other content is preserved even if it is not UTF-8."""
    pairs = zip(lines.to_pylist(), places.to_pylist())
    redacted = (
        line and _redact_line(line.decode("latin-1"), indices)
        for line, indices in pairs
    )
    return pa.array([text and text.encode("latin-1") for text in redacted], pa.binary())


def _redact_line(line: str, places: list[int]) -> str:
    chunks, cursor = [], 0
    for index, key, start, end in _iter_member_spans(line, max(places) + 1):
        if (
            index in places
            and key.lower() in _REDACTED_VALUES
            and line[start:end] != "null"
        ):
            chunks += [line[cursor:start], _REDACTED_VALUES[key.lower()]]
            cursor = end
    return "".join([*chunks, line[cursor:]])


def _iter_member_spans(
    line: str, num_objects: int
) -> Iterator[tuple[int, str, int, int]]:
    """Yield (object index, key, value start, value end) for each member of the line's first `num_objects` objects."""
    read_value, end = json.JSONDecoder().raw_decode, 0
    for index in range(num_objects):
        end = line.index("{", end) + 1
        while line[start := _JSON_SEPARATORS.match(line, end).end()] != "}":
            key, end = read_value(line, start)
            start = _JSON_SEPARATORS.match(line, end).end()
            _, end = read_value(line, start)
            yield index, key, start, end
