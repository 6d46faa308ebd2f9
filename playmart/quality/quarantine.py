"""Quarantine raw JSON lines that a load would silently parse as nulls."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_size,
    col,
    concat_ws,
    forall,
    from_json,
    inline,
    isnotnull,
    lit,
    nullif,
    when,
)

from playmart import schemas
from playmart.operators.concurrency import run_concurrently
from playmart.operators.rowsets import tagged_union, with_computed_once
from playmart.sources import json_feed
from playmart.sources.line_archive import filter_json_lines
from playmart.sources.tables import TableLayout, StoredTable

RECORD_LAYOUTS = {
    "catalog": TableLayout("catalog_records.parquet", schemas.CATALOG),
    "log": TableLayout("log_records.parquet", schemas.EVENT),
}
QUARANTINE = TableLayout(
    "quarantined_lines.parquet",
    {
        "source": "string",
        "file_path": "string",
        "line_no": "bigint",
        "reason": "string",
        "bad_fields": "string",
        "line_text": "string",
    },
)

_PARSER_OPTIONS = {**json_feed.PARSER_OPTIONS, "columnNameOfCorruptRecord": "_unread"}


def validate_lines(lines: DataFrame, schema: schemas.Columns) -> DataFrame:
    """Add a `reason` column explaining why parsing `line_text` with `schema` would produce nulls.

    The reason is `malformed` if the line is not an object or an array of objects, `mistyped` if the
    numeric fields listed in `bad_fields` don't parse as their declared types, and null for a valid line.

    A single fast parse validates nearly all lines. Only those that fail it are checked field by field.
    """
    numeric_fields = {
        key: schema[key] for key in sorted(schema) if schema[key] != "string"
    }
    fast_parse = from_json(
        "line_text",
        schemas.to_ddl({**numeric_fields, "_unread": "string"}),
        _PARSER_OPTIONS,
    )
    is_well_formed = forall(
        _parse_objects(dict.fromkeys(numeric_fields, "string")), isnotnull
    )
    mistyped_fields = concat_ws(
        ",",
        *(
            when(_has_type_mismatch(key, sql_type), key)
            for key, sql_type in numeric_fields.items()
        ),
    )
    bad_fields = when(fast_parse["_unread"].isNull(), "").when(
        is_well_formed, mistyped_fields
    )
    reason = when(col("bad_fields").isNull(), "malformed").when(
        col("bad_fields") != "", "mistyped"
    )
    validated = with_computed_once(lines, "bad_fields", bad_fields)
    return validated.withColumns(
        {"reason": reason, "bad_fields": nullif("bad_fields", lit(""))}
    )


def quarantine_lines(
    archives: Mapping[str, DataFrame], output_root: str, mode: str = "error"
) -> StoredTable:
    """Write valid records to the `RECORD_LAYOUTS` tables and invalid lines, unchanged, to the returned table.

    `archives` maps each feed to check (`catalog` or `log`) to its line archive.
    """
    spark = next(iter(archives.values())).sparkSession
    validated = {
        feed: validate_lines(filter_json_lines(lines), schemas.JSON_SCHEMAS[feed])
        for feed, lines in archives.items()
    }
    is_valid = col("reason").isNull()

    def write_valid_records(feed: str) -> None:
        records = (
            validated[feed]
            .where(is_valid)
            .select(inline(_parse_objects(schemas.JSON_SCHEMAS[feed])))
        )
        StoredTable(spark, output_root, RECORD_LAYOUTS[feed]).write(
            records.toDF(*RECORD_LAYOUTS[feed].columns), mode
        )

    quarantine = StoredTable(spark, output_root, QUARANTINE)
    write_invalid_lines = partial(
        quarantine.write, tagged_union(validated, "source").where(~is_valid), mode
    )
    run_concurrently(
        spark,
        write_invalid_lines,
        *(partial(write_valid_records, feed) for feed in validated),
    )
    return quarantine


def _parse_objects(schema: schemas.Columns) -> Column:
    """Parse the line's JSON object, or array of objects, into an array of structs with the given schema."""
    return from_json(
        "line_text", f"array<struct<{schemas.to_ddl(schema)}>>", _PARSER_OPTIONS
    )


def _has_type_mismatch(key: str, sql_type: str) -> Column:
    """Check whether `key` has fewer non-null values when parsed as `sql_type` than as a string."""
    typed_count, string_count = (
        array_size(array_compact(_parse_objects({key: dtype})[key]))
        for dtype in (sql_type, "string")
    )
    return ~typed_count.eqNullSafe(string_count)
