"""Schema drift detection: profile the raw JSON keys and types for comparison with the declared schemas."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    create_map,
    explode,
    forall,
    isnotnull,
    lit,
    schema_of_variant,
    substring,
    transform,
    try_parse_json,
)

from playmart import schemas
from playmart.operators.rowsets import tagged_union, with_computed_once
from playmart.sources.line_archive import filter_json_lines

# Maps the first two letters of a Spark variant type name to its JSON type. All other types are numbers.
_JSON_TYPES = {
    "ST": "string",
    "BO": "boolean",
    "VO": "null",
    "OB": "object",
    "AR": "array",
}


def profile_json_keys(archives: Mapping[str, DataFrame]) -> DataFrame:
    """Count `objects` per `source`, top-level key and JSON type, with the first file containing each
    combination and whether the key is `declared` in the schema.

    `archives` maps each feed to check (`catalog` or `log`) to its line archive.
    """
    summaries = {
        feed: _summarize_keys(filter_json_lines(lines), schemas.JSON_SCHEMAS[feed])
        for feed, lines in archives.items()
    }
    return tagged_union(summaries, "source")


def _summarize_keys(lines: DataFrame, schema: schemas.Columns) -> DataFrame:
    # Count per file first so the large step stays a hash aggregation; min() on a string requires a sort.
    return (
        _parse_objects(lines)
        .select("file_path", explode("object").alias("json_key", "value"))
        .groupBy("json_key", _json_type(col("value")).alias("json_type"), "file_path")
        .count()
        .groupBy("json_key", "json_type")
        .agg(F.sum("count").alias("objects"), F.min("file_path").alias("first_path"))
        .withColumn("declared", col("json_key").isin(*schema))
    )


def _parse_objects(lines: DataFrame) -> DataFrame:
    """Parse each JSON `object` into a map of key to variant, skipping lines that contain anything but objects."""
    parsed = with_computed_once(lines, "document", try_parse_json("line_text"))
    items = coalesce(col("document").try_cast("array<variant>"), array("document"))
    maps = transform(items, lambda item: item.try_cast("map<string, variant>"))
    well_formed = with_computed_once(parsed, "objects", maps).where(
        forall("objects", isnotnull)
    )
    return well_formed.select("file_path", explode("objects").alias("object"))


def _json_type(value: Column) -> Column:
    type_by_prefix = create_map(
        *(lit(text) for pair in _JSON_TYPES.items() for text in pair)
    )
    prefix = substring(coalesce(schema_of_variant(value), lit("VOID")), 1, 2)
    return coalesce(type_by_prefix[prefix], lit("number"))
