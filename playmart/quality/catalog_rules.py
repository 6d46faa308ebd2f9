"""Validation rules that flag catalog records that are incomplete, invalid or would cause join fan-out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    explode,
    when,
)

from playmart import schemas
from playmart.functions.values import is_non_empty, is_finite, is_valid_coordinate
from playmart.operators.joins import skew_join
from playmart.operators.rowsets import tagged_union
from playmart.plans import star
from playmart.plans.catalog_match import RECORDING_KEY, select_recordings


def find_catalog_violations(catalog: DataFrame) -> DataFrame:
    """Count `bad_rows`, including duplicates, per `rule` and `song_id`.

    In addition to the row-level rules, `id_conflict` flags an ID with conflicting attributes, and
    `ambiguous_match` flags a recording listed under multiple IDs.
    """
    records = catalog.groupBy(*schemas.CATALOG).agg(count("*").alias("copies"))
    violated_rules = array_compact(
        array(
            *(when(is_violated, rule) for rule, is_violated in _record_rules().items())
        )
    )
    cross_record_violations = {
        "id_conflict": _find_conflicting_ids(catalog),
        "ambiguous_match": _find_ambiguous_recordings(catalog),
    }
    return (
        records.select(explode(violated_rules).alias("rule"), "song_id", "copies")
        .unionByName(tagged_union(cross_record_violations, "rule"))
        .groupBy("rule", "song_id")
        .agg(F.sum("copies").alias("bad_rows"))
    )


def _record_rules() -> dict[str, Column]:
    has_keys = (
        is_non_empty("song_id")
        & is_non_empty("artist_id")
        & is_non_empty("title")
        & is_non_empty("artist_name")
    )
    has_coordinate = coalesce("artist_latitude", "artist_longitude").isNotNull()
    return {
        "missing_key": ~has_keys,
        "bad_duration": ~(is_finite("duration") & (col("duration") > 0)),
        "bad_year": (col("year") != 0) & ~col("year").between(1900, 2100),
        "bad_position": has_coordinate
        & ~is_valid_coordinate("artist_latitude", "artist_longitude"),
        "repeated_row": col("copies") > 1,
    }


def _find_conflicting_ids(catalog: DataFrame) -> DataFrame:
    song_variants = (
        catalog.where(col("song_id").isNotNull()).groupBy(*star.SONGS.columns).count()
    )
    counts_by_id = song_variants.groupBy("song_id").agg(
        count("*").alias("descriptions"), F.sum("count").alias("copies")
    )
    return counts_by_id.where(col("descriptions") > 1).select("song_id", "copies")


def _find_ambiguous_recordings(catalog: DataFrame) -> DataFrame:
    recording_counts = (
        select_recordings(catalog, "song_id")
        .groupBy(*RECORDING_KEY, "song_id")
        .agg(count("*").alias("copies"))
    )
    ambiguous_keys = (
        recording_counts.groupBy(*RECORDING_KEY)
        .agg(count("song_id").alias("ids"))
        .where(col("ids") > 1)
    )
    return skew_join(
        recording_counts, ambiguous_keys, RECORDING_KEY, "left_semi"
    ).select("song_id", "copies")
