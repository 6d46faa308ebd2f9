"""Entry points that run the record linkage jobs on a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.matching import artists, misses, typos
from playmart.plans.landed import read_landed_catalog, read_landed_plays


def unmatched_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """List recordings dropped by the exact catalog join, with the likely cause and play and listener counts."""
    return misses.diagnose_unmatched_recordings(
        read_landed_plays(spark, data_dir), read_landed_catalog(spark, data_dir)
    )


def relaxed_song_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match plays that differ from the catalog only by case, whitespace, Unicode form or a rounded length."""
    return misses.find_relaxed_matches(
        read_landed_plays(spark, data_dir), read_landed_catalog(spark, data_dir)
    )


def fuzzy_title_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a catalog song for each misspelled title, within an edit distance of two."""
    return typos.suggest_titles(
        read_landed_plays(spark, data_dir), read_landed_catalog(spark, data_dir)
    )


def artist_master_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consolidate conflicting artist rows into one record per artist id, using the most frequent values."""
    return artists.build_master_records(read_landed_catalog(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group artist ids that are transitively linked by shared names and so likely refer to the same artist."""
    return artists.build_identity_groups(read_landed_catalog(spark, data_dir))
