"""Discovery queries that run on a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from playmart.discovery import nearby, similarity
from playmart.matching.artists import build_master_records
from playmart.plans.landed import read_landed_catalog, read_landed_plays


def similar_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's ten most similar artists by co-occurrence in listening sessions."""
    return similarity.similar_artists(read_landed_plays(spark, data_dir))


def nearby_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each artist's ten geographically nearest artists for local recommendations."""
    return nearby.nearby_artists(
        build_master_records(read_landed_catalog(spark, data_dir))
    )
