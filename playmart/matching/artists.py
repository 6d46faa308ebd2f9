"""Artist entity resolution: one master record per artist id, and groups of ids that refer to the same artist."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    lower,
    nullif,
    struct,
    trim,
    when,
)

from playmart import schemas
from playmart.functions.values import is_non_empty, is_valid_coordinate
from playmart.operators.components import connected_components
from playmart.operators.joins import skew_join
from playmart.sources.workspace import materialize


def build_master_records(catalog: DataFrame) -> DataFrame:
    """Return one record per artist id with its most frequent name, location and coordinates.

    Duplicate records count once, empty and invalid values are ignored, and ties go to the smallest value.
    """
    coordinates = struct(
        col("artist_latitude").alias("latitude"),
        col("artist_longitude").alias("longitude"),
    )
    records = (
        catalog.where(is_non_empty("artist_id")).select(*schemas.CATALOG).distinct()
    )
    cleaned = records.select(
        "artist_id",
        "song_id",
        nullif("artist_name", lit("")).alias("name"),
        nullif("artist_location", lit("")).alias("location"),
        when(
            is_valid_coordinate("artist_latitude", "artist_longitude"), coordinates
        ).alias("position"),
    )
    columns = ["song_id", "name", "location", "position"]
    # Each grouping set populates only one of these columns, so each aggregate below sees only its own set's rows.
    value_counts = cleaned.groupingSets(
        [["artist_id", column] for column in columns], "artist_id", *columns
    ).count()

    def most_frequent(column: str) -> Column:
        return F.min(when(col(column).isNotNull(), struct(-col("count"), column)))[
            column
        ].alias(column)

    master_records = value_counts.groupBy("artist_id").agg(
        most_frequent("name"),
        most_frequent("location"),
        most_frequent("position"),
        count("name").alias("name_variants"),
        count("song_id").alias("songs"),
    )
    return master_records.select(
        "artist_id", "name", "location", "position.*", "name_variants", "songs"
    )


def build_identity_groups(catalog: DataFrame) -> DataFrame:
    """Group artist ids that are transitively linked by shared names, ignoring case and surrounding spaces.

    `group_id` is the smallest id in the group; `group_ids` and `group_names` count its distinct ids and names.
    """
    normalized_name = nullif(trim(lower("artist_name")), lit("")).alias("name")
    artist_names = materialize(
        catalog.where(is_non_empty("artist_id"))
        .select("artist_id", normalized_name)
        .distinct()
    )
    named_artists = artist_names.dropna()
    # Linking each id to the smallest id with the same name gives the same components as linking every pair.
    min_id_per_name = named_artists.groupBy("name").agg(
        F.min("artist_id").alias("target")
    )
    edges = skew_join(named_artists, min_id_per_name, ["name"]).select(
        col("artist_id").alias("source"), "target"
    )
    groups = connected_components(edges).toDF("artist_id", "group_id")
    members = skew_join(artist_names, groups, ["artist_id"], "left")
    members = members.withColumn("group_id", coalesce("group_id", "artist_id"))
    group_sizes = members.groupBy("group_id").agg(
        count_distinct("artist_id").alias("group_ids"),
        count_distinct("name").alias("group_names"),
    )
    id_mapping = members.select("artist_id", "group_id").distinct()
    return skew_join(id_mapping, group_sizes, ["group_id"]).select(
        "artist_id", "group_id", "group_ids", "group_names"
    )
