"""Exact k-nearest-neighbour search over artist locations, without a cross join.

Locations are mapped to 3D points on the unit sphere, so the poles and antimeridian need no special handling.
Buckets of a few dozen consecutive points on a Z-order curve give each point a search radius guaranteed to
contain enough neighbours. Candidates are then looked up in a grid whose cell width matches that radius, so
dense and sparse regions cost the same.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    ceil,
    col,
    collect_set,
    cos,
    explode,
    floor,
    getbit,
    least,
    lit,
    log2,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
)

from playmart.operators.joins import skew_join
from playmart.operators.numbering import number_rows
from playmart.operators.ranking import top_per_group
from playmart.sources.workspace import materialize, materialize_and_measure

EARTH_RADIUS_M = 6_371_000

_Z_ORDER_BITS = 21
_SORT_COLUMNS = ["metres", "other_artist_id"]


def nearby_artists(artists: DataFrame, num_neighbours: int = 10) -> DataFrame:
    """Return the nearest neighbours of each artist with coordinates, ranked by rounded `metres`, then by ID."""
    point = struct(
        (col("latitude") + 0.0).alias("latitude"),
        (col("longitude") + 0.0).alias("longitude"),
    )
    locations = materialize(
        artists.dropna(subset=["latitude", "longitude"]).select(
            "artist_id", point.alias("spot")
        )
    )
    # Rank per location, with one extra slot for the self-match. At most k artists per location can be in any top k.
    k = num_neighbours + 1
    candidates = top_per_group(locations, ["spot"], ["artist_id"], k).withColumn(
        "curve", _z_order_key("spot")
    )
    numbered = number_rows(candidates, ["curve", "spot", "artist_id"], "number")

    search_regions, metrics = materialize_and_measure(
        _compute_search_radii(numbered, k), widths=collect_set("width")
    )
    other_artists = numbered.select(
        col("artist_id").alias("other_artist_id"), col("spot").alias("other_spot")
    )
    grid_index = other_artists.withColumn(
        "width", explode(lit(metrics["widths"]).cast("array<double>"))
    )
    for axis, (coord, other_coord) in enumerate(
        zip(_to_cartesian("spot"), _to_cartesian("other_spot"))
    ):
        cell_bounds = (
            floor((coord + sign * col("radius")) / col("width")) for sign in (-1, 1)
        )
        search_regions = search_regions.withColumn(
            f"cell{axis}", explode(sequence(*cell_bounds))
        )
        grid_index = grid_index.withColumn(
            f"cell{axis}", floor(other_coord / col("width"))
        )

    pairs = skew_join(
        materialize(grid_index),
        materialize(search_regions),
        ["width", "cell0", "cell1", "cell2"],
    )
    top_k = materialize(
        top_per_group(
            pairs.select("spot", "other_artist_id", _haversine_metres()),
            ["spot"],
            _SORT_COLUMNS,
            k,
        )
    )
    neighbours = skew_join(locations, top_k, ["spot"], partners=k).where(
        col("artist_id") != col("other_artist_id")
    )
    nearest = top_per_group(neighbours, ["artist_id"], _SORT_COLUMNS, num_neighbours)
    return nearest.select("artist_id", "position", "other_artist_id", "metres")


def _compute_search_radii(numbered: DataFrame, k: int) -> DataFrame:
    """Return each `spot`'s grid cell `width` and a `radius` covering at least `k` artists (or all, if fewer exist)."""
    bucket_size = 4 * k
    # Merge the remainder into the last bucket so that no bucket is undersized.
    bucket_id = least(
        floor((col("number") - 1) / bucket_size),
        lit(max(numbered.count() // bucket_size - 1, 0)),
    )
    points = numbered.select(bucket_id.alias("stretch"), "spot")
    pairs = (
        points.distinct()
        .join(points.toDF("stretch", "other_spot"), "stretch")
        .select("stretch", "spot", _haversine_metres())
    )
    nearest = top_per_group(pairs, ["stretch", "spot"], ["metres"], k)
    distance_bounds = (
        nearest.groupBy("stretch", "spot")
        .agg(F.max("metres").alias("metres"))
        .groupBy("spot")
    )
    # Arc length is an upper bound on chord length; the extra metre allows for rounding.
    radii = distance_bounds.agg(
        ((F.min("metres") + 1) / EARTH_RADIUS_M).alias("radius")
    )
    return radii.withColumn("width", F.pow(lit(2.0), ceil(log2("radius"))))


def _to_cartesian(location_col: str) -> list[Column]:
    latitude = radians(f"{location_col}.latitude")
    longitude = radians(f"{location_col}.longitude")
    return [
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    ]


def _z_order_key(location_col: str) -> Column:
    """Compute the Z-order key by interleaving the x, y and z bits as octal digits, most significant first."""
    x, y, z = (
        floor((coord + 1) / 2 * ((1 << _Z_ORDER_BITS) - 1))
        for coord in _to_cartesian(location_col)
    )
    bit_positions = sequence(lit(_Z_ORDER_BITS - 1), lit(0))
    digits = transform(
        bit_positions,
        lambda pos: 4 * getbit(x, pos) + 2 * getbit(y, pos) + getbit(z, pos),
    )
    return aggregate(digits, lit(0).cast("long"), lambda acc, digit: 8 * acc + digit)


def _haversine_metres() -> Column:
    """Compute the haversine distance from `spot` to `other_spot`, rounded to the nearest metre."""

    def haversine(field: str) -> Column:
        return sin(radians(col(f"other_spot.{field}") - col(f"spot.{field}")) / 2) ** 2

    cos_lat_product = cos(radians("spot.latitude")) * cos(
        radians("other_spot.latitude")
    )
    half_chord = sqrt(
        least(
            haversine("latitude") + cos_lat_product * haversine("longitude"), lit(1.0)
        )
    )
    return floor(2 * EARTH_RADIUS_M * asin(half_chord) + 0.5).alias("metres")
