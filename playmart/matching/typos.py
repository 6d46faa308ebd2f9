"""Fuzzy matching of misspelled titles to catalog songs by edit distance.

Comparing each misspelling with every title of its artist would be quadratic for a prolific artist, so
candidate pairs come from two equi-joins on blocking keys, neither of which produces false negatives:

- Segment signatures: for at most k edits, each catalog title is split into k + 1 segments. Any string within
  k edits contains one of them intact near its original offset (Li, Deng, Wang and Feng, "Pass-Join", VLDB 2012).
- Deletion signatures: titles such as "Episode 1" to "Episode 90000" share a segment, as do their misspellings.
  Such oversized blocks are joined on deletion variants instead, since two strings within k edits become
  equal after deleting at most k characters from each. Titles that yield the same variant from the same
  deletion positions are equidistant through that variant, so only the first in tie-break order is kept.

In both cases, the number of candidates per string is bounded by its length, not by the size of the catalog.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    col,
    count,
    explode,
    factorial,
    floor,
    length,
    levenshtein,
    lit,
    lower,
    overlay,
    sequence,
    substr,
    transform,
    xxhash64,
)

from playmart.functions.values import all_not_null
from playmart.operators.joins import skew_join
from playmart.operators.ranking import first_per_group
from playmart.operators.rowsets import project, spread
from playmart.plans.catalog_match import CATALOG_COLUMN_MAP
from playmart.sources.workspace import materialize, materialize_and_measure

_SONG_KEY = ["artist", "song"]
_BLOCKING_KEY = ["artist", "signature"]


def suggest_titles(
    plays: DataFrame, catalog: DataFrame, max_edits: int = 2
) -> DataFrame:
    """For each played title missing from its artist's catalog, return that artist's closest title within
    `max_edits`, ignoring case. Ties go to the smallest `song_id`, then title.
    """
    play_counts = (
        plays.where(all_not_null("artist"))
        .groupBy(*_SONG_KEY)
        .agg(count("*").alias("plays"))
    )
    unmatched = materialize(
        play_counts.join(
            project(catalog, _SONG_KEY, CATALOG_COLUMN_MAP).distinct(),
            _SONG_KEY,
            "left_anti",
        )
    )
    titles = materialize(
        catalog.where(all_not_null("artist_name", "title", "song_id"))
        .groupBy(col("artist_name").alias("artist"), "title")
        .agg(F.min("song_id").alias("song_id"))
        .select("artist", "song_id", "title")
    )
    distance = levenshtein(lower("song"), lower("title"), max_edits)
    matches = (
        generate_candidate_pairs(unmatched, titles, max_edits)
        .withColumn("distance", distance)
        .where(col("distance") >= 0)
    )
    best_matches = first_per_group(matches, _SONG_KEY, ["distance", "song_id", "title"])
    return best_matches.select(*_SONG_KEY, "song_id", "title", "distance", "plays")


def generate_candidate_pairs(
    songs: DataFrame, titles: DataFrame, max_edits: int
) -> DataFrame:
    """Return candidate (`song`, `title`) pairs per `artist`, including each song's closest title within `max_edits`.

    Ties between equidistant titles are broken by ordering on all columns of `titles`.
    """
    title_probes = [(0, segment, 0) for segment in range(max_edits + 1)]
    song_segments = _with_segment_signatures(
        songs, "song", _segment_probes(max_edits), max_edits
    )
    title_segments = _with_segment_signatures(titles, "title", title_probes, max_edits)
    oversized_blocks, stats = materialize_and_measure(
        _find_oversized_blocks(song_segments, title_segments, max_edits),
        crowds=count("*"),
    )
    if not stats["crowds"]:
        return skew_join(song_segments, title_segments, _BLOCKING_KEY, hot_lookup=True)

    def generate_variants(segments: DataFrame, column: str) -> DataFrame:
        block_members = (
            skew_join(segments, oversized_blocks, _BLOCKING_KEY, "left_semi")
            .drop("signature")
            .distinct()
        )
        return _with_deletion_signatures(block_members, column, max_edits)

    segment_pairs = skew_join(
        skew_join(song_segments, oversized_blocks, _BLOCKING_KEY, "left_anti"),
        title_segments,
        _BLOCKING_KEY,
        hot_lookup=True,
    )
    title_variants = first_per_group(
        generate_variants(title_segments, "title"),
        [*_BLOCKING_KEY, "deletions"],
        titles.columns,
    )
    # Spark's size estimates ignore the number of deletion variants per string, so materialize both sides first.
    join_sides = (
        materialize(side.drop("deletions").distinct())
        for side in (generate_variants(song_segments, "song"), title_variants)
    )
    return segment_pairs.unionByName(skew_join(*join_sides, _BLOCKING_KEY))


def _find_oversized_blocks(
    song_segments: DataFrame, title_segments: DataFrame, max_edits: int
) -> DataFrame:
    """Return the blocking keys whose row count on both sides exceeds the estimated deletion variants per string."""
    estimated_variants = F.pow(
        F.max(length("title")) + max_edits, max_edits
    ) / factorial(lit(max_edits))
    large_title_blocks = (
        title_segments.groupBy(*_BLOCKING_KEY)
        .agg(count("*").alias("titles"), estimated_variants.alias("remainders"))
        .where(col("titles") > col("remainders"))
    )
    song_counts = song_segments.groupBy(*_BLOCKING_KEY).agg(count("*").alias("songs"))
    return (
        large_title_blocks.join(song_counts, _BLOCKING_KEY)
        .where(col("songs") > col("remainders"))
        .select(*_BLOCKING_KEY)
    )


def _segment_probes(max_edits: int) -> list[tuple[int, int, int]]:
    """Return the (length_diff, segment, shift) probes: a misspelling `length_diff` characters longer than a
    title may contain that title's segment `shift` positions to the right.

    At least one intact segment has no more edits on each side than there are segments on that side.
    """
    return [
        (length_diff, segment, shift)
        for length_diff in range(-max_edits, max_edits + 1)
        for segment in range(max_edits + 1)
        for shift in range(-segment, segment + 1)
        if abs(length_diff - shift) <= max_edits - segment
    ]


def _with_segment_signatures(
    df: DataFrame, column: str, probes: list[tuple[int, int, int]], max_edits: int
) -> DataFrame:
    """Explode to one row per distinct probe `signature`, a hash of the title length, segment index and segment text."""

    def hash_segment(probe: Column) -> Column:
        length_diff = probe[0]
        segment = probe[1]
        shift = probe[2]
        title_length = length("lowered") - length_diff
        start, end = (
            floor(title_length * boundary / (max_edits + 1))
            for boundary in (segment, segment + 1)
        )
        return xxhash64(
            title_length, segment, substr("lowered", start + shift + 1, end - start)
        )

    signatures = transform(lit([list(probe) for probe in probes]), hash_segment)
    lowercased = df.withColumn("lowered", lower(column))
    return lowercased.withColumn("signature", explode(array_distinct(signatures))).drop(
        "lowered"
    )


def _with_deletion_signatures(df: DataFrame, column: str, max_edits: int) -> DataFrame:
    """Explode to one row per combination of up to `max_edits` `deletions`, with the variant's hash as `signature`."""
    # Deletions are applied left to right; a position just past the end of the string is a no-op.
    variants = spread(df).withColumns({"rest": lower(column), "place": lit(1)})
    variants = variants.withColumn("deletions", array(length("rest")))
    for _ in range(max_edits):
        variants = variants.withColumn(
            "place", explode(sequence("place", length("rest") + 1))
        )
        after_deletion = overlay("rest", lit(""), "place", 1)
        variants = variants.withColumns(
            {
                "rest": after_deletion,
                "deletions": array_append("deletions", col("place")),
            }
        )
    return variants.select(
        *df.columns, "deletions", xxhash64("rest").alias("signature")
    )
