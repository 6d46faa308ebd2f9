"""Artist similarity based on shared listening sessions, using exact Jaccard similarity.

Generating all artist pairs is quadratic in session size, and a shared or automated account can have
a single session covering most of the catalog. Sessions are therefore split into two groups:

- Short sessions have a bounded number of artists, so all pairs are generated.
- In long sessions, artists are paired only with candidates. Order the long sessions from largest to
  smallest, and define an artist's prefix as the sessions it has appeared in so far. Among artists with
  the same prefix, those with the fewest total sessions have the highest similarity to any other artist
  over that prefix, so they become the candidates. The rest can reach a top-k list only through a later
  long session or a short session, and their pairs are generated there.

Long-session co-occurrences with candidates are counted per tile, and each tile is pruned to its top-k
within the task, so the full set of pairs is never materialized. Long-session counts for the remaining
pairs are then computed with lookup joins. Every session is fully counted, so the result matches a
brute-force all-pairs comparison.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    log2,
    pmod,
    struct,
    xxhash64,
)

from playmart.functions.values import all_not_null
from playmart.operators.joins import add_lookups, skew_join
from playmart.operators.ranking import top_per_group
from playmart.operators.tiles import top_jaccard
from playmart.operators.windows import running_sum, with_running
from playmart.plans.events import SESSION_KEY
from playmart.sources.workspace import materialize, materialize_and_measure

_PAIR_COLUMNS = ["artist", "other_artist"]
# Sessions of similar size are hashed into this many buckets to bound an artist's rows per task.
_TURNS_PER_SIZE = 1024


def similar_artists(
    plays: DataFrame, top_k: int = 10, min_shared: int = 2, short_session: int = 128
) -> DataFrame:
    """Return each artist's `top_k` most similar artists among those sharing at least `min_shared` sessions.

    `similarity` is the number of sessions with both artists divided by the number with either.
    `short_session` is the maximum number of artists in a short session; it only affects performance.
    """
    session_artists = materialize(
        plays.where(all_not_null("artist", "sessionid"))
        .select(*SESSION_KEY, "artist")
        .distinct()
    )
    session_counts = materialize(
        session_artists.groupBy("artist").agg(count("*").alias("sessions"))
    )
    sessions = session_artists.groupBy(*SESSION_KEY).agg(count("*").alias("artists"))
    long_sessions, metrics = materialize_and_measure(
        sessions.where(col("artists") > short_session), long=count("*")
    )
    if metrics["long"]:
        long_session_artists = materialize(
            skew_join(session_artists, long_sessions, SESSION_KEY)
        )
        short_pairs = _short_session_cooccurrences(
            skew_join(session_artists, long_sessions, SESSION_KEY, "left_anti")
        )
        long_pairs = _top_pairs_by_long_sessions(
            long_session_artists, session_counts, top_k, min_shared
        )
        pairs = _add_long_session_counts(
            materialize(_add_shared_session_counts(short_pairs, long_pairs, 0)),
            long_session_artists,
        )
    else:
        pairs = _short_session_cooccurrences(session_artists)

    shared = col("shared_sessions")
    scored = add_lookups(
        materialize(pairs.where(shared >= min_shared)),
        (session_counts, ["artist"]),
        (session_counts.toDF("other_artist", "other_sessions"), ["other_artist"]),
    ).withColumn(
        "similarity", shared / (col("sessions") + col("other_sessions") - shared)
    )
    top_pairs = top_per_group(
        scored, ["artist"], [desc("similarity"), "other_artist"], top_k
    )
    return top_pairs.select(
        "artist", "position", "other_artist", "shared_sessions", "similarity"
    )


def top_artists_per_session(
    session_artists: DataFrame, session_counts: DataFrame, top_k: int
) -> DataFrame:
    """Return the candidate artists for each long session, as `other_artist`.

    `session_artists` includes the `artists` count per session; `session_counts` has the `sessions` count per artist.
    """
    bucket = pmod(
        xxhash64(*SESSION_KEY), lit(_TURNS_PER_SIZE)
    ) - _TURNS_PER_SIZE * floor(log2("artists"))
    # Two running sums of hashes identify a prefix without collecting its sessions.
    prefix_hashes = {
        salt: running_sum(xxhash64(lit(salt), *SESSION_KEY).cast("decimal(19, 0)"))
        for salt in ("low", "high")
    }
    prefixes = with_running(
        session_artists.withColumn("turn", bucket),
        ["artist"],
        ["turn", *SESSION_KEY],
        col("turn"),
        **prefix_hashes,
    )
    with_counts = skew_join(materialize(prefixes), session_counts, ["artist"])
    # Keep one extra candidate, since an artist may be among its own candidates.
    candidates = top_per_group(
        with_counts, [*SESSION_KEY, *prefix_hashes], ["sessions", "artist"], top_k + 1
    )
    return materialize(
        candidates.select(*SESSION_KEY, col("artist").alias("other_artist"))
    )


def _short_session_cooccurrences(session_artists: DataFrame) -> DataFrame:
    return (
        session_artists.groupBy(*SESSION_KEY)
        .agg(collect_list("artist").alias("artists"))
        .withColumn("artist", explode("artists"))
        .select("artist", explode("artists").alias("other_artist"))
        .where(col("artist") != col("other_artist"))
        .groupBy(*_PAIR_COLUMNS)
        .agg(count("*").alias("shared_sessions"))
    )


def _top_pairs_by_long_sessions(
    session_artists: DataFrame, session_counts: DataFrame, top_k: int, min_shared: int
) -> DataFrame:
    """Return each artist's top-k pairs by long-session overlap. Other pairs can outrank these only via short sessions."""
    candidates = (
        top_artists_per_session(session_artists, session_counts, top_k)
        .select(col("other_artist").alias("artist"))
        .distinct()
    )
    eligible = (
        session_artists.groupBy("artist")
        .count()
        .where(col("count") >= min_shared)
        .join(session_counts, "artist")
    )
    flagged = eligible.join(candidates.withColumn("leads", lit(True)), "artist", "left")
    items = flagged.select("artist", "sessions", isnotnull("leads")).toDF(
        "item", "total", "is_candidate"
    )
    memberships = session_artists.select(
        struct(*SESSION_KEY).alias("basket"), col("artist").alias("item")
    )
    return top_jaccard(memberships, items, top_k, min_shared).toDF(*_PAIR_COLUMNS)


def _add_long_session_counts(pairs: DataFrame, session_artists: DataFrame) -> DataFrame:
    """Add each pair's shared long sessions by semi-joining the less frequent artist's sessions to the other's."""
    counts = materialize(session_artists.groupBy("artist").count())
    with_counts = add_lookups(
        pairs, *((counts.toDF(side, f"{side}_count"), [side]) for side in _PAIR_COLUMNS)
    ).dropna()
    sides = [
        struct(col(f"{side}_count").alias("count"), col(side).alias("name"))
        for side in _PAIR_COLUMNS
    ]
    ordered = with_counts.select(
        *_PAIR_COLUMNS,
        least(*sides)["name"].alias("rarer"),
        greatest(*sides)["name"].alias("other"),
    )
    probe_rows = skew_join(
        ordered,
        session_artists.select(*SESSION_KEY, col("artist").alias("rarer")),
        ["rarer"],
        hot_lookup=True,
    )
    cooccurrences = probe_rows.join(
        session_artists.select(*SESSION_KEY, col("artist").alias("other")),
        [*SESSION_KEY, "other"],
        "semi",
    )
    return _add_shared_session_counts(pairs, cooccurrences, 1)


def _add_shared_session_counts(
    pairs: DataFrame, cooccurrences: DataFrame, sessions_per_row: int
) -> DataFrame:
    increments = cooccurrences.select(
        *_PAIR_COLUMNS, lit(sessions_per_row).alias("shared_sessions")
    )
    return (
        pairs.unionByName(increments)
        .groupBy(*_PAIR_COLUMNS)
        .agg(F.sum("shared_sessions").alias("shared_sessions"))
    )
