"""Join verdicts computed on document fingerprints back to the source documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit, struct, xxhash64

from playmart.llm.tasks import MEGABYTE
from playmart.sources.workspace import materialize_and_measure

MAX_BROADCAST_BYTES = 32 * MEGABYTE
_BYTES_PER_ROW = 128


def row_key() -> Column:
    """Build a join key that tolerates null or duplicate `doc_id`s. Rows with the same id and text share a key."""
    return struct("doc_id", xxhash64("text").alias("text_hash")).alias("row_key")


def with_verdicts(
    documents: DataFrame,
    verdicts: DataFrame,
    extra_bytes: Column | int = 0,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Wrap each row of `documents` in a `document` struct and left join `verdicts` on `row_key`.

    The verdicts are materialized first to estimate their size, including `extra_bytes` per row. If small
    enough, they are broadcast to avoid shuffling the text. Otherwise both sides are shuffled on the join key.
    """
    verdicts_df, metrics = materialize_and_measure(
        verdicts, size=F.sum(lit(_BYTES_PER_ROW) + extra_bytes)
    )
    if (metrics["size"] or 0) <= max_broadcast_bytes:
        verdicts_df = broadcast(verdicts_df)
    return documents.select(struct("*").alias("document"), row_key()).join(
        verdicts_df, "row_key", "left"
    )
