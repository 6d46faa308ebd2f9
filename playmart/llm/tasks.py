"""Run vectorized Python functions in Spark tasks on size-bounded blocks of text."""

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit

from playmart.llm.arrays import batch_slices
from playmart.sources.task_side import ship_package

MEGABYTE = 1 << 20
_BLOCK_BYTES = MEGABYTE // 2


def text_or_empty(text: str | Column = "text") -> Column:
    return coalesce(text, lit(""))


def map_texts(
    func: Callable[[pa.StringArray], pa.Array],
    return_type: str,
    text: str | Column = "text",
    block_bytes: int = _BLOCK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to blocks of about `block_bytes`, returning one value per text.

    Texts are never split, so task memory scales with the larger of the block size and the longest text. Nulls
    are passed as empty strings, and invalid UTF-8 bytes are replaced with U+FFFD.
    """
    ship_package(SparkSession.active())

    @arrow_udf(return_type)
    def map_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(func, iter_text_blocks(texts, block_bytes))
            # Workers are reused across tasks, and Arrow's pool would retain freed memory that NumPy needs in the next.
            pa.default_memory_pool().release_unused()

    return map_blocks(text_or_empty(text))


def iter_text_blocks(
    texts: pa.StringArray, block_bytes: int = _BLOCK_BYTES
) -> Iterator[pa.StringArray]:
    for block in batch_slices(pc.binary_length(texts).to_numpy(), block_bytes):
        yield _ensure_valid_utf8(texts[block])


def _ensure_valid_utf8(texts: pa.StringArray) -> pa.StringArray:
    """Replace invalid UTF-8 with U+FFFD, since Spark passes file bytes through without validation."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [
                raw.decode(errors="replace")
                for raw in texts.cast(pa.binary()).to_pylist()
            ],
            pa.string(),
        )
    return texts
