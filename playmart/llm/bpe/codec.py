"""Encode text to token ids and decode it, exactly matching the `tokenizers` library. No shuffle is required.

Each partition is encoded in blocks. BPE merges are applied to all distinct pre-tokens of a block at once
using a pair occurrence index (`pair_index`), and the resulting ids are copied to each occurrence.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from playmart.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    from_list_array,
    lengths_to_offsets,
    batch_slices,
)
from playmart.llm.bpe.pair_index import merge
from playmart.llm.bpe.pretokens import pre_tokenize
from playmart.llm.bpe.vocabulary import Vocabulary
from playmart.llm.tasks import MEGABYTE, map_texts
from playmart.sources.task_side import ship_package

# Each active merge rank costs a few array operations per block, so blocks are as large as a small executor allows.
BLOCK_BYTES = 3 * MEGABYTE
_BLOCK_TOKENS = 1 << 20


def encode(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each document's full text, returning `doc_id` and `token_ids` for every input row.

    No special tokens are added, but any that appear in the text are encoded as their ids. Null or empty
    text produces no tokens. Null and duplicate document ids pass through.
    """
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        Vocabulary(tokenizer_path)
    )
    token_ids = map_texts(
        lambda texts: encode_block(texts, vocabulary.value),
        "array<int>",
        block_bytes=BLOCK_BYTES,
    )
    return documents.select("doc_id", token_ids.alias("token_ids"))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode `token_ids`, including special tokens, returning `doc_id` and `text` for every input row.

    A null list decodes to an empty string, null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    ship_package(encoded.sparkSession)
    vocabulary = encoded.sparkSession.sparkContext.broadcast(Vocabulary(tokenizer_path))

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for token_ids in batches:
            for block in batch_slices(_lengths(token_ids), _BLOCK_TOKENS):
                yield decode_block(token_ids[block], vocabulary.value)

    return encoded.select("doc_id", decode_batches("token_ids").alias("text"))


def round_trip(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Like `encode`, but also return the text `decoded` in the same task, to verify that encoding is lossless."""
    vocabulary = documents.sparkSession.sparkContext.broadcast(
        Vocabulary(tokenizer_path)
    )

    def encode_and_decode(texts: pa.StringArray) -> pa.StructArray:
        token_ids = encode_block(texts, vocabulary.value)
        return pa.StructArray.from_arrays(
            [token_ids, decode_block(token_ids, vocabulary.value)],
            ["token_ids", "decoded"],
        )

    result = map_texts(
        encode_and_decode,
        "token_ids array<int>, decoded string",
        block_bytes=BLOCK_BYTES,
    )
    return documents.select("doc_id", result.alias("both")).select("doc_id", "both.*")


def encode_block(texts: pa.StringArray, vocabulary: Vocabulary) -> pa.ListArray:
    pre_tokens, doc_offsets = pre_tokenize(texts, vocabulary.special_ids)
    special_ids = pa.array(
        [[token_id] for token_id in vocabulary.special_ids.values()],
        pa.list_(pa.int32()),
    )
    special_indices = pc.index_in(
        pre_tokens.dictionary, pa.array(list(vocabulary.special_ids), pa.binary())
    )
    encoded_dictionary = pc.coalesce(
        special_ids.take(special_indices), merge(pre_tokens.dictionary, vocabulary)
    )
    flat_ids, offsets = from_list_array(encoded_dictionary.take(pre_tokens.indices))
    return to_list_array(flat_ids, offsets[doc_offsets])


def decode_block(token_ids: pa.ListArray, vocabulary: Vocabulary) -> pa.StringArray:
    flat_ids = token_ids.flatten().fill_null(-1).to_numpy()
    is_valid = (flat_ids >= 0) & (flat_ids < len(vocabulary.token_bytes))
    data, offsets = from_binary_array(
        vocabulary.token_bytes.take(pa.array(flat_ids, mask=~is_valid)).fill_null(b"")
    )
    text_bytes = to_binary_array(data, offsets[lengths_to_offsets(_lengths(token_ids))])
    return pa.array(
        [raw.decode(errors="replace") for raw in text_bytes.to_pylist()], pa.string()
    )


def _lengths(lists: pa.ListArray) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy()
