"""Exact token counting, with a fast path that skips merges for pre-tokens known to encode as one token.

Vocabulary membership alone is not sufficient: lower-rank merges may split a string so that its own merge
never applies. Each vocabulary string is therefore encoded once, before any document is read, and only
those that produce a single token use the fast path. No shuffle is required.
"""

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length

from playmart.llm.arrays import lengths_to_offsets
from playmart.llm.bpe.codec import BLOCK_BYTES
from playmart.llm.bpe.pair_index import merge
from playmart.llm.bpe.pretokens import pre_tokenize
from playmart.llm.bpe.vocabulary import Vocabulary
from playmart.llm.tasks import map_texts, text_or_empty


class TokenCounter:
    """Counts tokens, skipping merges for `whole_tokens`: special tokens and strings verified to encode as one token."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        token_bytes = vocabulary.token_bytes
        single_tokens = token_bytes.filter(
            pc.equal(merge(token_bytes, vocabulary).value_lengths(), 1)
        )
        self.whole_tokens = pa.concat_arrays(
            [single_tokens, pa.array(list(vocabulary.special_ids), pa.binary())]
        )

    def count(self, texts: pa.StringArray) -> pa.Int64Array:
        pre_tokens, doc_offsets = pre_tokenize(texts, self._vocabulary.special_ids)
        needs_merging = ~pc.is_in(pre_tokens.dictionary, self.whole_tokens).to_numpy(
            zero_copy_only=False
        )
        token_counts = np.ones(len(needs_merging), np.int32)
        token_counts[needs_merging] = merge(
            pre_tokens.dictionary.filter(needs_merging), self._vocabulary
        ).value_lengths()
        return pa.array(
            np.diff(
                lengths_to_offsets(token_counts[pre_tokens.indices.to_numpy()])[
                    doc_offsets
                ]
            )
        )


@lru_cache(maxsize=4)
def token_counter(tokenizer_path: str) -> TokenCounter:
    """Return a `TokenCounter`, cached per process because verifying the vocabulary takes a few seconds."""
    return TokenCounter(Vocabulary(tokenizer_path))


def count_tokens(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return `doc_id`, `n_bytes` (UTF-8) and `n_tokens` for the full text of every input row.

    No special tokens are added, but any that appear in the text count as one token each. Null or empty
    text has zero bytes and zero tokens. Null and duplicate document ids pass through.
    """
    counter = documents.sparkSession.sparkContext.broadcast(
        token_counter(tokenizer_path)
    )
    return documents.select(
        "doc_id",
        octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        map_texts(
            lambda texts: counter.value.count(texts), "long", block_bytes=BLOCK_BYTES
        ).alias("n_tokens"),
    )
