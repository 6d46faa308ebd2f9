"""A byte-level BPE vocabulary, loaded from a `tokenizers` JSON file."""

import json
from pathlib import Path

import numpy as np
import pyarrow as pa

NO_RANK = -1


class Vocabulary:
    """Token bytes by id, and merges in rank order. Uses a few megabytes regardless of corpus size.

    Any configuration other than plain byte-level BPE is rejected, to avoid producing a different encoding.
    Truncation and padding settings are ignored.
    """

    def __init__(self, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _validate_byte_level_bpe(config)
        ids = config["model"]["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in config["model"]["merges"]
        )
        alphabet = _byte_alphabet()

        self.special_ids: dict[str, int] = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self.byte_ids = np.array([ids[character] for character in alphabet], np.int32)
        # One row per rank: (left id, right id, merged id).
        self.merges = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        self.token_bytes = _token_bytes(ids, alphabet, self.special_ids)
        _validate_merge_order(self.merges, len(self.token_bytes))

        keys = _pair_keys(self.merges[:, 0], self.merges[:, 1])
        sort_order = np.argsort(keys)
        self._keys = np.append(keys[sort_order], np.iinfo(np.int64).max)
        self._ranks = np.append(sort_order, NO_RANK).astype(np.int32)

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or `NO_RANK` if the pair has no merge."""
        keys = _pair_keys(left, right)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], NO_RANK)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32) + right


def _byte_alphabet() -> list[str]:
    """Return the file's byte-to-character mapping: visible bytes map to themselves, the rest to U+0100 onwards."""
    substitutes = map(chr, range(256, 512))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(256))
    ]


def _token_bytes(
    ids: dict[str, int], alphabet: list[str], special_ids: dict[str, int]
) -> pa.BinaryArray:
    to_latin = str.maketrans(dict(zip(alphabet, range(256))))
    bytes_by_id = {
        ids[token]: token.translate(to_latin).encode("latin-1")
        for token in ids.keys() - special_ids
    }
    bytes_by_id |= {token_id: token.encode() for token, token_id in special_ids.items()}
    return pa.array(
        [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)],
        pa.binary(),
    )


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model["type"] != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix space, word marks or dropout"
        )


def _validate_merge_order(merges: np.ndarray, vocab_size: int) -> None:
    """Check that no merge creates a lower-ranked pair, which would make applying merges rank by rank incorrect."""
    ranks = np.arange(len(merges))
    rank_by_token = np.full(vocab_size, NO_RANK)
    rank_by_token[merges[:, 2]] = ranks
    if (rank_by_token[merges[:, :2]] >= ranks[:, None]).any():
        raise ValueError("A merge is ranked before one that makes its parts")
