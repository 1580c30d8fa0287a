"""Byte-level BPE encoding and decoding, vectorized across words with NumPy.

The symbols of a batch's uncached words are stored in one flat array. Each round finds every
word's lowest-ranked pair, by binary search over the sorted pair keys, and merges all its
occurrences in that word. Output matches the ``tokenizers`` library for the same vocabulary file.
"""

import json
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from grantloom.llm import corpus
from grantloom.llm.arrays import (
    Ragged,
    from_binary,
    lengths_to_offsets,
    ragged_ranges,
    row_numbers,
    run_offsets,
    to_binary,
    to_list,
)
from grantloom.llm.batches import MB, make_batch_udf, make_text_udf
from grantloom.llm.pretokens import PreTokenizer
from grantloom.llm.words import WordCache

# Vocabulary files map these bytes to the character with the same code point. The remaining
# bytes map, in ascending order, to the characters starting at U+0100.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
_NO_MERGE = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Vocabulary:
    """An array-backed byte-level BPE vocabulary, a few megabytes in size."""

    byte_ids: np.ndarray
    joinable_bytes: np.ndarray
    pair_keys: np.ndarray
    pair_ranks: np.ndarray
    merged_ids: np.ndarray
    spellings: pa.Array
    added_ids: dict[bytes, int]

    @classmethod
    def from_file(cls, path: str) -> "Vocabulary":
        """Load a ``tokenizers`` JSON file. Raise ValueError unless it is plain byte-level BPE."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE vocabulary.")
        vocab = config["model"]["vocab"]
        merges = config["model"]["merges"]
        non_printable = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
        char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES}
        char_to_byte |= {chr(0x100 + i): byte for i, byte in enumerate(non_printable)}
        added_ids = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {
            idx: bytes(map(char_to_byte.get, token)) for token, idx in vocab.items()
        }
        id_to_bytes |= {idx: content for content, idx in added_ids.items()}

        pairs = [
            merge.split(" ") if isinstance(merge, str) else merge for merge in merges
        ]
        # A sentinel larger than any key keeps binary search results in bounds.
        keys = np.array(
            [*(vocab[left] << 32 | vocab[right] for left, right in pairs), sys.maxsize]
        )
        ranks = np.argsort(keys, kind="stable").astype(np.int32)
        joinable = np.zeros((256, 256), bool)
        for left, right in pairs:
            joinable[char_to_byte[left[-1]], char_to_byte[right[0]]] = True
        return cls(
            byte_ids=np.array(
                [vocab[char] for char in sorted(char_to_byte, key=char_to_byte.get)]
            ),
            joinable_bytes=joinable,
            pair_keys=keys[ranks],
            pair_ranks=ranks,
            merged_ids=np.array(
                [vocab[left + right] for left, right in pairs], np.int64
            ),
            spellings=pa.array(
                map(id_to_bytes.get, range(max(id_to_bytes) + 1)), pa.binary()
            ),
            added_ids=added_ids,
        )

    def merge(self, data: np.ndarray, offsets: np.ndarray) -> Ragged:
        """Return the token ids of each word, given as non-empty rows of bytes.

        A word takes one round per distinct merge, so it is first split between bytes that no
        merge can join. This leaves the ids unchanged and keeps very long words cheap.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.joinable_bytes[data[:-1], data[1:]]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        ids, id_offsets = self._merge_rounds(data, bounds)
        return ids, id_offsets[np.searchsorted(bounds, offsets)]

    def decode(self, rows: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = rows.flatten()
        in_vocab = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(self.spellings)))
        data, offsets = from_binary(
            self.spellings.take(pc.if_else(in_vocab, ids, None))
        )
        texts = to_binary(
            data,
            offsets[lengths_to_offsets(rows.value_lengths().fill_null(0).to_numpy())],
        )
        return pa.array(
            [text.decode(errors="replace") for text in texts.to_pylist()], pa.string()
        )

    def _merge_rounds(self, data: np.ndarray, offsets: np.ndarray) -> Ragged:
        symbols, word_ids = self.byte_ids[data], row_numbers(offsets)
        ranks = self._ranks(symbols, word_ids, np.arange(len(symbols)))
        done_symbols = [symbols[:0]]
        done_word_ids = [word_ids[:0]]
        while len(symbols):
            bounds = run_offsets(word_ids)
            min_ranks = np.repeat(
                np.minimum.reduceat(ranks, bounds[:-1]), np.diff(bounds)
            )
            active = min_ranks != _NO_MERGE
            done_symbols.append(symbols[~active])
            done_word_ids.append(word_ids[~active])

            to_merge = _drop_overlapping_positions(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[to_merge] = self.merged_ids[ranks[to_merge]]
            active[to_merge + 1] = False
            ranks[to_merge] = -1
            symbols, word_ids, ranks = (
                arr.compress(active) for arr in (symbols, word_ids, ranks)
            )
            merged = np.flatnonzero(ranks < 0)
            changed = np.concatenate([merged, merged[merged > 0] - 1])
            ranks[changed] = self._ranks(symbols, word_ids, changed)
        word_ids = np.concatenate(done_word_ids)
        ids = np.concatenate(done_symbols)[np.argsort(word_ids, kind="stable")]
        return ids, lengths_to_offsets(
            np.bincount(word_ids, minlength=len(offsets) - 1)
        )

    def _ranks(
        self, symbols: np.ndarray, word_ids: np.ndarray, starts: np.ndarray
    ) -> np.ndarray:
        """Return the merge rank of the pair starting at each index in ``starts``."""
        ends = np.minimum(starts + 1, len(symbols) - 1)
        keys = symbols[starts] << 32 | symbols[ends]
        i = np.searchsorted(self.pair_keys, keys)
        found = (
            (self.pair_keys[i] == keys)
            & (ends > starts)
            & (word_ids[starts] == word_ids[ends])
        )
        return np.where(found, self.pair_ranks[i], _NO_MERGE)


class Encoder:
    """Encodes batches of texts, caching the token ids of previously seen words."""

    def __init__(self, vocabulary: Vocabulary):
        self._added_ids = vocabulary.added_ids
        self._pre_tokenizer = PreTokenizer(vocabulary.added_ids)
        self._words = WordCache(vocabulary.merge)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token ids."""
        data, offsets = from_binary(texts)
        bounds, added_idx = self._pre_tokenizer.split(data, offsets)
        starts = np.delete(bounds[:-1], added_idx)
        ends = np.delete(bounds[1:], added_idx)
        ids, id_offsets = self._words.encode(data, starts, ends)
        added_ids = [
            self._added_ids[data[bounds[i] : bounds[i + 1]].tobytes()]
            for i in added_idx
        ]
        ids = np.insert(
            ids, id_offsets[added_idx - np.arange(len(added_idx))], added_ids
        )
        num_added_before = np.searchsorted(bounds[added_idx], offsets)
        return to_list(
            ids, id_offsets[np.searchsorted(starts, offsets)] + num_added_before
        )


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize ``text`` into an ``ids`` column, without a shuffle.

    There is no truncation or padding, and no special tokens are inserted, but one that appears
    literally in a text is encoded as that token. Null and empty texts produce an empty list. An
    existing ``ids`` column is replaced and other columns are preserved. Rows map one-to-one, so
    duplicates are kept and empty input produces empty output.
    """
    corpus.limit_batch_bytes(docs.sparkSession)
    encode_udf = make_text_udf(lambda: Encoder(vocabulary).encode, "array<int>", MB)
    return docs.withColumn("ids", encode_udf("text"))


def decode(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``ids`` into a ``decoded`` text column, replacing any existing one.

    A null or empty list decodes to an empty string. Null and unknown ids are skipped. Invalid
    UTF-8, such as a list that ends mid-character, is replaced with U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return vocabulary.decode(ids)

    corpus.limit_batch_bytes(df.sparkSession)
    return df.withColumn("decoded", make_batch_udf(decode_batch, "string")("ids"))


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    flags = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(model.get(option) for option in options)
        and not any(token[flag] for token in config["added_tokens"] for flag in flags)
    )


def _drop_overlapping_positions(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so "aaa" merges only its left pair."""
    run_idx, _ = ragged_ranges(
        0, np.diff(run_offsets(positions - np.arange(len(positions))))
    )
    return positions[run_idx % 2 == 0]
