"""Encode full documents as token ids using a vocabulary file from the ``tokenizers`` library."""

import os
import re
import string
from collections.abc import Callable
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from grantloom.errors import MissingInputError
from grantloom.llm.arrays import Ragged, from_binary, lengths_to_offsets, to_binary
from grantloom.llm.batches import MB
from grantloom.llm.words import WordCache, find_words, lower_ascii

# Target text size per task, large enough that most word lookups are cache hits.
TASK_BYTES = 96 * MB
ENCODE_BYTES = 2 * MB
# A tokenizer call's overhead is about the cost of encoding a word, so cache misses are batched.
_WORDS_PER_CALL = 48
# The ASCII punctuation characters between the space and the digits.
_PUNCTUATION = bytes(range(ord("!"), ord("0"))).decode()
# The lowest UTF-8 lead byte of any combining accent.
_ACCENTS = 0xCC
# Used to detect whether a tokenizer splits on whitespace and punctuation, or is case-insensitive.
_PROBE_TEXT = (
    " Of the,  in\tthe.\nit 's it's, 1 2\r\n. , e \N{COMBINING ACUTE ACCENT} \x0b\x0c日 本 "
    + "".join(f"It{mark}s on{mark}{mark} " for mark in _PUNCTUATION)
    + string.ascii_uppercase
)


def vocabulary_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to $TOKENIZER_DIR."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise MissingInputError(
            f"Name the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return str(Path(folder, name))


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the contents of a vocabulary file (a few megabytes) to the executors."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


class DocumentEncoder:
    """Encodes full texts without truncation, padding or special tokens, and appends ``end_id``.

    If the tokenizer discards whitespace, a text's ids are the concatenated ids of its words. Each
    distinct word is then tokenized once and cached, which is several times faster. If the tokenizer
    also splits before punctuation or ignores case, those variants of a word share a cache entry.
    """

    def __init__(self, vocabulary_json: str, end_id: int):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = end_id
        self._words = WordCache(partial(_encode_words, self._tokenizer))
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        self._added = [content.encode().lower() for content in added_tokens]
        self._ignores_case = self._ids_of(_PROBE_TEXT) == self._ids_of(
            _PROBE_TEXT.lower()
        )
        can_split = not any(
            re.search(rf"[\s{re.escape(_PUNCTUATION)}]", content)
            for content in added_tokens
        )
        splitters = [_find_bare_words, find_words] if can_split else []
        self._find = next(filter(self._changes_no_id, splitters), None)

    def encode(self, texts: pa.Array) -> Ragged:
        """Encode each text as little-endian uint32 token ids, treating null as empty text."""
        if self._find:
            ids, offsets = self._encode_by_word(self._find, *from_binary(texts))
        else:
            ids, offsets = self._encode_whole(*from_binary(texts))
        terminated_ids = np.insert(ids, offsets[1:], self._end_id).astype("<u4")
        return terminated_ids, offsets + np.arange(len(offsets))

    def _changes_no_id(self, splitter: Callable) -> bool:
        ids, _ = self._encode_by_word(splitter, *from_binary(pa.array([_PROBE_TEXT])))
        return ids.tolist() == self._ids_of(_PROBE_TEXT)

    def _fold_case(self, data: np.ndarray) -> np.ndarray:
        """Lowercase ASCII letters wherever doing so leaves the token ids unchanged."""
        lowered = bytearray(data).lower()
        # Added tokens are matched case-sensitively.
        if not self._ignores_case or any(token in lowered for token in self._added):
            return data
        # Some combining accents compose with only the uppercase or lowercase form of a letter.
        folded = np.frombuffer(lowered, np.uint8)
        accented = np.flatnonzero(data[1:] >= _ACCENTS)
        folded[accented] = data[accented]
        return folded

    def _encode_by_word(
        self, splitter: Callable, data: np.ndarray, offsets: np.ndarray
    ) -> Ragged:
        starts, ends, word_offsets = splitter(data, offsets)
        ids, id_offsets = self._words.encode(self._fold_case(data), starts, ends)
        return ids, id_offsets[word_offsets]

    def _encode_whole(self, data: np.ndarray, offsets: np.ndarray) -> Ragged:
        id_lists = list(map(self._ids_of, _strings(data, offsets)))
        return np.fromiter(chain.from_iterable(id_lists), np.int32), lengths_to_offsets(
            list(map(len, id_lists))
        )

    def _ids_of(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids


def _encode_words(
    tokenizer: Tokenizer, data: np.ndarray, offsets: np.ndarray
) -> Ragged:
    words, ids, token_starts, char_offset = _strings(data, offsets), [], [], 0
    for batch_start in range(0, len(words), _WORDS_PER_CALL):
        batch_text = " ".join(words[batch_start : batch_start + _WORDS_PER_CALL])
        encoding = tokenizer.encode(batch_text, add_special_tokens=False)
        ids += encoding.ids
        token_starts += [char_offset + start for start, _ in encoding.offsets]
        char_offset += len(batch_text) + 1
    word_starts = lengths_to_offsets([len(word) + 1 for word in words])
    return np.array(ids, np.int32), np.searchsorted(token_starts, word_starts)


def _find_bare_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Like ``find_words``, but also split between an ASCII letter and ``_PUNCTUATION`` after it."""
    before_punct = np.flatnonzero(
        data[1:] - np.uint8(ord(_PUNCTUATION[0])) < len(_PUNCTUATION)
    )
    is_letter = lower_ascii(data[before_punct]) - np.uint8(ord("a")) < 26
    starts, ends, _ = find_words(
        data, np.concatenate([offsets, before_punct[is_letter] + 1])
    )
    return starts, ends, np.searchsorted(starts, offsets)


def _strings(data: np.ndarray, offsets: np.ndarray) -> list[str]:
    return (
        to_binary(data, offsets)
        .cast(pa.string())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )
