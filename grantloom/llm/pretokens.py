r"""Pre-tokenization for byte-level BPE: split texts into words that merges cannot cross.

This is a vectorized implementation of the following regex over all bytes of a batch:

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from collections.abc import Iterable
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from grantloom.llm.arrays import ragged_ranges

_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_UNSEEN, _LETTER, _NUMBER, _OTHER, _SPACE = range(5)
_EXAMPLES = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}


class PreTokenizer:
    """Splits batches of texts into words. ``added_tokens`` are matched first and never split."""

    def __init__(self, added_tokens: Iterable[bytes]):
        longest_first = sorted(added_tokens, key=len, reverse=True)
        self._added = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        self._kinds = np.zeros(sys.maxunicode + 1, np.uint8)

    def split(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the word offsets in ``data`` and the indices of words that are added tokens."""
        raw = data.tobytes()
        text_spans = pairwise(offsets.tolist())
        matches = [
            match.span()
            for span in text_spans
            for match in self._added.finditer(raw, *span)
        ]
        added_spans = np.array(matches, np.int64).reshape(-1, 2)
        # Split rules never cross the boundary of a text or an added token.
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[added_spans] = True

        char_offsets = np.flatnonzero(np.append((data & 0xC0) != 0x80, True))
        code_points = np.frombuffer(raw.decode().encode("utf-32-le"), "<u4")
        is_split = np.zeros_like(is_boundary)
        is_split[
            char_offsets.compress(self._cuts(code_points, is_boundary[char_offsets]))
        ] = True
        is_split[
            ragged_ranges(
                added_spans[:, 0] + 1, added_spans[:, 1] - added_spans[:, 0] - 1
            )[0]
        ] = False
        word_offsets = np.flatnonzero(is_split)
        return word_offsets, np.searchsorted(word_offsets, added_spans[:, 0])

    def _cuts(self, code_points: np.ndarray, is_boundary: np.ndarray) -> np.ndarray:
        """Return a mask of the characters that start a word, plus an entry for the end of input."""
        classes = self._classify(code_points)
        is_split = is_boundary.copy()
        is_split[1:-1] |= (classes[1:] != classes[:-1]) & (code_points[:-1] != ord(" "))
        # Split off the last whitespace character before a word. A space becomes the word's prefix.
        is_split[:-2] |= (
            (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_boundary[1:-1]
        )
        apostrophes = np.flatnonzero(is_split[:-1] & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            starts = apostrophes
            for distance, letter in enumerate(suffix, 1):
                starts = starts[~is_boundary[starts + distance]]
                starts = starts[code_points[starts + distance] == letter]
            is_split[starts + 1], is_split[starts + 1 + len(suffix)] = False, True
        return is_split

    def _classify(self, code_points: np.ndarray) -> np.ndarray:
        classes = self._kinds[code_points]
        uncached = np.flatnonzero(classes == _UNSEEN)
        for code_point in np.unique(code_points[uncached]):
            self._kinds[code_point] = _classify_character(chr(code_point))
        classes[uncached] = self._kinds[code_points[uncached]]
        return classes


def _classify_character(char: str) -> int:
    """Classify a character using ``tokenizers``, whose Unicode version differs from Python's."""
    split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    matches = (
        char_class
        for char_class, example in _EXAMPLES.items()
        if len(split(example + char)) == 1
    )
    return next(matches, _SPACE)
