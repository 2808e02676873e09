"""Content-defined chunking of text with a gear rolling hash.

A chunk boundary is placed after the word with the minimum hash in each sliding window of words.
Boundaries depend only on local content, so an insertion affects only nearby chunks. Unlike
boundaries chosen by matching a bit pattern, they are never far apart.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np

from rowguard.errors import InvalidSettingError
from rowguard.llm.arrays import WordBuffer, random_uint64

# Hash width in bits. A byte is shifted out of the hash after this many subsequent bytes.
_GEAR_BITS = 16
_GEAR_TABLE = random_uint64(256, seed=3).astype(np.uint16)

_TO_SPACES = bytes.maketrans(b"\t\n\v\f\r", b"     ")
_MULTIPLE_SPACES = re.compile(rb"\x20\x20\x20*")


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """Compute the state `(state << 1) + gear[byte]` after every byte using recursive doubling."""
    states, stride = _GEAR_TABLE[data], 1
    while stride < _GEAR_BITS:
        states[stride:] += states[:-stride] << stride
        stride *= 2
    return states


def _collapse_whitespace(text: bytes) -> bytes:
    return _MULTIPLE_SPACES.sub(b" ", text.translate(_TO_SPACES))


@dataclass(frozen=True)
class GearChunker:
    """Splits text into chunks of at most `window_words` words, ignoring whitespace differences.

    When boundaries are fewer than `least_words` words apart, the chunk is extended to overlap its
    neighbour, because very short chunks would match by chance.
    """

    window_words: int = 10
    least_words: int = 6

    def __post_init__(self) -> None:
        if not 1 <= self.least_words <= self.window_words:
            raise InvalidSettingError("chunks need from one word to a whole window")

    @property
    def margins(self) -> tuple[int, int]:
        """Maximum number of words at a shared passage's start and end that no shared chunk covers."""
        return self.window_words - 1 + _GEAR_BITS // 2, self.window_words - 1

    @property
    def slack(self) -> int:
        """Sum of the start and end margins."""
        return sum(self.margins)

    def chunks(self, texts: list[bytes]) -> tuple[np.ndarray, ...]:
        """Return arrays of each chunk's text index, start word, end word (exclusive) and digest."""
        words = WordBuffer(
            [b" " * _GEAR_BITS + _collapse_whitespace(text) for text in texts]
        )
        word_to_text = np.repeat(np.arange(len(texts)), words.counts)
        packed_keys = gear_hashes(words.data)[words.ends - 1].astype(np.int64) << 32
        packed_keys |= np.arange(len(packed_keys))
        num_windows = max(len(packed_keys) - self.window_words + 1, 0)
        window_minima = packed_keys[:num_windows].copy()
        for offset in range(1, self.window_words):
            np.minimum(
                window_minima,
                packed_keys[offset : offset + num_windows],
                out=window_minima,
            )
        in_same_text = (
            word_to_text[:num_windows] == word_to_text[len(packed_keys) - num_windows :]
        )
        is_boundary = np.zeros(len(packed_keys) + 1, dtype=bool)
        is_boundary[(window_minima[in_same_text] & 0xFFFFFFFF) + 1] = is_boundary[
            words.first
        ] = True

        boundaries = np.flatnonzero(is_boundary)
        text_idx = word_to_text[boundaries[:-1]]
        text_starts = words.first[text_idx]
        text_ends = words.first[text_idx + 1]
        ends = np.minimum(
            np.maximum(boundaries[1:], boundaries[:-1] + self.least_words), text_ends
        )
        starts = np.maximum(
            np.minimum(boundaries[:-1], ends - self.least_words), text_starts
        )
        digests = words.hash_spans(words.starts[starts], words.ends[ends - 1])
        return (
            text_idx,
            starts - text_starts,
            ends - text_starts,
            digests.view(np.int64),
        )
