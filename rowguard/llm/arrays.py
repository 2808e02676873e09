"""Words and hashes of many texts at once, for use inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are some tens of times the text they describe, and should stay in the CPU's cache.
_SLICE_BYTES = 2**18

_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def iter_slices(texts: pa.Array, size: int = _SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of whole texts, each of about `size` bytes or else one long text."""
    ends = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy() + 64, dtype=np.int64
    )
    start = 0
    while start < len(texts):
        reached = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, reached + size)))
        yield slice(start, stop)
        start = stop


def map_slices(
    texts: pa.Array, compute: Callable[[pa.Array], pa.Array], size: int = _SLICE_BYTES
) -> pa.Array:
    """One value per text, computed a slice at a time."""
    return pa.concat_arrays([compute(texts[part]) for part in iter_slices(texts, size)])


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at least `size` bytes, but for the last."""
    gathered, total = [], 0
    for batch in batches:
        gathered.append(batch)
        if (total := total + batch.nbytes) >= size:
            yield pa.concat_batches(gathered)
            gathered, total = [], 0
    if gathered:
        yield pa.concat_batches(gathered)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """The UTF-8 bytes of each text; null gives none."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def decode_texts(texts: pa.Array) -> list[str]:
    """Each text, with U+FFFD for bytes that are not UTF-8; null gives the empty text."""
    return [text.decode(errors="replace") for text in as_bytes(texts)]


def sanitize_utf8(texts: pa.Array) -> pa.Array:
    """`as_strings` as an Arrow array, which is not copied unless a text needs mending."""
    try:
        texts.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(decode_texts(texts), texts.type)
    return texts.fill_null("")


def search_texts(
    texts: pa.Array, clue: str, search: Callable[[str], list]
) -> list[list]:
    """Search each text in which the RE2 pattern `clue` occurs; it rules out the others quickly."""
    texts, found = sanitize_utf8(texts), [[]] * len(texts)
    for row in pc.indices_nonzero(pc.match_substring_regex(texts, clue)).to_pylist():
        found[row] = search(texts[row].as_py())
    return found


def mix64(values: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit integers one to one, with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def random_uint64(count: int, seed: int) -> np.ndarray:
    """Pseudo-random 64-bit integers that are the same on every machine and numpy version."""
    return mix64(
        np.arange(1, count + 1, dtype=np.uint64) * _GOLDEN_GAMMA + np.uint64(seed)
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Where each of consecutive groups of these sizes starts, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(counts, dtype=np.int64)))


def enumerate_groups(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For every member of consecutive groups of these sizes, its group and its place in it."""
    group = np.repeat(np.arange(len(counts)), counts)
    return group, np.arange(len(group)) - counts_to_offsets(counts)[group]


def group_sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The wrapping sums of consecutive groups of 64-bit integers."""
    running = np.zeros(len(values) + 1, dtype=values.dtype)
    np.cumsum(values, out=running[1:])
    return np.diff(running[counts_to_offsets(counts)])


def window_hashes(values: np.ndarray, starts: np.ndarray, width: int) -> np.ndarray:
    """A polynomial hash of the `width` 64-bit values from each start, by prefix sums."""
    powers, inverses = (
        np.cumprod(
            np.full(len(values), pow(int(_GOLDEN_GAMMA), sign, 2**64), dtype=np.uint64)
        )
        for sign in (1, -1)
    )
    running = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * powers, out=running[1:])
    return mix64((running[starts + width] - running[starts]) * inverses[starts])


class WordBuffer:
    """Texts side by side in one buffer, split at ASCII white space, with a space around each.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` begins at byte `text_starts[t]` and has the
    `counts[t]` words from `first[t]` on.
    """

    def __init__(self, texts: list[bytes]) -> None:
        self.data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]), dtype=np.uint8)
        is_space = (self.data == 0x20) | (self.data - np.uint8(0x09) <= 0x0D - 0x09)
        edges = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self.starts, self.ends = edges[::2], edges[1::2]
        self.text_starts = (
            counts_to_offsets(np.array([len(text) + 1 for text in texts])) + 1
        )
        self.first = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.first)

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self.hash_spans(self.starts, self.ends)

    def hash_spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """A 64-bit hash of all bytes of each span, which are read eight at a time."""
        lengths = ends - starts
        limb_counts = (lengths + 7) >> 3
        span, limb = enumerate_groups(limb_counts)
        at_every_byte = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        excess_bits = np.maximum(8 * limb + 8 - lengths[span], 0).view(
            np.uint64
        ) << np.uint64(3)
        limbs = at_every_byte[starts[span] + 8 * limb] << excess_bits
        sums = group_sums(
            mix64(limbs + limb.view(np.uint64) * _GOLDEN_GAMMA), limb_counts
        )
        return sums + lengths.view(np.uint64) * _GOLDEN_GAMMA
