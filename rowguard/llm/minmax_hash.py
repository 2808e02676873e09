"""Shingle sets and min-max hash signatures (Ji, Li, Yan, Tian and Zhang, 2013).

Under a random permutation, two sets have the same minimum with a probability equal to their
Jaccard similarity, and the same holds for the maximum. Keeping both gives two unbiased samples per
permutation. They are drawn without replacement, so they have lower variance than two minima.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rowguard.errors import InvalidSettingError
from rowguard.llm.arrays import (
    WordBuffer,
    as_bytes,
    map_slices,
    group_sums,
    mix64,
    counts_to_offsets,
    random_uint64,
)


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in one flat array, and the count per text."""
    words = WordBuffer([text.lower() for text in as_bytes(texts)])
    word_hashes = words.hashes()
    multipliers = random_uint64(width, seed=0) | np.uint64(1)
    shingle_hashes = np.zeros(max(len(word_hashes) - width + 1, 0), dtype=np.uint64)
    for offset, multiplier in enumerate(multipliers):
        shingle_hashes += (
            word_hashes[offset : offset + len(shingle_hashes)] * multiplier
        )
    hash_sets = []
    for start, count in zip(words.first.tolist(), words.counts.tolist()):
        if count >= width:
            sorted_hashes = np.sort(shingle_hashes[start : start + count - width + 1])
            hash_sets.append(
                sorted_hashes[
                    np.concatenate(([True], sorted_hashes[1:] != sorted_hashes[:-1]))
                ]
            )
        else:
            hash_terms = word_hashes[start : start + count] * multipliers[:count]
            hash_sets.append(hash_terms.sum(keepdims=True) if count else hash_terms)
    return mix64(np.concatenate(hash_sets)), np.array(
        [len(hashes) for hashes in hash_sets], dtype=np.int64
    )


def compute_signatures(
    shingles: np.ndarray, sizes: np.ndarray, num_permutations: int, seed: int
) -> np.ndarray:
    """Return one signature row per non-empty set: its minima under each permutation, then its maxima."""
    starts = counts_to_offsets(sizes[sizes > 0])[:-1]
    values = shingles.astype(np.uint32)
    signatures = np.empty((2, num_permutations, len(starts)), dtype=np.uint32)
    permuted = np.empty_like(values)
    # Multiplying by an odd number permutes the 32-bit integers.
    for i, multiplier in enumerate(
        random_uint64(num_permutations, seed).astype(np.uint32) | 1
    ):
        np.multiply(values, multiplier, out=permuted)
        np.minimum.reduceat(permuted, starts, out=signatures[0, i])
        np.maximum.reduceat(permuted, starts, out=signatures[1, i])
    return signatures.reshape(2 * num_permutations, len(starts)).T


def _to_list_array(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        counts_to_offsets(sizes).astype(np.int32), values.view(np.int64)
    )


@dataclass(frozen=True)
class MinMaxHash:
    """Converts texts to shingle sets and locality-sensitive hashing (LSH) band keys.

    Sets of similarity s share a band with probability 1 - (1 - s ** band_rows) ** bands. With the
    defaults, the false negative rate is 1 in 190,000 at s = 0.8 and 1 in 10 ** 13 at s = 0.9.
    """

    shingle_words: int = 5
    bands: int = 40
    band_rows: int = 6
    seed: int = 1

    def __post_init__(self) -> None:
        if min(self.shingle_words, self.bands, self.band_rows) < 1 or self.bands % 2:
            raise InvalidSettingError(
                "sizes must be positive, and the number of bands even"
            )

    def shingles(self, text: Column) -> Column:
        """Return the hashes of a text's distinct shingles."""

        def compute_shingles(texts: pa.Array) -> pa.Array:
            return _to_list_array(*shingle_sets(texts, self.shingle_words))

        return F.arrow_udf(
            lambda texts: map_slices(texts, compute_shingles), "array<bigint>"
        )(text)

    def sketch(self, text: Column) -> Column:
        """Return a struct of `n_shingles`, a 128-bit `set_digest` and `bands` (empty if no words)."""
        schema = "n_shingles bigint, set_digest binary, bands array<bigint>"
        return F.arrow_udf(lambda texts: map_slices(texts, self._sketches), schema)(
            text
        )

    def _sketches(self, texts: pa.Array) -> pa.Array:
        shingles, sizes = shingle_sets(texts, self.shingle_words)
        digests = np.stack(
            [group_sums(shingles, sizes), group_sums(mix64(shingles), sizes)], axis=1
        )
        # Half the bands hold minima and half maxima, so the rows within a band are independent.
        signature_length = self.bands * self.band_rows
        signatures = compute_signatures(
            shingles, sizes, signature_length // 2, self.seed
        )
        row_hashes = mix64(signatures + random_uint64(signature_length, self.seed + 1))
        band_keys = row_hashes.reshape(-1, self.band_rows).sum(axis=1)
        return pa.StructArray.from_arrays(
            [
                pa.array(sizes),
                pa.array([digest.tobytes() for digest in digests]),
                _to_list_array(band_keys, np.sign(sizes) * self.bands),
            ],
            ["n_shingles", "set_digest", "bands"],
        )
