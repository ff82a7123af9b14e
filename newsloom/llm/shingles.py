"""Word shingle sets for batches of texts, with MinHash signatures and exact intersection sizes."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsloom.llm.words import (
    Words,
    is_run_start,
    counts_to_offsets,
    counts_to_run_indices,
    mix64,
    window_hashes,
)

# Number of shingles per chunk when counting overlaps by multiplying binary indicator matrices.
MATRIX_COLUMNS = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """The shingle size (``shingle_words``) and minimum Jaccard similarity (``percent``) used to match texts."""

    shingle_words: int = 5
    percent: int = 85

    def links(self, overlap, left_size, right_size):
        """Return whether two sets meet the Jaccard similarity threshold. Accepts scalars, arrays or columns."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)


@dataclass(frozen=True)
class Shingles:
    """The distinct shingles of each text in a batch, as a flat array of 64-bit hashes sorted within each text."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "Shingles":
        """Build shingle sets after lowercasing ASCII letters.

        A text with fewer than ``width`` words produces a single shingle, or none if it has no words.
        """
        words = Words.of(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        is_start = words.fits(width)
        shingle_hashes = window_hashes(word_hashes, width)
        for length in range(1, width):
            text_starts = words.offsets[:-1][words.counts == length]
            short_texts = word_hashes[
                (text_starts[:, None] + np.arange(length)).ravel()
            ]
            shingle_hashes[text_starts], is_start[text_starts] = (
                window_hashes(short_texts, length)[::length] + length,
                True,
            )

        hashes = shingle_hashes[is_start]
        counts = words.sum_per_text(is_start)
        for start, stop in pairwise(counts_to_offsets(counts).tolist()):
            hashes[start:stop].sort()
        is_first = is_run_start(hashes) | is_run_start(counts_to_run_indices(counts))
        return cls(
            hashes[is_first], counts_to_offsets(is_first)[counts_to_offsets(counts)]
        )

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def sets(self) -> list[np.ndarray]:
        return [
            self.hashes[start:stop] for start, stop in pairwise(self.offsets.tolist())
        ]

    def minhashes(self, n_hashes: int) -> np.ndarray:
        """Compute each text's MinHash signature using ``n_hashes`` fixed permutations. Empty sets produce zeros."""
        multipliers = (
            mix64(np.arange(1, n_hashes + 1, dtype=np.uint64)).astype(np.uint32) | 1
        )
        shingles = (self.hashes >> 32).astype(np.uint32) | 1
        nonempty = np.flatnonzero(self.sizes)
        permuted = np.empty_like(shingles)
        signatures = np.zeros((n_hashes, len(self.sizes)), np.uint64)
        for row, multiplier in zip(signatures, multipliers):
            row[nonempty] = np.minimum.reduceat(
                np.multiply(shingles, multiplier, out=permuted), self.offsets[nonempty]
            )
        return signatures.T

    def overlaps_with(self, other: "Shingles") -> np.ndarray:
        """Return the intersection size of each set with the set at the same index in ``other``."""
        pairs = zip(self.sets(), other.sets())
        return np.array(
            [
                len(np.intersect1d(left, right, assume_unique=True))
                for left, right in pairs
            ],
            np.int64,
        )

    def overlap_matrix(self, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
        """Return pairwise intersection sizes between the sets indexed by ``rows`` and ``columns``.

        Entries that compare a set with itself are not valid, because shingles unique to one set are skipped.
        """
        order = np.argsort(self.hashes)
        is_first = is_run_start(self.hashes[order])
        is_shared = ~(is_first & np.roll(is_first, -1))
        text_indices = counts_to_run_indices(self.sizes)[order][is_shared]
        shingle_ids = np.cumsum(is_first[is_shared]) - 1
        chunk_starts = np.flatnonzero(is_run_start(shingle_ids // MATRIX_COLUMNS))
        overlaps = np.zeros((len(rows), len(columns)), np.int64)
        for start, stop in pairwise([*chunk_starts, len(shingle_ids)]):
            indicators = np.zeros((len(self.sizes), MATRIX_COLUMNS), np.float32)
            indicators[
                text_indices[start:stop], shingle_ids[start:stop] % MATRIX_COLUMNS
            ] = 1
            overlaps += (indicators[rows] @ indicators[columns].T).astype(np.int64)
        return overlaps
