"""Vectorized word and sliding-window operations on Arrow batches of texts, using flat NumPy arrays."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# Bytes of text that a task processes at a time. This bounds memory use regardless of Spark's batch size.
SLICE_BYTES = 2 * 1024 * 1024

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Yield row slices of about ``slice_bytes`` each. Texts are never split; an oversized text ends its slice."""
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64)
    starts = np.flatnonzero(is_run_start(counts_to_offsets(sizes)[:-1] // slice_bytes))
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def slice_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``slice_bytes`` in its ``text`` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_text_slices(batch["text"], slice_bytes)
    )


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def texts_from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from a byte buffer and offsets."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_run_indices(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to the run index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def counts_to_run_positions(counts: np.ndarray) -> np.ndarray:
    """Convert run lengths to the position of each element within its run."""
    offsets = counts_to_offsets(counts)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], counts)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[is_run_start(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a 64-bit bijection in which every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _MIXERS[0]
    values ^= values >> 27
    values *= _MIXERS[1]
    values ^= values >> 31
    return values


def window_hashes(
    hashes: np.ndarray, length: int, current_length: int = 1
) -> np.ndarray:
    """Hash the ``length``-word window starting at each position, given hashes of ``current_length``-word windows.

    The value is undefined at positions where a full window does not fit.
    """
    while current_length < length:
        step = min(current_length, length - current_length)
        hashes = mix64(hashes * GOLDEN_GAMMA + np.roll(hashes, -step))
        current_length += step
    return hashes


def window_coverage_mask(is_start: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of the words covered by a ``length``-word window starting at any marked position."""
    window_counts = np.cumsum(is_start)
    window_counts[length:] -= window_counts[:-length].copy()
    return window_counts > 0


@dataclass(frozen=True)
class Words:
    """Flattened, dictionary-encoded words of a batch. Text ``i`` spans ``offsets[i]`` to ``offsets[i + 1]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split texts on ASCII whitespace. The input must not contain nulls."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = tokens.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        return cls(
            encoded.dictionary,
            codes[is_word],
            counts_to_offsets(is_word)[tokens.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word that is stable across batches."""
        vocab_bytes = self.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )[self.codes]

    def fits(self, length: int) -> np.ndarray:
        """Return a mask of the positions where a ``length``-word window can start without crossing a text boundary."""
        return np.arange(length, len(self.codes) + length) <= np.repeat(
            self.offsets[1:], self.counts
        )

    def sum_per_text(self, word_values: np.ndarray) -> np.ndarray:
        return np.diff(counts_to_offsets(word_values)[self.offsets])

    def joined(self, keep_mask: np.ndarray) -> pa.Array:
        """Join the words selected by ``keep_mask`` into one space-separated string per text."""
        words = self.vocabulary.take(self.codes[keep_mask]).cast(pa.string())
        return pc.binary_join(
            as_lists(words, counts_to_offsets(keep_mask)[self.offsets]), " "
        )
