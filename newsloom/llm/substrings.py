"""Substring deduplication by iteratively doubling the window length.

A window of words can repeat only if both its halves repeat, so only short windows are counted exhaustively. Repeated
windows are extended to twice their length and counted again at the next level, as long as candidates remain.

Texts are hash-partitioned into blocks of bounded size. At each level, a block sends its distinct candidate
fingerprints to range-partitioned buckets, which return the repeated ones. Fingerprints are shuffled as sorted,
compressed runs. A passage adds at most two entries per block to a bucket, regardless of how many documents contain it.
Intermediate levels use truncated fingerprints, since a collision there only adds a false-positive candidate. The
final level compares 96 bits.

Null text has no words, and long text is not truncated. Each row is treated as a separate document. Null ids sort last
and rows with the same id are ordered deterministically, so the second of two identical rows is a duplicate of the
first. Extra columns are ignored regardless of name. Empty input produces an empty result.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, pmod, xxhash64

from newsloom.llm.corpus import select_id_and_text
from newsloom.llm.words import (
    Words,
    as_lists,
    window_coverage_mask,
    is_run_start,
    counts_to_offsets,
    counts_to_run_indices,
    mix64,
    window_hashes,
)
from newsloom.storage import materialize, materialize_with_metric

WINDOW_WORDS = 20
FIRST_LEVEL_WORDS = 5

# Block size scales with the corpus, within these limits, so each block has about KEYS_PER_RUN keys per bucket.
MIN_BLOCK_BYTES = 4 * 1024 * 1024
MAX_BLOCK_BYTES = 96 * 1024 * 1024
KEYS_PER_RUN = 50

# Each bucket handles roughly this many blocks' worth of windows.
BLOCKS_PER_BUCKET = 3

# Extra bits in a truncated fingerprint, beyond those needed to address every byte in the corpus.
SPARE_BITS = 5

_KEY_REQUEST_SCHEMA = "bucket long, block long, keys binary"
_KEY_RESPONSE_SCHEMA = "block long, keys binary"
_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def remove_repeated_substrings(
    docs: DataFrame,
    window: int = WINDOW_WORDS,
    first_level: int = FIRST_LEVEL_WORDS,
    block_bytes: int | None = None,
) -> DataFrame:
    """Remove all words covered by a sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position within the document. Duplicates are detected on the original
    input, before any removal. Doubling stops at ``window``, since any longer repeat is fully covered by its windows.

    Returns one row per document with ``doc_id``, ``n_words``, ``n_removed``, ``text`` (the remaining words joined by
    single spaces) and ``removed`` (end-exclusive spans of word positions). Each task needs about 25 times
    ``block_bytes`` of memory.
    """
    if min(window, first_level) < 1:
        raise ValueError("A window has at least one word")
    blocks, level = _assign_blocks(docs, min(first_level, window), block_bytes)
    repeated_keys = None
    while level.length < window:
        repeated_keys = _find_repeated_keys(blocks, level, repeated_keys)
        level = level.extended(min(2 * level.length, window))
    level = level.with_full_keys()

    first_occurrences = _apply_per_block(
        blocks,
        repeated_keys,
        level.first_occurrences,
        f"{_KEY_REQUEST_SCHEMA}, checks binary, ids binary",
    )
    duplicate_keys = first_occurrences.groupBy("bucket").applyInArrow(
        _lookup_earlier_windows, _KEY_RESPONSE_SCHEMA
    )
    schema = "doc_id long, n_words long, n_removed long, text string, removed array<struct<start: long, end: long>>"
    return _apply_per_block(blocks, duplicate_keys, level.remove_later_windows, schema)


def iter_repeat_levels(
    docs: DataFrame,
    first_level: int = FIRST_LEVEL_WORDS,
    block_bytes: int | None = None,
) -> Iterator[tuple[int, DataFrame]]:
    """Profile repeat lengths by doubling the window until no repeats remain. Useful for choosing a window size.

    Yields each window length and the documents with repeats of that length, as ``doc_id`` and ``n_covered`` (the number
    of words in repeated windows, including first occurrences). Only those documents are processed at the next level.
    """
    blocks, level = _assign_blocks(docs, first_level, block_bytes)
    repeated_keys = None
    level = level.with_full_keys()
    while True:
        repeated_keys, row_count = materialize_with_metric(
            _find_repeated_keys(blocks, level, repeated_keys), "repeats", count("*")
        )
        if not row_count:
            return
        covered_docs = _apply_per_block(
            blocks,
            repeated_keys,
            level.covered_documents,
            "doc_id long, text string, block long, n long",
        )
        covered_docs = materialize(covered_docs, "covered")
        yield level.length, covered_docs.select("doc_id", col("n").alias("n_covered"))
        blocks = covered_docs.drop("n")
        level = level.extended(2 * level.length)


def _assign_blocks(
    docs: DataFrame, length: int, block_bytes: int | None
) -> tuple[DataFrame, "_Level"]:
    """Assign each document a ``block`` and create the first level, sizing both from the corpus size in bytes."""
    texts = select_id_and_text(docs)
    corpus_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + 16)).first()[0] or 1
    )
    default_block_bytes = min(
        max(math.isqrt(2 * KEYS_PER_RUN * corpus_bytes), MIN_BLOCK_BYTES),
        MAX_BLOCK_BYTES,
    )
    n_blocks = math.ceil(corpus_bytes / (block_bytes or default_block_bytes))
    blocks = texts.withColumn("block", pmod(xxhash64("doc_id", "text"), lit(n_blocks)))
    key_bits = min(corpus_bytes.bit_length() + SPARE_BITS, 64)
    return blocks, _Level(
        length, key_bits, bucket_bits=(n_blocks // BLOCKS_PER_BUCKET + 1).bit_length()
    )


def _apply_per_block(
    blocks: DataFrame, responses: DataFrame | None, func, schema: str
) -> DataFrame:
    """Apply ``func`` to each block and its response keys, if any. Spark shuffles the texts only once per plan."""
    if responses is None:
        return blocks.groupBy("block").applyInArrow(
            lambda rows: func(_Block.of(rows), None), schema
        )
    cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("block"))
    return cogrouped.applyInArrow(
        lambda rows, runs: func(_Block.of(rows), _decompress_keys(runs["keys"])[0]),
        schema,
    )


def _find_repeated_keys(
    blocks: DataFrame, level: "_Level", repeated_halves: DataFrame | None
) -> DataFrame:
    requests = _apply_per_block(
        blocks, repeated_halves, level.candidate_keys, _KEY_REQUEST_SCHEMA
    )
    return requests.groupBy("bucket").applyInArrow(
        _lookup_repeated_keys, _KEY_RESPONSE_SCHEMA
    )


@dataclass(frozen=True)
class _Block:
    """A block of documents in corpus order, with their words and word hashes."""

    rows: pa.Table
    words: Words
    hashes: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Block":
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        words = Words.of(rows["text"].combine_chunks())
        return cls(rows, words, words.hashes())


@dataclass(frozen=True)
class _Level:
    """Per-block operations for one window length. A key is the top ``key_bits`` bits of a window's hash."""

    length: int
    key_bits: int
    bucket_bits: int
    half: "_Level | None" = None

    def extended(self, length: int) -> "_Level":
        return _Level(length, self.key_bits, self.bucket_bits, self)

    def with_full_keys(self) -> "_Level":
        return _Level(self.length, 64, self.bucket_bits, self.half)

    def candidate_keys(
        self, block: _Block, repeated_halves: np.ndarray | None
    ) -> pa.Table:
        """Group the block's candidate keys by bucket. Keys repeated within the block are emitted exactly twice."""
        keys = np.sort(self._keys(block)[self._candidates(block, repeated_halves)])
        is_first = is_run_start(keys)
        return self._by_bucket(block, keys[is_first | np.roll(is_first, 1)])

    def first_occurrences(
        self, block: _Block, repeated_halves: np.ndarray | None
    ) -> pa.Table:
        """Group distinct candidate keys by bucket, each with a 32-bit secondary hash and its first document's id."""
        starts = np.flatnonzero(self._candidates(block, repeated_halves))
        keys, first_indices = np.unique(self._keys(block)[starts], return_index=True)
        check_hashes = (
            window_hashes(mix64(block.hashes), self.length)[starts[first_indices]] >> 32
        )
        doc_ids = (
            block.rows["doc_id"]
            .fill_null(_NULL_ID_SENTINEL)
            .to_numpy()[
                counts_to_run_indices(block.words.counts)[starts[first_indices]]
            ]
        )
        return self._by_bucket(block, keys, checks=check_hashes, ids=doc_ids)

    def remove_later_windows(
        self, block: _Block, duplicate_keys: np.ndarray
    ) -> pa.Table:
        """Remove windows that have an earlier occurrence in this block or in another block (``duplicate_keys``)."""
        words = block.words
        starts = np.flatnonzero(words.fits(self.length))
        keys = self._keys(block)[starts]
        is_duplicate = np.ones(len(starts), bool)
        first_indices = np.unique(keys, return_index=True)[1]
        is_duplicate[first_indices] = _is_in(keys[first_indices], duplicate_keys)
        is_duplicate_start = np.zeros(len(words.codes), bool)
        is_duplicate_start[starts[is_duplicate]] = True
        is_removed = window_coverage_mask(is_duplicate_start, self.length)
        return pa.table(
            {
                "doc_id": block.rows["doc_id"],
                "n_words": words.counts,
                "n_removed": words.sum_per_text(is_removed),
                "text": words.joined(~is_removed),
                "removed": _build_spans(words, is_removed),
            }
        )

    def covered_documents(self, block: _Block, repeated_keys: np.ndarray) -> pa.Table:
        is_repeat_start = block.words.fits(self.length) & _is_in(
            self._keys(block), repeated_keys
        )
        n_covered = block.words.sum_per_text(
            window_coverage_mask(is_repeat_start, self.length)
        )
        return block.rows.append_column("n", pa.array(n_covered)).filter(n_covered > 0)

    def _keys(self, block: _Block) -> np.ndarray:
        return window_hashes(block.hashes, self.length) >> (64 - self.key_bits)

    def _candidates(
        self, block: _Block, repeated_halves: np.ndarray | None
    ) -> np.ndarray:
        """Return a mask of window starts where both halves repeat. Halves overlap if the length less than doubled."""
        is_valid_start = block.words.fits(self.length)
        if self.half is None:
            return is_valid_start
        is_repeated = _is_in(self.half._keys(block), repeated_halves)
        return (
            is_valid_start
            & is_repeated
            & np.roll(is_repeated, self.half.length - self.length)
        )

    def _by_bucket(
        self, block: _Block, keys: np.ndarray, **columns: np.ndarray
    ) -> pa.Table:
        """Range-partition the sorted keys into one row per non-empty bucket."""
        buckets = (keys >> (self.key_bits - self.bucket_bits)).astype(np.int64)
        run_starts = np.flatnonzero(is_run_start(buckets))
        runs = [
            slice(start, stop) for start, stop in pairwise([*run_starts, len(keys)])
        ]
        routing_cols = {
            "bucket": buckets[run_starts],
            "block": np.full(len(runs), block.rows["block"][0].as_py()),
        }
        compressed_cols = {
            name: _compress_runs(values[run] for run in runs)
            for name, values in columns.items()
        }
        return pa.table(
            routing_cols
            | {"keys": _compress_keys(keys[run] for run in runs)}
            | compressed_cols
        )


def _lookup_repeated_keys(asked: pa.Table) -> pa.Table:
    """Return each block's keys that occur more than once in this bucket."""
    keys, counts = _decompress_keys(asked["keys"])
    sorted_keys = np.sort(keys)
    return _build_key_responses(
        asked, keys, counts, _is_in(keys, sorted_keys[~is_run_start(sorted_keys)])
    )


def _lookup_earlier_windows(asked: pa.Table) -> pa.Table:
    """Return each block's window keys that also occur in an earlier document in another block."""
    asked = asked.sort_by("block")
    keys, counts = _decompress_keys(asked["keys"])
    check_hashes, doc_ids = (
        np.concatenate(_decompress_runs(asked[name])).view(np.int64)
        for name in ("checks", "ids")
    )
    order = np.lexsort((doc_ids, check_hashes, keys))
    is_duplicate = np.empty(len(keys), bool)
    is_duplicate[order] = ~(
        is_run_start(keys[order]) | is_run_start(check_hashes[order])
    )
    return _build_key_responses(asked, keys, counts, is_duplicate)


def _build_key_responses(
    asked: pa.Table, keys: np.ndarray, counts: np.ndarray, mask: np.ndarray
) -> pa.Table:
    runs = [
        keys[start:stop][mask[start:stop]]
        for start, stop in pairwise(counts_to_offsets(counts))
    ]
    has_keys = np.array([len(run) > 0 for run in runs])
    return pa.table(
        {
            "block": asked["block"].filter(has_keys),
            "keys": _compress_keys(run for run in runs if len(run)),
        }
    )


def _is_in(keys: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(keys, pa.array(value_set)).to_numpy(zero_copy_only=False)


def _build_spans(words: Words, mask: np.ndarray) -> pa.Array:
    """Convert a word mask into spans of consecutive word positions for each text."""
    positions = np.flatnonzero(mask)
    text_indices = counts_to_run_indices(words.counts)[positions]
    run_starts = np.flatnonzero(
        is_run_start(positions - np.arange(len(positions))) | is_run_start(text_indices)
    )
    starts = positions[run_starts] - words.offsets[text_indices[run_starts]]
    spans = pa.StructArray.from_arrays(
        [starts, starts + np.diff(run_starts, append=len(positions))], ["start", "end"]
    )
    return as_lists(
        spans,
        counts_to_offsets(
            np.bincount(text_indices[run_starts], minlength=len(words.counts))
        ),
    )


def _compress_runs(runs: Iterator[np.ndarray]) -> pa.Array:
    """Compress runs of 64-bit integers, grouping bytes by significance so that small values compress well."""
    compressor = zstandard.ZstdCompressor(level=1)
    return pa.array(
        [
            compressor.compress(run.view(np.uint8).reshape(-1, 8).T.tobytes())
            for run in runs
        ],
        pa.binary(),
    )


def _decompress_runs(compressed: pa.ChunkedArray) -> list[np.ndarray]:
    decompressor = zstandard.ZstdDecompressor()
    planes = (
        np.frombuffer(decompressor.decompress(run), np.uint8).reshape(8, -1)
        for run in compressed.to_pylist()
    )
    return [np.frombuffer(plane.T.tobytes(), np.uint64) for plane in planes]


def _compress_keys(runs: Iterator[np.ndarray]) -> pa.Array:
    """Delta-encode and compress runs of sorted keys."""
    return _compress_runs(np.ediff1d(run, to_begin=run[0]) for run in runs)


def _decompress_keys(compressed: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decompress delta-encoded runs and return the concatenated keys and the length of each run."""
    runs = [np.cumsum(deltas) for deltas in _decompress_runs(compressed)]
    return np.concatenate([np.empty(0, np.uint64), *runs]), np.array(
        [len(run) for run in runs], np.int64
    )
