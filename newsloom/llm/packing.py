"""Pack documents into training sequences, splitting only those longer than one sequence.

Texts are tokenised map-side. The piece lengths are hash-partitioned into groups of bounded size, so each group reflects
the length distribution of the corpus. Each group is then packed with the bin completion algorithm.

Null text is treated as empty and yields only the end token. Every row is packed, including duplicates and rows with
null ids. Very long texts are split into multiple pieces, and pieces of equal length are placed in row order. Other
document columns are ignored, regardless of name. Empty input produces no pieces or sequences.
"""

import math
from collections import defaultdict, deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from newsloom.llm.bin_completion import pack
from newsloom.llm.corpus import select_id_and_text
from newsloom.llm.tokens import TokenEncoder, read_tokenizer
from newsloom.llm.words import (
    counts_to_offsets,
    counts_to_run_indices,
    counts_to_run_positions,
    slice_batches,
)
from newsloom.storage import materialize

SEQUENCE_TOKENS = 2048
END_TOKEN = 0

# Each group wastes about half a sequence, which is 0.01% of its sequences at this group size.
PIECES_PER_GROUP = 12_000

# Maximum search steps per piece when packing a group. This only limits the improvement over best fit.
EFFORT_PER_PIECE = 30

# A group is small in bytes but takes up to half a second to pack, so tasks are sized by group count, not data size.
GROUPS_PER_TASK = 4

TOKENISED_BYTES = 6 * 1024 * 1024

_PLACEMENT_SCHEMA = "number long, sequence_id long, offset long"


def tokenise_into_pieces(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
    end_token: int = END_TOKEN,
) -> DataFrame:
    """Return one row per piece with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian uint32).

    Each document is encoded as its token ids plus the end token. If that exceeds ``capacity``, it is split into pieces
    of that length, with the remainder in the first piece. The tokenizer file only needs to exist on the driver.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        {"definition": read_tokenizer(tokenizer_path)}
    )

    def tokenise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Workers reuse broadcast values across tasks, so storing the encoder there preserves its word cache.
        if "encoder" not in tokenizer_bc.value:
            tokenizer_bc.value["encoder"] = TokenEncoder(
                tokenizer_bc.value["definition"]
            )
        for batch in slice_batches(batches, TOKENISED_BYTES):
            yield _split_into_pieces(
                batch["doc_id"],
                tokenizer_bc.value["encoder"].encode(batch["text"]),
                capacity,
                end_token,
            )

    return select_id_and_text(docs).mapInArrow(
        tokenise_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    group_pieces: int = PIECES_PER_GROUP,
    max_steps_per_piece: int = EFFORT_PER_PIECE,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, replacing any columns with those names.

    Only ``length`` is read; values outside 1 to ``capacity`` raise an error. Other columns are passed through.
    """
    indexed_pieces = pieces.drop("sequence_id", "offset").select(
        struct("*").alias("piece"), monotonically_increasing_id().alias("number")
    )
    indexed_pieces = materialize(indexed_pieces, "pieces")
    num_groups = max(math.ceil(indexed_pieces.count() / group_pieces), 1)
    placements = (
        indexed_pieces.select(
            "number",
            "piece.length",
            pmod(xxhash64("number"), lit(num_groups)).alias("group"),
        )
        .repartition(math.ceil(num_groups / GROUPS_PER_TASK), "group")
        .groupBy("group")
        .applyInArrow(
            lambda group: _pack_group(group, capacity, max_steps_per_piece),
            _PLACEMENT_SCHEMA,
        )
    )
    return indexed_pieces.join(placements, "number").select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence with ``sequence_id``, ``length``, ``ids`` and ``pieces`` (for attention masks)."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "length", "doc_id", "piece", "ids"))
    )
    return (
        packed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            aggregate(
                "pieces.ids", lit(b""), lambda acc, token_ids: concat(acc, token_ids)
            ).alias("ids"),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )


def _split_into_pieces(
    doc_ids: pa.Array, encoded: pa.ListArray, capacity: int, end_token: int
) -> pa.RecordBatch:
    offsets = encoded.offsets.to_numpy().astype(np.int64)
    token_ids = np.insert(encoded.values.to_numpy(), offsets[1:], end_token).astype(
        "<u4"
    )
    doc_lengths = np.diff(offsets) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_indices = counts_to_run_indices(piece_counts)
    piece_indices = counts_to_run_positions(piece_counts)
    ends = (
        doc_lengths[doc_indices]
        - (piece_counts[doc_indices] - 1 - piece_indices) * capacity
    )
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer(
            (counts_to_offsets(lengths) * token_ids.itemsize).astype(np.int32)
        ),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(pa.binary(), len(piece_indices), buffers),
        }
    )


def _pack_group(group: pa.Table, capacity: int, max_steps_per_piece: int) -> pa.Table:
    group = group.sort_by("number")
    lengths = group["length"].to_pylist()
    if not all(length and 0 < length <= capacity for length in lengths):
        raise ValueError(f"Every piece must have from 1 to {capacity} tokens")
    rows_by_length = defaultdict(deque)
    for row_index, length in enumerate(lengths):
        rows_by_length[length].appendleft(row_index)

    sequence_ids = [0] * len(lengths)
    offsets = [0] * len(lengths)
    first_sequence_id = group["group"][0].as_py() << 32
    for sequence_id, piece_lengths in enumerate(
        pack(lengths, capacity, max_steps_per_piece * len(lengths)), first_sequence_id
    ):
        offset = 0
        for length in piece_lengths:
            row_index = rows_by_length[length].pop()
            sequence_ids[row_index], offsets[row_index] = sequence_id, offset
            offset += length
    return pa.table(
        {"number": group["number"], "sequence_id": sequence_ids, "offset": offsets}
    )
