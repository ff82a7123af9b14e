import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import TaskContext
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from newsloom.llm import packing, tokens
from newsloom.llm.bin_completion import best_fit, pack
from newsloom.llm.packing import assemble_sequences, pack_pieces, tokenise_into_pieces
from newsloom.llm.queries import sequence_packing
from newsloom.llm.tokens import TokenEncoder, read_tokenizer
from newsloom.tally import MetricsObserver
from tests.llm.corpora import (
    as_multiset,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)

EDGE_CASE_FRAGMENTS = [
    *"ab  Z\n\n\t\r.,'1é—ж😀\x00\x1c\x85\xa0\u2003\u3000\u0301",
    "'s",
    "'re",
    " the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_str(read_tokenizer())


def optimal_bin_count(sizes, capacity, residuals=()):
    if not sizes:
        return len(residuals)
    options = [(*residuals, capacity - sizes[0])]
    options += [
        (*residuals[:i], residual - sizes[0], *residuals[i + 1 :])
        for i, residual in enumerate(residuals)
        if residual >= sizes[0]
    ]
    return min(
        optimal_bin_count(sizes[1:], capacity, option)
        for option in {tuple(sorted(option)) for option in options}
    )


def assert_contiguous(layout, capacity):
    end_offsets = defaultdict(int)
    for piece in sorted(layout, key=lambda piece: piece.offset):
        assert piece.offset == end_offsets[piece.sequence_id]
        end_offsets[piece.sequence_id] += piece.length
    assert max(end_offsets.values()) <= capacity


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_encoder_matches_reference_tokenizer(name):
    tokenizer_json = read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{name}")
    rng = random.Random(0)
    encoder = TokenEncoder(tokenizer_json)
    tokenizer = Tokenizer.from_str(tokenizer_json)
    for batch_size in (1, 3000, 3000):
        texts = [
            "",
            *(
                "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randrange(25)))
                for _ in range(batch_size - 1)
            ),
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(["before", *texts])[1:]).to_pylist() == expected


def test_full_encoder_cache_evicts_entries_for_new_words(tokenizer, monkeypatch):
    def spy_encode_whole(texts):
        cache_misses.extend(texts.to_pylist())
        return encode_whole(texts)

    encoder = TokenEncoder(read_tokenizer())
    rng = random.Random(0)
    cache_misses = []
    encode_whole = encoder._encode_whole
    monkeypatch.setattr(encoder, "_encode_whole", spy_encode_whole)
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 200)
    first_text, second_text = (
        "".join(" " + "".join(rng.choices("abcdefgh", k=7)) for _ in range(n))
        for n in (1000, 100)
    )
    for text in (first_text, second_text, second_text):
        cache_misses.clear()
        assert (
            encoder.encode(pa.array([text]))[0].as_py()
            == tokenizer.encode(text, add_special_tokens=False).ids
        )
    assert cache_misses == []
    assert len(encoder._known_words) <= 200


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.integers(1, 40) | st.integers(8, 20), max_size=10))
def test_exhaustive_search_finds_optimal_bin_count(sizes):
    bins = pack(sizes, 40, effort=10**6)
    assert sorted(size for contents in bins for size in contents) == sorted(sizes)
    assert all(sum(contents) <= 40 for contents in bins)
    assert len(bins) == optimal_bin_count(sorted(sizes, reverse=True), 40)


def test_search_outperforms_best_fit_and_preserves_all_items():
    sizes = [51] * 60 + [27] * 60 + [26] * 60 + [23] * 120
    packings = [pack(sizes, 100, effort) for effort in (0, 300, 1000, 10**5)]
    assert all(
        sorted(size for contents in bins for size in contents) == sorted(sizes)
        for bins in packings
    )
    assert (
        len(best_fit(sizes, 100))
        == len(packings[0])
        == 110
        > len(packings[1])
        > len(packings[3])
        == 90
    )


def test_handles_edge_cases_and_column_name_collisions(spark, tokenizer, tmp_path):
    expected = []
    for doc_id, text, *_ in edge_case_rows():
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        pieces = enumerate(zip(starts, np.split(ids, starts[1:])))
        expected += [
            (doc_id, piece_index, start, len(piece), zlib.crc32(piece))
            for piece_index, (start, piece) in pieces
        ]
    with_clashing_columns(documents(spark, edge_case_rows())).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    layout = sequence_packing(spark, str(tmp_path))
    assert as_multiset(
        layout.select("doc_id", "piece", "start", "length", "ids_crc32")
    ) == as_multiset(expected)
    assert_contiguous(layout.collect(), 2048)


def test_documents_round_trip_through_packed_sequences(spark, tokenizer):
    rows = [(doc_id, random_text(doc_id, doc_id)) for doc_id in range(60)]
    pieces = tokenise_into_pieces(documents(spark, rows), capacity=64, end_token=50256)
    pieces_by_doc = defaultdict(dict)
    for sequence in assemble_sequences(
        pack_pieces(pieces, capacity=64, group_pieces=30)
    ).collect():
        ids = np.frombuffer(sequence.ids, "<u4").tolist()
        assert len(ids) == sequence.length <= 64
        for piece in sequence.pieces:
            pieces_by_doc[piece.doc_id][piece.piece] = ids[
                piece.offset : piece.offset + piece.length
            ]
    for doc_id, text in rows:
        ids = [
            token
            for _, piece in sorted(pieces_by_doc[doc_id].items())
            for token in piece
        ]
        assert (
            tokenizer.decode(ids, skip_special_tokens=False) == f"{text}<|endoftext|>"
        )


def test_sample_sequence_count_is_near_lower_bound(spark, sample_dir):
    layout = sequence_packing(spark, sample_dir).collect()
    assert_contiguous(layout, 2048)
    assert (
        len({piece.sequence_id for piece in layout})
        <= sum(piece.length for piece in layout) // 2048 + 2
    )


def test_groups_are_packed_in_parallel_even_for_small_input(spark, monkeypatch):
    def tag_with_partition_id(table, *_):
        partition_ids = [TaskContext.get().partitionId()] * len(table)
        return pa.table(
            {
                "number": table["number"],
                "sequence_id": partition_ids,
                "offset": partition_ids,
            }
        )

    monkeypatch.setattr(packing, "_pack_group", tag_with_partition_id)
    packed_df = pack_pieces(spark.range(1, 401).toDF("length"), group_pieces=10)
    assert packed_df.select("sequence_id").distinct().count() >= 8


def test_pieces_are_computed_once_when_observed_metrics_are_lost(spark, monkeypatch):
    def count_rows(batches):
        for batch in batches:
            rows_computed.add(len(batch))
            yield batch

    rows_computed = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        MetricsObserver,
        "values",
        lambda observer: tuple(observer._source.agg(*observer._measures).first()),
    )
    assert (
        pack_pieces(
            spark.range(1, 51).toDF("length").mapInArrow(count_rows, "length long")
        ).count()
        == 50
    )
    assert rows_computed.value == 50


def test_empty_input_returns_no_sequences(spark):
    assert (
        assemble_sequences(
            pack_pieces(tokenise_into_pieces(documents(spark, [])))
        ).count()
        == 0
    )


def test_rejects_piece_exceeding_capacity(spark):
    with pytest.raises(PythonException, match="from 1 to 8 tokens"):
        pack_pieces(spark.createDataFrame([(9,)], "length long"), capacity=8).collect()
