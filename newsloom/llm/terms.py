"""Term extraction and feature selection for labelled texts.

A term is either a lowercase word without punctuation or a stem such as ``idiot*``, which matches all longer words
with that prefix.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from string import punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, lit, log, xxhash64

from newsloom.llm.words import (
    Words,
    as_lists,
    texts_from_bytes,
    is_run_start,
    counts_to_offsets,
    counts_to_run_indices,
    slice_batches,
    utf8_bytes,
)

STEM_LENGTHS = range(3, 9)

# Longer words are typically keys, hashes or similar, so only their stems are counted.
MAX_TERM_LENGTH = 40

# Threshold for treating a term as discriminative. About 1 in 100,000 terms reaches it by chance.
MIN_LOG_LIKELIHOOD_RATIO = 10

_WIDE_PUNCTUATION = "«»‹›“”„‘’‚…¡¿–—"
_WITHOUT_PUNCTUATION = np.frombuffer(
    bytes.maketrans(punctuation.encode(), b" " * len(punctuation)).lower(), np.uint8
)


@dataclass(frozen=True)
class TermMatrix:
    """A sparse document-term matrix in coordinate (COO) format."""

    texts: np.ndarray
    terms: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def per_text(self, term_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.texts, self.values * term_weights[self.terms], self.shape[0]
        )

    def per_term(self, text_weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.terms, self.values * text_weights[self.texts], self.shape[1]
        )


class LogTermFrequencies:
    """Log-scaled term frequencies, ``1 + log2(count)``, for each word in each text of a batch."""

    def __init__(self, texts: pa.Array):
        data, offsets = utf8_bytes(texts)
        words = Words.of(texts_from_bytes(_WITHOUT_PUNCTUATION.take(data), offsets))
        normalized = pc.utf8_trim(
            pc.utf8_lower(words.vocabulary), _WIDE_PUNCTUATION
        ).dictionary_encode()
        pairs = np.sort(
            counts_to_run_indices(words.counts) << 32
            | normalized.indices.to_numpy()[words.codes]
        )
        run_starts = np.flatnonzero(is_run_start(pairs))
        self.texts = texts
        self.n_words = words.counts
        self._vocabulary = normalized.dictionary
        self._owners = pairs[run_starts] >> 32
        self._codes = pairs[run_starts] & 0xFFFFFFFF
        self._strengths = 1 + np.log2(np.diff(run_starts, append=len(pairs)))

    @cached_property
    def _forms(self) -> list[tuple[str, pa.Array]]:
        """The vocabulary as whole words and as stems of each length, with nulls where a form does not apply."""
        lengths = pc.utf8_length(self._vocabulary).to_numpy()
        whole_words = pc.if_else(
            (0 < lengths) & (lengths <= MAX_TERM_LENGTH), self._vocabulary, None
        )
        stems = (
            pc.if_else(
                lengths > n, pc.utf8_slice_codeunits(self._vocabulary, 0, n), None
            )
            for n in STEM_LENGTHS
        )
        return [("", whole_words), *(("*", stem) for stem in stems)]

    def matrix(self, terms: Sequence[str]) -> TermMatrix:
        """Build a document-term matrix by summing the log-scaled frequencies of the words matching each term."""
        terms_by_suffix = {
            suffix: pa.array(
                [
                    term.rstrip("*") if term.endswith("*") == bool(suffix) else None
                    for term in terms
                ],
                "string",
            )
            for suffix in ("", "*")
        }
        cell_keys, frequencies = [], []
        for suffix, forms in self._forms:
            term_indices = (
                pc.index_in(forms, terms_by_suffix[suffix], skip_nulls=True)
                .fill_null(-1)
                .to_numpy()[self._codes]
            )
            matches = np.flatnonzero(term_indices >= 0)
            cell_keys.append(self._owners[matches] << 32 | term_indices[matches])
            frequencies.append(self._strengths[matches])
        cell_keys, cell_indices = np.unique(
            np.concatenate(cell_keys), return_inverse=True
        )
        values = np.bincount(cell_indices, np.concatenate(frequencies)).astype(float)
        return TermMatrix(
            cell_keys >> 32,
            cell_keys & 0xFFFFFFFF,
            values,
            (len(self.texts), len(terms)),
        )

    def tally(self, labels: np.ndarray) -> pa.Table:
        """For each ``term``, count distinct (text, word) matches as ``uses`` and sum their labels as ``positive``."""
        uses = np.bincount(self._codes, minlength=len(self._vocabulary))
        positive = np.bincount(
            self._codes, labels[self._owners], len(self._vocabulary)
        ).astype(float)
        terms = (
            pc.binary_join_element_wise(forms.cast("string"), suffix, "")
            for suffix, forms in self._forms
        )
        term_counts = pa.concat_tables(
            pa.table({"term": term, "uses": uses, "positive": positive})
            for term in terms
        )
        by_term = term_counts.drop_null().group_by("term", use_threads=False)
        totals = by_term.aggregate([("uses", "sum"), ("positive", "sum")])
        return totals.rename_columns({"uses_sum": "uses", "positive_sum": "positive"})


@dataclass(frozen=True)
class TrainingExamples:
    """Features and labels for a bounded training sample, restricted to the selected terms."""

    terms: list[str]
    matrix: TermMatrix
    n_words: np.ndarray
    labels: np.ndarray


def collect_examples(
    sample: DataFrame, max_terms: int, known_terms: Sequence[str] = ()
) -> TrainingExamples:
    """Vectorize a bounded sample using the known and most discriminative terms, and collect it to the driver.

    The sample must have a ``text`` column and a ``label`` column with values from 0 to 1.
    """
    terms = sorted({*known_terms, *_select_discriminative_terms(sample, max_terms)})

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            frequencies = LogTermFrequencies(batch["text"])
            matrix = frequencies.matrix(terms)
            offsets = counts_to_offsets(np.bincount(matrix.texts, minlength=len(batch)))
            features = {
                "terms": as_lists(matrix.terms, offsets),
                "values": as_lists(matrix.values, offsets),
            }
            yield pa.record_batch(
                {
                    "key": batch["key"],
                    "label": batch["label"],
                    "n_words": frequencies.n_words,
                }
                | features
            )

    schema = (
        "key long, label double, n_words long, terms array<long>, values array<double>"
    )
    rows = (
        sample.withColumn("key", xxhash64("text"))
        .mapInArrow(vectorize, schema)
        .toArrow()
        .sort_by("key")
    )
    text_indices = counts_to_run_indices(pc.list_value_length(rows["terms"]).to_numpy())
    features = (pc.list_flatten(rows[name]).to_numpy() for name in ("terms", "values"))
    matrix = TermMatrix(text_indices, *features, (len(rows), len(terms)))
    return TrainingExamples(
        terms, matrix, rows["n_words"].to_numpy(), rows["label"].to_numpy()
    )


def _select_discriminative_terms(sample: DataFrame, max_terms: int) -> list[str]:
    """Select terms with mostly positive occurrences, ranked by log-likelihood ratio against the sample's base rate."""

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield from LogTermFrequencies(batch["text"]).tally(
                batch["label"].to_numpy()
            ).to_batches()

    def llr_component(observed: Column, expected_rate: float) -> Column:
        return coalesce(observed * log(observed / (uses * expected_rate)), lit(0.0))

    base_rate = sample.agg(
        (coalesce(F.sum("label"), lit(0)) + 1) / (count("*") + 2)
    ).first()[0]
    uses, positive = col("uses"), col("positive")
    top_terms = (
        sample.mapInArrow(count_terms, "term string, uses long, positive double")
        .groupBy("term")
        .agg(
            F.sum("uses").alias("uses"), F.round(F.sum("positive"), 3).alias("positive")
        )
        .withColumn(
            "surprise",
            llr_component(positive, base_rate)
            + llr_component(uses - positive, 1 - base_rate),
        )
        .filter(
            (positive > uses / 2)
            & (positive > uses * base_rate)
            & (col("surprise") >= MIN_LOG_LIKELIHOOD_RATIO)
        )
        .orderBy(desc("surprise"), "term")
        .limit(max_terms)
    )
    return _drop_redundant_stems({row.term: row.uses for row in top_terms.collect()})


def _drop_redundant_stems(term_counts: dict[str, int]) -> list[str]:
    """Drop a stem if one longer term accounts for all its occurrences, e.g. "tra*" when it only matches "trash"."""
    stem_term_pairs = (
        (f"{term[:length]}*", term)
        for term in term_counts
        for length in range(len(term.rstrip("*")))
    )
    redundant_stems = {
        stem
        for stem, term in stem_term_pairs
        if term_counts.get(stem) == term_counts[term]
    }
    return [term for term in term_counts if term not in redundant_stems]
