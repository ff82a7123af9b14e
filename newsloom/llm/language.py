"""Language identification with a byte-level convolutional network.

The network is trained on windows from a bounded sample of labelled texts. At inference, the full text is split into
windows and their probabilities are averaged, weighted by window length in bytes.

Text that is null or has no letters is labelled ``und`` with score 0, as is all text if there was no training data. Rows
with a null ``lang`` or no letters are excluded from training. Rows are scored independently, so duplicate rows and null
ids each get a result. Ties between languages are broken by name. Other columns are ignored, regardless of name. Empty
input returns an empty result.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, broadcast, col, greatest, length, lit

from newsloom.llm.byte_network import ByteNetwork
from newsloom.llm.corpus import select_id_and_text, hash_to_unit_interval, text_or_empty
from newsloom.llm.words import (
    counts_to_offsets,
    counts_to_run_indices,
    counts_to_run_positions,
    slice_batches,
    utf8_bytes,
)

UNDETERMINED = "und"
WINDOW_BYTES = 128


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Up to ``max_docs`` texts, split evenly by language, yield ``windows_per_doc`` windows each."""

    max_docs: int = 12_000
    windows_per_doc: int = 6
    widths: tuple[int, ...] = (2, 3, 4, 5)
    filters_per_width: int = 16
    steps: int = 600
    batch_size: int = 48
    learning_rate: float = 0.02
    seed: int = 0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    network: ByteNetwork | None

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the most likely language of each text and its probability."""
        if self.network is None:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        windows, window_lengths, window_counts = _build_byte_windows(texts)
        weighted_probs = (
            self.network.probabilities(windows) * np.maximum(window_lengths, 1)[:, None]
        )
        totals = np.add.reduceat(weighted_probs, counts_to_offsets(window_counts)[:-1])
        return pa.array(self.languages).take(totals.argmax(axis=1)), totals.max(
            axis=1
        ) / totals.sum(axis=1)


def train_language_model(
    labelled_docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train the network on the ``text`` and ``lang`` columns. Training is deterministic for the same input rows."""
    labelled_docs = labelled_docs.select(
        text_or_empty().alias("text"), col("lang").cast("string")
    )
    excerpts = _sample_excerpts(labelled_docs.filter(col("lang").isNotNull()), config)
    if not excerpts:
        return LanguageModel((), None)
    languages, class_ids = np.unique(
        [lang for lang, _ in excerpts], return_inverse=True
    )
    windows, _, window_counts = _build_byte_windows(
        pa.array([excerpt for _, excerpt in excerpts])
    )
    network = ByteNetwork(
        len(languages), config.widths, config.filters_per_width, config.seed
    )
    first_windows = windows[counts_to_offsets(window_counts)[:-1]]
    network.fit(
        first_windows, class_ids, config.steps, config.batch_size, config.learning_rate
    )
    return LanguageModel(tuple(languages.tolist()), network)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id``, ``lang_pred`` and probability ``score``, predicted from the text alone."""

    def predict_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            languages, scores = model.predict(batch["text"])
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "lang_pred": pc.if_else(
                        batch["has_letter"], languages, UNDETERMINED
                    ),
                    "score": pc.if_else(batch["has_letter"], scores, 0.0),
                }
            )

    texts = select_id_and_text(docs).withColumn("has_letter", _has_letter())
    return texts.mapInArrow(
        predict_batches, "doc_id long, lang_pred string, score double"
    )


def _sample_excerpts(
    labelled_docs: DataFrame, config: TrainingConfig
) -> list[tuple[str, str]]:
    """Return (language, excerpt) pairs of evenly spaced, window-sized excerpts from a stratified sample of texts."""
    lang_counts = (
        labelled_docs.groupBy("lang").count().limit(config.max_docs + 1).collect()
    )
    if len(lang_counts) > config.max_docs:
        raise ValueError(
            f"There are more languages than the {config.max_docs} training documents"
        )
    if not lang_counts:
        return []
    fractions = [
        (lang, config.max_docs / len(lang_counts) / count)
        for lang, count in lang_counts
    ]
    fractions = broadcast(
        labelled_docs.sparkSession.createDataFrame(
            pa.table(list(zip(*fractions)), ["lang", "share"])
        )
    )

    stride = greatest(length("text") - WINDOW_BYTES, lit(0)) / max(
        config.windows_per_doc - 1, 1
    )
    starts = ((stride * i).cast("int") + 1 for i in range(config.windows_per_doc))
    excerpts = array(
        *(col("text").substr(start, lit(WINDOW_BYTES)) for start in starts)
    )
    sample = (
        labelled_docs.join(fractions, "lang")
        .withColumn("draw", hash_to_unit_interval("text") / col("share"))
        .filter((col("draw") < 1) & _has_letter())
        .select("draw", "lang", excerpts.alias("excerpts"))
        .distinct()
        .orderBy("draw", "lang")
        .limit(config.max_docs)
    )
    return [(row.lang, excerpt) for row in sample.collect() for excerpt in row.excerpts]


def _build_byte_windows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return zero-padded byte windows of the lowercased texts, their unpadded lengths, and window counts per text."""
    data, offsets = utf8_bytes(pc.utf8_lower(texts))
    window_counts = np.maximum(-(-np.diff(offsets) // WINDOW_BYTES), 1)
    text_indices = counts_to_run_indices(window_counts)
    starts = (
        offsets[text_indices] + counts_to_run_positions(window_counts) * WINDOW_BYTES
    )
    window_lengths = np.minimum(offsets[text_indices + 1] - starts, WINDOW_BYTES)
    windows = sliding_window_view(np.pad(data, (0, WINDOW_BYTES)), WINDOW_BYTES)[starts]
    partial_indices = np.flatnonzero(window_lengths < WINDOW_BYTES)
    windows[partial_indices] *= (
        np.arange(WINDOW_BYTES) < window_lengths[partial_indices, None]
    )
    return windows, window_lengths, window_counts


def _has_letter() -> Column:
    return col("text").rlike(r"\p{L}")
