"""Toxicity scoring with weak supervision.

Lexicon and regex labeling functions vote on every training document (``voters``). A generative model estimates their
accuracies and correlations from the votes and assigns each document a posterior label (``label_model``). A linear
classifier over terms is trained on the posteriors, and only that classifier scores the corpus. Manual labels are
optional: they anchor the label model and add a learned lexicon for abuse that the supplied lexicons miss.

Null text is treated as empty and scored like a text with no informative terms. Null labels and labels with null or
unknown ids are ignored; a document with conflicting labels counts as toxic. Rows are scored independently and without
truncation, so duplicate rows and null ids each get a result. Without training data, only the supplied lexicons raise
a score. Extra columns are ignored regardless of name. Empty input produces empty output.
"""

from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, coalesce, col

from newsloom.llm.corpus import select_id_and_text, hash_to_unit_interval
from newsloom.llm.label_model import LabelModel, sigmoid
from newsloom.llm.optimizer import Adam
from newsloom.llm.terms import TrainingExamples, LogTermFrequencies, collect_examples
from newsloom.llm.voters import LEXICONS, PATTERNS, LabelingFunctions, learn_lexicon
from newsloom.llm.words import slice_batches
from newsloom.storage import materialize

THRESHOLD = 0.7
MAX_TRAINING_DOCS = 12_000
MAX_TERMS = 2_000

# Initial weight of lexicon terms. The penalties regularize the shared lexicon weights and the intercept toward their
# initial values, and the per-term deltas toward zero.
LEXICON_WEIGHT = 2.0
SHARED_PENALTY = 0.03
TERM_PENALTY = 0.3
NEW_TERM_PENALTY = 1.5
STEPS = 500

# Feature dropout rate per step. Without it, the classifier would learn only the labeling functions' terms.
DROPOUT = 0.2


@dataclass(frozen=True)
class LinearClassifier:
    """Logistic regression on log term frequencies, with an intercept and a text length feature."""

    terms: list[str]
    term_weights: np.ndarray
    base_weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: TrainingExamples, lexicons: Collection[Sequence[str]]
    ) -> "LinearClassifier":
        """Fit on soft labels. Term weights are non-negative so that harmless words cannot outweigh abuse.

        A term's weight is its lexicon's shared weight plus a delta, so a few examples generalize to the whole lexicon.
        """
        membership = np.array(
            [np.isin(examples.terms, list(lexicon)) for lexicon in lexicons], float
        )
        is_new = ~membership.any(axis=0)
        membership = membership / np.maximum(membership.sum(axis=0), 1)
        base = _base_features(examples.n_words)
        base_prior = np.array([-2 * LEXICON_WEIGHT, 0])
        deltas = np.zeros(len(is_new))
        shared = np.full(len(lexicons), LEXICON_WEIGHT)
        base_weights = base_prior.copy()
        optimizer = Adam([deltas, shared, base_weights])
        rng = np.random.default_rng(0)
        for step in range(STEPS):
            keep_mask = rng.random(len(examples.matrix.values)) >= DROPOUT
            features = replace(
                examples.matrix, values=examples.matrix.values * keep_mask
            )
            errors = (
                sigmoid(
                    features.per_text(deltas + shared @ membership)
                    + base @ base_weights
                )
                - examples.labels
            )
            term_gradients = features.per_term(errors)
            gradients = [
                term_gradients + TERM_PENALTY * deltas + NEW_TERM_PENALTY * is_new,
                membership @ term_gradients
                + SHARED_PENALTY * (shared - LEXICON_WEIGHT),
                errors @ base + SHARED_PENALTY * (base_weights - base_prior),
            ]
            optimizer.step(gradients, 0.1 * (1 - step / STEPS))
            np.maximum(deltas, -shared @ membership, out=deltas)
        weights = deltas + shared @ membership
        active_indices = np.flatnonzero(weights > 0)
        return cls(
            [examples.terms[term_idx] for term_idx in active_indices],
            weights[active_indices],
            base_weights,
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        term_freqs = LogTermFrequencies(texts)
        term_logits = term_freqs.matrix(self.terms).per_text(self.term_weights)
        return sigmoid(
            term_logits + _base_features(term_freqs.n_words) @ self.base_weights
        )


@dataclass(frozen=True)
class ToxicityModel:
    voters: LabelingFunctions
    label_model: LabelModel
    classifier: LinearClassifier


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lexicons: Mapping[str, Sequence[str]] = LEXICONS,
    patterns: Mapping[str, str] = PATTERNS,
    max_training_docs: int = MAX_TRAINING_DOCS,
    max_terms: int = MAX_TERMS,
) -> ToxicityModel:
    """Train a toxicity model on ``docs`` and, if provided, the 0/1 ``toxic`` column of ``labels``.

    The label model is fitted on the votes of all documents. The learned lexicon and the classifier are each fitted on
    a sample of at most ``max_training_docs`` labeled documents, using its ``max_terms`` most informative terms.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)
    labels = (
        spark.createDataFrame([], "doc_id long, toxic int")
        if labels is None
        else labels
    )
    labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    labels = materialize(
        labels.agg(F.max(col("toxic") > 0).cast("double").alias("label")), "labels"
    )

    learned_lexicon = learn_lexicon(
        collect_examples(
            _sample_training_docs(texts, labels, max_training_docs), max_terms
        )
    )
    lfs = LabelingFunctions({**lexicons, "learned": learned_lexicon}, patterns)
    votes = materialize(
        _compute_votes(texts, lfs).join(labels, "doc_id", "left"), "votes"
    )
    label_model = _fit_label_model(votes, lfs)

    @arrow_udf("double")
    def posterior(packed_votes: pa.Array) -> pa.Array:
        return pa.array(label_model.posterior(_unpack_votes(packed_votes, lfs)))

    soft_labels = votes.select(
        "doc_id", coalesce("label", posterior("votes")).alias("label")
    )
    examples = collect_examples(
        _sample_training_docs(texts, soft_labels, max_training_docs),
        max_terms,
        lfs.terms,
    )
    return ToxicityModel(
        lfs,
        label_model,
        LinearClassifier.fit(examples, [*lexicons.values(), learned_lexicon]),
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each document's ``doc_id``, text-only ``score`` and ``predicted`` (1 if ``score >= threshold``)."""
    classifier = model.classifier

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "score": classifier.score(batch["text"])}
            )

    scores = select_id_and_text(docs).mapInArrow(
        score_batches, "doc_id long, score double"
    )
    return scores.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_training_docs(
    texts: DataFrame, labels: DataFrame, max_docs: int
) -> DataFrame:
    """Sample ``text`` and ``label`` for up to ``max_docs`` ids, deduplicated so that no text dominates the sample."""
    sampled_labels = (
        labels.filter(
            hash_to_unit_interval("doc_id") < max_docs / max(labels.count(), 1)
        )
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .orderBy(hash_to_unit_interval("doc_id"))
        .limit(max_docs)
    )
    sample = (
        texts.join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
    )
    return materialize(
        sample.groupBy("text").agg(F.max("label").alias("label")), "sample"
    )


def _compute_votes(texts: DataFrame, lfs: LabelingFunctions) -> DataFrame:
    """Return each document's ``votes``, packed as one bit per labeling function."""

    def apply_lfs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            bits = np.packbits(lfs.vote(LogTermFrequencies(batch["text"])), axis=1)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "votes": pa.array(map(bytes, bits), pa.binary()),
                }
            )

    return texts.mapInArrow(apply_lfs, "doc_id long, votes binary")


def _unpack_votes(packed_votes: pa.Array, lfs: LabelingFunctions) -> np.ndarray:
    bits = np.frombuffer(b"".join(packed_votes.to_pylist()), np.uint8).reshape(
        -1, -(-len(lfs.names) // 8)
    )
    return np.unpackbits(bits, axis=1, count=len(lfs.names))


def _fit_label_model(votes: DataFrame, lfs: LabelingFunctions) -> LabelModel:
    """Fit on counts per vote pattern, so driver memory depends on the labeling functions rather than corpus size."""
    counts = (
        votes.groupBy("votes", "label")
        .count()
        .toArrow()
        .sort_by([("votes", "ascending"), ("label", "ascending")])
    )
    patterns = _unpack_votes(counts["votes"], lfs)
    return LabelModel.fit(
        patterns,
        counts["count"].to_numpy(),
        lfs.first_guess(patterns),
        counts["label"].to_numpy(),
    )


def _base_features(n_words: np.ndarray) -> np.ndarray:
    """Return the intercept column and a log-length feature that is zero for a medium-length text."""
    return np.column_stack([np.ones(len(n_words)), np.log((n_words + 50) / 300)])
