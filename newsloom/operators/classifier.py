"""Two naive Bayes classifiers over arrays of distinct ``terms``. Both use all terms, without vocabulary pruning.

With few labels, MLlib's model on hashed terms predicts without a shuffle. However, it is a dense label-by-term matrix,
which does not scale to one label per author. That case uses a sparse table of the observed (term, label) pairs.
"""

from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exp,
    explode,
    get,
    greatest,
    lit,
    log,
    min_by,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from newsloom.operators.skew import join_aggregate
from newsloom.storage import materialize, materialize_with_metric

NUM_HASH_FEATURES = 2**18
TERM_SMOOTHING = 2.0

# Pseudo-count of texts used to smooth a label's term rate towards the term's background rate under other labels.
SMOOTHING_TEXTS = 5

# Prior odds against a term being associated with a label.
ODDS_AGAINST = 30

# Fixed-point scale for weights. Integer sums are order-independent, so identical texts get identical predictions.
WEIGHT_SCALE = 10_000

# Approximate number of terms per block. Each task holds one text block and one label block.
BLOCK_TERMS = 1_000_000

# Terms that occur in at least this fraction of a block's labels are stored as dense rows, which are faster to sum.
FREQUENT_SHARE = 1 / 8

_SCORE_SCHEMA = "score double, log_total double"


def predict_among_few(examples: DataFrame, texts: DataFrame) -> DataFrame:
    """Train on the ``label`` of the examples and classify the texts, with the same output as ``predict_among_many``.

    Uses complement naive Bayes, the variant best suited to imbalanced classes.
    """
    indexer = StringIndexer(inputCol="label", outputCol="number").fit(examples)
    labels = lit(indexer.labels).cast("array<string>")
    label_index = lit(0)
    confidence = when(size(labels) == 1, 1.0)
    scored = texts
    if len(indexer.labels) > 1:
        hasher = HashingTF(
            inputCol="terms", outputCol="features", numFeatures=NUM_HASH_FEATURES
        )
        estimator = NaiveBayes(
            labelCol="number", smoothing=TERM_SMOOTHING, modelType="complement"
        )
        scored = estimator.fit(hasher.transform(indexer.transform(examples))).transform(
            hasher.transform(texts)
        )
        label_index = col("prediction").cast("int")
        confidence = array_max(vector_to_array("probability"))
    return scored.select(
        *texts.drop("terms").columns,
        get(labels, label_index).alias("prediction"),
        F.round(confidence, 6).alias("confidence"),
        get(labels, 0).alias("baseline"),
    )


def predict_among_many(
    examples: DataFrame,
    texts: DataFrame,
    groups: Sequence[str],
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Replace ``terms`` with the most likely ``prediction``, its ``confidence`` and the majority label (``baseline``).

    Each of the ``groups`` has its own labels, and all three outputs are null in a group without examples. The other
    columns must uniquely identify a text. Common terms match a text to nearly all labels in its group, so (text, label)
    pairs are never materialized. Instead, both are hashed into blocks, and each block pair yields one row per text.
    """
    labels = examples.groupBy(*groups, "label").agg(count("*").alias("texts"))
    labels, total_texts = materialize_with_metric(
        labels, "labels", zeroifnull(F.sum("texts"))
    )
    counts = materialize(
        _explode_terms(examples)
        .groupBy(*groups, "label", "term")
        .agg(count("*").alias("hits")),
        "terms",
    )
    baselines = labels.groupBy(*groups).agg(
        min_by("label", struct(-col("texts"), "label")).alias("baseline")
    )
    label_blocks = counts.groupBy(*groups).agg(
        ceil(count("*") / block_terms).alias("label_blocks")
    )
    text_term_count = F.sum(greatest(size("terms"), lit(1)))
    text_blocks = texts.groupBy(*groups).agg(
        ceil(text_term_count / block_terms).alias("text_blocks")
    )
    blocks = text_blocks.join(baselines, list(groups), "left").join(
        label_blocks, list(groups), "left"
    )
    blocks = materialize(blocks, "blocks")

    id_columns = texts.drop("terms").columns
    block_key = [*groups, "text_block", "label_block"]
    queries = texts.join(blocks, list(groups), "left").select(
        *id_columns,
        "baseline",
        "terms",
        _assign_block("text_block", id_columns),
        _explode_blocks("label_block"),
    )
    model = _compute_term_weights(counts, labels, total_texts, groups).join(
        blocks, list(groups)
    )
    model = model.select(
        *groups,
        "label",
        "prior",
        "terms",
        "weights",
        _explode_blocks("text_block"),
        _assign_block("label_block", ["label"]),
    )
    schema = StructType(
        [
            *queries.drop("terms").schema,
            labels.schema["label"],
            *StructType.fromDDL(_SCORE_SCHEMA),
        ]
    )
    scored = (
        queries.groupBy(block_key)
        .cogroup(model.groupBy(block_key))
        .applyInArrow(_score_blocks, schema.toNullable())
    )

    best = scored.groupBy(*id_columns, "baseline").agg(
        min_by("label", struct(-col("score"), "label")).alias("prediction"),
        F.max("score").alias("score"),
        sort_array(collect_list("log_total")).alias("log_totals"),
    )
    normalizer = aggregate(
        "log_totals",
        lit(0.0),
        lambda acc, log_total: acc + exp(log_total - col("score")),
    )
    confidence = when(col("prediction").isNotNull(), F.round(1 / normalizer, 6))
    return best.select(
        *id_columns, "prediction", confidence.alias("confidence"), "baseline"
    )


def _assign_block(name: str, keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), coalesce(f"{name}s", lit(1))).alias(name)


def _explode_blocks(name: str) -> Column:
    return explode(sequence(lit(0), coalesce(f"{name}s", lit(1)) - 1)).alias(name)


def _score_blocks(texts: pa.Table, labels: pa.Table) -> pa.Table:
    """Return each text's best ``label`` in the block, its ``score``, and ``log_total`` (log-sum-exp of all scores)."""
    best_labels = pa.nulls(len(texts), labels["label"].type)
    scores, log_totals = np.full((2, len(texts)), -np.inf)
    if len(texts) and len(labels):
        labels = labels.sort_by("label")
        best_indices = np.zeros(len(texts), np.int64)
        priors = labels["prior"].to_numpy()
        is_baseline = pc.is_in(labels["label"], texts["baseline"][:1]).to_numpy()
        for i, (weights, has_evidence) in enumerate(
            _iter_label_weight_sums(texts["terms"], labels)
        ):
            all_scores = priors + weights / WEIGHT_SCALE
            # A label with no matching terms is a candidate only if it is the baseline.
            candidate_scores = np.where(has_evidence | is_baseline, all_scores, -np.inf)
            best_indices[i], max_score = candidate_scores.argmax(), all_scores.max()
            scores[i] = candidate_scores[best_indices[i]]
            log_totals[i] = max_score + np.log(np.exp(all_scores - max_score).sum())
        best_labels = labels["label"].take(best_indices)
    result = texts.drop_columns("terms").append_column("label", best_labels)
    return result.append_column("score", pa.array(scores)).append_column(
        "log_total", pa.array(log_totals)
    )


def _iter_label_weight_sums(
    texts: pa.ChunkedArray, labels: pa.Table
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each text, yield the sum of term weights per label and a mask of the labels that match any of its terms."""
    terms = pc.list_flatten(labels["terms"]).combine_chunks().dictionary_encode()
    order = np.argsort(terms.indices.to_numpy(), kind="stable")
    term_ids, label_ids, weights = (
        values.to_numpy()[order]
        for values in (
            terms.indices,
            pc.list_parent_indices(labels["terms"]),
            pc.list_flatten(labels["weights"]),
        )
    )
    posting_counts = np.bincount(term_ids)
    end_offsets = np.cumsum(posting_counts)
    is_frequent = posting_counts >= FREQUENT_SHARE * len(labels)
    term_to_row = np.cumsum(is_frequent) - 1
    is_dense = is_frequent[term_ids]
    dense_weights, is_present = (
        np.zeros((is_frequent.sum(), len(labels)), dtype) for dtype in (np.int32, bool)
    )
    dense_indices = term_to_row[term_ids[is_dense]], label_ids[is_dense]
    dense_weights[dense_indices], is_present[dense_indices] = weights[is_dense], True

    text_term_ids = (
        pc.index_in(pc.list_flatten(texts), terms.dictionary).fill_null(-1).to_numpy()
    )
    for start, stop in pairwise(
        [0, *np.cumsum(pc.list_value_length(texts).fill_null(0).to_numpy())]
    ):
        known_ids = text_term_ids[start:stop][text_term_ids[start:stop] >= 0]
        dense_rows = term_to_row[known_ids[is_frequent[known_ids]]]
        rare_ids = known_ids[~is_frequent[known_ids]]
        sums = dense_weights[dense_rows].sum(axis=0, dtype=float)
        has_evidence = is_present[dense_rows].any(axis=0)
        postings = np.repeat(
            end_offsets[rare_ids] - posting_counts[rare_ids].cumsum(),
            posting_counts[rare_ids],
        )
        postings += np.arange(len(postings))
        has_evidence[label_ids[postings]] = True
        yield sums + np.bincount(
            label_ids[postings], weights[postings], len(labels)
        ), has_evidence


def _compute_term_weights(
    counts: DataFrame, labels: DataFrame, total_texts: int, groups: Sequence[str]
) -> DataFrame:
    """Compute the log ``prior``, the observed ``terms`` (possibly none) and their ``weights`` per group and label.

    Each weight is a log-likelihood ratio, scaled by the probability that the term-label association is not by chance.
    """
    hits, texts = col("hits"), col("texts")
    background_rate = (col("term_hits") - hits + 1) / (total_texts - texts + 2)
    rate = (hits + SMOOTHING_TEXTS * background_rate) / (texts + SMOOTHING_TEXTS)
    expected = texts * background_rate
    half_deviance = hits * log(hits / expected) - hits + expected
    weight = log(rate / background_rate) / (1 + ODDS_AGAINST * exp(-half_deviance))
    scaled_weight = (weight.cast("decimal(8, 4)") * WEIGHT_SCALE).cast("int")
    entry = when(hits.isNotNull(), struct("term", scaled_weight.alias("parts")))
    per_label = (
        join_aggregate(
            counts, counts.groupBy("term").agg(F.sum("hits").alias("term_hits")), "term"
        )
        .join(labels, [*groups, "label"], "right")
        .groupBy(*groups, "label")
        .agg(log(F.max("texts")).alias("prior"), collect_list(entry).alias("all"))
    )
    return per_label.withColumns(
        {"terms": col("all.term"), "weights": col("all.parts")}
    ).drop("all")


def _explode_terms(texts: DataFrame) -> DataFrame:
    return texts.withColumn("term", explode("terms")).drop("terms")
