import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from newsloom.llm.label_model import LabelModel
from newsloom.llm.queries import toxicity_scores
from newsloom.llm.terms import LogTermFrequencies
from newsloom.llm.toxicity import score_toxicity, train_toxicity_model
from newsloom.llm.voters import LEXICONS, PATTERNS, LabelingFunctions
from tests.llm.corpora import (
    as_multiset,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


def make_toxic_rows(toxic_words):
    """Generate synthetic texts, appending a few of the given toxic words to every fifth one."""
    rng = random.Random(0)
    return [
        (
            doc_id,
            " ".join(
                [
                    random_text(doc_id, rng.randrange(20, 200)),
                    *rng.choices(toxic_words, k=0 if doc_id % 5 else 5),
                ]
            ),
        )
        for doc_id in range(100, 400)
    ]


def predictions(spark, model, texts):
    return [
        row.predicted
        for row in score_toxicity(documents(spark, enumerate(texts)), model)
        .sort("doc_id")
        .collect()
    ]


def test_label_model_recovers_precisions_without_double_counting_correlated_votes():
    rng = np.random.default_rng(0)
    true_labels = rng.random(200_000) < 0.2
    vote_rates = np.where(
        true_labels[:, None], [0.9, 0.7, 0.6, 0.5, 0.8], [0.02, 0.05, 0.1, 0.2, 0.1]
    )
    votes = rng.random(vote_rates.shape) < vote_rates
    votes = np.column_stack(
        [votes, votes[:, 3] ^ (rng.random(len(votes)) < 0.02)]
    ).astype(np.uint8)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = LabelModel.fit(
        patterns,
        counts,
        0.1 + 0.8 * patterns[:, :3].mean(axis=1),
        np.full(len(counts), np.nan),
    )

    assert model.prevalence == pytest.approx(0.2, abs=0.02)
    assert model.precisions == pytest.approx(
        [true_labels[fired == 1].mean() for fired in votes.T], abs=0.04
    )
    assert model.parents[5] == 3 or model.parents[3] == 5
    assert model.correlations[3, 5] > 0.9 > 0.1 > abs(model.correlations[1, 2])
    correlated_votes = np.array([[0, 0, 0, 1, 0, 1]], np.uint8)
    assert model.posterior(correlated_votes)[0] == pytest.approx(
        true_labels[(votes == correlated_votes).all(1)].mean(), abs=0.01
    )


def test_term_frequencies_are_log_scaled_and_ignore_case_and_punctuation():
    matrix = LogTermFrequencies(
        pa.array(["«Fool!» fool, FOOL fool foolish", "", "Ärger"])
    ).matrix(["fool", "fool*", "ärg*"])
    assert list(zip(matrix.texts, matrix.terms, matrix.values)) == [
        (0, 0, 3),
        (0, 1, 1),
        (2, 2, 1),
    ]


def test_labeling_functions_fire_on_matching_text():
    labeling_functions = LabelingFunctions(LEXICONS, PATTERNS)
    votes = labeling_functions.vote(
        LogTermFrequencies(
            pa.array(
                [
                    "Shut up, you are such a stupid fool",
                    "Thank you for the foolproof plan",
                ]
            )
        )
    )
    assert [
        [name for name, fired in zip(labeling_functions.names, row) if fired]
        for row in votes
    ] == [
        ["insults_1", "insults_2", "insults_dense", "name_calling", "dismissal"],
        ["courtesy"],
    ]


def test_classifier_learns_out_of_lexicon_words_without_labels(spark):
    model = train_toxicity_model(
        documents(spark, make_toxic_rows(["idiot", "scum", "crap", "grumbo", "grumbo"]))
    )
    baseline_score, new_word_score = model.classifier.score(
        pa.array([random_text(1, 50), f"{random_text(1, 50)} grumbo grumbo"])
    )
    assert "grumbo" not in model.voters.terms and new_word_score > 5 * baseline_score
    assert predictions(
        spark, model, [random_text(1, 50), "what a vile, stupid clown"]
    ) == [0, 1]


def test_classifier_learns_non_english_toxicity_from_labels(spark):
    rows = make_toxic_rows(
        [f"zorg{suffix}" for suffix in ("ul", "ax", "é", "ino", "eth")]
    )
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows[:80]] + [
        (None, 1),
        (399, None),
        (999, 1),
        (100, 0),
    ]
    docs = with_clashing_columns(documents(spark, rows + edge_case_rows()))
    model = train_toxicity_model(
        docs,
        spark.createDataFrame(labels, "doc_id long, toxic int"),
        max_training_docs=200,
    )
    text_with_toxic_suffix = (
        random_text(2, 20_000) + " Zorgul zorgax zorgino zorgeth zorgé zorgish"
    )
    assert predictions(
        spark,
        model,
        [
            random_text(2, 20_000),
            text_with_toxic_suffix,
            "zorgo zorgu zorgi zorga zorgy",
        ],
    ) == [0, 1, 1]

    scores = score_toxicity(
        with_clashing_columns(documents(spark, edge_case_rows())), model
    ).collect()
    assert as_multiset((row.doc_id, row.predicted) for row in scores) == as_multiset(
        (row[0], 0) for row in edge_case_rows()
    )
    assert len({row.score for row in scores if row.doc_id in (1, 2, 3)}) == 1


def test_training_and_scoring_handle_empty_input(spark):
    model = train_toxicity_model(documents(spark, []))
    assert predictions(
        spark, model, [None, "a fine day", "pathetic worthless idiot"]
    ) == [0, 0, 1]
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_held_out_precision_and_recall(spark, large_sample_dir):
    labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    held_out = (
        toxicity_scores(spark, large_sample_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    true_positives = F.sum(col("predicted") * col("toxic"))
    precision, recall = held_out.agg(
        true_positives / F.sum("predicted"), true_positives / F.sum("toxic")
    ).first()
    assert precision > 0.95 and recall > 0.88
