import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, count

from newsloom.llm.byte_network import ByteNetwork
from newsloom.llm.language import (
    TrainingConfig,
    identify_languages,
    train_language_model,
)
from newsloom.llm.queries import language_id
from tests.llm.corpora import (
    as_multiset,
    documents,
    edge_case_rows,
    with_clashing_columns,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "ka": ["ka", "to", "mi", "ru"],
    "st": ["stru", "bö", "nk", "ße"],
    "zh": ["жи", "да", "ло", "ю"],
}
FAST_TRAINING = TrainingConfig(max_docs=60, steps=80)


def generate_text(language, n_words, seed=0):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def training_rows():
    languages = ["ka"] * 400 + ["st"] * 30 + ["zh"] * 8
    return [
        (seed, generate_text(language, 10 + seed % 50, seed), language)
        for seed, language in enumerate(languages)
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [
        (1, None, "no"),
        (2, "1234 !", "no"),
        (3, generate_text("ka", 30), None),
    ]
    return train_language_model(
        with_clashing_columns(documents(spark, training_rows() + invalid_rows)),
        FAST_TRAINING,
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(3, (1, 3), 2)
    for name in ("embedding", "filters", "filter_bias", "weights", "class_bias"):
        setattr(
            network,
            name,
            getattr(network, name).astype(float) * (50 if name == "weights" else 1),
        )
    windows = rng.integers(8, size=(5, 12), dtype=np.uint8)
    labels = rng.integers(3, size=5)

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), labels]).mean()

    for parameter, gradient in zip(
        network.parameters, network.gradients(windows, labels)
    ):
        perturbation = 1e-7 * rng.standard_normal(parameter.shape) * (gradient != 0)
        baseline_loss = compute_loss()
        parameter += perturbation
        assert gradient.any() and compute_loss() - baseline_loss == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-3
        )


def test_learns_rare_languages_and_predicts_from_full_text(spark, model):
    texts = [
        generate_text("ka", 5, -1),
        generate_text("st", 40, -2),
        generate_text("zh", 40).upper(),
        generate_text("ka", 2000) + generate_text("zh", 9000),
    ]
    result = (
        identify_languages(documents(spark, enumerate(texts)), model)
        .orderBy("doc_id")
        .collect()
    )
    assert model.languages == ("ka", "st", "zh")
    assert [row.lang_pred for row in result] == ["ka", "st", "zh", "zh"]
    assert result[2].score > 0.95 > result[3].score > 0.5


def test_handles_edge_cases_and_column_name_collisions(spark, model):
    rows = [*edge_case_rows(), (9, "12 + 😀")]
    result = identify_languages(
        with_clashing_columns(documents(spark, rows)), model
    ).collect()
    assert as_multiset(row[:1] for row in result) == as_multiset(
        row[:1] for row in rows
    )
    assert as_multiset(row for row in result if row.lang_pred == "und") == as_multiset(
        (doc_id, "und", 0.0) for doc_id in (1, 2, 3, 9)
    )
    assert all(0 <= row.score <= 1 for row in result)


def test_training_is_independent_of_partitioning(spark):
    docs = documents(spark, training_rows())
    baseline_network, repartitioned_network = (
        train_language_model(df, FAST_TRAINING).network
        for df in (docs, docs.repartition(5))
    )
    assert np.array_equal(baseline_network.filters, repartitioned_network.filters)


def test_handles_empty_training_and_inference_input(spark, model):
    untrained_model = train_language_model(documents(spark, []))
    assert as_multiset(
        identify_languages(documents(spark, [(1, "words")]), untrained_model)
    ) == as_multiset([(1, "und", 0.0)])
    assert identify_languages(documents(spark, []), model).count() == 0


def test_held_out_accuracy(spark, sample_dir):
    labeled_df = spark.read.parquet(f"{sample_dir}/documents.parquet")
    held_out_df = (
        language_id(spark, sample_dir).filter("held_out").join(labeled_df, "doc_id")
    )
    n_docs, accuracy = held_out_df.agg(
        count("*"), avg((col("lang_pred") == col("lang")).cast("int"))
    ).first()
    assert n_docs > 200 and accuracy > 0.98
