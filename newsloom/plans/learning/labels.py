"""Predict a story's author or section from its text, using a time-based train/test split."""

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    avg,
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from newsloom.functions.binding import with_computed
from newsloom.functions.bylines import author_name
from newsloom.functions.text import terms
from newsloom.functions.times import time_literal
from newsloom.operators.classifier import predict_among_few, predict_among_many
from newsloom.operators.feed import first_received, filter_story_records
from newsloom.schemas import STORY_KEY
from newsloom.sinks.warehouse import OPERATIONS_SCHEMA, Warehouse
from newsloom.sources.tables import read_table
from newsloom.storage import materialize

log = logging.getLogger(__name__)

PREDICTIONS_SCHEMA = "predictions"
TRAINING_CUTOFF = datetime(2025, 4, 14)


def suggest_unknown_authors(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Suggest an author from the same site for each story that arrived at or after ``cutoff`` or has no known author.

    The text comes from a story's first record, and the label is its latest non-null author name. Accuracy is written
    to ``operations.model_accuracy``, along with a baseline that always predicts the site's most frequent author.
    """
    records = with_computed(
        filter_story_records(read_table(spark, data_dir, "article_records")),
        name=author_name("author"),
    )
    stories = records.groupBy(STORY_KEY).agg(
        max_by("name", when(col("name").isNotNull(), col("record_id"))).alias("known"),
        min_by(struct("title", "description", "received_at"), "record_id").alias(
            "first"
        ),
    )
    stories = stories.select(*STORY_KEY, "known", "first.*")
    predict_per_site = partial(predict_among_many, groups=["site_id"])
    predictions = _predict_held_out(
        stories, predict_per_site, cutoff, Warehouse(spark, output_dir), "story_authors"
    )
    return predictions.withColumnsRenamed(
        {"known": "known_author", "prediction": "suggested_author"}
    )


def classify_story_sections(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict the section of each story that arrived at or after ``cutoff`` or has no editor-assigned label.

    The text comes from a story's first record, and the label is the latest one assigned by an editor. Accuracy on the
    held-out labels is written to ``operations.model_accuracy``.
    """
    labels = (
        filter_story_records(read_table(spark, data_dir, "story_labels"))
        .filter(col("section_name").isNotNull())
        .groupBy("story_url")
        .agg(max_by("section_name", "label_id").alias("known"))
    )
    records = filter_story_records(read_table(spark, data_dir, "article_records"))
    stories = first_received(
        records, ["story_url"], "title", "description", "received_at"
    )
    stories = stories.join(labels, "story_url", "left")
    predictions = _predict_held_out(
        stories,
        predict_among_few,
        cutoff,
        Warehouse(spark, output_dir),
        "story_sections",
    )
    return predictions.withColumnsRenamed(
        {"known": "labelled_section", "prediction": "predicted_section"}
    )


def _predict_held_out(
    stories: DataFrame,
    predict: Callable[[DataFrame, DataFrame], DataFrame],
    cutoff: datetime,
    warehouse: Warehouse,
    model_name: str,
) -> DataFrame:
    """Train on stories with a ``known`` label from before ``cutoff``; store and evaluate predictions for the rest."""
    features = stories.withColumn(
        "terms", array_distinct(terms("title", "description"))
    ).drop("title", "description")
    features = materialize(features, "story-terms")
    is_training = col("known").isNotNull() & (col("received_at") < time_literal(cutoff))
    train_df = features.filter(is_training).withColumnRenamed("known", "label")

    predictions_table = warehouse.table(PREDICTIONS_SCHEMA, model_name)
    predictions_table.load(
        predict(train_df, features.filter(~is_training).drop("received_at")), "replace"
    )
    _report_accuracy(predictions_table.read(), warehouse, model_name)
    return predictions_table.read().drop("baseline")


def _report_accuracy(
    predictions: DataFrame, warehouse: Warehouse, model_name: str
) -> None:
    def compute_accuracy(prediction_col: str) -> Column:
        return avg(col(prediction_col).eqNullSafe(col("known")).cast("double"))

    metrics = predictions.filter(col("known").isNotNull()).agg(
        count("*").alias("held_out"),
        compute_accuracy("prediction").alias("accuracy"),
        compute_accuracy("baseline").alias("baseline_accuracy"),
    )
    report_df = metrics.select(
        lit(model_name).alias("model"),
        time_literal(datetime.now()).alias("scored_at"),
        "*",
    )
    saved_report = warehouse.table(OPERATIONS_SCHEMA, "model_accuracy").load(report_df)
    log.info("%s", saved_report.read().first())
