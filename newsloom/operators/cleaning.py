"""Cleaning and enrichment. All steps are plain projections, except for the join that looks up site names."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from newsloom.functions.text import char_count, word_count
from newsloom.functions.times import time_literal
from newsloom.operators.validation import ValidationError
from newsloom.schemas import ARTICLE, RecordShape

METRIC_TEXT_COLUMNS = ("title", "body")
TITLE_METRIC_COLUMNS = ("title_length", "title_word_count")


def clean(df: DataFrame, shape: RecordShape, **row_defaults: Column) -> DataFrame:
    """Fill nulls with the defaults of ``shape``, overridden by the per-row expressions in ``row_defaults``.

    Only existing columns are filled, and empty strings are kept. A missing required column raises ``ValidationError``.
    """
    missing_column = next(
        (name for name in shape.required if name not in df.columns), None
    )
    if missing_column:
        raise ValidationError(f"The input lacks the required column {missing_column}")
    defaults = {**shape.defaults, **row_defaults}
    fill_columns = [name for name in df.columns if name in defaults]
    return df.withColumns(
        {name: coalesce(name, lit(defaults[name])) for name in fill_columns}
    )


def enrich(df: DataFrame, run_time: datetime | None = None) -> DataFrame:
    """Add ``processed_at`` (default: now), and the length and word count of the title and body columns, if present."""
    text_columns = [name for name in METRIC_TEXT_COLUMNS if name in df.columns]
    return df.withColumns(
        {"processed_at": time_literal(run_time or datetime.now())}
        | {f"{name}_length": char_count(name) for name in text_columns}
        | {f"{name}_word_count": word_count(name) for name in text_columns}
    )


def transform_articles(
    articles: DataFrame, sites: DataFrame, run_time: datetime | None = None
) -> DataFrame:
    """Clean and enrich articles, filling a null source with the site name if the site is known."""
    joined = articles.join(sites.select("site_id", "source_name"), "site_id", "left")
    return enrich(
        clean(joined, ARTICLE, source=col("source_name")).select(*articles.columns),
        run_time,
    )
