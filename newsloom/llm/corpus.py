"""Corpus table reader and column expressions shared by all operators."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    make_valid_utf8,
    pmod,
    regexp_count,
    struct,
    xxhash64,
)

# Only these six characters delimit words; other Unicode spaces count as part of a word.
WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<data_dir>/<name>.parquet``, which may be a file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty() -> Column:
    """Return ``text``, or an empty string for null. Invalid UTF-8, which Spark allows in strings, becomes U+FFFD."""
    return coalesce(make_valid_utf8(col("text").cast("string")), lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def word_count(text: Column) -> Column:
    return regexp_count(text, lit(WORD_PATTERN)).cast("long")


def row_as_struct() -> Column:
    """Nest all columns in a ``row`` struct to avoid name collisions. Use ``select("row.*")`` to restore them."""
    return struct("*").alias("row")


def deduplicate_by_key(df: DataFrame, key: str) -> DataFrame:
    """Keep one arbitrary row per key. Tasks deduplicate locally first, and a join on the key reuses the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(key).orderBy(key))
    return df.withColumn("place", row_number).filter(col("place") == 1).drop("place")


def in_fold(fold: int, n_folds: int) -> Column:
    """Return whether the CRC-32 of the ``doc_id`` string modulo ``n_folds`` equals ``fold``. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def hash_to_unit_interval(*columns: str) -> Column:
    """Hash the columns to a number in [0, 1) for deterministic sampling."""
    return pmod(xxhash64(*columns), lit(2**53)) / 2**53
