"""Small synthetic corpora for tests."""

import random
import re
from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from newsloom.llm.corpus import WORD_PATTERN

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Intermediate and output column names used by the operators, plus two names that require quoting.
CLASHING_NAMES = (
    "row block bucket keys digest rank claim winner place kept keep_id size weight target taken range start position "
    "twin row_id shuffle_key measured failure_bits n_words n_shingles component_id root node score predicted held_out "
    "lang_pred piece length offset ids group sequence_id spans segment rules toxic payload record_type refers_to "
    "a.b c`d"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(WORD_PATTERN, text or "")


def random_text(seed: int, n_words: int, vocab_size: int = 5000) -> str:
    """Generate text from uniformly sampled words. Texts rarely share n-grams unless the vocabulary is tiny."""
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(vocab_size)}" for _ in range(n_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text[, lang[, source]])`` tuples, coalesced to three partitions."""
    padded_rows = [
        (*row, *(None,) * (4 - len(row)), row[1] and len(row[1]) or 0) for row in rows
    ]
    return spark.createDataFrame(padded_rows, DOCUMENT_SCHEMA).coalesce(3)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, blank and very long texts, a duplicate row and an ID collision."""
    return [
        (1, None, None, None),
        (2, "", "en", "a"),
        (3, " \t\r\n\v\f", "en", "a"),
        (None, random_text(1, 70), "en", None),
        (4, random_text(2, 80), "de", "b"),
        (4, random_text(2, 80), "de", "b"),
        (5, random_text(3, 60), None, "b"),
        (5, random_text(4, 60), "en", "c"),
        (-6, "größer\xa0als 😀 \u2003 " + random_text(5, 55), "de", "é"),
        (7, random_text(6, 120_000), "en", "c"),
        (8, "x" * 300_000, "en", "c"),
        (2**63 - 1, "one", "en", ""),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def as_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, for order-insensitive comparisons that preserve duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
