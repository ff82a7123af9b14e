"""Rule-based quality filtering, with per-document results stored in a ledger of failure bitmasks.

Text metrics are computed once, and each rule's result is stored in its own bit. Policies and ablations are bitwise
operations on the stored ledger, so evaluating another policy never rescans the text.

Null or empty text has no words: all its metrics are 0 and it fails as too short. Long text is not truncated.
Rows are evaluated independently, so duplicate rows and null ids each get an entry. Values exactly at a threshold
pass. Extra columns may have any name and are passed through or ignored. Empty input produces an empty ledger.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bitwise_not,
    col,
    count,
    inline,
    lit,
    shiftleft,
    struct,
    when,
)

from newsloom.llm.corpus import text_or_empty, row_as_struct
from newsloom.llm.words import (
    Words,
    window_coverage_mask,
    is_run_start,
    counts_to_run_indices,
    mix64,
    iter_text_slices,
    window_hashes,
)
from newsloom.storage import materialize

MEASUREMENTS = (
    "n_words",
    "word_chars",  # total code points across all words
    "n_symbols",  # characters matching SYMBOLS
    "n_dup_lines",  # non-blank lines that duplicate an earlier line
    "n_repeat_words",  # words covered by a REPEAT_WINDOW-word window that occurs more than once in the text
    "n_lines",  # non-blank lines
    "n_letter_words",  # words containing a letter
    "n_capital_words",  # words with at least two uppercase letters and no lowercase letters
    "n_garbled_words",  # words containing a control or replacement character
)
SYMBOLS = "[#*$%&|<>]"
REPEAT_WINDOW = 3


@dataclass(frozen=True)
class QualityRule:
    """A quality check on text metrics. Bit positions are persisted in ledgers, so a modified rule needs a new bit."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


def _ratio_above(
    numerator: str, percent: int, denominator: str
) -> Callable[[Column], Column]:
    return lambda metrics: 100 * metrics[numerator] > percent * metrics[denominator]


def _ratio_below(
    numerator: str, percent: int, denominator: str
) -> Callable[[Column], Column]:
    return lambda metrics: 100 * metrics[numerator] < percent * metrics[denominator]


RULES = (
    QualityRule(0, "too_short", lambda metrics: metrics["n_words"] < 50),
    QualityRule(1, "repeated_phrases", _ratio_above("n_repeat_words", 50, "n_words")),
    QualityRule(2, "many_symbols", _ratio_above("n_symbols", 25, "n_words")),
    QualityRule(3, "few_letter_words", _ratio_below("n_letter_words", 70, "n_words")),
    QualityRule(4, "shouting", _ratio_above("n_capital_words", 50, "n_words")),
    QualityRule(5, "short_words", _ratio_below("word_chars", 200, "n_words")),
    QualityRule(6, "long_words", _ratio_above("word_chars", 1500, "n_words")),
    QualityRule(7, "garbled", _ratio_above("n_garbled_words", 10, "n_words")),
    QualityRule(8, "repeated_lines", _ratio_above("n_dup_lines", 30, "n_lines")),
    QualityRule(9, "too_long", lambda metrics: metrics["n_words"] > 100_000),
)


@dataclass(frozen=True)
class QualityPolicy:
    """A versioned set of rules that a document must pass. Published versions must not be modified."""

    version: int
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        bit_by_name = {rule.name: rule.bit for rule in RULES}
        return sum(1 << bit_by_name[name] for name in set(self.rules))

    def keeps(self, failure_bits: Column) -> Column:
        return failure_bits.bitwiseAND(self.mask) == 0


BASE_POLICY = QualityPolicy(1, ("too_short", "repeated_phrases"))
STANDARD_POLICY = QualityPolicy(
    2,
    (
        *BASE_POLICY.rules,
        "many_symbols",
        "few_letter_words",
        "shouting",
        "short_words",
        "long_words",
        "garbled",
    ),
)
STRICT_POLICY = QualityPolicy(3, (*STANDARD_POLICY.rules, "repeated_lines", "too_long"))
POLICIES = (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)


def build_ledger(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Persist and return one row per document with ``doc_id``, the ``MEASUREMENTS`` and ``failure_bits``.

    The ledger is written as Parquet to ``path``, which must not exist. If no path is given, it is materialized for
    the lifetime of the application.
    """
    ledger = _evaluate_rules(docs, col("doc_id")).select(
        "doc_id", "measured.*", "failure_bits"
    )
    if path is None:
        return materialize(ledger, "ledger")
    ledger.write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def apply_policy(
    ledger: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Add the policy's pass/fail flag ``kept`` and its ``policy_version`` to the ledger."""
    return ledger.withColumns(
        {
            "kept": policy.keeps(col("failure_bits")),
            "policy_version": lit(policy.version),
        }
    )


def drop_low_quality(
    docs: DataFrame, policy: QualityPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return the rows that pass the policy, preserving all columns. Runs in a single pass without a shuffle."""
    return (
        _evaluate_rules(docs, row_as_struct())
        .filter(policy.keeps(col("failure_bits")))
        .select("row.*")
    )


def compute_ablations(
    ledger: DataFrame, policies: Sequence[QualityPolicy] = POLICIES
) -> DataFrame:
    """For each policy and rule, count failing documents and the documents and words kept with and without the rule.

    The ledger is pre-aggregated by failure bitmask, so additional policies and rules add negligible cost.
    """

    def build_scenario(policy: QualityPolicy, rule: QualityRule) -> Column:
        values = {
            "policy_version": policy.version,
            "rule": rule.name,
            "mask": policy.mask,
            "flag": 1 << rule.bit,
        }
        return struct(*(lit(value).alias(name) for name, value in values.items()))

    def sum_passing(count_col: str, rule_mask: Column) -> Column:
        return F.sum(
            when(
                col("failure_bits").bitwiseAND(rule_mask) == 0, col(count_col)
            ).otherwise(0)
        )

    mask, flag = col("mask"), col("flag")
    with_rule = mask.bitwiseOR(flag)
    without_rule = mask.bitwiseAND(bitwise_not(flag))
    return (
        ledger.groupBy("failure_bits")
        .agg(count("*").alias("docs"), F.sum("n_words").alias("words"))
        .select(
            "*",
            inline(
                array(
                    *(
                        build_scenario(policy, rule)
                        for policy in policies
                        for rule in RULES
                    )
                )
            ),
        )
        .groupBy(
            "policy_version", "rule", (mask.bitwiseAND(flag) != 0).alias("in_policy")
        )
        .agg(
            (F.sum("docs") - sum_passing("docs", flag)).alias("docs_failing"),
            sum_passing("docs", with_rule).alias("docs_kept_with"),
            sum_passing("docs", without_rule).alias("docs_kept_without"),
            sum_passing("words", with_rule).alias("words_kept_with"),
            sum_passing("words", without_rule).alias("words_kept_without"),
        )
    )


def _evaluate_rules(docs: DataFrame, passthrough: Column) -> DataFrame:
    """Evaluate all rules, returning the passthrough column, the ``measured`` metrics struct and ``failure_bits``."""
    # Mark the UDF as nondeterministic so Spark does not duplicate the call in every filter that uses its result.
    metrics_udf = arrow_udf(
        _compute_metrics, ", ".join(f"{name} long" for name in MEASUREMENTS)
    ).asNondeterministic()
    bitmask = sum(
        shiftleft(rule.fails(col("measured")).cast("long"), rule.bit) for rule in RULES
    )
    return docs.select(
        passthrough, metrics_udf(text_or_empty()).alias("measured")
    ).withColumn("failure_bits", bitmask)


def _compute_metrics(texts: pa.Array) -> pa.Array:
    slice_metrics = [
        _compute_word_metrics(texts[rows]) | _compute_line_metrics(texts[rows])
        for rows in iter_text_slices(texts)
    ]
    columns = [
        np.concatenate([metrics[name] for metrics in slice_metrics])
        for name in MEASUREMENTS
    ]
    return pa.StructArray.from_arrays(columns, MEASUREMENTS)


def _compute_word_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    words = Words.of(texts)
    vocab_metrics = {
        "word_chars": pc.utf8_length(words.vocabulary),
        "n_symbols": pc.count_substring_regex(words.vocabulary, SYMBOLS),
        "n_letter_words": pc.match_substring_regex(words.vocabulary, r"\pL"),
        "n_capital_words": pc.match_substring_regex(
            words.vocabulary, r"^(\P{Ll}*\p{Lu}){2}\P{Ll}*$"
        ),
        "n_garbled_words": pc.match_substring_regex(
            words.vocabulary, r"[\p{Cc}\x{FFFD}]"
        ),
    }
    totals = {
        name: words.sum_per_text(values.to_numpy(zero_copy_only=False)[words.codes])
        for name, values in vocab_metrics.items()
    }
    return totals | {
        "n_words": words.counts,
        "n_repeat_words": words.sum_per_text(_in_repeated_window(words)),
    }


def _in_repeated_window(words: Words) -> np.ndarray:
    text_word_hashes = mix64(
        (counts_to_run_indices(words.counts) << 32 | words.codes).astype(np.uint64)
    )
    starts = np.flatnonzero(words.fits(REPEAT_WINDOW))
    window_keys = window_hashes(text_word_hashes, REPEAT_WINDOW)[starts]
    order = np.argsort(window_keys)
    duplicate_indices = np.flatnonzero(~is_run_start(window_keys[order]))
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[starts[order[duplicate_indices]]] = is_repeated[
        starts[order[duplicate_indices - 1]]
    ] = True
    return window_coverage_mask(is_repeated, REPEAT_WINDOW)


def _compute_line_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = counts_to_run_indices(
        pc.list_value_length(lines_per_text).to_numpy()
    )
    text_line_keys = np.sort(
        (text_indices << 32 | lines.dictionary_encode().indices.to_numpy())[has_word]
    )
    return {
        "n_lines": np.bincount(text_line_keys >> 32, minlength=len(texts)),
        "n_dup_lines": np.bincount(
            text_line_keys[~is_run_start(text_line_keys)] >> 32, minlength=len(texts)
        ),
    }
