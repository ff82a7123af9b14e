"""Detection of leaked secrets using a trigram inverted index.

The index is partitioned by document, as in code search: each row holds a segment of texts and its posting lists.
Each rule's regex is converted to a Boolean query (see ``trigrams``), which Spark evaluates as intersections and unions
of posting lists within each segment. The regex then runs only on the candidates, or on every text if the rule has no
required trigrams. There is no shuffle, so very common trigrams do not cause skew.

Null text is treated as empty and has no spans. Rows are scanned independently and in full, so duplicate rows and null
ids each get a result. Spans with the same start offset follow rule order. Extra columns are ignored regardless of
name. Empty input produces an empty result.
"""

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_union,
    coalesce,
    col,
    lit,
    sequence,
    size,
)

from newsloom.llm.corpus import select_id_and_text
from newsloom.llm.trigrams import (
    MATCH_ALL,
    AllOf,
    Query,
    build_trigram_query,
    extract_trigrams,
)
from newsloom.llm.words import (
    as_lists,
    is_run_start,
    slice_batches,
    sorted_distinct,
    utf8_bytes,
)

SEGMENT_BYTES = 512 * 1024

_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.int32)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)


@dataclass(frozen=True)
class SecretRule:
    """An ASCII regex that detects one kind of secret.

    Matches are leftmost and non-overlapping. Those whose ``group`` is shorter than ``min_length`` are discarded.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    def spans(self, text: str) -> list[tuple[str, int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            (self.kind, *match.span())
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        ]


BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Match a PEM or PGP private key through its END line. For a truncated key, match through the last base64 line.
# Inside string literals, these lines may be separated by escaped line breaks.
_PRIVATE_KEY_HEADER = r"-----BEGIN (?:[A-Z]+ )?PRIVATE KEY(?: BLOCK)?-----"
_COMPLETE_KEY_BODY = r"(?:[^-]++|-(?!----))*+-----END [A-Z ]++-----"
_TRUNCATED_KEY_BODY = r"(?:(?:\s|\\[rn])++[A-Za-z0-9+/=]{16,})*"

# Patterns based on the published formats of common keys and tokens.
DEFAULT_RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        f"{_PRIVATE_KEY_HEADER}(?:{_COMPLETE_KEY_BODY}|{_TRUNCATED_KEY_BODY})",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("bearer", r"(?i)\bbearer [\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
    SecretRule("github", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[sr]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_api", r"\bAIza[\w-]{35}"),
)


def scan_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Scan for secrets and return one row per document with ``doc_id`` and ``spans``.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. The index is used only
    once, so it contains just the trigrams that the rules need.
    """
    trigrams = {
        trigram
        for rule in rules
        for trigram in extract_trigrams(build_trigram_query(rule.pattern))
    }
    return scan_index(
        _build_trigram_index(docs, sorted(map(int.from_bytes, trigrams))), rules
    )


def build_index(docs: DataFrame) -> DataFrame:
    """Build a full trigram index that can be persisted and reused by ``scan_index``, even with rules added later."""
    return _build_trigram_index(docs, None)


def scan_index(
    index: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Scan an existing index for secrets, returning the same output as ``scan_secrets``."""
    segments = index.select(
        "doc_ids", "texts", array(*map(candidates, rules)).alias("candidates")
    )
    schema = "doc_id long, spans array<struct<kind: string, start: long, end: long>>"
    return segments.mapInArrow(partial(_verify_candidates, rules), schema)


def candidates(rule: SecretRule) -> Column:
    """Return the segment-local indices of the texts that may match the rule."""

    def evaluate_query(query: Query) -> Column:
        if isinstance(query, bytes):
            return coalesce(
                col("postings")[int.from_bytes(query)], array().cast("array<int>")
            )
        return reduce(
            array_intersect if isinstance(query, AllOf) else array_union,
            map(evaluate_query, query.parts),
        )

    query = build_trigram_query(rule.pattern)
    return (
        sequence(lit(0), size("doc_ids") - 1)
        if query == MATCH_ALL
        else evaluate_query(query)
    )


def _build_trigram_index(docs: DataFrame, trigrams: list[int] | None) -> DataFrame:
    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        is_indexed = np.zeros(1 << 24, bool)
        is_indexed[slice(None) if trigrams is None else trigrams] = True
        for batch in slice_batches(batches, SEGMENT_BYTES):
            doc_ids, texts = (
                as_lists(column, np.array([0, len(batch)])) for column in batch.columns
            )
            postings = _build_postings(batch["text"], is_indexed)
            yield pa.record_batch(
                {"doc_ids": doc_ids, "texts": texts, "postings": postings}
            )

    schema = "doc_ids array<long>, texts array<string>, postings map<int, array<int>>"
    return select_id_and_text(docs).mapInArrow(build_segments, schema)


def _build_postings(texts: pa.Array, is_indexed: np.ndarray) -> pa.Array:
    """Build a single map from each indexed trigram to the indices of the texts that contain it."""
    data, offsets = utf8_bytes(texts)
    lowercased = _LOWER_CASE.take(data)
    trigrams = lowercased[:-2] << 16 | lowercased[1:-1] << 8 | lowercased[2:]
    starts = np.flatnonzero(is_indexed.take(trigrams))
    text_indices = np.searchsorted(offsets, starts, side="right") - 1
    pairs = sorted_distinct(
        (trigrams[starts].astype(np.int64) << 32 | text_indices)[
            starts + 3 <= offsets[text_indices + 1]
        ]
    )
    run_starts = np.flatnonzero(is_run_start(pairs >> 32))
    posting_lists = as_lists(pairs.astype(np.int32), np.append(run_starts, len(pairs)))
    return pa.MapArray.from_arrays(
        [0, len(run_starts)], (pairs[run_starts] >> 32).astype(np.int32), posting_lists
    )


def _verify_candidates(
    rules: Sequence[SecretRule], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for doc_ids, texts, candidates_by_rule in zip(*batch.columns):
            texts = texts.as_py()
            spans = [[] for _ in texts]
            for rule, text_indices in zip(rules, candidates_by_rule.as_py()):
                for text_index in text_indices:
                    spans[text_index] += rule.spans(texts[text_index])
            sorted_spans = [
                sorted(text_spans, key=lambda span: span[1]) for text_spans in spans
            ]
            yield pa.record_batch(
                {"doc_id": doc_ids.values, "spans": pa.array(sorted_spans, _SPANS_TYPE)}
            )
