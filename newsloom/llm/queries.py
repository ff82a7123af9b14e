"""Queries that run the corpus operators on full landed tables with production settings and return compact reports."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from newsloom.llm.corpus import in_fold, read_corpus_table
from newsloom.llm.exact_duplicates import exact_duplicate_groups
from newsloom.llm.language import identify_languages, train_language_model
from newsloom.llm.mixing import plan_mix
from newsloom.llm.near_duplicates import near_duplicate_groups
from newsloom.llm.packing import pack_pieces, tokenise_into_pieces
from newsloom.llm.quality import (
    BASE_POLICY,
    compute_ablations,
    apply_policy,
    build_ledger,
)
from newsloom.llm.secret_scan import BASE_RULES, scan_secrets
from newsloom.llm.substrings import remove_repeated_substrings
from newsloom.llm.toxicity import score_toxicity, train_toxicity_model
from newsloom.llm.warc import read_archives, resolve_revisits, write_archives
from newsloom.storage import new_folder


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word passages and report each document's removed word count and a hash of its remaining text."""
    deduplicated = remove_repeated_substrings(
        read_corpus_table(spark, data_dir, "documents")
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents transitively linked by a Jaccard similarity of at least 85% over 5-word shingles."""
    return near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out from training to measure accuracy."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    predictions = identify_languages(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document piece's position in the training sequences, replacing its token ids with a checksum."""
    pieces = tokenise_into_pieces(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. A third of the documents are held out from training to measure accuracy."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(1, 3)
    scores = score_toxicity(
        docs, train_toxicity_model(docs.filter(~held_out), labels.filter(~held_out))
    )
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, failed rules, and whether it passes the standard policy."""
    results = apply_policy(
        build_ledger(read_corpus_table(spark, data_dir, "documents"))
    )
    base_failed = ~BASE_POLICY.keeps(col("failure_bits"))
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id",
        *metric_cols,
        base_failed.alias("base_failed"),
        "kept",
        "failure_bits",
        "policy_version",
    )


def quality_rule_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how each quality rule affects the retained document and word counts under each policy."""
    return compute_ablations(
        build_ledger(read_corpus_table(spark, data_dir, "documents"))
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled from each document, with sources weighted 1, 2, 3, 1, ... in name order."""
    return plan_mix(read_corpus_table(spark, data_dir, "documents")).drop("positions")


def warc_round_trip(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write pages to WARC archives, deduplicating large payloads, then read back and return the records."""
    archive_dir = output_dir or new_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = resolve_revisits(read_archives(spark, archive_dir))
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secret spans in each document, with counts and a hash of the spans matched by the base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scan_secrets(read_corpus_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical document of its exact-duplicate group, ignoring whitespace differences."""
    return exact_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
