"""Remove withdrawn stories from all archived copies of the feed records, envelopes and landed files."""

import json
import logging
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_size,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    explode,
    lit,
    when,
    zeroifnull,
)

from newsloom.functions.urls import without_fragment
from newsloom.operators.documents import is_readable, list_size, parse_documents
from newsloom.operators.feed import filter_story_records
from newsloom.session import temporary_settings
from newsloom.sinks.table import Table
from newsloom.sinks.warehouse import ARCHIVE_SCHEMA, OPERATIONS_SCHEMA, Warehouse
from newsloom.sources.tables import read_table
from newsloom.storage import materialize, materialize_with_metric

log = logging.getLogger(__name__)

ARCHIVE_TABLES = {
    "records": "article_records",
    "envelopes": "session_envelopes",
    "files": "session_files",
}

# Keep Arrow batches small: payloads use many times their size in memory once converted to Python strings.
SMALL_ARROW_BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def story_takedown(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    withdrawn: str | None = None,
    section: str = "politics",
) -> DataFrame:
    """Remove withdrawn stories from the archived feed, envelopes and files, and return a takedown report.

    ``withdrawn`` is the path to a Parquet table with a ``url`` column. If omitted, every story ever labelled with
    ``section`` is withdrawn. Missing archive tables are initialized from the landed tables, which are never modified.
    Unreadable files cannot be purged and are listed in ``operations.uncleared_files``.
    """
    warehouse = Warehouse(spark, output_dir)
    for name in ARCHIVE_TABLES.values():
        if not (archive := warehouse.table(ARCHIVE_SCHEMA, name)).exists():
            archive.load(read_table(spark, data_dir, name))
    if withdrawn:
        return apply_takedown(warehouse, spark.read.parquet(withdrawn))
    return apply_takedown(
        warehouse,
        read_table(spark, data_dir, "story_labels").filter(
            col("section_name") == section
        ),
    )


def apply_takedown(warehouse: Warehouse, withdrawn: DataFrame) -> DataFrame:
    """Purge the stories identified by ``url`` from all three archives and report counts per site, envelope and file."""
    stories = materialize(
        filter_story_records(withdrawn).select("story_url").distinct(), "withdrawn"
    )
    records, envelopes, files = (
        warehouse.table(ARCHIVE_SCHEMA, name) for name in ARCHIVE_TABLES.values()
    )
    file_report = materialize(_purge_files(files, stories), "cleared-files")
    uncleared_table = warehouse.table(OPERATIONS_SCHEMA, "uncleared_files")
    unreadable_files = file_report.filter(col("remaining").isNull()).select(
        col("holder_id").alias("file_id")
    )
    if count := uncleared_table.load(unreadable_files, "replace").row_count:
        log.warning(
            "Could not clear %d unreadable files; they are listed in %s",
            count,
            uncleared_table.path,
        )

    reports = (
        _purge_records(records, stories),
        _purge_envelopes(envelopes, stories),
        file_report,
    )
    labelled = (
        report.select(lit(store).alias("store"), "*")
        for store, report in zip(ARCHIVE_TABLES, reports)
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), labelled
    )


def _purge_records(archive: Table, stories: DataFrame) -> DataFrame:
    """Purge withdrawn records in one scan of the old version, retaining only their ``site_id`` for the report."""
    records = archive.read()
    is_retained = col("stays")
    joined = records.join(stories, without_fragment("url") == col("story_url"), "left")
    flagged = joined.select(*records.columns, col("story_url").isNull().alias("stays"))
    redacted = flagged.withColumns(
        {c: when(is_retained, col(c)) for c in records.columns if c != "site_id"}
    )
    retained, removed = archive.stage_parts(redacted, [is_retained, ~is_retained])

    by_site = (
        retained.read()
        .unionByName(removed.read())
        .groupBy(col("site_id").alias("holder_id"))
    )
    remaining = F.count(when(is_retained, col("site_id")))
    counts = by_site.agg(
        (F.count("*") - remaining).alias("removed"), remaining.alias("remaining")
    )
    report = materialize(counts, "record-counts").fillna(0)
    archive.publish(retained.without("stays"), replacing=archive.folders())
    archive.discard_replaced()
    return report


def _purge_envelopes(archive: Table, stories: DataFrame) -> DataFrame:
    def read_contents() -> DataFrame:
        urls = coalesce("articles.url", array()).alias("urls")
        return archive.read().select(
            col("envelope_id").alias("holder_id"), "articles_count", urls
        )

    def is_retained(article: Column) -> Column:
        return ~array_contains(
            "withdrawn", without_fragment(article["url"])
        ).eqNullSafe(True)

    matches, affected_count = _find_takedown_matches(read_contents(), stories)
    if affected_count:
        envelopes = archive.read()
        needs_recount = col("withdrawn").isNotNull() & col("articles_count").isNotNull()
        articles_count = when(needs_recount, list_size("articles")).otherwise(
            col("articles_count")
        )
        purged = (
            envelopes.join(matches, col("envelope_id") == col("holder_id"), "left")
            .withColumn("articles", F.filter("articles", is_retained))
            .withColumn("articles_count", articles_count)
        )
        _rewrite_archive(archive, purged.select(envelopes.columns))
    return _build_takedown_report(read_contents(), matches)


def _purge_files(archive: Table, stories: DataFrame) -> DataFrame:
    def read_contents() -> DataFrame:
        urls = when(is_readable(), coalesce("records.url", array())).alias("urls")
        documents = parse_documents(archive.read(), "struct<url: string>")
        return documents.select(
            col("file_id").alias("holder_id"), "articles_count", urls
        )

    @arrow_udf("string")
    def purge_payloads(payloads: pa.Array, withdrawn_urls: pa.Array) -> pa.Array:
        """Return purged payloads, or null for unaffected files, which skip decoding but count towards batch size."""
        files = zip(payloads, withdrawn_urls.to_pylist())
        return pa.array(
            (
                remove_stories_from_payload(text.as_py(), urls) if urls else None
                for text, urls in files
            ),
            pa.string(),
        )

    matches, affected_count = _find_takedown_matches(read_contents(), stories)
    if affected_count:
        files = archive.read()
        payload = coalesce(purge_payloads("payload", "withdrawn"), "payload")
        purged = files.join(
            matches, col("file_id") == col("holder_id"), "left"
        ).withColumn("payload", payload)
        with temporary_settings(files.sparkSession, SMALL_ARROW_BATCH_SETTINGS):
            _rewrite_archive(archive, purged.select(files.columns))
    return _build_takedown_report(read_contents(), matches)


def remove_stories_from_payload(payload: str, story_urls: list[str]) -> str:
    """Remove the given stories from a JSON payload, preserving the order of all other keys and elements."""

    def is_withdrawn(element: object) -> bool:
        return (
            isinstance(element, dict)
            and str(element.get("url") or "").partition("#")[0] in withdrawn_urls
        )

    document = json.loads(payload)
    withdrawn_urls = set(story_urls)
    elements = document if isinstance(document, list) else document["articles"]
    elements[:] = (element for element in elements if not is_withdrawn(element))
    if isinstance(document, dict) and document.get("articles_count") is not None:
        document["articles_count"] = sum(
            isinstance(element, dict) for element in elements
        )
    text = json.dumps(
        document,
        indent=2 if "\n" in payload.strip() else None,
        ensure_ascii=payload.isascii(),
    )
    return text.encode(errors="backslashreplace").decode()


def _find_takedown_matches(
    contents: DataFrame, stories: DataFrame
) -> tuple[DataFrame, int]:
    """Return the ``withdrawn`` URLs and ``removed`` count per affected ``holder_id``, and the number of such IDs."""
    records = filter_story_records(
        contents.select("holder_id", explode("urls").alias("url"))
    )
    by_holder = records.join(stories, "story_url", "left_semi").groupBy("holder_id")
    matches = by_holder.agg(
        collect_set("story_url").alias("withdrawn"), F.count("*").alias("removed")
    )
    return materialize_with_metric(matches, "takedown", F.count("*"))


def _build_takedown_report(contents: DataFrame, matches: DataFrame) -> DataFrame:
    remaining = array_size("urls").cast("bigint")
    removed = when(remaining.isNotNull(), zeroifnull("removed"))
    joined = contents.join(matches, "holder_id", "left")
    return joined.select(
        "holder_id",
        removed.alias("removed"),
        remaining.alias("remaining"),
        "articles_count",
        "urls",
    )


def _rewrite_archive(archive: Table, df: DataFrame) -> None:
    archive.load(df, "replace")
    archive.discard_replaced()
