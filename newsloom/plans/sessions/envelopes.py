"""Flatten and summarize archived session envelopes, and assemble new ones from feed records."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    get,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
)

from newsloom.functions.binding import with_computed
from newsloom.functions.bylines import is_known
from newsloom.functions.times import format_iso, parse_iso
from newsloom.functions.urls import without_fragment
from newsloom.operators.documents import list_size, unwrap_articles
from newsloom.operators.feed import first_received, filter_session_records
from newsloom.operators.scraper import collect_ordered_articles
from newsloom.operators.skew import apply_by_group_size
from newsloom.schemas import ARTICLE, SESSION_HEADER, SESSION_KEY
from newsloom.sinks.documents import read_documents, write_documents
from newsloom.sources.tables import read_table
from newsloom.storage import new_folder


def unwrap_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten archived envelopes into one row per array element, with its position and the declared header."""
    envelopes = read_table(spark, data_dir, "session_envelopes").withColumnRenamed(
        "session_timestamp", "timestamp"
    )
    articles = unwrap_articles(
        envelopes, "envelope_id", *SESSION_HEADER, records="articles"
    )
    return articles.select("envelope_id", "pos", *ARTICLE.fields, *SESSION_HEADER)


def known_author_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total articles and articles with a known author in each archived envelope."""
    counts = read_table(spark, data_dir, "session_envelopes").select(
        "envelope_id",
        "session_id",
        list_size("articles.author").alias("articles"),
        list_size(F.filter("articles.author", is_known)).alias("known_authors"),
    )
    return counts.withColumn("known_share", try_divide("known_authors", "articles"))


def fragment_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each archived envelope's articles by URL, ignoring fragments and keeping the first occurrence.

    The article array is sorted by story URL and sliced at story boundaries within each row, which avoids a shuffle.
    """
    entries = col("entries")

    def build_entry(article: Column, pos: Column) -> Column:
        story_url = without_fragment(article["url"]).alias("story_url")
        return struct(
            story_url, pos.cast("bigint").alias("pos"), article.alias("article")
        )

    def is_story_start(index: Column) -> Column:
        return ~entries[index]["story_url"].eqNullSafe(
            get(entries, index - 1)["story_url"]
        )

    def slice_story_entries(start: Column, story_index: Column) -> Column:
        return F.slice(
            entries,
            start + 1,
            coalesce(get("starts", story_index + 1), size(entries)) - start,
        )

    articles = arrays_zip(
        col("articles.url").alias("url"), col("articles.title").alias("title")
    )
    sorted_entries = sort_array(
        F.filter(
            transform(articles, build_entry), lambda entry: entry["story_url"] != ""
        )
    )
    envelopes = with_computed(
        read_table(spark, data_dir, "session_envelopes"), entries=sorted_entries
    )
    envelopes = with_computed(
        envelopes,
        starts=F.filter(transform(entries, lambda _, index: index), is_story_start),
    )
    stories = envelopes.select(
        "envelope_id", explode(transform("starts", slice_story_entries)).alias("copies")
    )
    return stories.withColumn("first", col("copies")[0]).select(
        "envelope_id",
        "first.story_url",
        "first.pos",
        "first.article.*",
        list_size("copies").alias("occurrences"),
        list_size(array_distinct("copies.article.url")).alias("url_variants"),
    )


def assemble_sessions(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Write the feed as one JSON document per session, then read the documents back and return them.

    Keeps the first record received for each position. Duplicates are removed before the article array is collected, so
    document size depends on session length rather than delivery count. Hot sessions are also deduplicated before
    repartitioning by session, to limit skew. The timestamp is the session's latest valid scrape time.
    """

    def deduplicate_by_position(df: DataFrame) -> DataFrame:
        return first_received(df, [*SESSION_KEY, "pos"], "record_id", *ARTICLE.fields)

    path = f"{output_dir or new_folder(spark, 'assembled')}/sessions"
    records = filter_session_records(
        read_table(spark, data_dir, "article_records")
    ).drop("received_at")
    partially_deduplicated = apply_by_group_size(
        records, SESSION_KEY, ordinary=lambda df: df, hot=deduplicate_by_position
    )
    sessions = (
        deduplicate_by_position(partially_deduplicated.repartition(*SESSION_KEY))
        .groupBy(SESSION_KEY)
        .agg(
            format_iso(F.max(parse_iso("scraped_at"))).alias("timestamp"),
            count("*").alias("articles_count"),
            collect_ordered_articles().alias("articles"),
        )
    )
    write_documents(sessions, path)
    return read_documents(spark, path, sessions.schema)
