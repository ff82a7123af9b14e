"""Build the story catalog from all inputs and resolve each story's URLs to a canonical URL."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from newsloom.functions.binding import with_computed
from newsloom.functions.text import fingerprint, is_blank
from newsloom.functions.times import epoch_micros, parse_iso
from newsloom.operators.components import find_component_roots
from newsloom.operators.documents import parse_documents
from newsloom.operators.feed import filter_story_records, with_dedup_weight
from newsloom.operators.running import with_group_min
from newsloom.schemas import STORY_KEY
from newsloom.sources.tables import read_table
from newsloom.storage import materialize


def combined_story_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every story with its occurrence counts in landed files, archived envelopes and the feed.

    Uses the most recently scraped non-blank title. Ties resolve to the title that sorts first.
    """
    fields = ("url", "title", "scraped_at")
    record_schema = "struct<url: string, title: string, scraped_at: string>"
    files = parse_documents(read_table(spark, data_dir, "session_files"), record_schema)
    envelopes = read_table(spark, data_dir, "session_envelopes")
    articles = arrays_zip(*(col("articles")[name].alias(name) for name in fields))
    records = filter_story_records(read_table(spark, data_dir, "article_records"))
    inputs = {
        "in_files": filter_story_records(
            files.select("site_id", inline("records"), lit(1).alias("weight"))
        ),
        "in_envelopes": filter_story_records(
            envelopes.select("site_id", inline(articles), lit(1).alias("weight"))
        ),
        "in_records": with_dedup_weight(records, STORY_KEY),
    }
    columns = [*STORY_KEY, "title", "scraped_at", "weight"]
    tagged_inputs = [
        df.select(*columns, lit(name).alias("input")) for name, df in inputs.items()
    ]
    all_records = with_computed(
        reduce(DataFrame.unionByName, tagged_inputs),
        scraped_time=parse_iso("scraped_at"),
    )

    is_title_candidate = col("scraped_time").isNotNull() & ~is_blank("title")
    title_sort_key = struct((-epoch_micros("scraped_time")).alias("age"), "title")
    return all_records.groupBy(STORY_KEY).agg(
        *(
            F.sum(when(col("input") == name, col("weight")).otherwise(0)).alias(name)
            for name in inputs
        ),
        F.min("scraped_time").alias("first_scraped"),
        F.max("scraped_time").alias("last_scraped"),
        F.min(when(is_title_candidate, title_sort_key))["title"].alias("title"),
    )


def story_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group URLs that refer to the same story, using the first URL received as the canonical one.

    Groups are connected components: two URLs of a site are linked if they ever had the same title and description.
    URLs that share a fingerprint are each linked to the first of them rather than pairwise, so the edge count stays
    linear.
    """
    has_text = (col("title") != "") & (col("description") != "")
    fingerprints = (
        filter_story_records(read_table(spark, data_dir, "article_records"))
        .groupBy(
            *STORY_KEY,
            when(has_text, fingerprint("title", "description")).alias("text"),
        )
        .agg(F.min("record_id").alias("record_id"))
    )
    fingerprints = materialize(fingerprints, "story-texts")
    # A URL's node ID is its first record ID, so the minimum node of a component is also its canonical URL.
    stories = materialize(
        fingerprints.groupBy(STORY_KEY).agg(F.min("record_id").alias("node")), "stories"
    )

    node_fingerprints = (
        fingerprints.filter(col("text").isNotNull())
        .join(stories, STORY_KEY)
        .select("site_id", "text", "node")
    )
    edges = with_group_min(
        node_fingerprints, "first_holder", col("node"), keys=["site_id", "text"]
    )
    roots = find_component_roots(edges.select("node", "first_holder"))

    group_sizes = roots.groupBy("root").agg((count("*") + 1).alias("size"))
    root_urls = stories.select(
        col("node").alias("root"), col("story_url").alias("root_url")
    )
    return (
        stories.join(roots, "node", "left")
        .withColumn("root", coalesce("root", "node"))
        .join(
            materialize(group_sizes.join(root_urls, "root"), "story-groups"),
            "root",
            "left",
        )
        .select(
            *STORY_KEY,
            coalesce("root_url", "story_url").alias("canonical_url"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )
