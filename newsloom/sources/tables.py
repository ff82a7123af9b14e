"""Schemas and readers for the Parquet source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from newsloom.schemas import ARTICLE_TYPE
from newsloom.storage import SharedPath

BROADCAST_SITES_BYTES = 8 * 1024 * 1024

TABLE_SCHEMAS = {
    "sites": """
        site_id bigint, source_name string, session_prefix string, home_url string, category_url string,
        story_pattern string""",
    "crawls": "crawl_id bigint, site_id bigint, started_at timestamp_ntz, finished_at timestamp_ntz",
    "crawl_pages": """
        fetch_id bigint, crawl_id bigint, site_id bigint, page_kind string, url string, fetched_at timestamp_ntz,
        html string""",
    "session_files": "file_id bigint, site_id bigint, file_path string, landed_at timestamp_ntz, payload string",
    "session_envelopes": f"""
        envelope_id bigint, site_id bigint, session_id string, session_timestamp string, articles_count bigint,
        articles array<{ARTICLE_TYPE}>""",
    "article_records": """
        record_id bigint, site_id bigint, session_id string, pos bigint, url string, title string, author string,
        description string, scraped_at string, source string, received_at timestamp_ntz""",
    "checkpoint_files": "checkpoint_id bigint, site_id bigint, folder string, file_name string, payload string",
    "flow_runs": """
        run_id bigint, requested_at timestamp_ntz, api_url string, row_limit bigint, target_schema string,
        target_table string, use_hybrid boolean, save_intermediate boolean, file_id bigint""",
    "posts": "post_id bigint, user_id bigint, title string, body string",
    "story_labels": "label_id bigint, url string, section_name string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (file or directory) with its declared schema. Raises if it is missing."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with an inferred schema. A declared schema would silently fill missing columns with nulls."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the site configuration table, adding a broadcast hint if its files are small enough.

    The other tables are heavily skewed by site, so a shuffle join is only a fallback for a large sites table.
    """
    sites_df = read_table(spark, data_dir, "sites")
    can_broadcast = (
        SharedPath(spark, f"{data_dir}/sites.parquet").size() <= BROADCAST_SITES_BYTES
    )
    return broadcast(sites_df) if can_broadcast else sites_df


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the crawled pages. They are parsed in their input partitions because the HTML is too large to shuffle."""
    return read_table(spark, data_dir, "crawl_pages")


def read_crawls_with_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read crawls joined to their site configuration, excluding crawls of unconfigured sites."""
    return read_table(spark, data_dir, "crawls").join(
        read_sites(spark, data_dir), "site_id"
    )
