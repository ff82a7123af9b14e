"""Star schema for reporting on the feed: a ``sightings`` fact table with site, story and author dimensions."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from newsloom.functions.bylines import author_name
from newsloom.functions.times import truncate_to_day, time_literal
from newsloom.functions.urls import story_of
from newsloom.schemas import STORY_KEY
from newsloom.sinks.warehouse import Warehouse
from newsloom.sources.tables import read_sites, read_table
from newsloom.storage import materialize

GOLD_SCHEMA = "gold"
CUTOVER = datetime(2025, 4, 1)

# Surrogate key of the unknown member, referenced by facts with no story or no author.
UNKNOWN_MEMBER_KEY = 0

_AUTHOR_KEY = ["site_id", "author_name"]


def gold_story_mart(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    cutover: datetime = CUTOVER,
) -> DataFrame:
    """Load the mart in two batches, split at ``cutover``, and return all facts with their dimension attributes."""
    warehouse = Warehouse(spark, output_dir)
    sites = read_sites(spark, data_dir)
    records = read_table(spark, data_dir, "article_records")
    pre_cutover = col("received_at") < time_literal(cutover)
    add_to_mart(warehouse, records.filter(pre_cutover), sites, load_no=1)
    add_to_mart(warehouse, records.filter(~pre_cutover), sites, load_no=2)
    return read_mart(warehouse)


def add_to_mart(
    warehouse: Warehouse, records: DataFrame, sites: DataFrame, load_no: int
) -> None:
    """Append new records to the mart. New dimension members are tagged with ``load_no``; existing keys are unchanged.

    Dimensions are loaded first, so facts never have orphaned foreign keys and a failed load can safely be retried.
    """
    fact_table = warehouse.table(GOLD_SCHEMA, "sightings")
    new_facts = records.select(
        "record_id",
        "site_id",
        truncate_to_day("received_at").alias("day"),
        story_of("url").alias("story_url"),
        author_name("author").alias("author_name"),
    ).distinct()
    if fact_table.exists():
        new_facts = new_facts.join(fact_table.read(), "record_id", "left_anti")
    new_facts = keyed = materialize(new_facts, "sightings")

    for name, natural_key in (
        ("site", ["site_id"]),
        ("story", STORY_KEY),
        ("author", _AUTHOR_KEY),
    ):
        members = new_facts.select(natural_key).dropna().distinct()
        if name == "site":
            members = members.join(
                sites.select("site_id", "source_name"), "site_id", "left"
            )
        keyed = keyed.join(
            _extend_dimension(warehouse, name, members, natural_key, load_no),
            natural_key,
            "left",
        )
    fact_table.load(
        keyed.select("record_id", "day", "site_key", "story_key", "author_key").fillna(
            UNKNOWN_MEMBER_KEY
        )
    )
    fact_table.compact()


def read_mart(warehouse: Warehouse) -> DataFrame:
    """Return the fact table joined to its dimensions."""
    facts, sites, stories, authors = (
        warehouse.table(GOLD_SCHEMA, name).read()
        for name in ("sightings", "dim_site", "dim_story", "dim_author")
    )
    joined = facts.join(sites, "site_key").join(stories.drop("site_id"), "story_key")
    return joined.join(authors.drop("site_id"), "author_key").select(
        "record_id",
        "site_id",
        "source_name",
        "day",
        *stories.drop("site_id").columns,
        *authors.drop("site_id").columns,
    )


def _extend_dimension(
    warehouse: Warehouse,
    name: str,
    members: DataFrame,
    natural_key: Sequence[str],
    load_no: int,
) -> DataFrame:
    """Append new members with surrogate keys above the current maximum, and return the dimension."""
    dimension = warehouse.table(GOLD_SCHEMA, f"dim_{name}")
    key_column = f"{name}_key"
    max_key = UNKNOWN_MEMBER_KEY
    if dimension.exists():
        members = members.join(dimension.read(), list(natural_key), "left_anti")
        (max_key,) = dimension.read().agg(F.max(key_column)).first()
    surrogate_key = monotonically_increasing_id() + max_key + 1
    load_no_column = lit(load_no).cast("bigint")
    new_rows = members.select(
        surrogate_key.alias(key_column), "*", load_no_column.alias(f"{name}_load")
    )
    if not dimension.exists():
        unknown_member = warehouse.spark.range(
            UNKNOWN_MEMBER_KEY, UNKNOWN_MEMBER_KEY + 1, numPartitions=1
        ).toDF(key_column)
        new_rows = new_rows.unionByName(unknown_member, allowMissingColumns=True)
    dimension.load(new_rows)
    dimension.compact()
    return dimension.read()
