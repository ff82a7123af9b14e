"""Headline analysis: version history, syndication, keyword search and trending terms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    col,
    concat,
    count,
    date_add,
    dense_rank,
    desc,
    explode,
    explode_outer,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    struct,
    unix_date,
    when,
)

from newsloom.functions.binding import with_computed
from newsloom.functions.text import normalize_title, is_blank, terms
from newsloom.functions.times import seconds_between, truncate_to_week
from newsloom.operators.documents import list_size
from newsloom.operators.feed import (
    first_received,
    last_received,
    filter_story_records,
    filter_timestamped_records,
)
from newsloom.operators.running import (
    RANGE_ID,
    repartition_by_range_id,
    assign_range_ids,
)
from newsloom.operators.skew import apply_by_group_size
from newsloom.schemas import STORY_KEY
from newsloom.sources.tables import read_table
from newsloom.storage import materialize

KEYWORDS = ("ai", "climate", "security")

# Added to both weeks' counts so that a term cannot rank first just by going from zero stories to two.
GROWTH_SMOOTHING = 5


def _read_titled_sightings(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_timestamped_records(
        filter_story_records(read_table(spark, data_dir, "article_records")).filter(
            ~is_blank("title")
        )
    )


def story_headline_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of each story's headline, with validity intervals based on scrape time.

    Case and whitespace changes do not create a new version; reverting to an earlier headline does.
    """
    sightings = _read_titled_sightings(spark, data_dir).select(
        *STORY_KEY, "scraped_time", "record_id", "title"
    )
    return apply_by_group_size(
        sightings, STORY_KEY, ordinary=_versions, hot=_find_versions_by_range
    )


def _versions(sightings: DataFrame, keys: Sequence[str] = STORY_KEY) -> DataFrame:
    """Return one row per run of consecutive equal headlines. Duplicate records share a rank, so they count once."""
    group_window = Window.partitionBy(*keys)
    time_window = group_window.orderBy("scraped_time", "record_id")
    return (
        sightings.withColumn("headline", normalize_title("title"))
        .withColumns(
            {
                "place": dense_rank().over(time_window),
                "previous": lag("headline").over(time_window),
            }
        )
        .withColumn("end", F.max("place").over(group_window) + 1)
        .filter(~col("headline").eqNullSafe(col("previous")))
        .select(
            *keys,
            row_number().over(time_window).cast("bigint").alias("version_no"),
            "title",
            col("scraped_time").alias("valid_from"),
            lead("scraped_time").over(time_window).alias("valid_to"),
            (coalesce(lead("place").over(time_window), "end") - col("place"))
            .cast("bigint")
            .alias("sightings"),
        )
    )


def _find_versions_by_range(sightings: DataFrame) -> DataFrame:
    """Compute versions within each range partition of a story, then merge versions that span range boundaries."""
    range_key = [*STORY_KEY, RANGE_ID]
    ranged_sightings = assign_range_ids(
        sightings.distinct(), *STORY_KEY, "scraped_time", "record_id"
    )
    runs = materialize(
        _versions(repartition_by_range_id(ranged_sightings), range_key), "headline-runs"
    )

    story_window = Window.partitionBy(STORY_KEY).orderBy(RANGE_ID)
    continues_previous = (
        col("opening").eqNullSafe(lag("closing").over(story_window)).cast("int")
    )
    boundaries = (
        runs.groupBy(range_key)
        .agg(
            count("*").alias("runs"),
            F.min("valid_from").alias("start"),
            normalize_title(min_by("title", "version_no")).alias("opening"),
            normalize_title(max_by("title", "version_no")).alias("closing"),
        )
        .select(
            *range_key,
            (
                F.sum(col("runs") - continues_previous).over(story_window) - col("runs")
            ).alias("versions_before"),
            lead("start").over(story_window).alias("next_start"),
        )
    )
    return (
        runs.join(materialize(boundaries, "headline-borders"), range_key)
        .groupBy(
            *STORY_KEY, (col("versions_before") + col("version_no")).alias("version_no")
        )
        .agg(
            min_by("title", RANGE_ID).alias("title"),
            F.min("valid_from").alias("valid_from"),
            max_by(coalesce("valid_to", "next_start"), RANGE_ID).alias("valid_to"),
            F.sum("sightings").alias("sightings"),
        )
    )


def syndicated_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find headlines that appeared on multiple sites, with the first site and the time taken to reach the last."""
    sightings = _read_titled_sightings(spark, data_dir).withColumn(
        "headline", normalize_title("title")
    )
    by_site_or_story = sightings.groupingSets(
        [["headline", "site_id"], ["headline", "story_url"]],
        "headline",
        "site_id",
        "story_url",
    ).agg(F.min("scraped_time").alias("first_seen"))

    site_first_seen = when(col("site_id").isNotNull(), struct("first_seen", "site_id"))
    first_site = F.min(site_first_seen)
    last_site = F.max(site_first_seen)
    return (
        by_site_or_story.groupBy("headline")
        .agg(
            count("site_id").alias("sites"),
            count("story_url").alias("stories"),
            first_site["site_id"].alias("first_site_id"),
            first_site["first_seen"].alias("first_scraped"),
            seconds_between(first_site["first_seen"], last_site["first_seen"]).alias(
                "spread_seconds"
            ),
        )
        .filter(col("sites") > 1)
    )


def keyword_search(
    spark: SparkSession, data_dir: str, *, keywords: Sequence[str] = KEYWORDS
) -> DataFrame:
    """Find stories whose latest title or description contains any of ``keywords`` as a whole term, ignoring case."""
    records = filter_story_records(read_table(spark, data_dir, "article_records"))
    stories = last_received(records, STORY_KEY, "record_id", "title", "description")
    stories = with_computed(
        stories, title_terms=terms("title"), description_terms=terms("description")
    )

    def count_hits(terms_column: str) -> Column:
        return list_size(F.filter(terms_column, lambda term: term == col("keyword")))

    search_terms = lit([keyword.lower() for keyword in keywords]).cast("array<string>")
    matched_keywords = array_intersect(
        concat("title_terms", "description_terms"), search_terms
    )
    return stories.withColumn("keyword", explode(matched_keywords)).select(
        *STORY_KEY,
        "keyword",
        "record_id",
        "title",
        count_hits("title_terms").alias("title_hits"),
        count_hits("description_terms").alias("description_hits"),
    )


def trending_title_words(
    spark: SparkSession, data_dir: str, *, top: int = 20
) -> DataFrame:
    """Rank each week's ``top`` title terms by week-over-week growth in their number of new stories.

    A story counts in the week it was first received. A week is not ranked if the previous week had no stories.
    """
    records = filter_story_records(read_table(spark, data_dir, "article_records"))
    stories = first_received(
        records, STORY_KEY, "title", truncate_to_week("received_at").alias("week")
    )
    # Count stories without terms under a null term, so that their week is not treated as empty.
    term_counts = (
        stories.select(
            "week", explode_outer(array_distinct(terms("title"))).alias("term")
        )
        .groupBy("week", "term")
        .agg(count("*").alias("stories"))
    )
    eligible_weeks = term_counts.groupBy(date_add("week", 7).alias("week")).agg(
        F.sum("stories").alias("total")
    )

    previous_week_window = (
        Window.partitionBy("term").orderBy(unix_date("week")).rangeBetween(-7, -7)
    )
    growth = (col("stories") + GROWTH_SMOOTHING) / (
        col("previous_stories") + GROWTH_SMOOTHING
    )
    return (
        term_counts.withColumn(
            "previous_stories",
            coalesce(F.sum("stories").over(previous_week_window), lit(0)),
        )
        .filter(col("term").isNotNull())
        .withColumn("growth", growth)
        .withColumn(
            "rank",
            row_number().over(
                Window.partitionBy("week").orderBy(desc("growth"), "term")
            ),
        )
        .filter(col("rank") <= top)
        .join(eligible_weeks, "week")
        .select(
            "week",
            col("rank").cast("bigint"),
            "term",
            "stories",
            "previous_stories",
            "growth",
        )
    )
