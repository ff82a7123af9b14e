"""Shortest-path click depth from a start page, computed for many independent link graphs at once."""

import heapq
import math

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when

from newsloom.operators.running import RANGE_ID, assign_range_ids
from newsloom.sinks.staging import stage
from newsloom.storage import (
    IterationMaterializer,
    materialize,
    read_folders,
    scratch_folder,
)

# Sentinel ``story_url`` for a crawl's start page. No real story URL contains this character.
START = "#"

_CRAWL_STORY_KEY = ["crawl_id", "story_url"]


def compute_link_depths(pages: DataFrame) -> DataFrame:
    """Return the shortest-path depths in each crawl as ``crawl_id``, ``story_url``, ``depth`` and ``has_page``.

    ``pages`` has one row per ``crawl_id`` and ``story_url``, with its ``fetch_id`` and a ``links`` array. Pages are
    range-partitioned in fetch order so that each partition fits in a task. Each partition is traversed locally, and
    cross-partition links are deferred to the next iteration. Most crawls fit in one partition and finish in one
    iteration; only the rest continue. A story is ``open`` until its links have been followed from its current depth.
    """
    spark = pages.sparkSession
    is_start = col("story_url") == START
    partitioned = assign_range_ids(
        materialize(pages, "link-graph"), "crawl_id", "fetch_id"
    ).drop("fetch_id")
    active_pages = partitioned.withColumns(
        {"depth": when(is_start, 0).cast("bigint"), "open": is_start}
    )
    stories = active_pages.drop("links")
    finished_paths = []
    scratch_dir = scratch_folder(spark, "settled-crawls")
    materializer = IterationMaterializer("depths")
    is_pending = col("open") & col(RANGE_ID).isNotNull()
    while True:
        stories, pending = materializer.store_measured(
            _expand_frontier(active_pages, stories), count_if(is_pending)
        )
        if not pending:
            break
        active_ranges = (
            stories.filter(is_pending).select("crawl_id", RANGE_ID).distinct()
        )
        finished_paths.append(
            stage(
                stories.join(active_ranges, "crawl_id", "left_anti"), scratch_dir
            ).path
        )
        stories = stories.join(active_ranges, "crawl_id", "left_semi")
        active_pages = partitioned.join(
            stories.join(active_ranges, ["crawl_id", RANGE_ID]),
            [*_CRAWL_STORY_KEY, RANGE_ID],
        )

    reachable = stories.unionByName(
        read_folders(spark, finished_paths, stories.schema)
    ).filter(col("depth") > 0)
    return reachable.select(
        *_CRAWL_STORY_KEY, "depth", col(RANGE_ID).isNotNull().alias("has_page")
    )


def _expand_frontier(active_pages: DataFrame, stories: DataFrame) -> DataFrame:
    """Update story depths by searching from the open pages in each partition of ``active_pages``."""

    def search_partition(table: pa.Table) -> pa.Table:
        urls = table["story_url"].to_pylist()
        depths = table["depth"].to_pylist()
        links = dict(zip(urls, table["links"].to_pylist()))
        distances = {
            url: depth for url, depth in zip(urls, depths) if depth is not None
        }
        queue = sorted(
            (distances[url], url)
            for url in table["story_url"].filter(table["open"]).to_pylist()
        )
        visited = {}
        while queue:
            depth, story = heapq.heappop(queue)
            if story in visited:
                continue
            visited[story] = depth
            for target in links.get(story, ()):
                if depth + 1 < distances.get(target, math.inf):
                    distances[target] = depth + 1
                    heapq.heappush(queue, (depth + 1, target))
        crawl_ids = [table["crawl_id"][0].as_py()] * len(visited)
        is_remote = [story not in links for story in visited]
        return pa.table(
            [crawl_ids, list(visited), list(visited.values()), is_remote],
            table.select(schema.names).schema,
        )

    schema = stories.select(*_CRAWL_STORY_KEY, "depth", "open").schema
    depth_updates = active_pages.groupBy("crawl_id", RANGE_ID).applyInArrow(
        search_partition, schema
    )
    min_expanded_depth = F.min(when(~col("open"), col("depth")))
    return (
        stories.unionByName(depth_updates, allowMissingColumns=True)
        .groupBy(_CRAWL_STORY_KEY)
        .agg(
            F.max(RANGE_ID).alias(RANGE_ID),
            F.min("depth").alias("depth"),
            (~F.min("depth").eqNullSafe(min_expanded_depth)).alias("open"),
        )
    )
