"""Load session files and posts into the warehouse."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_contains, lit, when

from newsloom.operators.cleaning import (
    TITLE_METRIC_COLUMNS,
    clean,
    enrich,
    transform_articles,
)
from newsloom.operators.documents import unwrap_articles
from newsloom.operators.validation import is_cleanable, validate
from newsloom.plans.loading.recovery import CheckpointedLoads
from newsloom.plans.loading.steps import (
    SILVER_COLUMNS,
    build_audited_silver_rows,
    parse_and_validate_files,
    store_audited_rows,
)
from newsloom.schemas import ARTICLE, POST, SESSION_HEADER
from newsloom.sinks.warehouse import (
    ARTICLES_TABLE,
    DEFAULT_SCHEMA,
    DEFAULT_TABLE,
    SILVER_SCHEMA,
    Warehouse,
    choose_warehouse,
)
from newsloom.sources.files import UNKNOWN_SITE, read_session_files
from newsloom.sources.tables import read_sites, read_table_as_stored
from newsloom.storage import new_folder


def warehouse_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    preferred_dir: str | None = None,
    source: str | None = None,
    site_id: int = UNKNOWN_SITE,
    schema: str = SILVER_SCHEMA,
    table: str = ARTICLES_TABLE,
    limit: int | None = None,
    checkpoint_dir: str | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load session files into the silver table, with validation, session columns and metrics.

    Each file is loaded or rejected as a whole; rejection reasons go to ``operations.rejected_files``. ``source`` reads
    one site's standalone JSON files instead of the landing table. ``limit`` keeps only the first records of each file,
    and ``checkpoint_dir`` checkpoints the extracted and transformed records so that ``resume_from_checkpoints`` can
    resume the load. ``preferred_dir`` takes precedence over ``output_dir``. Returns the rows appended by this run. The
    load is not idempotent: a rerun appends them again.
    """
    run_time = run_time or datetime.now()
    _, warehouse = choose_warehouse(
        spark, preferred_dir, output_dir or new_folder(spark, "warehouse")
    )
    documents = parse_and_validate_files(
        read_session_files(spark, data_dir, source, site_id), limit
    )
    target = warehouse.table(schema, table)
    sites = read_sites(spark, data_dir)
    if checkpoint_dir:
        articles = CheckpointedLoads(warehouse, target, sites).load(
            documents, checkpoint_dir, run_time
        )
    else:
        articles = store_audited_rows(
            build_audited_silver_rows(documents, sites, run_time), warehouse, target
        )
    return articles.read().drop("site_id")


def warehouse_load_simple(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    source: str | None = None,
    site_id: int = UNKNOWN_SITE,
    schema: str = SILVER_SCHEMA,
    table: str = ARTICLES_TABLE,
    limit: int | None = None,
    run_time: datetime | None = None,
) -> DataFrame:
    """Load session files without validation, session columns or metrics, and return the table.

    A file only needs the required fields. A field missing from all of its records stays null; no default is applied.
    """
    documents = parse_and_validate_files(
        read_session_files(spark, data_dir, source, site_id), limit
    ).filter(is_cleanable())
    articles = unwrap_articles(documents, "file_id", "site_id", "missing_columns")
    rows = transform_articles(articles, read_sites(spark, data_dir), run_time)
    optional = [name for name in ARTICLE.fields if name not in ARTICLE.required]
    rows = rows.withColumns(
        {
            name: when(~array_contains("missing_columns", name), rows[name])
            for name in optional
        }
    )

    target = Warehouse(spark, output_dir).table(schema, table)
    # Write the session columns as nulls so that the simple and full loads can share a table.
    null_session_columns = {
        name: lit(None).cast(documents.schema[name].dataType) for name in SESSION_HEADER
    }
    target.load(rows.withColumns(null_session_columns).select(*SILVER_COLUMNS))
    return target.read().select(
        "file_id", "pos", *ARTICLE.fields, *TITLE_METRIC_COLUMNS
    )


def posts_load(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    schema: str = DEFAULT_SCHEMA,
    table: str = DEFAULT_TABLE,
    mode: str = "append",
    run_time: datetime | None = None,
) -> DataFrame:
    """Load generic posts with the length and word count of title and body, and return the table.

    An input that is empty or missing a column fails before anything is written. ``mode`` controls what happens if the
    table exists: ``append``, ``replace`` or ``fail``.
    """
    posts = enrich(
        clean(read_table_as_stored(spark, data_dir, "posts"), POST), run_time
    )
    validate(posts, POST)
    target = Warehouse(spark, output_dir).table(schema, table)
    target.load(posts, mode)
    return target.read()
