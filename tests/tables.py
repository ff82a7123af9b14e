"""Test helpers for building rows and landing tables, and for comparing results."""

import json
import math
from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from newsloom.operators.skew import HOT_KEY_THRESHOLD_SETTING
from newsloom.sources.tables import TABLE_SCHEMAS
from newsloom.statements import load_statement

MONDAY = datetime(2025, 3, 17)
DAY = 86_400
STORY = "https://www.site1.test/story"

# Treat small groups as hot keys, and prevent AQE from coalescing their partitions back into one.
HOT_KEY_SETTINGS = {
    HOT_KEY_THRESHOLD_SETTING: "4",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every landing table to ``folder``. Omitted tables are empty, and missing keys become nulls."""
    folder.mkdir(parents=True, exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        write_rows(
            folder / f"{table_name}.parquet", table_name, tables.get(table_name, [])
        )
    return str(folder)


def write_rows(path: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    pq.write_table(_to_arrow_table(rows, TABLE_SCHEMAS[table_name]), path)


def create_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    column_names = StructType.fromDDL(schema).names
    return spark.createDataFrame(
        _to_arrow_table((dict(zip(column_names, row)) for row in rows), schema), schema
    )


def _to_arrow_table(rows: Iterable[Mapping], schema: str) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(StructType.fromDDL(schema)))


def evaluate_expression(
    spark: SparkSession, expression: Column, values: Iterable, data_type: str = "string"
) -> list:
    """Evaluate ``expression`` over a ``value`` column holding ``values`` and return the results in input order."""
    df = create_df(spark, enumerate(values), f"place int, value {data_type}")
    return (
        df.select("place", expression.alias("result"))
        .toArrow()
        .sort_by("place")["result"]
        .to_pylist()
    )


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``MONDAY``."""
    return MONDAY + timedelta(seconds=seconds)


def links(story_ids: Iterable) -> str:
    """Build HTML with one headline link per story."""
    return "".join(
        f"<a href=/story/{story_id}>Headline {story_id}</a>" for story_id in story_ids
    )


def article(number: int = 0, **fields: str | None) -> dict:
    """Build a fully populated article for site 1."""
    return {
        "url": f"https://www.site1.test/story/{number}/",
        "title": f"Headline number {number}",
        "author": "By Ka Lo",
        "description": "What happened.",
        "scraped_at": MONDAY.isoformat(),
        "source": "Agency",
    } | fields


def record(record_id: int, seconds: float = 0, **fields: object) -> dict:
    """Build a feed record received ``seconds`` after ``MONDAY``."""
    received_at = MONDAY + timedelta(seconds=seconds)
    metadata = {
        "record_id": record_id,
        "site_id": 1,
        "session_id": "s",
        "pos": record_id,
        "received_at": received_at,
    }
    return metadata | article(record_id) | fields


def fetch(
    fetch_id: int, page_kind: str, path: str, html: str | None, seconds: float = 0
) -> dict:
    """Build a page row for crawl 1 of site 1, fetched ``seconds`` after ``MONDAY``."""
    return {
        "fetch_id": fetch_id,
        "crawl_id": 1,
        "site_id": 1,
        "page_kind": page_kind,
        "url": f"https://www.site1.test{path}",
        "fetched_at": MONDAY + timedelta(seconds=seconds),
        "html": html,
    }


def session_file(
    file_id: int, articles: list[dict], day: float = 0, **header: object
) -> dict:
    """Build a session file row for site 1 with a JSON envelope payload, landed ``day`` days after ``MONDAY``."""
    return {
        "file_id": file_id,
        "site_id": 1,
        "file_path": f"landing/{file_id}.json",
        "landed_at": MONDAY + timedelta(days=day),
        "payload": json.dumps({**header, "articles": articles}, indent=2),
    }


def envelope(
    envelope_id: int, articles: list[dict | None] | None, **header: object
) -> dict:
    """Build an archived session envelope for site 1."""
    return {
        "envelope_id": envelope_id,
        "site_id": 1,
        "session_id": "s",
        "articles": articles,
    } | header


def run(
    run_id: int, file_id: int | None, seconds: float = 0, **overrides: object
) -> dict:
    """Build a flow run requested ``seconds`` after ``MONDAY``, with ``file_id`` as its source file."""
    request = {
        "run_id": run_id,
        "file_id": file_id,
        "requested_at": MONDAY + timedelta(seconds=seconds),
    }
    return request | {"use_hybrid": False, "save_intermediate": False} | overrides


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the landing tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{path}')"
            )
        return connection.sql(sql).to_arrow_table()


def run_reference_query(data_dir: str, name: str) -> pa.Table:
    return run_duckdb_query(data_dir, load_statement(name))


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def assert_same_rows(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding differences."""
    assert actual.columns == expected.column_names
    actual_rows = _sort_rows(actual.toArrow())
    expected_rows = _sort_rows(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}\nbut expected {expected_row}"
    assert len(actual_rows) == len(expected_rows)


def _sort_rows(table: pa.Table) -> list[tuple]:
    rows = (tuple(row.values()) for row in table.to_pylist())
    return sorted(
        rows,
        key=lambda row: repr([value for value in row if not isinstance(value, float)]),
    )


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(found) is type(wanted) and found == wanted
