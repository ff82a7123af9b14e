"""Parse session documents from raw file contents into a header and records.

A document is an *envelope* (a JSON object with a header and a list of articles) or a *bare list* of records.
All operations are row-level, so files are parsed, validated and exploded without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_prepend,
    array_size,
    coalesce,
    col,
    concat,
    element_at,
    exists,
    flatten,
    from_json,
    get,
    least,
    lit,
    map_contains_key,
    map_entries,
    map_from_arrays,
    map_keys,
    posexplode,
    size,
    sort_array,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from newsloom.functions.binding import ColumnOrName, as_column, let, with_computed
from newsloom.schemas import ARTICLE, SESSION_HEADER

ENVELOPE = "envelope"
BARE_LIST = "bare_list"

# Record types to parse into, besides ``ARTICLE_TYPE``. A map keeps every key and distinguishes a missing key from a
# null value. An empty struct only supports counting records, and lets the parser skip their contents.
ALL_KEYS = "map<string, string>"
NO_KEYS = "struct<>"

# Number of records to extract when the request sets no limit.
DEFAULT_LIMIT = 20

NOTE = "note"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def parse_documents(files: DataFrame, record_type: str = ALL_KEYS) -> DataFrame:
    """Parse ``payload`` and add ``shape``, the session header and ``records``.

    ``shape`` is null for a malformed payload: anything other than exactly one complete JSON object or array.
    ``records`` is null if the document has no record list.
    """
    parsed = with_computed(files, _parsed=_parse_payload(col("payload"), record_type))

    def get_single_value(shape: str) -> Column:
        values = col(f"_parsed.{shape}")
        return when(col("_parsed.complete") & (size(values) == 1), get(values, 0))

    envelope = get_single_value(ENVELOPE)
    bare_list = get_single_value(BARE_LIST)
    records = array_compact(coalesce(envelope["articles"], bare_list))
    return parsed.select(
        *files.columns,
        when(envelope.isNotNull(), ENVELOPE)
        .when(bare_list.isNotNull(), BARE_LIST)
        .alias("shape"),
        *(envelope[name].alias(name) for name in SESSION_HEADER),
        (_deduplicate_map_keys(records) if record_type == ALL_KEYS else records).alias(
            "records"
        ),
    )


def _parse_payload(payload: Column, record_type: str) -> Column:
    """Parse a payload inside a wrapper object, because Spark's JSON parsers ignore anything after the first value.

    The wrapper's trailing ``complete`` key is only reached if the entire payload is well-formed. ``from_json`` rejects
    a whole list if one value has the wrong type, so rejected payloads fall back to the slower variant parser, which
    only drops that value.
    """
    schema = f"""struct<
        {ENVELOPE}: array<struct<
            session_id: string, timestamp: string, articles_count: bigint, articles: array<{record_type}>>>,
        {BARE_LIST}: array<array<{record_type}>>,
        complete: boolean,
        error: string>"""
    shape = when(payload.rlike(r"\A[ \t\n\r]*+\["), BARE_LIST).otherwise(ENVELOPE)
    wrapped = concat(lit('{"'), shape, lit('":['), payload, lit('],"complete":true}'))
    fallback = try_variant_get(try_parse_json(wrapped), "$", schema)
    return let(
        from_json(wrapped, schema, _STRICT_JSON_OPTIONS),
        lambda parsed: when(parsed["error"].isNull(), parsed).otherwise(fallback),
    )


def _deduplicate_map_keys(records: Column) -> Column:
    """Keep the last value of each duplicate key, as parsing into a struct does. Parsing into a map keeps duplicates."""

    def distinct_keys(record: Column) -> Column:
        return array_distinct(map_keys(record))

    def deduplicate(record: Column) -> Column:
        def last_value(key: Column) -> Column:
            return element_at(
                F.filter(map_entries(record), lambda entry: entry["key"] == key), -1
            )["value"]

        return map_from_arrays(
            distinct_keys(record), transform(distinct_keys(record), last_value)
        )

    has_duplicates = exists(
        records, lambda record: size(distinct_keys(record)) < size(record)
    )
    return when(has_duplicates, transform(records, deduplicate)).otherwise(records)


def is_readable() -> Column:
    return col("shape").isNotNull()


def list_size(values: ColumnOrName) -> Column:
    """Return the number of elements, or 0 for a null array."""
    return coalesce(array_size(values), lit(0)).cast("bigint")


def effective_limit(requested: ColumnOrName) -> Column:
    """Return the requested row limit if it is positive, otherwise ``DEFAULT_LIMIT``."""
    requested = as_column(requested)
    return when(requested > 0, requested).otherwise(DEFAULT_LIMIT).cast("bigint")


def limit_records(documents: DataFrame, limit: Column | int | None) -> DataFrame:
    """Keep the first ``limit`` records of each document. None keeps all records, and 0 applies ``DEFAULT_LIMIT``."""
    if limit is None:
        return documents
    length = least(effective_limit(lit(limit)), list_size("records")).cast("int")
    return documents.withColumn("records", F.slice("records", 1, length))


def missing_keys(records: ColumnOrName, keys: Sequence[str]) -> Column:
    """Return the ``keys`` that appear in no record, in the given order. A key with a null value counts as present."""
    return F.filter(
        lit(list(keys)).cast("array<string>"),
        lambda key: ~exists(
            records, lambda record: map_contains_key(record, key)
        ).eqNullSafe(True),
    )


def record_keys(records: ColumnOrName) -> Column:
    """Return the sorted distinct keys across all records."""
    return sort_array(array_distinct(flatten(transform(records, map_keys))))


def article_fields(record: ColumnOrName) -> list[Column]:
    """Return the article fields of a map or struct as named columns. Missing keys yield null."""
    record = as_column(record)
    return [record[name].alias(name) for name in ARTICLE.fields]


def explode_records(
    documents: DataFrame, *passthrough: ColumnOrName, records: str = "records"
) -> DataFrame:
    """Return one row per record, with the ``passthrough`` columns, a zero-based ``pos`` and the ``record``."""
    exploded = documents.select(
        *passthrough, posexplode(records).alias("pos", "record")
    )
    return exploded.withColumn("pos", col("pos").cast("bigint"))


def unwrap_articles(
    documents: DataFrame, *passthrough: ColumnOrName, records: str = "records"
) -> DataFrame:
    """Return one row per record, with the ``passthrough`` columns, a zero-based ``pos`` and the article fields."""
    return _flatten_article_fields(
        explode_records(documents, *passthrough, records=records)
    )


def explode_records_with_notes(
    documents: DataFrame, accepted: Column, note: Column, *passthrough: ColumnOrName
) -> DataFrame:
    """Explode the records of ``accepted`` documents, and add one row with a non-null ``NOTE`` for every document.

    This lets a load write its rows and its report in one pass, instead of parsing the files twice.
    """
    records = array_prepend(when(accepted, col("records")).otherwise(array()), None)
    exploded = explode_records(
        documents.withColumns({NOTE: note, "records": records}), *passthrough, NOTE
    )
    return exploded.withColumns(
        {"pos": col("pos") - 1, NOTE: when(col("pos") == 0, col(NOTE))}
    )


def unwrap_with_notes(
    documents: DataFrame, accepted: Column, note: Column, *passthrough: ColumnOrName
) -> DataFrame:
    """Like ``explode_records_with_notes``, but with each record flattened into the article fields."""
    return _flatten_article_fields(
        explode_records_with_notes(documents, accepted, note, *passthrough)
    )


def _flatten_article_fields(records: DataFrame) -> DataFrame:
    return records.select("*", *article_fields("record")).drop("record")
