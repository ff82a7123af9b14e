"""Recover complete records from JSON documents that were truncated during a write."""

import json
import re
from itertools import product

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, lit, struct

from newsloom.operators.documents import (
    NO_KEYS,
    is_readable,
    list_size,
    parse_documents,
    unwrap_with_notes,
)
from newsloom.plans.loading.steps import stage_and_split_audits
from newsloom.schemas import ARTICLE, ARTICLE_TYPE
from newsloom.sinks.warehouse import OPERATIONS_SCHEMA, Warehouse
from newsloom.sources.tables import read_table

# Matches a bracket, a colon, or a string with an optional closing quote.
_TOKEN = re.compile(r'[][{}:]|"(?:[^"\\]++|\\.?)*+(?P<quote>")?', re.DOTALL)
_CLOSING_BRACKETS = {"[": "]", "{": "}"}

# Closing brackets pending between records of a bare array, at an envelope's top level, and between its records.
_RECORD_BOUNDARY_SUFFIXES = ("]", "}", "]}")

# Suffixes that complete a truncated string, escape or number, and then its enclosing object member or array element.
_TOKEN_ENDINGS = ("", '0000"', 'n"', "0")
_VALUE_PLACEHOLDERS = ("", ":0", '"":0')


def salvage_cut_files(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Recover complete records from truncated session files and checkpoints into ``operations.salvaged_records``.

    The records are stored separately from the silver table because their documents are incomplete.
    ``operations.salvage_report`` lists every unreadable file with the number of records recovered from it.
    """

    def tag_with_origin(df: DataFrame, origin: str, id_column: str) -> DataFrame:
        return df.select(
            lit(origin).alias("origin"), col(id_column).alias("origin_id"), "payload"
        )

    @arrow_udf("string")
    def repair(payloads: pa.Array) -> pa.Array:
        return pa.array(
            (repair_truncated_json(payload or "") for payload in payloads.to_pylist()),
            pa.string(),
        )

    checkpoints = read_table(spark, data_dir, "checkpoint_files").filter(
        col("file_name").endswith(".json")
    )
    files = tag_with_origin(
        read_table(spark, data_dir, "session_files"), "session_file", "file_id"
    )
    files = files.unionByName(
        tag_with_origin(checkpoints, "checkpoint", "checkpoint_id")
    )
    unreadable_files = parse_documents(files, NO_KEYS).filter(~is_readable())
    repaired_files = unreadable_files.select(
        "origin", "origin_id", repair.asNondeterministic()("payload").alias("payload")
    )

    audit = struct("origin", "origin_id", list_size("records").alias("records_rescued"))
    documents = parse_documents(repaired_files, ARTICLE_TYPE)
    rows = unwrap_with_notes(
        documents, list_size("records") > 0, audit, "origin", "origin_id", "session_id"
    )
    warehouse = Warehouse(spark, output_dir)
    target = warehouse.table(OPERATIONS_SCHEMA, "salvaged_records")
    staged_records, audits = stage_and_split_audits(rows, target)
    target.publish(staged_records, replacing=target.folders())
    warehouse.table(OPERATIONS_SCHEMA, "salvage_report").load(audits, "replace")
    return target.read().select(
        "origin", "origin_id", "pos", "session_id", *ARTICLE.fields
    )


def repair_truncated_json(payload: str) -> str | None:
    """Return valid JSON with a truncated payload's complete header values and records; None if otherwise malformed."""
    closing_brackets = ""
    previous_token = ""
    last_boundary = None
    for token in _TOKEN.finditer(payload):
        if token[0] in _CLOSING_BRACKETS:
            closing_brackets = _CLOSING_BRACKETS[token[0]] + closing_brackets
        elif token[0] in _CLOSING_BRACKETS.values():
            closing_brackets = closing_brackets[1:]
        is_value_boundary = token[0] in "[]{}" or (
            token["quote"] and previous_token == ":"
        )
        if is_value_boundary and closing_brackets in _RECORD_BOUNDARY_SUFFIXES:
            last_boundary = token.end(), closing_brackets
        previous_token = token[0]
    return (
        payload[: last_boundary[0]] + last_boundary[1]
        if last_boundary and _is_valid_json_prefix(payload, closing_brackets)
        else None
    )


def _is_valid_json_prefix(payload: str, closing_brackets: str) -> bool:
    literals = ("true", "false", "null")
    literal_endings = (
        literal[i:]
        for literal in literals
        for i in range(1, len(literal))
        if payload.endswith(literal[:i])
    )
    for ending, placeholder in product(
        (*_TOKEN_ENDINGS, *literal_endings), _VALUE_PLACEHOLDERS
    ):
        try:
            json.loads(
                payload + ending + placeholder + closing_brackets,
                parse_int=str,
                parse_constant=int,
            )
            return bool(closing_brackets)
        except (ValueError, RecursionError):
            continue
    return False
