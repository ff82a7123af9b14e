"""Pipeline from raw documents to packed training sequences: filter, deduplicate (exact and near), mix and pack.

Cheap stages run first to reduce the input to the expensive ones. Each stage's output is materialized as Parquet in the
shared directory and passed to the next. All stages but the last preserve their input columns. See each operator for
how it handles null text, duplicate rows and empty tables.
"""

from pyspark.sql import DataFrame, SparkSession

from newsloom.llm.corpus import read_corpus_table
from newsloom.llm.exact_duplicates import drop_exact_duplicates
from newsloom.llm.mixing import mix_documents
from newsloom.llm.near_duplicates import drop_near_duplicates
from newsloom.llm.packing import pack_pieces, tokenise_into_pieces
from newsloom.llm.quality import drop_low_quality
from newsloom.llm.shingles import SimilarityConfig
from newsloom.storage import materialize

NEAR_DUPLICATES = SimilarityConfig(shingle_words=5, percent=80)


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the default quality policy."""
    return drop_low_quality(docs)


def deduplicate_exactly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that are identical apart from whitespace."""
    return drop_exact_duplicates(docs)


def deduplicate_nearly(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of near duplicates."""
    return drop_near_duplicates(docs, NEAR_DUPLICATES)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source mix. Each document appears zero to three times."""
    return mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece, with its token ids and sequence position. A document sampled twice is packed twice."""
    return pack_pieces(tokenise_into_pieces(docs))


PIPELINE_STAGES = [
    ("quality_rules", filter_quality),
    ("exact_dedup", deduplicate_exactly),
    ("near_dedup", deduplicate_nearly),
    ("source_mix", mix_sources),
    ("sequence_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in PIPELINE_STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
