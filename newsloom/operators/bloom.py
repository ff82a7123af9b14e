"""A split block Bloom filter stored as a DataFrame, so it can exceed a single machine's memory.

Each value hashes to one block and sets one bit in each of that block's eight 64-bit words. Building the filter is a
grouped ``bit_or`` aggregation, and probing it is a single join on the block index.
"""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    call_function,
    col,
    lit,
    pmod,
    xxhash64,
)

WORD_COLUMNS = tuple(f"word_{i}" for i in range(8))

# 16 bits per value gives a false positive rate of about 0.1%.
VALUES_PER_BLOCK = 32


def build_filter(df: DataFrame, column: str) -> DataFrame:
    """Build a filter over a non-null column, returning ``block``, its words and ``blocks`` (the total block count)."""
    n_blocks = df.agg(approx_count_distinct(column)).first()[0] // VALUES_PER_BLOCK + 1
    words = [bit_or(_bit_mask(column, word)).alias(word) for word in WORD_COLUMNS]
    return df.groupBy(_block_index(column, n_blocks).alias("block")).agg(
        *words, lit(n_blocks).cast("bigint").alias("blocks")
    )


def probe_filter(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col``, indicating whether the filter might contain each value. There are no false negatives."""
    size_row = bloom_filter.select("blocks").first()
    if size_row is None:
        return df.withColumn(output_col, lit(False))
    all_bits_set = reduce(
        and_,
        (col(word).bitwiseAND(_bit_mask(column, word)) != 0 for word in WORD_COLUMNS),
    )
    joined = df.withColumn("block", _block_index(column, size_row.blocks)).join(
        bloom_filter, "block", "left"
    )
    return joined.select(*df.columns, all_bits_set.eqNullSafe(True).alias(output_col))


def _block_index(column: str, n_blocks: int) -> Column:
    return pmod(xxhash64(column), lit(n_blocks))


def _bit_mask(column: str, word: str) -> Column:
    bit_position = pmod(F.hash(xxhash64(column), lit(word)), lit(64))
    return call_function("shiftleft", lit(1).cast("bigint"), bit_position)
