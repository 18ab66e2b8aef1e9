"""A distributed Bloom filter, stored as a table so that it never has to fit on one machine.

It uses a split-block layout (Putze, Sanders and Singler, 2007): each value hashes to one row and sets one bit in each
of that row's eight 64-bit words. At 26 values per 72-byte row, the false positive rate is about 1 in 3,000.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackmill.operators.joins import join_skewed

VALUES_PER_BLOCK = 26

_N_WORDS = 8
_FILTER_SCHEMA = "n_blocks bigint, block_no bigint, words array<bigint>"


def _with_hash_columns(df: DataFrame, column: str, n_blocks: int) -> DataFrame:
    return df.selectExpr(
        "*",
        f"pmod(xxhash64({column}), {n_blocks}) AS block_no",
        f"xxhash64('bits', {column}) AS bit_choice",
    )


def _bit_mask_sql(word_index: int) -> str:
    return f"shiftleft(1L, int(shiftright(bit_choice, {6 * word_index}) & 63))"


def write_bloom_filter(df: DataFrame, column: str, path: str) -> None:
    """Build a Bloom filter from a column's distinct non-null values and write it as a Parquet table."""
    distinct = df.select(column).dropna().distinct()
    n_blocks = distinct.count() // VALUES_PER_BLOCK + 1
    words_sql = ", ".join(
        f"bit_or({_bit_mask_sql(index)})" for index in range(_N_WORDS)
    )
    blocks = (
        _with_hash_columns(distinct, column, n_blocks)
        .groupBy("block_no")
        .agg(F.expr(f"array({words_sql}) AS words"))
    )
    blocks.selectExpr(f"bigint({n_blocks}) AS n_blocks", "*").write.parquet(path)


def read_bloom_filter(spark: SparkSession, path: str) -> DataFrame:
    """Read a Bloom filter written by :func:`write_bloom_filter`."""
    return spark.read.schema(_FILTER_SCHEMA).parquet(path)


def with_might_contain(
    df: DataFrame, column: str, bloom_filter: DataFrame, output_col: str
) -> DataFrame:
    """Add a boolean column that is true for every value in the filter, with rare false positives."""
    first_block = bloom_filter.select("n_blocks").first()
    probes = _with_hash_columns(df, column, first_block.n_blocks if first_block else 1)
    all_bits_set = " AND ".join(
        f"(words[{index}] & {_bit_mask_sql(index)}) != 0" for index in range(_N_WORDS)
    )
    return join_skewed(probes, bloom_filter, ["block_no"], "left").selectExpr(
        *df.columns, f"({all_bits_set}) IS TRUE AS {output_col}"
    )
