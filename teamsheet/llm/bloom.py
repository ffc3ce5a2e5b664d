"""A Bloom filter as a small table: each key sets four bits in one 64-bit block.

The table has at most ``blocks`` rows whatever it is built from, so it can be broadcast. A filter
that is too small for its keys lets more rows through, but never drops a key it holds.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCKS = 1 << 17
#: The largest filter, of about 100 MB, that is sent to every task.
MOST_BLOCKS = 1 << 21
KEYS_PER_BLOCK = 4


def blocks_for(n_keys: int) -> int:
    """A size at which fewer than one in a hundred absent keys pass, as far as MOST_BLOCKS allows it."""
    return min(max(BLOCKS, 1 << (n_keys // KEYS_PER_BLOCK).bit_length()), MOST_BLOCKS)


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks)).cast("int")


def _bits(key: Column) -> Column:
    """Four bits drawn from a second hash of the key."""
    drawn = F.xxhash64(key, F.lit("bits"))
    one = F.lit(1).cast("bigint")
    bits = [F.call_function("shiftleft", one, F.shiftright(drawn, 6 * i).bitwiseAND(63).cast("int")) for i in range(4)]
    return bits[0].bitwiseOR(bits[1]).bitwiseOR(bits[2]).bitwiseOR(bits[3])


def bloom_filter(keys: DataFrame, key: str, blocks: int = BLOCKS) -> DataFrame:
    """(block, mask) of the non-null keys; at most ``blocks`` rows."""
    keys = keys.where(F.col(key).isNotNull())
    return keys.select(_block(F.col(key), blocks).alias("block"), _bits(F.col(key)).alias("bits")).groupBy("block").agg(
        F.bit_or("bits").alias("mask")
    )


def with_possible(rows: DataFrame, key: str, bloom: DataFrame, flag: str, blocks: int = BLOCKS) -> DataFrame:
    """Adds ``flag``: false where the filter proves that the key is absent. A null key is absent."""
    table = F.broadcast(bloom.select(F.col("block").alias("_block"), F.col("mask").alias("_mask")))
    return (
        rows.withColumn("_at", _block(F.col(key), blocks))
        .join(table, F.col("_at") == F.col("_block"), "left")
        .withColumn(flag, F.coalesce(F.col("_mask").bitwiseAND(_bits(F.col(key))) == _bits(F.col(key)), F.lit(False)) & F.col(key).isNotNull())
        .drop("_at", "_block", "_mask")
    )


def without(rows: DataFrame, key: str, unwanted: DataFrame) -> DataFrame:
    """The rows whose key is not in the one column of ``unwanted``. Rows that the filter clears are not moved."""
    gone = unwanted.toDF("_gone")
    flagged = with_possible(rows, key, bloom_filter(gone, "_gone"), "_possible")
    suspects = flagged.where("_possible").join(gone.distinct(), F.col(key) == F.col("_gone"), "left_anti")
    return flagged.where("not _possible").union(suspects).drop("_possible")
