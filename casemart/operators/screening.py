"""Bloom filter joins between a large table and a small set of changed keys, without shuffling unaffected rows.

The keys are hashed into a Bloom filter of bounded size, which is broadcast. Rows it rejects have no match
and are not shuffled. The rest go through a regular join, so results are exact at any false positive rate.
The join key must have the same type on both sides.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Filter size in 64-bit words. With two bits per key, five million keys give a false positive rate of about 2.5%.
FILTER_WORDS = 2**20


def prefilter_by_key(
    rows: DataFrame, few: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose ``key`` may be in ``few``, and those whose key definitely is not."""
    key_hash = F.xxhash64(key)
    word_index = F.pmod(F.shiftright(key_hash, 12), F.lit(FILTER_WORDS))
    one = F.lit(1).cast("bigint")
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6)
    ]
    first_bit, second_bit = [
        F.call_function("shiftleft", one, position) for position in bit_positions
    ]
    bitmask = first_bit.bitwiseOR(second_bit)
    bloom_filter = few.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = rows.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.filter(might_match).select(*rows.columns), probed.filter(
        ~might_match
    ).select(*rows.columns)


def left_join_few(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Left-join ``rows`` to ``few`` on ``key``, shuffling only the rows that pass the Bloom filter."""
    candidates, unmatched = prefilter_by_key(rows, few, key)
    return candidates.join(few, key, "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def with_keys(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Return the ``rows`` whose ``key`` is in ``few``. Avoids a semi join, which Spark would push below the filter."""
    candidates, _ = prefilter_by_key(rows, few, key)
    return candidates.join(few.select(key).distinct(), key)


def without_keys(rows: DataFrame, few: DataFrame, key: str) -> DataFrame:
    """Drop the ``rows`` whose ``key`` is in ``few``. Avoids an anti join, which Spark would push below the filter."""
    flagged = left_join_few(rows, few.select(key, F.lit(True).alias("_found")), key)
    return flagged.filter(F.col("_found").isNull()).drop("_found")
