"""Bloom filter column expression for dropping unmatched rows before a join's shuffle."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bits per Spark bitmap, and the maximum number of bitmaps per filter (32 MB in total).
_BITMAP_BITS, _MAX_BITMAPS = 32_768, 8_192
_BITS_PER_KEY = 16


def might_contain(keys_df: DataFrame, num_keys: int, key: Column) -> Column:
    """Test whether ``key`` may be among the ``num_keys`` values in single-column ``keys_df``.

    There are no false negatives, and the false positive rate is about 1 in 70. Above 16 million
    keys the filter size is capped and the rate rises, so an exact join must follow.
    """
    num_bitmaps = min(num_keys * _BITS_PER_KEY // _BITMAP_BITS + 1, _MAX_BITMAPS)

    def hash_bucket(value: Column, salt: int, num_buckets: int) -> Column:
        return F.pmod(F.xxhash64(value, F.lit(salt)), F.lit(num_buckets))

    def bit_positions(value: Column) -> list[Column]:
        return [hash_bucket(value, salt, _BITMAP_BITS) for salt in (1, 2)]

    build_key = F.col(keys_df.columns[0])
    bitmap_ids_df = keys_df.sparkSession.range(num_bitmaps).toDF("number")
    sorted_bitmaps = F.sort_array(F.collect_list(F.struct("number", "bitmap")))
    filter_df = (
        keys_df.select(
            hash_bucket(build_key, 0, num_bitmaps).alias("number"),
            F.explode(F.array(bit_positions(build_key))),
        )
        .unionByName(bitmap_ids_df, allowMissingColumns=True)
        .groupBy("number")
        .agg(F.bitmap_construct_agg("col").alias("bitmap"))
        .agg(sorted_bitmaps["bitmap"])
    )
    bitmap = filter_df.scalar()[hash_bucket(key, 0, num_bitmaps).cast("int")]

    def is_set(bit: Column) -> Column:
        byte = F.hex(F.substr(bitmap, F.shiftright(bit, 3).cast("int") + 1, F.lit(1)))
        return F.getbit(F.conv(byte, 16, 10).cast("int"), (bit % 8).cast("int")) == 1

    first_bit_set, second_bit_set = map(is_set, bit_positions(key))
    return first_bit_set & second_bit_set
