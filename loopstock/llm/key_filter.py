"""A compact filter that spares rows without a partner the shuffle of a join.

The keys of the smaller side set bits in a bitmap that every task gets.  A row
whose bit is not set has no partner for certain; the few others go on to the
real join.  The bitmap has 16 bits a key and at most ``MOST_BITS``, so what is
sent stays within 32 MB however large the tables are.  Beyond that size more
rows pass without a partner, which costs time but never changes a result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of one row of the bitmap, as Spark's bitmap functions have it.
ROW_BITS = 32_768
MOST_BITS = 1 << 28


def with_possible(rows: DataFrame, key: Column, others: DataFrame, other_key: Column) -> DataFrame:
    """``rows`` with ``_possible``: false only where no row of ``others`` has the same key.

    Keys are 64-bit hashes.  ``others`` is read twice, so it should be a written table.
    """
    bits = min(max(16 * others.count(), ROW_BITS), MOST_BITS)
    slot = F.pmod(other_key, F.lit(bits))
    held = others.select(F.floor(slot / ROW_BITS).alias("_row"), (slot % ROW_BITS).alias("bit"))
    # Single bits are shuffled, not the half-empty bitmaps of every task.
    bitmap = held.repartition("_row").groupBy("_row").agg(F.bitmap_construct_agg("bit").alias("_bits"))
    slot = F.pmod(key, F.lit(bits))
    bit = slot % ROW_BITS
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    found = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    return rows.join(F.broadcast(bitmap), F.floor(slot / ROW_BITS) == bitmap["_row"], "left").withColumn("_possible", found).drop("_row", "_bits")
