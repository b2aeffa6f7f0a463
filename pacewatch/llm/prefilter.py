"""A filter of fixed size that keeps most rows without a partner out of a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of one bitmap as Spark's bitmap functions build it, and the number of bitmaps: 1 MB in all.
BITS, BITMAPS = 32_768, 256


def with_likely_partner(rows: DataFrame, partners: DataFrame, key: str) -> DataFrame:
    """Drop rows whose ``key`` is surely not among those of ``partners``.

    Hashes of the partners' keys set bits in BITMAPS bitmaps, which are broadcast; a row stays if
    its bit is set.  A join afterwards gives the same result as without the filter, but
    shuffles fewer rows as long as the partners are few against the bits.
    """
    bit = F.pmod(F.xxhash64(key), F.lit(BITS * BITMAPS))
    number, place = F.floor(bit / BITS).cast("int"), bit % BITS
    bitmaps = partners.groupBy(number.alias("_number")).agg(F.bitmap_construct_agg(place).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (place % 8).cast("int")) == 1
    return rows.join(F.broadcast(bitmaps), number == F.col("_number")).where(is_set).select(*rows.columns)
