"""A filter of bounded size that keeps most rows without a partner out of a shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 2**26  # bits of the filter: 8 MB, whatever the number of ids


def likely_among(rows: DataFrame, ids: DataFrame, name: str) -> DataFrame:
    """``rows`` whose column ``name`` may be among the values of that column in ``ids``.

    All rows with such a value stay, and few others as long as ``ids`` has far
    fewer than ``SLOTS`` different values; with more the filter lets more rows
    through.  A join has to follow.  Each value sets one bit, and the bitmaps
    of all bits are broadcast.  Rows with a null value go.
    """
    def slot(column: Column) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(SLOTS)) + 1

    bits = (ids.where(F.col(name).isNotNull()).select(slot(F.col(name)).alias("slot"))
            .groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    own = slot(rows[name])
    at = F.bitmap_bit_position(own)
    byte = F.conv(F.hex(F.substring(bits["bits"], (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (at % 8).cast("int")) == 1
    return rows.where(rows[name].isNotNull()).join(
        F.broadcast(bits), (F.bitmap_bucket_number(own) == bits["bucket"]) & is_set, "left_semi")
