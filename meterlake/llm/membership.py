"""A table of bits of fixed size that tells which rows can't be among given ones."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bit_table(places: DataFrame, bits: int) -> np.ndarray:
    """The numbers in ``place`` (0 to ``bits`` - 1) as set bits. One row for 64 bits passes through the driver."""
    words = places.select(F.shiftright("place", 6).alias("word"), F.expr("shiftleft(1L, cast(place % 64 as int))").alias("bit"))
    words = words.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(bits >> 6, np.int64)
    table[words.column("word").to_numpy()] = words.column("bits").to_numpy()
    return table


def listed(table: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Which of ``places`` are set in a table of bits."""
    return (table[places >> 6] >> (places & 63)) & 1 == 1


def is_likely(nodes: DataFrame, column: Column, bits: int = 1 << 25) -> Column:
    """Whether ``column`` is one of the ``node`` of ``nodes``: always true for those and seldom for others.

    The table of bits has a fixed size. Where it fills up, more rows pass.
    """
    table = bit_table(nodes.select(F.pmod(F.xxhash64("node"), F.lit(bits)).alias("place")), bits)

    @F.arrow_udf("boolean")
    def found(places: pa.Array) -> pa.Array:
        return pa.array(listed(table, places.to_numpy()))

    return found(F.pmod(F.xxhash64(column), F.lit(bits)))
