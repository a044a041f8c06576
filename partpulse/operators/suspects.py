"""Keep whole texts where they are while a few rows among them are looked up.

A join of a table of documents with a list of some of them moves every text, once the
list is too long to be sent to all tasks. Here a table of bits of fixed size is sent
instead. Each key of the list sets one bit; a row whose bit is not set cannot be in
the list and stays. Only the others, the suspects, have to meet the list itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The table has 2 ** TABLE_BITS bits, in words of 64: half a million rows at most, about 25 MB in an executor. One
#: key in the list for every n bits makes one row in n a suspect without need. A list of as many keys as bits makes
#: most rows suspects; results stay the same.
TABLE_BITS = 25


def mark_suspects(rows: DataFrame, key: F.Column, listed: DataFrame) -> DataFrame:
    """``rows`` with ``suspect``: false only if ``key``, a 64-bit hash, is not in the column ``key`` of ``listed``."""
    word, bit = F.shiftrightunsigned("key", 64 - TABLE_BITS + 6), F.shiftrightunsigned("key", 64 - TABLE_BITS).bitwiseAND(F.lit(63)).cast("int")
    table = (listed.select(word.alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), bit).alias("bit"))
             .groupBy("_word").agg(F.bit_or("bit").alias("_bits")))
    keyed = rows.withColumn("_key", key)
    number = F.shiftrightunsigned("_key", 64 - TABLE_BITS)
    suspect = F.coalesce(F.getbit("_bits", number.bitwiseAND(F.lit(63)).cast("int")) == 1, F.lit(False))
    return (keyed.join(F.broadcast(table), F.shiftrightunsigned("_key", 64 - TABLE_BITS + 6) == F.col("_word"), "left")
            .withColumn("suspect", suspect).drop("_key", "_word", "_bits"))


def keep_listed(rows: DataFrame, column: str, listed: DataFrame) -> DataFrame:
    """``rows`` whose ``column`` is among that of ``listed``; a null is in no list.

    Only suspects are joined, so wide rows that are not listed don't move, however long the list is.
    ``listed`` is read twice: write it first if it takes long to compute."""
    key = F.xxhash64(column)
    suspects = mark_suspects(rows, key, listed.select(key.alias("key"))).where("suspect").drop("suspect")
    return suspects.join(listed.select(column), column, "left_semi")
