"""Membership tests that leave wide rows where they are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORDS = 1 << 18


def with_candidates(rows: DataFrame, key: Column, keys: DataFrame) -> DataFrame:
    """``rows`` with a boolean ``_candidate`` that holds wherever ``key`` is among ``keys``, a table of one column.

    It may hold for a few others, so an exact join of the candidates has to follow. What is broadcast is one bit per hash
    value, packed into at most ``WORDS`` longs however many keys there are. So only candidates need to be shuffled, not all rows.
    """
    def place(value: Column) -> tuple[Column, Column]:
        bit = F.pmod(F.xxhash64(value), F.lit(64 * WORDS))
        return F.shiftright(bit, 6), F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))

    word, mask = place(keys[keys.columns[0]])
    marks = keys.select(word.alias("_word"), mask.alias("_bits")).groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    word, mask = place(key)
    return (rows.join(F.broadcast(marks), word == F.col("_word"), "left")
            .withColumn("_candidate", F.coalesce(F.col("_bits").bitwiseAND(mask) != 0, F.lit(False))).drop("_word", "_bits"))
