"""Parquet tables that only grow: rows with new keys, or changed rows that count from then on.

Nothing is rewritten, so a batch costs what it holds, whatever the size of the table, and a batch
applied again after a failure leaves the table's rows as they are. One writer at a time is assumed.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_WRITTEN = "written_at"


def create_table(spark: SparkSession, path: str, schema: str) -> None:
    """Start an empty table of changes at ``path`` unless there is one."""
    spark.createDataFrame([], f"{schema}, {_WRITTEN} bigint").write.mode("ignore").parquet(path)


def append_new(rows: DataFrame, table: str, key: str) -> None:
    """Append the rows whose ``key`` the table lacks."""
    known = rows.sparkSession.read.schema(rows.schema).parquet(table).select(F.col(key).alias("known_key"))
    rows.join(known, F.col(key).eqNullSafe(F.col("known_key")), "left_anti").write.mode("append").parquet(table)


def append_changes(rows: DataFrame, path: str) -> None:
    """Append rows that replace the earlier ones of their key, with the time of writing."""
    rows.withColumn(_WRITTEN, F.lit(time.time_ns())).write.mode("append").parquet(path)


def latest_rows(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The last written row of every key; NULL is a key too."""
    rows = spark.read.parquet(path)
    rest = [c for c in rows.columns if c not in (*keys, _WRITTEN)]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), _WRITTEN).alias("_row"))
    return latest.select(*[c if c in keys else F.col(f"_row.{c}").alias(c) for c in rows.columns if c != _WRITTEN])


def latest_batches(spark: SparkSession, path: str, key: str) -> DataFrame:
    """All rows of the last batch written for each value of ``key``, which stands for a whole part of the table, such as a month."""
    rows = spark.read.parquet(path)
    last = rows.groupBy(key).agg(F.max(_WRITTEN).alias(_WRITTEN))
    return rows.join(last, [key, _WRITTEN]).select([c for c in rows.columns if c != _WRITTEN])
