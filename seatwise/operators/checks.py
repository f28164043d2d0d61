"""Data-quality reports: one row per named check, counted in a single scan."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def flag(cond: Column) -> Column:
    """1 for a row failing ``cond`` (true), 0 otherwise, NULL counting as passing."""
    return F.coalesce(cond, F.lit(False)).cast("long")


def check_report(rows: DataFrame, failures: Mapping[str, Column], total_name: str,
                 failing_name: str = "failing") -> DataFrame:
    """Sum each check's per-row failure count; every check appears, 0 when none fail.

    ``failures`` maps a check name to a per-row count (use :func:`flag` for a boolean
    check, or a number such as surplus copies). All sums come from one aggregate; the
    result has columns check_name, ``failing_name`` and ``total_name`` (rows of
    ``rows``).
    """
    names = list(failures)
    agg = rows.agg(F.count(F.lit(1)).alias("_total"),
                   *[F.coalesce(F.sum(v), F.lit(0)).alias(f"_c{i}") for i, v in enumerate(failures.values())])
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"_c{i}").cast("long").alias("n"))
                                  for i, n in enumerate(names)]))
    return (agg.select(stacked.alias("s"), "_total")
            .select(F.col("s.check_name").alias("check_name"),
                    F.col("s.n").alias(failing_name),
                    F.col("_total").cast("long").alias(total_name)))


def failing_rows(rows: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Each failing row once per check it fails, with a ``check_name`` column."""
    names = F.array_compact(F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(n))
                                      for n, cond in checks.items()]))
    return rows.withColumn("check_name", F.explode(names))
