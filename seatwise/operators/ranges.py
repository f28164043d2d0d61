"""Counts of events in a closed trailing time range, per query point, without pairs.

The count of events of a key in ``[t - L, t]`` is ``C(t) - C'(t - L)``, where ``C(x)``
counts the key's events at or before ``x`` and ``C'(x)`` those strictly before ``x``.
Query rows are sorted among the key's events (after events at an equal time for ``C``,
before them for ``C'``) and read off a running count of events. The running counts come
from :func:`seatwise.operators.ranking.running_totals`, which spreads a busy key over
range slices, so no point is ever paired with an event and no task holds a whole key.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seatwise.operators.ranking import running_totals

MICROS_PER_DAY = 86_400_000_000


def trailing_counts(points: DataFrame, point_cols: list[str], point_key: str, point_ts: str,
                    events: DataFrame, event_key: str, event_ts: str, lookback_us: int,
                    measures: Mapping[str, Column]) -> DataFrame:
    """For each point row, count events of the same key with time in
    ``[point_ts - lookback, point_ts]`` (both ends included).

    ``measures`` maps an output name to a boolean condition on ``events``; each output
    counts the events in range that satisfy it (use ``F.lit(True)`` for all). Points
    without events get 0. ``point_cols`` must identify a point row; they are returned
    with the counts. Events with NULL key or time never count.
    """
    names = list(measures)
    m_cols = [f"_m{i}" for i in range(len(names))]
    ev = (events
          .select(F.col(event_key).alias("_k"), F.unix_micros(F.col(event_ts)).alias("_t"),
                  *[F.coalesce(c, F.lit(False)).cast("long").alias(m) for c, m in zip(measures.values(), m_cols)])
          .where(F.col("_k").isNotNull() & F.col("_t").isNotNull())
          .withColumn("_flag", F.lit(1))
          .withColumn("_p", F.lit(None).cast(points.select(F.struct(*point_cols)).schema[0].dataType))
          .withColumn("_side", F.lit(None).cast("int")))
    pts = points.select(F.col(point_key).alias("_k"), F.unix_micros(F.col(point_ts)).alias("_t0"),
                        F.struct(*point_cols).alias("_p"))
    zeros = [F.lit(0).cast("long").alias(m) for m in m_cols]
    # side 1: C(t), sorted after events at the same time; side -1: C'(t - L), sorted before.
    upper = pts.select("_k", F.col("_t0").alias("_t"), *zeros, F.lit(2).alias("_flag"), "_p", F.lit(1).alias("_side"))
    lower = pts.select("_k", (F.col("_t0") - int(lookback_us)).alias("_t"), *zeros, F.lit(0).alias("_flag"), "_p",
                       F.lit(-1).alias("_side"))
    rows = (ev.unionByName(upper).unionByName(lower)
            .where(F.col("_k").isNotNull() & F.col("_t").isNotNull()))
    runs = [f"_run{m}" for m in m_cols]
    # Rows tied on (time, flag) are all events or all zero-weight query rows, so their
    # order among themselves is free; a row hash lets range slices split a long run.
    rows = rows.withColumn("_h", F.xxhash64(*[F.col(c) for c in rows.columns]))
    queries = (running_totals(rows, "_k", [F.col("_t"), F.col("_flag"), F.col("_h")], m_cols, runs)
               .where(F.col("_side").isNotNull()))
    counts = queries.groupBy("_p").agg(*[F.sum(F.col("_side") * F.col(r)).alias(n) for r, n in zip(runs, names)])
    counted = counts.select(*[F.col(f"_p.{c}").alias(c) for c in point_cols], *[F.col(n).cast("long") for n in names])
    # Points without a key or time match nothing.
    unmatched = (points.where(F.col(point_key).isNull() | F.col(point_ts).isNull())
                 .select(*point_cols, *[F.lit(0).cast("long").alias(n) for n in names]))
    return counted.unionByName(unmatched)
