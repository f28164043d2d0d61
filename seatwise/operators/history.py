"""As-of predecessor: the rows of a key at the latest strictly earlier time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seatwise.operators.ranking import ordinal_positions


def previous_rows(history: DataFrame, key: str, ts: str, prefix: str = "previous_") -> DataFrame:
    """Pair each row with every row of the same ``key`` at the greatest ``ts`` strictly
    below its own.

    Rows at equal times are never each other's predecessor, and several rows tied at the
    predecessor time all pair. Rows without a predecessor are dropped. The predecessor's
    columns are renamed with ``prefix``.

    The distinct (key, time) pairs are numbered per key with
    :func:`ordinal_positions`, which spreads a busy key over range slices instead of
    one window partition; a time's predecessor is the time numbered one before it, an
    equi-join on (key, position). Rows then meet their predecessors through equi-joins on
    (key, time), which are unique per time, so no task holds a whole key and there is no
    theta join.
    """
    us = F.unix_micros(F.col(ts))
    times = (history.select(F.col(key).alias("_k"), us.alias("_t"))
             .where(F.col("_k").isNotNull() & F.col("_t").isNotNull()).distinct())
    numbered = ordinal_positions(times, [F.col("_t").asc()], ["_k"], name="_pos").drop("_group_rows")
    c, p = numbered.alias("c"), numbered.alias("p")
    steps = (c.join(p, (F.col("c._k") == F.col("p._k")) & (F.col("c._pos") == F.col("p._pos") + 1))
             .select(F.col("c._k").alias("_k"), F.col("c._t").alias("_t"), F.col("p._t").alias("_prev_us")))
    rows = history.withColumn("_us", us)
    current = rows.join(steps, (rows[key] == steps["_k"]) & (rows["_us"] == steps["_t"])).drop("_k", "_t")
    prev = history.select(
        F.col(key).alias("_pk"), us.alias("_pk_us"),
        *[F.col(c).alias(prefix + c) for c in history.columns if c != key])
    joined = current.join(prev, (current[key] == prev["_pk"]) & (current["_prev_us"] == prev["_pk_us"]))
    return joined.drop("_us", "_prev_us", "_pk", "_pk_us")
