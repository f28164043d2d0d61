"""Ordinal positions and ranks over few (or no) partition groups, at any size.

A window with no or few partition keys sends each group to one task. Here the rows are
range-partitioned on the ordering itself, so each task sorts a contiguous slice; a
small table of per-slice counts (at most one row per slice and group) gives each slice
its starting offset. The indexed rows are checkpointed to the shared checkpoint folder
before they are used twice, so the slice a row was counted in is the slice it is
numbered in, even if executors are lost and tasks re-run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from seatwise.session import checkpoint_root

_PART_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _slice_count(df: DataFrame, slices: int | None) -> int:
    if slices:
        return slices
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _join_null_safe(rows: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on columns of the same names in which NULL equals NULL."""
    renamed = table.withColumnsRenamed({k: f"_key_{k}" for k in keys})
    on = [rows[k].eqNullSafe(renamed[f"_key_{k}"]) for k in keys]
    return rows.join(renamed, on).drop(*[f"_key_{k}" for k in keys])


def ordinal_positions(df: DataFrame, order: Sequence[Column], groups: Sequence[str] = (),
                      slices: int | None = None, name: str = "position") -> DataFrame:
    """Add ``name`` = 1-based row number within ``groups`` under ``order``.

    ``order`` should be a total order within each group (add a unique tie-break),
    otherwise tied rows are numbered in an arbitrary but consistent order. The result
    also carries ``_group_rows``, the number of rows of the row's group.
    """
    checkpoint_root(df.sparkSession)
    group_cols = [F.col(g) for g in groups]
    ranged = (df.repartitionByRange(_slice_count(df, slices), *group_cols, *order)
              .sortWithinPartitions(*group_cols, *order))
    part = F.spark_partition_id().cast("long")
    indexed = (ranged.withColumn("_slice", part)
               .withColumn("_idx", F.monotonically_increasing_id() - F.shiftleft(part, _PART_BITS))
               .checkpoint())
    keys = ["_slice", *groups]
    counts = indexed.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"), F.min("_idx").alias("_start"))
    w = Window.partitionBy(*groups).orderBy("_slice") if groups else Window.orderBy("_slice")
    offsets = (counts
               .withColumn("_offset", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0)))
               .withColumn("_group_rows", F.sum("_n").over(Window.partitionBy(*groups) if groups
                                                           else Window.partitionBy()))
               .drop("_n"))
    # One row per (slice, group present in it): at most slices + groups - 1 rows, since
    # the slices are contiguous ranges of the (group, order) ordering. Spark broadcasts it
    # where its measured size allows.
    positioned = _join_null_safe(indexed, offsets, keys)
    return (positioned
            .withColumn(name, F.col("_offset") + F.col("_idx") - F.col("_start") + 1)
            .drop("_slice", "_idx", "_start", "_offset"))


def _running_sums_in_slice(key: str, weights: Sequence[str], outputs: Sequence[str]):
    """Arrow batch function: inclusive running sums of ``weights`` per ``key`` over rows
    already sorted by key, carrying the last key's sums from one batch to the next."""
    def run(batches):
        import numpy as np
        import pyarrow as pa

        carry_key, carry = None, None
        for batch in batches:
            n = batch.num_rows
            if n == 0:
                continue
            k = batch.column(key).to_numpy(zero_copy_only=False)
            starts = np.ones(n, dtype=bool)
            starts[1:] = k[1:] != k[:-1]
            group = np.cumsum(starts) - 1
            sums = []
            for i, w_name in enumerate(weights):
                w = np.nan_to_num(batch.column(w_name).to_numpy(zero_copy_only=False)).astype(np.int64, copy=False)
                cs = np.cumsum(w)
                before_group = (cs - w)[starts]
                r = cs - before_group[group]
                if carry_key is not None and k[0] == carry_key:
                    r[group == 0] += carry[i]
                sums.append(r)
            carry_key, carry = k[-1], [r[-1] for r in sums]
            yield pa.RecordBatch.from_arrays(
                list(batch.columns) + [pa.array(r, pa.int64()) for r in sums],
                names=list(batch.schema.names) + list(outputs))
    return run


def running_totals(df: DataFrame, key: str, order: Sequence[Column], weights: Sequence[str],
                   names: Sequence[str], slices: int | None = None) -> DataFrame:
    """Add ``names[i]`` = running sum of the integer column ``weights[i]`` within ``key``
    under ``order``, up to and including the row.

    Rows are range-partitioned on (key, order), so a busy key is spread over several
    slices; each slice sums its sorted rows in Arrow batches, and a small table of
    per-(slice, key) totals adds what the key's earlier slices hold. The slice sums are
    checkpointed before the totals are taken, so both see the same slices even when
    tasks re-run. Rows tied under ``order`` get sums in an arbitrary order among
    themselves; a zero-weight row tied only with zero-weight rows is exact.
    """
    checkpoint_root(df.sparkSession)
    inner = [f"_in_{n}" for n in names]
    ranged = (df.repartitionByRange(_slice_count(df, slices), F.col(key), *order)
              .sortWithinPartitions(F.col(key), *order)
              .withColumn("_slice", F.spark_partition_id()))
    schema = StructType(ranged.schema.fields + [StructField(n, LongType(), False) for n in inner])
    summed = ranged.mapInArrow(_running_sums_in_slice(key, weights, inner), schema).checkpoint()
    totals = summed.groupBy("_slice", key).agg(*[F.sum(w).alias(f"_t{i}") for i, w in enumerate(weights)])
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row per (slice, key present in it): at most slices + keys - 1 rows.
    offsets = totals.select("_slice", key, *[F.coalesce(F.sum(f"_t{i}").over(earlier), F.lit(0)).alias(f"_o{i}")
                                             for i in range(len(weights))])
    joined = _join_null_safe(summed, offsets, ["_slice", key])
    return joined.select(*df.columns, *[(F.col(f"_o{i}") + F.col(c)).alias(n)
                                        for i, (c, n) in enumerate(zip(inner, names))])


def rank_with_gaps(df: DataFrame, value: str, groups: Sequence[str] = (), descending: bool = True,
                   nulls_first: bool = True, name: str = "rank", slices: int | None = None) -> DataFrame:
    """SQL ``RANK()`` within ``groups`` ordered by ``value``: 1 + rows strictly before.

    Equal values (and NULLs) share a rank and gaps follow. Built on
    :func:`ordinal_positions`, with a hash of the whole row as the last sort key so that
    range slices can split a large run of equal values; a tie group's rank is its least
    position, taken by a partial aggregate and attached with a NULL-safe equi-join.
    """
    c = F.col(value)
    if descending:
        o = c.desc_nulls_first() if nulls_first else c.desc_nulls_last()
    else:
        o = c.asc_nulls_first() if nulls_first else c.asc_nulls_last()
    spread = F.xxhash64(*[F.col(x) for x in df.columns]).asc()
    pos = ordinal_positions(df, [o, spread], groups, slices, name="_pos").drop("_group_rows")
    keys = [*groups, value]
    firsts = pos.groupBy(*keys).agg(F.min("_pos").cast("int").alias(name))
    renamed = firsts.select(*[F.col(k).alias(f"_r_{k}") for k in keys], name)
    cond = None
    for k in keys:
        term = pos[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = term if cond is None else cond & term
    return pos.join(renamed, cond).drop("_pos", *[f"_r_{k}" for k in keys])


def equal_frequency_bucket(position: Column, rows: Column, buckets: int) -> Column:
    """Right-closed equal-frequency bin of a 1-based position among ``rows``.

    ``bucket = max(1, ceil(buckets * (r - 1) / (n - 1)))`` and 1 when ``n = 1``. For
    three buckets the sizes are m, m, m for n = 3m; m+1, m, m for 3m+1; and m+1, m,
    m+1 for 3m+2. All operands are integers below 2^53, so the double division is exact
    at every integer boundary.
    """
    r, n = position.cast("long"), rows.cast("long")
    raw = F.ceil((F.lit(buckets) * (r - 1)).cast("double") / (n - 1).cast("double"))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw.cast("int")))


def interpolated_percentiles(df: DataFrame, value: str, groups: Sequence[str], percentiles: Sequence[float],
                             names: Sequence[str] | None = None, slices: int | None = None) -> DataFrame:
    """Exact, linearly interpolated percentiles of the non-NULL ``value`` per group.

    For ``n`` sorted values and fraction ``p``, the percentile sits at 0-based position
    ``(n - 1) p``, between the values at its floor and ceiling. The values are numbered
    with :func:`ordinal_positions`, so a group's values are spread over range slices
    rather than held in one task or one aggregation buffer; only the (at most two per
    fraction) rows at the needed positions reach the final aggregate. One row per group
    with a non-NULL value; columns ``names`` (default ``p0``, ``p1``, ...).
    """
    names = list(names) if names else [f"p{i}" for i in range(len(percentiles))]
    # Equal values are interchangeable here, so a row hash after the value lets range
    # slices split a long run of them.
    vals = df.where(F.col(value).isNotNull()).select(
        *groups, value, F.xxhash64(*[F.col(c) for c in df.columns]).alias("_h"))
    pos = ordinal_positions(vals, [F.col(value).asc(), F.col("_h").asc()], groups, slices, name="_p")
    n1 = (F.col("_group_rows") - 1).cast("double")
    wanted, outputs = F.lit(False), []
    for frac, name in zip(percentiles, names):
        at = n1 * F.lit(float(frac))
        lo, hi = F.floor(at) + 1, F.ceil(at) + 1
        wanted = wanted | (F.col("_p") == lo) | (F.col("_p") == hi)
        outputs.append((name, at, lo, hi))
    picked = pos.where(wanted)
    aggs = []
    for name, at, lo, hi in outputs:
        v_lo = F.max(F.when(F.col("_p") == lo, F.col(value).cast("double")))
        v_hi = F.max(F.when(F.col("_p") == hi, F.col(value).cast("double")))
        w = F.max(at - F.floor(at))
        aggs.append(F.when(w == 0, v_lo).otherwise(v_lo + (v_hi - v_lo) * w).alias(name))
    return picked.groupBy(*groups).agg(*aggs)
