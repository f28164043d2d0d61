"""The last known values before each row of a key, at any number of rows per key."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from seatwise.session import checkpoint_root


def _carried(key: str, columns: Sequence[str]):
    """Arrow batch function over rows sorted by key: adds the last non-null value of each column in
    earlier rows of the key, taking the state at the end of one batch to the next."""
    def run(batches):
        last_key, last = None, None
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            keys = batch.column(key).to_numpy(zero_copy_only=False)
            row = np.arange(n)
            first = np.maximum.accumulate(np.where(np.append(True, keys[1:] != keys[:-1]), row, 0))
            found, state = [], []
            for i, name in enumerate(columns):
                values = batch.column(name)
                # Place 0 holds the value carried into the batch, row r stands at place r + 1.
                before = last[i] if last_key == keys[0] else pa.nulls(1, values.type)
                known = np.where(values.is_valid().to_numpy(zero_copy_only=False), row + 1, 0)
                latest = np.maximum.accumulate(known)
                earlier = np.append(0, latest[:-1])
                all_values = pa.concat_arrays([before, values])
                found.append(all_values.take(pa.array(earlier, mask=(earlier <= first) & (first > 0))))
                end = int(latest[-1])
                state.append(all_values.take(pa.array([end if end > first[-1] or first[-1] == 0 else None], pa.int64())))
            last_key, last = keys[-1], state
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, *[f"last_{c}" for c in columns]])
    return run


def last_before(df: DataFrame, key: str, order: Sequence[Column], columns: Sequence[str], slices: int | None = None) -> DataFrame:
    """Add ``last_<column>``: its last non-null value in earlier rows of the same ``key`` under ``order``.

    That is SQL's ``last_value(column) IGNORE NULLS`` over all preceding rows, without a window partition per key: rows are
    range-partitioned on (key, order), so a busy key spreads over slices, and each slice carries values along its sorted
    rows. A table of one row per slice then tells what the key's earlier slices ended with. The slices are
    checkpointed before that, so a re-run task cannot change them. ``key`` must be an integer column without NULLs.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    ranged = (df.repartitionByRange(slices or int(spark.conf.get("spark.sql.shuffle.partitions")), F.col(key), *order)
              .sortWithinPartitions(F.col(key), *order)
              .withColumn("_slice", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()))
    names = [f"last_{c}" for c in columns]
    schema = StructType(ranged.schema.fields + [StructField(n, ranged.schema[c].dataType) for n, c in zip(names, columns)])
    carried = ranged.mapInArrow(_carried(key, columns), schema).checkpoint()
    state = F.struct(F.col(key).alias("_key"), *[F.coalesce(c, n).alias(n) for c, n in zip(columns, names)])
    ends = carried.groupBy("_slice").agg(F.max_by(state, "_row").alias("s")).select("_slice", "s.*")
    so_far = Window.partitionBy("_key").orderBy("_slice")
    # What a slice ended with holds for the same key in the next slice that has rows.
    offsets = ends.select(F.lead("_slice").over(Window.orderBy("_slice")).alias("_next"), "_key",
                          *[F.last(n, ignorenulls=True).over(so_far).alias(f"_{n}") for n in names])
    joined = carried.join(offsets, (F.col("_slice") == F.col("_next")) & (F.col(key) == F.col("_key")), "left")
    return joined.select(*df.columns, *[F.coalesce(n, f"_{n}").alias(n) for n in names])
