"""Values carried along sorted slices against a plain loop."""

import random

import pytest
from pyspark.sql import functions as F

from seatwise.operators.carry import last_before


@pytest.mark.parametrize("seed,keys,batch", [(1, 1, 7), (2, 3, 3), (3, 60, 10_000)])
def test_last_before_matches_a_loop(spark, seed, keys, batch):
    r = random.Random(seed)
    rows = [(r.randint(1, keys), i, r.choice([None, None, None, i]), r.choice([None, f"t{i}"])) for i in range(700)]
    if keys == 1:  # whole slices without a known value
        rows = [(k, i, i if i in (5, 600) else None, t) for k, i, _, t in rows]
    want, last = [], {}
    for k, i, a, b in rows:
        before = last.get(k, (None, None))
        want.append((k, i, *before))
        last[k] = (a if a is not None else before[0], b or before[1])
    r.shuffle(rows)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch)
    try:
        df = spark.createDataFrame(rows, "k int, i long, a long, t string").withColumn("b", F.when(F.col("t").isNotNull(), F.struct("t", "i")))
        got = last_before(df, "k", [F.col("i")], ["a", "b"], slices=9).collect()
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert sorted((x["k"], x["i"], x["last_a"], x["last_b"] and x["last_b"]["t"]) for x in got) == sorted(want)
