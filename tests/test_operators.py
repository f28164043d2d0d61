"""Reusable operators against brute-force versions."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from seatwise.functions.numeric import round_ratio_half_away
from seatwise.operators.components import connected_components
from seatwise.operators.history import previous_rows
from seatwise.operators.membership import with_candidates
from seatwise.operators.ranking import (equal_frequency_bucket, interpolated_percentiles, ordinal_positions,
                                       rank_with_gaps, running_totals)
from seatwise.sources.changes import append_changes, latest_rows


def test_ordinal_positions_match_row_number(spark):
    rng = random.Random(3)
    rows = [(i, rng.choice(["a", "b", "c"]), rng.randint(0, 20)) for i in range(500)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    got = ordinal_positions(df, [F.col("v").asc(), F.col("id").asc()], ["g"], slices=7).select("id", "position", "_group_rows")
    ref = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("v", "id"))) \
        .withColumn("n", F.count(F.lit(1)).over(Window.partitionBy("g")))
    joined = got.join(ref, "id")
    assert joined.where((F.col("position") != F.col("rn")) | (F.col("_group_rows") != F.col("n"))).count() == 0
    assert joined.count() == 500


def test_rank_with_gaps_matches_sql_rank_with_nulls_first(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice(["x", "y"]), rng.choice([None, 1, 2, 2, 3, 5, 5, 5])) for i in range(300)]
    df = spark.createDataFrame(rows, "id long, g string, v long")
    got = rank_with_gaps(df, "v", ["g"], slices=5).select("id", "rank")
    ref = df.withColumn("r", F.rank().over(Window.partitionBy("g").orderBy(F.col("v").desc_nulls_first())))
    assert got.join(ref, "id").where(F.col("rank") != F.col("r")).count() == 0


def test_interpolated_percentiles_match_exact_percentile(spark):
    rng = random.Random(9)
    rows = [(rng.choice(["a", "b", "c"]), rng.choice([None, 0.0, 1.5, 2.0, 2.0, 7.25, 10.0, -3.0])) for _ in range(600)]
    rows += [("one", 4.0), ("nulls", None), ("nulls", None), ("pair", 1.0), ("pair", 2.0)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = interpolated_percentiles(df, "v", ["g"], [0.25, 0.5, 0.75, 0.9], slices=6)
    ref = (df.where(F.col("v").isNotNull()).groupBy("g")
           .agg(F.percentile("v", [0.25, 0.5, 0.75, 0.9]).alias("q"))
           .select("g", *[F.col("q")[i].alias(f"r{i}") for i in range(4)]))
    joined = got.join(ref, "g", "full")
    assert joined.count() == 5
    for r in joined.collect():
        for i in range(4):
            assert abs(r[f"p{i}"] - r[f"r{i}"]) < 1e-9, r


def test_equal_frequency_bucket_sizes(spark):
    for n, sizes in [(1, [1, 0, 0]), (4, [2, 1, 1]), (5, [2, 1, 2]), (6, [2, 2, 2]), (7, [3, 2, 2])]:
        df = spark.range(1, n + 1).withColumn("b", equal_frequency_bucket(F.col("id"), F.lit(n), 3))
        counts = {r["b"]: r["count"] for r in df.groupBy("b").count().collect()}
        assert [counts.get(k, 0) for k in (1, 2, 3)] == sizes, n


def test_round_ratio_half_away_from_zero(spark):
    cases = [(1, 8, 0.13), (-1, 8, -0.13), (1, 3, 0.33), (2, 3, 0.67), (5, 1000, 0.01), (-5, 1000, -0.01),
             (4, 1000, 0.0), (0, 7, 0.0), (1, 0, None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a long, b long")
    got = [r[0] for r in df.select(round_ratio_half_away(F.col("a"), F.col("b"), 2)).collect()]
    assert got == [c for _, _, c in cases]


def test_connected_components_on_chains(spark):
    edges = spark.createDataFrame([(5, 4), (4, 3), (3, 2), (2, 1), (10, 11), (12, 11), (20, 20)], "src long, dst long")
    got = {r["vertex"]: r["component"] for r in connected_components(edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 4: 1, 5: 1, 10: 10, 11: 10, 12: 10, 20: 20}


def test_the_last_row_of_a_key_counts(spark, tmp_path):
    table = str(tmp_path / "t")
    append_changes(spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k long, v string"), table)
    updates = spark.createDataFrame([(2, "B"), (3, None), (None, "N")], "k long, v string")
    for _ in range(2):  # a repeated batch changes nothing
        append_changes(updates, table)
        assert sorted(latest_rows(spark, table, ["k"]).collect(), key=str) == [(1, "a"), (2, "B"), (3, None), (None, "N")]


def test_trailing_counts_match_brute_force(spark):
    import datetime as dt

    from seatwise.operators.ranges import trailing_counts
    rng = random.Random(11)
    base = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

    def t():
        return base + dt.timedelta(seconds=rng.choice([0, 1, 86399, 86400, 3600 * rng.randint(0, 24 * 40)]))
    events = [(rng.choice([1, 1, 1, 2, None]), t(), rng.choice(["urgent", "low"])) for _ in range(300)]
    points = [(i, rng.choice([1, 2, 3, None]), t()) for i in range(80)]
    ev = spark.createDataFrame(events, "k long, ts timestamp, pr string")
    pt = spark.createDataFrame(points, "id long, k long, ts timestamp")
    got = {r["id"]: (r["n"], r["u"]) for r in trailing_counts(
        pt, ["id", "k", "ts"], "k", "ts", ev, "k", "ts", 7 * 86_400_000_000,
        {"n": F.lit(True), "u": F.col("pr") == "urgent"}).collect()}
    for i, k, at in points:
        hits = [p for kk, e, p in events if k is not None and kk == k and at - dt.timedelta(days=7) <= e <= at]
        assert got[i] == (len(hits), sum(p == "urgent" for p in hits)), i


def test_previous_rows_match_brute_force_with_ties_and_a_busy_key(spark):
    import datetime as dt
    rng = random.Random(17)
    base = dt.datetime(2024, 1, 1)
    # One key holds most rows, and times repeat so ties occur at both ends of a pair.
    rows = [(i, rng.choice([1, 1, 1, 1, 2, 3]), base + dt.timedelta(hours=rng.randint(0, 60))) for i in range(400)]
    rows.append((1000, 9, base))
    df = spark.createDataFrame(rows, "id long, k long, t timestamp")
    got = sorted((r["id"], r["previous_id"]) for r in previous_rows(df, "k", "t").collect())
    expected = []
    for i, k, t in rows:
        earlier = [u for _, kk, u in rows if kk == k and u < t]
        if earlier:
            latest = max(earlier)
            expected += [(i, j) for j, kk, u in rows if kk == k and u == latest]
    assert got == sorted(expected)


def test_running_totals_match_window_sums_across_batches_and_slices(spark):
    rng = random.Random(23)
    # A busy key, NULL weights and repeated orders; unique ids make the order total.
    rows = [(i, rng.choice([1, 1, 1, 2, 3]), rng.randint(0, 50), rng.choice([0, 1, 2, None]), rng.randint(0, 1))
            for i in range(700)]
    df = spark.createDataFrame(rows, "id long, k long, t long, w long, u long")
    previous = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = running_totals(df, "k", [F.col("t"), F.col("id")], ["w", "u"], ["rw", "ru"], slices=5).collect()
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", previous)
    w = Window.partitionBy("k").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    ref = df.select("id", F.coalesce(F.sum("w").over(w), F.lit(0)).alias("rw"), F.sum("u").over(w).alias("ru"))
    expected = {r["id"]: (r["rw"], r["ru"]) for r in ref.collect()}
    assert {r["id"]: (r["rw"], r["ru"]) for r in got} == expected


def test_no_member_is_missed_and_few_others_are_candidates(spark):
    rows = spark.range(-50, 20000).withColumn("text", F.lit("a wide row")).unionByName(spark.sql("SELECT CAST(NULL AS BIGINT) id, 'no key' text"))
    found = {r.id for r in with_candidates(rows, F.col("id"), spark.range(-50, 20000, 7)).where("_candidate").collect()}
    members = set(range(-50, 20000, 7))
    assert members <= found and len(found - members) < 200
