"""Documents that only look valid, late batches, exact CSV text, and long chains of accounts. All rows are made up."""

import csv
import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from seatwise.operators.components import connected_components
from seatwise.operators.ranking import ordinal_positions
from seatwise.plans.subscriptions import upsert_current_plans
from seatwise.sources.documents import parse_activity
from seatwise.sources.sinks import write_csv
from tests.helpers import frame, lines, plans, ts


def test_only_one_whole_json_object_is_a_document(spark):
    bad = ["", "  ", '{"customer_id": 1} xyz', '{"customer_id": 1} {"customer_id": 2}', '{"customer_id": 1}, {"customer_id": 2}',
           '{"customer_id": 1}] xyz', '{"customer_id": 1}]', '{"customer_id": 1}, {"a": true}]', "{'customer_id': 1}", '{"session_duration_sec": NaN}', '{"customer_id": 1', "5", "null"]
    rows = parse_activity(lines(spark, [*bad, '{"customer_id": 7}', "{}"])).orderBy("received_at").collect()
    assert [r["is_object"] for r in rows] == [False] * len(bad) + [True, True]
    assert rows[-2]["customer_id"] == 7


def test_ids_and_instants_are_read_strictly(spark):
    docs = ['{"customer_id": "12\\n"}', '{"customer_id": 12.0}', '{"customer_id": "12"}', '{"customer_id": -3}',
            '{"timestamp": "2024-05-01T10:20:30.123456789Z"}', '{"timestamp": "2024-05-01T10:20+02:00"}']
    rows = parse_activity(lines(spark, docs)).orderBy("received_at").collect()
    assert [r["customer_id"] for r in rows[:4]] == [None, None, 12, -3]
    instants = spark.createDataFrame([(r["event_ts"],) for r in rows[4:]], "t timestamp").select(F.unix_micros("t")).collect()
    first = int(ts("2024-05-01 10:20:30").timestamp()) * 10**6 + 123456
    assert [r[0] for r in instants] == [first, int(ts("2024-05-01 08:20:00").timestamp()) * 10**6]


def test_csv_keeps_text_and_microseconds(spark, tmp_path):
    texts = [" outer ", "", 'a "quote", and comma', "two\nlines"]
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 678901, dt.timezone.utc)
    write_csv(spark.createDataFrame([(i, t, at) for i, t in enumerate(texts)], "i int, t string, at timestamp").coalesce(1), str(tmp_path / "out"))
    with next(Path(tmp_path, "out").glob("*.csv")).open(newline="") as f:
        rows = list(csv.DictReader(f))
    assert [r["t"] for r in rows] == texts
    assert rows[0]["at"].startswith("2024-01-02T03:04:05.678901")


def test_late_and_repeated_batches_keep_the_newest_plan(spark, tmp_path):
    def subscription(i, day):
        return (i, 1, 2, "active", ts(f"2024-01-{day:02d} 00:00:00"), dt.date(2024, 1, day), None)

    early = frame(spark, "subscriptions", [subscription(1, 1), subscription(3, 9)])
    late = frame(spark, "subscriptions", [subscription(2, 5)])
    for batch in (early, late, late):
        rows = upsert_current_plans(spark, batch, plans(spark), str(tmp_path / "t")).collect()
        assert len(rows) == 1 and rows[0]["started_at"].day == 9
    assert rows[0]["subscriptions"] == 3


def test_chain_with_its_two_least_vertices_at_the_ends(spark):
    order = [1, *range(300, 2, -1), 2]
    edges = spark.createDataFrame(list(zip(order, order[1:])), "src long, dst long")
    assert {r["component"] for r in connected_components(edges).collect()} == {1}


def test_rows_without_a_group_are_numbered_too(spark):
    df = spark.createDataFrame([(None, 1), (None, 2), ("a", 3)], "g string, v int")
    got = {r["v"]: r["position"] for r in ordinal_positions(df, [F.col("v")], ["g"]).collect()}
    assert got == {1: 1, 2: 2, 3: 1}
