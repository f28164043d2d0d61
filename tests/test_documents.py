"""Field rules of the raw documents."""

import datetime as dt
import json

from seatwise.plans.churn import clean_events
from seatwise.sources.documents import normalize_activity
from tests.helpers import lines


def _norm(spark, docs):
    rows = normalize_activity(lines(spark, docs)).orderBy("_id").collect()
    return {r["_id"]: r for r in rows}


def test_ids_accept_integers_and_digit_strings_only(spark):
    docs = [json.dumps(d) for d in [
        {"customerId": "12"}, {"customer_id": 12}, {"customer_id": "x"}, {"customer_id": 12.7},
        {"customer_id": "-5"}, {"customer_id": -5}, {"customer_id": None, "customerId": 7},
        {"customer_id": "n/a", "customerId": 7}, {"customer_id": " 12"}, {"customer_id": True},
        {"customer_id": 99999999999999999999}]]
    got = [_norm(spark, docs)[f"id{i}"]["customer_id"] for i in range(len(docs))]
    assert got == [12, 12, None, None, None, -5, 7, None, None, None, None]


def test_member_falls_back_to_user_id(spark):
    docs = [json.dumps({"userId": "501"}), json.dumps({"member_id": 0, "userId": 9}), json.dumps({"member_id": None, "userId": 9})]
    rows = _norm(spark, docs)
    got = [rows[f"id{i}"]["member_id"] for i in range(len(docs))]
    assert got == [501, 0, 9]


def test_timestamp_forms(spark):
    instant = dt.datetime(2024, 1, 1, 0, 0)
    docs = [json.dumps(d) for d in [
        {"timestamp": "2024-01-01T00:00:00Z"}, {"timestamp": {"$date": "2024-01-01T00:00:00.000Z"}},
        {"timestamp": 1704067200000}, {"timestamp": "2024-01-01T02:00:00+02:00"},
        {"timestamp": "2024-01-01 00:00:00"}, {"timestamp": {"$date": 1704067200000}},
        {"timestamp": "junk"}, {"timestamp": ""}, {"timestamp": "2024-02-30T10:00:00Z"},
        {"timestamp": None}, {}, {"timestamp": "1704067200000"}, {"timestamp": "2024-01-01"}]]
    rows = _norm(spark, docs)
    got = [rows[f"id{i}"]["event_ts"] for i in range(len(docs))]
    assert got[:6] == [instant] * 6
    assert got[6:] == [None] * 7


def test_strings_and_numbers_keep_their_json_type(spark):
    docs = [json.dumps({"event_type": "Search\t", "plan_tier": "Free", "session_duration_sec": 12.5}),
            json.dumps({"event_type": 5, "plan_tier": "", "session_duration_sec": "12"})]
    rows = _norm(spark, docs)
    a, b = rows["id0"], rows["id1"]
    assert (a["event_type"], a["plan_tier"], a["session_duration_sec"]) == ("Search\t", "Free", 12.5)
    assert (b["event_type"], b["plan_tier"], b["session_duration_sec"]) == (None, "", None)


def test_line_that_is_not_an_object_gives_nulls(spark):
    # Made-up broken lines: truncated JSON, an array and a bare string.
    docs = ['{"customer_id": 5, "event_type": "sig', "[1, 2]", '"text"']
    for r in _norm(spark, docs).values():
        assert all(r[c] is None for c in ["customer_id", "member_id", "event_type", "event_ts", "plan_tier"])


def test_redelivered_line_keeps_earliest_copy(spark):
    from tests.helpers import frame, ts
    rows = [("a", json.dumps({"customer_id": 1}), ts("2024-01-02 00:00:00")),
            ("a", json.dumps({"customer_id": 2}), ts("2024-01-01 00:00:00")),
            ("b", json.dumps({"customer_id": 3}), ts("2024-01-01 00:00:00"))]
    got = {r["_id"]: r for r in normalize_activity(frame(spark, "user_activity_logs", rows)).collect()}
    assert got["a"]["customer_id"] == 2 and got["a"]["received_at"] == dt.datetime(2024, 1, 1)
    assert len(got) == 2


def test_clean_events_fill_dedup_and_duration_limit(spark):
    from tests.helpers import frame, ts
    base = {"user_id": 1, "customer_id": 2, "event_type": "x", "timestamp": "2024-01-01T00:00:00Z"}
    docs = [dict(base, session_duration=86399), dict(base, session_duration=86400), dict(base, session_duration=-5),
            dict(base, user_id=9), dict(base, user_id=9, session_duration=0), dict(base, user_id=9, session_duration=None)]
    rows = [(f"e{i}", json.dumps(d), ts("2024-01-01 00:00:00")) for i, d in enumerate(docs)]
    got = sorted((r["user_id"], r["session_duration"]) for r in clean_events(frame(spark, "product_events", rows)).collect())
    assert got == [(1, -5.0), (1, 86399.0), (9, 0.0)]
