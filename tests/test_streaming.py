"""Streaming queries: restart from the checkpoint, re-deliveries, late and reordered input."""

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from seatwise import schemas
from seatwise.plans.activity import daily_active_users
from seatwise.plans.churn import clean_events
from seatwise.sources.documents import normalize_activity
from seatwise.streaming import alerts, ingest, live
from tests.compare import assert_same_rows
from tests.helpers import ts


def _write(spark, rows, schema, folder):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(folder)


def _doc(cust, member, when, event="search"):
    return json.dumps({"customer_id": cust, "member_id": member, "event_type": event, "timestamp": when})


def _activity_batches():
    # Made-up activity lines in arrival order; line "b" is re-delivered a day later and
    # line "late" describes an event from three days before it arrived.
    first = [("a", _doc(1, 11, "2024-03-01T10:00:00Z"), ts("2024-03-01 10:00:05")),
             ("b", _doc(1, 12, "2024-03-01T11:00:00Z"), ts("2024-03-01 11:00:05")),
             ("bad", '{"customer_id": 1, "event_', ts("2024-03-01 12:00:00"))]
    second = [("b", _doc(1, 12, "2024-03-01T11:00:00Z"), ts("2024-03-02 11:00:05")),
              ("c", _doc(2, 0, "2024-03-02T09:00:00Z"), ts("2024-03-02 09:00:05")),
              ("late", _doc(2, 21, "2024-02-28T09:00:00Z"), ts("2024-03-02 10:00:00"))]
    return first, second


def test_activity_ingest_restarts_without_loss_or_duplicates(spark, tmp_path):
    src, table, quarantine, ckpt = (str(tmp_path / n) for n in ("src", "table", "quarantine", "ckpt"))
    first, second = _activity_batches()
    _write(spark, first, schemas.RAW_DOCUMENTS, src)
    ingest.start_activity_ingest(spark, src, table, quarantine, ckpt).awaitTermination()
    _write(spark, second, schemas.RAW_DOCUMENTS, src)
    ingest.start_activity_ingest(spark, src, table, quarantine, ckpt).awaitTermination()
    got = ingest.read_ingested_activity(spark, table)
    expected = normalize_activity(spark.createDataFrame(first + second, schemas.RAW_DOCUMENTS))
    assert_same_rows(got.collect(), expected.collect(), got.columns)
    assert [r["_id"] for r in spark.read.parquet(quarantine).collect()] == ["bad"]
    b = got.where("_id = 'b'").first()
    assert b["received_at"] == dt.datetime(2024, 3, 1, 11, 0, 5)
    # The whole feed once more, by a query that remembers nothing.
    ingest.start_activity_ingest(spark, src, table, quarantine, f"{ckpt}-new").awaitTermination()
    assert ingest.read_ingested_activity(spark, table).count() == 5 and spark.read.parquet(quarantine).count() == 1


def test_ingest_keeps_the_earliest_line_of_a_batch(spark, tmp_path):
    src, table, quarantine, ckpt = (str(tmp_path / n) for n in ("src", "table", "quarantine", "ckpt"))
    # Made-up lines: one id with different documents, the earliest neither first nor last.
    lines = [("a", _doc(1, m, "2024-03-01T10:00:00Z"), ts(f"2024-03-01 10:00:0{s}")) for m, s in ((11, 5), (12, 1), (13, 9))]
    _write(spark, lines, schemas.RAW_DOCUMENTS, src)
    ingest.start_activity_ingest(spark, src, table, quarantine, ckpt).awaitTermination()
    assert [r["member_id"] for r in ingest.read_ingested_activity(spark, table).collect()] == [12]


def test_live_daily_counts_update_old_dates_and_count_once(spark, tmp_path):
    src, docs, quarantine, table, ckpt = (str(tmp_path / n) for n in ("src", "docs", "quarantine", "table", "ckpt"))
    first, second = _activity_batches()
    for lines in (first, second):
        _write(spark, lines, schemas.RAW_DOCUMENTS, src)
        ingest.start_activity_ingest(spark, src, docs, quarantine, f"{ckpt}-ingest").awaitTermination()
        live.start_live_daily_active_users(spark, docs, table, ckpt).awaitTermination()
    got = live.read_daily_active_users(spark, table)
    expected = daily_active_users(normalize_activity(spark.createDataFrame(first + second, schemas.RAW_DOCUMENTS)))
    assert_same_rows(got.select(*expected.columns).collect(), expected.collect(), expected.columns)


def test_clean_event_stream_matches_batch_cleaning(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    t = ts("2024-01-01 00:00:00")
    docs = [{"user_id": 1, "customer_id": 2, "event_type": "x", "timestamp": "2024-01-01T00:00:00Z", "session_duration": d}
            for d in (5, None, 0, 86400, 7)]
    rows = [(f"p{i}", json.dumps(d), t + dt.timedelta(minutes=i)) for i, d in enumerate(docs)]
    _write(spark, rows[:2], schemas.RAW_DOCUMENTS, src)
    ingest.start_clean_events(spark, src, table, ckpt).awaitTermination()
    _write(spark, rows[2:], schemas.RAW_DOCUMENTS, src)
    ingest.start_clean_events(spark, src, table, ckpt).awaitTermination()
    got = ingest.read_clean_events(spark, table)
    expected = clean_events(spark.createDataFrame(rows, schemas.RAW_DOCUMENTS))
    assert_same_rows(got.collect(), expected.collect(), got.columns)


def test_invoice_upsert_ignores_reapplied_batches(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    t = ts("2024-01-01 00:00:00")
    batch = [(1, 10, t, None, "open"), (2, 10, t, None, "void"), (2, 10, t, None, "void")]
    _write(spark, batch, schemas.BILLING_INVOICES, src)
    ingest.start_invoice_upsert(spark, src, table, ckpt).awaitTermination()
    _write(spark, batch + [(3, 99, t, None, "paid")], schemas.BILLING_INVOICES, src)
    ingest.start_invoice_upsert(spark, src, table, ckpt).awaitTermination()
    assert sorted(r["invoice_id"] for r in ingest.read_invoices(spark, table).collect()) == [1, 2, 3]
    # The whole feed once more, by a query that remembers nothing.
    ingest.start_invoice_upsert(spark, src, table, f"{ckpt}-new").awaitTermination()
    assert sorted(r["invoice_id"] for r in ingest.read_invoices(spark, table).collect()) == [1, 2, 3]


def _bursts_brute_force(tickets):
    out = {}
    for c, t in tickets:
        n = sum(1 for c2, t2 in tickets if c2 == c and t - dt.timedelta(days=30) <= t2 <= t)
        if n >= 4:
            first, k = out.get(c, (t, 0))
            out[c] = (min(first, t), k + 1)
    return out


def test_ticket_bursts_do_not_depend_on_arrival_order(spark, tmp_path):
    src, table, alert_log, ckpt = (str(tmp_path / n) for n in ("src", "table", "alerts", "ckpt"))
    base = dt.datetime(2024, 1, 1)
    times = [0, 5, 10, 29, 30, 30, 31, 58, 59, 60, 61, 90, 91, 92, 200]
    tickets = [(7, base + dt.timedelta(days=d)) for d in times] + [(8, base + dt.timedelta(days=d)) for d in (0, 1, 2)]
    rows = [(i, c, t.replace(tzinfo=dt.timezone.utc), "normal", None, "s") for i, (c, t) in enumerate(tickets)]
    rows.append((99, None, ts("2024-01-02 00:00:00"), "normal", None, "s"))
    for part in (rows[8:], rows[:8]):  # later tickets arrive first
        _write(spark, part, schemas.SUPPORT_TICKETS, src)
        alerts.start_ticket_burst_alerts(spark, src, table, alert_log, ckpt).awaitTermination()
    got = {r["customer_id"]: (r["first_alert_at"], r["alert_tickets"])
           for r in alerts.read_burst_alerts(spark, table).collect()}
    assert got == _bursts_brute_force(tickets)
    sent = spark.read.parquet(alert_log).groupBy("customer_id").count().collect()
    assert [(r["customer_id"], r["count"]) for r in sent] == [(7, 1)]


def test_ticket_bursts_of_many_accounts_need_no_python_per_account(spark, capsys):
    r = random.Random(2)
    tickets = [(r.randint(1, 12), dt.datetime(1969, 11, 1) + dt.timedelta(days=r.randint(0, 240))) for _ in range(150)]
    tickets += tickets[:20]  # equal times
    rows = [(i, c, t.replace(tzinfo=dt.timezone.utc), "normal", None, "s") for i, (c, t) in enumerate(tickets)]
    updates = alerts.burst_updates(spark.createDataFrame(rows, schemas.SUPPORT_TICKETS))
    got = updates.groupBy("customer_id").agg(F.timestamp_micros(F.min("first_alert_us")), F.sum("alert_tickets")).collect()
    assert {c: (first, n) for c, first, n in got} == _bursts_brute_force(tickets)
    updates.explain()
    assert "Pandas" not in capsys.readouterr().out


def test_watermarked_weeks_are_emitted_after_the_watermark(spark, tmp_path):
    src, table, ckpt = (str(tmp_path / n) for n in ("src", "table", "ckpt"))
    rows = [("w1", _doc(1, 1, "2024-03-04T10:00:00Z"), ts("2024-03-04 10:00:01")),
            ("w2", json.dumps({"customer_id": 1, "timestamp": "2024-03-05T10:00:00Z", "session_duration_sec": 10}),
             ts("2024-03-05 10:00:01"))]
    _write(spark, rows, schemas.RAW_DOCUMENTS, src)
    live.start_watermarked_weekly_sessions(spark, src, table, ckpt, lateness="1 day").awaitTermination()
    later = [("w3", _doc(1, 1, "2024-04-01T10:00:00Z"), ts("2024-04-01 10:00:01"))]
    _write(spark, later, schemas.RAW_DOCUMENTS, src)
    live.start_watermarked_weekly_sessions(spark, src, table, ckpt, lateness="1 day").awaitTermination()
    live.start_watermarked_weekly_sessions(spark, src, table, ckpt, lateness="1 day").awaitTermination()
    got = spark.read.parquet(table).collect()
    assert [(r["year"], r["week"], r["sessions"], r["p50"]) for r in got] == [(2024, 10, 2, 10.0)]
