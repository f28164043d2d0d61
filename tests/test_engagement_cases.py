"""Hand-computed cases of the activity and churn-study analyses."""

import datetime as dt
import json
import math

from pyspark.sql import functions as F

from seatwise.functions.stats import yates_chi_square
from seatwise.plans.activity import (feature_dau_retention, onboarding_funnel, session_gap_sessions, top_engaged,
                                     weekly_sessions, weekly_sessions_per_member)
from seatwise.plans.churn import (customer_event_table, customer_event_totals, engagement_segments,
                                  feature_churn_test, segment_distribution)
from seatwise.sources.documents import normalize_activity
from tests.helpers import frame, lines, ts


def _docs(spark, docs):
    return normalize_activity(lines(spark, [json.dumps(d) for d in docs]))


def test_weekly_sessions_quartiles_and_iso_weeks(spark):
    t = "2024-03-06T10:00:00Z"
    docs = [{"customer_id": 1, "timestamp": t, "session_duration_sec": d} for d in (10, 20, 40, 100)]
    docs += [{"customer_id": 1, "timestamp": t}, {"customer_id": 2, "timestamp": "2024-12-30T10:00:00Z"},
             {"customer_id": 3, "timestamp": "2021-01-03T10:00:00Z"}, {"customer_id": None, "timestamp": t}]
    got = {r["customer_id"]: r for r in weekly_sessions(_docs(spark, docs)).collect()}
    assert (got[1]["sessions"], got[1]["p25"], got[1]["p50"], got[1]["p75"]) == (5, 17.5, 30.0, 55.0)
    assert (got[2]["year"], got[2]["week"], got[2]["p50"]) == (2025, 1, 0.0)
    assert (got[3]["year"], got[3]["week"]) == (2020, 53)
    assert None not in got


def test_sessions_end_after_half_an_hour_of_silence(spark):
    times = {1: ["2024-03-03T23:50:00Z", "2024-03-04T00:20:00Z", "2024-03-04T00:20:00Z", "2024-03-04T00:50:01Z"],
             2: ["2024-03-04T09:00:00Z"], 0: ["2024-03-04T09:00:00Z"], None: ["2024-03-04T09:00:00Z"]}
    docs = [{"member_id": m, "timestamp": t} for m, ts_ in times.items() for t in ts_]
    sessions = session_gap_sessions(_docs(spark, docs))
    got = sorted((r["member_id"], r["session_start"], r["documents"], r["length_sec"]) for r in sessions.collect())
    assert got == [(1, dt.datetime(2024, 3, 3, 23, 50), 3, 1800.0), (1, dt.datetime(2024, 3, 4, 0, 50, 1), 1, 0.0),
                   (2, dt.datetime(2024, 3, 4, 9), 1, 0.0)]
    weeks = sorted(tuple(r) for r in weekly_sessions_per_member(sessions).collect())
    assert weeks == [(2024, 9, 1, 1, 1.0), (2024, 10, 2, 2, 1.0)]


def test_feature_retention_counts_returns_within_seven_days(spark):
    day0 = dt.datetime(2024, 5, 1, 12)

    def at(days, user, feature="search"):
        return {"member_id": user, "event_type": feature,
                "timestamp": (day0 + dt.timedelta(days=days)).strftime("%Y-%m-%dT%H:%M:%SZ")}
    docs = [at(0, 1), at(0, 2), at(0, 3), at(7, 1), at(8, 2), at(1, 3, "export"), at(0, 0), at(0, 4, "")]
    got = {(r["feature"], r["date"]): (r["dau"], r["retained_7d"]) for r in feature_dau_retention(_docs(spark, docs)).collect()}
    assert got[("search", dt.date(2024, 5, 1))] == (3, 1)
    assert ("", dt.date(2024, 5, 1)) not in got


def test_onboarding_funnel_drop_off(spark):
    counts = {"signup": 100, "first_login": 80, "workspace_created": 0, "first_project": 5, "invited_teammate": 10}
    docs = [{"event_type": s} for s, n in counts.items() for _ in range(n)]
    got = [(r["events"], r["drop_off_pct"]) for r in onboarding_funnel(_docs(spark, docs)).orderBy("stage_order").collect()]
    assert got == [(100, 0.0), (80, 20.0), (0, 100.0), (5, 0.0), (10, -100.0)]


def test_top_engaged_breaks_ties_by_id(spark):
    docs = [{"customer_id": c, "plan_tier": "free"} for c in range(30, 9, -1)]
    docs += [{"customer_id": 99, "plan_tier": "Free"}, {"customer_id": None, "plan_tier": "free"}]
    got = [r["customer_id"] for r in top_engaged(_docs(spark, docs)).collect()]
    assert got == list(range(10, 30))


def _events(spark, rows):
    return spark.createDataFrame(rows, "user_id long, customer_id long, event_type string, timestamp timestamp, "
                                       "session_duration double")


def test_merged_rows_and_totals_agree(spark):
    customers = frame(spark, "customers", [(1, "A", "a@x.example", ts("2021-01-01 00:00:00"), None),
                                           (2, "B", "b@x.example", ts("2021-01-01 00:00:00"), None),
                                           (3, "C", "c@x.example", ts("2021-01-01 00:00:00"), None)])
    d = ts("2024-01-01 00:00:00")
    subs = frame(spark, "subscriptions", [(1, 1, 1, "cancelled", d, d.date(), d.date()), (2, 1, 2, "active", d, d.date(), None),
                                          (3, 2, 2, "active", d, d.date(), None)])
    ev = _events(spark, [(1, 1, "feature_x_used", d, 10.0), (1, 1, "search", d, 20.0), (2, 1, "search", d, 30.0),
                         (5, 9, "search", d, 1.0), (6, None, "feature_x_used", d, 1.0)])
    merged = customer_event_table(customers, subs, ev)
    assert merged.count() == 7
    assert merged.where("customer_id = 2").select("event_type", "used_feature_x").collect() == [(None, False)]
    assert merged.where("customer_id = 1").agg(F.bool_and("used_feature_x")).first()[0] is True
    totals = customer_event_totals(customers, subs, ev)
    seg = {r["customer_id"]: r for r in engagement_segments(totals).collect()}
    assert (seg[1]["session_count"], seg[1]["avg_session_duration"]) == (6, 20.0)
    assert (seg[2]["session_count"], seg[2]["avg_session_duration"]) == (0, None)
    cells = feature_churn_test(totals).first()
    assert (cells["not_used_not_churned"], cells["not_used_churned"], cells["used_not_churned"], cells["used_churned"]) == (1, 0, 3, 3)
    # |ad - bc| = 3 is below N/2 = 3.5, so the continuity correction clamps chi2 to 0.
    assert cells["testable"] is True and cells["chi2"] == 0.0 and cells["p_value"] == 1.0
    assert cells["reject_h0"] is False


def test_yates_chi_square_against_hand_values(spark):
    cells = spark.createDataFrame([(30, 20, 40, 10)], "a long, b long, c long, d long")
    r = yates_chi_square(cells).first()
    assert math.isclose(r["chi2"], 3.857142857142857, rel_tol=1e-12)
    assert math.isclose(r["p_value"], math.erfc(math.sqrt(r["chi2"] / 2)), rel_tol=1e-12)
    assert math.isclose(r["p_value"], 0.049535, abs_tol=1e-6) and r["reject_h0"] is True and r["dof"] == 1
    none_used = spark.createDataFrame([(30, 20, 0, 0)], "a long, b long, c long, d long")
    r = yates_chi_square(none_used).first()
    assert r["testable"] is False and r["p_value"] is None


def test_segments_follow_string_order_of_ids_without_events(spark):
    ids = list(range(1, 1201))
    totals = spark.createDataFrame([(i, 1, 0, 0, 0, 0.0, False) for i in ids],
                                   "customer_id long, subscriptions long, ended_subscriptions long, events long, "
                                   "typed_events long, duration_sum double, used_feature_x boolean")
    seg = engagement_segments(totals)
    by = {}
    for r in seg.collect():
        by.setdefault(r["segment"], []).append(str(r["customer_id"]))
    assert {k: len(v) for k, v in by.items()} == {"Low Engagement": 400, "Medium Engagement": 400, "High Engagement": 400}
    assert (min(by["Low Engagement"]), max(by["Low Engagement"])) == ("1", "278")
    assert (min(by["Medium Engagement"]), max(by["Medium Engagement"])) == ("279", "638")
    assert (min(by["High Engagement"]), max(by["High Engagement"])) == ("639", "999")
    assert sum(r["customers"] for r in segment_distribution(seg).collect()) == 1200
