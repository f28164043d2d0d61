"""Hand-computed cases of the monthly account analyses, the event checks and the dashboard figures."""

import datetime as dt
import itertools
from decimal import Decimal

import pytest

from seatwise.operators.ranges import MICROS_PER_DAY
from seatwise.plans import account_months as months
from seatwise.plans.activity import tickets_after_feature_use
from seatwise.plans.churn import customer_event_totals, dashboard_filter_cube, engagement_segments
from seatwise.plans.reconciliation import event_documents, matched_documents, reconciliation_report
from seatwise.plans.subscriptions import current_plan_per_customer
from seatwise.sources.documents import normalize_activity
from tests.helpers import frame, lines, plans, ts

DOCUMENT = "_id string, customer_id long, member_id long, event_type string, event_ts timestamp, received_at timestamp"


def account(i, created, churned=None):
    return (i, f"Account {i}", None, ts(created), ts(churned) if churned else None)


def sub(i, customer, plan, created, end=None):
    return (i, customer, plan, "active", ts(created), ts(created).date(), end)


def documents(spark, rows):
    """Made-up activity: (account, member, feature, time[, arrival])."""
    return spark.createDataFrame([(f"d{i}", c, m, f, ts(t), ts(late[0] if late else t)) for i, (c, m, f, t, *late) in enumerate(rows)], DOCUMENT)


def panel(spark, activity, span, invoices=()):
    customers = frame(spark, "customers", [account(1, "2024-01-01 00:00:00", "2024-04-10 00:00:00"), account(2, "2024-02-15 00:00:00")])
    subs = frame(spark, "subscriptions", [sub(1, 1, 2, "2024-01-05 00:00:00"), sub(2, 1, 3, "2024-03-01 00:00:00")])
    tickets = frame(spark, "support_tickets", [(1, 1, ts("2024-01-02 00:00:00"), "normal", "email", "help"),
                                               (2, None, ts("2024-01-02 00:00:00"), "normal", "email", "help")])
    return months.account_month_panel(customers, subs, plans(spark), frame(spark, "billing_invoices", list(invoices)), tickets, activity, span)


def test_panel_knows_only_what_came_before_the_month(spark):
    activity = documents(spark, [(1, 7, "a", "2024-02-20 00:00:00"), (1, 0, "a", "2024-02-21 00:00:00"), (1, 7, "a", "2024-03-02 00:00:00"),
                                 (1, 8, "a", "2024-02-28 00:00:00", "2024-03-01 00:00:00")])  # arrived at the month's start
    invoice = (1, 1, ts("2024-02-01 00:00:00"), Decimal("10.00"), "void")
    invoices = [invoice, invoice, (2, 2, ts("2024-03-01 00:00:00"), Decimal("5.00"), "paid"), (3, 1, ts("2024-02-02 00:00:00"), None, "open")]
    got = {(r.customer_id, r.month.month): tuple(r)[2:] for r in panel(spark, activity, ("2024-01-01", "2024-06-01"), invoices).collect()}
    assert got == {
        (1, 2): ("team", Decimal("0.00"), 1, 0, 0, False),  # not open before the instant of 1 January
        (1, 3): ("team", Decimal("10.00"), 1, 2, 1, False),  # the plan of 1 March counts from April
        (1, 4): ("business", Decimal("15.00"), 1, 1, 1, True),  # 90 days back is 2 January, 30 days back is 2 March
        (2, 3): (None, Decimal("0.00"), 0, 0, 0, False), (2, 4): (None, Decimal("0.00"), 0, 0, 0, False),
        (2, 5): (None, Decimal("0.00"), 0, 0, 0, False), (2, 6): (None, Decimal("0.00"), 0, 0, 0, False)}


def test_a_month_is_replaced_and_the_others_stay(spark, tmp_path):
    table = str(tmp_path / "months")
    before = documents(spark, [(1, 7, "a", "2024-02-20 00:00:00")])
    months.store_months(panel(spark, before, ("2024-02-01", "2024-03-01")), table)
    more = documents(spark, [(1, 7, "a", "2024-01-20 00:00:00"), (1, 7, "a", "2024-02-20 00:00:00"), (1, 8, "a", "2024-02-21 00:00:00")])
    months.store_months(panel(spark, more, ("2024-03-01", "2024-03-01")), table)
    stored = months.store_months(panel(spark, more, ("2024-04-01", "2024-04-01")), table)
    assert sorted((r.month.month, r.customer_id, r.events_30d) for r in stored.collect()) == [(2, 1, 0), (3, 1, 2), (3, 2, 0), (4, 1, 0), (4, 2, 0)]


def test_drivers_pool_odds_over_equally_active_accounts(spark):
    # Accounts 1-4 have one document each, 5-6 two; odd accounts leave in March.
    customers = frame(spark, "customers", [account(i, "2024-01-01 00:00:00", "2024-03-05 00:00:00" if i % 2 else None) for i in range(1, 7)])
    used = [(1, "a"), (2, "a"), (3, "b"), (4, "a"), (5, "a"), (5, "a"), (6, "b"), (6, "")]
    activity = documents(spark, [(c, 1, f, "2024-02-20 00:00:00") for c, f in used])
    got = {r.feature: tuple(r)[1:] for r in months.feature_churn_drivers(customers, activity, ("2024-03-01", "2024-03-01")).collect()}
    # a: one document: 1 user leaves, 2 stay, 1 other leaves; two: 1 user leaves, 1 other stays -> (0/4 + 1/2) / (2/4 + 0/2)
    assert got == {"a": (4, 2, 2, 1, pytest.approx(1.0)), "b": (2, 1, 4, 2, pytest.approx(1.0))}


def test_tables_of_months_are_not_broadcast(spark, capsys):
    customers = frame(spark, "customers", [account(1, "2024-01-01 00:00:00", "2024-04-10 00:00:00")])
    activity = documents(spark, [(1, 7, "a", "2024-02-20 00:00:00")])
    months.features_used(customers, activity, ("2024-01-01", "2024-06-01")).explain()
    assert capsys.readouterr().out.count("Generate explode") == 1  # the months of documents, not those of accounts
    panel(spark, activity, ("2024-01-01", "2024-06-01")).explain()
    plan = capsys.readouterr().out
    assert plan.count("SortMergeJoin [customer_id") >= 4 and "BroadcastHashJoin [customer_id" not in plan


def test_accounts_count_from_the_month_after_they_open_to_the_one_they_leave_in(spark):
    customers = frame(spark, "customers", [account(1, "2024-02-10 00:00:00", "2024-04-10 00:00:00"), account(2, "2024-02-10 00:00:00")])
    activity = documents(spark, [(c, 7, "a", f"2024-{m:02}-20 00:00:00") for c in (1, 2, 3) for m in range(1, 7)])
    got = months.features_used(customers, activity, ("2024-01-01", "2024-06-01")).collect()
    assert sorted((r.customer_id, r.month.month, r.n, r.churns) for r in got) == [
        (1, 3, 1, False), (1, 4, 1, True), *[(2, m, 1, False) for m in (3, 4, 5, 6)]]


def test_silent_months_raise_alerts_only_with_a_full_baseline(spark):
    customers = frame(spark, "customers", [account(1, "2024-01-01 00:00:00"), account(2, "2024-01-01 00:00:00", "2024-10-31 00:00:00")])
    busy = [(c, 1, "a", f"2024-{m:02}-{d:02} 00:00:00") for c in (1, 2) for m in (7, 8, 9) for d in range(1, 7)]
    activity = documents(spark, [*busy, (1, 1, "a", "2024-11-30 00:00:00"), (9, 1, "a", "2024-11-30 00:00:00")])
    got = months.usage_drop_alerts(customers, activity, "2024-12-15 00:00:00", 4).collect()
    assert [(r.customer_id, r.month, r.events, r.baseline) for r in sorted(got)] == [(1, dt.date(2024, 10, 1), 0, 6.0), (1, dt.date(2024, 11, 1), 1, 4.0)]
    assert {r.last_event_at.day for r in got} == {6, 30}


def test_tickets_after_use_match_all_pairs(spark):
    day, hours = ts("2024-01-01 00:00:00"), [0, 5, 5, 100, 168, 169, 300, 336, 337, 900]
    uses = [(c, 1, f, str((day + dt.timedelta(hours=h)).replace(tzinfo=None))) for c in (1, 2) for f, step in (("a", 1), ("A", 3), ("", 2)) for h in hours[::step]]
    tickets = [(i, c, day + dt.timedelta(hours=h), "normal", "email", "help") for i, (c, h) in enumerate(
        [(1, 5), (1, 168), (1, 168), (1, 337), (2, 0), (2, 1068), (2, 1069), (None, 6), (3, 6)])]
    expected = {}
    for f in ("a", "A"):
        own = [(c, ts(t)) for c, _, g, t in uses if g == f]
        follows = [{t[0] for t in tickets if t[1] == c and 0 < (t[2] - at).total_seconds() * 1e6 <= 7 * MICROS_PER_DAY} for c, at in own]
        expected[f] = (len(own), sum(map(bool, follows)), len(set().union(*follows)))
    rate = sum(e[1] for e in expected.values()) / sum(e[0] for e in expected.values())
    got = tickets_after_feature_use(documents(spark, uses), frame(spark, "support_tickets", tickets)).collect()
    assert {r.feature: (r.uses, r.followed_uses, r.tickets) for r in got} == expected
    assert all(r.lift == pytest.approx(r.followed_uses / r.uses / rate) for r in got)


def test_each_document_has_the_first_outcome_that_applies(spark):
    # Made-up documents, one per outcome, and a line that is not a JSON object.
    docs = ['{"customer_id":null,"member_id":5,"user_id":5}', '{"customer_id":99,"member_id":0,"user_id":0}', '{"customer_id":1,"member_id":0,"user_id":0}',
            '{"customer_id":1,"member_id":77,"user_id":77}', '{"customer_id":1,"member_id":6,"user_id":6}', '{"customer_id":1,"member_id":5,"user_id":5}', '[1]']
    raw = lines(spark, docs)
    customers = frame(spark, "customers", [account(1, "2024-01-01 00:00:00"), account(2, "2024-01-01 00:00:00")])
    members = spark.createDataFrame([(5, 1), (6, 2)], "member_id long, customer_id long")
    matched = matched_documents(event_documents(normalize_activity(raw.union(raw)), raw), customers, members)
    got = {(r.source, r.outcome): (r.documents, r.accounts, r.share_pct) for r in reconciliation_report(matched).collect()}
    one = (1, 1, pytest.approx(100 / 7))
    assert got == {(s, o): (2, 0, pytest.approx(200 / 7)) if o == "no_customer" else one for s in ("user_activity_logs", "product_events")
                   for o in ("no_customer", "unknown_customer", "no_user", "unknown_user", "other_account", "matched")}
    empty = reconciliation_report(matched.limit(0)).collect()
    assert len(empty) == 12 and {(r.documents, r.accounts, r.share_pct) for r in empty} == {(0, 0, None)}


def test_cube_matches_counting_each_subset(spark):
    customers = frame(spark, "customers", [account(i, "2024-01-01 00:00:00") for i in range(1, 5)])
    subs = frame(spark, "subscriptions", [sub(1, 1, 2, "2024-01-01 00:00:00", dt.date(2024, 5, 1)), sub(2, 1, 3, "2024-02-01 00:00:00"),
                                          sub(3, 2, 99, "2024-01-01 00:00:00"), sub(4, 3, 3, "2024-01-01 00:00:00")])
    rows = [(1, 1, "a", "2024-01-05 00:00:00", 10.0), (1, 1, "a", "2024-02-05 00:00:00", 20.0), (1, 2, None, "2024-01-06 00:00:00", 3.0),
            (1, 2, "", None, 4.0), (1, 3, "a", "2024-01-07 00:00:00", 5.0), (1, 4, "a", "2024-01-07 00:00:00", 5.0), (1, None, "a", "2024-01-07 00:00:00", 5.0)]
    events = spark.createDataFrame([(u, c, e, ts(t) if t else None, d) for u, c, e, t, d in rows],
                                   "user_id long, customer_id long, event_type string, timestamp timestamp, session_duration double")
    totals = customer_event_totals(customers, subs, events)
    segments = engagement_segments(totals).checkpoint()
    band = {r.customer_id: r.segment for r in segments.collect()}
    tier, names, expected = {1: "business", 2: None, 3: "business"}, ("month", "event_type", "segment", "plan_tier"), {}
    for used in itertools.product((True, False), repeat=4):
        for _, c, e, t, d in rows:
            if c in band:
                values = (ts(t).date().replace(day=1) if t else None, e, band[c], tier[c])
                key = (",".join(n for n, u in zip(names, used) if u), *[v if u else None for v, u in zip(values, used)])
                expected.setdefault(key, []).append((c, d))
    got = dashboard_filter_cube(events, segments, current_plan_per_customer(subs, plans(spark)), totals).collect()
    assert {tuple(r)[:5]: tuple(r)[5:] for r in got} == {
        k: (len(v), len({c for c, _ in v}), len({c for c, _ in v} & {1}), pytest.approx(sum(d for _, d in v) / len(v))) for k, v in expected.items()}
    assert len(got) == len(expected)
