"""Hand-computed cases of the subscription, billing and account analyses."""

import datetime as dt

from seatwise.plans.accounts import duplicate_account_groups, duplicate_accounts
from seatwise.plans.subscriptions import (downgrades_after_tickets, growth_churn_alerts, plan_kpis,
                                          previous_subscription)
from tests.helpers import frame, plans, ts

AS_OF = "2025-01-01 00:00:00"


def _sub(i, cust, plan, created, status="active"):
    c = ts(created)
    return (i, cust, plan, status, c, c.date(), None)


def _ticket(i, cust, created, priority="normal"):
    return (i, cust, ts(created), priority, "email", "help")


def test_plan_kpis_counts_each_ticket_per_active_subscription(spark):
    subs = frame(spark, "subscriptions", [_sub(1, 10, 2, "2024-01-01 00:00:00"), _sub(2, 10, 2, "2024-02-01 00:00:00"),
                                          _sub(3, 11, 3, "2024-01-01 00:00:00")])
    tickets = frame(spark, "support_tickets", [_ticket(1, 10, "2024-10-01 00:00:00"), _ticket(2, 10, "2024-11-01 00:00:00"),
                                               _ticket(3, 10, "2024-12-01 00:00:00"), _ticket(4, 11, "2024-01-01 00:00:00"),
                                               _ticket(5, None, "2024-12-01 00:00:00")])
    got = {r["plan_name"]: r for r in plan_kpis(subs, plans(spark), tickets, AS_OF).collect()}
    assert got["Team"]["active_customers"] == 1 and got["Team"]["tickets_per_customer"] == 6.0
    assert got["Team"]["avg_monthly_revenue"] == 49.0
    assert got["Business"]["tickets_per_customer"] == 0.0


def test_previous_subscription_keeps_ties_and_skips_equal_times(spark):
    subs = frame(spark, "subscriptions", [_sub(1, 10, 2, "2024-01-01 00:00:00"), _sub(2, 10, 3, "2024-01-01 00:00:00"),
                                          _sub(3, 10, 1, "2024-03-01 12:00:00"), _sub(4, 10, 1, "2024-03-01 12:00:00")])
    got = sorted((r["subscription_id"], r["previous_subscription_id"], r["gap_days"])
                 for r in previous_subscription(subs).collect())
    assert got == [(3, 1, 60), (3, 2, 60), (4, 1, 60), (4, 2, 60)]


def test_downgrade_ticket_window_is_closed_and_ties_give_rows(spark):
    change = "2024-12-01 00:00:00"
    subs = frame(spark, "subscriptions", [_sub(1, 10, 3, "2024-06-01 00:00:00"), _sub(2, 10, 6, "2024-06-01 00:00:00"),
                                          _sub(3, 10, 2, change)])
    at = ts(change)
    days = [30, 20, 10, 0]
    tickets = frame(spark, "support_tickets", [(i, 10, at - dt.timedelta(days=d), "normal", "chat", "x")
                                               for i, d in enumerate(days)])
    got = sorted((r["previous_plan"], r["current_plan"], r["tickets_before_downgrade"])
                 for r in downgrades_after_tickets(subs, plans(spark), tickets, AS_OF).collect())
    assert got == [("Business", "Team", 4), ("Growth", "Team", 4)]
    early = frame(spark, "support_tickets", [(i, 10, at - dt.timedelta(days=d, seconds=1 if d == 30 else 0),
                                              "normal", "chat", "x") for i, d in enumerate(days)])
    assert downgrades_after_tickets(subs, plans(spark), early, AS_OF).count() == 0


def _customers(spark, churn_months):
    rows, i = [], 0
    for month, n in churn_months:
        for _ in range(n):
            i += 1
            rows.append((i, f"c{i}", f"c{i}@x.example", ts("2021-01-01 00:00:00"), ts(f"{month}-15 00:00:00")))
    return frame(spark, "customers", rows)


def test_growth_churn_alerts_spike_and_gaps(spark):
    subs = frame(spark, "subscriptions",
                 [_sub(i, i, 2, "2024-01-05 00:00:00") for i in range(10)]
                 + [_sub(100 + i, 100 + i, 2, "2024-03-05 00:00:00") for i in range(15)]
                 + [_sub(200 + i, 200 + i, 2, "2024-04-05 00:00:00") for i in range(1)])
    spike = _customers(spark, [("2024-01", 1), ("2024-03", 1), ("2024-04", 5)])
    got = {r["month"]: r for r in growth_churn_alerts(subs, plans(spark), spike).collect()}
    assert dt.date(2024, 2, 1) not in got
    assert got[dt.date(2024, 3, 1)]["mom_growth_percent"] == 50.0
    assert got[dt.date(2024, 4, 1)]["churn_flag"] == "High Churn Alert"
    calm = _customers(spark, [("2024-01", 1), ("2024-03", 1), ("2024-04", 4)])
    got = {r["month"]: r for r in growth_churn_alerts(subs, plans(spark), calm).collect()}
    assert got[dt.date(2024, 4, 1)]["churn_flag"] == "Normal"
    assert got[dt.date(2024, 1, 1)]["previous_month_subscriptions"] is None


def test_duplicate_accounts_need_name_domain_and_member(spark):
    # Made-up accounts and addresses for the test.
    customers = frame(spark, "customers", [
        (1, "Acme", "a@acme.example", ts("2021-01-01 00:00:00"), None),
        (2, "ACME", "b@acme.example", ts("2021-01-01 00:00:00"), None),
        (3, "acme", "c@ACME.example", ts("2021-01-01 00:00:00"), None),
        (4, "Acme ", "d@acme.example", ts("2021-01-01 00:00:00"), None),
        (5, None, "e@acme.example", ts("2021-01-01 00:00:00"), None)])
    members = frame(spark, "team_members", [
        (m, c, e, "member", ts("2021-01-01 00:00:00"))
        for m, (c, e) in enumerate([(1, "x@p.example"), (1, "y@p.example"), (2, "x@p.example"), (2, "y@p.example"),
                                    (3, "x@p.example"), (4, "x@p.example"), (5, "x@p.example"), (2, None), (1, None)])])
    rows = duplicate_accounts(customers, members).collect()
    assert sorted((r["customer_1"], r["customer_2"], r["overlapping_member_email"]) for r in rows) == \
        [(1, 2, "x@p.example"), (1, 2, "y@p.example")]
    groups = {r["customer_id"]: (r["group_id"], r["group_size"]) for r in duplicate_account_groups(customers, members).collect()}
    assert groups == {1: (1, 2), 2: (1, 2)}


def test_duplicate_account_groups_match_union_find_over_pairs(spark):
    # Made-up accounts and addresses: few names, domains and member e-mails, so keys
    # repeat, chains form through different shared e-mails, and one key is very common.
    import random
    rng = random.Random(21)
    names = ["Acme", "ACME", "Globex", "globex", None]
    customers = frame(spark, "customers", [
        (i, rng.choice(names), f"c{i}@{rng.choice(['a.example', 'b.example', 'A.example'])}",
         ts("2021-01-01 00:00:00"), None) for i in range(1, 121)])
    pool = ["hub@p.example"] * 6 + [f"m{k}@p.example" for k in range(40)] + [None]
    members = frame(spark, "team_members", [
        (m, rng.randint(1, 120), rng.choice(pool), "member", ts("2021-01-01 00:00:00")) for m in range(300)])
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x
    for r in duplicate_accounts(customers, members).collect():
        a, b = find(r["customer_1"]), find(r["customer_2"])
        parent[max(a, b)] = min(a, b)
    roots = {v: find(v) for v in list(parent)}
    sizes = {}
    for root in roots.values():
        sizes[root] = sizes.get(root, 0) + 1
    expected = {v: (root, sizes[root]) for v, root in roots.items()}
    got = {r["customer_id"]: (r["group_id"], r["group_size"])
           for r in duplicate_account_groups(customers, members).collect()}
    assert len(expected) > 10
    assert got == expected
