"""Hand-computed cases of the analyses that rebuild past states: plans held, sessions, payments, survival, revenue, merges."""

from decimal import Decimal

from seatwise.plans.accounts import account_survival_curve
from seatwise.plans.activity import activity_with_plan, session_feature_paths
from seatwise.plans.jobs import churn_wrangling, merge_accounts
from seatwise.plans.payments import invoice_payment_delay, receivables_aging
from seatwise.plans.revenue import monthly_revenue_bridge
from seatwise.schemas import NORMALIZED_ACTIVITY
from tests.helpers import frame, lines, plans, ts

AS_OF = "2025-01-01 00:00:00"


def subscription(i, customer, plan, created, end=None):
    return i, customer, plan, "active", ts(created), ts(created).date(), end and ts(end).date()


def documents(spark, rows):
    return spark.createDataFrame([(i, c, m, e, t and ts(t), 1.0, tier, ts(AS_OF)) for i, c, m, e, t, tier in rows], NORMALIZED_ACTIVITY)


def test_documents_meet_the_latest_subscription_of_their_time(spark):
    subs = frame(spark, "subscriptions", [
        subscription(1, 10, 2, "2024-01-10 00:00:00"), subscription(12, 10, 3, "2024-02-01 00:00:00"),
        subscription(3, 10, 2, "2024-02-01 00:00:00"), subscription(4, 10, 99, "2024-03-01 00:00:00"), subscription(5, 11, 1, "2024-01-01 00:00:00")])
    docs = documents(spark, [
        ("before", 10, 1, "x", "2024-01-09 23:59:59", "team"), ("at", 10, 1, "x", "2024-01-10 00:00:00", "team"),
        ("tied", 10, 1, "x", "2024-02-01 00:00:00", "team"), ("unknown plan", 10, 1, "x", "2024-03-02 00:00:00", "team"),
        ("case", 11, 1, "x", "2024-01-02 00:00:00", "Free"), ("no tier", 11, 1, "x", "2024-01-02 00:00:00", None),
        ("no time", 10, 1, "x", None, "team"), ("no account", None, 1, "x", "2024-02-02 00:00:00", "team")])
    got = {r["_id"]: (r["subscription_id"], r["actual_tier"], r["tier_matches"]) for r in activity_with_plan(docs, subs, plans(spark)).collect()}
    assert got == {"before": (None, None, None), "at": (1, "team", True), "tied": (12, "business", False), "unknown plan": (4, None, None),
                   "case": (5, "free", False), "no tier": (5, "free", None), "no time": (None, None, None), "no account": (None, None, None)}


def test_feature_paths_stay_within_sessions(spark):
    docs = documents(spark, [
        ("b", 1, 7, "edit", "2024-01-01 10:00:00", None), ("a", 1, 7, "open", "2024-01-01 10:00:00", None),
        ("c", 1, 7, "", "2024-01-01 10:25:00", None),  # no step, but the session goes on
        ("d", 1, 7, "edit", "2024-01-01 10:55:00", None), ("e", 1, 7, "open", "2024-01-01 11:25:01", None),
        ("f", 1, 8, "open", "2024-01-01 11:26:00", None), ("g", 1, 8, "edit", "2024-01-01 11:27:00", None),
        ("h", 1, 0, "open", "2024-01-01 11:28:00", None), ("i", 1, 0, "edit", "2024-01-01 11:28:00", None)])
    got = {tuple(r)[:4]: r["share_pct"] for r in session_feature_paths(docs).collect()}
    assert got == {("open", "edit", 2, 2): 100.0, ("edit", "edit", 1, 1): 100.0}


def payments(spark):
    subs = frame(spark, "subscriptions", [subscription(1, 10, 2, "2024-01-01 00:00:00"), subscription(2, 11, 99, "2024-01-01 00:00:00")])
    usd = Decimal("10.00")
    invoices = [(1, 1, ts("2024-11-02 00:00:00"), usd, "paid"), (1, 1, ts("2024-11-02 00:00:00"), usd, "paid"),
                (2, 1, ts("2024-12-02 00:00:00"), usd, "open"), (3, 1, ts("2024-12-01 23:59:59"), usd, "open"),
                (4, 2, ts("2024-10-03 00:00:00"), usd, "void"), (5, 77, ts("2024-10-02 00:00:00"), usd, "open"),
                (6, 2, ts("2024-12-30 00:00:00"), usd, "paid"), (7, 1, ts("2024-06-01 00:00:00"), -usd, "open")]
    attempts = [(1, 1, ts("2024-11-01 00:00:00"), "failed", "card"), (1, 1, ts("2024-11-01 00:00:00"), "failed", "card"),
                (2, 1, ts("2024-11-03 12:00:00"), "succeeded", "card"), (3, 1, ts("2024-11-04 00:00:00"), "failed", None),
                (4, 1, ts("2024-11-05 00:00:00"), "succeeded", "card"), (5, 2, ts("2024-12-31 00:00:00"), "failed", "card"),
                (6, 2, ts("2025-01-02 00:00:00"), "failed", "card"), (7, 2, ts("2025-01-03 00:00:00"), "succeeded", "card"),
                (8, 5, ts("2024-12-31 00:00:00"), "Succeeded", "card"), (9, 999, ts("2024-12-31 00:00:00"), "succeeded", "card")]
    return subs, frame(spark, "billing_invoices", invoices), frame(spark, "payment_attempts", attempts)


def test_payment_delay_counts_failures_before_the_first_success(spark):
    subs, invoices, attempts = payments(spark)
    got = {r["invoice_id"]: (r["plan_tier"], r["delay_days"], r["failed_attempts"], r["tier_avg_delay_days"])
           for r in invoice_payment_delay(invoices, subs, plans(spark), attempts).collect()}
    team = (1.5 + 32) / 2
    assert got == {1: ("team", 1.5, 1, team), 2: ("team", 32.0, 2, team), 3: ("team", None, 0, team), 7: ("team", None, 0, team),
                   4: (None, None, 0, None), 5: (None, None, 0, None), 6: (None, None, 0, None)}


def test_receivables_hold_what_was_unpaid_at_the_instant(spark):
    subs, invoices, attempts = payments(spark)
    got = {r["customer_id"]: tuple(r)[1:] for r in receivables_aging(invoices, subs, attempts, AS_OF).collect()}
    ten, none = Decimal("10.00"), Decimal("0.00")
    assert got == {10: (2, ten, ten, none, none, Decimal("20.00"), got[10][6], 1), None: (1, none, none, none, ten, ten, got[None][6], 0)}


def test_survival_counts_open_accounts_as_at_risk(spark):
    rows = [(1, "2024-01-01 00:00:00", "2024-01-11 23:00:00"), (2, "2024-01-01 00:00:00", "2024-01-21 00:00:00"),
            (3, "2024-12-17 00:00:00", None),  # open for 15 days
            (4, "2024-12-01 00:00:00", "2025-01-01 00:00:00"),  # churned at the instant: open for 31 days
            (5, "2024-02-01 00:00:00", "2024-01-01 00:00:00"), (6, "2025-01-01 00:00:00", None), (7, "2024-01-01 00:00:00", "2024-01-01 05:00:00")]
    customers = frame(spark, "customers", [(i, "n", "e", ts(a), b and ts(b)) for i, a, b in rows])
    subs = frame(spark, "subscriptions", [subscription(20 + i, i, 2, "2024-01-01 00:00:00") for i in range(1, 7)]
                 + [subscription(9, 1, 4, "2024-01-01 00:00:00"), subscription(8, 2, 3, "2024-01-02 00:00:00")])
    got = sorted((r["first_tier"] or "", *tuple(r)[1:]) for r in account_survival_curve(customers, subs, plans(spark), AS_OF).collect())
    assert got == [("", 0, 1, 1, 0.0), ("team", 10, 1, 4, 0.75), ("team", 20, 1, 2, 0.375)]


def test_revenue_bridge_splits_seats_and_price(spark):
    subs = frame(spark, "subscriptions", [
        subscription(1, 10, 2, "2024-09-15 00:00:00", "2024-12-01 00:00:00"),  # 49.00 a seat; not held on its end date
        subscription(2, 10, 4, "2024-12-01 00:00:00"),  # 39.00
        subscription(3, 11, 3, "2024-11-01 00:00:00", "2024-11-20 00:00:00"), subscription(4, 12, 1, "2024-01-01 00:00:00")])
    seats = frame(spark, "subscription_seats", [
        (1, 1, ts("2024-09-15 00:00:00"), 2), (2, 1, ts("2024-10-20 00:00:00"), 9), (3, 1, ts("2024-11-01 23:00:00"), 3),
        (5, 2, ts("2024-12-01 00:00:00"), 4), (4, 2, ts("2024-12-01 00:00:00"), 7), (6, 2, ts("2024-12-05 00:00:00"), None)])
    got = [[str(v) for v in r] for r in monthly_revenue_bridge(subs, plans(spark), seats, "2025-01-01").orderBy("month").collect()]
    assert got == [["2024-10-01", "0.00", "98.00", "0.00", "0.00", "0.00", "98.00"],
                   ["2024-11-01", "98.00", "199.00", "0.00", "49.00", "0.00", "346.00"],
                   ["2024-12-01", "346.00", "0.00", "199.00", "49.00", "-40.00", "156.00"],
                   ["2025-01-01", "156.00", "0.00", "0.00", "-117.00", "0.00", "39.00"]]


class Tables:
    """A snapshot whose tables are made up for the test."""

    def __init__(self, spark, **tables):
        self.spark = spark
        self.__dict__.update(tables)


def test_merge_moves_everything_to_the_least_duplicate(spark, tmp_path):
    day = [ts(f"2024-01-0{i} 00:00:00") for i in range(1, 7)]
    customers = frame(spark, "customers", [(3, "ACME ", "a@x.io", day[1], day[4]), (2, "acme ", "b@x.io", day[2], day[3]), (5, "Solo", None, day[0], None)])
    members = frame(spark, "team_members", [(1, 3, "ann@x.io", "owner", day[0]), (2, 2, "ann@x.io", "owner", day[0]), (3, 2, "bob@x.io", "user", day[0]),
                                            (4, 5, None, "user", day[0]), (5, 99, "cy@x.io", "user", day[0])])
    subs = frame(spark, "subscriptions", [subscription(i, c, 2, AS_OF) for i, c in ((1, 3), (2, 2), (3, 5), (4, 99))])
    tickets = frame(spark, "support_tickets", [(1, 3, day[0], "low", None, "s"), (2, None, day[0], "low", None, "s")])
    tables = Tables(spark, customers=customers, members=members, subscriptions=subs, tickets=tickets)
    for _ in range(2):  # a second run leaves the first alone
        got = sorted(tuple(r) for r in merge_accounts(tables, str(tmp_path)).collect())
    newest = sorted(tmp_path.iterdir())[1]
    rows = lambda name, *columns: sorted(spark.read.parquet(f"{newest}/{name}").select(*columns).collect(), key=str)
    assert [(r[0], r[1], r[3], r[6], r[7], r[8]) for r in got] == [(2, "acme ", 2, 2, 1, 2), (5, "Solo", 1, 1, 0, 0)]
    assert got[0][4].day == 2 and got[0][5].day == 5 and got[1][5] is None
    assert rows("account_ids", "customer_id", "account_id") == [(2, 2), (3, 2), (5, 5)]
    assert rows("subscriptions", "subscription_id", "customer_id") == [(1, 2), (2, 2), (3, 5), (4, 99)]
    assert rows("support_tickets", "ticket_id", "customer_id") == [(1, 2), (2, None)]
    assert rows("team_members", "member_id", "customer_id") == [(1, 2), (2, 2), (3, 2), (4, 5), (5, 99)]


def test_churn_study_runs_again_into_one_folder(spark, tmp_path):
    customers = frame(spark, "customers", [(i, "n", "e", ts(AS_OF), None) for i in (1, 2)])
    subs = frame(spark, "subscriptions", [subscription(i, i, 2, "2024-01-01 00:00:00") for i in (1, 2)])
    for n in (1, 2):
        events = lines(spark, ['{"user_id": 1, "customer_id": 1, "event_type": "x", "session_duration": 5}'] * n + ['{"customer_id": 2}'] * (n - 1))
        stages = {r["stage"]: r["rows"] for r in churn_wrangling(customers, subs, events, str(tmp_path)).collect()}
        newest = sorted(tmp_path.iterdir())[-1]
        assert spark.read.option("header", True).csv(f"{newest}/merged_customer_data").count() == stages["merged_rows"] == 2
        assert spark.read.parquet(f"{newest}/clean_events").count() == stages["clean_rows"] == n
