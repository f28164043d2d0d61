"""Accounts month by month: what was known of each at the month's start, and what followed.

Facts dated before a month start are copied to the few month starts that look back on them and counted per account and
month. All joins are then between tables of one row per account and month, however many documents an account has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.calendar import month_start
from seatwise.functions.numeric import safe_ratio
from seatwise.plans import SNAPSHOT_AS_OF
from seatwise.plans.billing import distinct_invoices
from seatwise.schemas import MONEY_SUM
from seatwise.session import work_dir
from seatwise.sources.changes import append_changes, latest_batches
from seatwise.sources.documents import normalize_activity
from seatwise.sources.tables import Snapshot

FIRST_MONTH, LAST_MONTH = "2021-02-01", "2024-12-01"


def _next_month(instant: Column) -> Column:
    """The first month start later than ``instant``."""
    return F.add_months(month_start(instant), 1)


def _each_month(start: Column, end: Column, months: tuple[str, str]) -> Column:
    """One row per month start from ``start`` to ``end`` within ``months`` (both included)."""
    first, last = (F.lit(m).cast("date") for m in months)
    start, end = F.greatest(start, first), F.least(end, last)
    return F.explode(F.when(start <= end, F.sequence(start, end, F.make_ym_interval(F.lit(0), F.lit(1))))).alias("month")


def _looking_back(days: int, at: Column, months: tuple[str, str], known: Column | None = None) -> Column:
    """The months that start after ``at``, at most ``days`` days later, and after ``known`` if given."""
    return _each_month(_next_month(at if known is None else F.greatest(at, known)),
                       month_start(at + F.make_dt_interval(F.lit(days))), months)


def _account_spans(customers: DataFrame) -> DataFrame:
    """The month starts from ``since`` to ``until`` at which each account was open; it left in the month of ``until``."""
    return customers.select("customer_id", _next_month(F.col("created_at")).alias("since"), month_start(F.col("churned_at")).alias("until"))


def _churns() -> Column:
    return F.coalesce(F.col("until") == F.col("month"), F.lit(False)).alias("churns")


def open_accounts(customers: DataFrame, months: tuple[str, str]) -> DataFrame:
    """One row per month start at which an account was open; ``churns`` tells whether it left in that month."""
    return (_account_spans(customers).select("customer_id", "until", _each_month(F.col("since"), F.col("until"), months))
            .select("customer_id", "month", _churns()))


def plans_held(subscriptions: DataFrame, months: tuple[str, str]) -> DataFrame:
    """The plan of each customer's latest subscription at every month start since its first.

    The latest subscription of each month is taken first, so a customer's window holds one row a month.
    """
    since = F.greatest(_next_month(F.col("created_at")), F.lit(months[0]).cast("date"))
    changes = (subscriptions.groupBy("customer_id", since.alias("since"))
               .agg(F.max_by("plan_id", F.struct("created_at", "subscription_id")).alias("plan_id")))
    until = F.add_months(F.lead("since").over(Window.partitionBy("customer_id").orderBy("since")), -1)
    return (changes.withColumn("until", until)
            .select("customer_id", "plan_id", _each_month(F.col("since"), F.col("until"), months)))


def _recent_documents(activity: DataFrame, months: tuple[str, str], *columns: str) -> DataFrame:
    """Documents of the 30 days before each month start that had arrived by then."""
    return (activity.where("customer_id is not null and event_ts is not null")
            .select("customer_id", *columns, _looking_back(30, F.col("event_ts"), months, F.col("received_at"))))


def account_month_panel(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame, invoices: DataFrame, tickets: DataFrame,
                        activity: DataFrame, months: tuple[str, str] = (FIRST_MONTH, LAST_MONTH)) -> DataFrame:
    """One row per open account and month start with its plan tier, invoices, tickets and activity as known then.

    Nothing dated or received at or after a month's start changes its row, except ``churns``: whether the account leaves in that
    month. ``months`` names the first and last month start. Accounts without a known plan have a NULL tier.
    """
    keys = ["customer_id", "month"]
    tiers = (plans_held(subscriptions, months).join(plans.select("plan_id", "plan_tier"), "plan_id", "left")
             .select(*keys, "plan_tier"))
    invoiced = (distinct_invoices(invoices).join(subscriptions.select("subscription_id", "customer_id"), "subscription_id")
                .select("customer_id", "total_usd", _looking_back(90, F.col("issued_at"), months))
                .groupBy(*keys).agg(F.sum("total_usd").alias("invoiced_90d")))
    asked = (tickets.where("customer_id is not null").select("customer_id", _looking_back(90, F.col("created_at"), months))
             .groupBy(*keys).agg(F.count("*").alias("tickets_90d")))
    # Documents are counted per member first, so a member counts once without a set of members per account.
    used = (_recent_documents(activity, months, "member_id").groupBy(*keys, "member_id").agg(F.count("*").alias("n"))
            .groupBy(*keys).agg(F.sum("n").alias("events_30d"), F.count_if(F.col("member_id") != 0).alias("active_members_30d")))
    out = open_accounts(customers, months)
    for part in (tiers, invoiced, asked, used):
        # Spark takes a table of months for as small as the dates that it comes from, and would copy it to every executor.
        out = out.join(part.hint("merge"), keys, "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("tickets_90d", "events_30d", "active_members_30d")]
    return out.select(*keys, "plan_tier", F.coalesce("invoiced_90d", F.lit(0)).cast(MONEY_SUM).alias("invoiced_90d"), *counts, "churns")


def store_months(panel: DataFrame, path: str) -> DataFrame:
    """Add the months of ``panel`` to the table at ``path``, in place of what it held for them, and return the whole table.

    Other months stay as they are. A month is replaced only by a panel that has rows for it.
    """
    append_changes(panel, path)
    return latest_batches(panel.sparkSession, path, "month")


def features_used(customers: DataFrame, activity: DataFrame, months: tuple[str, str]) -> DataFrame:
    """Recent documents ``n`` of each open account, month start and feature, and whether the account ``churns`` in that month.

    Accounts are joined as one row each, not as one row a month.
    """
    month = F.col("month")
    return (_recent_documents(activity, months, "event_type").groupBy("customer_id", "month", "event_type").agg(F.count("*").alias("n"))
            .join(_account_spans(customers), "customer_id")
            .where((F.coalesce("since", month) <= month) & (month <= F.coalesce("until", month)))
            .select("customer_id", "month", "event_type", "n", _churns()))


def feature_churn_drivers(customers: DataFrame, activity: DataFrame, months: tuple[str, str] = (FIRST_MONTH, LAST_MONTH)) -> DataFrame:
    """Churn in a month after using each feature in the 30 days before it, against accounts that did not use it.

    Observations are open accounts with activity before the month's start. Very active accounts use more features and churn less,
    so the odds are compared among accounts with equally many documents and pooled (Mantel-Haenszel). Below 1, users churn less.
    """
    keys = ["customer_id", "month"]
    used = features_used(customers, activity, months).checkpoint()
    seen = used.groupBy(*keys, "churns").agg(F.sum("n").alias("events_30d"))
    strata = seen.groupBy("events_30d").agg(F.count("*").alias("all"), F.count_if("churns").alias("all_churns"))
    observations, churned = strata.agg(F.sum("all")).scalar(), strata.agg(F.sum("all_churns")).scalar()
    users = (used.where("event_type <> ''").join(seen.select(*keys, "events_30d"), keys)
             .groupBy(F.col("event_type").alias("feature"), "events_30d")
             .agg(F.count("*").alias("n_users"), F.count_if("churns").alias("a")).join(strata, "events_30d"))
    b, c = F.col("n_users") - F.col("a"), F.col("all_churns") - F.col("a")
    d = F.col("all") - F.col("n_users") - c
    return (users.groupBy("feature")
            .agg(F.sum("n_users").alias("users"), F.sum("a").alias("user_churns"),
                 safe_ratio(F.sum(F.col("a") * d / F.col("all")), F.sum(b * c / F.col("all"))).alias("odds_ratio"))
            .select("feature", "users", "user_churns", (observations - F.col("users")).alias("others"),
                    (churned - F.col("user_churns")).alias("other_churns"), "odds_ratio"))


def usage_drop_alerts(customers: DataFrame, activity: DataFrame, as_of: str, min_baseline: float = 5) -> DataFrame:
    """Months in which an open account had fewer than half the documents of its mean over the three months before.

    Silent months count as 0 and can raise an alert. An account is judged from the fourth month of its activity on, if the mean is at
    least ``min_baseline``, in months that end by ``as_of``. Each month's count is copied to the three months that it is compared with.
    """
    per_month = (activity.where("customer_id is not null and event_ts is not null")
                 .groupBy("customer_id", month_start(F.col("event_ts")).alias("active_month"))
                 .agg(F.count("*").alias("documents"), F.max("event_ts").alias("last_ts")))
    later = F.explode(F.array(*[F.lit(i) for i in range(4)])).alias("later")
    own = F.col("later") == 0
    ends = F.add_months("month", 1).cast("timestamp")
    first = per_month.groupBy("customer_id").agg(F.min("active_month").alias("first_month"))
    return (per_month.select("*", later)
            .groupBy("customer_id", F.add_months("active_month", F.col("later")).alias("month"))
            .agg(F.coalesce(F.sum(F.when(own, F.col("documents"))), F.lit(0)).alias("events"),
                 (F.sum(F.when(~own, F.col("documents"))) / 3).alias("baseline"), F.max("last_ts").alias("last_event_at"))
            .where((F.col("baseline") >= min_baseline) & (F.col("events") < F.col("baseline") / 2) & (ends <= F.lit(as_of).cast("timestamp")))
            .join(first, "customer_id").where(F.col("month") >= F.add_months("first_month", 3))
            .join(customers.select("customer_id", "churned_at"), "customer_id")
            .where(F.col("churned_at").isNull() | (F.col("churned_at") >= ends))
            .select("customer_id", "month", "events", "baseline", "last_event_at"))


def run_account_month_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Store the panel of all months and return the stored table."""
    s = Snapshot(spark, folder)
    panel = account_month_panel(s.customers, s.subscriptions, s.plans, s.invoices, s.tickets, normalize_activity(s.activity_lines))
    return store_months(panel, work_dir(spark, "account_months"))


def run_feature_churn_drivers(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return feature_churn_drivers(s.customers, normalize_activity(s.activity_lines))


def run_usage_drop_alerts(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return usage_drop_alerts(s.customers, normalize_activity(s.activity_lines), SNAPSHOT_AS_OF)
