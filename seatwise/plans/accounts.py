"""Account-level analyses: duplicate accounts, shared members, ticket load, health."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.calendar import month_start
from seatwise.functions.numeric import safe_ratio
from seatwise.functions.text import email_domain, folded_name
from seatwise.operators.components import connected_components
from seatwise.operators.ranges import MICROS_PER_DAY
from seatwise.plans import SNAPSHOT_AS_OF
from seatwise.plans.billing import customer_lifetime_value
from seatwise.plans.subscriptions import current_plan_per_customer
from seatwise.session import work_dir
from seatwise.sources.documents import normalize_activity
from seatwise.sources.tables import Snapshot


def _match_keys(customers: DataFrame, members: DataFrame) -> DataFrame:
    """Each account's duplicate-match keys: (folded company name, contact e-mail domain,
    team member e-mail), one row per member row, with all three parts known."""
    acc = (customers
           .select("customer_id", "company_name", folded_name(F.col("company_name")).alias("_name"),
                   email_domain(F.col("contact_email")).alias("domain"))
           .where(F.col("_name").isNotNull() & F.col("domain").isNotNull()))
    return acc.join(members.select("customer_id", "email").where(F.col("email").isNotNull()), "customer_id")


def duplicate_accounts(customers: DataFrame, members: DataFrame) -> DataFrame:
    """Pairs of accounts (lower id first) with the same company name ignoring case, the
    same contact e-mail domain and a shared team member e-mail.

    All three signals form one equi-join key, so each key block only pairs accounts that
    already agree on name and domain; one row per matching pair of member rows.
    """
    side = _match_keys(customers, members)
    a, b = side.alias("a"), side.alias("b")
    cond = ((F.col("a._name") == F.col("b._name")) & (F.col("a.domain") == F.col("b.domain"))
            & (F.col("a.email") == F.col("b.email")) & (F.col("a.customer_id") < F.col("b.customer_id")))
    return a.join(b, cond).select(
        F.col("a.customer_id").alias("customer_1"), F.col("b.customer_id").alias("customer_2"),
        F.col("a.company_name").alias("company_1"), F.col("b.company_name").alias("company_2"),
        F.col("a.domain").alias("domain_1"), F.col("b.domain").alias("domain_2"),
        F.col("a.email").alias("overlapping_member_email"))


def duplicate_account_groups(customers: DataFrame, members: DataFrame) -> DataFrame:
    """Accounts linked directly or through chains of duplicate pairs: each linked
    account with its group's least id and size.

    Accounts sharing one match key are all pairwise duplicates, so linking each of them
    to the key's least account gives the same groups with one edge per (account, key)
    instead of every pair; a key shared by very many accounts stays linear. The key's
    least account and account count come from a partial aggregate.
    """
    keys = ["_name", "domain", "email"]
    account_keys = _match_keys(customers, members).select("customer_id", *keys).distinct()
    hubs = (account_keys.groupBy(*keys)
            .agg(F.min("customer_id").alias("hub"), F.max("customer_id").alias("_last"))
            .where(F.col("hub") < F.col("_last")))
    edges = (account_keys.join(hubs, keys)
             .select(F.col("customer_id").alias("src"), F.col("hub").alias("dst")).distinct())
    comp = connected_components(edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return comp.join(sizes, "component").select(
        F.col("vertex").alias("customer_id"), F.col("component").alias("group_id"), "group_size")


def member_overlap_accounts(members: DataFrame) -> DataFrame:
    """Member e-mails (exact) found in two or more accounts."""
    return (members.where(F.col("email").isNotNull())
            .groupBy("email")
            .agg(F.count_distinct("customer_id").alias("accounts"), F.count(F.lit(1)).alias("members"),
                 F.min("customer_id").alias("first_account"))
            .where(F.col("accounts") >= 2))


def support_ticket_trend(tickets: DataFrame) -> DataFrame:
    """Tickets per (month, priority), distinct known senders and unknown-sender tickets."""
    return (tickets.groupBy(month_start(F.col("created_at")).alias("month"), "priority")
            .agg(F.count(F.lit(1)).alias("tickets"),
                 F.count_distinct("customer_id").alias("customers"),
                 F.count_if(F.col("customer_id").isNull()).alias("unknown_sender_tickets")))


def ticket_counts(customers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Every customer with its ticket count over all time (0 when none)."""
    per = tickets.where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n"))
    return (customers.select("customer_id", "churned_at").join(per, "customer_id", "left")
            .withColumn("n", F.coalesce("n", F.lit(0))))


def ticket_rate_vs_churn(customers: DataFrame, tickets: DataFrame) -> DataFrame:
    """Churn rate of accounts banded by lifetime ticket count: 0, 1-2, 3-5, 6+."""
    n = F.col("n")
    band = (F.when(n == 0, F.lit("0")).when(n <= 2, F.lit("1-2")).when(n <= 5, F.lit("3-5"))
            .otherwise(F.lit("6+")))
    return (ticket_counts(customers, tickets).groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("churned_at").isNotNull()).alias("churned_customers"))
            .withColumn("churn_rate", safe_ratio(F.col("churned_customers"), F.col("customers"))))


def account_survival_curve(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame, as_of: str) -> DataFrame:
    """Kaplan-Meier estimate of how many accounts last, by whole days since sign-up, per first plan tier.

    Accounts still open at ``as_of`` count as at risk for as long as they have lasted. Accounts are counted per tier and
    tenure first, so the running totals cover one row per day.
    """
    instant = F.lit(as_of).cast("timestamp")
    first = (subscriptions.groupBy("customer_id")
             .agg(F.min_by("plan_id", F.struct("created_at", "subscription_id")).alias("plan_id"))
             .join(plans.select("plan_id", F.col("plan_tier").alias("first_tier")), "plan_id", "left")
             .select("customer_id", "first_tier"))
    churned = F.coalesce(F.col("churned_at") < instant, F.lit(False))
    lasted = F.unix_micros(F.when(churned, F.col("churned_at")).otherwise(instant)) - F.unix_micros("created_at")
    accounts = (customers.where((F.col("created_at") < instant) & (F.col("churned_at").isNull() | (F.col("churned_at") >= F.col("created_at"))))
                .select("customer_id", churned.alias("churned"), F.floor(lasted / MICROS_PER_DAY).alias("tenure_days")))
    days = (accounts.join(first, "customer_id", "left").groupBy("first_tier", "tenure_days")
            .agg(F.count_if("churned").alias("churned"), F.count("*").alias("accounts")))
    tier = Window.partitionBy("first_tier")
    longer = tier.orderBy(F.desc("tenure_days"))
    return (days.withColumn("at_risk", F.sum("accounts").over(longer)).where("churned > 0")
            .withColumn("survival", F.product(1 - F.col("churned") / F.col("at_risk")).over(tier.orderBy("tenure_days")))
            .select("first_tier", "tenure_days", "churned", "at_risk", "survival"))


def merged_account_ids(customers: DataFrame, members: DataFrame) -> DataFrame:
    """Every ``customer_id`` with the ``account_id`` it is merged into: the least of its duplicates, or its own."""
    groups = duplicate_account_groups(customers, members).select("customer_id", "group_id")
    return (customers.select("customer_id").join(groups, "customer_id", "left")
            .select("customer_id", F.coalesce("group_id", "customer_id").alias("account_id")))


def moved_to_accounts(rows: DataFrame, account_ids: DataFrame) -> DataFrame:
    """``rows`` with ``customer_id`` replaced by its account; unknown and NULL ids stay."""
    moved = rows.join(account_ids, "customer_id", "left")
    return moved.withColumn("customer_id", F.coalesce("account_id", "customer_id")).select(rows.columns)


def merged_accounts(customers: DataFrame, account_ids: DataFrame, subscriptions: DataFrame, tickets: DataFrame,
                    members: DataFrame) -> DataFrame:
    """One row per surviving account with its merged accounts and what belongs to them.

    ``subscriptions``, ``tickets`` and ``members`` already name the surviving accounts.
    """
    everyone = F.count("churned_at") == F.count("*")
    accounts = (customers.join(account_ids, "customer_id").groupBy("account_id")
                .agg(F.count("*").alias("merged_accounts"), F.min("created_at").alias("created_at"),
                     F.when(everyone, F.max("churned_at")).alias("churned_at")))
    named = customers.select(F.col("customer_id").alias("account_id"), "company_name", "contact_email")

    def counted(rows: DataFrame, name: str, count: Column) -> DataFrame:
        return rows.groupBy(F.col("customer_id").alias("account_id")).agg(count.alias(name))

    out = accounts.join(named, "account_id")
    for part in (counted(subscriptions, "subscriptions", F.count("*")), counted(tickets, "tickets", F.count("*")),
                 counted(members, "members", F.count_distinct("email"))):
        out = out.join(part, "account_id", "left")
    return out.select("account_id", "company_name", "contact_email", "merged_accounts", "created_at", "churned_at",
                      *[F.coalesce(c, F.lit(0)).alias(c) for c in ("subscriptions", "tickets", "members")])


def activity_after_churn(customers: DataFrame, activity: DataFrame, slices: int = 32) -> DataFrame:
    """Churned accounts with product activity after their recorded churn time.

    ``activity`` is the normalized activity (one row per document). Documents meet their account in ``slices``
    parts dealt by event time, so a busy account is spread over tasks and counted in part before the last shuffle."""
    churned = (customers.where(F.col("churned_at").isNotNull())
               .select("customer_id", "churned_at", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice")))
    docs = (activity.where(F.col("event_ts").isNotNull())
            .select("customer_id", "event_ts", F.pmod(F.hash("event_ts"), F.lit(slices)).alias("slice")))
    return (docs.join(churned, ["customer_id", "slice"])
            .where(F.col("event_ts") > F.col("churned_at"))
            .groupBy("customer_id", "churned_at")
            .agg(F.count(F.lit(1)).alias("documents"), F.min("event_ts").alias("first_after"),
                 F.max("event_ts").alias("last_after"))
            .select("customer_id", "churned_at", "documents", "first_after", "last_after"))


def customer_health(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame, invoices: DataFrame,
                    tickets: DataFrame, activity: DataFrame, as_of: str) -> DataFrame:
    """One row per account: current tier, lifetime value, tickets in the 90 days and
    activity documents in the 30 days before ``as_of``, and churn status.

    Every input is reduced to one row per customer before the joins, so the joins are
    between customer-sized tables."""
    t = F.lit(as_of).cast("timestamp")
    tier = current_plan_per_customer(subscriptions, plans).select(
        "customer_id", F.col("plan_tier").alias("current_plan_tier"))
    ltv = customer_lifetime_value(invoices, subscriptions).select("customer_id", "lifetime_value")
    recent_tickets = (tickets.where((F.col("created_at") >= t - F.make_dt_interval(F.lit(90)))
                                    & (F.col("created_at") < t))
                      .groupBy("customer_id").agg(F.count(F.lit(1)).alias("tickets_90d")))
    recent_events = (activity.where((F.col("event_ts") >= t - F.make_dt_interval(F.lit(30)))
                                    & (F.col("event_ts") < t))
                     .groupBy("customer_id").agg(F.count(F.lit(1)).alias("events_30d")))
    return (customers.select("customer_id", "company_name", "churned_at")
            .join(tier, "customer_id", "left")
            .join(ltv, "customer_id", "left")
            .join(recent_tickets, "customer_id", "left")
            .join(recent_events, "customer_id", "left")
            .select("customer_id", "company_name", "current_plan_tier", "lifetime_value",
                    F.coalesce("tickets_90d", F.lit(0)).cast("long").alias("tickets_90d"),
                    F.coalesce("events_30d", F.lit(0)).cast("long").alias("events_30d"),
                    F.col("churned_at").isNotNull().alias("churned")))


# --- snapshot runners -----------------------------------------------------------------

def run_duplicate_accounts(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return duplicate_accounts(s.customers, s.members)


def run_duplicate_account_groups(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return duplicate_account_groups(s.customers, s.members)


def run_member_overlap_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return member_overlap_accounts(Snapshot(spark, folder).members)


def run_support_ticket_trend(spark: SparkSession, folder: str) -> DataFrame:
    return support_ticket_trend(Snapshot(spark, folder).tickets)


def run_ticket_rate_vs_churn(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return ticket_rate_vs_churn(s.customers, s.tickets)


def run_account_survival_curve(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return account_survival_curve(s.customers, s.subscriptions, s.plans, SNAPSHOT_AS_OF)


def run_activity_after_churn(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return activity_after_churn(s.customers, normalize_activity(s.activity_lines))


def run_customer_health_table(spark: SparkSession, folder: str) -> DataFrame:
    """Build the health table, one row per customer_id, store it and return the stored table."""
    s = Snapshot(spark, folder)
    health = customer_health(s.customers, s.subscriptions, s.plans, s.invoices, s.tickets,
                             normalize_activity(s.activity_lines), SNAPSHOT_AS_OF)
    path = work_dir(spark, "customer_health")
    health.write.parquet(path)
    return spark.read.parquet(path)
