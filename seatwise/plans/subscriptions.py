"""Plan, subscription-history and churn-calendar analyses."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.calendar import month_start
from seatwise.functions.numeric import round_ratio_half_away, safe_ratio
from seatwise.operators.history import previous_rows
from seatwise.operators.ranges import MICROS_PER_DAY, trailing_counts
from seatwise.plans import SNAPSHOT_AS_OF
from seatwise.session import work_dir
from seatwise.sources.changes import append_changes, latest_rows
from seatwise.sources.sinks import write_counted
from seatwise.sources.tables import Snapshot

log = logging.getLogger(__name__)


def _instant(as_of: str):
    return F.lit(as_of).cast("timestamp")


def customer_subscriptions(customers: DataFrame, subscriptions: DataFrame) -> DataFrame:
    """Accounts joined to their subscriptions, values as stored (the churn study's load)."""
    return (customers.select("customer_id", "company_name", "contact_email")
            .join(subscriptions.select("customer_id", "plan_id", "status", "start_date", "end_date"),
                  "customer_id"))


def current_plan_per_customer(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Each customer's latest subscription (greatest created_at, then subscription_id)
    with its plan, and the customer's number of subscriptions. One partial aggregate per
    customer; the plan lookup joins the 12-row price list after the aggregate."""
    latest = F.max_by(F.struct("subscription_id", "plan_id", "status", "created_at"),
                      F.struct("created_at", "subscription_id"))
    per_customer = (subscriptions.groupBy("customer_id")
                    .agg(latest.alias("s"), F.count(F.lit(1)).alias("subscriptions")))
    return (per_customer
            .select("customer_id", F.col("s.subscription_id").alias("subscription_id"),
                    F.col("s.plan_id").alias("plan_id"), F.col("s.status").alias("status"),
                    F.col("s.created_at").alias("started_at"), "subscriptions")
            .join(plans.select("plan_id", "plan_name", "plan_tier"), "plan_id", "left")
            .select("customer_id", "subscription_id", "plan_id", "plan_name", "plan_tier", "status",
                    "started_at", "subscriptions"))


def plan_kpis(subscriptions: DataFrame, plans: DataFrame, tickets: DataFrame, as_of: str,
              months: int = 6) -> DataFrame:
    """Per plan name: distinct active customers, mean list price over
    (active subscription, recent ticket) pairs, and paired tickets per active customer.

    The pairs are never built: tickets are counted per customer first, and a
    subscription row with n recent tickets stands for max(1, n) pairs. Plans sharing a
    name form one row; a customer with two active subscriptions counts each ticket twice.
    """
    cutoff = _instant(as_of) - F.make_ym_interval(F.lit(0), F.lit(months))
    recent = (tickets.where(F.col("customer_id").isNotNull() & (F.col("created_at") >= cutoff))
              .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n")))
    active = subscriptions.where(F.col("status") == "active").select("customer_id", "plan_id")
    rows = (active.join(plans.select("plan_id", "plan_name", "monthly_price_usd"), "plan_id")
            .join(recent, "customer_id", "left")
            .withColumn("n", F.coalesce("n", F.lit(0)))
            .withColumn("pairs", F.greatest(F.lit(1), F.col("n"))))
    price = F.col("monthly_price_usd")
    agg = rows.groupBy("plan_name").agg(
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum(price * F.col("pairs")).alias("_price_sum"),
        F.sum(F.when(price.isNotNull(), F.col("pairs"))).alias("_price_n"),
        F.sum("n").alias("_ticket_pairs"))
    return agg.select(
        "plan_name", "active_customers",
        safe_ratio(F.col("_price_sum"), F.col("_price_n")).alias("avg_monthly_revenue"),
        safe_ratio(F.col("_ticket_pairs"), F.col("active_customers")).alias("tickets_per_customer"))


def previous_subscription(subscriptions: DataFrame) -> DataFrame:
    """Every subscription with the customer's subscription(s) at the latest strictly
    earlier creation time, and the whole days between them."""
    s = subscriptions.select("subscription_id", "customer_id", "plan_id", "created_at")
    pairs = previous_rows(s, "customer_id", "created_at")
    gap = F.floor((F.unix_micros("created_at") - F.unix_micros("previous_created_at")) / F.lit(MICROS_PER_DAY))
    return pairs.select("subscription_id", "customer_id", "created_at", "previous_subscription_id",
                        "previous_plan_id", "previous_created_at", gap.cast("long").alias("gap_days"))


def plan_change_history(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Every (predecessor, subscription) pair classified by list price as upgrade,
    downgrade, lateral or unknown, and whether the tier changed."""
    s = subscriptions.select("subscription_id", "customer_id", "plan_id", "created_at")
    pairs = previous_rows(s, "customer_id", "created_at")
    p = plans.select("plan_id", "plan_tier", "monthly_price_usd")
    prev = p.select(F.col("plan_id").alias("_pp"), F.col("plan_tier").alias("_ptier"),
                    F.col("monthly_price_usd").alias("_pprice"))
    cur = p.select(F.col("plan_id").alias("_cp"), F.col("plan_tier").alias("_ctier"),
                   F.col("monthly_price_usd").alias("_cprice"))
    j = (pairs.join(prev, F.col("previous_plan_id") == F.col("_pp"), "left")
         .join(cur, F.col("plan_id") == F.col("_cp"), "left"))
    both = F.col("_pp").isNotNull() & F.col("_cp").isNotNull()
    change = (F.when(~both | F.col("_pprice").isNull() | F.col("_cprice").isNull(), F.lit("unknown"))
              .when(F.col("_cprice") > F.col("_pprice"), F.lit("upgrade"))
              .when(F.col("_cprice") < F.col("_pprice"), F.lit("downgrade"))
              .otherwise(F.lit("lateral")))
    return j.select("customer_id", "subscription_id", "previous_subscription_id",
                    F.col("created_at").alias("changed_at"), "previous_plan_id", "plan_id",
                    change.alias("change"),
                    F.when(both, F.col("_ptier") != F.col("_ctier")).alias("tier_changed"))


def tickets_before_plan_change(subscriptions: DataFrame, tickets: DataFrame,
                               lookback_days: int = 30) -> DataFrame:
    """Per subscription: the customer's tickets from created_at - lookback to created_at
    (both included) and how many of them are urgent."""
    points = subscriptions.select("subscription_id", "customer_id", "created_at")
    counts = trailing_counts(points, ["subscription_id", "customer_id", "created_at"], "customer_id",
                             "created_at", tickets, "customer_id", "created_at",
                             lookback_days * MICROS_PER_DAY,
                             {"tickets_before": F.lit(True),
                              "urgent_tickets": F.col("priority") == "urgent"})
    return counts.select("subscription_id", "customer_id", "created_at",
                         F.col("tickets_before").cast("long"), F.col("urgent_tickets").cast("long"))


def downgrades_after_tickets(subscriptions: DataFrame, plans: DataFrame, tickets: DataFrame, as_of: str,
                             days: int = 90, lookback_days: int = 30, more_than: int = 3) -> DataFrame:
    """Recent moves to a strictly cheaper plan preceded by more than ``more_than``
    tickets in the ``lookback_days`` up to the change.

    A recent subscription (created in the last ``days``) is compared with each
    predecessor at the latest strictly earlier time; counts of all downgrades between
    the same pair of plan names add up, so a ticket can count twice. Only customers with a
    recent subscription, and tickets young enough to precede one, are sorted.
    """
    s = subscriptions.select("subscription_id", "customer_id", "plan_id", "created_at")
    cutoff = _instant(as_of) - F.make_dt_interval(F.lit(days))
    movers = s.where(F.col("created_at") >= cutoff).select("customer_id").distinct()
    pairs = previous_rows(s.join(movers, "customer_id", "left_semi"), "customer_id", "created_at")
    tickets = tickets.where(F.col("created_at") >= cutoff - F.make_dt_interval(F.lit(lookback_days)))
    recent = pairs.where(F.col("created_at") >= cutoff)
    cur = plans.select(F.col("plan_id").alias("_cp"), F.col("plan_name").alias("current_plan"),
                       F.col("monthly_price_usd").alias("_cprice"))
    prev = plans.select(F.col("plan_id").alias("_pp"), F.col("plan_name").alias("previous_plan"),
                        F.col("monthly_price_usd").alias("_pprice"))
    downgrades = (recent.join(cur, F.col("plan_id") == F.col("_cp"))
                  .join(prev, F.col("previous_plan_id") == F.col("_pp"))
                  .where(F.col("_cprice") < F.col("_pprice"))
                  .select("subscription_id", "previous_subscription_id", "customer_id", "created_at",
                          "previous_plan", "current_plan"))
    counted = trailing_counts(downgrades, downgrades.columns, "customer_id", "created_at",
                              tickets, "customer_id", "created_at", lookback_days * MICROS_PER_DAY,
                              {"n": F.lit(True)})
    return (counted.groupBy("customer_id", "previous_plan", "current_plan")
            .agg(F.sum("n").cast("long").alias("tickets_before_downgrade"))
            .where(F.col("tickets_before_downgrade") > more_than))


def growth_churn_alerts(subscriptions: DataFrame, plans: DataFrame, customers: DataFrame,
                        rows: int = 3, factor: int = 2) -> DataFrame:
    """Monthly new subscriptions per tier, growth against the tier's previous row, the
    company-wide churn count repeated on each tier's row, its trailing mean over this
    and up to ``rows - 1`` earlier rows (ordered by month and tier), and a spike flag.

    Both windows run over the month-by-tier table, whose size is bounded by the
    calendar, not by the data.
    """
    monthly = (subscriptions.join(plans.select("plan_id", "plan_tier"), "plan_id")
               .groupBy(month_start(F.col("created_at")).alias("month"), "plan_tier")
               .agg(F.count(F.lit(1)).alias("new_subscriptions")))
    churn = (customers.where(F.col("churned_at").isNotNull())
             .groupBy(month_start(F.col("churned_at")).alias("month"))
             .agg(F.count(F.lit(1)).alias("churned_customers")))
    combined = (monthly.join(churn, "month", "left")
                .withColumn("churned_customers", F.coalesce("churned_customers", F.lit(0)).cast("long")))
    by_tier = Window.partitionBy("plan_tier").orderBy("month")
    trailing = Window.orderBy("month", "plan_tier").rowsBetween(-(rows - 1), 0)
    prev = F.lag("new_subscriptions").over(by_tier)
    out = (combined
           .withColumn("previous_month_subscriptions", prev)
           .withColumn("_sum", F.sum("churned_customers").over(trailing))
           .withColumn("_n", F.count(F.lit(1)).over(trailing)))
    growth = round_ratio_half_away((F.col("new_subscriptions") - F.col("previous_month_subscriptions")) * 100,
                                   F.col("previous_month_subscriptions"), 2)
    flag = F.when(F.col("churned_customers") * F.col("_n") > factor * F.col("_sum"), F.lit("High Churn Alert")) \
        .otherwise(F.lit("Normal"))
    return out.select("month", "plan_tier", "new_subscriptions", "previous_month_subscriptions",
                      growth.alias("mom_growth_percent"), "churned_customers",
                      (F.col("_sum") / F.col("_n")).alias("rolling_3_month_churn"),
                      flag.alias("churn_flag"))


def tier_churn_rate_monthly(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Monthly churn rate per tier: customers churning in the month on the tier of
    their latest subscription(s) at churn time, over the customers holding a
    subscription on that tier at the month's first day.

    The base is counted only for the (month, tier) cells that have churn: each
    subscription is expanded into the month starts it covers up to the last churn
    month, then matched to those few cells.
    """
    tiers = plans.select("plan_id", "plan_tier")
    churned = customers.where(F.col("churned_at").isNotNull()).select("customer_id", "churned_at")
    subs = subscriptions.select("customer_id", "plan_id", "created_at")
    before = (churned.join(subs, "customer_id")
              .where(F.col("created_at") <= F.col("churned_at")))
    # The latest time per churned customer is a partial aggregate (no per-customer
    # window), then an equi-join picks the subscription(s) at that time.
    latest = before.groupBy("customer_id").agg(F.max("created_at").alias("created_at"))
    held = (before.join(latest, ["customer_id", "created_at"])
            .join(tiers, "plan_id", "left")
            .select("customer_id", "churned_at", "plan_tier"))
    # Customers without a subscription at or before churn count under a NULL tier.
    orphans = (churned.join(latest.select("customer_id"), "customer_id", "left_anti")
               .withColumn("plan_tier", F.lit(None).cast("string")))
    churn_rows = held.unionByName(orphans.select("customer_id", "churned_at", "plan_tier"))
    cells = (churn_rows.groupBy(month_start(F.col("churned_at")).alias("month"), "plan_tier")
             .agg(F.count_distinct("customer_id").alias("churned_customers")))
    last_month = cells.agg(F.max("month")).scalar()
    step = F.make_ym_interval(F.lit(0), F.lit(1))
    first_month = F.trunc(F.date_add(F.col("start_date"), -1), "month") + step
    spans = (subscriptions.select("customer_id", "plan_id", "start_date", "end_date")
             .join(tiers, "plan_id")
             .withColumn("_first", first_month)
             .withColumn("_last", F.least(F.trunc(F.date_add("end_date", -1), "month"), last_month))
             .where(F.col("_first") <= F.col("_last"))
             .select("customer_id", "plan_tier", F.explode(F.sequence("_first", "_last", step)).alias("month")))
    needed = cells.where(F.col("plan_tier").isNotNull()).select("month", "plan_tier")
    base = (spans.join(needed, ["month", "plan_tier"], "left_semi")
            .groupBy("month", "plan_tier").agg(F.count_distinct("customer_id").alias("customers_at_start")))
    return (cells.join(base, ["month", "plan_tier"], "left")
            .withColumn("customers_at_start", F.coalesce("customers_at_start", F.lit(0)).cast("long"))
            .select("month", "plan_tier", F.col("churned_customers").cast("long"), "customers_at_start",
                    F.when(F.col("customers_at_start") > 0,
                           F.col("churned_customers") / F.col("customers_at_start")).alias("churn_rate")))


def active_customers_by_tier_monthly(subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Customers holding a subscription on each plan tier at the first day of each month.

    A subscription covers month start m when start_date <= m and its end_date is NULL
    or later than m (the base of the monthly churn rate). Months run up to the month of
    the latest start_date. Each subscription expands into the month starts it covers, a
    row count that grows with the data, never with pairs of subscriptions; one row per
    (month, tier) with at least one customer.
    """
    step = F.make_ym_interval(F.lit(0), F.lit(1))
    last_month = subscriptions.agg(F.trunc(F.max("start_date"), "month")).scalar()
    first_month = F.trunc(F.date_add(F.col("start_date"), -1), "month") + step
    spans = (subscriptions.select("customer_id", "plan_id", "start_date", "end_date")
             .join(plans.select("plan_id", "plan_tier"), "plan_id")
             .withColumn("_first", first_month)
             .withColumn("_last", F.least(F.trunc(F.date_add("end_date", -1), "month"), last_month))
             .where(F.col("_first") <= F.col("_last"))
             .select("customer_id", "plan_tier", F.explode(F.sequence("_first", "_last", step)).alias("month")))
    return (spans.groupBy("month", "plan_tier")
            .agg(F.count_distinct("customer_id").alias("active_customers")))


def tier_churn_rate_rolling(customers: DataFrame, subscriptions: DataFrame, plans: DataFrame,
                            months: int = 3) -> DataFrame:
    """Churn rate per plan tier pooled over a trailing window of calendar months.

    For each (month, tier) with customers at the month start: churned customers of the
    month on that tier (as in :func:`tier_churn_rate_monthly`), and over this month and
    the ``months - 1`` calendar months before it, the churned customers and the
    customers at each month start summed; the rolling rate is their ratio. The window
    is a RANGE over a month index, so months without customers are skipped, not
    counted, and it runs over the few rows of one tier.
    """
    base = active_customers_by_tier_monthly(subscriptions, plans).withColumnRenamed(
        "active_customers", "customers_at_start")
    churned = (tier_churn_rate_monthly(customers, subscriptions, plans)
               .where(F.col("plan_tier").isNotNull()).select("month", "plan_tier", "churned_customers"))
    rows = (base.join(churned, ["month", "plan_tier"], "left")
            .withColumn("churned_customers", F.coalesce("churned_customers", F.lit(0)).cast("long"))
            .withColumn("_mi", F.year("month") * 12 + F.month("month")))
    w = Window.partitionBy("plan_tier").orderBy("_mi").rangeBetween(-(months - 1), 0)
    return (rows.withColumn("churned_window", F.sum("churned_customers").over(w))
            .withColumn("customers_window", F.sum("customers_at_start").over(w))
            .select("month", "plan_tier", "churned_customers", "customers_at_start", "churned_window",
                    "customers_window",
                    safe_ratio(F.col("churned_window"), F.col("customers_window")).alias("rolling_churn_rate")))


# --- snapshot runners -----------------------------------------------------------------

def run_customer_subscriptions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the loaded rows, log their count and return the stored table."""
    s, path = Snapshot(spark, folder), work_dir(spark, "customer_subscriptions")
    log.info("%d rows loaded", write_counted(customer_subscriptions(s.customers, s.subscriptions), path, "loaded_rows"))
    return spark.read.parquet(path)


def upsert_current_plans(spark: SparkSession, subscriptions: DataFrame, plans: DataFrame, path: str) -> DataFrame:
    """Take in a batch of subscriptions and return the current plan of every customer seen so far.

    Subscriptions are kept by id under ``path``, and the customers of the batch are recomputed
    from all of theirs, so batches may arrive late, in part, in any order or twice.
    """
    append_changes(subscriptions, f"{path}/subscriptions")
    history = latest_rows(spark, f"{path}/subscriptions", ["subscription_id"])
    touched = history.join(subscriptions.select("customer_id").distinct(), "customer_id", "left_semi")
    append_changes(current_plan_per_customer(touched, plans), f"{path}/current")
    return latest_rows(spark, f"{path}/current", ["customer_id"])


def run_current_plan_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return upsert_current_plans(spark, s.subscriptions, s.plans, work_dir(spark, "current_plan_per_customer"))


def run_plan_kpis(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return plan_kpis(s.subscriptions, s.plans, s.tickets, SNAPSHOT_AS_OF)


def run_previous_subscription(spark: SparkSession, folder: str) -> DataFrame:
    return previous_subscription(Snapshot(spark, folder).subscriptions)


def run_plan_change_history(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return plan_change_history(s.subscriptions, s.plans)


def run_tickets_before_plan_change(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return tickets_before_plan_change(s.subscriptions, s.tickets)


def run_downgrades_after_tickets(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return downgrades_after_tickets(s.subscriptions, s.plans, s.tickets, SNAPSHOT_AS_OF)


def run_growth_churn_alerts(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return growth_churn_alerts(s.subscriptions, s.plans, s.customers)


def run_tier_churn_rate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return tier_churn_rate_monthly(s.customers, s.subscriptions, s.plans)


def run_active_customers_by_tier_monthly(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return active_customers_by_tier_monthly(s.subscriptions, s.plans)


def run_tier_churn_rate_rolling(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return tier_churn_rate_rolling(s.customers, s.subscriptions, s.plans)
