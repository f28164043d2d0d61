"""Payment analyses: when invoices are paid and what is still owed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seatwise.operators.ranges import MICROS_PER_DAY
from seatwise.plans import SNAPSHOT_AS_OF
from seatwise.plans.billing import distinct_invoices
from seatwise.schemas import MONEY_SUM
from seatwise.sources.tables import Snapshot


def paid_invoices(attempts: DataFrame) -> DataFrame:
    """``paid_at`` of each invoice with a succeeded attempt: its first one."""
    return attempts.where("outcome = 'succeeded'").groupBy("invoice_id").agg(F.min("attempted_at").alias("paid_at"))


def invoice_payment_delay(invoices: DataFrame, subscriptions: DataFrame, plans: DataFrame, attempts: DataFrame) -> DataFrame:
    """Every invoice with the days from issue to its first succeeded attempt, the failed attempts before that one (all, if it is
    unpaid), and the mean delay of its plan tier.

    Unknown subscriptions and plans give a NULL tier, a group of its own. The mean is taken from exact totals.
    """
    paid = paid_invoices(attempts)
    failed = (attempts.where("outcome = 'failed'").select("invoice_id", "attempt_id", "attempted_at").distinct()
              .join(paid, "invoice_id", "left").where("paid_at is null or attempted_at < paid_at")
              .groupBy("invoice_id").agg(F.count("*").alias("failed_attempts")))
    tiers = subscriptions.select("subscription_id", "plan_id").join(plans.select("plan_id", "plan_tier"), "plan_id")
    delay = F.unix_micros("paid_at") - F.unix_micros("issued_at")
    rows = (distinct_invoices(invoices).select("invoice_id", "subscription_id", "issued_at")
            .join(tiers.select("subscription_id", "plan_tier"), "subscription_id", "left")
            .join(paid, "invoice_id", "left").join(failed, "invoice_id", "left").withColumn("delay", delay))
    means = (rows.groupBy(F.col("plan_tier").alias("tier"))
             .agg((F.sum(F.col("delay").cast("decimal(20,0)")).cast("double") / F.count("delay") / MICROS_PER_DAY).alias("tier_avg_delay_days")))
    return (rows.join(F.broadcast(means), F.col("plan_tier").eqNullSafe(F.col("tier")))  # one row per tier
            .select("invoice_id", "plan_tier", "issued_at", "paid_at", (F.col("delay") / MICROS_PER_DAY).alias("delay_days"),
                    F.coalesce("failed_attempts", F.lit(0)).alias("failed_attempts"), "tier_avg_delay_days"))


def receivables_aging(invoices: DataFrame, subscriptions: DataFrame, attempts: DataFrame, as_of: str) -> DataFrame:
    """What each customer owes at ``as_of`` by age of the invoice, with the failed attempts to collect it.

    An issued invoice above zero that is not void is owed until its first succeeded attempt; without one, while its status is
    open. Invoices of unknown subscriptions form one row with a NULL customer.
    """
    instant = F.lit(as_of).cast("timestamp")
    failed = (attempts.where((F.col("outcome") == "failed") & (F.col("attempted_at") < instant)).select("invoice_id", "attempt_id").distinct()
              .groupBy("invoice_id").agg(F.count("*").alias("failed")))
    owed = (distinct_invoices(invoices).where((F.col("issued_at") < instant) & (F.col("total_usd") > 0) & (F.col("status") != "void"))
            .join(paid_invoices(attempts), "invoice_id", "left")
            .where((F.col("paid_at") >= instant) | (F.col("paid_at").isNull() & (F.col("status") == "open")))
            .join(failed, "invoice_id", "left")
            .join(subscriptions.select("subscription_id", "customer_id"), "subscription_id", "left"))
    days = (F.unix_micros(instant) - F.unix_micros("issued_at")) / MICROS_PER_DAY

    def due(name, condition=F.lit(True)):
        return F.coalesce(F.sum(F.when(condition, F.col("total_usd"))), F.lit(0)).cast(MONEY_SUM).alias(name)

    return owed.groupBy("customer_id").agg(
        F.count("*").alias("invoices"), due("due_0_30", days <= 30), due("due_31_60", (days > 30) & (days <= 60)),
        due("due_61_90", (days > 60) & (days <= 90)), due("due_over_90", days > 90), due("total_due"),
        F.min("issued_at").alias("oldest_issued_at"), F.coalesce(F.sum("failed"), F.lit(0)).alias("failed_attempts"))


def run_invoice_payment_delay(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return invoice_payment_delay(s.invoices, s.subscriptions, s.plans, s.payment_attempts)


def run_receivables_aging(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return receivables_aging(s.invoices, s.subscriptions, s.payment_attempts, SNAPSHOT_AS_OF)
