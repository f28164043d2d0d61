"""Recurring revenue at month starts, rebuilt from subscription and seat histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.calendar import utc_date
from seatwise.functions.numeric import round_ratio_half_away, unscaled
from seatwise.plans import SNAPSHOT_AS_OF
from seatwise.schemas import MONEY_SUM
from seatwise.sources.tables import Snapshot


def _next_month_start(date):
    """The first month start on or after a date."""
    start = F.trunc(date, "month")
    return F.when(start == date, start).otherwise(F.add_months(start, 1))


def monthly_revenue(subscriptions: DataFrame, plans: DataFrame, seat_changes: DataFrame, last_month: str) -> DataFrame:
    """``revenue`` and ``seats`` of each customer at every month start up to ``last_month`` at which it holds a priced plan.

    A subscription's seats are those of its latest change up to that day, and 1 if there is none, it is unknown or below 1.
    Only the last change before each month start counts, so the seats are carried over one row per month.
    """
    priced = subscriptions.join(plans.where("monthly_price_usd > 0").select("plan_id", "monthly_price_usd"), "plan_id")
    last = F.lit(last_month).cast("date")
    begin = _next_month_start(F.col("start_date"))
    end = F.least(F.trunc(F.date_sub("end_date", 1), "month"), last)  # least skips NULL
    held = (priced.where(begin <= end)
            .select("subscription_id", "customer_id", "monthly_price_usd", F.explode(F.sequence(begin, end, F.expr("interval 1 month"))).alias("month")))
    seats = (seat_changes.groupBy("subscription_id", _next_month_start(utc_date(F.col("changed_at"))).alias("month"))
             .agg(F.max_by(F.struct("seats"), F.struct("changed_at", "change_id")).alias("change")))
    known = held.join(seats, ["subscription_id", "month"], "full")
    so_far = Window.partitionBy("subscription_id").orderBy("month")
    now = F.greatest(F.coalesce(F.last("change", ignorenulls=True).over(so_far)["seats"], F.lit(1)), F.lit(1))
    return (known.withColumn("now", now).where("customer_id is not null").groupBy("customer_id", "month")
            .agg(F.sum(F.col("monthly_price_usd") * F.col("now").cast("decimal(10,0)")).cast(MONEY_SUM).alias("revenue"), F.sum("now").alias("seats")))


def monthly_revenue_bridge(subscriptions: DataFrame, plans: DataFrame, seat_changes: DataFrame, last_month: str) -> DataFrame:
    """Recurring revenue at each month start against the month before, split into gained and lost customers, seats and price.

    For a customer of both months the volume change is the earlier revenue per seat times the seats gained, rounded to
    cents half away from zero; the price change is the rest.
    """
    state = monthly_revenue(subscriptions, plans, seat_changes, last_month).checkpoint()
    before = state.select("customer_id", F.add_months("month", 1).alias("month"), F.col("revenue").alias("r0"), F.col("seats").alias("s0"))
    zero = F.lit(0).cast(MONEY_SUM)
    both = (state.join(before.where(F.col("month") <= F.lit(last_month).cast("date")), ["customer_id", "month"], "full")
            .select("month", F.coalesce("revenue", zero).alias("r"), F.coalesce("seats", F.lit(0)).alias("s"),
                    F.coalesce("r0", zero).alias("r0"), F.coalesce("s0", F.lit(0)).alias("s0")))
    cents = round_ratio_half_away((F.col("s") - F.col("s0")) * unscaled(F.col("r0"), 2), F.col("s0"), 0)
    stays = (F.col("r") > 0) & (F.col("r0") > 0)
    volume = F.when(stays, (cents.cast("decimal(20,0)") / 100).cast(MONEY_SUM)).otherwise(zero)
    split = both.withColumn("volume", volume)
    sums = {"opening": F.col("r0"), "gained": F.when(F.col("r0") == 0, F.col("r")), "lost": F.when(F.col("r") == 0, F.col("r0")),
            "volume_change": F.col("volume"), "price_change": F.when(stays, F.col("r") - F.col("r0") - F.col("volume")), "closing": F.col("r")}
    found = split.groupBy("month").agg(*[F.sum(v).alias(n) for n, v in sums.items()])
    calendar = (state.agg(F.min("month").alias("first")).where("first is not null")
                .select(F.explode(F.sequence("first", F.lit(last_month).cast("date"), F.expr("interval 1 month"))).alias("month")))
    return calendar.join(found, "month", "left").select("month", *[F.coalesce(n, F.lit(0)).cast(MONEY_SUM).alias(n) for n in sums])


def run_monthly_revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return monthly_revenue_bridge(s.subscriptions, s.plans, s.seat_changes, SNAPSHOT_AS_OF[:10])
