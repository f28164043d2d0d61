"""The churn study: clean product events, merge them with accounts and subscriptions,
test feature use against churn, and cut customers into engagement bands.

The merged table has one row per (subscription, clean event of its customer). It is
built only when it is the output. The test, the segments and the dashboard panels are
computed from per-customer totals instead, which give the same numbers without the
fan-out: a customer with s subscriptions (e of them ended) and n clean events has
s * max(1, n) merged rows, e * max(1, n) of them churned.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from seatwise.functions.calendar import month_start, utc_date
from seatwise.functions.numeric import safe_ratio
from seatwise.functions.stats import yates_chi_square
from seatwise.operators.ranking import equal_frequency_bucket, ordinal_positions
from seatwise.plans.subscriptions import current_plan_per_customer
from seatwise.session import checkpoint_root, work_dir
from seatwise.sources.documents import parse_product_events
from seatwise.sources.sinks import write_counted, write_csv
from seatwise.sources.tables import Snapshot

log = logging.getLogger(__name__)

FEATURE_X = "feature_x_used"
MAX_SESSION_SECONDS = 86_400
SEGMENT_LABELS = ("Low Engagement", "Medium Engagement", "High Engagement")
CLEAN_COLUMNS = ["user_id", "customer_id", "event_type", "timestamp", "session_duration"]


def clean_events(lines: DataFrame, max_duration: int = MAX_SESSION_SECONDS,
                 loaded: Observation | None = None, kept: Observation | None = None) -> DataFrame:
    """Conform, fill, parse, de-duplicate and filter the raw product event export.

    Fields absent from a document are NULL and a missing duration is 0.0; timestamps
    follow the document rules; rows equal in all five values (NULLs equal) collapse,
    so a resend under a new _id, or a copy with 0 against NULL duration, counts once;
    durations of ``max_duration`` seconds or more are dropped, negative ones kept.

    The optional observations record the lines loaded (``rows``) and the clean rows
    (``rows``) while the result is computed, without an extra scan.
    """
    if loaded is not None:
        lines = lines.observe(loaded, F.count(F.lit(1)).alias("rows"))
    typed = parse_product_events(lines).withColumn(
        "session_duration", F.coalesce(F.col("session_duration"), F.lit(0.0)))
    clean = typed.dropDuplicates(CLEAN_COLUMNS).where(F.col("session_duration") < max_duration)
    if kept is not None:
        clean = clean.observe(kept, F.count(F.lit(1)).alias("rows"))
    return clean


def _feature_customers(events: DataFrame, feature: str) -> DataFrame:
    return (events.where(F.col("event_type") == feature).select("customer_id").distinct()
            .withColumn("used_feature_x", F.lit(True)))


def customer_event_table(customers: DataFrame, subscriptions: DataFrame, events: DataFrame,
                         feature: str = FEATURE_X) -> DataFrame:
    """One row per (subscription, clean event of its customer), or one row with NULL
    event columns when the customer has no clean event.

    ``churned``: the subscription has an end date. ``used_feature_x``: the customer
    has a clean ``feature`` event. One per-customer aggregate of the events gives both
    the flag and whether the customer has events; it is attached to the subscription
    side before the fan-out, which is an inner join (adaptive execution can split it on
    a hot account) plus the subscriptions of customers without events. Both branches
    read the same cleaned-event exchange, so the export is parsed once.
    """
    ev = events.where(F.col("customer_id").isNotNull()).select(
        "customer_id", "user_id", "event_type", "timestamp", "session_duration")
    per_customer = ev.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_events"),
        F.count_if(F.col("event_type") == feature).alias("_feature_events"))
    subs = (customers.select("customer_id", "company_name", "contact_email")
            .join(subscriptions.select("customer_id", "plan_id", "status", "start_date", "end_date"), "customer_id")
            .join(per_customer, "customer_id", "left")
            .withColumn("used_feature_x", F.coalesce(F.col("_feature_events") > 0, F.lit(False)))
            .withColumn("churned", F.col("end_date").isNotNull()))
    matched = subs.where(F.col("_events").isNotNull()).join(ev, "customer_id")
    unmatched = (subs.where(F.col("_events").isNull())
                 .withColumn("user_id", F.lit(None).cast("long"))
                 .withColumn("event_type", F.lit(None).cast("string"))
                 .withColumn("timestamp", F.lit(None).cast("timestamp"))
                 .withColumn("session_duration", F.lit(None).cast("double")))
    cols = ["customer_id", "company_name", "contact_email", "plan_id", "status", "start_date", "end_date",
            "user_id", "event_type", "timestamp", "session_duration", "churned", "used_feature_x"]
    return matched.select(*cols).unionByName(unmatched.select(*cols))


def customer_event_totals(customers: DataFrame, subscriptions: DataFrame, events: DataFrame,
                          feature: str = FEATURE_X) -> DataFrame:
    """Per customer with a subscription: subscriptions, ended subscriptions, clean
    events, typed events, their duration sum and feature use. Segments and the merged
    test follow from these without building the merged rows."""
    subs = (subscriptions.groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("subscriptions"),
                 F.count("end_date").alias("ended_subscriptions"))
            .join(customers.select("customer_id"), "customer_id"))
    ev = (events.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
          .agg(F.count(F.lit(1)).alias("events"), F.count("event_type").alias("typed_events"),
               F.sum("session_duration").alias("duration_sum"),
               F.bool_or(F.col("event_type") == feature).alias("used_feature_x")))
    return (subs.join(ev, "customer_id", "left")
            .select("customer_id", "subscriptions", "ended_subscriptions",
                    F.coalesce("events", F.lit(0)).cast("long").alias("events"),
                    F.coalesce("typed_events", F.lit(0)).cast("long").alias("typed_events"),
                    F.coalesce("duration_sum", F.lit(0.0)).alias("duration_sum"),
                    F.coalesce("used_feature_x", F.lit(False)).alias("used_feature_x")))


_TEST_COLUMNS = ["testable", "n", "not_used_not_churned", "not_used_churned", "used_not_churned",
                 "used_churned", "chi2", "dof", "p_value", "reject_h0"]


def _test_from_cells(cells: DataFrame, alpha: float) -> DataFrame:
    tested = yates_chi_square(cells, alpha)
    return tested.select(
        "testable", (F.col("a") + F.col("b") + F.col("c") + F.col("d")).cast("long").alias("n"),
        F.col("a").cast("long").alias("not_used_not_churned"), F.col("b").cast("long").alias("not_used_churned"),
        F.col("c").cast("long").alias("used_not_churned"), F.col("d").cast("long").alias("used_churned"),
        "chi2", "dof", "p_value", "reject_h0")


def feature_churn_test(totals: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Chi-square test (Yates) of feature_x use against subscription churn over the
    merged rows, counted from per-customer totals.

    The observations are subscription-event pairs, not independent customers, so the
    p-value overstates the evidence; :func:`customer_level_churn_test` is the sound
    variant.
    """
    rows = F.greatest(F.lit(1), F.col("events"))
    churned = F.col("ended_subscriptions") * rows
    kept = (F.col("subscriptions") - F.col("ended_subscriptions")) * rows
    used = F.col("used_feature_x")
    cells = totals.agg(
        F.coalesce(F.sum(F.when(~used, kept)), F.lit(0)).alias("a"),
        F.coalesce(F.sum(F.when(~used, churned)), F.lit(0)).alias("b"),
        F.coalesce(F.sum(F.when(used, kept)), F.lit(0)).alias("c"),
        F.coalesce(F.sum(F.when(used, churned)), F.lit(0)).alias("d"))
    return _test_from_cells(cells, alpha)


def customer_level_churn_test(customers: DataFrame, events: DataFrame, feature: str = FEATURE_X,
                              alpha: float = 0.05) -> DataFrame:
    """Chi-square test (Yates) of feature_x use against recorded account churn, one
    observation per customer."""
    obs = (customers.select("customer_id", F.col("churned_at").isNotNull().alias("churned"))
           .join(_feature_customers(events, feature), "customer_id", "left")
           .withColumn("used", F.coalesce("used_feature_x", F.lit(False))))
    u, c = F.col("used"), F.col("churned")
    cells = obs.agg(F.count_if(~u & ~c).alias("a"), F.count_if(~u & c).alias("b"),
                    F.count_if(u & ~c).alias("c"), F.count_if(u & c).alias("d"))
    return _test_from_cells(cells, alpha)


def engagement_segments(totals: DataFrame, labels=SEGMENT_LABELS) -> DataFrame:
    """Per customer: merged rows with an event type, mean clean duration, and an
    equal-frequency band over all customers ordered by that count, ties by the id's
    decimal text ('10' before '9').

    The global order is numbered on range slices (no single-task window), then each
    position maps to its band by integer arithmetic.
    """
    per = totals.select(
        "customer_id",
        (F.col("subscriptions") * F.col("typed_events")).cast("long").alias("session_count"),
        F.when(F.col("events") > 0, F.col("duration_sum") / F.col("events")).alias("avg_session_duration"))
    pos = ordinal_positions(per, [F.col("session_count").asc(), F.col("customer_id").cast("string").asc()])
    bucket = equal_frequency_bucket(F.col("position"), F.col("_group_rows"), len(labels))
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), bucket)
    return pos.select("customer_id", "session_count", "avg_session_duration", label.alias("segment"))


def segment_distribution(segments: DataFrame) -> DataFrame:
    """Customers per engagement band, largest first."""
    return (segments.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"))
            .orderBy(F.desc("customers"), "segment"))


def segment_summary(segments: DataFrame, where=None) -> DataFrame:
    """Dashboard panel: customers, mean activity count and mean duration per band.
    ``where`` optionally restricts the customers, standing in for a panel filter."""
    s = segments if where is None else segments.where(where)
    return s.groupBy("segment").agg(F.count(F.lit(1)).alias("customers"),
                                    F.avg("session_count").alias("avg_sessions"),
                                    F.avg("avg_session_duration").alias("avg_duration"))


def churn_rate_by_segment(segments: DataFrame, customers: DataFrame) -> DataFrame:
    """Recorded account churn rate per engagement band."""
    j = segments.select("customer_id", "segment").join(customers.select("customer_id", "churned_at"), "customer_id")
    return (j.groupBy("segment")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("churned_at").isNotNull()).alias("churned_customers"))
            .withColumn("churn_rate", safe_ratio(F.col("churned_customers"), F.col("customers"))))


def feature_usage_vs_churn(totals: DataFrame, where=None) -> DataFrame:
    """Dashboard panel: churn rate (any ended subscription) of customers who used
    feature_x against those who did not."""
    t = totals if where is None else totals.where(where)
    return (t.groupBy("used_feature_x")
            .agg(F.count(F.lit(1)).alias("customers"),
                 F.count_if(F.col("ended_subscriptions") > 0).alias("churned_customers"))
            .withColumn("churn_rate", safe_ratio(F.col("churned_customers"), F.col("customers"))))


def activity_patterns(events: DataFrame, where=None) -> DataFrame:
    """Dashboard panel: clean events and distinct accounts per UTC day and event type."""
    e = events if where is None else events.where(where)
    return (e.groupBy(utc_date(F.col("timestamp")).alias("day"), "event_type")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("active_customers")))


def session_duration_profile(events: DataFrame, bucket_seconds: int = 3600, where=None) -> DataFrame:
    """Dashboard panel: clean events and mean duration per duration bucket."""
    e = events if where is None else events.where(where)
    return (e.groupBy(F.floor(F.col("session_duration") / bucket_seconds).cast("long").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("events"), F.avg("session_duration").alias("avg_duration")))


def approx_session_duration_quantiles(events: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per event type: exact count and approximate quartiles of clean duration (a
    fixed-size quantile summary per group; rank error about 1 / ``accuracy``)."""
    q = F.percentile_approx("session_duration", [0.25, 0.5, 0.75], accuracy)
    return (events.groupBy("event_type").agg(F.count(F.lit(1)).alias("events"), q.alias("_q"))
            .select("event_type", "events", *[F.col("_q")[i].alias(n) for i, n in enumerate(["q25", "q50", "q75"])]))


def dashboard_filter_cube(events: DataFrame, segments: DataFrame, current_plans: DataFrame, totals: DataFrame) -> DataFrame:
    """Figures of the clean events of segmented customers for every combination of the dashboard's filters.

    ``filters`` names the filters in use; the columns of the others are NULL, and NULL is also a value of its own. Events are summed
    per customer for the filters that differ between events. A customer has one segment and one tier, so each of those rows then counts
    it exactly once, and no distinct count is needed.
    """
    customer = (segments.select("customer_id", "segment")
                .join(current_plans.select("customer_id", "plan_tier"), "customer_id", "left")
                .join(totals.select("customer_id", (F.col("ended_subscriptions") > 0).alias("churned")), "customer_id"))
    own = ["month", "event_type"]
    per_customer = (events.select("customer_id", month_start(F.col("timestamp")).alias("month"), "event_type", "session_duration")
                    .groupingSets([["customer_id", *own], ["customer_id", "month"], ["customer_id", "event_type"], ["customer_id"]],
                                  "customer_id", *own)
                    .agg(F.count("*").alias("n"), F.sum("session_duration").alias("duration"),
                         F.concat_ws(",", *[F.when(F.grouping(c) == 0, c) for c in own]).alias("own_filters")))
    fixed, theirs = ["own_filters", *own], ["segment", "plan_tier"]
    used = F.concat_ws(",", F.when(F.col("own_filters") != "", F.col("own_filters")), *[F.when(F.grouping(c) == 0, c) for c in theirs])
    return (per_customer.join(customer, "customer_id")
            .groupingSets([[*fixed, *theirs], [*fixed, "segment"], [*fixed, "plan_tier"], fixed], *fixed, *theirs)
            .agg(used.alias("filters"), F.sum("n").alias("events"), F.count("*").alias("customers"),
                 F.count_if("churned").alias("churned_customers"), (F.sum("duration") / F.sum("n")).alias("avg_session_duration"))
            .select("filters", *own, *theirs, "events", "customers", "churned_customers", "avg_session_duration"))


# --- snapshot runners -----------------------------------------------------------------

def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_events(Snapshot(spark, folder).product_event_lines)


def _totals(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return customer_event_totals(s.customers, s.subscriptions, clean_events(s.product_event_lines))


def run_clean_events(spark: SparkSession, folder: str) -> DataFrame:
    """Store the clean events, log the rows loaded and kept, and return the stored table."""
    path, loaded = work_dir(spark, "clean_events"), Observation("loaded_events")
    kept = write_counted(clean_events(Snapshot(spark, folder).product_event_lines, loaded=loaded), path, "clean_events")
    log.info("%d event lines loaded, %d clean events kept", loaded.get["rows"], kept)
    return spark.read.parquet(path)


def run_customer_event_table(spark: SparkSession, folder: str) -> DataFrame:
    """Store the merged rows, export them as CSV, log their count and return the stored table."""
    s, path = Snapshot(spark, folder), work_dir(spark, "customer_event_table")
    merged = customer_event_table(s.customers, s.subscriptions, clean_events(s.product_event_lines))
    rows = write_counted(merged, f"{path}/rows", "merged_rows")
    stored = spark.read.parquet(f"{path}/rows")
    write_csv(stored, f"{path}/csv")
    log.info("%d merged rows written to %s/csv", rows, path)
    return stored


def run_customer_event_totals(spark: SparkSession, folder: str) -> DataFrame:
    return _totals(spark, folder)


def run_feature_churn_test(spark: SparkSession, folder: str) -> DataFrame:
    return feature_churn_test(_totals(spark, folder))


def run_customer_level_churn_test(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return customer_level_churn_test(s.customers, clean_events(s.product_event_lines))


def run_engagement_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Export the segments as CSV, log their count and return what the files hold."""
    path = work_dir(spark, "engagement_segments")
    segments = engagement_segments(_totals(spark, folder))
    log.info("%d customers written to %s", write_counted(segments, path, "segments", fmt="csv"), path)
    return spark.read.schema(segments.schema).option("header", True).csv(path)


def run_segment_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return segment_distribution(engagement_segments(_totals(spark, folder)))


def run_segment_summary(spark: SparkSession, folder: str) -> DataFrame:
    return segment_summary(engagement_segments(_totals(spark, folder)))


def run_churn_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    totals = customer_event_totals(s.customers, s.subscriptions, clean_events(s.product_event_lines))
    return churn_rate_by_segment(engagement_segments(totals), s.customers)


def run_feature_usage_vs_churn(spark: SparkSession, folder: str) -> DataFrame:
    return feature_usage_vs_churn(_totals(spark, folder))


def run_activity_patterns(spark: SparkSession, folder: str) -> DataFrame:
    return activity_patterns(_clean(spark, folder))


def run_session_duration_profile(spark: SparkSession, folder: str) -> DataFrame:
    return session_duration_profile(_clean(spark, folder))


def run_approx_session_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx_session_duration_quantiles(_clean(spark, folder))


def run_dashboard_filter_cube(spark: SparkSession, folder: str) -> DataFrame:
    """The clean events and customer totals are stored once, as several steps read them."""
    s = Snapshot(spark, folder)
    checkpoint_root(spark)
    events = clean_events(s.product_event_lines).checkpoint()
    totals = customer_event_totals(s.customers, s.subscriptions, events).checkpoint()
    return dashboard_filter_cube(events, engagement_segments(totals), current_plan_per_customer(s.subscriptions, s.plans), totals)
