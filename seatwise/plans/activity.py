"""Engagement analyses of the product activity documents.

Every analysis here takes the normalized activity (one row per distinct document id,
see :func:`seatwise.sources.documents.normalize_activity`) and aggregates it with
partial (map-side) aggregation first, so a hot account — one holds about a tenth of
all documents — contributes one partial row per task instead of its raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.calendar import hours_between, iso_week, iso_weekday, iso_year, month_start, utc_date
from seatwise.functions.numeric import safe_ratio
from seatwise.operators.carry import last_before
from seatwise.operators.checks import check_report, failing_rows, flag
from seatwise.operators.ranges import MICROS_PER_DAY
from seatwise.operators.ranking import interpolated_percentiles, ordinal_positions, running_totals
from seatwise.session import checkpoint_root, work_dir
from seatwise.sources.documents import NORMALIZED_COLUMNS, merge_redeliveries, normalize_activity, parse_activity
from seatwise.sources.tables import Snapshot

ONBOARDING_STAGES = ("signup", "first_login", "workspace_created", "first_project", "invited_teammate")



def _ts():
    return F.col("event_ts")


def _cust():
    return F.col("customer_id")


def _member():
    return F.col("member_id")


def _feature():
    return F.col("event_type")


def _real_member() -> F.Column:
    """A member id that is neither NULL nor the placeholder 0."""
    return _member().isNotNull() & (_member() != 0)


def _named_feature() -> F.Column:
    return _feature().isNotNull() & (_feature() != "")


def weekly_sessions(activity: DataFrame, percentiles=(0.25, 0.5, 0.75)) -> DataFrame:
    """Per customer and ISO week: documents and exact, linearly interpolated quartiles of
    session duration (all 0.0 when the week has no duration).

    Counts are a plain aggregate; the quartiles come from
    :func:`interpolated_percentiles`, which numbers each week's durations across range
    slices, so a very busy customer-week is never sorted or buffered in one task.
    """
    keys = ["customer_id", "year", "week"]
    # The four narrow columns are stored once, as the counts, the range sampling and
    # the numbering all read them.
    weeks = (activity.where(_cust().isNotNull() & _ts().isNotNull())
             .select("customer_id", iso_year(_ts()).alias("year"), iso_week(_ts()).alias("week"),
                     "session_duration_sec")
             .checkpoint())
    counts = weeks.groupBy(*keys).agg(F.count(F.lit(1)).alias("sessions"))
    names = ["p25", "p50", "p75"]
    quartiles = interpolated_percentiles(weeks, "session_duration_sec", keys, percentiles, names)
    return counts.join(quartiles, keys, "left").select(
        *keys, "sessions", *[F.coalesce(F.col(n), F.lit(0.0)).alias(n) for n in names])


def weekly_avg_sessions_per_user(activity: DataFrame) -> DataFrame:
    """Per customer and ISO week: documents, distinct members and documents per member."""
    return (activity.where(_cust().isNotNull() & _member().isNotNull() & _ts().isNotNull())
            .groupBy("customer_id", iso_year(_ts()).alias("year"), iso_week(_ts()).alias("week"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("member_id").alias("active_members"))
            .withColumn("avg_sessions_per_member", safe_ratio(F.col("sessions"), F.col("active_members"))))


def session_gap_sessions(activity: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Sessions of each real member: runs of documents with no gap above ``gap_minutes``.

    A member's distinct times are numbered, each meets the one before it by an equi-join, and a
    running count of session starts names the sessions. Both run on range slices, so a very busy
    member is spread over tasks.
    """
    times = (activity.where(_real_member() & _ts().isNotNull())
             .groupBy("member_id", "event_ts").agg(F.count(F.lit(1)).alias("documents")).checkpoint())
    numbered = ordinal_positions(times, [_ts().asc()], ["member_id"], name="position")
    before = numbered.select("member_id", (F.col("position") + 1).alias("position"), _ts().alias("previous_ts"))
    gap = F.unix_micros(_ts()) - F.unix_micros("previous_ts")
    starts = (numbered.join(before, ["member_id", "position"], "left")
              .select("member_id", "event_ts", "documents",
                      F.coalesce(gap > gap_minutes * 60_000_000, F.lit(True)).cast("long").alias("starts")))
    return (running_totals(starts, "member_id", [_ts()], ["starts"], ["session"])
            .groupBy("member_id", "session")
            .agg(F.min("event_ts").alias("session_start"), F.max("event_ts").alias("session_end"),
                 F.sum("documents").alias("documents"))
            .select("member_id", "session_start", "session_end", "documents",
                    ((F.unix_micros("session_end") - F.unix_micros("session_start")) / 1_000_000).alias("length_sec")))


def weekly_sessions_per_member(sessions: DataFrame) -> DataFrame:
    """Per ISO week of the session start: sessions, distinct members and sessions per member."""
    start = F.col("session_start")
    return (sessions.groupBy(iso_year(start).alias("year"), iso_week(start).alias("week"))
            .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("member_id").alias("active_members"))
            .withColumn("sessions_per_member", safe_ratio(F.col("sessions"), F.col("active_members"))))


def session_feature_paths(activity: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Steps from one feature to the next within the sessions of :func:`session_gap_sessions`.

    Documents without a feature name are no step but hold their session together. Both the time of a member's
    document before and its last named feature are carried along sorted slices, so a very busy member is spread over tasks.
    """
    docs = activity.where(_real_member() & _ts().isNotNull()).select("_id", "member_id", "event_ts", "event_type")
    order = [F.col("event_ts"), F.col("_id")]
    timed = last_before(docs, "member_id", order, ["event_ts"])
    gap = F.unix_micros("event_ts") - F.unix_micros("last_event_ts")
    opens = F.when(gap.isNull() | (gap > gap_minutes * 60_000_000), _ts())
    named = F.when(_named_feature(), F.struct(_feature().alias("name"), _ts().alias("ts")))
    walked = last_before(timed.select("_id", "member_id", "event_ts", opens.alias("opened"), named.alias("feature")),
                         "member_id", order, ["opened", "feature"])
    steps = walked.where(F.col("feature").isNotNull() & F.col("opened").isNull() & (F.col("last_feature.ts") >= F.col("last_opened")))
    counted = (steps.groupBy(F.col("last_feature.name").alias("feature"), F.col("feature.name").alias("next_feature"))
               .agg(F.count("*").alias("steps"), F.count_distinct("member_id").alias("members")))
    total = F.sum("steps").over(Window.partitionBy("feature"))
    return counted.withColumn("share_pct", F.col("steps") / total * 100)


def activity_with_plan(activity: DataFrame, subscriptions: DataFrame, plans: DataFrame) -> DataFrame:
    """Every document with the subscription its account held then, and whether the tier it records is that one's.

    The subscription is the account's latest at or before the document's time. It is carried along the account's
    documents and subscriptions in time order, so no document is joined to a subscription and a busy account
    is spread over tasks.
    """
    tiers = plans.select("plan_id", "plan_tier")
    held = F.struct(F.col("subscription_id").alias("id"), F.col("plan_tier").alias("tier"))
    starts = (subscriptions.join(tiers, "plan_id", "left")
              .select("customer_id", F.col("created_at").alias("event_ts"), F.lit(0).alias("kind"),
                      F.format_string("%020d", "subscription_id").alias("_id"), F.lit(None).cast("string").alias("recorded_tier"),
                      held.alias("plan")))
    docs = activity.select("customer_id", "event_ts", F.lit(1).alias("kind"), "_id", F.col("plan_tier").alias("recorded_tier"),
                           F.lit(None).cast(starts.schema["plan"].dataType).alias("plan"))
    datable = _cust().isNotNull() & _ts().isNotNull()
    placed = (last_before(starts.unionByName(docs).where(datable), "customer_id", [_ts(), F.col("kind"), F.col("_id")], ["plan"])
              .where("kind = 1").drop("plan"))
    found = placed.unionByName(docs.where(~datable).withColumnRenamed("plan", "last_plan"))
    return found.select("_id", "customer_id", "event_ts", "recorded_tier", F.col("last_plan.id").alias("subscription_id"),
                        F.col("last_plan.tier").alias("actual_tier"),
                        (F.col("recorded_tier") == F.col("last_plan.tier")).alias("tier_matches"))


def feature_dau_retention(activity: DataFrame, horizon_days: int = 7) -> DataFrame:
    """Per feature and date: distinct users, and how many use the same feature again
    within ``horizon_days`` days.

    A user of a day is retained exactly when the user's next active day on the feature
    is at most ``horizon_days`` later, so one ``lead`` per (feature, user) replaces any
    comparison of day pairs.
    """
    days = (activity.where(_ts().isNotNull() & _real_member() & _named_feature())
            .select(_feature().alias("feature"), _member().alias("user"), utc_date(_ts()).alias("date"))
            .distinct())
    nxt = F.lead("date").over(Window.partitionBy("feature", "user").orderBy("date"))
    marked = days.withColumn("_ret", nxt.isNotNull() & (F.datediff(nxt, F.col("date")) <= horizon_days))
    return (marked.groupBy("feature", "date")
            .agg(F.count(F.lit(1)).alias("dau"), F.count_if("_ret").alias("retained_7d")))


def _stage_table(spark: SparkSession, stages) -> DataFrame:
    return spark.createDataFrame([(i + 1, s) for i, s in enumerate(stages)], "stage_order int, stage string")


def onboarding_funnel(activity: DataFrame, stages=ONBOARDING_STAGES) -> DataFrame:
    """Documents per onboarding stage (0 when absent) and the percentage lost since the
    previous stage; counting documents rather than users lets it go negative."""
    counts = (activity.where(_feature().isin(*stages)).groupBy(_feature().alias("stage"))
              .agg(F.count(F.lit(1)).alias("events")))
    table = (_stage_table(activity.sparkSession, stages).join(F.broadcast(counts), "stage", "left")
             .withColumn("events", F.coalesce("events", F.lit(0)).cast("long")))
    prev = F.lag("events").over(Window.orderBy("stage_order"))
    drop = (F.when(prev.isNull() | (prev == 0), F.lit(0.0))
            .otherwise((prev - F.col("events")) / prev * 100.0))
    return table.select("stage_order", "stage", "events", drop.alias("drop_off_pct"))


def user_onboarding_funnel(activity: DataFrame, stages=ONBOARDING_STAGES) -> DataFrame:
    """Members reaching each onboarding stage in order, stage conversion, and the
    median hours from the previous stage.

    Stage k is reached at the earliest stage-k event at or after the time stage k-1
    was reached. Each stage is one join of that stage's events with the members who
    reached the stage before, keyed by member.
    """
    ev = (activity.where(_ts().isNotNull() & _real_member() & _feature().isin(*stages))
          .select("member_id", "event_type", "event_ts"))
    reached = (ev.where(_feature() == stages[0]).groupBy("member_id")
               .agg(F.min("event_ts").alias("t")))
    steps = [reached.select(F.lit(1).alias("stage_order"), F.lit(None).cast("double").alias("hours"))]
    for k, stage in enumerate(stages[1:], start=2):
        nxt = (ev.where(_feature() == stage).join(reached.withColumnRenamed("t", "_prev_t"), "member_id")
               .where(F.col("event_ts") >= F.col("_prev_t"))
               .groupBy("member_id").agg(F.min("event_ts").alias("t"), F.first("_prev_t").alias("_prev_t")))
        steps.append(nxt.select(F.lit(k).alias("stage_order"),
                                hours_between(F.col("t"), F.col("_prev_t")).alias("hours")))
        reached = nxt.select("member_id", "t")
    all_steps = steps[0]
    for s in steps[1:]:
        all_steps = all_steps.unionByName(s)
    all_steps = all_steps.checkpoint()
    members = all_steps.groupBy("stage_order").agg(F.count(F.lit(1)).alias("members"))
    medians = interpolated_percentiles(all_steps, "hours", ["stage_order"], [0.5], ["median"])
    table = (_stage_table(activity.sparkSession, stages)
             .join(F.broadcast(members), "stage_order", "left")
             .join(F.broadcast(medians), "stage_order", "left")
             .withColumn("members", F.coalesce("members", F.lit(0)).cast("long")))
    prev = F.lag("members").over(Window.orderBy("stage_order"))
    conv = F.when((F.col("stage_order") > 1) & (prev > 0), F.col("members") / prev * 100.0)
    return table.select("stage_order", "stage", "members", conv.alias("conversion_pct"),
                        F.when(F.col("stage_order") > 1, F.col("median")).alias("median_hours"))


def top_engaged(activity: DataFrame, tier: str = "free", k: int = 20) -> DataFrame:
    """The ``k`` accounts with the most documents on plan tier ``tier`` (as written on
    the document), ties by ascending id with the NULL-id group last."""
    return (activity.where(F.col("plan_tier") == tier).groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("engagement_score"))
            .orderBy(F.desc("engagement_score"), F.asc_nulls_last("customer_id"))
            .limit(k))


def daily_active_users(activity: DataFrame) -> DataFrame:
    """Per UTC date: documents, distinct real members and distinct accounts."""
    return (activity.where(_ts().isNotNull()).groupBy(utc_date(_ts()).alias("date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct(F.when(_member() != 0, _member())).alias("active_members"),
                 F.count_distinct("customer_id").alias("active_customers")))


# Relative standard deviation asked of the HyperLogLog++ sketches.
APPROX_RSD = 0.01


def approx_daily_active_users(activity: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per UTC date: exact documents and HyperLogLog estimates of distinct members and
    accounts; fixed-size sketches replace exact distinct sets."""
    return (activity.where(_ts().isNotNull()).groupBy(utc_date(_ts()).alias("date"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.approx_count_distinct(F.when(_member() != 0, _member()), rsd).alias("approx_active_members"),
                 F.approx_count_distinct("customer_id", rsd).alias("approx_active_customers")))


def approx_feature_reach(activity: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Per feature: exact documents and estimated distinct accounts and members."""
    return (activity.where(_named_feature()).groupBy(_feature().alias("feature"))
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.approx_count_distinct("customer_id", rsd).alias("approx_customers"),
                 F.approx_count_distinct(F.when(_member() != 0, _member()), rsd).alias("approx_members")))


def monthly_active_customers_by_tier(activity: DataFrame) -> DataFrame:
    """Per month and document plan tier: documents, distinct accounts, real members."""
    return (activity.where(_cust().isNotNull() & _ts().isNotNull())
            .groupBy(month_start(_ts()).alias("month"), "plan_tier")
            .agg(F.count(F.lit(1)).alias("events"), F.count_distinct("customer_id").alias("active_customers"),
                 F.count_distinct(F.when(_member() != 0, _member())).alias("active_members")))


def cohort_retention(activity: DataFrame) -> DataFrame:
    """Accounts grouped by the month of their first activity: cohort size and the share
    active in each later calendar month."""
    active = (activity.where(_cust().isNotNull() & _ts().isNotNull())
              .select("customer_id", month_start(_ts()).alias("month")).distinct())
    with_cohort = active.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    offset = F.months_between(F.col("month"), F.col("cohort")).cast("int")
    cells = (with_cohort.groupBy("cohort", offset.alias("month_offset"))
             .agg(F.count(F.lit(1)).alias("active_customers")))
    size = F.max(F.when(F.col("month_offset") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort"))
    return (cells.withColumn("cohort_size", size)
            .select("cohort", "month_offset", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size") * 100.0).alias("retention_pct")))


def hourly_activity_heatmap(activity: DataFrame) -> DataFrame:
    """Per ISO weekday (1 = Monday) and UTC hour: documents, real members, mean duration."""
    return (activity.where(_ts().isNotNull())
            .groupBy(iso_weekday(_ts()).alias("weekday"), F.hour(_ts()).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct(F.when(_member() != 0, _member())).alias("active_members"),
                 F.avg("session_duration_sec").alias("avg_duration")))


def tier_engagement_mix(activity: DataFrame) -> DataFrame:
    """Per document plan tier: documents, distinct accounts, mean duration and share of
    all documents (the share window runs over the few tier rows only)."""
    per = (activity.groupBy("plan_tier")
           .agg(F.count(F.lit(1)).alias("documents"), F.count_distinct("customer_id").alias("customers"),
                F.avg("session_duration_sec").alias("avg_duration")))
    total = F.sum("documents").over(Window.partitionBy())
    return per.withColumn("share_pct", F.col("documents") / total * 100.0)


def late_event_report(activity: DataFrame, hours: int = 24) -> DataFrame:
    """Documents that arrived more than ``hours`` after their event time."""
    delay_us = F.unix_micros("received_at") - F.unix_micros("event_ts")
    return (activity.where(_ts().isNotNull() & (delay_us > hours * 3_600_000_000))
            .select("_id", "customer_id", "event_type", "event_ts", "received_at",
                    hours_between(F.col("received_at"), _ts()).alias("delay_hours")))


def feature_adoption_trend(activity: DataFrame) -> DataFrame:
    """Per feature and month: accounts using the feature for the first time, and the
    running total of adopters."""
    first = (activity.where(_cust().isNotNull() & _ts().isNotNull() & _named_feature())
             .groupBy(_feature().alias("feature"), "customer_id").agg(F.min("event_ts").alias("first")))
    new = (first.groupBy("feature", month_start(F.col("first")).alias("month"))
           .agg(F.count(F.lit(1)).alias("new_adopters")))
    running = Window.partitionBy("feature").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return new.withColumn("cumulative_adopters", F.sum("new_adopters").over(running))


# --- validation of the raw documents -------------------------------------------------

def activity_validation(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Checks of the raw activity documents and the failing documents.

    Returns ``(report, quarantine)``. The report has one row per check, always these
    eight, counted over distinct document ids except ``redelivered_lines`` (lines minus
    distinct ids). ``documents`` is the number of distinct ids.
    """
    parsed = parse_activity(lines)
    # Lines per id come from a partial aggregate and the earliest line from a window
    # cut to one row per id before the shuffle, so an id delivered very many times
    # never reaches one task whole; both sides are one row per id.
    lines_per_id = parsed.groupBy("_id").agg(F.count(F.lit(1)).alias("_lines"))
    docs = merge_redeliveries(parsed, ("is_object", "has_timestamp")).join(lines_per_id, "_id")
    obj = F.col("is_object")
    late = (F.unix_micros("received_at") - F.unix_micros("event_ts")) > 24 * 3_600_000_000
    checks = {
        "invalid_json": ~obj,
        "no_customer": obj & _cust().isNull(),
        "no_member": obj & _member().isNull(),
        "bad_timestamp": F.col("has_timestamp") & _ts().isNull(),
        "no_timestamp": ~F.col("has_timestamp"),
        "no_event_type": _feature().isNull() | (_feature() == ""),
        "late_arrival": _ts().isNotNull() & late,
    }
    counts = {"invalid_json": flag(checks["invalid_json"]), "redelivered_lines": F.col("_lines") - 1,
              **{k: flag(v) for k, v in checks.items() if k != "invalid_json"}}
    report = check_report(docs, counts, "documents")
    quarantine = failing_rows(docs, {**checks, "redelivered_lines": F.col("_lines") > 1}).select(
        "check_name", *NORMALIZED_COLUMNS, F.col("_lines").alias("lines"))
    return report, quarantine


def activity_log_validation(lines: DataFrame, quarantine_path: str) -> DataFrame:
    """Write failing documents with their check names to ``quarantine_path`` and return
    the report."""
    report, quarantine = activity_validation(lines)
    quarantine.write.parquet(quarantine_path)
    return report


def write_normalized_activity(lines: DataFrame, path: str) -> DataFrame:
    """Normalize the raw lines once, store them as Parquet at ``path`` and return the
    stored table, so later analyses read typed columns instead of re-parsing JSON."""
    normalize_activity(lines).write.parquet(path)
    return lines.sparkSession.read.parquet(path)


def tickets_after_feature_use(activity: DataFrame, tickets: DataFrame, within_days: int = 7) -> DataFrame:
    """How often an account raises a ticket after using each feature, at most ``within_days`` days later.

    The account's tickets are numbered by a running count, read at each use and ``within_days`` later: the tickets that follow a use are
    the numbers between. So no use is paired with a ticket. A feature's tickets are the union of these ranges. ``lift``
    compares the rate with that of all features together.
    """
    uses = (activity.where(_cust().isNotNull() & _ts().isNotNull() & _named_feature())
            .groupBy("customer_id", "event_ts", _feature().alias("feature")).agg(F.count("*").alias("uses")).checkpoint())
    span = F.explode(F.array(F.lit(0), F.lit(within_days * MICROS_PER_DAY)))
    ends = (uses.select("customer_id", "event_ts").distinct().select("*", span.alias("later"))
            .select("customer_id", "event_ts", (F.unix_micros("event_ts") + F.col("later")).alias("at"), F.lit(0).alias("ticket")))
    raised = (tickets.where("customer_id is not null")
              .select("customer_id", F.lit(None).cast("timestamp").alias("event_ts"), F.unix_micros("created_at").alias("at"), F.lit(1).alias("ticket")))
    # At equal times tickets come first: one raised at the instant of a use does not follow it.
    counted = (running_totals(raised.unionByName(ends), "customer_id", [F.col("at"), F.col("event_ts").asc_nulls_first()], ["ticket"], ["raised"])
               .where("event_ts is not null").groupBy("customer_id", "event_ts").agg(F.min("raised").alias("before"), F.max("raised").alias("until")))
    followed = uses.join(counted, ["customer_id", "event_ts"]).checkpoint()
    features = followed.groupBy("feature").agg(F.sum("uses").alias("uses"),
                                               F.sum(F.when(F.col("until") > F.col("before"), F.col("uses")).otherwise(0)).alias("followed_uses"))
    ranges = followed.where("until > before").groupBy("customer_id", "feature", "before").agg(F.max("until").alias("until"))
    numbered = ordinal_positions(ranges, [F.col("before")], ["customer_id", "feature"])
    earlier = numbered.select("customer_id", "feature", (F.col("position") + 1).alias("position"), F.col("until").alias("seen"))
    following = (numbered.join(earlier, ["customer_id", "feature", "position"], "left").groupBy("feature")
                 .agg(F.sum(F.col("until") - F.greatest("before", "seen")).alias("tickets")))
    overall = features.agg(safe_ratio(F.sum("followed_uses"), F.sum("uses"))).scalar()
    rate = safe_ratio(F.col("followed_uses"), F.col("uses"))
    return (features.join(following, "feature", "left")
            .select("feature", "uses", "followed_uses", F.coalesce("tickets", F.lit(0)).alias("tickets"), rate.alias("follow_rate"),
                    safe_ratio(rate, overall).alias("lift")))


# --- snapshot runners -----------------------------------------------------------------

def _normalized(spark: SparkSession, folder: str) -> DataFrame:
    return normalize_activity(Snapshot(spark, folder).activity_lines)


def run_normalize_activity_logs(spark: SparkSession, folder: str) -> DataFrame:
    return write_normalized_activity(Snapshot(spark, folder).activity_lines,
                                     work_dir(spark, "normalized_activity"))


def run_activity_log_validation(spark: SparkSession, folder: str) -> DataFrame:
    return activity_log_validation(Snapshot(spark, folder).activity_lines, work_dir(spark, "activity_quarantine"))


def run_weekly_sessions(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_sessions(_normalized(spark, folder))


def run_weekly_avg_sessions_per_user(spark: SparkSession, folder: str) -> DataFrame:
    return weekly_avg_sessions_per_user(_normalized(spark, folder))


def run_session_gap_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Store the sessions and their weekly average per member; returns the stored sessions."""
    path = work_dir(spark, "session_gap_sessions")
    session_gap_sessions(_normalized(spark, folder)).write.parquet(f"{path}/sessions")
    sessions = spark.read.parquet(f"{path}/sessions")
    weekly_sessions_per_member(sessions).write.parquet(f"{path}/weekly")
    return sessions


def run_session_feature_paths(spark: SparkSession, folder: str) -> DataFrame:
    return session_feature_paths(_normalized(spark, folder))


def run_activity_with_plan(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return activity_with_plan(_normalized(spark, folder), s.subscriptions, s.plans)


def run_feature_dau_retention(spark: SparkSession, folder: str) -> DataFrame:
    return feature_dau_retention(_normalized(spark, folder))


def run_onboarding_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return onboarding_funnel(_normalized(spark, folder))


def run_user_onboarding_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return user_onboarding_funnel(_normalized(spark, folder))


def run_top_engaged(spark: SparkSession, folder: str) -> DataFrame:
    return top_engaged(_normalized(spark, folder))


def run_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return daily_active_users(_normalized(spark, folder))


def run_approx_daily_active_users(spark: SparkSession, folder: str) -> DataFrame:
    return approx_daily_active_users(_normalized(spark, folder))


def run_approx_feature_reach(spark: SparkSession, folder: str) -> DataFrame:
    return approx_feature_reach(_normalized(spark, folder))


def run_monthly_active_customers_by_tier(spark: SparkSession, folder: str) -> DataFrame:
    return monthly_active_customers_by_tier(_normalized(spark, folder))


def run_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    return cohort_retention(_normalized(spark, folder))


def run_hourly_activity_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    return hourly_activity_heatmap(_normalized(spark, folder))


def run_tier_engagement_mix(spark: SparkSession, folder: str) -> DataFrame:
    return tier_engagement_mix(_normalized(spark, folder))


def run_late_event_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_event_report(_normalized(spark, folder))


def run_feature_adoption_trend(spark: SparkSession, folder: str) -> DataFrame:
    return feature_adoption_trend(_normalized(spark, folder))


def run_tickets_after_feature_use(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    checkpoint_root(spark)
    return tickets_after_feature_use(normalize_activity(s.activity_lines), s.tickets)
