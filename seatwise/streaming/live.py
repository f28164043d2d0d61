"""Continuously updated aggregates of the activity stream.

The daily, hourly and feature aggregates follow the table that the activity ingest appends to, where each
document stands once. They are aggregated per key in update mode (late documents update their own key;
nothing is dropped), and each micro-batch appends its updated keys to a table of changes, in which the last row of a key
counts. A micro-batch that runs again appends the same values again, so a restart never double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatwise import schemas
from seatwise.functions.calendar import iso_week, iso_year, utc_date
from seatwise.sources.changes import append_changes, create_table, latest_rows
from seatwise.sources.documents import parse_activity
from seatwise.streaming.feeds import feed, raw_lines, start


def ingested_documents(spark: SparkSession, table: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The documents that :func:`seatwise.streaming.ingest.start_activity_ingest` appends to ``table``."""
    return feed(spark, table, schemas.NORMALIZED_ACTIVITY, max_files_per_trigger)


DAILY = "date date, events bigint, active_members bigint, active_customers bigint"
HOURLY = "window_start timestamp, window_end timestamp, event_type string, events bigint"
FIRST_USE = "customer_id bigint, feature string, first_used_at timestamp, last_used_at timestamp, events bigint"


def _start_updates(updates: DataFrame, table: str, schema: str, checkpoint: str, trigger: str | None) -> StreamingQuery:
    """Append the changed rows of an aggregate to ``table``."""
    create_table(updates.sparkSession, table, schema)
    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
              .foreachBatch(lambda batch, _: append_changes(batch, table)))
    return start(writer, trigger)


def daily_activity_updates(docs: DataFrame) -> DataFrame:
    """Per date: documents, distinct real members and distinct accounts, kept exact
    by de-duplicating (date, kind, value) contributions before one count per date."""
    dated = docs.where(F.col("event_ts").isNotNull()).withColumn("date", utc_date(F.col("event_ts")))
    m, c = F.col("member_id"), F.col("customer_id")
    parts = F.array(
        F.struct(F.lit("e").alias("k"), F.col("_id").alias("v")),
        F.struct(F.lit("m").alias("k"), F.when(m.isNotNull() & (m != 0), m.cast("string")).alias("v")),
        F.struct(F.lit("c").alias("k"), c.cast("string").alias("v")))
    contributions = (dated.select("date", F.explode(parts).alias("p"))
                     .select("date", F.col("p.k").alias("k"), F.col("p.v").alias("v"))
                     .where(F.col("v").isNotNull())
                     .dropDuplicates(["date", "k", "v"]))
    return contributions.groupBy("date").agg(
        F.count_if(F.col("k") == "e").alias("events"),
        F.count_if(F.col("k") == "m").alias("active_members"),
        F.count_if(F.col("k") == "c").alias("active_customers"))


def start_live_daily_active_users(spark: SparkSession, source: str, table: str, checkpoint: str,
                                  trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    updates = daily_activity_updates(ingested_documents(spark, source, max_files_per_trigger))
    return _start_updates(updates, table, DAILY, checkpoint, trigger)


def read_daily_active_users(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(spark, table, ["date"])


def hourly_event_updates(docs: DataFrame) -> DataFrame:
    """Documents per (hour window of event time, event type); no watermark, so late
    documents still count in their own hour."""
    w = F.window(F.col("event_ts"), "1 hour")
    return (docs.where(F.col("event_ts").isNotNull())
            .groupBy(w.alias("w"), "event_type").agg(F.count(F.lit(1)).alias("events"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "event_type", "events"))


def start_hourly_event_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                              trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    updates = hourly_event_updates(ingested_documents(spark, source, max_files_per_trigger))
    return _start_updates(updates, table, HOURLY, checkpoint, trigger)


def read_hourly_event_counts(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(spark, table, ["window_start", "event_type"])


def feature_first_use_updates(docs: DataFrame) -> DataFrame:
    """Per (account, feature): first and last use and documents; min, max and count do
    not depend on arrival order."""
    f = F.col("event_type")
    return (docs.where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull() & f.isNotNull() & (f != ""))
            .groupBy("customer_id", f.alias("feature"))
            .agg(F.min("event_ts").alias("first_used_at"), F.max("event_ts").alias("last_used_at"),
                 F.count(F.lit(1)).alias("events")))


def start_feature_first_use(spark: SparkSession, source: str, table: str, checkpoint: str,
                            trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    updates = feature_first_use_updates(ingested_documents(spark, source, max_files_per_trigger))
    return _start_updates(updates, table, FIRST_USE, checkpoint, trigger)


def read_feature_first_use(spark: SparkSession, table: str) -> DataFrame:
    return latest_rows(spark, table, ["customer_id", "feature"])


# ISO weeks start on Monday; the epoch (1970-01-01) is a Thursday, four days after one.
_MONDAY_OFFSET = "4 days"


def finalized_weekly_sessions(lines: DataFrame, lateness: str = "14 days") -> DataFrame:
    """Per customer and ISO week: documents and exact duration quartiles, emitted once
    the event-time watermark (latest event time minus ``lateness``) passes the week's
    end. Documents later than that are not counted, which bounds the state."""
    docs = (parse_activity(lines).where(F.col("customer_id").isNotNull() & F.col("event_ts").isNotNull())
            .withWatermark("event_ts", lateness)
            .dropDuplicatesWithinWatermark(["_id"]))
    week = F.window(F.col("event_ts"), "7 days", "7 days", _MONDAY_OFFSET)
    agg = (docs.groupBy("customer_id", week.alias("w"))
           .agg(F.count(F.lit(1)).alias("sessions"),
                F.percentile("session_duration_sec", [0.25, 0.5, 0.75]).alias("q")))
    start_ts = F.col("w.start")
    return agg.select("customer_id", iso_year(start_ts).alias("year"), iso_week(start_ts).alias("week"),
                      "sessions", *[F.coalesce(F.col("q")[i], F.lit(0.0)).alias(n)
                                    for i, n in enumerate(["p25", "p50", "p75"])])


def start_watermarked_weekly_sessions(spark: SparkSession, source: str, table: str, checkpoint: str,
                                      lateness: str = "14 days", trigger: str | None = None,
                                      max_files_per_trigger: int | None = None) -> StreamingQuery:
    rows = finalized_weekly_sessions(raw_lines(spark, source, max_files_per_trigger), lateness)
    writer = (rows.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return start(writer, trigger)
