"""Ticket burst alerts from the support ticket stream."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatwise import schemas
from seatwise.sources.changes import append_changes, append_new, create_table, latest_rows
from seatwise.streaming.feeds import feed, start

BURST_TICKETS = 4
BURST_WINDOW_US = 30 * 86_400_000_000


def alerting_times(times: Column, since: Column, tickets: int = BURST_TICKETS, window_us: int = BURST_WINDOW_US) -> Column:
    """Those of the ascending ``times`` t, from ``since`` on, that have at least ``tickets`` of ``times`` in [t - window, t].

    That is so if t ends or ties with the end of a run of ``tickets`` neighbours that began at most a window before.
    """
    def alerts(t: Column, i: Column) -> Column:
        runs = [(F.get(times, i + k) == t) & (F.get(times, i + (k + 1 - tickets)) >= t - window_us) for k in range(tickets)]
        return (t >= since) & reduce(or_, runs)

    return F.filter(times, alerts)


def burst_updates(tickets: DataFrame) -> DataFrame:
    """Per (customer, 30-day bucket) touched in a micro-batch and alerting: the earliest
    alerting ticket time of the bucket and its number of alerting tickets, over all
    tickets so far.

    A ticket's range [t - 30 days, t] lies in its own bucket and the one before, so
    each ticket is kept in its own bucket's state and, as context, in the next one's.
    No state holds more than about 60 days of one customer, a hot customer is spread
    over its buckets, and the result does not depend on the arrival order.
    """
    t, width = F.col("t"), F.lit(BURST_WINDOW_US)
    start = t - F.pmod(t, width)
    routed = (tickets.where(F.col("customer_id").isNotNull() & F.col("created_at").isNotNull())
              .select("customer_id", F.unix_micros("created_at").alias("t"))
              .select("customer_id", "t", F.explode(F.array(start, start + width)).alias("start")))
    return (routed.groupBy("customer_id", "start").agg(F.sort_array(F.collect_list("t")).alias("times"))
            .withColumn("hits", alerting_times(F.col("times"), F.col("start"))).where(F.size("hits") > 0)
            .select("customer_id", F.round(F.col("start") / width).cast("long").alias("bucket"), F.get("hits", F.lit(0)).alias("first_alert_us"),
                    F.size("hits").cast("long").alias("alert_tickets")))


def start_ticket_burst_alerts(spark: SparkSession, source: str, table: str, alerts: str, checkpoint: str,
                              trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep per-(customer, bucket) alert counts at ``table`` and append each customer's first alert once to ``alerts``."""
    updates = burst_updates(feed(spark, source, schemas.SUPPORT_TICKETS, max_files_per_trigger))
    create_table(spark, table, "customer_id bigint, bucket bigint, first_alert_at timestamp, alert_tickets bigint")
    spark.createDataFrame([], "customer_id bigint, first_alert_at timestamp").write.mode("ignore").parquet(alerts)

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("customer_id", "bucket", F.timestamp_micros("first_alert_us").alias("first_alert_at"),
                            "alert_tickets").persist()
        append_new(rows.groupBy("customer_id").agg(F.min("first_alert_at").alias("first_alert_at")), alerts, "customer_id")
        append_changes(rows, table)
        rows.unpersist()

    writer = updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    return start(writer, trigger)


def read_burst_alerts(spark: SparkSession, table: str) -> DataFrame:
    """One row per alerting customer: earliest alerting ticket time and alerting tickets."""
    rows = latest_rows(spark, table, ["customer_id", "bucket"])
    return rows.groupBy("customer_id").agg(F.min("first_alert_at").alias("first_alert_at"),
                                           F.sum("alert_tickets").cast("long").alias("alert_tickets"))
