"""Continuous ingest: activity documents, clean product events, the invoice feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seatwise import schemas
from seatwise.plans.churn import CLEAN_COLUMNS, MAX_SESSION_SECONDS
from seatwise.sources.changes import append_new
from seatwise.sources.documents import NORMALIZED_COLUMNS, merge_redeliveries, parse_activity, parse_product_events
from seatwise.streaming.feeds import feed, raw_lines, start

_QUARANTINE = "_id string, received_at timestamp"


def start_activity_ingest(spark: SparkSession, source: str, table: str, quarantine: str, checkpoint: str,
                          trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append each activity document once to ``table``, and the ids of invalid ones to ``quarantine``.

    An _id keeps its earliest line in the first micro-batch that has it, so with lines arriving in
    received_at order the table equals the batch normalization. The tables themselves say which ids they
    hold: a batch applied again, also in part or under a new checkpoint, adds nothing. One writer at a
    time is assumed.
    """
    spark.createDataFrame([], schemas.NORMALIZED_ACTIVITY).write.mode("ignore").parquet(table)
    spark.createDataFrame([], _QUARANTINE).write.mode("ignore").parquet(quarantine)

    def write(batch: DataFrame, batch_id: int) -> None:
        known = read_ingested_activity(batch.sparkSession, table).select(F.col("_id").alias("known_id"))
        docs = (merge_redeliveries(parse_activity(batch), extra=("is_object",))
                .join(known, F.col("_id").eqNullSafe(F.col("known_id")), "left_anti").persist())
        # Invalid ids first: once the table holds an id, a repeated batch no longer sees its line.
        append_new(docs.where(~F.col("is_object")).select("_id", "received_at"), quarantine, "_id")
        docs.select(*NORMALIZED_COLUMNS).write.mode("append").parquet(table)
        docs.unpersist()

    lines = raw_lines(spark, source, max_files_per_trigger)
    return start(lines.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write), trigger)


def read_ingested_activity(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(schemas.NORMALIZED_ACTIVITY).parquet(table)


def clean_event_stream(lines: DataFrame, max_duration: int = MAX_SESSION_SECONDS) -> DataFrame:
    """Clean product events, each distinct five-value row once across all micro-batches."""
    typed = parse_product_events(lines).withColumn(
        "session_duration", F.coalesce(F.col("session_duration"), F.lit(0.0)))
    return typed.where(F.col("session_duration") < max_duration).dropDuplicates(CLEAN_COLUMNS)


def start_clean_events(spark: SparkSession, source: str, table: str, checkpoint: str,
                       trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Append clean product events to ``table`` through the exactly-once file sink."""
    rows = clean_event_stream(raw_lines(spark, source, max_files_per_trigger))
    writer = (rows.writeStream.format("parquet").option("path", table)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    return start(writer, trigger)


def read_clean_events(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(schemas.CLEAN_EVENTS).parquet(table)


def start_invoice_upsert(spark: SparkSession, source: str, table: str, checkpoint: str,
                         trigger: str | None = None, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Merge the invoice feed into ``table``: one row per invoice_id.

    Copies of an invoice are identical, so each batch appends the invoices that the table lacks.
    The table itself says which those are: a batch applied again, also in part or under a new
    checkpoint, adds nothing. One writer at a time is assumed.
    """
    spark.createDataFrame([], schemas.BILLING_INVOICES).write.mode("ignore").parquet(table)

    def merge(batch: DataFrame, batch_id: int) -> None:
        append_new(batch.dropDuplicates(["invoice_id"]), table, "invoice_id")

    invoices = feed(spark, source, schemas.BILLING_INVOICES, max_files_per_trigger)
    return start(invoices.writeStream.option("checkpointLocation", checkpoint).foreachBatch(merge), trigger)


def read_invoices(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(schemas.BILLING_INVOICES).parquet(table)
