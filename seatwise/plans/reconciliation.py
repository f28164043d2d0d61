"""Do the event exports and the relational store speak of the same accounts and members?"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seatwise.functions.numeric import safe_ratio
from seatwise.session import work_dir
from seatwise.sources.documents import normalize_activity, parse_product_events
from seatwise.sources.tables import Snapshot

log = logging.getLogger(__name__)

SOURCES = ("user_activity_logs", "product_events")
OUTCOMES = ("no_customer", "unknown_customer", "no_user", "unknown_user", "other_account", "matched")


def event_documents(activity: DataFrame, product_event_lines: DataFrame) -> DataFrame:
    """The documents of both exports with their ids; ``activity`` is normalized, no product event is removed."""
    columns = ["_id", "customer_id", "user_id", "event_type", "event_ts", "received_at"]
    first = activity.withColumnRenamed("member_id", "user_id").select(F.lit(SOURCES[0]).alias("source"), *columns)
    second = (parse_product_events(product_event_lines, keep=("_id", "received_at")).withColumnRenamed("timestamp", "event_ts")
              .select(F.lit(SOURCES[1]).alias("source"), *columns))
    return first.unionByName(second)


def matched_documents(documents: DataFrame, customers: DataFrame, members: DataFrame) -> DataFrame:
    """Every document with its ``outcome``: the first of OUTCOMES that applies.

    Both lookups have one row per id; adaptive execution splits the documents of a busy account.
    """
    customer, user = F.col("customer_id"), F.col("user_id")
    known = customers.select("customer_id", F.lit(True).alias("known"))
    owners = members.select(F.col("member_id").alias("user_id"), F.col("customer_id").alias("owner"))
    outcome = (F.when(customer.isNull(), OUTCOMES[0]).when(F.col("known").isNull(), OUTCOMES[1])
               .when(user.isNull() | (user == 0), OUTCOMES[2]).when(F.col("owner").isNull(), OUTCOMES[3])
               .when(F.col("owner") != customer, OUTCOMES[4]).otherwise(OUTCOMES[5]))
    return (documents.join(known, "customer_id", "left").join(owners, "user_id", "left")
            .select(*documents.columns, outcome.alias("outcome")))


def reconciliation_report(matched: DataFrame) -> DataFrame:
    """Documents, accounts and share of each source's documents per outcome; outcomes without documents are listed too."""
    spark = matched.sparkSession
    cells = spark.createDataFrame([(s, o) for s in SOURCES for o in OUTCOMES], "source string, outcome string")
    # Counted per account first: a busy account sends one row per task.
    counts = (matched.groupBy("source", "outcome", "customer_id").agg(F.count("*").alias("n"))
              .groupBy("source", "outcome").agg(F.sum("n").alias("documents"), F.count("customer_id").alias("accounts")))
    total = F.sum("documents").over(Window.partitionBy("source"))
    return (cells.join(counts, ["source", "outcome"], "left").fillna(0, ["documents", "accounts"])
            .withColumn("share_pct", safe_ratio(F.col("documents"), total) * 100))


def run_event_store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Store the documents that do not match as a quarantine table, log where, and return the report.

    The matching is stored once, so that both exports are parsed only once.
    """
    s, path = Snapshot(spark, folder), work_dir(spark, "event_store_reconciliation")
    documents = event_documents(normalize_activity(s.activity_lines), s.product_event_lines)
    matched_documents(documents, s.customers, s.members).write.parquet(f"{path}/matched")
    matched = spark.read.parquet(f"{path}/matched")
    matched.where(F.col("outcome") != "matched").write.parquet(f"{path}/quarantine")
    log.info("documents that match no account or member are in %s/quarantine", path)
    return reconciliation_report(matched)
