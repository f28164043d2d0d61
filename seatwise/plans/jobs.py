"""End-to-end jobs: the relational report, the event study and the churn study.

Each job reads one snapshot, writes every result to a new folder for the run under an output
folder, so that it can run again at any time, and returns a small summary. Row counts are gathered with observations
while the results are written, so counting costs no extra pass over the data.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession

from seatwise.plans import SNAPSHOT_AS_OF
from seatwise.plans.accounts import duplicate_accounts, merged_account_ids, merged_accounts, moved_to_accounts
from seatwise.plans.activity import feature_dau_retention, onboarding_funnel, top_engaged, weekly_sessions
from seatwise.plans.billing import ltv_rank
from seatwise.plans.churn import (clean_events, customer_event_table, customer_event_totals, engagement_segments,
                                  feature_churn_test, segment_distribution)
from seatwise.plans.subscriptions import customer_subscriptions, downgrades_after_tickets, growth_churn_alerts, plan_kpis
from seatwise.session import output_dir, work_dir
from seatwise.sources.documents import normalize_activity
from seatwise.sources.sinks import write_counted
from seatwise.sources.tables import Snapshot

log = logging.getLogger(__name__)

_SUMMARY = "analysis string, rows bigint, path string"


def sql_report(snapshot: Snapshot, out_dir: str, as_of: str = SNAPSHOT_AS_OF) -> DataFrame:
    """Run the five account and billing analyses on one snapshot, save each under
    ``<run>/<analysis>`` and return (analysis, rows, path)."""
    s, out_dir = snapshot, output_dir(out_dir)
    results = {
        "plan_kpis": plan_kpis(s.subscriptions, s.plans, s.tickets, as_of),
        "ltv_rank": ltv_rank(s.subscriptions, s.plans, s.invoices),
        "downgrades_after_tickets": downgrades_after_tickets(s.subscriptions, s.plans, s.tickets, as_of),
        "growth_churn_alerts": growth_churn_alerts(s.subscriptions, s.plans, s.customers),
        "duplicate_accounts": duplicate_accounts(s.customers, s.members),
    }
    rows = []
    for name, df in results.items():
        path = f"{out_dir}/{name}"
        rows.append((name, write_counted(df, path, name), path))
        log.info("%s: %d rows written to %s", name, rows[-1][1], path)
    return s.spark.createDataFrame(rows, _SUMMARY)


def event_analysis(snapshot: Snapshot, out_dir: str) -> DataFrame:
    """Normalize the activity documents once (stored under ``<run>/normalized``),
    run the four engagement analyses on the stored table and save each."""
    spark, out_dir = snapshot.spark, output_dir(out_dir)
    norm_path = f"{out_dir}/normalized"
    normalized = write_counted(normalize_activity(snapshot.activity_lines), norm_path, "normalized")
    docs = spark.read.parquet(norm_path)
    results = {
        "weekly_sessions": weekly_sessions(docs),
        "feature_dau_retention": feature_dau_retention(docs),
        "onboarding_funnel": onboarding_funnel(docs),
        "top_engaged": top_engaged(docs),
    }
    rows = [("normalized_activity", normalized, norm_path)]
    for name, df in results.items():
        path = f"{out_dir}/{name}"
        rows.append((name, write_counted(df, path, name), path))
    return spark.createDataFrame(rows, _SUMMARY)


def churn_wrangling(customers: DataFrame, subscriptions: DataFrame, event_lines: DataFrame,
                    out_dir: str) -> DataFrame:
    """The churn study: load, clean, merge, test, segment and save.

    ``customers`` and ``subscriptions`` may come from Parquet snapshots or from the
    relational store (:func:`seatwise.sources.jdbc.read_store_table`); ``event_lines``
    is the raw product event export. Writes ``clean_events`` (Parquet),
    ``merged_customer_data`` and ``customer_segments`` (CSV with header, NULL as empty),
    ``feature_churn_test`` and ``segment_distribution`` to a new folder for the run.
    Returns one row per stage: sql_rows, event_rows, clean_rows, merged_rows and
    segment_customers.
    """
    spark, out_dir = customers.sparkSession, output_dir(out_dir)
    loaded, kept = Observation("event_rows"), Observation("clean_rows")
    clean_path = f"{out_dir}/clean_events"
    clean_events(event_lines, loaded=loaded, kept=kept).write.parquet(clean_path)
    clean = spark.read.parquet(clean_path)
    sql_rows = customer_subscriptions(customers, subscriptions).count()
    merged_rows = write_counted(customer_event_table(customers, subscriptions, clean),
                                 f"{out_dir}/merged_customer_data", "merged_rows", fmt="csv")
    totals = customer_event_totals(customers, subscriptions, clean).checkpoint()
    segments_path = f"{out_dir}/customer_segments"
    segment_rows = write_counted(engagement_segments(totals), segments_path, "segment_customers", fmt="csv")
    test = feature_churn_test(totals)
    test.write.parquet(f"{out_dir}/feature_churn_test")
    result = spark.read.parquet(f"{out_dir}/feature_churn_test").first()
    log.info("chi-square test: testable=%s chi2=%s p=%s reject_h0=%s",
             result["testable"], result["chi2"], result["p_value"], result["reject_h0"])
    segments = spark.read.schema("customer_id bigint, session_count bigint, avg_session_duration double, "
                                 "segment string").option("header", True).csv(segments_path)
    segment_distribution(segments).write.parquet(f"{out_dir}/segment_distribution")
    stages = [("sql_rows", sql_rows), ("event_rows", int(loaded.get["rows"])),
              ("clean_rows", int(kept.get["rows"])), ("merged_rows", merged_rows),
              ("segment_customers", segment_rows)]
    return spark.createDataFrame(stages, "stage string, rows bigint")


def merge_accounts(snapshot: Snapshot, out_dir: str) -> DataFrame:
    """Merge duplicate accounts and move their subscriptions, tickets and team members to the surviving ones.

    Writes ``account_ids`` (every customer_id with its account_id), ``subscriptions``, ``support_tickets``, ``team_members`` and
    the summary ``accounts`` to a new folder for the run and returns the summary.
    """
    s, spark, out_dir = snapshot, snapshot.spark, output_dir(out_dir)

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{out_dir}/{name}")
        return spark.read.parquet(f"{out_dir}/{name}")

    ids = written(merged_account_ids(s.customers, s.members), "account_ids")
    moved = [written(moved_to_accounts(rows, ids), name) for name, rows in
             (("subscriptions", s.subscriptions), ("support_tickets", s.tickets), ("team_members", s.members))]
    return written(merged_accounts(s.customers, ids, *moved), "accounts")


# --- snapshot runners -----------------------------------------------------------------

def run_sql_report_job(spark: SparkSession, folder: str) -> DataFrame:
    return sql_report(Snapshot(spark, folder), work_dir(spark, "sql_report"))


def run_event_analysis_job(spark: SparkSession, folder: str) -> DataFrame:
    return event_analysis(Snapshot(spark, folder), work_dir(spark, "event_analysis"))


def run_churn_wrangling_job(spark: SparkSession, folder: str) -> DataFrame:
    s = Snapshot(spark, folder)
    return churn_wrangling(s.customers, s.subscriptions, s.product_event_lines, work_dir(spark, "churn_wrangling"))


def run_account_merge_job(spark: SparkSession, folder: str) -> DataFrame:
    return merge_accounts(Snapshot(spark, folder), work_dir(spark, "account_merge"))
