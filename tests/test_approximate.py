"""Approximate analyses stay within their error allowance of the exact values."""

import pytest
from pyspark.sql import functions as F

from seatwise.plans.activity import (approx_daily_active_users, approx_feature_reach, daily_active_users,
                                     _named_feature)
from seatwise.plans.churn import approx_session_duration_quantiles, clean_events
from seatwise.sources.documents import normalize_activity
from seatwise.sources.tables import Snapshot
from tests.conftest import data_root


def _within(pairs):
    rel = [abs(a - e) / e for a, e in pairs if e]
    return all(r <= 0.15 for r in rel) and sum(r <= 0.05 for r in rel) >= 0.95 * len(rel)


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_distinct_estimates_within_allowance(spark, folder_name):
    docs = normalize_activity(Snapshot(spark, f"{data_root()}/{folder_name}").activity_lines).cache()
    exact = {r["date"]: r for r in daily_active_users(docs).collect()}
    approx = approx_daily_active_users(docs).collect()
    assert len(approx) == len(exact)
    assert all(exact[r["date"]]["events"] == r["events"] for r in approx)
    assert _within([(r["approx_active_members"], exact[r["date"]]["active_members"]) for r in approx])
    assert _within([(r["approx_active_customers"], exact[r["date"]]["active_customers"]) for r in approx])
    m = F.col("member_id")
    reach = docs.where(_named_feature()).groupBy(F.col("event_type").alias("feature")).agg(
        F.count_distinct("customer_id").alias("c"), F.count_distinct(F.when(m != 0, m)).alias("m"))
    ex = {r["feature"]: r for r in reach.collect()}
    got = approx_feature_reach(docs).collect()
    assert _within([(r["approx_customers"], ex[r["feature"]]["c"]) for r in got])
    assert _within([(r["approx_members"], ex[r["feature"]]["m"]) for r in got])


def test_quantile_estimates_are_group_values_near_their_rank(spark):
    ev = clean_events(Snapshot(spark, f"{data_root()}/sf0.01").product_event_lines).cache()
    values = {}
    for r in ev.select("event_type", "session_duration").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in approx_session_duration_quantiles(ev).collect():
        vals = sorted(values[r["event_type"]])
        n = len(vals)
        assert r["events"] == n and r["q25"] <= r["q50"] <= r["q75"]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            target = -(-p * n // 1)
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1
