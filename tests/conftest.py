import os
import tempfile

import duckdb
import pytest
from pyspark.sql import SparkSession

TABLES = ["plans", "customers", "subscriptions", "billing_invoices", "support_tickets", "team_members",
          "payment_attempts", "subscription_seats", "user_activity_logs", "product_events"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    checkpoints = tempfile.mkdtemp(prefix="seatwise-test-ckpt-", dir="/tmp")
    session = (SparkSession.builder.master("local[4]").appName("seatwise-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.ui.enabled", "false")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.checkpoint.dir", checkpoints)
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(checkpoints)
    yield session


def duck_for(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


@pytest.fixture(scope="session")
def duck_cache():
    cache = {}

    def get(folder):
        if folder not in cache:
            cache[folder] = duck_for(folder)
        return cache[folder]
    return get
