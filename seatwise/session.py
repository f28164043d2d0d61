"""Session settings and the shared work area.

All analyses read timestamps as UTC instants and bucket them by UTC calendar, so the
session time zone is pinned to UTC before any plan is built. Intermediate tables that
cut lineage (iterative algorithms, idempotent merges, stream outputs) live under the
cluster's shared checkpoint folder, named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
TEXT_BATCH = 3_500_000


def builder(app_name: str = "seatwise", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the settings the analyses expect."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    return b


def pin_utc(spark: SparkSession) -> None:
    """Make calendar functions (dates, months, ISO weeks, hours) work in UTC."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def map_texts(rows: DataFrame, function: Callable, schema) -> DataFrame:
    """``rows.mapInArrow`` with batches of about ``TEXT_BATCH`` bytes; a limit that the session already has stays.

    A batch is held by the executor and, while the next one arrives, twice by its Python worker. At Spark's own
    limit, 64 MB, the batches of long texts take more memory than the work on them.
    """
    spark = rows.sparkSession
    if spark.conf.get(BATCH_BYTES, None) is None:
        spark.conf.set(BATCH_BYTES, str(TEXT_BATCH))
    return rows.mapInArrow(function, schema)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and intermediate tables.

    Uses the directory the cluster configured (``spark.checkpoint.dir`` or an explicit
    ``setCheckpointDir``). Only a local-mode session without one gets a private
    temporary folder; a cluster session without one is an error, because a folder on
    one machine is not visible to the executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="seatwise-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder under the shared checkpoint area for one run of ``label``."""
    return f"{checkpoint_root(spark).rstrip('/')}/seatwise/{label}/{uuid.uuid4().hex}"


def output_dir(out_dir: str) -> str:
    """A new folder under ``out_dir`` for the results of one run, named by its start time.

    The last folder by name holds the latest results; earlier ones stay as they are.
    """
    return f"{out_dir.rstrip('/')}/{dt.datetime.now(dt.timezone.utc):%Y-%m-%dT%H-%M-%S-%f}"
