"""Relational tables of one snapshot, read from Parquet with declared schemas."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from seatwise import schemas
from seatwise.session import pin_utc


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet`` with the table's declared schema.

    Filters and projections applied later are pushed into this scan by Catalyst.
    """
    schema = schemas.TABLES[name]
    return spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Give CPU-heavy per-row work (such as JSON parsing) at least one task per core.

    A scan yields one partition per file split, and an unsplittable file (one Parquet
    row group) is a single task however many cores there are. When a batch input has
    fewer partitions than the session's default parallelism it is redistributed
    round-robin; inputs with enough partitions, the normal case for large tables, pass
    through untouched.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


class Snapshot:
    """Lazy access to every table of one snapshot folder.

    Each property is an unexecuted scan; touching a table costs nothing until an
    action runs, and each analysis reads only the columns it uses.
    """

    def __init__(self, spark: SparkSession, folder: str):
        pin_utc(spark)
        self.spark = spark
        self.folder = folder

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @cached_property
    def plans(self) -> DataFrame:
        return self.table("plans")

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def subscriptions(self) -> DataFrame:
        return self.table("subscriptions")

    @cached_property
    def invoices(self) -> DataFrame:
        return self.table("billing_invoices")

    @cached_property
    def tickets(self) -> DataFrame:
        return self.table("support_tickets")

    @cached_property
    def members(self) -> DataFrame:
        return self.table("team_members")

    @cached_property
    def payment_attempts(self) -> DataFrame:
        return self.table("payment_attempts")

    @cached_property
    def seat_changes(self) -> DataFrame:
        return self.table("subscription_seats")

    @cached_property
    def activity_lines(self) -> DataFrame:
        return self.table("user_activity_logs")

    @cached_property
    def product_event_lines(self) -> DataFrame:
        return self.table("product_events")
