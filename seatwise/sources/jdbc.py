"""Relational store reader: tables over JDBC, read in parallel partitions.

Spark opens ``partitions`` connections, each reading one range of a numeric column,
so a large table loads in parallel instead of through one cursor. Filters and column
choices made later on the DataFrame are pushed into the SQL sent to the database.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from seatwise import schemas
from seatwise.session import pin_utc


def read_partitioned(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                     partitions: int, properties: Mapping[str, str] | None = None) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of ``column`` between ``lower`` and
    ``upper`` (rows outside the bounds still load, into the first and last ranges).
    ``properties`` carries the driver class and credentials; keep secrets out of code."""
    pin_utc(spark)
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", table)
              .option("partitionColumn", column).option("lowerBound", str(lower))
              .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    return reader.load()


def read_store_table(spark: SparkSession, url: str, name: str, key: str, lower: int, upper: int,
                     partitions: int, properties: Mapping[str, str] | None = None,
                     schema_prefix: str = "") -> DataFrame:
    """A snapshot table from the relational store, projected to its declared columns."""
    df = read_partitioned(spark, url, f"{schema_prefix}{name}", key, lower, upper, partitions, properties)
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schemas.TABLES[name].fields])
