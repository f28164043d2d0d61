"""Incremental readers of feed folders (new Parquet files are new input)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from seatwise import schemas
from seatwise.session import pin_utc


def feed(spark: SparkSession, folder: str, schema: StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    pin_utc(spark)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def raw_lines(spark: SparkSession, folder: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Raw document lines (_id, doc, received_at)."""
    return feed(spark, folder, schemas.RAW_DOCUMENTS, max_files_per_trigger)


def start(writer, trigger: str | None):
    """Start with ``trigger``: None or 'available_now' processes what is there and stops;
    otherwise a processing-time interval such as '1 minute'."""
    if trigger in (None, "available_now"):
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime=trigger).start()
