"""File sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def write_csv(df: DataFrame, path: str) -> None:
    """Write CSV parts with a header line, NULL as an empty field and text containing
    the separator or quotes quoted by doubling.

    Outer white space and microseconds are kept. ``path`` must not exist yet."""
    (df.write
     .option("header", True)
     .option("nullValue", "")
     .option("quote", '"')
     .option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
     .csv(path))


def write_counted(df: DataFrame, path: str, name: str, fmt: str = "parquet") -> int:
    """Write Parquet, or CSV as :func:`write_csv` does, and return the rows written, counted in the same pass."""
    obs = Observation(name)
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    if fmt == "csv":
        write_csv(observed, path)
    else:
        observed.write.parquet(path)
    return int(obs.get["rows"])
