"""seatwise: subscription and product analytics on Spark.

Each analysis is a function from DataFrames to a DataFrame, built from Spark's own
operators so that Catalyst plans, prunes and distributes the work. The modules are:

- ``sources``: declared-schema readers for the relational tables and raw event exports,
  a JDBC reader, a CSV sink and tables of changes.
- ``functions``: column expressions shared by the analyses (document field rules,
  e-mail domains, calendar buckets, exact rounding, the chi-square statistic).
- ``operators``: reusable relational building blocks (as-of predecessor join, bucketed
  time-range counts, distributed ordinal ranks, connected components, check reports).
- ``plans``: the analyses themselves, one module per subject area.
- ``streaming``: Structured Streaming versions of the ingest and live aggregates.
"""

__version__ = "0.1.0"
