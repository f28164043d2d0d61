"""The analyses, one module per subject.

Every analysis is a function of DataFrames returning a lazy DataFrame; the
``run_<name>(spark, folder)`` companions read a snapshot folder and call it with the
snapshot's parameters.
"""

# The reporting instant of a snapshot: its product events cover calendar 2024, and
# "recent" windows (last 6 months, last 90 days) are measured back from here.
SNAPSHOT_AS_OF = "2025-01-01 00:00:00"
