"""Text helpers for account matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def email_domain(email: Column) -> Column:
    """Text between the first '@' and the next '@' or the end; '' without '@'; NULL for NULL."""
    return F.split_part(email, F.lit("@"), F.lit(2))


def folded_name(name: Column) -> Column:
    """Company name compared without case; white space is kept."""
    return F.lower(name)
