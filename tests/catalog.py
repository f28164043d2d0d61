"""The analyses that have a reference SQL statement, found by name."""

from importlib import resources

from seatwise.plans import accounts, subscriptions
from seatwise.plans.reference_sql import reference_sql
SHARED = {"normalized_activity", "clean_product_events", "customer_event_totals_cte", "account_months_cte"}


def names_with_sql():
    files = resources.files("seatwise.plans").joinpath("sql").iterdir()
    names = sorted(p.name[:-4] for p in files if p.name.endswith(".sql"))
    return [n for n in names if n not in SHARED]


__all__ = ["names_with_sql", "reference_sql"]
