import datetime as dt
from decimal import Decimal

from seatwise import schemas

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    """A UTC instant from 'YYYY-MM-DD HH:MM:SS'."""
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def frame(spark, name, rows):
    return spark.createDataFrame(rows, schemas.TABLES[name])


def plans(spark):
    # Made-up price list for the tests.
    return frame(spark, "plans", [
        (1, "Free", "free", Decimal("0.00")), (2, "Team", "team", Decimal("49.00")),
        (3, "Business", "business", Decimal("199.00")), (4, "Team", "team", Decimal("39.00")),
        (5, "Custom", "enterprise", None), (6, "Growth", "team", Decimal("79.00"))])


def lines(spark, docs, start="2024-01-01 00:00:00"):
    """Raw document lines (_id, doc, received_at), one second apart."""
    t0 = ts(start)
    return frame(spark, "user_activity_logs",
                 [(f"id{i}", d, t0 + dt.timedelta(seconds=i)) for i, d in enumerate(docs)])
