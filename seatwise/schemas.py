"""Declared schemas of the relational tables and the raw event documents.

Reading with a declared schema (never inference) keeps types stable across files and
lets Spark prune columns at the scan.
"""

from pyspark.sql import types as T

_L, _S, _TS, _D = T.LongType(), T.StringType(), T.TimestampType(), T.DateType()
MONEY = T.DecimalType(12, 2)
# Sums of money keep ten more integer digits, as Spark's own sum of decimal(12,2) does.
MONEY_SUM = T.DecimalType(22, 2)


def _struct(*fields):
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PLANS = _struct(("plan_id", _L), ("plan_name", _S), ("plan_tier", _S), ("monthly_price_usd", MONEY))
CUSTOMERS = _struct(("customer_id", _L), ("company_name", _S), ("contact_email", _S),
                    ("created_at", _TS), ("churned_at", _TS))
SUBSCRIPTIONS = _struct(("subscription_id", _L), ("customer_id", _L), ("plan_id", _L), ("status", _S),
                        ("created_at", _TS), ("start_date", _D), ("end_date", _D))
BILLING_INVOICES = _struct(("invoice_id", _L), ("subscription_id", _L), ("issued_at", _TS),
                           ("total_usd", MONEY), ("status", _S))
SUPPORT_TICKETS = _struct(("ticket_id", _L), ("customer_id", _L), ("created_at", _TS), ("priority", _S),
                          ("channel", _S), ("subject", _S))
TEAM_MEMBERS = _struct(("member_id", _L), ("customer_id", _L), ("email", _S), ("role", _S),
                       ("invited_at", _TS))
PAYMENT_ATTEMPTS = _struct(("attempt_id", _L), ("invoice_id", _L), ("attempted_at", _TS), ("outcome", _S), ("method", _S))
SUBSCRIPTION_SEATS = _struct(("change_id", _L), ("subscription_id", _L), ("changed_at", _TS), ("seats", _L))
# Raw document exports: one JSON document per line with its arrival time.
RAW_DOCUMENTS = _struct(("_id", _S), ("doc", _S), ("received_at", _TS))

TABLES = {
    "plans": PLANS,
    "customers": CUSTOMERS,
    "subscriptions": SUBSCRIPTIONS,
    "billing_invoices": BILLING_INVOICES,
    "support_tickets": SUPPORT_TICKETS,
    "team_members": TEAM_MEMBERS,
    "payment_attempts": PAYMENT_ATTEMPTS,
    "subscription_seats": SUBSCRIPTION_SEATS,
    "user_activity_logs": RAW_DOCUMENTS,
    "product_events": RAW_DOCUMENTS,
}

# Fields read from an activity document. Each is a VARIANT so that its JSON type
# (integer, text, number, object, null) survives parsing and the field rules can
# dispatch on it.
ACTIVITY_DOCUMENT = T.StructType([
    T.StructField("customer_id", T.VariantType()),
    T.StructField("customerId", T.VariantType()),
    T.StructField("member_id", T.VariantType()),
    T.StructField("userId", T.VariantType()),
    T.StructField("event_type", T.VariantType()),
    T.StructField("timestamp", T.VariantType()),
    T.StructField("session_duration_sec", T.VariantType()),
    T.StructField("plan_tier", T.VariantType()),
])

PRODUCT_EVENT_DOCUMENT = T.StructType([
    T.StructField("user_id", T.VariantType()),
    T.StructField("customer_id", T.VariantType()),
    T.StructField("event_type", T.VariantType()),
    T.StructField("timestamp", T.VariantType()),
    T.StructField("session_duration", T.VariantType()),
])

NORMALIZED_ACTIVITY = _struct(("_id", _S), ("customer_id", _L), ("member_id", _L), ("event_type", _S),
                              ("event_ts", _TS), ("session_duration_sec", T.DoubleType()),
                              ("plan_tier", _S), ("received_at", _TS))
CLEAN_EVENTS = _struct(("user_id", _L), ("customer_id", _L), ("event_type", _S), ("timestamp", _TS),
                       ("session_duration", T.DoubleType()))
