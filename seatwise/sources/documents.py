"""Raw event document exports: JSON lines with an id and an arrival time.

Lines are parsed once with a declared schema of VARIANT fields, so the JSON type of
every field is known without a second parse, and only the fields an analysis uses are
extracted (Catalyst prunes the rest of the schema).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType

from seatwise import schemas
from seatwise.functions import documents as D
from seatwise.sources.tables import spread

_PARSE_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


_END = "end of line"


def _parse_objects(lines: DataFrame, columns: list[str | Column], schema: StructType) -> DataFrame:
    """The given columns and ``d``, the one JSON object each line holds, else NULL.

    The line is read as the first element of an array that ends with a marker. Blank lines, several objects and text behind an
    object move or hide the marker. The parsed array is a column of its own, so that each line is parsed once.
    """
    marked = StructType([*schema.fields, StructField(_END, BooleanType())])
    found = F.from_json(F.concat(F.lit("["), "doc", F.lit(f',{{"{_END}":true}}]')), ArrayType(marked), _PARSE_OPTIONS)
    parsed = spread(lines).select(*columns, found.alias("found"))
    alone = (F.size("found") == 2) & F.get("found", F.lit(1))[_END]
    return parsed.withColumn("d", F.when(alone, F.get("found", F.lit(0)))).drop("found")


def parse_activity(lines: DataFrame) -> DataFrame:
    """Typed fields of each activity line (before re-delivered lines are merged).

    Columns: _id, customer_id, member_id, event_type, event_ts, session_duration_sec,
    plan_tier, received_at, plus ``is_object`` (the line is a JSON object),
    ``has_timestamp`` (the timestamp field is present and not null) and ``doc_hash``
    (a hash of the line's text, which orders lines that arrived at the same instant).
    A line that is not a JSON object gives NULL in every field.
    """
    parsed = _parse_objects(lines, ["_id", "received_at", F.xxhash64("doc").alias("doc_hash")], schemas.ACTIVITY_DOCUMENT)
    ok = F.col("d").isNotNull()

    def field(expr):
        return F.when(ok, expr)

    return parsed.select(
        "_id",
        field(D.json_id(D.first_present(F.col("d.customer_id"), F.col("d.customerId")))).alias("customer_id"),
        field(D.json_id(D.first_present(F.col("d.member_id"), F.col("d.userId")))).alias("member_id"),
        field(D.json_string(F.col("d.event_type"))).alias("event_type"),
        field(D.json_instant(F.col("d.timestamp"))).alias("event_ts"),
        field(D.json_double(F.col("d.session_duration_sec"))).alias("session_duration_sec"),
        field(D.json_string(F.col("d.plan_tier"))).alias("plan_tier"),
        "received_at",
        ok.alias("is_object"),
        (ok & D.is_present(F.col("d.timestamp"))).alias("has_timestamp"),
        "doc_hash",
    )


NORMALIZED_COLUMNS = ["_id", "customer_id", "member_id", "event_type", "event_ts",
                      "session_duration_sec", "plan_tier", "received_at"]


def merge_redeliveries(parsed: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct _id: its earliest line (ties by the line's hash).

    One shuffle on _id, then one sort inside each partition picks the first line.
    Spark cuts the ``row_number() == 1`` window to the first line per _id inside each
    map task as well (a partial window group limit), so an _id delivered very many
    times sends at most one line per task across the shuffle. Columns a downstream
    analysis never reads are pruned before the shuffle.
    """
    first = Window.partitionBy("_id").orderBy("received_at", "doc_hash")
    return (parsed.withColumn("_line", F.row_number().over(first))
            .where(F.col("_line") == 1)
            .select(*NORMALIZED_COLUMNS, *extra))


def normalize_activity(lines: DataFrame) -> DataFrame:
    """Raw activity lines to typed documents, one row per distinct _id.

    customer_id comes from ``customer_id`` when present and not null, else
    ``customerId``; member_id from ``member_id``, else ``userId``. Ids are JSON
    integers or digit strings; event_type and plan_tier are JSON strings kept exactly;
    event_ts accepts ISO text with a zone, UTC wall-clock text, epoch milliseconds and
    ``{"$date": ...}`` wrappers; session_duration_sec is a JSON number.
    """
    return merge_redeliveries(parse_activity(lines))


def parse_product_events(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed fields of each product event line; duration NULL is kept (no fill yet).

    A line that is not a JSON object gives NULL in every field. ``keep`` names columns of ``lines`` to return as well.
    """
    parsed = _parse_objects(lines, list(keep), schemas.PRODUCT_EVENT_DOCUMENT)
    ok = F.col("d").isNotNull()

    def field(expr):
        return F.when(ok, expr)

    return parsed.select(
        *keep,
        field(D.json_id(F.col("d.user_id"))).alias("user_id"),
        field(D.json_id(F.col("d.customer_id"))).alias("customer_id"),
        field(D.json_string(F.col("d.event_type"))).alias("event_type"),
        field(D.json_instant(F.col("d.timestamp"))).alias("timestamp"),
        field(D.json_double(F.col("d.session_duration"))).alias("session_duration"),
    )
