"""Field rules for loosely typed JSON documents.

A document field arrives as a VARIANT that keeps its JSON type. These expressions turn
such a field into a typed column, giving NULL for anything outside the accepted forms.
Everything stays inside Spark's expression engine: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")


def json_type(v: Column) -> Column:
    """The JSON type of a variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, OBJECT<...>, VOID."""
    return F.schema_of_variant(v)


def is_present(v: Column) -> Column:
    """True when the field exists and is not JSON ``null``."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_number(v: Column) -> Column:
    t = json_type(v)
    return t.isin(*_INTEGER_TYPES, "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def json_string(v: Column) -> Column:
    """A JSON string kept exactly (case, white space, empty); any other type is NULL."""
    return F.when(json_type(v) == "STRING", F.try_variant_get(v, "$", "string"))


def json_id(v: Column) -> Column:
    """An identifier from a JSON integer or a string of ASCII digits, else NULL.

    The text form of the value must be digits to its very end. A number such as 12.0 can
    render as digits too, so the type is checked as well; only integers may be negative.
    """
    text = F.try_variant_get(v, "$", "string")
    return (F.when(text.rlike(r"^[0-9]+\z") & json_type(v).isin("STRING", *_INTEGER_TYPES), text.try_cast("bigint"))
            .when(text.rlike(r"^-[0-9]+\z") & json_type(v).isin(*_INTEGER_TYPES), text.try_cast("bigint")))


def json_double(v: Column) -> Column:
    """A JSON number as double; text and other types are NULL."""
    return F.when(is_number(v), F.try_variant_get(v, "$", "double"))


# Accepted timestamp texts: ISO-8601 with a zone ('Z' or +hh:mm / -hh:mm) and an
# optional fraction (digits after the sixth are cut) or without seconds, or 'YYYY-MM-DD HH:MM:SS' meaning UTC.
ISO_INSTANT_PATTERN = "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX"
ISO_MINUTE_PATTERN = "yyyy-MM-dd'T'HH:mmXXX"
UTC_WALL_CLOCK_PATTERN = "yyyy-MM-dd HH:mm:ssXXX"


def text_instant(s: Column) -> Column:
    """Parse an instant from text; impossible dates and other text give NULL.

    The zone-less form gets an explicit 'Z' so the result never depends on the
    session time zone.
    """
    return F.coalesce(
        F.try_to_timestamp(F.regexp_replace(s, r"(\.\d{6})\d+", "$1"), F.lit(ISO_INSTANT_PATTERN)),
        F.when(s.rlike(r"T\d{2}:\d{2}(Z|[+-]\d{2}:\d{2})\z"), F.try_to_timestamp(s, F.lit(ISO_MINUTE_PATTERN))),
        F.when(s.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"),
               F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit(UTC_WALL_CLOCK_PATTERN))),
    )


def epoch_millis_instant(v: Column) -> Column:
    """A JSON number read as milliseconds since the epoch (fractions kept to microseconds)."""
    micros = (F.try_variant_get(v, "$", "decimal(38,3)") * 1000).try_cast("bigint")
    return F.timestamp_micros(micros)


def _scalar_instant(v: Column) -> Column:
    t = json_type(v)
    return (F.when(t == "STRING", text_instant(F.try_variant_get(v, "$", "string")))
            .when(is_number(v), epoch_millis_instant(v)))


def json_instant(v: Column) -> Column:
    """An instant from ISO text, UTC wall-clock text, epoch milliseconds, or an
    Extended-JSON wrapper ``{"$date": <any of those>}``; everything else is NULL."""
    wrapped = F.variant_get(v, "$.$date", "variant")
    return F.when(json_type(v).startswith("OBJECT"), _scalar_instant(wrapped)).otherwise(_scalar_instant(v))


def first_present(primary: Column, alternate: Column) -> Column:
    """The primary field when it is present and not null, else the alternate field.

    The choice is made on presence alone, so a present but malformed primary value
    does not fall back to the alternate.
    """
    return F.when(is_present(primary), primary).otherwise(alternate)
