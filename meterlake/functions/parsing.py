"""Text-to-value rules of the loader, as column expressions.

Amounts: '' is a missing amount; otherwise the text must be a plain decimal
number (optional sign, digits with an optional fraction, optional exponent) that
fits a 32-bit float without overflowing or underflowing to zero. 'NaN', '1.5f',
'1,5', '1e50' and ' ' are invalid.

Timestamps: a full ISO date, optionally 'T' or one space and HH:MM:SS with up to
six fractional digits, then optionally 'Z', 'UTC' or a numeric offset (+HH,
+HH:MM). Zoneless text is UTC. The grammar is checked with a regular expression
before the cast, because Spark's cast also accepts forms like '2022' or '12:30:00'.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
TIMESTAMP_PATTERN = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})(?:[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?))?(Z|UTC|[+-][0-9]{2}(?::[0-9]{2})?)?\z"

_INF = float("inf")


def amount_value(text: Column) -> Column:
    """The 32-bit value of valid amount text; NULL for '' and for invalid text."""
    value = F.when(text.rlike(AMOUNT_PATTERN), text.try_cast("float"))
    mantissa = F.regexp_extract(text, r"^[^eE]*", 0)
    underflow = (value == F.lit(0.0)) & mantissa.rlike("[1-9]")
    overflow = F.abs(value) == F.lit(_INF)
    return F.when(~underflow & ~overflow, value)


def amount_valid(text: Column) -> Column:
    """'' or a decimal number that fits a float."""
    return (text == F.lit("")) | amount_value(text).isNotNull()


def timestamp_value(text: Column) -> Column:
    """The instant of valid timestamp text; NULL when the text is not in the grammar.

    One regular expression checks the grammar; the text is then normalised with
    plain substring operations (a time of 00:00:00 for a bare date, 'Z' when no
    zone is given) and cast, so zoneless text is UTC whatever the session zone.
    """
    date = F.substring(text, 1, 10)
    rest = F.substr(text, F.lit(11))
    has_time = F.substring(rest, 1, 1).isin("T", " ")
    body = F.when(has_time, F.concat(date, F.lit(" "), F.substr(rest, F.lit(2)))).otherwise(
        F.concat(date, F.lit(" 00:00:00"), rest)
    )
    has_zone = rest.contains("+") | rest.contains("-") | rest.endswith("Z") | rest.endswith("UTC")
    canonical = F.when(has_zone, body).otherwise(F.concat(body, F.lit("Z")))
    return F.when(text.rlike(TIMESTAMP_PATTERN), canonical.try_cast("timestamp"))


def timestamp_of_form(text: Column, pattern: str) -> Column:
    """The instant of text written exactly in a datetime pattern such as 'yyyyMMdd', in the session zone; else NULL."""
    instant = F.try_to_timestamp(text, F.lit(pattern))
    return F.when(F.date_format(instant, pattern) == text, instant)
