"""Column expressions that split ride lines and cut calendar keys.

All results are text. Splitting uses ``get`` on the split array, so a missing
field is NULL under ANSI mode as well as without it, and an empty field stays
``''``. Calendar keys are cut from the pickup time text without parsing it, so
they do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.schema import RAW_FIELDS


def ride_fields(line: Column) -> list[Column]:
    """The eight positional ride fields of a comma-separated line.

    No quoting, trimming or typing; fields past the eighth are ignored and a
    carriage return stays in the field it ends.
    """
    parts = F.split(line, ",", -1)
    return [F.get(parts, i).alias(name) for i, name in enumerate(RAW_FIELDS)]


def calendar_keys(pickup_datetime: Column) -> dict[str, Column]:
    """The five calendar keys of a pickup time text.

    ``pickup_year``, ``pickup_year_month`` and ``pickup_date`` are its first 4,
    7 and 10 characters; ``hour`` is the text before its first ``:``;
    ``pickup_hour`` is the second space-separated token of ``hour``, NULL when
    there is none. Date-only, ``T``-form and empty times therefore get a NULL
    ``pickup_hour``.
    """
    hour = F.substring_index(pickup_datetime, ":", 1)
    return {
        "pickup_year": F.substring(pickup_datetime, 1, 4),
        "pickup_year_month": F.substring(pickup_datetime, 1, 7),
        "pickup_date": F.substring(pickup_datetime, 1, 10),
        "hour": hour,
        "pickup_hour": F.get(F.split(hour, " ", -1), 1),
    }


# Fares are read exactly into this type: 24 integer digits and 6 decimals.
FARE_TYPE = T.DecimalType(30, 6)

# A plain decimal number: optional sign, digits with an optional point, no exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def fare_value(fare_amount: Column) -> Column:
    """The fare as an exact decimal, NULL when the text is no plain number.

    Surrounding spaces are ignored; the value is rounded half away from zero
    to 6 places. ``''``, ``abc``, ``$12.50`` and ``NaN`` are no fare. Numbers
    with more than 24 integer digits don't fit; :func:`vast_fare` reads those.
    """
    text = F.trim(fare_amount)
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(FARE_TYPE))


def plain_number(text: Column) -> Column:
    """A text as a double, NULL unless it is a plain decimal number; surrounding spaces are ignored."""
    return F.when(F.trim(text).rlike(PLAIN_DECIMAL), F.trim(text).try_cast("double"))


def vast_fare(fare_amount: Column) -> Column:
    """A plain number too long for :func:`fare_value`, as a double; NULL for every other text."""
    return F.when(fare_value(fare_amount).isNull(), plain_number(fare_amount))


def fare_number(fare_amount: Column) -> Column:
    """The fare as a double, whatever its length, for uses that need no exact sum."""
    return F.coalesce(fare_value(fare_amount).cast("double"), vast_fare(fare_amount))


def utc_instant(text: Column) -> Column:
    """Timestamp of a ``YYYY-MM-DD HH:MM:SS UTC`` text, NULL for any other form.

    The zone is parsed from the text itself, so the result does not depend on
    the session time zone. Impossible dates and times give NULL.
    """
    exact = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} UTC\z")
    return F.when(exact, F.try_to_timestamp(text, F.lit("yyyy-MM-dd HH:mm:ss z")))


MICROS_PER_HOUR = 3_600_000_000


def utc_hour_start(ts: Column) -> Column:
    """``ts`` truncated to the start of its hour in UTC, whatever the session zone."""
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))
