"""Column expressions that read raw lines of the ratings feed (``tconst<TAB>rating``).

A line is split at every tab.  It is a rating event when it has at least two fields, its first field is not
exactly ``tconst`` (a header line repeated mid-stream), and its second field, with characters up to U+0020
removed at both ends, is a finite decimal number.  Fields after the second are ignored; out-of-range numbers
stay valid here and are filtered only where a job needs votes on the 1..10 scale.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HEADER_FIELD = "tconst"

REASON_HEADER = "header"
REASON_MISSING_FIELD = "missing_field"
REASON_BAD_RATING = "bad_rating"


def line_fields(line: Column | str = "line") -> tuple[Column, Column]:
    """The first two fields of a line; the second is null if there is none."""
    c = F.col(line) if isinstance(line, str) else line
    return F.substring_index(c, "\t", 1), F.when(F.contains(c, F.lit("\t")), F.substring_index(F.substring_index(c, "\t", 2), "\t", -1))


def rating_value(field: Column) -> Column:
    """The decimal number of the rating field as a double, or null when there is none or it is not finite.

    A cast ignores outer characters up to U+0020 too, but would also take exponents, names and other notations.  All of
    these have letters, which differ in lower and upper case.
    """
    value = F.when(F.lower(field) == F.upper(field), field.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def reason_for(first_field: Column, second_field: Column, rating: Column) -> Column:
    """Why a line is not a rating event, checked in order; null for a valid event."""
    return (
        F.when(first_field == F.lit(HEADER_FIELD), F.lit(REASON_HEADER))
        .when(first_field.isNotNull() & second_field.isNull(), F.lit(REASON_MISSING_FIELD))
        .when(rating.isNull(), F.lit(REASON_BAD_RATING))
    )


def utc_minute_label(ts: Column | str) -> Column:
    """``yyyy-MM-ddTHH-mm`` of a timestamp's minute in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(F.convert_timezone(None, F.lit("UTC"), c), "yyyy-MM-dd'T'HH-mm")
