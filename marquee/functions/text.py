"""String and list expressions over catalogue columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def empty_string_list() -> Column:
    return F.array().cast("array<string>")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def list_elements(c: Column | str, sep: str = ",") -> Column:
    """Split a comma list, in written order, dropping empty elements; null stays null.

    Elements are kept exactly as written (no trimming or case change), so ``' Drama'`` is its own value.
    """
    parts = F.split(_col(c), sep, -1)
    return F.filter(parts, lambda x: x != F.lit(""))


def list_elements_or_empty(c: Column | str, sep: str = ",") -> Column:
    """As :func:`list_elements`, but a null list becomes ``[]``."""
    return F.coalesce(list_elements(c, sep), empty_string_list())


def person_number(nconst: Column | str) -> Column:
    """The integer written by the digits after the last ``m`` of a person id, or null when there are none."""
    tail = F.substring_index(_col(nconst), "m", -1)
    has_m = F.instr(_col(nconst), "m") > 0
    digits = F.when(has_m & tail.rlike("^[0-9]+$"), tail)
    return digits.try_cast("bigint")


def rating_as_text(c: Column | str) -> Column:
    """A rating written with one decimal place, as the text dumps hold it (``9.5``, ``10.0``)."""
    return F.format_string("%.1f", _col(c))
