"""Date parsing for price-history text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English weekday abbreviations that may lead a history date ('Mon Sep 02 2024').
_WEEKDAY = r"(?i)^(mon|tue|wed|thu|fri|sat|sun)\s+"


def parse_history_date(c: Column) -> Column:
    """'Ddd Mmm d yyyy' or 'Mmm d yyyy' (day of one or two digits) to a date.

    The weekday is dropped unchecked; Spark's parser rejects weekday names
    while parsing, so it is removed first. Anything else is NULL.
    """
    s = F.trim(c)
    s = F.regexp_replace(s, _WEEKDAY, "")
    ok = s.rlike(r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{4}$")
    return F.when(ok, F.try_to_date(s, "MMM d yyyy"))


def iso_midnight(d: Column) -> Column:
    """A date as ISO text at midnight, 'yyyy-MM-ddT00:00:00'."""
    return F.date_format(d, "yyyy-MM-dd'T'00:00:00")


def days_between(later: Column, earlier: Column) -> Column:
    return F.datediff(later, earlier)
