"""Column functions for cleaning listing text.

All of them are plain Spark expressions, so they run inside whole-stage
code generation; none of them raises on bad input (bad values become NULL).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text values that mean "no value" in crawled fields.
MISSING_MARKERS = ["", "--", "N/A"]


def squash(c: Column) -> Column:
    """Trim and collapse inner runs of white space to one space."""
    return F.trim(F.regexp_replace(c, r"\s+", " "))


def clean_text(c: Column) -> Column:
    """Trimmed, space-collapsed text; blank markers ('', '--', 'N/A') become NULL."""
    s = squash(c)
    return F.when(~s.isin(*MISSING_MARKERS), s)


def is_blank_or_marker(c: Column) -> Column:
    """True when the trimmed text is '', '--' or 'N/A' (NULL stays NULL)."""
    return F.trim(c).isin(*MISSING_MARKERS)


def parse_money(c: Column) -> Column:
    """Money text to double: drop every '€', ',' and white space, then require
    digits with at most one '.' and at least one digit; anything else is NULL."""
    s = F.regexp_replace(c, r"[€,\s]", "")
    ok = s.rlike(r"^([0-9]+\.?[0-9]*|\.[0-9]+)$")
    return F.when(ok, s.try_cast("double"))


def first_int(c: Column) -> Column:
    """First run of ASCII digits as int; NULL when there is none."""
    return F.nullif(F.regexp_extract(c, r"([0-9]+)", 1), F.lit("")).try_cast("int")


def number_text(c: Column) -> Column:
    """Numeric text with thousands commas removed, as double; NULL when not a number."""
    s = F.trim(F.regexp_replace(c, ",", ""))
    return F.when(s.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), s.try_cast("double"))


def capitalise_words(c: Column) -> Column:
    """Lower-case, then capitalise every word split at spaces and hyphens
    ('semi-d' -> 'Semi-D', 'end of terrace' -> 'End Of Terrace')."""
    words = F.split(F.initcap(F.lower(c)), "-")
    return F.array_join(
        F.transform(words, lambda w: F.concat(F.upper(F.substring(w, 1, 1)), F.substring(w, 2, 1 << 30))),
        "-",
    )


def address_key(c: Column) -> Column:
    """Join key for addresses: lower case, trimmed, white space collapsed and no
    space before a comma, so case and spacing variants meet."""
    s = F.regexp_replace(F.regexp_replace(c, r"\s+", " "), r" ,", ",")
    return F.trim(F.lower(s))


def geocode_query_key(c: Column) -> Column:
    """Address key of a geocoder query, without a trailing ', ireland'."""
    return F.regexp_replace(address_key(c), r",\s*ireland$", "")


def slugify(c: Column) -> Column:
    """File-safe slug: trimmed, lower-cased, every character that is not a
    Unicode letter, digit, underscore or hyphen replaced by '-'."""
    return F.regexp_replace(F.lower(F.trim(c)), r"[^\p{L}\p{N}_-]", "-")


def eircode(c: Column) -> Column:
    """Upper case without spaces, then one space after the third character;
    NULL unless exactly 7 characters remain."""
    s = F.upper(F.regexp_replace(c, r"\s+", ""))
    return F.when(F.length(s) == 7, F.concat(F.substring(s, 1, 3), F.lit(" "), F.substring(s, 4, 4)))


def listing_id_from_url(c: Column) -> Column:
    """The digits after the last '/' of a listing link."""
    return F.nullif(F.regexp_extract(c, r"/([0-9]+)/?$", 1), F.lit("")).try_cast("bigint")


def town_of(address: Column) -> Column:
    """Town = text after the last comma of the address, trimmed, lower-cased."""
    return F.lower(F.trim(F.regexp_extract(address, r"([^,]*)$", 1)))
