"""Energy-rating scales, property-type groups and banding of listings."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid register energy ratings: graded letters and bare letters A..G.
VALID_ENERGY_RATINGS = [
    "A1", "A2", "A3", "B1", "B2", "B3", "C1", "C2", "C3", "D1", "D2", "E1", "E2", "F", "G",
    "A", "B", "C", "D", "E",
]

# 15-step energy scale (best to worst).
BER_SCALE_15 = {
    "A1": 15, "A2": 14, "A3": 13, "B1": 12, "B2": 11, "B3": 10, "C1": 9, "C2": 8, "C3": 7,
    "D1": 6, "D2": 5, "E1": 4, "E2": 3, "F": 2, "G": 1,
}

# 20-step energy scale including the bare letters (best to worst).
BER_SCALE_20 = {
    "A": 20, "A1": 19, "A2": 18, "A3": 17, "B": 16, "B1": 15, "B2": 14, "B3": 13,
    "C": 12, "C1": 11, "C2": 10, "C3": 9, "D": 8, "D1": 7, "D2": 6, "E": 5,
    "E1": 4, "E2": 3, "F": 2, "G": 1,
}

# Seven-step letter scale; a rating without a valid first letter scores 4.
BER_LETTERS_7 = {"A": 7, "B": 6, "C": 5, "D": 4, "E": 3, "F": 2, "G": 1}

BER_LETTERS = ["A", "B", "C", "D", "E", "F", "G"]
BER_CATEGORIES = BER_LETTERS + ["Unknown"]

# Property-type groups, matched on lower-cased trimmed text.
APARTMENT_TYPES = ["apartment", "studio", "duplex"]
HOUSE_TYPES = ["semi-d", "terrace", "detached", "end of terrace", "bungalow", "townhouse"]


def _lookup(mapping: dict, key: Column) -> Column:
    m = F.create_map(*[F.lit(x) for x in chain.from_iterable(mapping.items())])
    return F.try_element_at(m, key)


def norm_rating(c: Column) -> Column:
    return F.upper(F.trim(c))


def valid_energy_rating(c: Column) -> Column:
    """Trimmed upper-case rating when it is a known grade or bare letter, else NULL."""
    r = norm_rating(c)
    return F.when(r.isin(*VALID_ENERGY_RATINGS), r)


def ber_scale15(c: Column) -> Column:
    return _lookup(BER_SCALE_15, norm_rating(c)).cast("int")


def ber_scale20(c: Column) -> Column:
    return _lookup(BER_SCALE_20, norm_rating(c)).cast("int")


def ber_category(c: Column) -> Column:
    """First letter when it is A..G, else 'Unknown' (NULL rating too)."""
    first = F.substring(norm_rating(c), 1, 1)
    return F.when(first.isin(*BER_LETTERS), first).otherwise(F.lit("Unknown"))


def ber_letters7(c: Column) -> Column:
    first = F.substring(norm_rating(c), 1, 1)
    return F.coalesce(_lookup(BER_LETTERS_7, first), F.lit(4)).cast("int")


def property_type_group(c: Column) -> Column:
    """Apartment / House / Other / Unknown from the property type text."""
    t = F.lower(F.trim(c))
    return (F.when(c.isNull() | (t == ""), F.lit("Unknown"))
            .when(t.isin(*APARTMENT_TYPES), F.lit("Apartment"))
            .when(t.isin(*HOUSE_TYPES), F.lit("House"))
            .otherwise(F.lit("Other")))


def count_band(c: Column) -> Column:
    """Bed or bath band: Unknown, '1 or less', '2', '3', '4 or more'."""
    return (F.when(c.isNull(), F.lit("Unknown"))
            .when(c <= 1, F.lit("1 or less"))
            .when(c == 2, F.lit("2"))
            .when(c == 3, F.lit("3"))
            .when(c >= 4, F.lit("4 or more"))
            .otherwise(F.lit("Unknown")))


def size_band(c: Column) -> Column:
    """Floor-area band: Unknown, Small (< 50), Medium (< 100), Large."""
    return (F.when(c.isNull(), F.lit("Unknown"))
            .when(c < 50, F.lit("Small"))
            .when(c < 100, F.lit("Medium"))
            .otherwise(F.lit("Large")))
