"""Price-history text as an array of typed events, and what follows from it.

A history reads 'Sold, €450,000, Mon Sep 02 2024; Sale Agreed, ...; Created, ...',
newest first. Everything here is an array expression evaluated per row, so no
explode and no shuffle is needed to derive sale facts from a history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hearth.functions.dates import parse_history_date
from hearth.functions.text import parse_money

# Event names an asking price at sale may be read from (exact case).
ASKING_EVENTS = ["Sale Agreed", "Price Drop", "Created"]


def history_pieces(text: Column) -> Column:
    """The ';'-separated entries, trimmed, empty ones dropped, in text order."""
    return F.filter(F.transform(F.split(text, ";"), lambda x: F.trim(x)), lambda x: x != "")


def _event(piece: Column, pos: Column) -> Column:
    # change, then the amount (which may itself hold commas), then the date after
    # the last comma; a piece needs two separators to carry a price and a date.
    two = piece.rlike(r"^[^,]*,.*,[^,]*$")
    middle = F.regexp_extract(piece, r"^[^,]*,(.*),[^,]*$", 1)
    date_text = F.trim(F.regexp_extract(piece, r",([^,]*)$", 1))
    amount = F.regexp_extract(piece, "€\\s*([0-9][0-9,.]*)", 1)
    price = F.when(amount != "", parse_money(amount)).when(two, parse_money(middle))
    return F.struct(
        pos.cast("int").alias("pos"),
        F.trim(F.regexp_extract(piece, r"^([^,]*)", 1)).alias("change"),
        price.alias("price"),
        F.when(two, parse_history_date(date_text)).alias("event_date"),
    )


def history_events(text: Column) -> Column:
    """array<struct<pos int, change string, price double, event_date date>>."""
    return F.transform(history_pieces(text), lambda p, i: _event(p, i))


def history_date_texts(text: Column) -> Column:
    """Date text of each entry (after its last comma), for entries with two separators."""
    pieces = F.filter(history_pieces(text), lambda p: p.rlike(r"^[^,]*,.*,[^,]*$"))
    return F.transform(pieces, lambda p: F.trim(F.regexp_extract(p, r",([^,]*)$", 1)))


def price_details(events: Column) -> Column:
    """Sale facts of one history: struct(sold_price, sold_date, asking_at_sale, first_list_date).

    The Sold entry is the first whose change starts with 'sold' (any case);
    asking_at_sale is the price of the first older Sale Agreed / Price Drop /
    Created entry; first_list_date is the earliest date from the newest entry
    up to and including the Sold entry, or over all entries when never sold.
    ``events`` should be a column reference (see :func:`with_price_details`):
    it is read several times.
    """
    return _details_from(events, _sold_index(events))


def _sold_index(events: Column) -> Column:
    """1-based position of the first Sold entry, 0 when there is none."""
    return F.array_position(F.transform(events, lambda e: F.lower(e["change"]).startswith("sold")), True)


def _details_from(events: Column, sold_idx: Column) -> Column:
    n = F.size(events)
    has_sold = sold_idx > 0
    sold = F.when(has_sold, F.try_element_at(events, sold_idx.cast("int")))
    older = F.when(has_sold & (sold_idx < n), F.slice(events, (sold_idx + 1).cast("int"), n))
    asking = F.try_element_at(F.filter(older, lambda e: e["change"].isin(*ASKING_EVENTS)), F.lit(1))
    upto = F.when(has_sold, F.slice(events, F.lit(1), sold_idx.cast("int"))).otherwise(events)
    first_list = F.array_min(F.transform(upto, lambda e: e["event_date"]))
    return F.struct(
        sold["price"].alias("sold_price"),
        sold["event_date"].alias("sold_date"),
        asking["price"].alias("asking_at_sale"),
        first_list.alias("first_list_date"),
    )


def with_price_details(df: DataFrame, history: str = "price_changes") -> DataFrame:
    """Add the four sale facts of ``history`` as columns.

    The history is parsed once into an events column and the Sold entry found
    once, each in its own projection; the optimizer keeps such projections
    apart when merging them would repeat costly expressions, so every entry
    is parsed a single time and the generated code stays small.
    """
    staged = (df.withColumn("_events", history_events(F.col(history)))
              .withColumn("_sold_idx", _sold_index(F.col("_events"))))
    d = _details_from(F.col("_events"), F.col("_sold_idx"))
    return (staged.withColumn("_details", d)
            .withColumn("sold_price", F.col("_details.sold_price"))
            .withColumn("sold_date", F.col("_details.sold_date"))
            .withColumn("asking_at_sale", F.col("_details.asking_at_sale"))
            .withColumn("first_list_date", F.col("_details.first_list_date"))
            .drop("_events", "_sold_idx", "_details"))


def render_events(events: Column) -> Column:
    """Events back to history text, 'change, €price, Ddd Mmm dd yyyy' joined by '; '."""
    return F.array_join(F.transform(events, lambda e: F.concat_ws(
        ", ", e["change"], F.concat(F.lit("€"), F.format_number(e["price"], 0)),
        F.date_format(e["event_date"], "EEE MMM dd yyyy"))), "; ")
