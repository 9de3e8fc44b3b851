"""Listing ingestion: raw register crawl -> cleaned, enriched canonical listings.

The register crawl repeats listings across crawls and files. Cleaning keeps one
row per listing link (its latest crawl), types every field, and derives sale
facts from the price history. Enrichment attaches portal metadata and geocodes
by a normalised address key.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hearth.functions import text as tx
from hearth.functions.categories import valid_energy_rating
from hearth.operators.history import history_events, with_price_details
from hearth.operators.latest import ntz_micros, pick_per_key
from hearth.sources.store import staged, stored
from hearth.sources.tables import RAW_LISTINGS, read_table

log = logging.getLogger(__name__)

SQFT_TO_SQM = 0.092903

CLEAN_COLUMNS = [
    "url", "listing_id", "address", "asking_price", "beds", "baths", "property_type",
    "energy_rating", "eircode", "local_property_tax", "agency_name", "sold_price", "sold_date",
    "asking_at_sale", "first_list_date", "crawled_at",
]


# ---------------------------------------------------------------- cleaning

def latest_crawl_per_url(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One raw row per url: greatest crawled_at, then greatest crawl_file.

    Rows that still tie are told apart by their remaining fields in schema
    order (larger wins, NULL lowest), so every job picks the same row for a
    url whichever columns it goes on to use; ``columns`` selects those
    afterwards. The per-url reduction also collapses exact repeated rows (a
    file read twice), so no separate full-row distinct (and its extra
    shuffle) is needed.
    """
    picked = pick_per_key(raw.select(*RAW_LISTINGS.fieldNames()), ["url"],
                          [F.col("crawled_at"), F.col("crawl_file")], largest=True)
    if columns is not None:
        picked = picked.select(*dict.fromkeys(["url", "crawled_at", "crawl_file", *columns]))
    return picked


def clean_rows(rows: DataFrame) -> DataFrame:
    """Type and normalise raw crawl rows (one output row per input row).

    Only the outputs whose raw inputs are present are produced, so a caller
    that reads a few raw columns gets the matching cleaned columns and the
    scan stays pruned.
    """
    exprs = [
        ("url", "url", F.col("url")),
        ("listing_id", "url", tx.listing_id_from_url(F.col("url"))),
        ("address", "address", tx.clean_text(F.col("address"))),
        ("asking_price", "asking_price", tx.parse_money(F.col("asking_price"))),
        ("beds", "beds", tx.first_int(F.col("beds"))),
        ("baths", "baths", tx.first_int(F.col("baths"))),
        ("property_type", "property_type", tx.capitalise_words(tx.clean_text(F.col("property_type")))),
        ("energy_rating", "energy_rating", valid_energy_rating(F.col("energy_rating"))),
        ("eircode", "eircode", tx.eircode(tx.clean_text(F.col("eircode")))),
        ("local_property_tax", "local_property_tax", tx.parse_money(F.col("local_property_tax"))),
        ("agency_name", "agency_name", tx.clean_text(F.col("agency_name"))),
        ("sold_price", "price_changes", F.col("sold_price")),
        ("sold_date", "price_changes", F.col("sold_date")),
        ("asking_at_sale", "price_changes", F.col("asking_at_sale")),
        ("first_list_date", "price_changes", F.col("first_list_date")),
        ("crawled_at", "crawled_at", F.col("crawled_at")),
    ]
    present = set(rows.columns)
    if "price_changes" in present:
        rows = with_price_details(rows)
    return rows.select(*[e.alias(name) for name, src, e in exprs if src in present])


def clean_listings(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Cleaned listings, one row per url (see :func:`clean_rows`).

    ``columns`` limits the cleaned outputs to those derived from these raw
    columns; the latest row per url is still chosen on the whole raw row, so
    the choice does not depend on the columns asked for.
    """
    return clean_rows(latest_crawl_per_url(raw, columns))


def listing_rejects(cleaned: DataFrame) -> DataFrame:
    """Listings that cannot be loaded, with the reason."""
    reason = (F.when(F.col("url").isNull(), F.lit("missing url"))
              .when(F.col("address").isNull(), F.lit("missing address")))
    return cleaned.withColumn("reason", reason).where(F.col("reason").isNotNull())


def listing_ingest_clean(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned register listings: one typed row per listing link, latest crawl kept.

    Writes the table ``cleaned-listings`` and, for rows that can't be loaded, ``cleaned-listings-rejects``.
    """
    cleaned = stored(clean_listings(read_table(spark, base_dir, "raw_listings")).select(*CLEAN_COLUMNS), "cleaned-listings")
    stored(listing_rejects(cleaned), "cleaned-listings-rejects")
    return cleaned


def listing_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's history over all crawls: one version per period of equal prices and sale date.

    Every crawl stamp of a url is reduced to one row first, so a version window holds
    at most one row per crawl. Writes the table ``listing-versions``.
    """
    raw = read_table(spark, base_dir, "raw_listings").select(
        "url", "crawled_at", "crawl_file", "price_changes", tx.parse_money(F.col("asking_price")).alias("asking_price"))
    tracked = ["asking_price", "sold_price", "sold_date"]
    crawls = pick_per_key(with_price_details(raw), ["url", "crawled_at"],
                          [F.col(c) for c in ("crawl_file", "sold_date", "sold_price", "asking_price")], payload=tracked)
    in_order = Window.partitionBy("url").orderBy("crawled_at")
    state = crawls.select("url", "crawled_at", F.struct(*tracked).alias("state"))
    changed = state.withColumn("changed", (~F.col("state").eqNullSafe(F.lag("state").over(in_order))).cast("int"))
    versions = (changed.withColumn("version", F.sum("changed").over(in_order).cast("int")).groupBy("url", "version")
                .agg(F.min("crawled_at").alias("valid_from"), F.min("state").alias("state"), F.count("*").alias("crawls")))
    next_start = F.lead("valid_from").over(Window.partitionBy("url").orderBy("version"))
    return stored(versions.select("url", "version", "valid_from", next_start.alias("valid_to"), "state.*", "crawls"),
                  "listing-versions")


# ---------------------------------------------------------------- price history

def explode_price_events(rows: DataFrame, key: str = "url") -> DataFrame:
    """One row per price-history entry: key, pos, change, price, event_date."""
    return (rows.select(key, F.explode(history_events(F.col("price_changes"))).alias("e"))
            .select(key, "e.pos", "e.change", "e.price", "e.event_date"))


def price_history_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's price history as typed events, newest first (pos 0)."""
    rows = latest_crawl_per_url(read_table(spark, base_dir, "raw_listings"), ["price_changes"])
    return explode_price_events(rows)


def price_details_query(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale price, sale date, asking price at sale and first listing date per listing."""
    rows = latest_crawl_per_url(read_table(spark, base_dir, "raw_listings"), ["price_changes"])
    return with_price_details(rows).select("url", "sold_price", "sold_date", "asking_at_sale", "first_list_date")


# ---------------------------------------------------------------- enrichment

def floor_area_sqm(value, unit):
    """Floor area in m²: commas removed; a unit containing 'ft' is square feet;
    0 or unparsable gives NULL."""
    v = tx.number_text(value)
    v = F.when(F.lower(unit).contains("ft"), v * SQFT_TO_SQM).otherwise(v)
    return F.when(v != 0, v)


def latest_metadata_per_address(meta: DataFrame) -> DataFrame:
    """Portal metadata per address key: latest enriched_at, ties smallest link."""
    keyed = meta.select(tx.address_key(F.col("myhome_address")).alias("address_key"),
                        "enriched_at", "myhome_link", "myhome_latitude", "myhome_longitude",
                        "myhome_floor_area_value", "myhome_floor_area_unit")
    keyed = keyed.where(F.col("address_key").isNotNull())
    return pick_per_key(keyed, ["address_key"],
                        [-ntz_micros(F.col("enriched_at")), F.col("myhome_link").isNull(),
                         F.col("myhome_link")], largest=False,
                        payload=["myhome_link", "myhome_latitude", "myhome_longitude",
                                 "myhome_floor_area_value", "myhome_floor_area_unit", "enriched_at"])


def usable_geocodes(geo: DataFrame, key_fn=tx.address_key) -> DataFrame:
    """Geocodes per address key: latest answer with coordinates and a real match."""
    ok = geo.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
                   & (F.col("match_level") != "none"))
    keyed = ok.select(key_fn(F.col("query_address")).alias("address_key"), "geocoded_at",
                      "geocode_id", F.col("latitude").alias("geo_latitude"),
                      F.col("longitude").alias("geo_longitude"), "match_level")
    return pick_per_key(keyed, ["address_key"], [F.col("geocoded_at"), F.col("geocode_id")],
                        largest=True, payload=["geo_latitude", "geo_longitude", "match_level"])


def _plausible(lat, lon):
    return (lat.isNotNull() & lon.isNotNull() & ~((lat == 0) & (lon == 0))
            & lat.between(51, 56) & lon.between(-11, -5))


def enrich_listings(cleaned: DataFrame, meta: DataFrame, geo: DataFrame) -> DataFrame:
    """Canonical listings: cleaned rows + metadata + geocodes, all cleaned columns kept.

    Metadata and geocodes are reduced to one row per address key before the
    joins, so both joins are many-to-one; Spark broadcasts them only while
    their measured size is under the broadcast threshold.
    """
    m = latest_metadata_per_address(meta)
    g = usable_geocodes(geo)
    base = cleaned.withColumn("address_key", tx.address_key(F.col("address")))
    j = base.join(m, "address_key", "left").join(g, "address_key", "left")
    meta_ok = _plausible(F.col("myhome_latitude"), F.col("myhome_longitude"))
    area = floor_area_sqm(F.col("myhome_floor_area_value"), F.col("myhome_floor_area_unit"))
    price = F.coalesce(F.col("sold_price"), F.col("asking_price"))
    return (j.withColumn("latitude", F.when(meta_ok, F.col("myhome_latitude")).otherwise(F.col("geo_latitude")))
            .withColumn("longitude", F.when(meta_ok, F.col("myhome_longitude")).otherwise(F.col("geo_longitude")))
            .withColumn("floor_area_sqm", area)
            .withColumn("price_per_square_meter", F.round(F.try_divide(price, F.col("floor_area_sqm")), 2))
            .drop("myhome_latitude", "myhome_longitude", "geo_latitude", "geo_longitude",
                  "myhome_floor_area_value", "myhome_floor_area_unit", "enriched_at", "match_level"))


ENRICH_COLUMNS = ["url", "listing_id", "address", "latitude", "longitude", "floor_area_sqm",
                  "price_per_square_meter", "myhome_link"]


def canonical_listings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The wide canonical listings table (cleaned + enriched columns)."""
    cleaned = clean_listings(read_table(spark, base_dir, "raw_listings"))
    return enrich_listings(cleaned, read_table(spark, base_dir, "listing_metadata"),
                           read_table(spark, base_dir, "geocode_lookup"))


def listing_enrich_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical listings with coordinates, floor area and price per m².

    Writes the table ``listings``; rows without url or address go to ``listings-rejects``
    with their reason. The numbers of both are logged.
    """
    every = staged(canonical_listings(spark, base_dir), "listings-staged")
    rejects = stored(listing_rejects(every), "listings-rejects")
    loaded = stored(every.where("url is not null and address is not null"), "listings")
    log.info("listings: %d loaded, %d rejected", loaded.count(), rejects.count())
    return loaded.unionByName(rejects.drop("reason")).select(*ENRICH_COLUMNS)


def geocode_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Coordinates for each cleaned listing from the geocode lookup (NULL when none)."""
    latest = latest_crawl_per_url(read_table(spark, base_dir, "raw_listings"), ["address"])
    g = usable_geocodes(read_table(spark, base_dir, "geocode_lookup"), key_fn=tx.geocode_query_key)
    keyed = latest.select("url", tx.address_key(tx.clean_text(F.col("address"))).alias("address_key"))
    return (keyed.join(g, "address_key", "left")
            .select("url", F.col("geo_latitude").alias("latitude"),
                    F.col("geo_longitude").alias("longitude"), "match_level"))


# ---------------------------------------------------------------- reference SQL
#
# The same results stated in DuckDB SQL over the input tables (registered as
# views under their table names). Tests run these and compare them with the
# Spark plans above; they are written from the job definitions, not from the
# Spark code, so that the two derivations check each other.

def sql_squash(x: str) -> str:
    """SQL: trimmed text with inner white space collapsed."""
    return f"trim(regexp_replace({x}, '\\s+', ' ', 'g'))"


def sql_clean_text(x: str) -> str:
    """SQL: squashed text, with '', '--' and 'N/A' as NULL."""
    s = sql_squash(x)
    return f"(CASE WHEN {s} IN ('', '--', 'N/A') THEN NULL ELSE {s} END)"


def sql_money(x: str) -> str:
    """SQL: '€', ',' and white space removed; digits with at most one '.' as a number."""
    s = f"regexp_replace({x}, '[€,\\s]', '', 'g')"
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]*\\.?[0-9]*') AND regexp_matches({s}, '[0-9]') "
            f"THEN CAST({s} AS DOUBLE) END)")


def sql_first_int(x: str) -> str:
    """SQL: first run of ASCII digits as an integer."""
    return f"TRY_CAST(NULLIF(regexp_extract({x}, '[0-9]+', 0), '') AS INTEGER)"


def sql_history_date(x: str) -> str:
    """SQL: 'Ddd Mmm d yyyy' or 'Mmm d yyyy' to a date, else NULL."""
    s = f"regexp_replace(trim({x}), '^(?i)(mon|tue|wed|thu|fri|sat|sun)\\s+', '')"
    return (f"(CASE WHEN regexp_full_match({s}, '[A-Za-z]{{3}} [0-9]{{1,2}} [0-9]{{4}}') "
            f"THEN CAST(try_strptime({s}, '%b %d %Y') AS DATE) END)")


def sql_address_key(x: str) -> str:
    """SQL: lower case, trimmed, white space collapsed, no space before a comma."""
    return f"trim(lower(replace(regexp_replace({x}, '\\s+', ' ', 'g'), ' ,', ',')))"


def sql_capitalise_words(x: str) -> str:
    """SQL: lower-cased, each word split at spaces and hyphens capitalised."""
    w = (f"list_transform(string_split(lower({x}), ' '), lambda w: array_to_string("
         f"list_transform(string_split(w, '-'), lambda p: upper(left(p, 1)) || substr(p, 2)), '-'))")
    return f"array_to_string({w}, ' ')"


# Latest crawl row per url (ties: greatest crawl_file).
LATEST_CRAWL_CTE_SQL = """
latest AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT *, row_number() OVER (PARTITION BY url ORDER BY crawled_at DESC, crawl_file DESC,
        address DESC NULLS LAST, asking_price DESC NULLS LAST, beds DESC NULLS LAST, baths DESC NULLS LAST,
        property_type DESC NULLS LAST, energy_rating DESC NULLS LAST, eircode DESC NULLS LAST,
        local_property_tax DESC NULLS LAST, agency_name DESC NULLS LAST, agency_contact DESC NULLS LAST,
        price_changes DESC NULLS LAST) AS rn_
    FROM raw_listings) WHERE rn_ = 1
)"""

# Price-history entries of the latest crawl, one row per non-empty piece.
PRICE_EVENTS_CTE_SQL = LATEST_CRAWL_CTE_SQL + f""",
history_split AS (
  SELECT url, trim(unnest(string_split(price_changes, ';'))) AS piece,
         generate_subscripts(string_split(price_changes, ';'), 1) AS k
  FROM latest WHERE price_changes IS NOT NULL
),
events AS (
  SELECT url,
         CAST(row_number() OVER (PARTITION BY url ORDER BY k) - 1 AS INTEGER) AS pos,
         trim(regexp_extract(piece, '^([^,]*)', 1)) AS change,
         CASE WHEN regexp_matches(piece, '^[^,]*,.*,[^,]*$')
              THEN {sql_money("regexp_extract(piece, '^[^,]*,(.*),[^,]*$', 1)")} END AS price,
         CASE WHEN regexp_matches(piece, '^[^,]*,.*,[^,]*$')
              THEN {sql_history_date("regexp_extract(piece, ',([^,]*)$', 1)")} END AS event_date
  FROM history_split WHERE piece <> ''
)"""

# Sale facts per url from its events.
PRICE_DETAILS_CTE_SQL = PRICE_EVENTS_CTE_SQL + """,
sold_pos AS (
  SELECT url, min(pos) FILTER (WHERE lower(change) LIKE 'sold%') AS sp FROM events GROUP BY url
),
details AS (
  SELECT l.url,
         max(e.price) FILTER (WHERE e.pos = s.sp) AS sold_price,
         max(e.event_date) FILTER (WHERE e.pos = s.sp) AS sold_date,
         arg_min(e.price, e.pos) FILTER (WHERE e.pos > s.sp
             AND e.change IN ('Sale Agreed', 'Price Drop', 'Created')) AS asking_at_sale,
         min(e.event_date) FILTER (WHERE s.sp IS NULL OR e.pos <= s.sp) AS first_list_date
  FROM latest l LEFT JOIN sold_pos s ON l.url = s.url LEFT JOIN events e ON l.url = e.url
  GROUP BY l.url
)"""

_SQL_RATINGS = ", ".join(f"'{r}'" for r in [
    "A1", "A2", "A3", "B1", "B2", "B3", "C1", "C2", "C3", "D1", "D2", "E1", "E2", "F", "G",
    "A", "B", "C", "D", "E"])
_SQL_EIR = f"upper(regexp_replace({sql_clean_text('l.eircode')}, '\\s+', '', 'g'))"

# Cleaned listings, one row per url.
CLEANED_CTE_SQL = PRICE_DETAILS_CTE_SQL + f""",
cleaned AS (
  SELECT l.url,
         TRY_CAST(NULLIF(regexp_extract(l.url, '/([0-9]+)$', 1), '') AS BIGINT) AS listing_id,
         {sql_clean_text('l.address')} AS address,
         {sql_money('l.asking_price')} AS asking_price,
         {sql_first_int('l.beds')} AS beds,
         {sql_first_int('l.baths')} AS baths,
         {sql_capitalise_words(sql_clean_text('l.property_type'))} AS property_type,
         CASE WHEN upper(trim(l.energy_rating)) IN ({_SQL_RATINGS}) THEN upper(trim(l.energy_rating)) END
             AS energy_rating,
         CASE WHEN length({_SQL_EIR}) = 7 THEN substr({_SQL_EIR}, 1, 3) || ' ' || substr({_SQL_EIR}, 4) END
             AS eircode,
         {sql_money('l.local_property_tax')} AS local_property_tax,
         {sql_clean_text('l.agency_name')} AS agency_name,
         d.sold_price, d.sold_date, d.asking_at_sale, d.first_list_date, l.crawled_at
  FROM latest l JOIN details d ON l.url = d.url
)"""

# Canonical listings: cleaned rows with metadata, geocodes, floor area and price per m².
CANONICAL_CTE_SQL = CLEANED_CTE_SQL + f""",
meta AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT {sql_address_key('myhome_address')} AS akey, myhome_link, myhome_latitude, myhome_longitude,
           myhome_floor_area_value, myhome_floor_area_unit,
           row_number() OVER (PARTITION BY {sql_address_key('myhome_address')}
                              ORDER BY enriched_at DESC, myhome_link ASC NULLS LAST,
                                       myhome_latitude NULLS FIRST, myhome_longitude NULLS FIRST,
                                       myhome_floor_area_value NULLS FIRST, myhome_floor_area_unit NULLS FIRST)
             AS rn_
    FROM listing_metadata WHERE myhome_address IS NOT NULL) WHERE rn_ = 1
),
geo AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT {sql_address_key('query_address')} AS akey, latitude AS g_lat, longitude AS g_lon, match_level,
           row_number() OVER (PARTITION BY {sql_address_key('query_address')}
                              ORDER BY geocoded_at DESC, geocode_id DESC) AS rn_
    FROM geocode_lookup
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND match_level <> 'none') WHERE rn_ = 1
),
canonical_raw AS (
  SELECT c.*, m.myhome_link,
         CASE WHEN m.myhome_latitude IS NOT NULL AND m.myhome_longitude IS NOT NULL
                   AND NOT (m.myhome_latitude = 0 AND m.myhome_longitude = 0)
                   AND m.myhome_latitude BETWEEN 51 AND 56 AND m.myhome_longitude BETWEEN -11 AND -5
              THEN m.myhome_latitude ELSE g.g_lat END AS latitude,
         CASE WHEN m.myhome_latitude IS NOT NULL AND m.myhome_longitude IS NOT NULL
                   AND NOT (m.myhome_latitude = 0 AND m.myhome_longitude = 0)
                   AND m.myhome_latitude BETWEEN 51 AND 56 AND m.myhome_longitude BETWEEN -11 AND -5
              THEN m.myhome_longitude ELSE g.g_lon END AS longitude,
         TRY_CAST(trim(replace(m.myhome_floor_area_value, ',', '')) AS DOUBLE)
           * CASE WHEN lower(m.myhome_floor_area_unit) LIKE '%ft%' THEN {SQFT_TO_SQM} ELSE 1 END AS area_
  FROM cleaned c
  LEFT JOIN meta m ON {sql_address_key('c.address')} = m.akey
  LEFT JOIN geo g ON {sql_address_key('c.address')} = g.akey
),
canonical AS (
  SELECT * EXCLUDE (area_), NULLIF(area_, 0) AS floor_area_sqm,
         round(coalesce(sold_price, asking_price) / NULLIF(area_, 0), 2) AS price_per_square_meter
  FROM canonical_raw
)"""

LISTING_INGEST_CLEAN_SQL = "WITH " + CLEANED_CTE_SQL + f"\nSELECT {', '.join(CLEAN_COLUMNS)} FROM cleaned"

PRICE_HISTORY_EVENTS_SQL = "WITH " + PRICE_EVENTS_CTE_SQL + "\nSELECT url, pos, change, price, event_date FROM events"

PRICE_DETAILS_SQL = ("WITH " + PRICE_DETAILS_CTE_SQL
                     + "\nSELECT url, sold_price, sold_date, asking_at_sale, first_list_date FROM details")

LISTING_ENRICH_LOAD_SQL = "WITH " + CANONICAL_CTE_SQL + f"\nSELECT {', '.join(ENRICH_COLUMNS)} FROM canonical"

GEOCODE_JOIN_SQL = "WITH " + CLEANED_CTE_SQL + f""",
geo_q AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT regexp_replace({sql_address_key('query_address')}, ',\\s*ireland$', '') AS akey,
           latitude, longitude, match_level,
           row_number() OVER (PARTITION BY regexp_replace({sql_address_key('query_address')}, ',\\s*ireland$', '')
                              ORDER BY geocoded_at DESC, geocode_id DESC) AS rn_
    FROM geocode_lookup
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND match_level <> 'none') WHERE rn_ = 1
)
SELECT c.url, g.latitude, g.longitude, g.match_level
FROM cleaned c LEFT JOIN geo_q g ON {sql_address_key('c.address')} = g.akey"""
