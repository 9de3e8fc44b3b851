"""Field-level jobs over the crawl: parsing, scales, per-listing ratios and
history-derived facts. All are projections or single aggregations; none needs
a join unless it says so.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions import categories as cat
from hearth.functions import text as tx
from hearth.functions.dates import iso_midnight, parse_history_date
from hearth.functions.geo import km_to_city_centre
from hearth.operators.history import history_date_texts, history_events
from hearth.plans.listings import (CANONICAL_CTE_SQL, CLEAN_COLUMNS, CLEANED_CTE_SQL, PRICE_EVENTS_CTE_SQL,
                                   SQFT_TO_SQM, canonical_listings, clean_listings, latest_crawl_per_url,
                                   sql_address_key, sql_capitalise_words, sql_first_int, sql_history_date,
                                   sql_money, sql_squash)
from hearth.sources.tables import read_table

DEFAULT_AS_OF = dt.date(2025, 7, 1)


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "raw_listings")


# ---------------------------------------------------------------- parsing

def money_fields_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Asking price and property tax of every crawl row as numbers, beside the raw text."""
    return _raw(spark, base_dir).select(
        "url", F.col("asking_price").alias("asking_price_text"),
        tx.parse_money(F.col("asking_price")).alias("asking_price"),
        F.col("local_property_tax").alias("local_property_tax_text"),
        tx.parse_money(F.col("local_property_tax")).alias("local_property_tax"))


def beds_baths_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bed and bath counts for every distinct pair of raw bed/bath texts."""
    pairs = _raw(spark, base_dir).select("beds", "baths").distinct()
    return pairs.select("beds", "baths", tx.first_int(F.col("beds")).alias("beds_count"),
                        tx.first_int(F.col("baths")).alias("baths_count"))


def history_date_parse(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct date text of the price histories, parsed, with ISO text."""
    texts = (_raw(spark, base_dir).select(F.explode(history_date_texts(F.col("price_changes"))).alias("date_text"))
             .distinct())
    d = parse_history_date(F.col("date_text"))
    return texts.select("date_text", d.alias("parsed_date"), iso_midnight(d).alias("iso_text"))


def ber_scales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct raw energy rating on the 15- and 20-step scales, letter and 7-step scale."""
    r = _raw(spark, base_dir).select("energy_rating").distinct()
    c = F.col("energy_rating")
    return r.select("energy_rating", cat.ber_scale15(c).alias("scale15"), cat.ber_scale20(c).alias("scale20"),
                    cat.ber_category(c).alias("category"), cat.ber_letters7(c).alias("letters7"))


def property_type_normalise(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct property type text: display form and Apartment/House/Other/Unknown group."""
    t = _raw(spark, base_dir).select("property_type").distinct()
    c = F.col("property_type")
    return t.select("property_type", tx.capitalise_words(F.trim(c)).alias("display"),
                    cat.property_type_group(c).alias("type_group"))


def listing_slug(spark: SparkSession, base_dir: str) -> DataFrame:
    """File-safe slug of every distinct address (names listing images and scores)."""
    a = _raw(spark, base_dir).select("address").where(F.col("address").isNotNull()).distinct()
    return a.select("address", tx.slugify(F.col("address")).alias("slug"))


def price_per_sqm_units(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price per m² of each portal metadata row; square feet converted."""
    m = read_table(spark, base_dir, "listing_metadata")
    price = tx.parse_money(F.regexp_replace(F.col("myhome_asking_price"), r"^\s*AMV:\s*", ""))
    area = tx.number_text(F.col("myhome_floor_area_value"))
    area = F.when(F.lower(F.col("myhome_floor_area_unit")).contains("ft"), area * SQFT_TO_SQM).otherwise(area)
    out = m.select("myhome_link", price.alias("price"), area.alias("area_sqm"))
    return out.withColumn("ppsqm", F.round(F.try_divide(F.col("price"), F.nullif(F.col("area_sqm"), F.lit(0.0))), 2))


# ---------------------------------------------------------------- sale facts by pattern

_SOLD_WITH_DAY = r"Sold, €([0-9,]+), [A-Za-z]{3} ([A-Za-z]{3} [0-9]{2} [0-9]{4})"
_SOLD_NO_DAY = r"Sold, €([0-9,]+), ([A-Za-z]{3} [0-9]{2} [0-9]{4})"


def _pattern_fact(text: Column, event: str) -> Column:
    p1 = _SOLD_WITH_DAY.replace("Sold", event)
    p2 = _SOLD_NO_DAY.replace("Sold", event)
    hit1 = text.rlike(p1)
    price_txt = F.when(hit1, F.regexp_extract(text, p1, 1)).otherwise(F.regexp_extract(text, p2, 1))
    date_txt = F.when(hit1, F.regexp_extract(text, p1, 2)).otherwise(F.regexp_extract(text, p2, 2))
    price = F.nullif(F.regexp_replace(price_txt, ",", ""), F.lit("")).try_cast("double")
    date = F.when(date_txt != "", F.try_to_date(date_txt, "MMM dd yyyy"))
    return F.struct(price.alias("price"), date.alias("date"))


def sale_info_regex(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale and first-listing price/date found by pattern search in each distinct history text."""
    t = _raw(spark, base_dir).select("price_changes").where(F.col("price_changes").isNotNull()).distinct()
    sold = _pattern_fact(F.col("price_changes"), "Sold")
    created = _pattern_fact(F.col("price_changes"), "Created")
    return t.select("price_changes", sold["price"].alias("sale_price"), sold["date"].alias("sale_date"),
                    created["price"].alias("first_list_price"), created["date"].alias("first_list_date"))


# ---------------------------------------------------------------- per listing

def _cleaned(spark: SparkSession, base_dir: str, columns: list[str] | None = None) -> DataFrame:
    return clean_listings(_raw(spark, base_dir), columns)


def first_list_backfill(spark: SparkSession, base_dir: str, as_of: dt.date = DEFAULT_AS_OF) -> DataFrame:
    """First listing date, filled from sale date - 30 days or as_of - 30 days when missing."""
    c = _cleaned(spark, base_dir, ["price_changes"])
    filled = F.coalesce(F.col("first_list_date"), F.date_sub(F.col("sold_date"), 30), F.date_sub(F.lit(as_of), 30))
    return c.select("url", filled.alias("filled_first_list_date"),
                    F.col("first_list_date").isNull().alias("was_filled"))


def _ratio(a: Column, b: Column) -> Column:
    return F.when(b > 0, a / b)


def listing_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Price per bedroom, bathroom and m², floor area per bedroom and bathroom."""
    c = canonical_listings(spark, base_dir)
    price = F.coalesce(F.col("sold_price"), F.col("asking_price"))
    area = F.col("floor_area_sqm")
    return c.select("url", _ratio(price, F.col("beds")).alias("price_per_bedroom"),
                    _ratio(price, F.col("baths")).alias("price_per_bathroom"),
                    _ratio(price, area).alias("price_per_sqm"),
                    _ratio(area, F.col("beds")).alias("floor_area_per_bedroom"),
                    _ratio(area, F.col("baths")).alias("floor_area_per_bathroom"))


def category_bands(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bed, bath and floor-area bands of each listing."""
    c = canonical_listings(spark, base_dir)
    return c.select("url", cat.count_band(F.col("beds")).alias("bed_band"),
                    cat.count_band(F.col("baths")).alias("bath_band"),
                    cat.size_band(F.col("floor_area_sqm")).alias("size_band"))


def distance_to_city_centre(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distance in km from each listing to the city centre point."""
    c = canonical_listings(spark, base_dir)
    return c.select("url", km_to_city_centre(F.col("latitude"), F.col("longitude")).alias("km"))


def agency_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per estate agency: listings, mean days to sell, share sold.

    A dominant agency is one aggregation key; partial aggregation keeps it
    to one row per task before the shuffle.
    """
    c = _cleaned(spark, base_dir, ["agency_name", "price_changes"])
    key = F.lower(tx.squash(F.col("agency_name")))
    days = F.datediff(F.col("sold_date"), F.col("first_list_date"))
    return (c.where(F.col("agency_name").isNotNull()).groupBy(key.alias("agency_key"))
            .agg(F.count(F.lit(1)).alias("num_listings"), F.avg(days).alias("avg_selling_days"),
                 (F.count("sold_price") * 100.0 / F.count(F.lit(1))).alias("success_rate")))


def _render(c: Column, dtype: str) -> Column:
    if dtype == "double":
        whole = (c == F.floor(c)) & (F.abs(c) < 1e15)
        plain = F.regexp_replace(c.cast("decimal(38,12)").cast("string"), "0+$", "")
        return (F.when(whole, c.cast("bigint").cast("string"))
                .when(c.cast("string").contains("E"), plain).otherwise(c.cast("string")))
    if dtype == "date":
        return F.date_format(c, "yyyy-MM-dd")
    return c.cast("string")


def listing_input_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's cleaned input fields as one map column (NULL fields left out)."""
    c = _cleaned(spark, base_dir)
    types = dict(c.dtypes)
    fields = [f for f in CLEAN_COLUMNS if f not in ("url", "listing_id", "crawled_at")]
    m = F.create_map(*[x for f in fields for x in (F.lit(f), _render(F.col(f), types[f]))])
    return c.select("url", F.map_filter(m, lambda k, v: v.isNotNull()).alias("inputs"))


# ---------------------------------------------------------------- history metrics

def _latest_histories(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = latest_crawl_per_url(_raw(spark, base_dir), ["price_changes"])
    return rows.select("url", history_events(F.col("price_changes")).alias("ev"))


def price_adjustment_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing: number of price changes and % change against the first asking price."""
    h = _latest_histories(spark, base_dir).where(F.size("ev") > 0)
    ev = F.col("ev")
    created = F.filter(ev, lambda e: e["change"] == "Created")
    created_price = F.try_element_at(created, F.lit(-1))["price"]
    base = F.when(created_price != 0, created_price)
    newest_other = F.try_element_at(F.filter(ev, lambda e: ~F.lower(e["change"]).startswith("sold")), F.lit(1))
    priced = F.filter(ev, lambda e: e["price"].isNotNull())
    pcts = F.transform(priced, lambda e: (e["price"] - base) / base * 100)
    total = F.aggregate(pcts, F.lit(0.0), lambda a, x: a + x)
    return h.select(
        "url",
        F.size(F.filter(ev, lambda e: e["change"].isin("Price Drop", "Price Increase"))).cast("bigint").alias("num_changes"),
        ((newest_other["price"] - base) / base * 100).alias("total_pct"),
        F.when(base.isNotNull() & (F.size(pcts) > 0), total / F.size(pcts)).alias("avg_pct"))


def price_change_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing with two or more dated events: days between consecutive events."""
    h = _latest_histories(spark, base_dir)
    dates = F.array_sort(F.filter(F.transform(F.col("ev"), lambda e: e["event_date"]), lambda d: d.isNotNull()))
    h = h.select("url", dates.alias("d")).where(F.size("d") >= 2)
    n = F.size("d")
    gaps = F.transform(F.sequence(F.lit(2), n), lambda i: F.datediff(F.element_at("d", i), F.element_at("d", i - 1)))
    return h.select("url", (n - 1).cast("bigint").alias("num_gaps"),
                    (F.datediff(F.element_at("d", -1), F.element_at("d", 1)) / (n - 1)).alias("avg_gap_days"),
                    F.array_max(gaps).alias("max_gap_days"))


def area_prices(sales: DataFrame, as_of: dt.date) -> DataFrame:
    """Sales of (town, type_group, sold_price, sold_date) per town and type group, with 'All' for totals.

    Sales without a town count in totals over all towns only.
    """
    both = lambda c: F.explode(F.array_compact(F.array(F.col(c), F.lit("All")))).alias(c)
    rows = sales.select(both("town"), "type_group", "sold_price", "sold_date").select("town", both("type_group"), "sold_price", "sold_date")
    mean = lambda when: F.avg(F.when(when, F.col("sold_price")))
    since = lambda n: F.col("sold_date") >= F.date_sub(F.lit(as_of), n)
    areas = rows.groupBy("town", "type_group").agg(
        F.count("*").alias("sales"), *[mean(since(n)).alias(f"avg_{n}d") for n in (30, 90, 180)],
        mean(~since(30)).alias("avg_older"), F.avg("sold_price").alias("avg"))
    market = areas.where("town = 'All'").select("type_group", F.col("avg").alias("market"))
    older = F.nullif("avg_older", F.lit(0.0))
    return areas.join(market, "type_group").select(
        "town", "type_group", "sales", "avg_30d", "avg_90d", "avg_180d", "avg_older",
        ((F.col("avg_30d") - F.col("avg_older")) / older * 100).alias("change_pct"),
        (F.col("avg") / F.nullif("market", F.lit(0.0))).alias("market_ratio"))


def area_price_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recent sale prices per town and type group against older ones and the whole market."""
    sold = clean_listings(read_table(spark, base_dir, "raw_listings"),
                          ["address", "property_type", "price_changes"]).where("sold_price is not null")
    return area_prices(sold.select(tx.town_of(F.col("address")).alias("town"), cat.property_type_group(F.col("property_type"))
                                   .alias("type_group"), "sold_price", "sold_date"), DEFAULT_AS_OF)


def monthly_sales_volume(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales per town and calendar month, months without sales shown as zero."""
    c = clean_listings(_raw(spark, base_dir), ["address", "price_changes"])
    sold = c.where(F.col("sold_date").isNotNull() & F.col("address").isNotNull())
    month = F.trunc(F.col("sold_date"), "month")
    monthly = (sold.groupBy(tx.town_of(F.col("address")).alias("town"), month.alias("month"))
               .agg(F.count(F.lit(1)).alias("sales"), F.avg("sold_price").alias("avg_sold_price")))
    per_town = monthly.groupBy("town").agg(
        F.min("month").alias("lo"), F.max("month").alias("hi"),
        F.map_from_entries(F.collect_list(F.struct("month", F.struct("sales", "avg_sold_price")))).alias("m"))
    spine = per_town.select("town", "m", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    hit = F.try_element_at(F.col("m"), F.col("month"))
    return spine.select("town", "month", F.coalesce(hit["sales"], F.lit(0).cast("bigint")).alias("sales"),
                        hit["avg_sold_price"].alias("avg_sold_price"))


# ---------------------------------------------------------------- addresses

def distinct_addresses(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per property address (case/space variants collapsed), first crawl kept."""
    r = _raw(spark, base_dir).select("url", "crawled_at", "address", "price_changes")
    r = r.withColumn("address_key", tx.address_key(F.col("address"))).where(
        F.col("address_key").isNotNull() & (F.col("address_key") != ""))
    first = (r.groupBy("address_key")
             .agg(F.min(F.struct("crawled_at", "url", F.col("price_changes").isNotNull().alias("has_text"),
                                 "price_changes")).alias("f"),
                  F.count_distinct("url").alias("urls")))
    return first.select("address_key", F.col("f.url").alias("url"), F.col("f.crawled_at").alias("crawled_at"), "urls")


def url_lookup_by_address(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each crawl row with the portal link of the same address ('' when none)."""
    r = _raw(spark, base_dir).select("url", "crawled_at", "address")
    m = read_table(spark, base_dir, "listing_metadata")
    links = (m.select(tx.address_key(F.col("myhome_address")).alias("k"), "myhome_link")
             .where(F.col("k").isNotNull()).groupBy("k").agg(F.min("myhome_link").alias("portal_link")))
    j = r.join(links, tx.address_key(F.col("address")) == F.col("k"), "left")
    return j.select("url", "crawled_at", F.coalesce(F.col("portal_link"), F.lit("")).alias("portal_link"))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of the same results over the input tables; tests compare
# them with the Spark plans above.

MONEY_FIELDS_PARSE_SQL = f"""
SELECT url, asking_price AS asking_price_text, {sql_money('asking_price')} AS asking_price,
       local_property_tax AS local_property_tax_text, {sql_money('local_property_tax')} AS local_property_tax
FROM raw_listings"""

BEDS_BATHS_PARSE_SQL = f"""
SELECT beds, baths, {sql_first_int('beds')} AS beds_count, {sql_first_int('baths')} AS baths_count
FROM (SELECT DISTINCT beds, baths FROM raw_listings)"""

HISTORY_DATE_PARSE_SQL = f"""
WITH pieces AS (
  SELECT trim(unnest(string_split(price_changes, ';'))) AS piece FROM raw_listings
), texts AS (
  SELECT DISTINCT trim(regexp_extract(piece, ',([^,]*)$', 1)) AS date_text
  FROM pieces WHERE regexp_matches(piece, '^[^,]*,.*,[^,]*$')
)
SELECT date_text, {sql_history_date('date_text')} AS parsed_date,
       strftime({sql_history_date('date_text')}, '%Y-%m-%dT00:00:00') AS iso_text
FROM texts"""

BER_SCALES_SQL = """
WITH r AS (SELECT DISTINCT energy_rating, upper(trim(energy_rating)) AS r FROM raw_listings)
SELECT energy_rating,
       CAST(CASE r WHEN 'A1' THEN 15 WHEN 'A2' THEN 14 WHEN 'A3' THEN 13 WHEN 'B1' THEN 12 WHEN 'B2' THEN 11
            WHEN 'B3' THEN 10 WHEN 'C1' THEN 9 WHEN 'C2' THEN 8 WHEN 'C3' THEN 7 WHEN 'D1' THEN 6
            WHEN 'D2' THEN 5 WHEN 'E1' THEN 4 WHEN 'E2' THEN 3 WHEN 'F' THEN 2 WHEN 'G' THEN 1 END AS INTEGER)
         AS scale15,
       CAST(CASE r WHEN 'A' THEN 20 WHEN 'A1' THEN 19 WHEN 'A2' THEN 18 WHEN 'A3' THEN 17 WHEN 'B' THEN 16
            WHEN 'B1' THEN 15 WHEN 'B2' THEN 14 WHEN 'B3' THEN 13 WHEN 'C' THEN 12 WHEN 'C1' THEN 11
            WHEN 'C2' THEN 10 WHEN 'C3' THEN 9 WHEN 'D' THEN 8 WHEN 'D1' THEN 7 WHEN 'D2' THEN 6
            WHEN 'E' THEN 5 WHEN 'E1' THEN 4 WHEN 'E2' THEN 3 WHEN 'F' THEN 2 WHEN 'G' THEN 1 END AS INTEGER)
         AS scale20,
       CASE WHEN left(r, 1) IN ('A', 'B', 'C', 'D', 'E', 'F', 'G') THEN left(r, 1) ELSE 'Unknown' END AS category,
       CAST(CASE left(r, 1) WHEN 'A' THEN 7 WHEN 'B' THEN 6 WHEN 'C' THEN 5 WHEN 'D' THEN 4 WHEN 'E' THEN 3
            WHEN 'F' THEN 2 WHEN 'G' THEN 1 ELSE 4 END AS INTEGER) AS letters7
FROM r"""

PROPERTY_TYPE_NORMALISE_SQL = f"""
WITH t AS (SELECT DISTINCT property_type, lower(trim(property_type)) AS t FROM raw_listings)
SELECT property_type, {sql_capitalise_words('t')} AS display,
       CASE WHEN t IS NULL OR t = '' THEN 'Unknown'
            WHEN t IN ('apartment', 'studio', 'duplex') THEN 'Apartment'
            WHEN t IN ('semi-d', 'terrace', 'detached', 'end of terrace', 'bungalow', 'townhouse') THEN 'House'
            ELSE 'Other' END AS type_group
FROM t"""

LISTING_SLUG_SQL = """
SELECT address, regexp_replace(lower(trim(address)), '[^\\p{L}\\p{N}_-]', '-', 'g') AS slug
FROM (SELECT DISTINCT address FROM raw_listings WHERE address IS NOT NULL)"""

_SQL_AREA = ("(CASE WHEN regexp_full_match(trim(replace(myhome_floor_area_value, ',', '')), "
             "'[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
             "THEN CAST(trim(replace(myhome_floor_area_value, ',', '')) AS DOUBLE) END"
             f" * CASE WHEN lower(myhome_floor_area_unit) LIKE '%ft%' THEN {SQFT_TO_SQM} ELSE 1 END)")

PRICE_PER_SQM_UNITS_SQL = f"""
WITH m AS (
  SELECT myhome_link, {sql_money("regexp_replace(myhome_asking_price, '^\\s*AMV:', '')")} AS price,
         {_SQL_AREA} AS area_sqm
  FROM listing_metadata
)
SELECT myhome_link, price, area_sqm, round(price / NULLIF(area_sqm, 0), 2) AS ppsqm FROM m"""


def _sql_pattern(event: str, group: int) -> str:
    with_day = f"{event}, €([0-9,]+), [A-Za-z]{{3}} ([A-Za-z]{{3}} [0-9]{{2}} [0-9]{{4}})"
    no_day = f"{event}, €([0-9,]+), ([A-Za-z]{{3}} [0-9]{{2}} [0-9]{{4}})"
    return (f"(CASE WHEN regexp_matches(price_changes, '{with_day}') "
            f"THEN regexp_extract(price_changes, '{with_day}', {group}) "
            f"WHEN regexp_matches(price_changes, '{no_day}') "
            f"THEN regexp_extract(price_changes, '{no_day}', {group}) END)")


def _sql_pattern_price(event: str) -> str:
    return f"TRY_CAST(NULLIF(replace({_sql_pattern(event, 1)}, ',', ''), '') AS DOUBLE)"


def _sql_pattern_date(event: str) -> str:
    return f"CAST(try_strptime({_sql_pattern(event, 2)}, '%b %d %Y') AS DATE)"


SALE_INFO_REGEX_SQL = f"""
SELECT price_changes, {_sql_pattern_price('Sold')} AS sale_price, {_sql_pattern_date('Sold')} AS sale_date,
       {_sql_pattern_price('Created')} AS first_list_price, {_sql_pattern_date('Created')} AS first_list_date
FROM (SELECT DISTINCT price_changes FROM raw_listings WHERE price_changes IS NOT NULL)"""

FIRST_LIST_BACKFILL_SQL = "WITH " + CLEANED_CTE_SQL + """
SELECT url,
       CAST(coalesce(first_list_date, sold_date - INTERVAL 30 DAY, DATE '2025-07-01' - INTERVAL 30 DAY) AS DATE)
         AS filled_first_list_date,
       first_list_date IS NULL AS was_filled
FROM cleaned"""

LISTING_RATIOS_SQL = "WITH " + CANONICAL_CTE_SQL + """
SELECT url,
       CASE WHEN beds > 0 THEN coalesce(sold_price, asking_price) / beds END AS price_per_bedroom,
       CASE WHEN baths > 0 THEN coalesce(sold_price, asking_price) / baths END AS price_per_bathroom,
       CASE WHEN floor_area_sqm > 0 THEN coalesce(sold_price, asking_price) / floor_area_sqm END AS price_per_sqm,
       CASE WHEN beds > 0 THEN floor_area_sqm / beds END AS floor_area_per_bedroom,
       CASE WHEN baths > 0 THEN floor_area_sqm / baths END AS floor_area_per_bathroom
FROM canonical"""


def _sql_count_band(x: str) -> str:
    return (f"CASE WHEN {x} IS NULL THEN 'Unknown' WHEN {x} <= 1 THEN '1 or less' WHEN {x} = 2 THEN '2' "
            f"WHEN {x} = 3 THEN '3' ELSE '4 or more' END")


CATEGORY_BANDS_SQL = "WITH " + CANONICAL_CTE_SQL + f"""
SELECT url, {_sql_count_band('beds')} AS bed_band, {_sql_count_band('baths')} AS bath_band,
       CASE WHEN floor_area_sqm IS NULL THEN 'Unknown' WHEN floor_area_sqm < 50 THEN 'Small'
            WHEN floor_area_sqm < 100 THEN 'Medium' ELSE 'Large' END AS size_band
FROM canonical"""


def sql_haversine(lat1: str, lon1: str, lat2: str, lon2: str) -> str:
    """SQL: haversine distance in km, earth radius 6371."""
    return (f"(2 * 6371 * asin(sqrt(pow(sin(radians({lat2} - {lat1}) / 2), 2) + cos(radians({lat1})) "
            f"* cos(radians({lat2})) * pow(sin(radians({lon2} - {lon1}) / 2), 2))))")


DISTANCE_TO_CITY_CENTRE_SQL = "WITH " + CANONICAL_CTE_SQL + f"""
SELECT url, {sql_haversine('latitude', 'longitude', '53.3498053', '-6.2603097')} AS km FROM canonical"""

AGENCY_PERFORMANCE_SQL = "WITH " + CLEANED_CTE_SQL + f"""
SELECT lower({sql_squash('agency_name')}) AS agency_key, count(*) AS num_listings,
       avg(sold_date - first_list_date) AS avg_selling_days,
       100.0 * count(sold_price) / count(*) AS success_rate
FROM cleaned WHERE agency_name IS NOT NULL GROUP BY 1"""

PRICE_ADJUSTMENT_METRICS_SQL = "WITH " + PRICE_EVENTS_CTE_SQL + """,
per_url AS (
  SELECT url,
         arg_max(price, pos) FILTER (WHERE change = 'Created') AS created,
         count(*) FILTER (WHERE change IN ('Price Drop', 'Price Increase')) AS num_changes,
         arg_min(price, pos) FILTER (WHERE NOT lower(change) LIKE 'sold%') AS newest_price
  FROM events GROUP BY url
)
SELECT p.url, p.num_changes,
       (p.newest_price - NULLIF(p.created, 0)) / NULLIF(p.created, 0) * 100 AS total_pct,
       avg((e.price - NULLIF(p.created, 0)) / NULLIF(p.created, 0) * 100) AS avg_pct
FROM per_url p JOIN events e ON p.url = e.url
GROUP BY p.url, p.num_changes, p.newest_price, p.created"""

PRICE_CHANGE_GAPS_SQL = "WITH " + PRICE_EVENTS_CTE_SQL + """,
gaps AS (
  SELECT url, event_date - lag(event_date) OVER (PARTITION BY url ORDER BY event_date, pos DESC) AS gap
  FROM events WHERE event_date IS NOT NULL
)
SELECT url, count(gap) AS num_gaps, avg(gap) AS avg_gap_days, CAST(max(gap) AS INTEGER) AS max_gap_days
FROM gaps GROUP BY url HAVING count(gap) >= 1"""

MONTHLY_SALES_VOLUME_SQL = "WITH " + CLEANED_CTE_SQL + """,
sold AS (
  SELECT lower(trim(regexp_extract(address, '([^,]*)$', 1))) AS town,
         CAST(date_trunc('month', sold_date) AS DATE) AS month, sold_price
  FROM cleaned WHERE sold_date IS NOT NULL AND address IS NOT NULL
),
spans AS (SELECT town, min(month) AS lo, max(month) AS hi FROM sold GROUP BY town),
months AS (
  SELECT town, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM spans
)
SELECT m.town, m.month, count(s.town) AS sales, avg(s.sold_price) AS avg_sold_price
FROM months m LEFT JOIN sold s ON m.town = s.town AND m.month = s.month
GROUP BY m.town, m.month"""

DISTINCT_ADDRESSES_SQL = f"""
WITH r AS (
  SELECT {sql_address_key('address')} AS address_key, url, crawled_at, price_changes FROM raw_listings
), k AS (SELECT * FROM r WHERE address_key IS NOT NULL AND address_key <> '')
SELECT address_key, arg_min(url, (crawled_at, url, price_changes IS NOT NULL, price_changes)) AS url,
       min(crawled_at) AS crawled_at, count(DISTINCT url) AS urls
FROM k GROUP BY address_key"""

URL_LOOKUP_BY_ADDRESS_SQL = f"""
WITH links AS (
  SELECT {sql_address_key('myhome_address')} AS k, min(myhome_link) AS portal_link
  FROM listing_metadata WHERE myhome_address IS NOT NULL GROUP BY 1
)
SELECT r.url, r.crawled_at, coalesce(l.portal_link, '') AS portal_link
FROM raw_listings r LEFT JOIN links l ON {sql_address_key('r.address')} = l.k"""

AREA_PRICE_REPORT_SQL = "WITH " + CLEANED_CTE_SQL + """,
sold AS (
  SELECT lower(trim(regexp_extract(address, '([^,]*)$', 1))) AS town, sold_price, sold_date,
         CASE WHEN coalesce(trim(property_type), '') = '' THEN 'Unknown'
              WHEN lower(trim(property_type)) IN ('apartment', 'studio', 'duplex') THEN 'Apartment'
              WHEN lower(trim(property_type)) IN ('semi-d', 'terrace', 'detached', 'end of terrace', 'bungalow', 'townhouse')
              THEN 'House' ELSE 'Other' END AS type_group
  FROM cleaned WHERE sold_price IS NOT NULL),
rows AS (
  SELECT * FROM sold WHERE town IS NOT NULL UNION ALL SELECT 'All', sold_price, sold_date, type_group FROM sold
  UNION ALL SELECT town, sold_price, sold_date, 'All' FROM sold WHERE town IS NOT NULL
  UNION ALL SELECT 'All', sold_price, sold_date, 'All' FROM sold),
areas AS (
  SELECT town, type_group, count(*) AS sales, avg(sold_price) FILTER (sold_date >= DATE '2025-06-01') AS avg_30d,
         avg(sold_price) FILTER (sold_date >= DATE '2025-07-01' - 90) AS avg_90d,
         avg(sold_price) FILTER (sold_date >= DATE '2025-07-01' - 180) AS avg_180d,
         avg(sold_price) FILTER (sold_date < DATE '2025-06-01') AS avg_older, avg(sold_price) AS mean
  FROM rows GROUP BY ALL)
SELECT a.town, a.type_group, a.sales, a.avg_30d, a.avg_90d, a.avg_180d, a.avg_older,
       (a.avg_30d - a.avg_older) / nullif(a.avg_older, 0) * 100 AS change_pct, a.mean / nullif(m.mean, 0) AS market_ratio
FROM areas a JOIN areas m ON m.town = 'All' AND m.type_group = a.type_group"""
