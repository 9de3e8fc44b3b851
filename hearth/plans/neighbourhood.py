"""Neighbourhood market metrics: for each listing, aggregates over all listings
within r km (the listing itself included).

Every job names its metrics (radius, value, days looked back) and measures them in
one pass of :func:`hearth.operators.nearby.nearby`. Values that depend on the
neighbour alone are columns added first by :func:`with_measures`. Listings without
coordinates come back with zero counts and NULL metrics, where a job reports them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.functions.categories import ber_category, ber_scale15
from hearth.operators.nearby import Metric, day_number, nearby
from hearth.operators.percentiles import exact_percentiles
from hearth.plans.fields import (PRICE_ADJUSTMENT_METRICS_SQL, PRICE_CHANGE_GAPS_SQL, price_adjustment_metrics,
                                 price_change_gaps, sql_haversine)
from hearth.plans.listings import CANONICAL_CTE_SQL, canonical_listings
from hearth.sources.store import staged

DEFAULT_AS_OF = dt.date(2025, 7, 1)
RADII = (1, 3, 5)
WINDOW_DAYS = (30, 90, 180)
INCOME = 50000.0
MEDIAN = 0.5

NEIGHBOUR_COLUMNS = [
    "url", "latitude", "longitude", "sold_price", "sold_date", "asking_price", "first_list_date",
    "floor_area_sqm", "beds", "baths", "energy_rating", "property_type", "price_per_square_meter",
]


def neighbour_base(spark: SparkSession, base_dir: str) -> DataFrame:
    """Canonical listings reduced to the columns the metrics read.

    They are written once, since both sides of a neighbourhood read them.
    """
    return staged(canonical_listings(spark, base_dir).select(*NEIGHBOUR_COLUMNS), "neighbours")


def with_measures(base: DataFrame) -> DataFrame:
    """Add what metrics take from a neighbour: day numbers, derived prices and groups."""
    sold, asking, asked = F.col("sold_price"), F.col("asking_price"), F.col("asking_price") != 0
    return base.withColumns({
        "sold_day": day_number(F.col("sold_date")),
        "list_day": day_number(F.col("first_list_date")),
        "days_on_market": F.datediff("sold_date", "first_list_date"),
        "sold_per_sqm": F.when(F.col("floor_area_sqm") > 0, sold / F.col("floor_area_sqm")),
        "price_delta": sold - asking,
        "sold_to_asking": F.when(asked, sold / asking),
        "change_pct": F.when(asked, (sold - asking) / asking * 100),
        "pct_above_asking": F.when(asked, F.when(sold > asking, 100.0).when(sold.isNotNull(), 0.0)),
        "active": F.when(sold.isNull(), 1),
        "active_asking": F.when(sold.isNull(), asking),
        "letter": ber_category(F.col("energy_rating")),
        "ber15": ber_scale15(F.col("energy_rating")),
        "sold_month": F.date_format("sold_date", "yyyy-MM"),
        "priced_month": F.when(sold.isNotNull(), F.date_format("sold_date", "yyyy-MM")),
        "month_number": F.month("sold_date").cast("string"),
    })


def located(base: DataFrame) -> DataFrame:
    return base.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull())


def sold_and_located(base: DataFrame) -> DataFrame:
    """Subjects of the metrics that look back from a listing's own sale."""
    return located(base.where(F.col("sold_date").isNotNull()))


def long_rows(wide: DataFrame, items: list[Column]) -> DataFrame:
    """Wide metrics of a listing -> long rows, one per struct in ``items``."""
    return wide.select("url", F.explode(F.array(*items)).alias("x")).select("url", "x.*")


def quantile_of(values: Column, share: float) -> Column:
    """Quantile of an array without NULLs, interpolated between neighbours; NULL if it is empty."""
    ordered, place = F.array_sort(values), (F.size(values) - 1) * F.lit(share)
    low, high = (F.get(ordered, side(place).cast("int")) for side in (F.floor, F.ceil))
    return (low + (high - low) * (place - F.floor(place))).cast("double")


def median_of(values: Column) -> Column:
    return quantile_of(values, MEDIAN)


# ---------------------------------------------------------------- window metrics

def window_metrics(base: DataFrame, as_of: dt.date = DEFAULT_AS_OF, radii=RADII,
                   days=WINDOW_DAYS) -> DataFrame:
    """Sale-market metrics per listing, radius and day window (anchor = as_of)."""
    base = with_measures(base)
    subjects = base.withColumns({f"since_{n}": day_number(F.lit(as_of)) - n for n in days})
    metrics = {}
    for r in radii:
        for n in days:
            window = {"km": r, "day": "sold_day", "since": f"since_{n}"}
            metrics |= {f"median_sold_price_{r}_{n}": Metric(MEDIAN, value="sold_price", **window),
                        f"avg_asking_price_{r}_{n}": Metric("mean", value="asking_price", **window),
                        f"num_sold_{r}_{n}": Metric("count", value="sold_price", **window),
                        f"avg_days_on_market_{r}_{n}": Metric("mean", value="days_on_market", **window),
                        f"median_price_per_sqm_{r}_{n}": Metric(MEDIAN, value="sold_per_sqm", **window)}
    names = ["median_sold_price", "avg_asking_price", "num_sold", "avg_days_on_market", "median_price_per_sqm"]
    return long_rows(nearby(subjects, base, metrics), [
        F.struct(F.lit(r).alias("radius_km"), F.lit(n).alias("days"), *[F.col(f"{m}_{r}_{n}").alias(m) for m in names])
        for r in radii for n in days])


def neighbourhood_window_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing, radius (1, 3, 5 km) and window (30, 90, 180 days): sale-market metrics."""
    return window_metrics(neighbour_base(spark, base_dir))


# ---------------------------------------------------------------- profile

def profile_metrics(base: DataFrame, radii=RADII) -> DataFrame:
    metrics = {}
    for r in radii:
        metrics |= {f"count_{r}": Metric("count", r), f"size_{r}": Metric("mean", r, "floor_area_sqm"),
                    f"beds_{r}": Metric(MEDIAN, r, "beds"), f"baths_{r}": Metric(MEDIAN, r, "baths"),
                    f"median_sold_{r}": Metric(MEDIAN, r, "sold_price"), f"avg_sold_{r}": Metric("mean", r, "sold_price"),
                    f"avg_asking_{r}": Metric("mean", r, "asking_price")}
    growth = lambda r: F.when(F.col(f"avg_asking_{r}") != 0, (F.col(f"avg_sold_{r}") / F.col(f"avg_asking_{r}") - 1) * 100)
    return long_rows(nearby(base, base, metrics), [F.struct(
        F.lit(r).alias("radius_km"), F.col(f"count_{r}").alias("nearby_count"), F.col(f"size_{r}").alias("avg_property_size"),
        F.col(f"beds_{r}").alias("median_beds"), F.col(f"baths_{r}").alias("median_baths"),
        (F.col(f"median_sold_{r}") / INCOME).alias("price_to_income_ratio"), growth(r).alias("price_growth_rate"))
        for r in radii])


def neighbourhood_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing and radius: nearby count, size, beds/baths medians, price ratios."""
    return profile_metrics(neighbour_base(spark, base_dir))


# ---------------------------------------------------------------- price changes nearby

def price_changes_nearby(base: DataFrame, changes: DataFrame, radii=(3, 5)) -> DataFrame:
    """How often and how far neighbours' asking prices were changed.

    ``changes`` has num_changes, total_pct and avg_gap_days by url, where known.
    """
    total = F.col("total_pct")
    share = lambda part: F.when(part, 100.0).otherwise(0.0)
    base = located(base.select("url", "latitude", "longitude")).join(changes, "url", "left").withColumns({
        "avg_changes": F.coalesce("num_changes", F.lit(0)), "pct_changed": share(F.col("num_changes") > 0),
        "avg_total_pct": total, "pct_dropped": F.when(total.isNotNull(), share(total < 0)),
        "pct_minimal": F.when(total.isNotNull(), share(total.between(-5, 5)))})
    names = ["avg_changes", "pct_changed", "avg_total_pct", "pct_dropped", "pct_minimal", "avg_gap_days"]
    found = nearby(base, base, {f"{m}_{r}": Metric("mean", r, m) for r in radii for m in names})
    return long_rows(found, [F.struct(F.lit(r).alias("radius_km"), *[F.col(f"{m}_{r}").alias(m) for m in names])
                             for r in radii])


def neighbourhood_price_changes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing and radius (3, 5 km): asking-price changes of the listings nearby."""
    changes = price_adjustment_metrics(spark, base_dir).select("url", "num_changes", "total_pct").join(
        price_change_gaps(spark, base_dir).select("url", "avg_gap_days"), "url", "full")
    return price_changes_nearby(neighbour_base(spark, base_dir), changes)


# ---------------------------------------------------------------- category mixes

def shares(counts: Column) -> Column:
    """A map of counts as a map of percentages of their sum."""
    total = F.aggregate(F.map_values(counts), F.lit(0).cast("bigint"), lambda a, b: a + b)
    return F.transform_values(counts, lambda _, n: n * 100.0 / total)


def mix(base: DataFrame, column: str, name: str, radii=RADII) -> DataFrame:
    """Per listing and radius, the share of neighbours of each text in ``column``; those present only."""
    found = nearby(base, base, {f"n_{r}": Metric("counts", r, by=column) for r in radii})
    rows = long_rows(found, [F.struct(F.lit(r).alias("radius_km"), shares(F.col(f"n_{r}")).alias("pct")) for r in radii])
    return rows.select("url", "radius_km", F.explode("pct").alias(name, "pct"))


def neighbourhood_ber_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing and radius: percentage of neighbours in each energy letter (and 'Unknown')."""
    return mix(with_measures(neighbour_base(spark, base_dir)), "letter", "ber_category")


def neighbourhood_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing and radius: percentage of typed neighbours of each property type."""
    return mix(neighbour_base(spark, base_dir), "property_type", "property_type")


# ---------------------------------------------------------------- neighbour prices

PRICE_FEATURES = {
    "avg_sold_price": ("mean", "sold_price"), "median_sold_price": (MEDIAN, "sold_price"),
    "avg_asking_price": ("mean", "asking_price"), "median_asking_price": (MEDIAN, "asking_price"),
    "avg_price_delta": ("mean", "price_delta"), "median_price_delta": (MEDIAN, "price_delta"),
    "avg_price_per_sqm": ("mean", "price_per_square_meter"), "median_price_per_sqm": (MEDIAN, "price_per_square_meter"),
    "avg_bedrooms": ("mean", "beds"), "avg_bathrooms": ("mean", "baths"),
}


def price_features_wide(base: DataFrame, radii=RADII) -> DataFrame:
    """Neighbour price features as columns ``{feature}_within_{r}km``, one row per url."""
    base = with_measures(base)
    return nearby(base, base, {f"{name}_within_{r}km": Metric(how, r, value)
                               for r in radii for name, (how, value) in PRICE_FEATURES.items()})


def price_features(base: DataFrame, radii=RADII) -> DataFrame:
    return long_rows(price_features_wide(base, radii), [
        F.struct(F.lit(r).alias("radius_km"), *[F.col(f"{m}_within_{r}km").alias(m) for m in PRICE_FEATURES]) for r in radii])


def neighbour_price_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model inputs: neighbour sold/asking/delta/ppsqm means and medians at 1, 3, 5 km."""
    return price_features(neighbour_base(spark, base_dir))


# ---------------------------------------------------------------- seasonal / velocity / trends

def seasonal_counts(base: DataFrame, radius: float = 5) -> DataFrame:
    base = with_measures(located(base))
    found = nearby(base, base, {"months": Metric("counts", radius, by="month_number")})
    count = lambda i: F.coalesce(F.try_element_at("months", F.lit(str(i))), F.lit(0).cast("bigint"))
    return long_rows(found, [F.struct(F.lit(i).alias("month_number"), count(i).alias("sales")) for i in range(1, 13)])


def seasonal_sales_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing with coordinates and month number 1..12: sales within 5 km."""
    return seasonal_counts(neighbour_base(spark, base_dir))


def half_year_before(date: Column) -> Column:
    return day_number(F.add_months(date, -6))


def velocity(base: DataFrame) -> DataFrame:
    """Average monthly nearby sales in the six months before each sale (3 and 5 km)."""
    base = with_measures(base)
    window = {"day": "sold_day", "since": "half_year"}
    found = nearby(sold_and_located(base).withColumn("half_year", half_year_before(F.col("sold_date"))), base, {
        "n3": Metric("count", 3, **window), "n5": Metric("count", 5, **window),
        "months": Metric("counts", 5, by="sold_month", **window)})
    p3, p5 = F.col("n3") / 6.0, F.col("n5") / 6.0
    return found.select("url", p3.alias("per_month_3km"), p5.alias("per_month_5km"), (p5 - p3).alias("diff_5_minus_3"),
                        median_of(F.map_values("months")).alias("median_monthly_5km"))


def sales_velocity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sold listing: monthly nearby sales in the 6 months before its sale at 3 and 5 km."""
    return velocity(neighbour_base(spark, base_dir))


def monthly_sales_nearby(base: DataFrame) -> DataFrame:
    """Sales around each sold listing month by month: six months back at 3 km, 180 days back at 5 km."""
    base = with_measures(base)
    subjects = sold_and_located(base).withColumns({
        "since_3": half_year_before(F.col("sold_date")), "since_5": day_number(F.col("sold_date")) - 180})
    metrics = {}
    for r in (3, 5):
        window = {"km": r, "day": "sold_day", "since": f"since_{r}"}
        metrics |= {f"sales_{r}": Metric("counts", by="sold_month", **window),
                    f"priced_{r}": Metric("counts", by="priced_month", **window),
                    f"spent_{r}": Metric("sums", value="sold_price", by="priced_month", **window)}
    rows = long_rows(nearby(subjects, base, metrics), [
        F.struct(F.lit(r).alias("radius_km"), *[F.col(f"{m}_{r}").alias(m) for m in ("sales", "priced", "spent")])
        for r in (3, 5)]).select("*", F.explode("sales").alias("month", "n"))
    mean = F.try_element_at("spent", F.col("month")) / F.try_element_at("priced", F.col("month"))
    return rows.select("url", "radius_km", F.to_date("month", "yyyy-MM").alias("month"), F.col("n").alias("sales"),
                       mean.alias("avg_sold_price"))


def nearby_monthly_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sold listing, radius (3, 5 km) and month with sales nearby: their number and mean price."""
    return monthly_sales_nearby(neighbour_base(spark, base_dir))


def _pct_change(new: Column, old: Column) -> Column:
    return F.when(old != 0, (new - old) / old * 100)


def days_before_sale(base: DataFrame, *days: int) -> DataFrame:
    """Sold listings with a column ``before_{n}`` for each day to look back to."""
    return sold_and_located(base).withColumns({f"before_{n}": day_number(F.col("sold_date")) - n for n in days})


def trend_change(base: DataFrame) -> DataFrame:
    base = with_measures(base)
    price = {"how": "mean", "km": 5, "value": "sold_price", "day": "sold_day"}
    found = nearby(days_before_sale(base, 30, 210, 181), base, {
        "recent_avg": Metric(since="before_30", **price),
        "earlier_avg": Metric(since="before_210", until="before_181", **price)})
    return found.withColumn("pct_change", _pct_change(F.col("recent_avg"), F.col("earlier_avg")))


def market_trend_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sold listing: nearby mean sale price, last 30 days vs 180-210 days before."""
    return trend_change(neighbour_base(spark, base_dir))


def trend_windows(base: DataFrame, radii=(3, 5), days=(30, 90)) -> DataFrame:
    base = with_measures(base)
    subjects = days_before_sale(base, 0, *days, *[2 * n for n in days], *[n + 1 for n in days])
    metrics = {}
    for r in radii:
        for n in days:
            price = {"how": "mean", "km": r, "value": "sold_price", "day": "sold_day"}
            metrics |= {f"recent_{r}_{n}": Metric(since=f"before_{n}", until="before_0", **price),
                        f"previous_{r}_{n}": Metric(since=f"before_{2 * n}", until=f"before_{n + 1}", **price)}
    items = []
    for r in radii:
        for n in days:
            recent, previous = F.col(f"recent_{r}_{n}"), F.col(f"previous_{r}_{n}")
            items.append(F.struct(F.lit(r).alias("radius_km"), F.lit(n).alias("days"), recent.alias("recent_avg"),
                                  previous.alias("previous_avg"), _pct_change(recent, previous).alias("trend_pct")))
    return long_rows(nearby(subjects, base, metrics), items)


def price_trend_windows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sold listing: nearby mean sale price, last n days vs the n before (3/5 km, 30/90 d)."""
    return trend_windows(neighbour_base(spark, base_dir))


def activity(base: DataFrame, as_of: dt.date = DEFAULT_AS_OF, radius: float = 3) -> DataFrame:
    base = with_measures(base)
    month_before = day_number(F.coalesce("sold_date", F.lit(as_of))) - 30
    found = nearby(base.withColumn("month_before", month_before), base, {
        "num_active": Metric("count", radius, "active"),
        "median_active_asking": Metric(MEDIAN, radius, "active_asking"),
        "new_listings_30d": Metric("count", radius, day="list_day", since="month_before"),
        "all": Metric("count", radius)})
    pct = F.col("num_active") * 100.0 / F.nullif(F.col("all"), F.lit(0))
    return found.withColumn("pct_active", pct).drop("all")


def listing_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing: unsold neighbours within 3 km, their median asking price, new listings."""
    return activity(neighbour_base(spark, base_dir))


def sale_date_metrics(base: DataFrame) -> DataFrame:
    base = with_measures(base)
    near = {"km": 3, "day": "sold_day", "since": "before_90"}
    wide = {"km": 5, "day": "sold_day", "since": "before_180"}
    new = {"km": 3, "day": "list_day", "since": "before_90"}
    found = nearby(days_before_sale(base, 90, 180), base, {
        "new_listings": Metric("count", **new),
        "types": Metric("counts", by="property_type", **new),
        "p75_sold_a": Metric(0.75, value="sold_price", **near),
        "p75_sold_b": Metric(0.75, value="sold_price", **wide),
        "median_asking_a": Metric(MEDIAN, value="asking_price", **near),
        "median_change_a": Metric(MEDIAN, value="change_pct", **near),
        "median_change_b": Metric(MEDIAN, value="change_pct", **wide),
        "median_ratio_b": Metric(MEDIAN, value="sold_to_asking", **wide),
        "median_ber_b": Metric(MEDIAN, value="ber15", **wide)})
    return found.select("url", "new_listings", median_of(F.map_values("types")).alias("median_type_count"),
                        "p75_sold_a", "p75_sold_b", "median_asking_a", "median_change_a", "median_change_b",
                        "median_ratio_b", "median_ber_b")


def sale_date_market(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sold listing, the market around it at its own sale: supply, upper prices, price changes, ratings, types.

    Columns ending in _a look 90 days back within 3 km, those in _b 180 days within 5 km.
    """
    return sale_date_metrics(neighbour_base(spark, base_dir))


def overall_median(df: DataFrame, col: str) -> float | None:
    """Exact median of one column as a single number."""
    found = exact_percentiles(df.select(F.lit(0).alias("all"), col), "all", col, [0.5]).first()
    return found and found["quantiles"][0]


def benchmark_ratios(base: DataFrame) -> DataFrame:
    overall = F.lit(overall_median(base, "sold_price")).cast("double")
    found = nearby(base, base, {f"median_{r}km": Metric(MEDIAN, r, "sold_price") for r in (3, 10)})
    ratio = lambda a, b: F.try_divide(a, F.nullif(b, F.lit(0.0)))
    return found.select("*", ratio(F.col("median_3km"), F.col("median_10km")).alias("ratio_3km_to_10km"),
                        ratio(F.col("median_10km"), overall).alias("ratio_10km_to_overall"))


def price_benchmark_ratios(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing: median sale price within 3 and 10 km vs each other and the whole market."""
    return benchmark_ratios(neighbour_base(spark, base_dir))


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of the same results, with the neighbour pairs found by
# brute force (a latitude band and the exact distance), independent of the
# grid join above. Tests compare them with the Spark plans.



def _pairs_cte(max_km: float) -> str:
    d = sql_haversine("s.latitude", "s.longitude", "n.latitude", "n.longitude")
    return CANONICAL_CTE_SQL + f""",
geo_base AS (SELECT * FROM canonical WHERE latitude IS NOT NULL AND longitude IS NOT NULL),
pairs AS (
  SELECT * FROM (
    SELECT s.url AS s_url, s.sold_date AS s_sold_date, {d} AS km, n.url AS n_url, n.sold_price, n.sold_date,
           n.asking_price, n.first_list_date, n.floor_area_sqm, n.beds, n.baths, n.energy_rating,
           n.property_type, n.price_per_square_meter
    FROM geo_base s JOIN geo_base n ON abs(n.latitude - s.latitude) <= {max_km / 111.0})
  WHERE km <= {float(max_km)}
)"""


NEIGHBOURHOOD_WINDOW_METRICS_SQL = "WITH " + _pairs_cte(5) + """,
params AS (SELECT * FROM (VALUES (1), (3), (5)) r(radius_km), (VALUES (30), (90), (180)) d(days))
SELECT c.url, p.radius_km, p.days,
       median(x.sold_price) AS median_sold_price, avg(x.asking_price) AS avg_asking_price,
       count(x.sold_price) AS num_sold, avg(x.sold_date - x.first_list_date) AS avg_days_on_market,
       median(CASE WHEN x.floor_area_sqm > 0 THEN x.sold_price / x.floor_area_sqm END) AS median_price_per_sqm
FROM canonical c CROSS JOIN params p
LEFT JOIN pairs x ON x.s_url = c.url AND x.km <= p.radius_km
                 AND x.sold_date >= DATE '2025-07-01' - CAST(p.days AS INTEGER)
GROUP BY c.url, p.radius_km, p.days"""

NEIGHBOURHOOD_PROFILE_SQL = "WITH " + _pairs_cte(5) + """,
params AS (SELECT * FROM (VALUES (1), (3), (5)) r(radius_km))
SELECT c.url, p.radius_km, count(x.n_url) AS nearby_count, avg(x.floor_area_sqm) AS avg_property_size,
       median(CAST(x.beds AS DOUBLE)) AS median_beds, median(CAST(x.baths AS DOUBLE)) AS median_baths,
       median(x.sold_price) / 50000 AS price_to_income_ratio,
       (avg(x.sold_price) / NULLIF(avg(x.asking_price), 0) - 1) * 100 AS price_growth_rate
FROM canonical c CROSS JOIN params p
LEFT JOIN pairs x ON x.s_url = c.url AND x.km <= p.radius_km
GROUP BY c.url, p.radius_km"""

NEIGHBOURHOOD_BER_MIX_SQL = "WITH " + _pairs_cte(5) + """,
params AS (SELECT * FROM (VALUES (1), (3), (5)) r(radius_km)),
cats AS (
  SELECT p.radius_km, x.s_url,
         CASE WHEN left(upper(x.energy_rating), 1) IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')
              THEN left(upper(x.energy_rating), 1) ELSE 'Unknown' END AS ber_category
  FROM pairs x JOIN params p ON x.km <= p.radius_km
)
SELECT s_url AS url, radius_km, ber_category,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY s_url, radius_km) AS pct
FROM cats GROUP BY s_url, radius_km, ber_category"""

NEIGHBOURHOOD_TYPE_MIX_SQL = "WITH " + _pairs_cte(5) + """,
params AS (SELECT * FROM (VALUES (1), (3), (5)) r(radius_km)),
typed AS (
  SELECT p.radius_km, x.s_url, x.property_type FROM pairs x JOIN params p ON x.km <= p.radius_km
  WHERE x.property_type IS NOT NULL
)
SELECT s_url AS url, radius_km, property_type,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY s_url, radius_km) AS pct
FROM typed GROUP BY s_url, radius_km, property_type"""

NEIGHBOUR_PRICE_FEATURES_SQL = "WITH " + _pairs_cte(5) + """,
params AS (SELECT * FROM (VALUES (1), (3), (5)) r(radius_km))
SELECT c.url, p.radius_km,
       avg(x.sold_price) AS avg_sold_price, median(x.sold_price) AS median_sold_price,
       avg(x.asking_price) AS avg_asking_price, median(x.asking_price) AS median_asking_price,
       avg(x.sold_price - x.asking_price) AS avg_price_delta, median(x.sold_price - x.asking_price) AS median_price_delta,
       avg(x.price_per_square_meter) AS avg_price_per_sqm, median(x.price_per_square_meter) AS median_price_per_sqm,
       avg(x.beds) AS avg_bedrooms, avg(x.baths) AS avg_bathrooms
FROM canonical c CROSS JOIN params p
LEFT JOIN pairs x ON x.s_url = c.url AND x.km <= p.radius_km
GROUP BY c.url, p.radius_km"""

SEASONAL_SALES_COUNTS_SQL = "WITH " + _pairs_cte(5) + """
SELECT c.url, CAST(m.month_number AS INTEGER) AS month_number,
       count(x.n_url) AS sales
FROM geo_base c CROSS JOIN range(1, 13) m(month_number)
LEFT JOIN pairs x ON x.s_url = c.url AND x.sold_date IS NOT NULL AND month(x.sold_date) = m.month_number
GROUP BY c.url, m.month_number"""

SALES_VELOCITY_SQL = "WITH " + _pairs_cte(5) + """,
subjects AS (SELECT url, sold_date FROM geo_base WHERE sold_date IS NOT NULL),
recent AS (
  SELECT x.* FROM pairs x JOIN subjects s ON x.s_url = s.url
  WHERE x.sold_date >= CAST(s.sold_date - INTERVAL 6 MONTH AS DATE)
),
monthly AS (SELECT s_url, date_trunc('month', sold_date) AS m, count(*) AS c FROM recent GROUP BY 1, 2),
med AS (SELECT s_url, median(c) AS median_monthly_5km FROM monthly GROUP BY 1)
SELECT s.url, count(r.n_url) FILTER (WHERE r.km <= 3) / 6.0 AS per_month_3km,
       count(r.n_url) / 6.0 AS per_month_5km,
       count(r.n_url) / 6.0 - count(r.n_url) FILTER (WHERE r.km <= 3) / 6.0 AS diff_5_minus_3,
       CAST(any_value(m.median_monthly_5km) AS DOUBLE) AS median_monthly_5km
FROM subjects s LEFT JOIN recent r ON r.s_url = s.url LEFT JOIN med m ON m.s_url = s.url
GROUP BY s.url"""

MARKET_TREND_CHANGE_SQL = "WITH " + _pairs_cte(5) + """,
agg AS (
  SELECT s_url,
         avg(sold_price) FILTER (WHERE sold_date >= s_sold_date - 30) AS recent_avg,
         avg(sold_price) FILTER (WHERE sold_date >= s_sold_date - 210 AND sold_date < s_sold_date - 180)
           AS earlier_avg
  FROM pairs WHERE s_sold_date IS NOT NULL GROUP BY s_url
)
SELECT s_url AS url, recent_avg, earlier_avg,
       (recent_avg - earlier_avg) / NULLIF(earlier_avg, 0) * 100 AS pct_change
FROM agg"""

PRICE_TREND_WINDOWS_SQL = "WITH " + _pairs_cte(5) + """,
params AS (SELECT * FROM (VALUES (3), (5)) r(radius_km), (VALUES (30), (90)) d(days)),
agg AS (
  SELECT x.s_url, p.radius_km, p.days,
         avg(x.sold_price) FILTER (WHERE x.sold_date >= x.s_sold_date - p.days AND x.sold_date <= x.s_sold_date)
           AS recent_avg,
         avg(x.sold_price) FILTER (WHERE x.sold_date >= x.s_sold_date - 2 * p.days
                                   AND x.sold_date < x.s_sold_date - p.days) AS previous_avg
  FROM pairs x JOIN params p ON x.km <= p.radius_km
  WHERE x.s_sold_date IS NOT NULL GROUP BY x.s_url, p.radius_km, p.days
)
SELECT s_url AS url, CAST(radius_km AS INTEGER) AS radius_km, CAST(days AS INTEGER) AS days, recent_avg,
       previous_avg, (recent_avg - previous_avg) / NULLIF(previous_avg, 0) * 100 AS trend_pct
FROM agg"""

LISTING_ACTIVITY_SQL = "WITH " + _pairs_cte(3) + """
SELECT c.url,
       count(x.n_url) FILTER (WHERE x.sold_price IS NULL) AS num_active,
       median(x.asking_price) FILTER (WHERE x.sold_price IS NULL) AS median_active_asking,
       count(x.n_url) FILTER (WHERE x.first_list_date >= coalesce(c.sold_date, DATE '2025-07-01') - 30)
         AS new_listings_30d,
       100.0 * count(x.n_url) FILTER (WHERE x.sold_price IS NULL) / NULLIF(count(x.n_url), 0) AS pct_active
FROM canonical c LEFT JOIN pairs x ON x.s_url = c.url
GROUP BY c.url"""

PRICE_BENCHMARK_RATIOS_SQL = "WITH " + _pairs_cte(10) + """,
overall AS (SELECT median(sold_price) AS m FROM canonical),
agg AS (
  SELECT c.url, median(x.sold_price) FILTER (WHERE x.km <= 3) AS median_3km,
         median(x.sold_price) AS median_10km
  FROM canonical c LEFT JOIN pairs x ON x.s_url = c.url GROUP BY c.url
)
SELECT url, median_3km, median_10km, median_3km / NULLIF(median_10km, 0) AS ratio_3km_to_10km,
       median_10km / NULLIF(overall.m, 0) AS ratio_10km_to_overall
FROM agg, overall"""

NEIGHBOURHOOD_PRICE_CHANGES_SQL = "WITH " + _pairs_cte(5) + f""",
adjusted AS ({PRICE_ADJUSTMENT_METRICS_SQL}),
gaps AS ({PRICE_CHANGE_GAPS_SQL})
SELECT p.s_url AS url, radius_km, avg(coalesce(num_changes, 0)) AS avg_changes,
       100.0 * count(*) FILTER (num_changes > 0) / count(*) AS pct_changed, avg(total_pct) AS avg_total_pct,
       100.0 * count(*) FILTER (total_pct < 0) / nullif(count(total_pct), 0) AS pct_dropped,
       100.0 * count(*) FILTER (total_pct BETWEEN -5 AND 5) / nullif(count(total_pct), 0) AS pct_minimal,
       avg(avg_gap_days) AS avg_gap_days
FROM pairs p JOIN (VALUES (3), (5)) r(radius_km) ON p.km <= radius_km
LEFT JOIN adjusted a ON a.url = p.n_url LEFT JOIN gaps g ON g.url = p.n_url
GROUP BY p.s_url, radius_km"""

SALE_DATE_MARKET_SQL = "WITH " + _pairs_cte(5) + """,
sales AS (
  SELECT *, (sold_price - asking_price) / nullif(asking_price, 0) * 100 AS change,
         sold_price / nullif(asking_price, 0) AS ratio, nullif(list_position(
           ['G', 'F', 'E2', 'E1', 'D2', 'D1', 'C3', 'C2', 'C1', 'B3', 'B2', 'B1', 'A3', 'A2', 'A1'],
           upper(energy_rating)), 0) AS ber
  FROM pairs WHERE s_sold_date IS NOT NULL),
types AS (
  SELECT s_url, median(n) AS median_type_count
  FROM (SELECT s_url, property_type, count(*) AS n FROM sales
        WHERE km <= 3 AND first_list_date >= s_sold_date - 90 AND property_type IS NOT NULL GROUP BY ALL)
  GROUP BY s_url)
SELECT s_url AS url, count(*) FILTER (km <= 3 AND first_list_date >= s_sold_date - 90) AS new_listings,
       any_value(median_type_count) AS median_type_count,
       quantile_cont(sold_price, 0.75) FILTER (km <= 3 AND sold_date >= s_sold_date - 90) AS p75_sold_a,
       quantile_cont(sold_price, 0.75) FILTER (sold_date >= s_sold_date - 180) AS p75_sold_b,
       median(asking_price) FILTER (km <= 3 AND sold_date >= s_sold_date - 90) AS median_asking_a,
       median(change) FILTER (km <= 3 AND sold_date >= s_sold_date - 90) AS median_change_a,
       median(change) FILTER (sold_date >= s_sold_date - 180) AS median_change_b,
       median(ratio) FILTER (sold_date >= s_sold_date - 180) AS median_ratio_b,
       median(ber) FILTER (sold_date >= s_sold_date - 180) AS median_ber_b
FROM sales LEFT JOIN types USING (s_url) GROUP BY s_url"""

NEARBY_MONTHLY_SALES_SQL = "WITH " + _pairs_cte(5) + """
SELECT s_url AS url, r.radius_km, CAST(date_trunc('month', sold_date) AS DATE) AS month, count(*) AS sales,
       avg(sold_price) AS avg_sold_price
FROM pairs JOIN (VALUES (3), (5)) r(radius_km) ON km <= r.radius_km
WHERE sold_date >= CASE r.radius_km WHEN 3 THEN CAST(s_sold_date - INTERVAL 6 MONTH AS DATE) ELSE s_sold_date - 180 END
GROUP BY ALL"""
