"""Table profiles and the statistics behind the exploration charts, plus the
imputation of model inputs. Each is one (or two) aggregations; per-column
results are produced wide in a single pass and then unpivoted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from hearth.functions import categories as cat
from hearth.functions import text as tx
from hearth.operators.percentiles import exact_percentiles
from hearth.plans.listings import CANONICAL_CTE_SQL, CLEANED_CTE_SQL, canonical_listings, clean_listings
from hearth.sources.store import staged, stored
from hearth.sources.tables import RAW_LISTING_COLUMNS, RAW_LISTINGS, read_table

PROFILE_COLUMNS = ["listing_id", "asking_price", "beds", "baths", "local_property_tax", "sold_price",
                   "asking_at_sale", "latitude", "longitude", "floor_area_sqm", "price_per_square_meter"]

MODEL_INPUT_COLUMNS = ["listing_id", "address", "latitude", "longitude", "floor_area_sqm",
                       "price_per_square_meter", "myhome_link", "asking_price", "beds", "baths",
                       "property_type", "energy_rating", "eircode", "local_property_tax", "agency_name",
                       "sold_price", "sold_date", "asking_at_sale", "first_list_date", "crawled_at"]

CORRELATION_COLUMNS = ["sold_price", "asking_price", "beds", "baths", "floor_area_sqm"]

QUARTILES = [0.25, 0.5, 0.75]

IMPUTE_NUMERIC = ["beds", "baths", "floor_area_sqm", "asking_price", "latitude", "longitude"]
IMPUTE_CATEGORICAL = ["property_type", "energy_rating"]


def _unpivot_long(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("v")) for c in columns
    ])).alias("x")).select("x.*")


def profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, exact median and quartiles, min, max and sample std per column."""
    long = _unpivot_long(df, columns)
    out = long.groupBy("column_name").agg(
        F.count("v").alias("non_null"), F.avg("v").alias("mean"),
        F.min("v").alias("min"), F.max("v").alias("max"), F.stddev_samp("v").alias("stddev"))
    q = F.col("quantiles")
    return out.join(exact_percentiles(long, "column_name", "v", QUARTILES), "column_name", "left").select(
        "column_name", "non_null", "mean", q[1].alias("median"), q[0].alias("p25"), q[2].alias("p75"), "min", "max", "stddev")


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Summary statistics of every numeric column of the canonical listings table."""
    return profile(canonical_listings(spark, base_dir), PROFILE_COLUMNS)


def null_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Missing values per raw crawl column: NULLs plus blank markers ('', '--', 'N/A')."""
    raw = read_table(spark, base_dir, "raw_listings")
    aggs, items = [], []
    for f in RAW_LISTINGS.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__n"))
        marker = tx.is_blank_or_marker(c) if f.dataType.typeName() == "string" else F.lit(False)
        aggs.append(F.count_if(marker).alias(f"{f.name}__b"))
        items.append(F.struct(F.lit(f.name).alias("column_name"), F.col(f"{f.name}__n").alias("nulls"),
                              F.col(f"{f.name}__b").alias("blank_or_marker")))
    wide = raw.agg(*aggs)
    return (wide.select(F.explode(F.array(*items)).alias("x")).select("x.*")
            .withColumn("missing", F.col("nulls") + F.col("blank_or_marker")))


def _sold_prices(spark: SparkSession, base_dir: str, extra: list[str] | None = None) -> DataFrame:
    c = clean_listings(read_table(spark, base_dir, "raw_listings"), ["price_changes", *(extra or [])])
    return c.where(F.col("sold_price").isNotNull())


def histogram(values: DataFrame, col: str, bins: int = 20) -> DataFrame:
    """Equal-width histogram between min and max, all bins present, max in the last bin."""
    lo, hi = values.agg(F.min(col), F.max(col)).first()
    if lo is None:
        return values.sparkSession.range(1, bins + 1).select(
            F.col("id").cast("int").alias("bin"), F.lit(None).cast("double").alias("lower"),
            F.lit(None).cast("double").alias("upper"), F.lit(0).cast("bigint").alias("count"))
    w = (hi - lo) / bins
    x = F.col(col)
    if w == 0:
        b = F.lit(1)
    else:
        raw = (F.floor((x - lo) / w) + 1).cast("int")
        # correct float rounding at bin edges so bin i holds lo+(i-1)w <= x < lo+iw
        b = (F.when(x < F.lit(lo) + (raw - 1) * w, raw - 1)
             .when(x >= F.lit(lo) + raw * w, raw + 1).otherwise(raw))
        b = F.least(F.greatest(b, F.lit(1)), F.lit(bins))
    counts = values.select(b.alias("b")).agg(*[F.count_if(F.col("b") == i).alias(f"b{i}") for i in range(1, bins + 1)])
    items = [F.struct(F.lit(i).alias("bin"), F.lit(lo + (i - 1) * w).alias("lower"),
                      F.lit(lo + i * w).alias("upper"), F.col(f"b{i}").alias("count"))
             for i in range(1, bins + 1)]
    return counts.select(F.explode(F.array(*items)).alias("x")).select("x.*")


def price_histogram(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sale prices in 20 equal-width bins between the smallest and largest sale price."""
    return histogram(_sold_prices(spark, base_dir), "sold_price", 20)


def box_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Five-number summary of sale price per cleaned property type and overall ('ALL')."""
    v = _sold_prices(spark, base_dir, ["property_type"])
    types = F.array(F.struct(F.lit(False).alias("all"), F.col("property_type").alias("name")),
                    F.struct(F.lit(True).alias("all"), F.lit("ALL").alias("name")))
    rows = v.select(F.explode(types).alias("type"), "sold_price")
    out = rows.groupBy("type").agg(F.count(F.lit(1)).alias("n"), F.min("sold_price").alias("min"),
                                   F.max("sold_price").alias("max"))
    found, q = exact_percentiles(rows, "type", "sold_price", QUARTILES).withColumnRenamed("type", "of"), F.col("quantiles")
    return out.join(found, F.col("type").eqNullSafe(F.col("of"))).select(
        F.col("type.name").alias("property_type"), "n", "min", q[0].alias("q1"), q[1].alias("median"), q[2].alias("q3"), "max")


def correlations(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pearson correlation of every ordered column pair over rows where both are present."""
    aggs, items = [], []
    for i, a in enumerate(columns):
        for j, b in enumerate(columns):
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            aggs += [F.count_if(both).alias(f"n_{i}_{j}"),
                     F.corr(F.col(a).cast("double"), F.col(b).cast("double")).alias(f"c_{i}_{j}")]
            c = F.col(f"c_{i}_{j}")
            items.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"),
                                  F.col(f"n_{i}_{j}").alias("n"),
                                  F.when(~F.isnan(c) & (F.col(f"n_{i}_{j}") >= 2), c).alias("correlation")))
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*items)).alias("x")).select("x.*")


def feature_correlations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pearson correlations between sale price, asking price, beds, baths and floor area."""
    return correlations(canonical_listings(spark, base_dir), CORRELATION_COLUMNS)


def value_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings per cleaned property type and per energy category."""
    c = clean_listings(read_table(spark, base_dir, "raw_listings"), ["property_type", "energy_rating"])
    dims = F.array(F.struct(F.lit("property_type").alias("dimension"), F.col("property_type").alias("value")),
                   F.struct(F.lit("ber_category").alias("dimension"),
                            cat.ber_category(F.col("energy_rating")).alias("value")))
    return (c.select(F.explode(dims).alias("x")).select("x.*")
            .groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("count")))


def top_priced_listings(spark: SparkSession, base_dir: str, n: int = 20) -> DataFrame:
    """The n most expensive sold listings (ties by url), ranked."""
    v = _sold_prices(spark, base_dir, ["address", "property_type"])
    top = v.orderBy(F.col("sold_price").desc(), F.col("url").asc()).limit(n)
    rank = F.row_number().over(Window.orderBy(F.col("sold_price").desc(), F.col("url").asc()))
    return top.select(rank.cast("int").alias("rank"), "url", "address", "sold_price", "sold_date", "property_type")


def sparse_columns(df: DataFrame, columns: list[str], threshold: float = 0.5) -> DataFrame:
    """Share of NULLs per column and whether it is kept (share <= threshold, not all NULL)."""
    wide = df.agg(F.count(F.lit(1)).alias("_n"), *[F.count(c).alias(c) for c in columns])
    items = [F.struct(F.lit(c).alias("column_name"),
                      (1 - F.col(c) / F.col("_n")).alias("null_fraction"),
                      (F.col(c) == 0).alias("all_null")) for c in columns]
    out = wide.select(F.explode(F.array(*items)).alias("x")).select("x.*")
    return out.withColumn("kept", (F.col("null_fraction") <= threshold) & ~F.col("all_null"))


def sparse_column_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null share of every model input column and whether it is kept."""
    return sparse_columns(canonical_listings(spark, base_dir), MODEL_INPUT_COLUMNS)


def impute(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """Numeric NULLs -> exact column median (0 when all NULL), categorical -> 'Unknown'.

    One median per column comes back; everything else stays a
    projection, so no shuffle touches the rows themselves.
    """
    found = exact_percentiles(_unpivot_long(df, numeric), "column_name", "v", [0.5]).collect()
    medians = {r["column_name"]: r["quantiles"][0] for r in found}
    cols = []
    for c in df.columns:
        if c in numeric:
            cols.append(F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c, 0.0))).alias(c))
        elif c in categorical:
            cols.append(F.coalesce(F.col(c), F.lit("Unknown")).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)


def imputed_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    base = canonical_listings(spark, base_dir).select("url", *IMPUTE_NUMERIC, *IMPUTE_CATEGORICAL, "sold_price")
    return impute(base, IMPUTE_NUMERIC, IMPUTE_CATEGORICAL)


def median_imputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model inputs with numeric gaps filled by medians and categorical gaps by 'Unknown'."""
    return imputed_inputs(spark, base_dir)


def fit_inputs(df: DataFrame, numeric: list[str], categorical: list[str]) -> DataFrame:
    """What model inputs are filled and scaled by: one row per column.

    Numeric columns have the median as ``fill``, and ``middle`` and ``spread`` (median and distance of the
    quartiles) once filled; categorical ones their most frequent value (ties: the smallest) as ``most_frequent``.
    """
    quartiles = lambda rows: exact_percentiles(_unpivot_long(rows, numeric), "column_name", "v", QUARTILES)
    medians = {r["column_name"]: r["quantiles"][1] for r in quartiles(df).collect()}
    filled = df.select(*[F.coalesce(F.col(c).cast("double"), F.lit(medians.get(c, 0.0))).alias(c) for c in numeric])
    fills = F.create_map(*[F.lit(x) for c in numeric for x in (c, medians.get(c, 0.0))])
    q = F.col("quantiles")
    numbers = quartiles(filled).select("column_name", F.element_at(fills, F.col("column_name")).alias("fill"),
                                       q[1].alias("middle"), (q[2] - q[0]).alias("spread"))
    texts = df.select(F.explode(F.create_map(*[x for c in categorical for x in (F.lit(c), F.col(c))])).alias("column_name", "v"))
    counts = texts.where("v is not null").groupBy("column_name", "v").count()
    frequent = counts.groupBy("column_name").agg(F.min(F.struct(-F.col("count"), "v"))["v"].alias("most_frequent"))
    return numbers.unionByName(frequent, allowMissingColumns=True)


def apply_inputs(df: DataFrame, fitted: DataFrame) -> DataFrame:
    """Fill and scale the columns of ``df`` by the rows of :func:`fit_inputs`; others stay."""
    rules = {r["column_name"]: r for r in fitted.collect()}  # a row per column
    out = {}
    for c, rule in rules.items():
        if c in df.columns and rule["middle"] is not None:
            out[c] = (F.coalesce(F.col(c).cast("double"), F.lit(rule["fill"])) - rule["middle"]) / (rule["spread"] or 1.0)
        elif c in df.columns:
            out[c] = F.coalesce(F.col(c), F.lit(rule["most_frequent"]))
    return df.withColumns(out)


def robust_model_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Model inputs without gaps, scaled by median and quartiles, so that outliers don't matter.

    Writes the table ``robust-model-inputs``, and as ``model-input-scales`` what new rows need to be treated alike.
    """
    columns = ["url", *IMPUTE_NUMERIC, *IMPUTE_CATEGORICAL, "sold_price"]
    base = staged(canonical_listings(spark, base_dir).select(*columns), "model-inputs")
    fitted = stored(fit_inputs(base, IMPUTE_NUMERIC, IMPUTE_CATEGORICAL), "model-input-scales")
    numbers = base.withColumns({c: F.col(c).cast("double") for c in IMPUTE_NUMERIC})
    return stored(apply_inputs(numbers, fitted), "robust-model-inputs")


def approx_quantiles(df: DataFrame, group: str, col: str, probs: list[float],
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (rank error <= n / accuracy) and the exact count."""
    out = df.groupBy(group).agg(F.percentile_approx(col, probs, accuracy).alias("qs"),
                                F.count(F.lit(1)).alias("n"))
    items = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("q"), F.col("qs").alias("value"))
    return out.select(group, "n", F.explode(items).alias("x")).select(group, "x.q", "x.value", "n")


def approx_town_price_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate sale-price deciles per town for dashboards."""
    v = _sold_prices(spark, base_dir, ["address"]).where(F.col("address").isNotNull())
    v = v.select(tx.town_of(F.col("address")).alias("town"), "sold_price")
    return approx_quantiles(v, "town", "sold_price", [round(0.1 * i, 1) for i in range(1, 10)]) \
        .select("town", "q", F.col("value").cast("double").alias("value"), "n")


# ---------------------------------------------------------------- reference SQL
#
# DuckDB statements of the same results over the input tables; tests compare
# them with the Spark plans above.

TABLE_PROFILE_SQL = "WITH " + CANONICAL_CTE_SQL + ",\nlong AS (\n" + "\n  UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS DOUBLE) AS v FROM canonical" for c in PROFILE_COLUMNS) + """
)
SELECT column_name, count(v) AS non_null, avg(v) AS mean, quantile_cont(v, 0.5) AS median,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.75) AS p75, min(v) AS min, max(v) AS max,
       stddev_samp(v) AS stddev
FROM long GROUP BY column_name"""

NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS nulls, "
     f"count(*) FILTER (WHERE trim({c}) IN ('', '--', 'N/A')) AS blank_or_marker, "
     f"count(*) FILTER (WHERE {c} IS NULL) + count(*) FILTER (WHERE trim({c}) IN ('', '--', 'N/A')) AS missing "
     f"FROM raw_listings" for c in RAW_LISTING_COLUMNS]
    + ["SELECT 'crawled_at', count(*) FILTER (WHERE crawled_at IS NULL), 0, "
       "count(*) FILTER (WHERE crawled_at IS NULL) FROM raw_listings"])

PRICE_HISTOGRAM_SQL = "WITH " + CLEANED_CTE_SQL + """,
v AS (SELECT sold_price AS x FROM cleaned WHERE sold_price IS NOT NULL),
span AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 20 AS w FROM v),
bins AS (
  SELECT CAST(i AS INTEGER) AS bin, lo + (i - 1) * w AS lower, lo + i * w AS upper, lo, hi, w
  FROM span, range(1, 21) t(i)
)
SELECT b.bin, b.lower, b.upper,
       count(v.x) FILTER (WHERE (b.w = 0 AND b.bin = 1)
                         OR (b.w > 0 AND v.x >= b.lower AND (v.x < b.upper OR (b.bin = 20 AND v.x = b.hi))))
         AS count
FROM bins b, v GROUP BY b.bin, b.lower, b.upper"""

BOX_SUMMARY_SQL = "WITH " + CLEANED_CTE_SQL + """,
v AS (SELECT property_type, sold_price FROM cleaned WHERE sold_price IS NOT NULL)
SELECT property_type, count(*) AS n, min(sold_price) AS min, quantile_cont(sold_price, 0.25) AS q1,
       quantile_cont(sold_price, 0.5) AS median, quantile_cont(sold_price, 0.75) AS q3, max(sold_price) AS max
FROM v GROUP BY property_type
UNION ALL
SELECT 'ALL', count(*), min(sold_price), quantile_cont(sold_price, 0.25), quantile_cont(sold_price, 0.5),
       quantile_cont(sold_price, 0.75), max(sold_price)
FROM v"""

FEATURE_CORRELATIONS_SQL = "WITH " + CANONICAL_CTE_SQL + "\n" + "\nUNION ALL\n".join(
    f"""SELECT '{a}' AS column_a, '{b}' AS column_b,
       count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) AS n,
       CASE WHEN count(*) FILTER (WHERE {a} IS NOT NULL AND {b} IS NOT NULL) >= 2
             AND var_samp(CASE WHEN {b} IS NOT NULL THEN CAST({a} AS DOUBLE) END) > 0
             AND var_samp(CASE WHEN {a} IS NOT NULL THEN CAST({b} AS DOUBLE) END) > 0
            THEN corr(CAST({a} AS DOUBLE), CAST({b} AS DOUBLE)) END AS correlation
FROM canonical""" for a in CORRELATION_COLUMNS for b in CORRELATION_COLUMNS)

VALUE_COUNTS_SQL = "WITH " + CLEANED_CTE_SQL + """
SELECT 'property_type' AS dimension, property_type AS value, count(*) AS count FROM cleaned GROUP BY 2
UNION ALL
SELECT 'ber_category', CASE WHEN left(upper(trim(energy_rating)), 1) IN ('A', 'B', 'C', 'D', 'E', 'F', 'G')
                            THEN left(upper(trim(energy_rating)), 1) ELSE 'Unknown' END, count(*)
FROM cleaned GROUP BY 2"""

TOP_PRICED_LISTINGS_SQL = "WITH " + CLEANED_CTE_SQL + """
SELECT CAST(row_number() OVER (ORDER BY sold_price DESC, url) AS INTEGER) AS rank, url, address, sold_price,
       sold_date, property_type
FROM cleaned WHERE sold_price IS NOT NULL
ORDER BY sold_price DESC, url LIMIT 20"""

SPARSE_COLUMN_REPORT_SQL = "WITH " + CANONICAL_CTE_SQL + "\n" + "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, 1 - count({c}) / count(*) AS null_fraction, count({c}) = 0 AS all_null, "
    f"1 - count({c}) / count(*) <= 0.5 AND count({c}) > 0 AS kept FROM canonical"
    for c in MODEL_INPUT_COLUMNS)

MEDIAN_IMPUTATION_SQL = "WITH " + CANONICAL_CTE_SQL + ",\nmed AS (SELECT " + ", ".join(
    f"coalesce(median(CAST({c} AS DOUBLE)), 0) AS m_{c}" for c in IMPUTE_NUMERIC) + " FROM canonical)\nSELECT url, " + \
    ", ".join(f"coalesce(CAST({c} AS DOUBLE), m_{c}) AS {c}" for c in IMPUTE_NUMERIC) + \
    ", coalesce(property_type, 'Unknown') AS property_type, coalesce(energy_rating, 'Unknown') AS energy_rating, " \
    "sold_price FROM canonical, med"

ROBUST_MODEL_INPUTS_SQL = "WITH " + CANONICAL_CTE_SQL + ",\nfilled AS (SELECT url, " + ", ".join(
    f"coalesce(CAST({c} AS DOUBLE), (SELECT coalesce(median(CAST({c} AS DOUBLE)), 0) FROM canonical)) AS {c}"
    for c in IMPUTE_NUMERIC) + ", " + ", ".join(
    f"coalesce({c}, (SELECT {c} FROM canonical WHERE {c} IS NOT NULL GROUP BY {c} ORDER BY count(*) DESC, {c} LIMIT 1)) AS {c}"
    for c in IMPUTE_CATEGORICAL) + ", sold_price FROM canonical)\nSELECT url, " + ", ".join(
    f"({c} - (SELECT median({c}) FROM filled)) / (SELECT CASE WHEN x = 0 THEN 1 ELSE x END FROM "
    f"(SELECT quantile_cont({c}, 0.75) - quantile_cont({c}, 0.25) AS x FROM filled)) AS {c}"
    for c in IMPUTE_NUMERIC) + f", {', '.join(IMPUTE_CATEGORICAL)}, sold_price FROM filled"
