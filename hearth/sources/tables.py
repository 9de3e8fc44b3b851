"""Explicit schemas and readers for the input tables.

Every table is read with a declared schema so that column types never depend
on inference, and Catalyst can prune columns and push filters into the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, D, TS, L, I = T.StringType(), T.DoubleType(), T.TimestampNTZType(), T.LongType(), T.IntegerType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RAW_LISTING_COLUMNS = [
    "url", "address", "asking_price", "beds", "baths", "property_type", "energy_rating",
    "eircode", "local_property_tax", "agency_name", "agency_contact", "price_changes",
    "crawl_file",
]

RAW_LISTINGS = _schema(*[(c, S) for c in RAW_LISTING_COLUMNS], ("crawled_at", TS))

# A crawl file as the crawler writes it: every field is text, the crawl stamp too.
RAW_LISTINGS_CSV = _schema(*[(c, S) for c in RAW_LISTING_COLUMNS], ("crawled_at", S))

LISTING_METADATA = _schema(
    ("myhome_address", S), ("myhome_asking_price", S), ("myhome_beds", S), ("myhome_baths", S),
    ("myhome_floor_area_value", S), ("myhome_floor_area_unit", S), ("myhome_ber_rating", S),
    ("myhome_ber_number", S), ("myhome_energy_performance_indicator", S),
    ("myhome_latitude", D), ("myhome_longitude", D), ("myhome_link", S),
    ("myhome_publish_date", S), ("myhome_sale_type", S), ("myhome_category", S),
    ("enriched_at", TS),
)

GEOCODE_LOOKUP = _schema(
    ("geocode_id", L), ("query_address", S), ("latitude", D), ("longitude", D),
    ("match_level", S), ("geocoded_at", TS),
)

LISTING_PAGES = _schema(("page_id", L), ("url", S), ("fetched_at", TS), ("http_status", I), ("html", S))

PORTAL_FEED = _schema(("message_id", L), ("received_at", TS), ("source", S), ("payload", S))

TRAIT_SCORES = _schema(("response_id", L), ("scored_at", TS), ("body", S))

VALUATION_TARGETS = _schema(
    ("target_id", L), ("requested_at", TS), ("latitude", D), ("longitude", D),
    ("beds", D), ("baths", D), ("size", D),
)

LISTING_IMAGES = _schema(("image_id", L), ("file_name", S), ("content", T.BinaryType()))

SCHEMAS = {
    "raw_listings": RAW_LISTINGS,
    "listing_metadata": LISTING_METADATA,
    "geocode_lookup": GEOCODE_LOOKUP,
    "listing_pages": LISTING_PAGES,
    "portal_feed": PORTAL_FEED,
    "trait_scores": TRAIT_SCORES,
    "valuation_targets": VALUATION_TARGETS,
    "listing_images": LISTING_IMAGES,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of ``base_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_crawl_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read crawl CSV files (a file or a folder of them) with the all-text schema.

    The crawl stamp is converted to a timestamp after reading; everything else
    stays text for the cleaning step. Quoted fields may span lines.
    """
    from pyspark.sql import functions as F

    df = (spark.read.schema(RAW_LISTINGS_CSV)
          .option("header", True).option("multiLine", True).option("escape", '"')
          .csv(path))
    return df.withColumn("crawled_at", F.try_to_timestamp(F.col("crawled_at")).cast(TS))
