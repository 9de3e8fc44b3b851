"""Listing versions, encoded pictures, and the tables that jobs leave behind."""

from __future__ import annotations

import base64

import pytest
from pyspark.sql import functions as F

from hearth.plans import listings
from hearth.sources import scores
from hearth.sources.store import Table
from hearth.sources.tables import RAW_LISTING_COLUMNS


def crawls(spark, folder, rows):
    """A register crawl of (url, day, file, price, history); other fields are empty."""
    given = spark.createDataFrame(rows, "url string, day int, crawl_file string, asking_price string, price_changes string")
    columns = [F.col(c) if c in given.columns else F.lit(None).cast("string").alias(c) for c in RAW_LISTING_COLUMNS]
    stamp = F.make_timestamp_ntz(F.lit(2025), F.lit(1), F.col("day"), F.lit(0), F.lit(0), F.lit(0)).alias("crawled_at")
    given.select(*columns, stamp).write.parquet(f"{folder}/raw_listings.parquet")


def test_a_version_lasts_while_prices_stay(spark, tmp_path):
    # These listings are made up for the test.
    sold = "Sold, €90, Mon Jan 06 2025"
    crawls(spark, tmp_path, [
        ("a", 1, "f1", "€100", None), ("a", 1, "f1", "€100", None), ("a", 2, "f2", "100", ""),
        ("a", 3, "f3", "€80", None), ("a", 3, "f2", "€999", None), ("a", 4, "f4", "€100", None), ("a", 5, "f5", "€100", sold),
        ("b", 2, "f2", None, None), ("b", 1, "f1", None, None)])
    got = sorted((r.url, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.asking_price, r.sold_price, r.crawls)
                 for r in listings.listing_versions(spark, str(tmp_path)).collect())
    assert got == [("a", 1, 1, 3, 100.0, None, 2), ("a", 2, 3, 4, 80.0, None, 1), ("a", 3, 4, 5, 100.0, None, 1),
                   ("a", 4, 5, None, 100.0, 90.0, 1), ("b", 1, 1, None, None, None, 2)]


def test_scores_are_whole_numbers_however_written(spark):
    # A response made up for the test.
    body = '{"a-1": {"kerb_appeal": 7, "interior_condition": 7.0, "natural_light": "7", "modern_finish": 7.5}}'
    rows = spark.createDataFrame([(1, body)], "response_id long, body string")
    assert [tuple(r) for r in scores.score_rows(rows).collect()] == [(1, "a-1", 7, 7, 7, None, None)]


@pytest.mark.parametrize("job, table, rejects", [
    (listings.listing_ingest_clean, "cleaned-listings", "cleaned-listings-rejects"),
    (listings.listing_enrich_load, "listings", "listings-rejects"),
    ])
def test_jobs_write_their_table_and_rejects(spark, odd, job, table, rejects):
    tables = {name: Table(spark, name) for name in (table, rejects)}
    version = lambda name: tables[name].entries()[-1]["number"] if tables[name].entries() else -1
    before = {name: version(name) for name in tables}
    rows = job(spark, odd).count()
    assert all(version(name) == before[name] + 1 for name in tables)
    count = {name: found.read().count() for name, found in tables.items()}
    assert rows == count[table] + (count[rejects] if table == "listings" else 0)
    assert count[rejects] > 0
