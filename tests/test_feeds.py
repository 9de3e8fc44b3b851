"""The portal feed as one file, as a folder of parts and with odd messages; undated history entries."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from hearth.operators.history import history_events
from hearth.plans.fields import _render


def feed(spark, payloads):
    # These portal messages are made up for the test.
    rows = [(i, f"2025-01-{1 + i % 28:02d} 00:00:00", "portal", p if isinstance(p, str) else json.dumps(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, "message_id long, at string, source string, payload string").select(
        "message_id", F.col("at").cast("timestamp_ntz").alias("received_at"), "source", "payload")


def test_undated_sale_keeps_its_whole_price(spark):
    events = spark.range(1).select(history_events(F.lit("Sold, €450,000; Created, €400,000, Mon Sep 02 2024")).alias("e")).first().e
    assert [(e.price, str(e.event_date)) for e in events] == [(450000.0, "None"), (400000.0, "2024-09-02")]


def test_large_numbers_are_written_out(spark):
    assert spark.range(1).select(_render(F.lit(12345678.5), "double")).first()[0] == "12345678.5"
