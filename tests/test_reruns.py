"""Jobs that are called again, stopped in between, or given messages in another order."""

from __future__ import annotations

import json
import random
import time

from pyspark.sql import functions as F
from hearth.sources.store import Table, remove_staged, staged

FEED = "message_id long, received_at timestamp_ntz, source string, payload string"


def portal_messages(spark, rows):
    """Portal messages from (id, listing, hour, price, status); made up for the test."""
    payload = lambda r: json.dumps({"listingId": r[1], "updatedAt": r[2] and f"2025-01-01T{r[2]:02d}:00:00Z", "price": r[3], "status": r[4]})
    return spark.createDataFrame([(r[0], None, "portal", payload(r)) for r in rows], FEED)


def expected_changes(rows):
    found = []
    for listing in {r[1] for r in rows}:
        price = status = None
        for message, _, hour, text, now in sorted({r for r in rows if r[1] == listing and r[2]}, key=lambda r: (r[2], r[0])):
            new = float(text[1:]) if text.startswith("€") else None
            if price is not None and new not in (None, price) or status is not None and now not in (None, status):
                found.append((message, listing, hour, price, new, status, now))
            price, status = price if new is None else new, now or status
    return sorted(found)


def test_readers_find_the_current_version(spark):
    table = Table(spark, "versions-of-a-test")
    assert table.read() is None
    old = table.replace(spark.range(3))
    table.append(spark.range(10, 12), "b")
    table.append(spark.range(99), "b")
    assert old.count() == 3 and table.read().count() == 5
    table.replace(spark.range(1))
    assert [r.id for r in table.read().collect()] == [0] and table.batches() == [] and old.count() == 3


def test_staged_copies_can_be_removed(spark):
    copy = staged(spark.range(5), "five")
    path = copy.select(F.input_file_name()).first()[0]
    remove_staged(spark)
    assert "staged/five" in path and not __import__("os").path.exists(path.removeprefix("file://"))


def test_copies_leave_no_shuffled_data(spark):
    disk = spark._jsc.sc().env().blockManager().diskBlockManager()
    shuffled = lambda: disk.getAllFiles().mkString("\n").count("shuffle_")
    before = shuffled()
    rows = staged(spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count(), "shuffled")
    ends = time.monotonic() + 10
    while shuffled() > before and time.monotonic() < ends:  # executors delete them in the background
        time.sleep(0.1)
    assert shuffled() <= before and rows.count() == 7
