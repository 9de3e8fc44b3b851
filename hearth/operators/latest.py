"""Pick one row per key by an ordering, as a partial aggregation.

A window with row_number would send every row of a key to one task; a hot key
(one agency, one address queried over and over) would then sit in a single
sort. Taking the max/min of a struct whose leading fields are the ordering is
an ordinary aggregate: each map task first reduces its rows to one per key,
so only one row per key and task crosses the shuffle, however hot the key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def ntz_micros(c: Column) -> Column:
    """Microseconds since 1970 of a timestamp without time zone (no zone rules applied)."""
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    return F.timestamp_diff("MICROSECOND", epoch, c.cast("timestamp_ntz"))


def pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 largest: bool = True, payload: Sequence[str] | None = None) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` tuple is largest (or smallest).

    ``order`` columns are compared left to right; to mix directions pass a
    negated number (see :func:`ntz_micros`). Remaining ties are broken by the
    payload columns themselves, so the answer is deterministic and exact
    repeated rows collapse into one.
    """
    payload = [c for c in (payload or df.columns) if c not in keys]
    ordered = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)],
                       *[F.col(c) for c in payload])
    agg = F.max(ordered) if largest else F.min(ordered)
    out = df.groupBy(*keys).agg(agg.alias("_pick"))
    return out.select(*keys, *[F.col("_pick")[c].alias(c) for c in payload])
