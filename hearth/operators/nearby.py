"""Metrics of everything within some km of each subject, without making the pairs.

Subjects and neighbours meet by grid cell, as in the radius join, but a pair never becomes
a row: each cell's subjects are measured together in one Arrow task. They are halved again
and again into groups that lie close together (and, where a metric looks back from a subject's
own day, close in time). What lies within the radius of a whole group is added up once for all
of it; only neighbours near the edge are looked at again for its halves, and in the end for each
subject by itself. So work grows more slowly than the number of pairs. Percentiles are exact:
neighbours in the order of their values are counted in parts, and the part that holds a
subject's percentile is looked through.

A task holds the neighbours of one cell and half a cell around it, some ten numbers each. Cells
with a large share of all subjects are split by place, each part with its own copy of the neighbours
in its reach; there is a limit to such parts, so that copies grow only as fast as the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from hearth.functions.geo import EARTH_RADIUS_KM, haversine_km
from hearth.operators.radius import KM_PER_DEGREE, around_keys, home_key

# Cells with more subjects than both are split: so many, and this share of all subjects.
SUBJECTS_PER_TASK = 1000
SHARE_PER_TASK = 1 / 32
# Parts are made of strips of a cell, so many to the radius.
STRIPS = 16
# Subjects that are measured side by side, at most, and pairs looked at for them.
GROUP = 64
PAIRS = 1 << 19
# How far apart in time subjects of one group may be, against their distance.
DAYS_PER_KM = 100
# Metrics that come from sums alone.
ADDED = ("count", "mean", "variance")
TYPES = {"count": "bigint", "counts": "map<string,bigint>", "sums": "map<string,double>"}


@dataclass(frozen=True)
class Metric:
    """One number (or map) per subject, over its neighbours within ``km``.

    how: count, mean, variance, a percentile from 0 to 1 (linear interpolation), or per text in
    ``by`` counts or sums. Only neighbours with a ``value`` count; without it all do. With ``day``
    (a neighbour's day number), only those from the subject's ``since`` to its ``until``, both included.
    """

    how: str | float
    km: float
    value: str | None = None
    day: str | None = None
    since: str | None = None
    until: str | None = None
    by: str | None = None

    @property
    def type(self) -> str:
        return TYPES.get(self.how, "double")


def day_number(date: Column) -> Column:
    return F.unix_date(date.cast("date"))


def chord(km: float | np.ndarray) -> np.ndarray:
    """Straight distance on the unit sphere."""
    return 2 * np.sin(np.clip(km / (2 * EARTH_RADIUS_KM), 0, np.pi / 2))


def on_sphere(lat: np.ndarray, lon: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(lat), np.radians(lon)
    return np.stack([np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)], axis=1)


class Neighbours:
    """All neighbours of one task, and what metrics add up over some of them."""

    def __init__(self, numbers: dict):
        self.of, self.n = numbers, len(numbers["latitude"])
        self.place = numbers["place"].T.copy()
        self.known: dict = {}

    def ordered(self, value: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Neighbours by ascending value, the part of this order that each is in (the last: no value), and a part's size."""
        if value not in self.known:
            order = np.argsort(self.of[value], kind="stable")[:np.count_nonzero(~np.isnan(self.of[value]))]
            size = max(1, int(np.sqrt(len(order)) / 2))
            part = np.full(self.n, -(-len(order) // size))
            part[order] = np.arange(len(order)) // size
            self.known[value] = order, part, size
        return self.known[value]

    def addends(self, values: tuple[str, ...], squares: bool) -> tuple[np.ndarray, np.ndarray, list[float]]:
        """A column of ones, four per value, and an origin for each value's squares.

        The four: whether it is there, its upper and lower digits, and the square of its deviation from the
        origin, if asked for. Digits are apart so that their sums are exact, and the mean of equal values is
        that value. Columns of zeros are left out; the second result has the places of the others.
        """
        if (values, squares) not in self.known:
            out, origins = [np.ones(self.n)], []
            for x in (self.of[v] for v in values):
                there = np.flatnonzero(~np.isnan(x))
                origins.append(np.nan_to_num(x[there[len(there) // 2]]) if len(there) else 0.0)
                whole = np.nan_to_num(x)
                step = 2.0 ** (np.frexp(np.abs(whole).max(initial=0.0))[1] - 26)
                upper = np.trunc(whole / step) * step
                out += [~np.isnan(x), upper, whole - upper, np.nan_to_num(np.square(x - origins[-1])) if squares else np.zeros(self.n)]
            used = [i for i, column in enumerate(out) if not i or column.any()]
            self.known[values, squares] = np.stack([out[i] for i in used], axis=1, dtype=np.float64), np.array(used), origins
        return self.known[values, squares]

    def labels(self, metric: Metric) -> tuple[np.ndarray, int, np.ndarray | None]:
        """What a metric counts neighbours by, the number of labels (the last: not counted), and what it adds up instead."""
        if not metric.by:
            part = self.ordered(metric.value)[1]
            return part, -(-len(self.ordered(metric.value)[0]) // self.ordered(metric.value)[2]) + 1, None
        key = metric.by, metric.value if metric.how == "sums" else None
        if key not in self.known:
            codes, texts = self.of[metric.by]
            values = self.of[metric.value] if metric.how == "sums" else None
            usable = codes >= 0 if values is None else (codes >= 0) & ~np.isnan(values)
            self.known[key] = (np.where(usable, codes, len(texts)), len(texts) + 1,
                               None if values is None else np.nan_to_num(values))
        return self.known[key]


class Area:
    """Metrics over the same neighbours: those within ``km`` of a subject, from its ``since`` to its ``until``.

    While a group of subjects is halved again and again, neighbours that all of its subjects have are added
    up and left behind; only those at the edge are looked at again for the halves.
    """

    def __init__(self, subjects: dict, neighbours: Neighbours, metrics: dict[str, Metric]):
        self.s, self.all, self.metrics = subjects, neighbours, metrics
        self.m = next(iter(metrics.values()))
        self.place = subjects["place"].T
        added = {m.value for m in metrics.values() if m.value and m.how in ADDED}
        self.values = tuple(sorted(added))
        self.addends, self.used, self.origins = neighbours.addends(self.values, any(m.how == "variance" for m in metrics.values()))
        # Metrics that share labels share their counts; sums by text need both.
        self.tallies = {}
        for m in metrics.values():
            if m.how not in ADDED:
                label, size, weights = neighbours.labels(m)
                self.tallies[m.by, m.value if not m.by or m.how == "sums" else None, False] = label, size, None
                if weights is not None:
                    self.tallies[m.by, m.value, True] = label, size, weights
        self.found: dict[str, list] = {name: [] for name in metrics}

    def nothing(self) -> tuple:
        return np.arange(self.all.n), np.zeros(self.addends.shape[1]), [np.zeros(size) for _, size, _ in self.tallies.values()]

    def near(self, subjects: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """Whether pairs of subjects and neighbours lie within the radius."""
        apart = 0.0
        for own, other in zip(self.place, self.all.place):
            apart = apart + np.square(other[neighbours] - own[subjects])
        return apart <= chord(self.m.km) ** 2

    def all_near(self, subjects: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """The same for all pairs of both: a product of short numbers first, and exactly for those near the circle."""
        centre = self.place[:, subjects[:1]]
        s, n = ((place - centre) / chord(self.m.km) for place in (self.place[:, subjects], self.all.place[:, neighbours]))
        ss, nn = np.square(s).sum(axis=0), np.square(n).sum(axis=0)
        left = np.vstack([2 * s, 1 - ss, -np.ones_like(ss)]).T.astype(np.float32)
        inside = left @ np.vstack([n, np.ones_like(nn), nn]).astype(np.float32)
        unsure = np.float32(2e-6 * (1 + ss.max(initial=0) + nn.max(initial=0)))
        out = inside > unsure
        row, column = np.divmod(np.flatnonzero(out ^ (inside >= -unsure)), max(1, len(neighbours)))
        out[row, column] = self.near(subjects[row], neighbours[column])
        return out

    def has(self, subjects: np.ndarray, neighbours: np.ndarray) -> np.ndarray:
        """For each subject (a row), which of the neighbours it has: the same for all rows, or a row for each."""
        out = self.all_near(subjects, neighbours) if neighbours.ndim == 1 else self.near(subjects[:, None], neighbours)
        if self.m.day:
            day = self.all.of[self.m.day][neighbours]
            if self.m.since:
                out &= day >= self.s[self.m.since][subjects][:, None]
            if self.m.until:
                out &= day <= self.s[self.m.until][subjects][:, None]
        return out

    def narrowed(self, members: np.ndarray, centre: np.ndarray, radius: float, state: tuple) -> tuple:
        """Add up what all members have, and keep what only some may have."""
        edge, sums, counts = state
        if not len(edge):
            return state
        m, apart = self.m, 0.0
        for own, other in zip(centre, self.all.place):
            apart = apart + np.square(other[edge] - own)
        near = apart <= chord(m.km + radius) ** 2
        inside = apart <= chord(m.km - radius) ** 2 if m.km >= radius else np.zeros(len(edge), bool)
        if m.day:
            day = self.all.of[m.day][edge]
            for bound, least in ((m.since, True), (m.until, False)):
                if bound:
                    limits = self.s[bound][members]  # without a limit a subject has no neighbours
                    low, high = (np.nanmin(limits), np.nanmax(limits)) if not np.isnan(limits).all() else (np.nan,) * 2
                    near &= day >= low if least else day <= high
                    inside &= (day >= high if least else day <= low) & ~np.isnan(limits).any()
        common = edge[near & inside]
        if len(common):
            sums = sums + self.addends[common].sum(axis=0)
            counts = [c + np.bincount(label[common], None if weights is None else weights[common], size)
                      for c, (label, size, weights) in zip(counts, self.tallies.values())]
        return edge[near & ~inside], sums, counts

    def measure(self, members: np.ndarray, state: tuple) -> None:
        """Metrics of each member by itself."""
        edge, sums, counts = state
        within = self.has(members, edge)
        all_sums = np.zeros((len(members), 1 + 4 * len(self.values)))
        all_sums[:, self.used] = sums + within @ self.addends[edge]
        tallies = {}
        if self.tallies:
            row, column = np.divmod(np.flatnonzero(within), max(1, len(edge)))
            near = edge[column]
            tallies = {key: c + np.bincount(row * size + label[near], None if weights is None else weights[near],
                                            len(members) * size).reshape(-1, size)
                       for c, (key, (label, size, weights)) in zip(counts, self.tallies.items())}
        for name, m in self.metrics.items():
            if m.by:
                own = tallies[m.by, m.value if m.how == "sums" else None, False][:, :-1]
                row, code = np.nonzero(own)
                self.found[name].append((members[row], code, (tallies[m.by, m.value, True] if m.how == "sums" else own)[row, code]))
            elif m.how in ADDED:
                self.found[name].append(self.added(m, all_sums))
            else:
                self.found[name].append(self.percentile(m, members, tallies[None, m.value, False][:, :-1].cumsum(axis=1)))

    def added(self, m: Metric, sums: np.ndarray) -> np.ndarray:
        if m.value is None:
            return sums[:, 0]
        at = self.values.index(m.value)
        n, upper, lower, squares = sums[:, 1 + 4 * at:5 + 4 * at].T
        if m.how == "count":
            return n
        with np.errstate(invalid="ignore", divide="ignore"):
            mean = upper / n + lower / n
            if m.how == "mean":
                return mean
            spread = squares - n * (mean - self.origins[at]) ** 2
            spread[spread < squares * 1e-12] = 0  # equal values, but for rounding
            return np.where(n > 1, spread / (n - 1), np.nan)

    def percentile(self, m: Metric, members: np.ndarray, until: np.ndarray) -> np.ndarray:
        """Exact percentiles from how many of a member's neighbours are in each part of the ordered ones or before."""
        out = np.full(len(members), np.nan)
        some = np.flatnonzero(until[:, -1]) if until.shape[1] else []
        if not len(some):
            return out
        members, until = members[some], until[some]
        place = (until[:, -1] - 1) * m.how
        low = np.floor(place)
        a, b = self.at(m.value, members, until, low)
        far = np.flatnonzero(np.isnan(b) & (low + 1 < until[:, -1]))  # the next value is in another part
        if len(far):
            b[far] = self.at(m.value, members[far], until[far], low[far] + 1)[0]
        out[some] = a + np.where(place > low, b - a, 0) * (place - low)
        return out

    def at(self, value: str, members: np.ndarray, until: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The value at a place among each member's own ordered values, and the next if it is near: only one part is looked through."""
        order, _, size = self.all.ordered(value)
        part, rows = (until <= place[:, None]).sum(axis=1), np.arange(len(members))
        before = np.where(part > 0, until[rows, part - 1], 0)
        looked = order[np.minimum(part[:, None] * size + np.arange(size), len(order) - 1)]
        own = self.has(members, looked)
        own[part == (len(order) - 1) // size, (len(order) - 1) % size + 1:] = False
        row, column = np.nonzero(own)
        at = np.searchsorted(row, rows) + (place - before).astype(np.int64)
        values = np.append(self.all.of[value][looked[row, column]], np.nan)
        return values[at], np.where(np.append(row, -1)[at + 1] == rows, values[at + 1], np.nan)


def measure_all(areas: list[Area], places: np.ndarray, subjects: np.ndarray) -> np.ndarray:
    """Halve the subjects along their longest side down to small groups and measure these; returns their order."""
    done, open_groups = [], [(np.arange(len(places)), [a.nothing() for a in areas])]
    while open_groups:
        group, states = open_groups.pop()
        centre = subjects[group].mean(axis=0)
        centre /= np.linalg.norm(centre)
        radius = 2 * EARTH_RADIUS_KM * np.arcsin(
            min(1.0, np.sqrt(np.square(subjects[group] - centre).sum(axis=1).max()) / 2)) + 1e-6
        states = [a.narrowed(group, centre, radius, state) for a, state in zip(areas, states)]
        edge = max(len(state[0]) for state in states)
        if len(group) <= min(GROUP, max(1, PAIRS // max(1, edge))):
            for a, state in zip(areas, states):
                a.measure(group, state)
            done.append(group)
            continue
        axis = np.ptp(places[group], axis=0).argmax()
        order = group[np.argpartition(places[group, axis], len(group) // 2)]
        open_groups += [(order[:len(order) // 2], states), (order[len(order) // 2:], states)]
    return np.concatenate(done)


def columns(table: pa.Table, names: set[str], texts: set[str] = frozenset()) -> dict:
    """Numbers with NaN for null; texts as codes (-1 for null) and their dictionary."""
    out = {c: pc.fill_null(table[c].cast(pa.float64()), np.nan).to_numpy() for c in names}
    for c in texts:
        coded = table[c].combine_chunks().dictionary_encode()
        out[c] = pc.fill_null(coded.indices, -1).to_numpy(zero_copy_only=False), coded.dictionary.to_pylist()
    return out | {"place": on_sphere(out["latitude"], out["longitude"])}


def as_map(found: list[tuple], texts: list[str], n: int, whole: bool) -> pa.Array:
    """Per subject a map from text to number, from subjects, codes and numbers in any order."""
    subject, code, value = (np.concatenate(part) for part in zip(*found))
    order = np.argsort(subject, kind="stable")
    ends = np.concatenate([[0], np.bincount(subject, minlength=n).cumsum()])
    keys = pa.array(texts, pa.string()).take(pa.array(code[order]))
    return pa.MapArray.from_arrays(pa.array(ends, pa.int32()), keys, pa.array(value[order].astype(np.int64 if whole else np.float64)))


def measured(metrics: dict[str, Metric]):
    """The work of one task: its subjects' metrics over the neighbours around them."""
    bounds = {c for m in metrics.values() for c in (m.since, m.until) if c}
    numbers = {c for m in metrics.values() for c in (m.value, m.day) if c}
    texts = {m.by for m in metrics.values() if m.by}
    arrow = {"bigint": pa.int64(), "double": pa.float64(), "map<string,bigint>": pa.map_(pa.string(), pa.int64()),
             "map<string,double>": pa.map_(pa.string(), pa.float64())}

    def work(subjects: pa.Table, neighbours: pa.Table) -> pa.Table:
        own = {c: subjects[c] for c in ("subject", "kept")}
        if not len(subjects):
            return pa.table({**own, **{name: pa.array([], arrow[m.type]) for name, m in metrics.items()}})
        s = columns(subjects, {"latitude", "longitude", *bounds})
        n = Neighbours(columns(neighbours, {"latitude", "longitude", *numbers}, texts))
        days = [np.nan_to_num(s[c])[:, None] / (DAYS_PER_KM * EARTH_RADIUS_KM) for c in sorted(bounds)[:1]]
        areas: dict[tuple, dict[str, Metric]] = {}
        for name, m in metrics.items():
            areas.setdefault((m.km, m.day, m.since, m.until), {})[name] = m
        out = {}
        # Only metrics that look back from a subject's own day gain from groups that are close in time.
        for dated in (False, True):
            some = [Area(s, n, own) for key, own in areas.items() if any(key[2:]) == dated]
            if not some:
                continue
            order = measure_all(some, np.hstack([s["place"], *days]) if dated else s["place"], s["place"])
            for area in some:
                for name, found in area.found.items():
                    m = metrics[name]
                    if m.by:
                        out[name] = as_map(found, n.of[m.by][1], len(subjects), m.how == "counts")
                        continue
                    values = np.empty(len(subjects))
                    values[order] = np.concatenate(found)
                    out[name] = pa.array(values, from_pandas=True).cast(arrow[m.type])
        return pa.table({**own, **{name: out[name] for name in metrics}})

    return work


def split_by_place(at_home: DataFrame, km: float) -> DataFrame:
    """Deal the subjects of each cell over its ``parts`` by latitude, then by longitude, so that each part lies close together."""
    rows, keys = F.round(F.sqrt("parts")), ["cell"]
    for column, into, n in (("latitude", "row", rows), ("longitude", "column", F.ceil(F.col("parts") / rows))):
        at_home = at_home.withColumn("strip", F.floor(F.col(column) * (KM_PER_DEGREE * STRIPS / km)))
        whole = Window.partitionBy(*keys)
        before = F.sum("n").over(whole.orderBy("strip").rowsBetween(Window.unboundedPreceding, -1))
        strips = at_home.groupBy(*keys, "parts", "strip").agg(F.count("*").alias("n")).select(
            *keys, "strip", F.floor(F.coalesce(before, F.lit(0)) * n / F.sum("n").over(whole)).cast("int").alias(into))
        at_home = at_home.join(F.broadcast(strips), [*keys, "strip"]).drop("strip")
        keys = [*keys, into]
    return at_home.withColumn("part", F.struct("row", "column")).drop("parts", "row", "column")


def by_cell(subjects: DataFrame, neighbours: DataFrame, km: float, work, schema: StructType | str) -> DataFrame:
    """Run ``work(subjects, neighbours)`` on Arrow tables of subjects that lie close together and all neighbours within ``km``.

    Subjects have a column ``subject``; both sides have latitude and longitude, neither NULL. Neighbours
    farther away come along, so ``work`` measures distances itself.
    """
    cell = lambda keys: keys(F.col("latitude"), F.col("longitude"), km)
    at_home = subjects.withColumn("cell", cell(home_key))
    sizes = at_home.groupBy("cell").agg(F.count("*").alias("n"))
    # Parts have neighbours in common, so the number of parts must not grow with the input.
    most = F.greatest(F.lit(SUBJECTS_PER_TASK), sizes.agg(F.sum("n")).scalar() * SHARE_PER_TASK)
    parts = sizes.select("cell", F.ceil(F.col("n") / most).cast("int").alias("parts"))
    # There are only as many cells and parts as the area has room for: copies of them save shuffles of the rows.
    at_home = split_by_place(at_home.join(F.broadcast(parts), "cell"), km)
    places = at_home.select("cell", "part", "latitude", "longitude")
    centres = places.groupBy("cell", "part").agg(F.avg("latitude").alias("lat"), F.avg("longitude").alias("lon"))
    away = haversine_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    reach = places.join(F.broadcast(centres), ["cell", "part"]).groupBy("cell", "part", "lat", "lon").agg(
        (F.max(away) + km + 0.001).alias("reach"))
    # toDF gives the columns an identity of their own, as both sides may come from one table.
    around = (neighbours.toDF(*neighbours.columns).withColumn("cell", F.explode(cell(around_keys)))
              .join(F.broadcast(reach.toDF(*reach.columns)), "cell").where(away <= F.col("reach")).drop("lat", "lon", "reach"))
    # A fixed number of partitions: inputs are small next to the work that they cause.
    tasks = int(subjects.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    at_home, around = (df.repartition(tasks, "cell", "part") for df in (at_home, around))
    return at_home.groupBy("cell", "part").cogroup(around.groupBy("cell", "part")).applyInArrow(work, schema)


def nearby(subjects: DataFrame, neighbours: DataFrame, metrics: dict[str, Metric], key: str = "url",
           keep: Sequence[str] = ()) -> DataFrame:
    """One row per subject: ``key``, the columns to ``keep``, and all ``metrics`` of the neighbours around it.

    Both sides have latitude and longitude. Subjects without a place get counts of 0, empty
    maps and nulls; neighbours without one count nowhere. Columns that are kept travel with
    their subject, which saves joining wide metrics to them.
    """
    max_km = max(m.km for m in metrics.values())
    bounds = sorted({c for m in metrics.values() for c in (m.since, m.until) if c})
    values = sorted({c for m in metrics.values() for c in (m.value, m.day, m.by) if c})
    placed = F.col("latitude").isNotNull() & F.col("longitude").isNotNull()
    kept = F.struct(*keep) if keep else F.lit(None).cast("boolean")
    s = subjects.select(F.col(key).alias("subject"), kept.alias("kept"), "latitude", "longitude", *bounds)
    n = neighbours.select("latitude", "longitude", *values)
    schema = StructType.fromDDL(", ".join(f"`{name}` {m.type}" for name, m in metrics.items()))
    schema = StructType([*(StructField(c, s.schema[c].dataType) for c in ("subject", "kept")), *schema])
    found = by_cell(s.where(placed), n.where(placed), max_km, measured(metrics), schema)
    empty = {"bigint": F.lit(0), "double": F.lit(None)}
    missing = s.where(~placed).select("subject", "kept", *[
        empty.get(m.type, F.create_map()).cast(m.type).alias(name) for name, m in metrics.items()])
    return found.where("subject is not null").unionByName(missing).select(
        F.col("subject").alias(key), *[F.col("kept")[c].alias(c) for c in keep], *metrics)
