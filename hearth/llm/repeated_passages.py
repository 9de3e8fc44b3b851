"""Remove passages that stand in an earlier document already, byte for byte.

A byte goes when some string of ``LENGTH`` bytes covers it that also starts in a
document with a smaller doc_id. To find these strings, texts are cut into overlapping
pieces, each dealt to the shard that the smallest hash inside its strings names: equal
strings always meet in one shard, and a text travels about three times over instead of
fifty. Hashes are of 8 bytes; where so many strings have the same smallest one that they
would outgrow a shard, they are dealt by longer parts, and at last by the whole string. Pieces that recur inside one task's documents are settled there, so a passage that
a third of all documents quote reaches its shard once per task.

A shard keeps an index family of logarithmically many levels. Documents come in batches
by doc_id; each batch gets its suffix array (the places of its texts in the order of the
strings that start there), which is merge-scanned against every level for matches, and
joins the family; levels of equal size merge into one. Strings are compared by 64-bit
hashes inside their shard only, which at 100 TB leaves some ten accidental matches.

Defined results: null and empty texts lose nothing; rows without doc_id are left as they
are and remove nothing; a repeated doc_id is taken to repeat its text. Extra columns are
ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import read_table
from hearth.llm.texts import BASE, RANDOM, blocks, mixed, powers, text_bytes

LENGTH = 50
GRAMS = (8, 16)
BLOCK_BYTES = 2 << 20
TASK_BYTES = 8 << 20
SHARD_BYTES = 4 << 20
BATCH_STRINGS = 1 << 19
INVERSE = np.uint64(pow(int(BASE), -1, 2 ** 64))
PIECES = "shard int, n long, pieces binary, size long, data binary, n_gone long, gone binary"


def packed(*columns: list[int]) -> bytes:
    """Columns of integers in little space: first all low bytes, then all second ones, and so on."""
    table = np.array(columns, np.int64)
    table[0] = np.diff(table[0], prepend=0)
    return pa.compress(np.ascontiguousarray(table.reshape(-1, 1).view(np.uint8).T), "zstd", asbytes=True)


def unpacked(data: bytes, n: int, columns: int) -> np.ndarray:
    raw = np.frombuffer(pa.decompress(data, 8 * n * columns, "zstd", asbytes=True), np.uint8)
    table = raw.reshape(8, -1).T.copy().view(np.int64).reshape(columns, n)
    table[0] = np.cumsum(table[0])
    return table


def smallest_in_string(data: np.ndarray, length: int, gram: int) -> np.ndarray:
    """For each string of ``length`` bytes, the smallest hash of the grams inside it."""
    h, size = RANDOM[data], 1
    while size < gram:
        h = h[:-size] * powers(size + 1)[size] + h[size:]
        size *= 2
    low = (mixed(h) >> np.uint64(32)).astype(np.uint32)
    width, span = length - gram + 1, 1
    while 2 * span <= width:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    return np.minimum(low[:len(low) - (width - span)], low[width - span:])


def runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where runs of equal values start, and how long each is."""
    heads = np.flatnonzero(np.append(True, values[1:] != values[:-1]))
    return heads, np.diff(np.append(heads, len(values)))


def count_grams(batches: Iterator[pa.RecordBatch], share: float, length: int) -> Iterator[pa.RecordBatch]:
    """Rows (gram, low, n): hashes that are the smallest one of at least half of ``share`` of a block's strings."""
    for batch in batches:
        data, ends = text_bytes(batch["text"])
        for first, last in blocks(ends, BLOCK_BYTES):
            part = data[ends[first]:ends[last]]
            for gram in [g for g in GRAMS if g <= length <= len(part)]:
                low = smallest_in_string(part, length, gram)
                heads, sizes = runs(low)
                values, place = np.unique(low[heads], return_inverse=True)
                counts = np.bincount(place, sizes).astype(np.int64)
                many = counts >= share * len(low) / 2
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(many.sum(), gram)), pa.array(values[many].astype(np.int64)), pa.array(counts[many])],
                    ["gram", "low", "n"])


def frequent_grams(docs: DataFrame, total: int, length: int) -> dict[int, np.ndarray]:
    """By gram size, all hashes that are the smallest one of ``SHARD_BYTES`` strings or more.

    Blocks leave out less than half of that number, so none is missed. There are at most
    a few for each shard.
    """
    counts = docs.select("text").mapInArrow(lambda batches: count_grams(batches, SHARD_BYTES / max(1, total), length),
                                            "gram long, low long, n long")
    rows = counts.groupBy("gram", "low").agg(F.sum("n").alias("n")).where(F.col("n") >= SHARD_BYTES / 2).collect()
    return {gram: np.array([r["low"] for r in rows if r["gram"] == gram], np.uint32) for gram in GRAMS}


def string_shards(data: np.ndarray, length: int, shards: int, frequent: dict[int, np.ndarray]) -> np.ndarray:
    """The shard of each string, which depends on nothing but its bytes."""
    name, left = None, None
    for gram in [g for g in GRAMS if g <= length]:
        low = smallest_in_string(data, length, gram)
        heads, sizes = runs(low)
        many = np.repeat(np.isin(low[heads], frequent[gram]), sizes)
        name, left = (low, many) if name is None else (np.where(left, low, name), left & many)
        if not left.any():
            return (name % np.uint32(shards)).astype(np.int32)
    whole = (string_keys(data, length) >> np.uint64(32)).astype(np.uint32)
    return (np.where(left, whole, name) % np.uint32(shards)).astype(np.int32)


def cut_pieces(docs: np.ndarray, data: np.ndarray, ends: np.ndarray, shards: int, length: int,
               frequent: dict[int, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Runs of strings that belong to one shard: shard, document index, first and last + 1 string."""
    if len(data) < length:
        return (np.zeros(0, np.int64),) * 4
    shard = string_shards(data, length, shards, frequent)
    for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
        shard[max(start, end - length + 1):end] = -1
    edge = np.flatnonzero(np.diff(shard, prepend=-2))
    last = np.append(edge[1:], len(shard))
    inside = shard[edge] >= 0
    edge, last = edge[inside], last[inside]
    return shard[edge], np.searchsorted(ends, edge, "right") - 1, edge, last


def deal(batches: Iterator[pa.RecordBatch], shards: int, length: int,
         frequent: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Cut documents (doc_id, text) into pieces, a row for each shard and some megabytes of text."""
    waiting, size = [], 0
    for batch in batches:
        data, ends = text_bytes(batch["text"])
        for first, last in blocks(ends, TASK_BYTES):
            waiting.append(batch.slice(first, last - first))
            size += int(ends[last] - ends[first])
            if size >= TASK_BYTES:
                yield dealt(pa.Table.from_batches(waiting), shards, length, frequent)
                waiting, size = [], 0
    if waiting:
        yield dealt(pa.Table.from_batches(waiting), shards, length, frequent)


def dealt(texts: pa.Table, shards: int, length: int, frequent: dict[int, np.ndarray]) -> pa.RecordBatch:
    texts = texts.sort_by("doc_id").combine_chunks()
    ids = texts["doc_id"].to_numpy()
    all_data, all_ends = text_bytes(texts["text"].combine_chunks())
    seen: dict[bytes, int] = {}
    rows = [([], [], [], [], [], [], []) for _ in range(shards)]
    for low, high in blocks(all_ends, BLOCK_BYTES):
        data, ends = all_data[all_ends[low]:all_ends[high]], all_ends[low:high + 1] - all_ends[low]
        raw, cut_end, cut_doc = data.tobytes(), -1, -1
        shard, owner, first, last = cut_pieces(ids, data, ends, shards, length, frequent)
        places = first - ends[owner]
        for s, doc, at, a, b in zip(shard.tolist(), ids[low + owner].tolist(), places.tolist(), first.tolist(),
                                    (last + (length - 1)).tolist()):
            piece = raw[a:b]
            if seen.setdefault(piece, doc) == doc:
                docs, starts, sizes, parts = rows[s][:4]
                docs.append(doc)
                starts.append(at)
                sizes.append(b - a)
                parts.append(piece)
            elif cut_doc == doc and at <= cut_end:
                cut_end = ends_cut[-1] = at + b - a
            else:
                gone, starts_cut, ends_cut = rows[s][4:]
                gone.append(doc)
                starts_cut.append(at)
                cut_doc, cut_end = doc, at + b - a
                ends_cut.append(cut_end)
    full = [(s, r) for s, r in enumerate(rows) if r[0] or r[4]]
    data = [b"".join(r[3]) for _, r in full]
    codec = pa.Codec("zstd", compression_level=3)
    return pa.RecordBatch.from_arrays([
        pa.array([s for s, _ in full], pa.int32()),
        pa.array([len(r[0]) for _, r in full], pa.int64()), pa.array([packed(*r[:3]) for _, r in full], pa.binary()),
        pa.array([len(d) for d in data], pa.int64()),
        pa.array([codec.compress(d, asbytes=True) for d in data], pa.binary()),
        pa.array([len(r[4]) for _, r in full], pa.int64()), pa.array([packed(*r[4:]) for _, r in full], pa.binary())],
        [c.split()[0] for c in PIECES.split(", ")])


def string_keys(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of the string that starts at each byte."""
    ahead = powers(len(data))
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(RANDOM[data] * ahead, out=total[1:])
    back = np.full(len(data) - length + 1, INVERSE)
    back[0] = 1
    np.cumprod(back, out=back)
    return mixed((total[length:] - total[:-length]) * back)


class Levels:
    """Sorted string keys of earlier batches, in levels that at least double in size."""

    def __init__(self):
        self.levels: list[np.ndarray] = []

    def hold(self, keys: np.ndarray) -> np.ndarray:
        """Which of the ascending keys some level holds."""
        found = np.zeros(len(keys), bool)
        for level in self.levels:
            at = np.minimum(np.searchsorted(level, keys), len(level) - 1)
            found |= level[at] == keys
        return found

    def add(self, keys: np.ndarray) -> None:
        while self.levels and len(self.levels[-1]) <= 2 * len(keys):
            keys = np.concatenate([self.levels.pop(), keys])
            keys.sort(kind="stable")
            keys = keys[np.append(True, keys[1:] != keys[:-1])]
        if len(keys):
            self.levels.append(keys)


def repeated_strings(docs: np.ndarray, sizes: np.ndarray, data: np.ndarray, levels: Levels, length: int) -> np.ndarray:
    """Which strings of a batch's pieces start in an earlier document, in this batch or the levels."""
    strings = sizes - (length - 1)
    begins = np.cumsum(sizes) - sizes
    offset = np.arange(strings.sum()) - np.repeat(np.cumsum(strings) - strings, strings)
    keys = string_keys(data, length)[np.repeat(begins, strings) + offset]
    suffixes = np.argsort(keys, kind="stable")
    keys, owner = keys[suffixes], np.repeat(docs, strings)[suffixes]
    first = np.append(True, keys[1:] != keys[:-1])
    group, firsts = np.cumsum(first) - 1, np.flatnonzero(first)
    repeated = np.empty(len(keys), bool)
    repeated[suffixes] = levels.hold(keys[firsts])[group] | (owner > owner[firsts][group])
    levels.add(keys[firsts])
    return repeated


def search_shard(pieces: pa.Table, length: int) -> pa.Table:
    """The cuts (start, end, start, end, ...) that one shard finds in each of its documents."""
    rows = pieces.to_pylist()
    docs, starts, sizes = np.concatenate([unpacked(r["pieces"], r["n"], 3) for r in rows], axis=1)
    gone = np.concatenate([unpacked(r["gone"], r["n_gone"], 3) for r in rows], axis=1)
    data = np.frombuffer(b"".join(pa.decompress(r["data"], r["size"], "zstd", asbytes=True) for r in rows), np.uint8)
    del rows
    begins = np.cumsum(sizes) - sizes
    order = np.argsort(docs, kind="stable")
    strings = np.cumsum(sizes[order] - (length - 1))
    found, levels, at = [tuple(gone)], Levels(), 0
    while at < len(order):
        # A batch ends between two documents.
        end = int(np.searchsorted(strings, (strings[at - 1] if at else 0) + BATCH_STRINGS)) + 1
        end = int(np.searchsorted(docs[order], docs[order[min(end, len(order)) - 1]], "right"))
        some = order[at:end]
        batch = np.concatenate([data[b:b + n] for b, n in zip(begins[some].tolist(), sizes[some].tolist())])
        repeated = repeated_strings(docs[some], sizes[some], batch, levels, length)
        counts = sizes[some] - (length - 1)
        owner = np.repeat(np.arange(len(some)), counts)
        place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts) + np.repeat(starts[some], counts)
        joined = repeated[1:] & repeated[:-1] & (owner[1:] == owner[:-1])
        heads = np.flatnonzero(repeated & ~np.append(False, joined))
        tails = np.flatnonzero(repeated & ~np.append(joined, False))
        found.append((docs[some][owner[heads]], place[heads], place[tails] + length))
        at = end
    docs, starts, ends = (np.concatenate(part) for part in zip(*found))
    order = np.lexsort((starts, docs))
    docs, cuts = docs[order], np.stack([starts[order], ends[order]], axis=1).ravel()
    own, counts = np.unique(docs, return_counts=True)
    return pa.table({"doc_id": pa.array(own, pa.int64()), "cuts": pa.ListArray.from_arrays(
        pa.array(np.append(0, 2 * np.cumsum(counts)), pa.int32()), pa.array(cuts, pa.int64()))})


def find_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Rows (doc_id, cuts): byte ranges of each document that stand in an earlier one; they may overlap."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).where("doc_id is not null")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = max(1, total // SHARD_BYTES)
    frequent = frequent_grams(docs, total, length)
    pieces = docs.mapInArrow(lambda batches: deal(batches, shards, length, frequent), PIECES)
    cuts = pieces.groupBy("shard").applyInArrow(lambda table: search_shard(table, length), "doc_id long, cuts array<long>")
    return cuts.groupBy("doc_id").agg(F.flatten(F.collect_list("cuts")).alias("cuts"))


def remove_cuts(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """The bytes outside all cuts, with the number of bytes and of runs removed."""
    kept, removed, spans = [], [], []
    for text, found in zip(texts.cast(pa.binary()).to_pylist(), cuts.to_pylist()):
        text, parts, at, n = text or b"", [], 0, 0
        for start, end in sorted(zip((found or [])[::2], (found or [])[1::2])):
            if start > at or not n:
                parts.append(text[at:start])
                n += 1
            at = max(at, end)
        kept.append(b"".join(parts) + text[at:])
        removed.append(len(text) - len(kept[-1]))
        spans.append(n)
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()),
                                       pa.array(spans, pa.int64())], ["kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans and kept, the remaining bytes."""
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    clean = F.arrow_udf(remove_cuts, "struct<kept:binary,n_removed:bigint,n_spans:bigint>")
    return (texts.join(find_repeats(docs, length), "doc_id", "left")
            .select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                    clean("text", "cuts").alias("clean")).select("doc_id", "n_bytes", "clean.n_removed", "clean.n_spans",
                                                                 "clean.kept"))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of every document once passages of 50 bytes from earlier ones are gone."""
    return without_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
