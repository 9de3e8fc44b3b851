"""Aligns the tokens of two tokenizers: a byte-level BPE (A) and a piece vocabulary with byte fallback (B).

Both encode a text with one space before it, which B adds itself. Where tokens of both end
at the same byte, the text is cut into groups; an A and a B token whose bytes overlap are
linked. Token ends come from the character offsets that both libraries report as coarse
cuts. Tokens that are parts of one character share its offsets, so their ends are refined
with the lengths of their decoded bytes.

Neither tokenizer joins a visible character with a space after it. Texts are therefore
cut there into units, and each different unit is aligned once for many documents.

Links are then weighed over the corpus: the count of a pair of ids is the number of
documents that hold it linked. To look counts up, documents go through the shuffle in parts of
some hundred, and each part asks for each of its pairs once.

Defined results: texts that are null or empty, or that a tokenizer does not give back byte
for byte, have no tokens. Repeated rows are documents of their own. A column named like
the result is replaced; all others pass through.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from hearth.llm.common import portions, read_table, written

UNIT_END = re.compile(r"(?<=\S) (?=.)", re.DOTALL)
KNOWN_UNITS = 500_000
PORTION_ROWS = 200
PART_ROWS = 512
# An id pair as one number: the id of A times this, plus the id of B.
SHIFT = 1 << 32
RESULT = ("struct<n_a:bigint,n_b:bigint,n_groups:bigint,n_links:bigint,groups:string,"
          "pairs:array<bigint>,times:array<int>>")


def byte_values() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, the others for characters from 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def piece_bytes(piece: str) -> bytes:
    if re.fullmatch(r"<0x[0-9A-F]{2}>", piece):
        return bytes([int(piece[3:5], 16)])
    return piece.replace("▁", " ").encode()


def token_ends(starts: np.ndarray, ends: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The byte at which each token ends: where its span does or, within a shared character, by decoded sizes."""
    shared = starts == ends
    overlap = starts[1:] < ends[:-1]
    shared[1:] |= overlap
    shared[:-1] |= overlap
    own = np.cumsum(sizes)
    last = np.maximum.accumulate(np.where(shared, -1, np.arange(len(ends))))
    return own + np.where(last < 0, 0, ends[last] - own[last])


def written_groups(a: np.ndarray, a_group: np.ndarray, b: np.ndarray, b_group: np.ndarray) -> tuple[str, np.ndarray]:
    """All groups as ``a1,a2|b1;a3|b2;``, and the place in it at which each group ends."""
    ids, group = np.concatenate([a, b]), np.concatenate([a_group, b_group])
    side = np.arange(len(ids)) >= len(a)
    order = np.lexsort((side, group))
    ids, group, side = ids[order], group[order], side[order]
    ends = np.append(group[1:] != group[:-1], True)
    mark = np.where(ends, 2, np.append(side[1:] != side[:-1], False))
    text = "".join(chain.from_iterable(zip(map(str, ids.tolist()), map(",|;".__getitem__, mark.tolist()))))
    digits = np.searchsorted(10 ** np.arange(1, 10), ids, "right") + 1
    return text, np.cumsum(digits + 1)[ends]


class Aligner:
    """Sent to executors as the bytes of both vocabularies; builds the tokenizers there once."""

    def __init__(self, byte_level: bytes, pieces: bytes):
        self.files, self.units = (byte_level, pieces), None

    def __getstate__(self):
        return {"files": self.files, "units": None}

    def build(self) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already gives each core a task
        self.a = Tokenizer.from_buffer(self.files[0])
        self.a.encode_special_tokens = True
        self.b = sentencepiece.SentencePieceProcessor(model_proto=self.files[1])
        values = byte_values()
        self.a_bytes = {i: bytes(values[c] for c in t) if all(c in values for c in t) else t.encode()
                        for t, i in self.a.get_vocab().items()}
        self.b_bytes = [piece_bytes(self.b.id_to_piece(i)) for i in range(self.b.vocab_size())]
        self.units = {}

    def learn(self, units: list[str]) -> None:
        """Align units, given without the space before them; None for those not given back byte for byte."""
        text = " " + " ".join(units)
        raw = text.encode()
        x, y = self.a.encode(text, add_special_tokens=False), self.b.encode(text[1:], return_type="offset_mapping")
        tokens = [self.a_bytes[i] for i in x.ids], [self.b_bytes[i] for i in y["ids"]]
        if any(b"".join(t) != raw for t in tokens):
            if len(units) == 1:
                self.units[units[0]] = None
            else:
                self.learn(units[:len(units) // 2])
                self.learn(units[len(units) // 2:])
            return
        # Bytes before each character, whose number the first byte tells.
        at = np.append(np.flatnonzero((np.frombuffer(raw, np.uint8) & 0xC0) != 0x80), len(raw))
        spans = np.array(x.offsets), np.array(y["offsets"]) + 1
        spans[1][0, 0] = 0  # the space that B adds is part of its first token
        a_ends, b_ends = (token_ends(at[s[:, 0]], at[s[:, 1]], np.array([len(t) for t in side]))
                          for s, side in zip(spans, tokens))
        a, b = np.array(x.ids), np.array(y["ids"])
        common, either = np.intersect1d(a_ends, b_ends), np.union1d(a_ends, b_ends)
        links = a[np.searchsorted(a_ends, either)] * SHIFT + b[np.searchsorted(b_ends, either)]
        groups, places = written_groups(a, np.searchsorted(common, a_ends), b, np.searchsorted(common, b_ends))
        unit_ends = np.cumsum([len(unit.encode()) + 1 for unit in units])
        n_a, n_b, n_groups, n_links = (np.searchsorted(e, unit_ends, "right") for e in (a_ends, b_ends, common, either))
        counts = np.diff(np.stack([n_a, n_b, n_groups]), axis=1, prepend=0).T.tolist()
        links, link_from, group_from = links.tobytes(), 0, 0
        for unit, count, link_to, group_to in zip(units, counts, (8 * n_links).tolist(), places[n_groups - 1].tolist()):
            self.units[unit] = (*count, groups[group_from:group_to - 1], links[link_from:link_to])
            link_from, group_from = link_to, group_to

    def align(self, texts: list[str | None]) -> Iterator[tuple]:
        """n_a, n_b, n_groups, n_links, groups, pairs and times of each text."""
        if self.units is None:
            self.build()
        split = [UNIT_END.split(text) if text else [] for text in texts]
        if len(self.units) > KNOWN_UNITS:
            self.units.clear()
        unknown = {unit for units in split for unit in units if unit not in self.units}
        # White space at the end of a text would join the space of the next unit.
        open_ended = [unit for unit in unknown if unit[-1].isspace()]
        closed = list(unknown.difference(open_ended))
        for units in [[unit] for unit in open_ended] + [closed[i:i + 5000] for i in range(0, len(closed), 5000)]:
            self.learn(units)
        for units in split:
            found = Counter(units)
            known = [self.units[unit] for unit in found]
            if not units or None in known:
                yield 0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64)
                continue
            often = np.fromiter(found.values(), np.int64, len(found))
            *counts, _, links = zip(*known)
            n_a, n_b, n_groups = (int(often @ np.array(c)) for c in counts)
            pairs, place = np.unique(np.frombuffer(b"".join(links), np.int64), return_inverse=True)
            times = np.bincount(place, np.repeat(often, [len(x) // 8 for x in links])).astype(np.int64)
            yield n_a, n_b, n_groups, int(times.sum()), ";".join([self.units[u][3] for u in units]), pairs, times


def load_aligner(byte_level: str, pieces: str) -> Aligner:
    """From a tokenizer file in JSON and a piece model file."""
    with open(byte_level, "rb") as a, open(pieces, "rb") as b:
        return Aligner(a.read(), b.read())


def align(docs: DataFrame, aligner: Aligner, text: str = "text", into: str = "alignment") -> DataFrame:
    """Add the struct ``into``.

    It holds the numbers of tokens (n_a, n_b), groups and links, ``groups`` as ``a1,a2|b1;a3|b2``
    (ids in order), and the linked id pairs of the document with the times that each occurs.
    """
    shared = docs.sparkSession.sparkContext.broadcast(aligner)

    @F.arrow_udf(RESULT)
    def aligned(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in portions(batches, PORTION_ROWS):
            *columns, pairs, times = zip(*shared.value.align(batch.to_pylist()))
            ends = pa.array(np.cumsum([0, *map(len, pairs)], dtype=np.int32))
            yield pa.StructArray.from_arrays(
                [pa.array(c) for c in columns] + [pa.ListArray.from_arrays(ends, pa.array(np.concatenate(pairs))),
                 pa.ListArray.from_arrays(ends, pa.array(np.concatenate(times).astype(np.int32)))],
                ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])

    return docs.withColumn(into, aligned(F.col(text).cast("string")))


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Over documents with ``pairs``: rows (pair, n, best), best if no pair of the same A id has a larger n."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("n"))
    counts = written(counts.withColumn("a", F.shiftright("pair", 32)), "pair-counts")
    most = counts.groupBy("a").agg(F.max("n").alias("most"))
    return counts.join(most, "a").select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def with_link_weights(aligned: DataFrame) -> DataFrame:
    """Replace ``pairs`` and ``times`` by n_best and count_sum.

    ``n_best`` is the number of links whose pair is the most frequent one of its A id in the corpus (or
    one of several), ``count_sum`` the sum of the counts of all links.
    """
    part = F.floor(F.monotonically_increasing_id() / PART_ROWS)
    rows = written(aligned.withColumn("part", part), "aligned")
    wanted = rows.select(F.col("part").alias("asked_by"), F.explode("pairs").alias("pair")).distinct()
    counts = wanted.join(pair_counts(rows), "pair")

    def weigh(docs: pa.Table, counts: pa.Table) -> pa.Table:
        order = np.argsort(counts["pair"].to_numpy())
        pair, n, best = (counts[c].to_numpy()[order] for c in ("pair", "n", "best"))
        pairs, times = docs["pairs"].combine_chunks(), docs["times"].combine_chunks()
        place, times = np.searchsorted(pair, pairs.flatten().to_numpy()), times.flatten().to_numpy().astype(np.int64)
        ends = np.cumsum([0, *pairs.value_lengths().to_pylist()])
        sums = [np.concatenate([[0], np.cumsum(times * x[place])]) for x in (best, n)]
        docs = docs.drop_columns(["pairs", "times", "part"])
        for name, total in zip(("n_best", "count_sum"), sums):
            docs = docs.append_column(name, pa.array((total[ends[1:]] - total[ends[:-1]]).astype(np.int64)))
        return docs

    kept = [f for f in rows.schema if f.name not in ("pairs", "times", "part")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept) + ", n_best bigint, count_sum bigint"
    return rows.groupBy("part").cogroup(counts.groupBy("asked_by")).applyInArrow(weigh, schema)


def alignment_digests(docs: DataFrame, aligner: Aligner) -> DataFrame:
    """Per document: tokens, groups and links of both tokenizers, their weights, and a digest of the groups."""
    x = align(docs.select("doc_id", "text"), aligner)
    digest = F.when(F.col("alignment.n_groups") > 0, F.sha2("alignment.groups", 256)).otherwise("")
    fields = [f"alignment.{c}" for c in ("n_a", "n_b", "n_groups", "n_links", "pairs", "times")]
    return with_link_weights(x.select("doc_id", *fields, digest.alias("groups_sha256")))


def document_alignments(spark: SparkSession, folder: str) -> DataFrame:
    """Align two vocabularies of TOKENIZER_DIR over all documents."""
    path = os.environ["TOKENIZER_DIR"]
    aligner = load_aligner(os.path.join(path, "byte_bpe_50k.json"), os.path.join(path, "piece_bpe_32k.model"))
    return alignment_digests(read_table(spark, folder, "documents"), aligner)
