"""Byte-level BPE: texts to token ids and token ids back to bytes.

The ranks come from a local ``.tiktoken`` file. It is read once where the job is
started and sent along with the tasks (its size is fixed by the vocabulary), so
executors need no copy of it.

Defined results: a null or empty text has no tokens, and no tokens decode to no
bytes. Input columns of the same name as a result are replaced; all others pass
through. Repeated rows are encoded alike.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import portions, read_table

# The split pattern that belongs to the rank file's vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# No match of the pattern continues from a visible character into white space, so a long
# text can be cut there without changing any token. Python counts the characters 1C to 1F as
# white space and the pattern does not, so only common spaces are looked for.
CUT = re.compile(r"(?<=\S)(?=[ \t\r\n])")
PIECE_CHARS = 1 << 16


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """The merge ranks of a ``.tiktoken`` file: base64 token and rank per line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines()) if token}


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """Cut a text at the first safe boundary after every ``size`` characters."""
    start = 0
    while len(text) - start > size:
        cut = CUT.search(text, start + size)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class Codec:
    """Sent to executors as the rank file's bytes; builds its encoder there once."""

    def __init__(self, data: bytes, pattern: str = PATTERN):
        self.data, self.pattern, self.encoding = data, pattern, None

    def __getstate__(self):
        return {"data": self.data, "pattern": self.pattern, "encoding": None}

    def build(self) -> tiktoken.Encoding:
        if self.encoding is None:
            self.encoding = tiktoken.Encoding("byte-bpe", pat_str=self.pattern,
                                              mergeable_ranks=parse_ranks(self.data), special_tokens={})
        return self.encoding

    def encode(self, text: str | None) -> np.ndarray:
        encoding = self.build()
        found = [encoding.encode_to_numpy(piece, disallowed_special=()) for piece in pieces(text or "")]
        return np.concatenate(found).astype(np.int32)

    def decode(self, ids: np.ndarray | None) -> bytes:
        return self.build().decode_bytes(ids.tolist()) if ids is not None and len(ids) else b""


def load_codec(rank_file: str) -> Codec:
    with open(rank_file, "rb") as file:
        return Codec(file.read())


def encode(docs: DataFrame, codec: Codec, text: str = "text", into: str = "tokens") -> DataFrame:
    """Add the token ids of ``text`` as an integer array."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("array<int>")
    def ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in portions(batches):
            found = [shared.value.encode(t.as_py()) for t in batch]
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            flat = np.concatenate(found) if found else np.zeros(0, np.int32)
            yield pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    return docs.withColumn(into, ids(F.col(text).cast("string")))


def decode(docs: DataFrame, codec: Codec, tokens: str = "tokens", into: str = "decoded") -> DataFrame:
    """Add the bytes that ``tokens`` stand for; ids may end inside a character."""
    shared = docs.sparkSession.sparkContext.broadcast(codec)

    @F.arrow_udf("binary")
    def raw(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in portions(batches):
            flat, ends = batch.flatten().to_numpy(zero_copy_only=False), batch.offsets.to_numpy()
            ends = ends - ends[0]
            yield pa.array([shared.value.decode(flat[a:b]) for a, b in zip(ends[:-1], ends[1:])], pa.binary())

    return docs.withColumn(into, raw(F.col(tokens)))


def digests(docs: DataFrame, codec: Codec) -> DataFrame:
    """Per document: number of tokens and digests of the ids and of the decoded bytes."""
    tokens = encode(docs.select("doc_id", "text"), codec).drop("text")
    return decode(tokens, codec).select(
        "doc_id", F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded"), 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document with the 50k vocabulary of TOKENIZER_DIR, decode it again, digest both."""
    rank_file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return digests(read_table(spark, folder, "documents"), load_codec(rank_file))
