"""The corpus pipeline: raw documents to token ids for training, in five stages.

Each stage takes the documents that the one before it kept and is written to the
cluster's shared folder before the next begins, so a lost executor never sends the
pipeline back to its start.

    from corpus_pipeline import run
    tokens = run(spark, "/path/to/tables")     # holds documents.parquet

Defined results: rows with nulls pass every stage but the first, which keeps only texts
whose language it can tell; an empty table gives no tokens. Extra columns travel along.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm import bpe, language, mixing, near_duplicates, personal_data
from hearth.llm.common import read_table, written

# Below this pooled probability a text counts as being in no known language.
LEAST_SCORE = 0.4


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a known language; the prediction fills a missing ``lang``."""
    network = language.train(docs.select("text", "lang"))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row")
    found = language.identify(docs.select(row, F.col("text").alias("text")), network)
    kept = found.where((F.col("language.lang") != language.UNKNOWN) & (F.col("language.score") >= LEAST_SCORE))
    lang = F.coalesce(F.col("row.lang"), F.col("language.lang"))
    return kept.select(*[lang.alias(c) if c == "lang" else F.col(f"row.`{c}`").alias(c) for c in docs.columns])


def one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_duplicates.distinct_documents(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data, and words that would disclose it, in all texts."""
    return personal_data.sanitise(docs).withColumn("n_chars", F.char_length("text").cast("long"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its weight asks for."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode all texts; ``intact`` says that the ids decode to the same bytes."""
    codec = bpe.load_codec(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    rows = docs.select("doc_id", "source", "lang", F.col("text").cast("string"))
    decoded = bpe.decode(bpe.encode(rows, codec), codec)
    return decoded.select("doc_id", "source", "lang", "tokens", F.size("tokens").alias("n_tokens"),
                          (F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("intact"))


STAGES = [
    ("known language", known_language),
    ("near duplicates", one_of_near_duplicates),
    ("personal data", without_personal_data),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
