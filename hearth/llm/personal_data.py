"""Find and sanitise personal data, and the words that would give it away.

Addresses, numbers and the like are found by their form; they are the protected
entities. Words near them are judged by information theory: over the whole corpus,
how far does a word narrow down which entity is meant? A word that gives away more than
``DISCLOSURE`` of an entity's information (its pointwise mutual information with the
entity, against the information of the entity itself) is a span too, wherever it stands
in any text. Sanitising replaces entities by their kind and such words by a general
term.

Counts are of documents; a pair of entity and word needs ``CONTEXTS`` different
surroundings, so that copies of one text prove nothing.

Spans are in code points, the end exclusive. Defined results: null and empty texts have
no spans; rows repeated in full get equal spans; extra columns pass through ``sanitise``.
"""

from __future__ import annotations

import re
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hearth.llm.common import portions, read_table, written

KINDS = ("email", "ip", "card", "phone", "term")
DISCLOSURE = 0.9
CONTEXTS = 2
NEAR_WORDS = 8
NEAR_CHARS = 160

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
TERM = re.compile(r"[^\W_]{4,}")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Matches of local part, @ and domain, found from each @ outwards."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def entities(text: str) -> list[tuple[int, str, int]]:
    """Spans (start, kind, end) of protected entities, by start and then kind."""
    found = [(start, "email", end) for start, end in emails(text)]
    if DIGIT.search(text):
        found += [(m.start(), "ip", m.end()) for m in IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p[-3:]) < 256 for p in m[0].split("."))]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append((m.start(), "card", m.end()))
        if "+" in text:
            found += [(m.start(), "phone", m.end()) for m in PHONE.finditer(text)
                      if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[1])))


def surroundings(text: str, spans: list[tuple[int, str, int]]) -> list[dict]:
    """The words near each entity, with a digest of all that is near."""
    out, starts = [], [s for s, _, _ in spans]
    reach = list(accumulate((e for _, _, e in spans), max))  # how far the spans up to each one go
    free = lambda m: not (before := bisect_left(starts, m.end())) or reach[before - 1] <= m.start()
    for start, _, end in spans:
        before = list(TERM.finditer(text, max(0, start - NEAR_CHARS), start))[-NEAR_WORDS:]
        after = list(TERM.finditer(text, end, min(len(text), end + NEAR_CHARS)))[:NEAR_WORDS]
        near = [m for m in before + after if free(m)]
        context = zlib.crc32(" ".join(m[0].lower() for m in near).encode())
        out += [{"entity": text[start:end], "term": m[0].lower(), "context": context} for m in near]
    return out


SPAN = pa.struct([("start", pa.int32()), ("rank", pa.int32()), ("kind", pa.string()), ("end", pa.int32())])
NEAR = pa.struct([("entity", pa.string()), ("term", pa.string()), ("context", pa.int64())])
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"
FOUND = f"struct<spans:{SPANS},near:array<struct<entity:string,term:string,context:bigint>>>"


def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in portions(batches):
        spans, near = [], []
        for value in batch:
            text = value.as_py() or ""
            found = entities(text)
            spans.append([{"start": s, "rank": KINDS.index(k), "kind": k, "end": e} for s, k, e in found])
            near.append(surroundings(text, found) if found else [])
        yield pa.StructArray.from_arrays([pa.array(spans, pa.list_(SPAN)), pa.array(near, pa.list_(NEAR))], ["spans", "near"])


def spoken_terms(docs: DataFrame) -> DataFrame:
    """Rows (row, term): the different terms of each text, every run of letters and digits being one."""
    runs = F.regexp_extract_all("text", F.lit(r"[\p{L}\p{N}]{4,}"), F.lit(0))
    return docs.select("row", F.explode(F.array_distinct(F.transform(runs, lambda run: F.lower(run)))).alias("term"))


def revealing_terms(near: DataFrame, docs: DataFrame, disclosure: float) -> DataFrame:
    """The terms that disclose some entity, from counts over the whole corpus."""
    pairs = (near.groupBy("entity", "term").agg(F.countDistinct("context").alias("contexts"),
                                                F.countDistinct("row").alias("together"))
             .where(F.col("contexts") >= CONTEXTS))
    pairs = written(pairs, "entity-terms")
    known = near.groupBy("entity").agg(F.countDistinct("row").alias("with_entity"))
    with_term = (spoken_terms(docs).join(pairs.select("term").distinct(), "term", "left_semi").groupBy("term")
                 .agg(F.count("*").alias("with_term")))
    n = F.lit(float(docs.count()))
    information = F.log2(n / F.col("with_entity"))
    given_term = F.least(F.lit(1.0), F.col("together") / F.greatest("with_term", "together"))
    return (pairs.join(known, "entity").join(with_term, "term", "left")
            .where(information + F.log2(given_term) >= disclosure * information)
            .where(information > 0).select("term").distinct())


def places(texts: pa.Array, terms: pa.Array) -> pa.Array:
    """Where the given terms stand in each text, outside its entities."""
    out = []
    for text, held in zip(texts.to_pylist(), terms.to_pylist()):
        held, inside, at, reach, spans = set(held), entities(text), 0, 0, []
        for m in TERM.finditer(text):
            while at < len(inside) and inside[at][0] < m.end():
                reach = max(reach, inside[at][2])
                at += 1
            if reach <= m.start() and m[0].lower() in held:
                spans.append({"start": m.start(), "rank": KINDS.index("term"), "kind": "term", "end": m.end()})
        out.append(spans)
    return pa.array(out, pa.list_(SPAN))


def term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Rows (row, terms): every place of the given terms, in all texts that hold one."""
    # Once written, their sizes are known, which lets Spark choose the joins.
    holding = spoken_terms(docs).join(written(terms, "revealing-terms"), "term")
    holding = written(holding.groupBy("row").agg(F.collect_set("term").alias("held")), "revealing-rows")
    found = docs.join(holding, "row").select("row", F.arrow_udf(places, SPANS)("text", "held").alias("terms"))
    return found.dropDuplicates(["row"])


def find_personal_data(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Rows (doc_id, row, entities, spans): the entities, and those with all revealing words.

    ``row`` is a digest of doc_id and text by which the spans find back to their text.
    """
    docs = docs.select("doc_id", F.col("text").cast("string")).withColumn("row", row_key())
    found = written(docs.select("doc_id", "row", F.arrow_udf(scan, FOUND)("text").alias("found"))
                    .select("doc_id", "row", "found.spans", "found.near"), "personal-data")
    near = found.select("row", F.explode("near").alias("near")).select("row", "near.*")
    terms = term_spans(docs, revealing_terms(near, docs, disclosure))
    none = F.array().cast(SPANS)
    return found.join(terms, "row", "left").select(
        "doc_id", "row", F.col("spans").alias("entities"),
        F.array_sort(F.concat("spans", F.coalesce("terms", none))).alias("spans"))


def row_key() -> Column:
    return F.xxhash64("doc_id", "text")


def sanitised(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Entities become their kind in brackets, revealing words a general term; overlaps become one."""
    out = []
    for text, found in zip(texts.to_pylist(), spans.to_pylist()):
        parts, at = [], 0
        for span in found or []:
            if span["start"] >= at:
                word = text[span["start"]:span["end"]]
                general = "number" if word.isdigit() else "name" if word[0].isupper() else "word"
                parts += [text[at:span["start"]], f"[{general if span['kind'] == 'term' else span['kind']}]"]
            at = max(at, span["end"])
        out.append("".join(parts) + text[at:] if parts else text)
    return pa.array(out, pa.string())


def sanitise(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """``docs`` with sanitised texts."""
    spans = find_personal_data(docs, disclosure).where(F.size("spans") > 0).select("row", "spans").dropDuplicates(["row"])
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    joined = docs.select(row_key().alias("row"), row).join(spans, "row", "left")
    clean = F.arrow_udf(sanitised, "string")(F.col("doc.text"), F.col("spans"))
    text = F.when(F.col("spans").isNull(), F.col("doc.text")).otherwise(clean)
    return joined.select(*[text.alias(c) if c == "text" else F.col(f"doc.`{c}`").alias(c) for c in docs.columns])


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts of the entities, their digest, and all spans."""
    found = find_personal_data(read_table(spark, folder, "documents"))
    count = lambda kind: F.size(F.filter("entities", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(kind).alias(f"n_{kind}") for kind in KINDS[:4]],
                        F.sha2(span_text(F.col("entities")), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
