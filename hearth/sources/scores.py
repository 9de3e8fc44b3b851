"""Image-comparison responses and listing image files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The five traits every image-comparison response scores, 1..10.
TRAITS = ["kerb_appeal", "interior_condition", "natural_light", "modern_finish", "garden_quality"]

SCORE_SCHEMA = "map<string, struct<" + ", ".join(f"{t}:string" for t in TRAITS) + ">>"


def unfence(body: Column) -> Column:
    """Remove a surrounding ```json ... ``` fence."""
    return F.regexp_replace(F.regexp_replace(body, r"^\s*```(?:json)?\s*", ""), r"\s*```\s*$", "")


def parse_scores(body: Column) -> Column:
    """map<property name, struct<traits>>; NULL when the body does not parse."""
    return F.from_json(unfence(body), SCORE_SCHEMA)


def whole_number(text: Column) -> Column:
    """Scores are read as text, since some are written "7" or 7.0; anything but a whole number is NULL."""
    number = text.try_cast("double")
    return F.when(number == F.floor(number), number.try_cast("int"))


def score_rows(responses: DataFrame) -> DataFrame:
    """One row per (response, property) with the five traits."""
    parsed = responses.select("response_id", parse_scores(F.col("body")).alias("m")).where(F.col("m").isNotNull())
    return (parsed.select("response_id", F.explode("m").alias("property_name", "s"))
            .select("response_id", "property_name", *[whole_number(F.col("s")[t]).alias(t) for t in TRAITS]))


def score_rejects(responses: DataFrame) -> DataFrame:
    """Responses whose body does not parse, with their id."""
    return responses.where(parse_scores(F.col("body")).isNull()).select("response_id", "scored_at", "body")


# How whole PNG and JPEG files begin and end, in hexadecimal digits.
WHOLE_IMAGE = "^(89504E470D0A1A0A.*49454E44AE426082|FFD8FF.*FFD9)$"


def image_files(spark: SparkSession, folder: str) -> DataFrame:
    """All files of a folder and those below it: file_name and content."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return files.select(F.regexp_extract("path", "[^/]+$", 0).alias("file_name"), "content")


def encode_images(files: DataFrame) -> DataFrame:
    """PNG and JPEG files, told by their ending, as base64 text with the property name.

    Other columns than ``content`` stay. Files that are empty or cut short are kept
    with ``complete`` false, so that they can be fetched again.
    """
    ends = F.concat(*[F.hex(F.substring("content", at, 8)) for at in (1, -8)])
    name = F.regexp_extract("file_name", r"^(.+)\.[^.]+$", 1)
    return files.where(F.col("file_name").rlike(r"(?i)^.+\.(png|jpe?g)$")).select(
        *[c for c in files.columns if c != "content"], name.alias("property_name"),
        F.base64("content").alias("image_base64"),
        ends.rlike(WHOLE_IMAGE).alias("complete"))
