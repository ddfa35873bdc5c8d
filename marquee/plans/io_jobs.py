"""File jobs: write tables as CSV or JSON Lines and read the written files back.

Each job writes into a new folder of the work root and returns what it
wrote, read back with the same options, so the round trip is the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators.scoring import basic_titles
from marquee.sources import delimited, sinks
from marquee.tables import TAG_REPLIES, TITLE_BASICS, TITLE_RATINGS, read_table
from marquee.workspace import new_run_dir
from pyspark.sql import types as T

BASIC_TITLES_SCHEMA = T.StructType([TITLE_BASICS[c] for c in ("tconst", "titleType", "primaryTitle",
                                                               "startYear", "genres")])


def sink_csv(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The title projection written as CSV (replacing the folder), read back."""
    out = out_dir or new_run_dir(spark, "sink_csv")
    sinks.write_csv(basic_titles(read_table(spark, folder, "title_basics")), out, mode="overwrite")
    return sinks.read_csv(spark, out, BASIC_TITLES_SCHEMA)


def sink_csv_single(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Ratings written as a folder with exactly one CSV file, read back."""
    out = out_dir or new_run_dir(spark, "sink_csv_single")
    sinks.write_csv_single(read_table(spark, folder, "title_ratings"), out, mode="overwrite")
    return sinks.read_csv(spark, out, TITLE_RATINGS)


def sink_jsonl(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Tagging replies written as JSON Lines with nulls kept, read back."""
    out = out_dir or new_run_dir(spark, "sink_jsonl")
    sinks.write_jsonl(read_table(spark, folder, "tag_replies"), out, mode="overwrite")
    return delimited.read_jsonl(spark, out, TAG_REPLIES)
