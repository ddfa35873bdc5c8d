"""Declared schemas of the catalog's tables and a reader for a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

TITLE_BASICS = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("titleType", T.StringType()),
    T.StructField("primaryTitle", T.StringType()),
    T.StructField("originalTitle", T.StringType()),
    T.StructField("isAdult", T.IntegerType()),
    T.StructField("startYear", T.IntegerType()),
    T.StructField("endYear", T.IntegerType()),
    T.StructField("runtimeMinutes", T.IntegerType()),
    T.StructField("genres", T.StringType()),
])

TITLE_RATINGS = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("averageRating", T.DoubleType()),
    T.StructField("numVotes", T.LongType()),
])

TITLE_PRINCIPALS = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("ordering", T.IntegerType()),
    T.StructField("nconst", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("characters", T.StringType()),
])

TITLE_CREW = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("directors", T.StringType()),
    T.StructField("writers", T.StringType()),
])

TAG_REPLIES = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("pass", T.IntegerType()),
    T.StructField("replied_at", T.TimestampType()),
    T.StructField("reply", T.StringType()),
    T.StructField("error", T.StringType()),
])

SEARCH_REQUESTS = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("prompt", T.StringType()),
    T.StructField("k", T.IntegerType()),
    T.StructField("tag_reply", T.StringType()),
    T.StructField("prompt_vector", T.ArrayType(T.FloatType())),
])

TITLE_EMBEDDINGS = T.StructType([
    T.StructField("tconst", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

MOVIE_CATALOG = T.StructType([
    T.StructField("id", T.LongType(), False),
    T.StructField("title", T.StringType(), False),
    T.StructField("year", T.IntegerType(), False),
    T.StructField("rating", T.DecimalType(4, 3), False),
    T.StructField("tag_mask", T.LongType(), False),
])

SCHEMAS = {
    "title_basics": TITLE_BASICS,
    "title_ratings": TITLE_RATINGS,
    "title_principals": TITLE_PRINCIPALS,
    "title_crew": TITLE_CREW,
    "tag_replies": TAG_REPLIES,
    "search_requests": SEARCH_REQUESTS,
    "title_embeddings": TITLE_EMBEDDINGS,
    "movie_catalog": MOVIE_CATALOG,
}

# The narrow projections the ingest writes, in their column order.
BASIC_TITLES_COLUMNS = ["tconst", "titleType", "primaryTitle", "startYear", "genres"]
RATINGS_COLUMNS = ["tconst", "averageRating", "numVotes"]
CREW_COLUMNS = ["tconst", "nconst", "category", "job", "characters"]
DIRECTORS_COLUMNS = ["tconst", "directors"]


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one Parquet table of ``folder``; known tables get their declared column order."""
    df = spark.read.parquet(table_path(folder, name))
    schema = SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df
