"""Catalog jobs: conform, deduplicate, tag, load and report on the keyed catalog.

The load chain is staged through files the way a scheduled pipeline hands
work on: scored rows are written as CSV, tagged rows as JSON Lines, rejects
as Parquet, and the catalog is a Parquet table that only ever grows by
appended files. Every run writes under its own folder of the work root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marquee.functions import tags as tagfn
from marquee.operators import catalog as cat
from marquee.operators import people, profiles, scoring, tagging
from marquee.functions.vocab import VOCABULARY
from marquee.plans.scoring_jobs import SCORE_TITLES_SQL, SCORE_TOP_RATED_SCHEMA, score_top_rated_df
from marquee.sources import delimited, sinks
from marquee.tables import read_table
from marquee.workspace import new_run_dir, work_root, write_once

TAGGED_TITLES_SCHEMA = T.StructType([
    T.StructField("tconst", T.StringType()), T.StructField("titleType", T.StringType()),
    T.StructField("primaryTitle", T.StringType()), T.StructField("startYear", T.IntegerType()),
    T.StructField("genres", T.StringType()), T.StructField("averageRating", T.DoubleType()),
    T.StructField("numVotes", T.LongType()), T.StructField("weightedRating", T.DoubleType()),
    T.StructField("summary", T.StringType()), T.StructField("error", T.BooleanType()),
])

TAGGED_CREDITS_SCHEMA = T.StructType(SCORE_TOP_RATED_SCHEMA.fields + [
    T.StructField("summary", T.StringType()), T.StructField("error", T.BooleanType())])


def _conformed(spark: SparkSession, folder: str) -> DataFrame:
    titles, ratings = read_table(spark, folder, "title_basics"), read_table(spark, folder, "title_ratings")
    return cat.conform_catalog(scoring.score_titles(titles, ratings))


def conform_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Scored titles under catalog names and types, each with its reject reason or null."""
    return _conformed(spark, folder)


def dedup_first_wins(spark: SparkSession, folder: str) -> DataFrame:
    """One accepted row per (title, year): the lowest tconst wins."""
    return cat.dedup_first_wins(cat.accepted(_conformed(spark, folder)).select("title", "year", "tconst", "rating"))


def catalog_reject_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Scored titles the catalog load would reject, per reason, with the five lowest tconst as examples."""
    return profiles.catalog_reject_counts(_conformed(spark, folder))


def duplicate_title_keys(spark: SparkSession, folder: str) -> DataFrame:
    """(title, year) keys shared by several movies, which the catalog collapses to the lowest tconst."""
    return profiles.duplicate_title_keys(read_table(spark, folder, "title_basics"))


def validate_title_dumps(spark: SparkSession, folder: str) -> DataFrame:
    """Profile of the four title dumps: rows, repeated rows, distinct keys, orphans, null years."""
    t = {n: read_table(spark, folder, n) for n in ("title_basics", "title_ratings", "title_principals", "title_crew")}
    return profiles.validate_title_dumps(t["title_basics"], t["title_ratings"], t["title_principals"], t["title_crew"])


def person_credit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Credits and distinct titles per person, to find those credited on very many titles before scoring."""
    return profiles.person_credit_counts(read_table(spark, folder, "title_principals"))


def top_rated_people(spark: SparkSession, folder: str) -> DataFrame:
    """Who stands behind the top-rated movies: movies and mean weighted rating per person and kind of credit."""
    titles, ratings = read_table(spark, folder, "title_basics"), read_table(spark, folder, "title_ratings")
    return profiles.top_rated_people(scoring.score_titles(titles, ratings), read_table(spark, folder, "title_principals"))


def repeat_collaborators(spark: SparkSession, folder: str) -> DataFrame:
    """The teams behind the top-rated movies: every two people who made more than one of them together."""
    work_root(spark)
    titles, ratings = read_table(spark, folder, "title_basics"), read_table(spark, folder, "title_ratings")
    return people.repeat_collaborators(scoring.score_titles(titles, ratings), read_table(spark, folder, "title_principals"))


def catalog_tag_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog movies carrying each vocabulary tag, all 52 tags listed."""
    return profiles.catalog_tag_counts(read_table(spark, folder, "movie_catalog"))


def decode_tag_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog masks turned back into tag lists, for inspection."""
    return profiles.decode_tag_masks(read_table(spark, folder, "movie_catalog"))


# ---------------------------------------------------------------- tagging and loading

def tag_scored_titles(spark: SparkSession, scored_csv: str, replies: DataFrame, out_jsonl: str) -> DataFrame:
    """Read scored titles from CSV (types inferred), add the replayed summaries, write JSON Lines.

    Returns the JSON Lines read back with the tagged-titles schema.
    """
    scored = delimited.read_csv_inferred(spark, scored_csv)
    typed = scored.select(*[F.col(f.name).cast(f.dataType) for f in TAGGED_TITLES_SCHEMA.fields[:8]])
    tagged = tagging.summaries_from_replies(typed, replies)
    write_once(spark, out_jsonl, lambda path: sinks.write_jsonl(tagged, path))
    return delimited.read_jsonl(spark, out_jsonl, TAGGED_TITLES_SCHEMA)


def tag_titles(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Scored titles plus the tagging model's summary, staged as CSV then JSON Lines."""
    run = run_dir or new_run_dir(spark, "tag_titles")
    titles, ratings = read_table(spark, folder, "title_basics"), read_table(spark, folder, "title_ratings")
    replies = read_table(spark, folder, "tag_replies")
    # Steps that an earlier attempt of the same run has finished are not repeated.
    write_once(spark, f"{run}/scored", lambda path: sinks.write_csv(scoring.score_titles(titles, ratings), path))
    return tag_scored_titles(spark, f"{run}/scored", replies, f"{run}/tagged")


def masked_rows(tagged: DataFrame, repair: bool) -> DataFrame:
    """Tagged rows with ``tag_mask``: parsed summary, or repaired when ``repair``."""
    tags = tagfn.repair_tags(F.col("summary")) if repair else tagfn.parse_tags(F.col("summary"))
    return tagged.withColumn("tag_mask", tagfn.encode_mask(tags))


def load_tagged(spark: SparkSession, tagged: DataFrame, catalog_path: str, rejects_path: str,
                repair: bool) -> DataFrame:
    """Conform, reject, deduplicate and insert tagged rows; returns the catalog afterwards."""
    conformed = cat.conform_catalog(masked_rows(tagged, repair), keep=("tag_mask",))
    conformed = conformed.checkpoint(eager=True)
    rejects = cat.rejected(conformed).select("tconst", "title", "year", "reject_reason")
    write_once(spark, rejects_path, rejects.write.parquet)
    return cat.insert_if_absent(spark, catalog_path, cat.catalog_candidates(conformed))


def start_catalog(spark: SparkSession, folder: str, run: str, catalog_path: str | None = None) -> str:
    """The catalog table to load into, by default this run's own; seeded from ``folder`` only when there is none yet."""
    return write_once(spark, catalog_path or f"{run}/catalog",
                      lambda path: cat.seed_catalog(read_table(spark, folder, "movie_catalog"), path))


def load_catalog(spark: SparkSession, folder: str, run_dir: str | None = None,
                 catalog_path: str | None = None) -> DataFrame:
    """Tagged titles (from JSON Lines) into the catalog: parsed tags, no synonym mapping.

    ``catalog_path`` names a catalog that lasts between runs. Calling again with
    the ``run_dir`` of a stopped or finished run goes on from there and adds no row twice.
    """
    run = run_dir or new_run_dir(spark, "load_catalog")
    tag_titles(spark, folder, run)
    tagged = delimited.read_jsonl(spark, f"{run}/tagged", TAGGED_TITLES_SCHEMA)
    catalog_path = start_catalog(spark, folder, run, catalog_path)
    return load_tagged(spark, tagged, catalog_path, f"{run}/rejects", repair=False)


def build_catalog(spark: SparkSession, folder: str, run_dir: str | None = None,
                  catalog_path: str | None = None) -> DataFrame:
    """Raw dumps and tagging replies to the updated catalog, with tags repaired before encoding.

    ``catalog_path`` names a catalog that lasts between runs. Calling again with
    the ``run_dir`` of a stopped or finished run goes on from there and adds no row twice.
    """
    run = run_dir or new_run_dir(spark, "build_catalog")
    tag_titles(spark, folder, run)
    tagged = delimited.read_jsonl(spark, f"{run}/tagged", TAGGED_TITLES_SCHEMA)
    catalog_path = start_catalog(spark, folder, run, catalog_path)
    return load_tagged(spark, tagged, catalog_path, f"{run}/rejects", repair=True)


def insert_if_absent(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Deduplicated candidates with repaired-tag masks, inserted where their key is new."""
    run = run_dir or new_run_dir(spark, "insert_if_absent")
    tagged = tag_titles(spark, folder, run)
    conformed = cat.conform_catalog(masked_rows(tagged, repair=True), keep=("tag_mask",))
    catalog_path = start_catalog(spark, folder, run)
    return cat.insert_if_absent(spark, catalog_path, cat.catalog_candidates(conformed))


def catalog_chain_with_crew(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Score with the credit join, tag every credit row, load: credit copies collapse at load.

    Calling again with the ``run_dir`` of a stopped or finished run goes on from there.
    """
    run = run_dir or new_run_dir(spark, "catalog_chain_with_crew")
    write_once(spark, f"{run}/scored", lambda path: sinks.write_csv_single(score_top_rated_df(spark, folder), path))
    scored = sinks.read_csv(spark, f"{run}/scored", SCORE_TOP_RATED_SCHEMA)
    tagged = tagging.summaries_from_replies(scored, read_table(spark, folder, "tag_replies"))
    write_once(spark, f"{run}/tagged", lambda path: sinks.write_jsonl(tagged, path))
    tagged = delimited.read_jsonl(spark, f"{run}/tagged", TAGGED_CREDITS_SCHEMA)
    catalog_path = start_catalog(spark, folder, run)
    return load_tagged(spark, tagged, catalog_path, f"{run}/rejects", repair=False)


# Reference SQL (DuckDB dialect, tables registered as views under their names),
# used by the tests to check the jobs above.

_VOCAB_VALUES = ", ".join(f"({i}, '{t}')" for i, t in enumerate(VOCABULARY))

CONFORM_CATALOG_SQL = f"""
WITH s AS ({SCORE_TITLES_SQL}),
r AS (
  SELECT tconst, primaryTitle, startYear, weightedRating,
         round(CAST(CAST(weightedRating AS VARCHAR) AS DECIMAL(38,18)), 3) AS rounded
  FROM s
)
SELECT tconst, primaryTitle AS title, CAST(startYear AS INTEGER) AS year,
       CASE WHEN rounded < 10 THEN CAST(rounded AS DECIMAL(4,3)) END AS rating,
       CASE WHEN primaryTitle IS NULL THEN 'null_title'
            WHEN startYear IS NULL THEN 'null_year'
            WHEN weightedRating IS NULL THEN 'null_rating'
            WHEN rounded >= 10 THEN 'rating_out_of_range' END AS reject_reason
FROM r
"""

DEDUP_FIRST_WINS_SQL = f"""
WITH c AS ({CONFORM_CATALOG_SQL})
SELECT title, year, min(tconst) AS tconst, arg_min(rating, tconst) AS rating
FROM c WHERE reject_reason IS NULL GROUP BY title, year
"""

CATALOG_REJECT_COUNTS_SQL = f"""
WITH c AS ({CONFORM_CATALOG_SQL})
SELECT reject_reason, count(*) AS row_count, (list(tconst ORDER BY tconst))[1:5] AS examples
FROM c WHERE reject_reason IS NOT NULL GROUP BY reject_reason
"""

DUPLICATE_TITLE_KEYS_SQL = """
WITH d AS (
  SELECT DISTINCT primaryTitle AS title, startYear AS year, tconst
  FROM title_basics WHERE titleType = 'movie' AND startYear IS NOT NULL
)
SELECT title, year, count(*) AS n_titles, list(tconst ORDER BY tconst) AS tconsts, min(tconst) AS kept
FROM d GROUP BY title, year HAVING count(*) >= 2
"""


def _profile_sql(table: str, null_years: bool) -> str:
    orphans = "0" if table == "title_basics" else \
        f"(SELECT count(*) FROM {table} WHERE tconst NOT IN (SELECT tconst FROM title_basics))"
    nulls = f"(SELECT count(*) FROM {table} WHERE startYear IS NULL)" if null_years else "CAST(NULL AS BIGINT)"
    return (f"SELECT '{table}' AS dataset, (SELECT count(*) FROM {table}) AS row_count, "
            f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) "
            f"AS repeated_rows, (SELECT count(DISTINCT tconst) FROM {table}) AS distinct_keys, "
            f"CAST({orphans} AS BIGINT) AS orphan_rows, {nulls} AS null_years")


VALIDATE_TITLE_DUMPS_SQL = "\nUNION ALL\n".join([
    _profile_sql("title_basics", True), _profile_sql("title_ratings", False),
    _profile_sql("title_principals", False), _profile_sql("title_crew", False)])

PERSON_CREDIT_COUNTS_SQL = """
SELECT nconst, count(*) AS credits, count(DISTINCT tconst) AS titles
FROM (SELECT DISTINCT nconst, tconst, ordering FROM title_principals WHERE nconst IS NOT NULL) GROUP BY nconst
"""

TOP_RATED_PEOPLE_SQL = f"""
WITH s AS ({SCORE_TITLES_SQL}),
c AS (SELECT DISTINCT nconst, category, tconst FROM title_principals WHERE nconst IS NOT NULL)
SELECT c.nconst, c.category, count(*) AS movies, avg(s.weightedRating) AS mean_rating
FROM c JOIN s ON c.tconst = s.tconst GROUP BY c.nconst, c.category
"""

REPEAT_COLLABORATORS_SQL = f"""
WITH s AS ({SCORE_TITLES_SQL}),
c AS (SELECT DISTINCT p.nconst, p.tconst, s.weightedRating FROM title_principals p JOIN s ON p.tconst = s.tconst)
SELECT a.nconst AS person_a, b.nconst AS person_b, count(*) AS movies, avg(a.weightedRating) AS mean_rating
FROM c a JOIN c b ON a.tconst = b.tconst AND a.nconst < b.nconst GROUP BY a.nconst, b.nconst HAVING count(*) > 1
"""

CATALOG_TAG_COUNTS_SQL = f"""
WITH vocab(idx, tag) AS (VALUES {_VOCAB_VALUES})
SELECT v.idx, v.tag, count(c.id) AS movies
FROM vocab v LEFT JOIN movie_catalog c ON ((c.tag_mask >> (51 - v.idx)) & 1) = 1
GROUP BY v.idx, v.tag
"""

DECODE_TAG_MASK_SQL = f"""
WITH vocab(idx, tag) AS (VALUES {_VOCAB_VALUES}),
pairs AS (
  SELECT c.id, v.idx, v.tag FROM movie_catalog c JOIN vocab v ON ((c.tag_mask >> (51 - v.idx)) & 1) = 1
)
SELECT c.id, coalesce(l.tags, []) AS tags, CAST(coalesce(len(l.tags), 0) AS INTEGER) AS n_tags
FROM movie_catalog c LEFT JOIN (SELECT id, list(tag ORDER BY idx) AS tags FROM pairs GROUP BY id) l
ON c.id = l.id
"""
