"""Jobs that keep a catalog current: daily loads, refreshed ratings and tags, titles to tag again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import tags as tagfn
from marquee.operators import catalog as cat
from marquee.operators import scoring, suggestions, tagging, vector
from marquee.plans.catalog_jobs import CONFORM_CATALOG_SQL, masked_rows, start_catalog
from marquee.plans.scoring_jobs import SCORE_TITLES_SQL
from marquee.tables import read_table
from marquee.workspace import new_run_dir, write_once

#: Tags that make a title's tag list usable.
MIN_TAGS = 5


def _scored(spark: SparkSession, folder: str) -> DataFrame:
    return scoring.score_titles(read_table(spark, folder, "title_basics"), read_table(spark, folder, "title_ratings"))


def utc_date(ts: str):
    """The UTC date a timestamp falls on, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def daily_load_log(scored: DataFrame, replies: DataFrame, catalog: DataFrame) -> DataFrame:
    """What a load on each UTC date of ``replies`` does with the titles tagged on that date.

    One row per rejected title, with its reason, and one per accepted (title,
    year): ``inserted`` on the first date that brings the key, unless
    ``catalog`` holds it, else ``skipped``. That is what loads run date after
    date would do, in one pass however many dates there are.
    """
    final = replies.where((F.col("pass") == 2) & F.col("error").isNull())
    daily = final.groupBy("tconst", utc_date("replied_at").alias("run_date")).agg(
        F.max(F.struct("replied_at", "reply")).alias("_last"))
    tagged = daily.select("tconst", "run_date", F.col("_last.reply").alias("summary")).join(scored, "tconst")
    rows = cat.conform_catalog(masked_rows(tagged, repair=True), keep=("tag_mask", "run_date"))
    keys = cat.dedup_first_wins(cat.accepted(rows).drop("reject_reason"), keys=("title", "year", "run_date"))
    first = keys.groupBy("title", "year").agg(F.min("run_date").alias("_first"))
    held = catalog.select("title", "year").distinct().withColumn("_held", F.lit(True))
    new = F.col("_held").isNull() & (F.col("run_date") == F.col("_first"))
    loaded = keys.join(first, ["title", "year"]).join(held, ["title", "year"], "left") \
        .withColumn("outcome", F.when(new, "inserted").otherwise("skipped"))
    columns = ["run_date", "outcome", "tconst", "title", "year", "rating", "tag_mask"]
    return loaded.select(columns).unionByName(cat.rejected(rows).withColumnRenamed("reject_reason", "outcome").select(columns))


def catalog_load_report(spark: SparkSession, folder: str, run_dir: str | None = None,
                        catalog_path: str | None = None) -> DataFrame:
    """Load the titles tagged on each date into one lasting catalog; per date, what was inserted, skipped and rejected.

    The load log is written before the catalog grows, so calling again with the
    ``run_dir`` of a stopped run finishes it and reports the same. A new run on
    the same ``catalog_path`` inserts nothing.
    """
    run = run_dir or new_run_dir(spark, "catalog_load_report")
    catalog_path = start_catalog(spark, folder, run, catalog_path)
    loads = daily_load_log(_scored(spark, folder), read_table(spark, folder, "tag_replies"), cat.read_catalog(spark, catalog_path))
    log = spark.read.parquet(write_once(spark, f"{run}/load_log", loads.write.parquet))
    cat.insert_if_absent(spark, catalog_path, log.where(F.col("outcome") == "inserted"))
    counts = [F.count_if(F.col("outcome") == name).alias(name)
              for name in ("inserted", "skipped", "null_year", "rating_out_of_range")]
    return log.groupBy("run_date").agg(*counts)


def refresh_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog movies with the ratings and tags that the current dumps and replies give them.

    The run works on its own copy of ``movie_catalog``. The refreshed rows are
    written in full beside it before they take its place.
    """
    run = new_run_dir(spark, "refresh_catalog")
    path = start_catalog(spark, folder, run)
    tagged = tagging.summaries_from_replies(_scored(spark, folder), read_table(spark, folder, "tag_replies"))
    rows = cat.conform_catalog(masked_rows(tagged, repair=True), keep=("tag_mask",))
    cat.refreshed(cat.read_catalog(spark, path), cat.catalog_candidates(rows)).write.parquet(f"{run}/refreshed")
    cat.read_catalog(spark, f"{run}/refreshed").write.mode("overwrite").parquet(path)
    return cat.read_catalog(spark, path)


def tagging_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Scored titles without a usable tag list, why, and how many calls were spent on each."""
    replies = read_table(spark, folder, "tag_replies").distinct()
    final = (F.col("pass") == 2) & F.col("error").isNull()
    calls = replies.groupBy("tconst").agg(F.count(F.lit(1)).alias("calls"),
                                          F.max(F.when(final, F.struct("replied_at", "reply"))).alias("_last"))
    reason = (F.when(F.col("calls").isNull(), "not_asked")
              .when(F.col("_last").isNull(), "failed")
              .when(F.size(tagfn.repair_tags(F.col("_last.reply"))) < MIN_TAGS, "too_few_tags"))
    return _scored(spark, folder).join(calls, "tconst", "left").select(
        "tconst", "primaryTitle", "startYear", reason.alias("reason"), F.coalesce("calls", F.lit(0)).alias("calls")) \
        .where(F.col("reason").isNotNull())


def audit_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog movies that the current dumps no longer support, and why; loads only ever insert."""
    return cat.unsupported(read_table(spark, folder, "movie_catalog"), _scored(spark, folder),
                           read_table(spark, folder, "title_basics"), read_table(spark, folder, "title_ratings"))


def suggest_synonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the tagging model outside the vocabulary, each with the tag that its own repairs put in their place."""
    return suggestions.suggest_synonyms(read_table(spark, folder, "tag_replies"))


def suggest_missing_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Tags for the titles of the tagging backlog, from the most similar titles that have a usable list."""
    run = new_run_dir(spark, "suggest_missing_tags")
    vectors = vector.title_vectors(read_table(spark, folder, "title_embeddings"))
    # The backlog is needed twice, and its titles keep the numbers they are written with.
    tagging_backlog(spark, folder).select("tconst", F.monotonically_increasing_id().alias("request_id")).write.parquet(f"{run}/backlog")
    backlog = spark.read.parquet(f"{run}/backlog")
    usable = _scored(spark, folder).select("tconst").join(backlog, "tconst", "left_anti")
    tagged = tagging.summaries_from_replies(usable, read_table(spark, folder, "tag_replies")).join(vectors, "tconst")
    return suggestions.suggest_tags(backlog.join(vectors.withColumnRenamed("emb", "vec"), "tconst"),
                                    tagged.select("tconst", "emb", tagfn.repair_tags("summary").alias("tags")))


# Reference SQL (DuckDB dialect, tables registered as views under their names).

AUDIT_CATALOG_SQL = f"""
WITH s AS ({SCORE_TITLES_SQL}),
m AS (
  SELECT primaryTitle AS title, startYear AS year, bool_or(tconst IN (SELECT tconst FROM title_ratings)) AS rated
  FROM title_basics WHERE titleType = 'movie' GROUP BY ALL
)
SELECT c.id, c.title, c.year, c.rating,
       CASE WHEN m.rated IS NULL THEN 'not_in_dump' WHEN NOT m.rated THEN 'not_rated' ELSE 'below_thresholds' END AS reason
FROM movie_catalog c LEFT JOIN m ON m.title = c.title AND m.year = c.year
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.primaryTitle = c.title AND s.startYear = c.year)
"""

CATALOG_LOAD_REPORT_SQL = f"""
WITH c AS ({CONFORM_CATALOG_SQL}),
d AS (SELECT DISTINCT tconst, CAST(replied_at AS DATE) AS run_date FROM tag_replies WHERE pass = 2 AND error IS NULL),
r AS (SELECT c.*, d.run_date FROM c JOIN d ON c.tconst = d.tconst),
k AS (
  SELECT title, year, run_date,
         run_date = min(run_date) OVER (PARTITION BY title, year)
         AND NOT EXISTS (SELECT 1 FROM movie_catalog m WHERE m.title = q.title AND m.year = q.year) AS is_new
  FROM (SELECT DISTINCT title, year, run_date FROM r WHERE reject_reason IS NULL) q
)
SELECT run_date,
       (SELECT count(*) FROM k WHERE k.run_date = r.run_date AND is_new) AS inserted,
       (SELECT count(*) FROM k WHERE k.run_date = r.run_date AND NOT is_new) AS skipped,
       count(*) FILTER (reject_reason = 'null_year') AS null_year,
       count(*) FILTER (reject_reason = 'rating_out_of_range') AS rating_out_of_range
FROM r GROUP BY run_date
"""
