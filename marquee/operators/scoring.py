"""Scoring: keep well-rated, much-voted movies and give them a Bayesian weighted rating.

``weightedRating = v/(v+m)*R + m/(v+m)*C`` with ``v`` the vote count, ``R`` the
average rating, ``m`` the vote threshold and ``C`` the mean rating of the rows
being scored. ``C`` is attached as a scalar subquery, so no table data passes
through the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.tables import BASIC_TITLES_COLUMNS, CREW_COLUMNS

MIN_RATING = 7.0
MIN_VOTES = 10000


def basic_titles(titles: DataFrame) -> DataFrame:
    """The narrow title projection the catalog works with."""
    return titles.select(*BASIC_TITLES_COLUMNS)


def filter_title_type(titles: DataFrame, title_type: str = "movie") -> DataFrame:
    """Rows whose titleType equals ``title_type`` exactly (case-sensitive, untrimmed)."""
    return titles.where(F.col("titleType") == F.lit(title_type))


def filter_thresholds(df: DataFrame, rating: float = MIN_RATING, votes: int = MIN_VOTES) -> DataFrame:
    """Rows above both thresholds, both strict; null ratings or votes drop out."""
    return df.where((F.col("averageRating") > F.lit(rating)) & (F.col("numVotes") > F.lit(votes)))


def join_ratings(titles: DataFrame, ratings: DataFrame) -> DataFrame:
    """Left join of titles to their rating; unrated titles keep null rating columns."""
    return titles.join(ratings.select("tconst", "averageRating", "numVotes"), "tconst", "left")


HOT_KEY_ROWS = 1_000_000


def hot_key_rows(spark) -> int:
    """Credits per title above which a title's credits are spread over several tasks."""
    return int(spark.conf.get("spark.marquee.hotKeyRows", str(HOT_KEY_ROWS)))


#: Credits that one task groups at a time.
TASK_ROWS = 500_000


def spread_credits(credits: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """``credits``, at most ``n_rows``, dealt out by ``keys`` to so many tasks that each gets about TASK_ROWS at most.

    Grouping them then needs no table of groups in the tasks that read the
    input, where it would grow with the rows of a file.
    """
    tasks = max(credits.sparkSession.sparkContext.defaultParallelism, -(-n_rows // TASK_ROWS))
    return credits.repartition(tasks, *keys)


def credit_counts(credits: DataFrame) -> DataFrame:
    """``tconst, _n``: credits per title. A hot title is counted in parts, by person."""
    spread = spread_credits(credits.select("tconst", "nconst"), credits.count(), "tconst", "nconst")
    return spread.groupBy("tconst").agg(F.count(F.lit(1)).alias("_n"))


def join_crew(titles: DataFrame, credits: DataFrame, hot_rows: int | None = None,
              per_key: DataFrame | None = None) -> DataFrame:
    """One row per (title row, credit row); a title without credits keeps one null-credit row.

    A few titles hold a large share of all credits. Credits are counted per
    title first (partial aggregation makes that cheap even for a hot title).
    A title with more than ``hot_rows`` credits gets ``ceil(credits / hot_rows)``
    salt buckets: its credits are spread over the buckets by a hash of the
    credit and its title row is repeated once per bucket, so no task joins
    more than about ``hot_rows`` credits of one title. The hot-title table
    has at most ``credits / hot_rows`` rows, which bounds its broadcast.

    An outer join cannot split a hot key of its inner side, so the join is
    inner, and titles without any credit are added from an anti-join against
    the counted keys. Pass ``per_key`` (from ``credit_counts``) to share the
    count with other steps of the same plan.
    """
    limit = hot_rows if hot_rows is not None else hot_key_rows(titles.sparkSession)
    crew = credits.select(*CREW_COLUMNS)
    per_key = credit_counts(credits) if per_key is None else per_key
    hot = F.broadcast(per_key.where(F.col("_n") > limit).select(
        "tconst", F.ceil(F.col("_n") / F.lit(limit)).cast("int").alias("_salts")))
    spread = F.pmod(F.xxhash64(*[F.col(c) for c in CREW_COLUMNS[1:]]), F.col("_salts")).cast("int")
    salted_crew = crew.join(hot, "tconst", "left") \
        .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(spread)).drop("_salts")
    salted_titles = titles.join(hot, "tconst", "left") \
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1))) \
        .drop("_salts")
    # Credits pass by a table of the titles, so they need no sorting.
    matched = salted_titles.hint("shuffle_hash").join(salted_crew, ["tconst", "_salt"], "inner").drop("_salt")
    unmatched = titles.join(per_key.select("tconst"), "tconst", "left_anti")
    for name in CREW_COLUMNS[1:]:
        unmatched = unmatched.withColumn(name, F.lit(None).cast(crew.schema[name].dataType))
    return matched.unionByName(unmatched)


def weighted_rating_expr(mean: Column, min_votes: int = MIN_VOTES) -> Column:
    v = F.col("numVotes").cast("double")
    r = F.col("averageRating").cast("double")
    m = F.lit(float(min_votes))
    return (v / (v + m)) * r + (m / (v + m)) * mean


def mean_rating(rows: DataFrame) -> Column:
    """The mean averageRating of ``rows`` as a scalar subquery column."""
    return rows.agg(F.avg("averageRating")).scalar()


def weighted_rating(rows: DataFrame, mean: Column | None = None, min_votes: int = MIN_VOTES) -> DataFrame:
    """Add ``weightedRating``; ``C`` defaults to the mean rating of ``rows`` themselves."""
    c = mean_rating(rows) if mean is None else mean
    return rows.withColumn("weightedRating", weighted_rating_expr(c, min_votes))


def qualifying_movies(titles: DataFrame, ratings: DataFrame, title_type: str = "movie",
                      rating: float = MIN_RATING, votes: int = MIN_VOTES) -> DataFrame:
    """Movies with a rating above both thresholds, one row per title row (copies kept)."""
    movies = filter_title_type(basic_titles(titles), title_type)
    return filter_thresholds(join_ratings(movies, ratings), rating, votes)


def credit_weighted_mean(qualifying: DataFrame, credits: DataFrame, per_title: DataFrame | None = None) -> Column:
    """Mean rating over credit rows, computed without the credit join.

    Each qualifying title row stands for max(1, credits) rows of the credit
    join, so the mean is a weighted average over per-title credit counts. The
    counts come from a grouped count whose partial aggregation collapses hot
    titles before the shuffle.
    """
    per_title = credit_counts(credits) if per_title is None else per_title
    weights = qualifying.select("tconst", "averageRating").join(per_title, "tconst", "left") \
        .select(F.col("averageRating"), F.coalesce(F.col("_n"), F.lit(1)).cast("double").alias("_w"))
    return weights.agg(
        (F.sum(F.col("averageRating") * F.col("_w")) / F.sum("_w")).alias("mean")
    ).scalar()


def credit_mean_and_count(qualifying: DataFrame, credits: DataFrame) -> DataFrame:
    """One row: the mean rating over the credit rows and their number (0 and null when none)."""
    per_title = credit_counts(credits)
    weights = qualifying.select("tconst", "averageRating").join(per_title, "tconst", "left") \
        .select(F.col("averageRating"), F.coalesce(F.col("_n"), F.lit(1)).cast("long").alias("_w"))
    return weights.agg(
        (F.sum(F.col("averageRating") * F.col("_w")) / F.sum("_w")).cast("double").alias("mean_rating"),
        F.coalesce(F.sum("_w"), F.lit(0)).cast("long").alias("row_count"),
    )


def score_top_rated(titles: DataFrame, ratings: DataFrame, credits: DataFrame,
                    title_type: str = "movie", rating: float = MIN_RATING,
                    votes: int = MIN_VOTES) -> DataFrame:
    """Weighted rating per credit row of the qualifying movies; C counts every credit row."""
    qualifying = qualifying_movies(titles, ratings, title_type, rating, votes)
    per_title = credit_counts(credits)
    c = credit_weighted_mean(qualifying, credits, per_title)
    rows = join_crew(qualifying, credits, per_key=per_title)
    cols = BASIC_TITLES_COLUMNS + ["averageRating", "numVotes"] + CREW_COLUMNS[1:]
    return rows.select(*cols).withColumn("weightedRating", weighted_rating_expr(c, votes))


def score_titles(titles: DataFrame, ratings: DataFrame, title_type: str = "movie",
                 rating: float = MIN_RATING, votes: int = MIN_VOTES) -> DataFrame:
    """Weighted rating per qualifying movie, one row per tconst (title copies collapse)."""
    movies = filter_title_type(basic_titles(titles), title_type).dropDuplicates(["tconst"])
    rows = filter_thresholds(join_ratings(movies, ratings), rating, votes)
    return weighted_rating(rows, min_votes=votes)
