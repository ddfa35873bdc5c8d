"""Reports over the raw dumps, the tagging log, the requests and the catalog.

Every report is a grouped aggregation whose partial (map-side) step collapses
hot keys before the shuffle; none collects a group of unbounded size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions import tags as tagfn
from marquee.functions.vocab import SYNONYMS, VOCABULARY, tag_bit
from marquee.operators.scoring import spread_credits


def profile_table(name: str, df: DataFrame, titles: DataFrame, year_col: str | None = None) -> DataFrame:
    """One row: row count, repeated rows, distinct keys, orphan rows and null years of a dump."""
    nulls = F.count(F.when(F.col(year_col).isNull(), 1)) if year_col else F.lit(None)
    rows = df.agg(F.count(F.lit(1)).alias("row_count"), nulls.cast("long").alias("null_years"))
    distinct_rows = df.distinct().agg(F.count(F.lit(1))).scalar()
    # Per-key counts first: a hot key becomes one row before it meets the title keys.
    keys = df.groupBy("tconst").agg(F.count(F.lit(1)).alias("_n"))
    known = titles.select("tconst").distinct().withColumn("_known", F.lit(True))
    per_key = keys.join(known, "tconst", "left")
    distinct_keys = per_key.agg(F.count(F.lit(1))).scalar()
    orphans = per_key.agg(F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("_n"))), F.lit(0))).scalar()
    return rows.select(
        F.lit(name).alias("dataset"),
        F.col("row_count").cast("long"),
        (F.col("row_count") - distinct_rows).cast("long").alias("repeated_rows"),
        distinct_keys.cast("long").alias("distinct_keys"),
        orphans.cast("long").alias("orphan_rows"),
        F.col("null_years"))


def validate_title_dumps(titles: DataFrame, ratings: DataFrame, credits: DataFrame, crew: DataFrame) -> DataFrame:
    """Profile of the four title dumps, one row per table."""
    return (profile_table("title_basics", titles, titles, "startYear")
            .unionByName(profile_table("title_ratings", ratings, titles))
            .unionByName(profile_table("title_principals", credits, titles))
            .unionByName(profile_table("title_crew", crew, titles)))


def duplicate_title_keys(titles: DataFrame, title_type: str = "movie") -> DataFrame:
    """(title, year) keys that several distinct movies share, with the tconst that the catalog keeps."""
    movies = titles.where((F.col("titleType") == title_type) & F.col("startYear").isNotNull())
    tconsts = F.array_sort(F.collect_set("tconst"))
    keys = movies.groupBy(F.col("primaryTitle").alias("title"), F.col("startYear").alias("year")).agg(tconsts.alias("tconsts"))
    return keys.where(F.size("tconsts") >= 2).select(
        "title", "year", F.size("tconsts").cast("long").alias("n_titles"), "tconsts", F.element_at("tconsts", 1).alias("kept"))


def person_credit_counts(credits: DataFrame) -> DataFrame:
    """Credits per person and the distinct titles they are on; repeated rows of a credit count once.

    Credits are counted per person and title first, so a person credited on
    very many rows is spread over tasks until only one row per title is left.
    """
    named = credits.where(F.col("nconst").isNotNull()).select("nconst", "tconst", "ordering")
    once = spread_credits(named, credits.count(), "nconst", "tconst").distinct()
    per_title = once.groupBy("nconst", "tconst").agg(F.count(F.lit(1)).alias("_n"))
    return per_title.groupBy("nconst").agg(F.sum("_n").alias("credits"), F.count("tconst").alias("titles"))


def top_rated_people(scored: DataFrame, credits: DataFrame) -> DataFrame:
    """Per person and kind of credit: the distinct ``scored`` movies and their mean weighted rating."""
    named = credits.where(F.col("nconst").isNotNull()).select("nconst", "category", "tconst")
    # A title may have very many credits: they pass by a table of the movies and are never sorted by title.
    made = named.join(scored.select("tconst", "weightedRating").hint("shuffle_hash"), "tconst")
    once = spread_credits(made, credits.count(), "nconst", "category", "tconst").distinct()
    rating = F.col("weightedRating")
    # The sum's rounding must not carry the mean of equal ratings past them.
    mean = F.greatest(F.min(rating), F.least(F.max(rating), F.avg(rating)))
    return once.groupBy("nconst", "category").agg(F.count(F.lit(1)).alias("movies"), mean.alias("mean_rating"))


def vocabulary_table(spark, vocabulary=VOCABULARY) -> DataFrame:
    """``idx, tag`` for the vocabulary, as a small literal table."""
    return spark.createDataFrame([(i, t) for i, t in enumerate(vocabulary)], "idx int, tag string")


def catalog_tag_counts(catalog: DataFrame, vocabulary=VOCABULARY) -> DataFrame:
    """Catalog rows carrying each vocabulary tag, all tags listed: one pass, one global aggregate."""
    width = len(vocabulary)
    sums = [F.sum(F.when(F.col("tag_mask").bitwiseAND(F.lit(tag_bit(i, width))) != 0, 1).otherwise(0))
            .cast("long").alias(f"t{i}") for i in range(width)]
    counts = catalog.agg(*sums)
    stacked = ", ".join(f"{i}, '{t}', t{i}" for i, t in enumerate(vocabulary))
    return counts.selectExpr(f"stack({width}, {stacked}) as (idx, tag, movies)").select(
        F.col("idx").cast("int"), F.col("tag"), F.coalesce(F.col("movies"), F.lit(0)).cast("long").alias("movies"))


def decode_tag_masks(catalog: DataFrame) -> DataFrame:
    tags = tagfn.decode_mask(F.col("tag_mask"))
    return catalog.select("id", tags.alias("tags")).withColumn("n_tags", F.size("tags").cast("int"))


def request_tag_demand(request_tags: DataFrame, spark, vocabulary=VOCABULARY) -> DataFrame:
    """Requests and distinct users asking for each vocabulary tag (all tags listed)."""
    per_tag = request_tags.select("request_id", "user_id", F.explode("tags").alias("tag")) \
        .groupBy("tag").agg(F.count(F.lit(1)).alias("requests"), F.countDistinct("user_id").alias("users"))
    vocab = vocabulary_table(spark, vocabulary)
    return vocab.join(F.broadcast(per_tag), "tag", "left").select(
        "idx", "tag", F.coalesce("requests", F.lit(0)).cast("long").alias("requests"),
        F.coalesce("users", F.lit(0)).cast("long").alias("users"))


def unknown_tags(replies: DataFrame, vocabulary=VOCABULARY, synonyms=SYNONYMS) -> DataFrame:
    """Reply items outside the vocabulary with their use counts and synonym target."""
    items = replies.where(F.col("reply").isNotNull()).select(
        "tconst", F.explode(tagfn.parse_tags("reply")).alias("tag"))
    vocab = tagfn.vocabulary_array(vocabulary)
    unknown = items.where((F.col("tag") != "") & ~F.array_contains(vocab, F.col("tag")))
    return unknown.groupBy("tag").agg(
        F.count(F.lit(1)).cast("long").alias("occurrences"),
        F.countDistinct("tconst").cast("long").alias("titles"),
    ).withColumn("mapped", F.try_element_at(tagfn.synonym_map(synonyms), F.col("tag")))


def tagging_quality_summary(replies: DataFrame) -> DataFrame:
    """Per pass: calls, failures, empty replies, replies that repair to a valid list, titles."""
    failed = F.col("error").isNotNull()
    empty = ~failed & tagfn.is_blank("reply")
    valid = F.size(tagfn.repair_tags(F.col("reply"))) >= 5
    return replies.groupBy("pass").agg(
        F.count(F.lit(1)).cast("long").alias("calls"),
        F.count(F.when(failed, 1)).cast("long").alias("failed"),
        F.count(F.when(empty, 1)).cast("long").alias("empty"),
        F.count(F.when(valid & F.col("reply").isNotNull(), 1)).cast("long").alias("valid"),
        F.countDistinct("tconst").cast("long").alias("titles"))


def catalog_reject_counts(conformed: DataFrame, examples: int = 5) -> DataFrame:
    """Rejected rows per reason with the lowest few tconst as examples.

    The examples come from a per-reason row number limited to ``examples``,
    which Spark trims inside each map task before the shuffle.
    """
    rejects = conformed.where(F.col("reject_reason").isNotNull()).select("reject_reason", "tconst")
    counts = rejects.groupBy("reject_reason").agg(F.count(F.lit(1)).cast("long").alias("row_count"))
    w = Window.partitionBy("reject_reason").orderBy("tconst")
    firsts = rejects.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= examples) \
        .groupBy("reject_reason").agg(F.array_sort(F.collect_list("tconst")).alias("examples"))
    return counts.join(firsts, "reject_reason", "left")
