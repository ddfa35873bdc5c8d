"""Who works with whom: people who made more than one movie together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: People on a movie up to which all its pairs are listed.
LARGE_CAST = 200
_PAIR = ["person_a", "person_b"]


def _pairs(members: DataFrame, group: list[str]) -> DataFrame:
    """Every two people of a group, the first in text order as ``person_a``."""
    a, b = (members.withColumnRenamed("nconst", name) for name in _PAIR)
    return a.join(b, group).where("person_a < person_b")


def repeat_collaborators(scored: DataFrame, credits: DataFrame, large_cast: int = LARGE_CAST) -> DataFrame:
    """Pairs of people credited together on at least two of the ``scored`` movies.

    Returns person_a, person_b, how many movies they share and these movies' mean
    weighted rating. Several credits of a person on a movie count once.

    The pairs of a movie grow with the square of its cast, so those of movies
    with more than ``large_cast`` people are never listed. A pair that counts
    shares a smaller movie, or else two large ones. The first kind is listed
    from the smaller movies; of the second, everyone on the same two large
    movies is a result. What such pairs have in common on large movies is then
    looked up.
    """
    cast = credits.where(F.col("nconst").isNotNull()).select("nconst", "tconst").distinct() \
        .join(scored.select("tconst", F.col("weightedRating").alias("rating")), "tconst")
    # Who is on one movie only can be in no pair.
    busy = cast.groupBy("nconst").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("nconst")
    # Later steps read this several times.
    cast = cast.join(busy, "nconst").checkpoint(eager=True)
    sizes = cast.groupBy("tconst").agg(F.count(F.lit(1)).alias("_n"))
    large = cast.join(sizes.where(F.col("_n") > large_cast), "tconst", "left_semi")
    small = cast.join(sizes.where(F.col("_n") <= large_cast), "tconst", "left_semi")
    sums = [F.count(F.lit(1)).alias("movies"), F.sum("rating").alias("total")]
    close = _pairs(small, ["tconst", "rating"]).groupBy(*_PAIR).agg(*sums)

    here, there = large.select("nconst", F.col("tconst").alias("one")), large.select("nconst", F.col("tconst").alias("other"))
    both = here.join(there, "nconst").where("one < other")
    known = close.select(*_PAIR).unionAll(_pairs(both, ["one", "other"]).select(*_PAIR)).distinct()
    far = known.join(large.withColumnRenamed("nconst", "person_a"), "person_a") \
        .join(large.select(F.col("nconst").alias("person_b"), "tconst"), ["person_b", "tconst"]).groupBy(*_PAIR).agg(*sums)
    return close.unionByName(far).groupBy(*_PAIR).agg(F.sum("movies").alias("movies"), F.sum("total").alias("total")) \
        .where("movies > 1").select(*_PAIR, "movies", (F.col("total") / F.col("movies")).alias("mean_rating"))
