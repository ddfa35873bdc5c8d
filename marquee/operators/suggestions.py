"""What the tagging log and similar titles suggest: new synonyms, and tags for titles without any."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions import tags as tagfn
from marquee.functions.vocab import SYNONYMS, VOCABULARY
from marquee.operators.vector import search_by_vector

#: Similar titles that vote on a title's tags, and tags that are suggested at most.
VOTERS = 10
SUGGESTED = 5


def _position(tag: str) -> Column:
    return F.array_position(tagfn.vocabulary_array(), F.col(tag)).cast("int")


def replaced_words(replies: DataFrame) -> DataFrame:
    """Per title with both a draft and a repair: ``words`` the repair dropped, and vocabulary tags it ``added``.

    Words that are tags or known synonyms are left out.
    """
    def latest(number: int) -> Column:
        return F.max(F.when((F.col("pass") == number) & F.col("error").isNull(), F.struct("replied_at", "reply")))["reply"]

    both = replies.groupBy("tconst").agg(latest(1).alias("draft"), latest(2).alias("repair")) \
        .where("draft IS NOT NULL AND repair IS NOT NULL") \
        .select(*[F.array_distinct(tagfn.parse_tags(c)).alias(c) for c in ("draft", "repair")])
    known = F.array(*[F.lit(w) for w in ("", *VOCABULARY, *SYNONYMS)])
    return both.select(F.array_except(F.array_except("draft", "repair"), known).alias("words"),
                       tagfn.keep_vocabulary(F.array_except("repair", "draft")).alias("added"))


def suggest_synonyms(replies: DataFrame) -> DataFrame:
    """The vocabulary tag that most likely replaces each unknown word of the model's drafts.

    For each word that repairs drop: in how many ``titles``, the ``tag`` whose
    share of the tags' additions in these titles most exceeds its share in all
    titles, and in how many of them the two go ``together``. A word after which
    no tag is more frequent than elsewhere has a null tag.
    """
    changes = replaced_words(replies)
    # A null tag stands for the title itself, so that one count gives both.
    tags = F.array_append("added", F.lit(None).cast("string"))
    overall = changes.select(F.explode(tags).alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("everywhere"))
    all_titles = F.coalesce(changes.agg(F.count(F.lit(1))).scalar(), F.lit(0))
    pairs = changes.select(F.explode("words").alias("word"), tags.alias("tags")).select("word", F.explode("tags").alias("tag")) \
        .groupBy("word", "tag").agg(F.count(F.lit(1)).alias("together"))
    # At most one entry for each vocabulary tag.
    entry = F.when(F.col("tag").isNotNull(), F.struct("together", "everywhere", _position("tag").alias("position"), "tag"))
    words = pairs.join(overall.where("tag IS NOT NULL"), "tag", "left").groupBy("word").agg(
        F.max(F.when(F.col("tag").isNull(), F.col("together"))).alias("titles"), F.collect_list(entry).alias("tags"))
    # together / titles - everywhere / all_titles, times both divisors: exact in whole numbers.
    scored = words.withColumn("all_titles", all_titles).select("word", "titles", F.array_max(F.filter(F.transform("tags", lambda t: F.struct(
        (t.together * F.col("all_titles") - t.everywhere * F.col("titles")).alias("lead"), (-t.position).alias("order"), t.tag.alias("tag"),
        t.together.alias("together"))), lambda t: t.lead > 0)).alias("best"))
    return scored.select("word", "titles", F.col("best.tag").alias("tag"), F.coalesce("best.together", F.lit(0).cast("long")).alias("together"))


def suggest_tags(untagged: DataFrame, tagged: DataFrame, voters: int = VOTERS, suggested: int = SUGGESTED) -> DataFrame:
    """For titles without tags, those that the most similar titles have most often.

    ``untagged`` holds request_id (a number of the title's own), tconst and vec;
    ``tagged`` tconst, emb and tags. Each of the ``voters`` nearest titles by
    cosine gives a vote to each of its tags. Returns tconst, up to ``suggested``
    tags by votes and then by place in the vocabulary, and their votes.
    """
    near = search_by_vector(untagged.select("request_id", "vec", F.lit(voters).alias("k")), tagged.select("tconst", "emb"))
    votes = near.select("request_id", "tconst").join(tagged.select("tconst", F.explode("tags").alias("tag")), "tconst") \
        .groupBy("request_id", "tag").agg(F.count(F.lit(1)).cast("int").alias("votes"))
    # No longer than the vocabulary.
    order = F.array_sort(F.collect_list(F.struct((-F.col("votes")).alias("least"), _position("tag").alias("position"), "tag", "votes")))
    best = votes.groupBy("request_id").agg(F.slice(order, 1, suggested).alias("best"))
    return untagged.select("request_id", "tconst").join(best, "request_id", "left").select(
        "tconst", F.coalesce("best.tag", F.array().cast("array<string>")).alias("tags"),
        F.coalesce("best.votes", F.array().cast("array<int>")).alias("votes"))
