"""Jobs over the tagging log and the request log: parse, repair, encode, report, prompt."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import prompts
from marquee.functions import tags as tagfn
from marquee.operators import profiles, tagging
from marquee.operators.search import request_tags
from marquee.tables import read_table

REPLY_KEYS = ("tconst", "pass", "replied_at")


def _replies(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tag_replies")


def parse_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Each reply split at commas into stripped items (case, order, repeats kept)."""
    return _replies(spark, folder).select(*REPLY_KEYS, tagfn.parse_tags("reply").alias("tags"))


def normalize_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed items with synonyms replaced by their tags, repeats dropped (first wins)."""
    return _replies(spark, folder).select(
        *REPLY_KEYS, tagfn.normalize_tags(tagfn.parse_tags("reply")).alias("tags"))


def repair_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Replies forced into at most 10 vocabulary tags, flagged valid from 5 tags."""
    repaired = _replies(spark, folder).select(*REPLY_KEYS, tagfn.repair_tags("reply").alias("tags"))
    return repaired.withColumn("valid", F.size("tags") >= 5)


def encode_tag_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed items (no synonym mapping) as a 52-bit mask and its bit string."""
    masked = _replies(spark, folder).select(
        *REPLY_KEYS, tagfn.encode_mask(tagfn.parse_tags("reply")).alias("tag_mask"))
    return masked.withColumn("tag_bits", tagfn.mask_bits("tag_mask"))


def unknown_tags(spark: SparkSession, folder: str) -> DataFrame:
    """Reply words outside the vocabulary, with use counts and synonym target, to grow the synonym map."""
    return profiles.unknown_tags(_replies(spark, folder))


def tagging_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per tagging pass: calls, failures, empty replies, replies that repair to 5+ tags, titles."""
    return profiles.tagging_quality_summary(_replies(spark, folder))


def filter_blank_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Requests whose prompt holds a non-white-space character (copies kept), vector left out."""
    requests = read_table(spark, folder, "search_requests")
    return requests.where(tagfn.has_text("prompt")).drop("prompt_vector")


def tag_queries(spark: SparkSession, folder: str) -> DataFrame:
    """Repaired vocabulary tags of every live request, from its recorded model reply."""
    tagged = request_tags(read_table(spark, folder, "search_requests"))
    return tagged.select("request_id", "tags", (F.size("tags") >= 5).alias("valid"),
                         F.col("tag_reply").isNull().alias("error"))


def request_tag_demand(spark: SparkSession, folder: str) -> DataFrame:
    """Requests and distinct users asking for each of the 52 tags (tags nobody asked for included)."""
    tagged = request_tags(read_table(spark, folder, "search_requests"))
    return profiles.request_tag_demand(tagged, spark)


def render_prompts(spark: SparkSession, folder: str) -> DataFrame:
    """System and user messages for drafting, repairing and request tagging, one row per task and ref."""
    system = F.lit(prompts.system_text())
    titles = read_table(spark, folder, "title_basics")
    drafts = titles.groupBy("tconst").agg(F.first("primaryTitle").alias("t"), F.first("startYear").alias("y")) \
        .select(F.lit("draft").alias("task"), F.col("tconst").alias("ref"), system.alias("system"),
                prompts.draft_user(F.col("t"), F.col("y")).alias("user"))
    replies = _replies(spark, folder).where(F.col("reply").isNotNull())
    repairs = tagging.latest_replies(replies, 1).select(
        F.lit("repair").alias("task"), F.col("tconst").alias("ref"), system.alias("system"),
        prompts.repair_user(F.col("reply")).alias("user"))
    requests = read_table(spark, folder, "search_requests").where(tagfn.has_text("prompt")) \
        .dropDuplicates(["request_id"]).select(
            F.lit("request").alias("task"), F.col("request_id").cast("string").alias("ref"),
            system.alias("system"), prompts.request_user(F.col("prompt")).alias("user"))
    return drafts.unionByName(repairs).unionByName(requests)


def tag_prompts_with_model(requests: DataFrame, client_factory, concurrency: int = 5) -> DataFrame:
    """Ask a model for the tags of every live request and repair its replies.

    Blank prompts and redelivered copies are removed before any call; one call
    per request. Output as ``tag_queries``: ``request_id, tags, valid, error``,
    where ``error`` marks a failed call.
    """
    live = requests.where(tagfn.has_text("prompt")).dropDuplicates(["request_id"])
    replies = tagging.tag_requests(live, client_factory, concurrency)
    tags = tagfn.repair_tags(F.col("tag_reply"))
    return replies.select("request_id", tags.alias("tags"), (F.size(tags) >= 5).alias("valid"),
                          F.col("tag_reply").isNull().alias("error"))
