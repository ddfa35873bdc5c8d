"""Streaming jobs over the search request log.

Requests arrive in ``received_at`` order, possibly hours late in
``requested_at`` and possibly delivered twice. Redelivered request ids are
removed with streaming deduplication, whose state lives in the query's
checkpoint, so a copy arriving at any later time is still recognised and a
restart neither loses nor repeats a request. Sinks write one folder per
micro-batch id with overwrite, so a batch replayed after a failure replaces
its own partial output instead of adding to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import tags as tagfn
from marquee.operators import search
from marquee.streaming.sources import run_available, table_stream
from marquee.tables import read_table
from marquee.workspace import new_run_dir


def live_requests(stream: DataFrame) -> DataFrame:
    """Non-blank requests, each request id once over the whole stream."""
    return stream.where(tagfn.has_text("prompt")).dropDuplicates(["request_id"])


def answer_stream(requests: DataFrame, catalog: DataFrame, out_dir: str, checkpoint: str,
                  available_now: bool = True):
    """Answer each micro-batch of live requests against the static catalog."""
    staging = f"{out_dir}/_batch_masks"
    ranked = search.rank_catalog(catalog)

    def answer(batch: DataFrame, batch_id: int) -> None:
        # The batch plan holds the deduplication state: run it once into a staging table
        # (replaced by every batch, hidden from readers of the answers) and search from there.
        search.request_masks(batch).write.mode("overwrite").parquet(staging)
        masks = batch.sparkSession.read.parquet(staging)
        hits = search.search_ranked(masks, ranked)
        hits.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = live_requests(requests).writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_answers(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every answer the request stream has written."""
    return spark.read.parquet(out_dir).drop("batch_id")


def stream_search_requests(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Answer the request log as a stream against the catalog; returns every answer written."""
    run = run_dir or new_run_dir(spark, "stream_search_requests")
    catalog = read_table(spark, folder, "movie_catalog")
    run_available(answer_stream(table_stream(spark, folder, "search_requests"), catalog,
                                f"{run}/hits", f"{run}/checkpoint"))
    return read_answers(spark, f"{run}/hits").select(
        "request_id", "rank", "id", "title", "year", "rating", "match_count")


def utc_hour(ts):
    """The UTC hour a timestamp falls in, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def tag_demand_stream(requests: DataFrame, out_dir: str, checkpoint: str, available_now: bool = True):
    """Distinct live requests per (UTC hour requested, tag), kept up to date as requests arrive.

    No watermark: a late request still counts in the hour it was requested.
    The state is one count per (hour, tag), bounded by hours x tags.
    """
    tagged = live_requests(requests).select(
        utc_hour(F.col("requested_at")).alias("window_start"),
        F.explode(tagfn.repair_tags(F.col("tag_reply"))).alias("tag"))
    counts = tagged.groupBy("window_start", "tag").agg(F.count(F.lit(1)).cast("long").alias("requests"))

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The complete result has one row per (hour, tag): 52 rows per hour of requests, a
        # few hundred thousand a year, so one file per batch instead of one per state partition.
        # The rows are shuffled into it: a mere coalesce would also count in a single task.
        batch.repartition(1).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    writer = counts.writeStream.outputMode("complete").foreachBatch(publish) \
        .option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_latest(spark: SparkSession, out_dir: str) -> DataFrame:
    """The newest complete result written by a complete-mode stream."""
    written = spark.read.parquet(out_dir)
    latest = written.agg(F.max("batch_id")).scalar()
    return written.where(F.col("batch_id") == latest).drop("batch_id")


def stream_request_tag_demand(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Hourly demand per tag kept by a stream over the request log; returns the final counts."""
    run = run_dir or new_run_dir(spark, "stream_request_tag_demand")
    run_available(tag_demand_stream(table_stream(spark, folder, "search_requests"),
                                    f"{run}/demand", f"{run}/checkpoint"))
    return read_latest(spark, f"{run}/demand")
