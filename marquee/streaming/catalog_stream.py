"""Streaming catalog load: insert titles as their repair-pass replies arrive.

The catalog table is a folder of ``batch=N`` partitions: ``batch=-1`` holds
the starting catalog and each micro-batch writes its new rows to its own
partition with overwrite. A micro-batch compares its candidates only with
partitions of earlier batches, so a batch replayed after a failure produces
the same rows again and never inserts a key twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.functions import tags as tagfn
from marquee.operators import catalog as cat
from marquee.operators import scoring
from marquee.streaming.sources import run_available, table_stream
from marquee.tables import MOVIE_CATALOG, read_table
from marquee.workspace import new_run_dir, write_once

SEED_BATCH = -1


def seed_partitioned_catalog(catalog: DataFrame, path: str) -> None:
    """Write the starting catalog as the first partition of a streamed catalog table."""
    cat.seed_catalog(catalog, f"{path}/batch={SEED_BATCH}")


def read_partitioned_catalog(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The streamed catalog table, optionally only the partitions of batches before ``before``."""
    df = spark.read.parquet(path)
    if before is not None:
        df = df.where(F.col("batch") < before)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in MOVIE_CATALOG.fields])


def catalog_load_stream(spark: SparkSession, replies: DataFrame, scored: DataFrame, catalog_path: str,
                        rejects_path: str, checkpoint: str, available_now: bool = True):
    """Start the stream: candidates are successful repair-pass replies of scored titles."""
    # Joined by a merge: a broadcast would send each batch's replies, far larger than their files, through the driver.
    titles = scored.select("tconst", "primaryTitle", "startYear", "weightedRating")

    def load(batch: DataFrame, batch_id: int) -> None:
        rows = batch.where((F.col("pass") == 2) & F.col("error").isNull()).join(titles.hint("merge"), "tconst")
        rows = rows.withColumn("tag_mask", tagfn.encode_mask(tagfn.repair_tags(F.col("reply"))))
        conformed = cat.conform_catalog(rows, keep=("replied_at", "tag_mask")).persist()
        cat.rejected(conformed).select("tconst", "title", "year", "reject_reason") \
            .write.mode("overwrite").parquet(f"{rejects_path}/batch={batch_id}")
        first = cat.accepted(conformed).groupBy("title", "year").agg(
            F.min(F.struct("replied_at", "tconst", "rating", "tag_mask")).alias("_c")) \
            .select("title", "year", "_c.rating", "_c.tag_mask")
        existing = read_partitioned_catalog(spark, catalog_path, before=batch_id)

        def stage(df: DataFrame, attempt: int) -> DataFrame:
            # One folder per id attempt, replaced by every batch and hidden from catalog readers.
            path = f"{catalog_path}/_stage/attempt={attempt}"
            df.write.mode("overwrite").parquet(path)
            return spark.read.parquet(path)

        new_rows = cat.new_catalog_rows(existing, first, stage)
        new_rows.write.mode("overwrite").parquet(f"{catalog_path}/batch={batch_id}")
        conformed.unpersist()

    writer = replies.writeStream.foreachBatch(load).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def stream_load_catalog(spark: SparkSession, folder: str, run_dir: str | None = None) -> DataFrame:
    """Stream the tagging log into a copy of the catalog; returns the catalog afterwards."""
    run = run_dir or new_run_dir(spark, "stream_load_catalog")
    # Static side of every micro-batch: score once rather than once per batch.
    scored = scoring.score_titles(read_table(spark, folder, "title_basics"),
                                  read_table(spark, folder, "title_ratings")).checkpoint(eager=True)
    write_once(spark, f"{run}/catalog", lambda path: seed_partitioned_catalog(read_table(spark, folder, "movie_catalog"), path))
    run_available(catalog_load_stream(spark, table_stream(spark, folder, "tag_replies"), scored,
                                      f"{run}/catalog", f"{run}/rejects", f"{run}/checkpoint"))
    return read_partitioned_catalog(spark, f"{run}/catalog")
