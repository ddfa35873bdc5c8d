"""Exact deduplication against a persistent index of text digests.

The index is a Parquet table of one row per distinct text, bucketed and sorted
by digest. A batch of documents is reduced to one row per digest, anti-joined
with the index by sort-merge (the index side needs no shuffle), and what is new
is appended. Texts seen in an earlier batch stay as they are.
"""

from __future__ import annotations

import hashlib
import string

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm.arrow_text import id_and_text
from marquee.llm.staging import staged
from marquee.tables import read_table
from marquee.workspace import new_run_dir


def text_digest(text: F.Column) -> F.Column:
    """SHA-256 of the text with A-Z lower-cased and nothing else changed."""
    return F.unhex(F.sha2(F.translate(text, string.ascii_uppercase, string.ascii_lowercase).cast("binary"), 256))


class DigestIndex:
    """The digests that earlier batches left under ``path``, and the id kept for each.

    ``path`` must be a folder that every executor reaches. ``buckets`` is fixed
    when the index is first filled; opening it again takes the same number.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 64):
        self.spark = spark
        location = f"{path.rstrip('/')}/in-{buckets}-buckets"
        self.table = f"digest_index_{hashlib.md5(location.encode()).hexdigest()[:16]}"
        spark.sql(f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet
                      CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS LOCATION '{location}'""")

    def read(self) -> DataFrame:
        return self.spark.table(self.table)

    def add(self, docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
        """Deduplicate ``docs`` against the index and itself, and remember its new texts.

        Returns one row per document: doc_id, digest, keep_id, group_size (equal
        texts in this batch) and kept. Of equal texts in a batch the largest id
        stays, unless an earlier batch already holds the text. A null text
        counts as empty; rows that repeat an id share its verdict; an empty
        batch gives no rows. Other columns are ignored.
        """
        docs = id_and_text(docs, id_col, text_col)
        rows = staged(docs.select("doc_id", text_digest(F.col("text")).alias("digest")), "digests")
        texts = rows.groupBy("digest").agg(F.max("doc_id").alias("newest"), F.count("*").alias("group_size"))
        fresh = texts.hint("merge").join(self.read(), "digest", "left_anti")
        fresh.select("digest", F.col("newest").alias("keep_id")).write.insertInto(self.table)
        # Written out, so that the join below may split the rows of a text with very many copies.
        held = staged(texts.hint("merge").join(self.read(), "digest").drop("newest"), "kept-texts")
        return (rows.join(held, "digest")
                .select("doc_id", "digest", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept")))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays for each text of ``documents``, with the text's SHA-256."""
    index = DigestIndex(spark, new_run_dir(spark, "digest-index"))
    return index.add(read_table(spark, folder, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
