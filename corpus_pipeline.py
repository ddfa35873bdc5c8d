"""From raw documents to packed training sequences.

Every stage takes (spark, docs, tables_folder) and returns a DataFrame; each is
written as Parquet and read back as the next one's ``docs``, so a lost executor
or a stop costs one stage at most. All stages but the last keep the columns of
``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from marquee.llm.decontamination import drop_contaminated
from marquee.llm.language_id import identify, learn_profiles
from marquee.llm.line_dedup import drop_spread_lines
from marquee.llm.packing import pack_documents
from marquee.llm.simhash import near_duplicates
from marquee.llm.staging import staged
from marquee.tables import read_table

#: Language scores below this are no language; ordinary texts, noisy ones included, score over 0.4.
MIN_LANGUAGE_SCORE = 0.2


def identified(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that the corpus labels; texts without letters and random characters go."""
    named = identify(docs, learn_profiles(docs))
    return named.where((F.col("lang_pred") != "und") & (F.col("score") >= MIN_LANGUAGE_SCORE)).select(docs.columns)


def without_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without lines that ten or more sources share; a document that had nothing else goes."""
    # Written first: a filter on texts that are still to be put together would put them together twice.
    return staged(drop_spread_lines(docs), "cleaned-texts").where(F.col("text").rlike(r"\S"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every group of near duplicates.

    Rows that are equal in every column become one. Different rows with one id
    go only if none of them is to stay; rows without an id stay.
    """
    groups = near_duplicates(docs, shingle=4, max_bits=4)
    stays = F.bool_or(F.col("doc_id") == F.col("component_id"))
    # The ids grow with the corpus, so they are never broadcast.
    lost = groups.groupBy("doc_id").agg(stays.alias("stays")).where("NOT stays").select("doc_id").hint("merge")
    return docs.join(lost, "doc_id", "left_anti").select(docs.columns).distinct()


def decontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no item of the table ``benchmark``."""
    return drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)


STAGES = [
    ("language ID", identified),
    ("line dedup", without_boilerplate),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", decontaminated),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
