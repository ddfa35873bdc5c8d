"""Catalog conform, deduplication and insert-if-absent against a plain-Python load."""

from __future__ import annotations

import decimal
import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.functions.vocab import mask_of
from marquee.plans import catalog_jobs
from tests.helpers import duck
from tests.test_tags import py_parse, py_repair

SENTINEL = "Summary unavailable"


def py_round(x: float) -> decimal.Decimal:
    return decimal.Decimal(repr(x)).quantize(decimal.Decimal("0.001"), rounding=decimal.ROUND_HALF_UP)


def py_summaries(folder):
    latest = {}
    for r in pq.read_table(os.path.join(folder, "tag_replies.parquet")).to_pylist():
        if r["pass"] == 2 and r["error"] is None:
            best = latest.get(r["tconst"])
            if best is None or r["replied_at"] > best["replied_at"]:
                latest[r["tconst"]] = r
    return {t: r["reply"] for t, r in latest.items()}


def py_catalog(folder, scored, repair: bool):
    summaries = py_summaries(folder)
    existing = pq.read_table(os.path.join(folder, "movie_catalog.parquet")).to_pylist()
    keys = {(c["title"], c["year"]) for c in existing}
    best = {}
    for tconst, title, year, weighted in scored:
        summary = summaries.get(tconst, SENTINEL) if tconst in summaries else SENTINEL
        tags = py_repair(summary) if repair else (py_parse(summary) or [])
        rating = py_round(weighted)
        if year is None or rating >= 10:
            continue
        key = (title, year)
        if key not in best or tconst < best[key][0]:
            best[key] = (tconst, rating, mask_of(tags))
    rows = {(c["title"], c["year"], float(c["rating"]), c["tag_mask"]) for c in existing}
    rows |= {(k[0], k[1], float(v[1]), v[2]) for k, v in best.items() if k not in keys}
    return rows, existing


def scored_rows(folder, sql):
    return duck(folder).execute(
        f"SELECT tconst, primaryTitle, startYear, weightedRating FROM ({sql})").fetchall()


def test_reload_adds_nothing(spark, small, scratch):
    run = tempfile.mkdtemp(dir=scratch)
    first = catalog_jobs.build_catalog(spark, small, run + "/a")
    before = sorted(tuple(r) for r in first.collect())
    tagged = spark.read.schema(catalog_jobs.TAGGED_TITLES_SCHEMA).json(run + "/a/tagged")
    again = catalog_jobs.load_tagged(spark, tagged, run + "/a/catalog", run + "/a/rejects2", repair=True)
    assert sorted(tuple(r) for r in again.collect()) == before
    rejects = spark.read.parquet(run + "/a/rejects")
    assert rejects.where(F.col("reject_reason").isNull()).count() == 0
