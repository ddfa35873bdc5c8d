"""Batch tag search, overlap reports and vector search against brute-force versions."""

from __future__ import annotations

import os
import tracemalloc

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from marquee.functions.vocab import VOCABULARY, mask_of
from marquee.operators import search
from marquee.plans import tag_jobs
from tests.test_tags import py_repair


def load(folder, name):
    return pq.read_table(os.path.join(folder, f"{name}.parquet")).to_pylist()


def live_requests(folder):
    seen, out = set(), []
    for r in load(folder, "search_requests"):
        if r["request_id"] in seen or r["prompt"] is None or r["prompt"].strip() == "":
            continue
        seen.add(r["request_id"])
        out.append(r)
    return out


def brute_hits(catalog, mask, k):
    scored = [(bin(c["tag_mask"] & mask).count("1"), c) for c in catalog]
    scored = [(m, c) for m, c in scored if m >= 1]
    scored.sort(key=lambda mc: (-mc[0], -mc[1]["rating"], mc[1]["title"], mc[1]["year"]))
    return [(rank + 1, c["id"], m) for rank, (m, c) in enumerate(scored[:k])]


def test_batch_equals_single_search(spark, medium):
    catalog = spark.read.parquet(os.path.join(medium, "movie_catalog.parquet"))
    tags = ["tense", "gritty", "dialogue-heavy", "multi-layered", "violence"]
    masks = spark.createDataFrame([(1, mask_of(tags), 5)], "request_id long, mask long, k int")
    batch = [(r.rank, r.id, r.match_count) for r in search.search_by_tags_batch(masks, catalog).collect()]
    single = [(r.rank, r.id, r.match_count) for r in search.search_by_tags(catalog, tags).collect()]
    assert sorted(batch) == sorted(single)


def test_single_search_edges(spark, medium):
    catalog = spark.read.parquet(os.path.join(medium, "movie_catalog.parquet"))
    assert search.search_by_tags(catalog, ["nonexistent", "Tense"]).count() == 0
    everything = search.search_by_tags(catalog, ["tense"], k=10_000, min_matches=0)
    assert everything.count() == catalog.count()
    ranks = [r["rank"] for r in everything.collect()]
    assert sorted(ranks) == list(range(1, catalog.count() + 1))


def test_request_tag_demand_and_queries(spark, odd):
    reqs = live_requests(odd)
    demand = {r.tag: (r.idx, r.requests, r.users) for r in tag_jobs.request_tag_demand(spark, odd).collect()}
    assert len(demand) == 52
    for i, tag in enumerate(VOCABULARY):
        holders = [r for r in reqs if tag in py_repair(r["tag_reply"])]
        users = {r["user_id"] for r in holders if r["user_id"] is not None}
        assert demand[tag] == (i, len(holders), len(users))
    queries = {r.request_id: (r.tags, r.valid, r.error) for r in tag_jobs.tag_queries(spark, odd).collect()}
    assert set(queries) == {r["request_id"] for r in reqs}
    for r in reqs:
        tags = py_repair(r["tag_reply"])
        assert queries[r["request_id"]] == (tags, len(tags) >= 5, r["tag_reply"] is None)


def _exact_vector_hits(folder):
    titles = [t for t in load(folder, "title_embeddings") if any(x != 0 for x in t["embedding"])]
    titles.sort(key=lambda t: t["tconst"])
    emb = np.array([t["embedding"] for t in titles], dtype=np.float32).astype(np.float64)
    seen, want = set(), {}
    for r in load(folder, "search_requests"):
        v = r["prompt_vector"]
        if r["request_id"] in seen or v is None or not any(x != 0 for x in v):
            continue
        seen.add(r["request_id"])
        q = np.array(v, dtype=np.float32).astype(np.float64)
        scores = emb @ q / (np.linalg.norm(emb, axis=1) * np.linalg.norm(q))
        k = r["k"] if r["k"] is not None else 5
        order = sorted(range(len(titles)), key=lambda i: (-round(float(scores[i]), 9), titles[i]["tconst"]))[:k]
        want[r["request_id"]] = [(titles[i]["tconst"], float(scores[i])) for i in order]
    return want


def test_places_rank_movies_of_equal_match(spark):
    # Movies made up for the test: the search is given their tags and places only.
    catalog = spark.createDataFrame([(i, f"T{i % 7}", 2000 + i % 3, 5 + i % 2, i % 32) for i in range(300)],
                                    "id long, title string, year int, rating int, tag_mask long") \
        .withColumn("rating", F.col("rating").cast("decimal(4,3)"))
    masks = [(m, m, k) for m, k in ((1, 5), (31, 400), (12, 3), (30, 1), (8, 0))]
    ranked = search.rank_catalog(catalog)
    got = search.search_ranked(spark.createDataFrame(masks, "request_id long, mask long, k int"), ranked)
    rows = sorted(catalog.collect(), key=lambda c: (-c.rating, c.title, c.year, c.id))
    want = [(m, rank, c.id) for m, _, k in masks for rank, c in enumerate(
        sorted((c for c in rows if c.tag_mask & m), key=lambda c: -(c.tag_mask & m).bit_count())[:k], 1)]
    assert sorted((r["request_id"], r["rank"], r["id"]) for r in got.collect()) == sorted(want)
