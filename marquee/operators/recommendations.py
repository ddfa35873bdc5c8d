"""Movies for known users: what fits all their past requests and no search has shown them."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marquee.functions.vocab import VOCABULARY
from marquee.operators.blocks import row_chunks, score_all
from marquee.operators.search import rank_catalog

RECOMMENDED = 5
_BITS = np.arange(len(VOCABULARY) - 1, -1, -1)
_FOUND = "user_id long, place long, score long"

#: Users and movies that meet in one task.
BLOCK_ROWS = 16_384
SHARD_ROWS = 131_072


def tag_weights(requests: DataFrame) -> DataFrame:
    """Per user, how many of the requests (user_id, mask) ask for each vocabulary tag, in vocabulary order."""
    asked = [F.sum(F.shiftright("mask", int(bit)).bitwiseAND(F.lit(1).cast("long"))) for bit in _BITS]
    return requests.groupBy("user_id").agg(F.array(*asked).alias("weights"))


def _tagged(catalog: pd.DataFrame) -> dict:
    """Places in rising order, which is how equal scores rank, and a row of tags for each."""
    catalog = catalog.sort_values("place")
    tags = np.empty((len(catalog), len(_BITS)), np.float32)
    for column, bit in enumerate(_BITS):
        tags[:, column] = catalog["tag_mask"].to_numpy(np.int64) >> bit & 1
    return {"place": catalog["place"].to_numpy(np.int64), "tags": tags}


def _best(users: pd.DataFrame, catalog: dict) -> pd.DataFrame:
    """Each user's ``wanted`` best movies with a score above 0."""
    places, tags = catalog["place"], catalog["tags"]
    weights = np.array(users["weights"].tolist(), float).reshape(-1, len(_BITS))
    if weights.sum(axis=1).max(initial=0) < 2 ** 24:
        # Single precision holds these sums of counts exactly, as double precision does all others.
        weights = weights.astype(np.float32)
    wanted = users["wanted"].to_numpy()
    who, which, scores = [], [], []
    for part in row_chunks(len(users), len(places)):
        for row, score in enumerate(weights[part] @ tags.T, part.start):
            top = np.flatnonzero(score > 0)
            if len(top) > wanted[row]:
                least = np.partition(score, -wanted[row])[-wanted[row]]
                top = top[score[top] >= least]
            top = top[np.argsort(-score[top], kind="stable")][:wanted[row]]
            who.append(np.full(len(top), row))
            which.append(top)
            scores.append(score[top])
    who, which, scores = (np.concatenate(x).astype(np.int64) if x else np.empty(0, np.int64) for x in (who, which, scores))
    return pd.DataFrame({"user_id": users["user_id"].to_numpy()[who], "place": places[which], "score": scores})


def recommend_for_users(requests: DataFrame, hits: DataFrame, catalog: DataFrame, count: int = RECOMMENDED) -> DataFrame:
    """The ``count`` catalog movies that best fit all of a user's requests, without those already found.

    ``requests`` holds request_id, user_id and mask, one row per request;
    ``hits`` the request_id and id of every movie that a search has shown. A
    movie scores, for each of its tags, the number of the user's requests that
    ask for it; equal scores go by rating, title, year and id. Users without a
    fitting new movie have no rows.
    """
    users = requests.where(F.col("user_id").isNotNull())
    seen = hits.select("request_id", "id").join(users.select("request_id", "user_id"), "request_id").select("user_id", "id").distinct()
    # Shown movies are taken out afterwards, so as many more are looked for.
    shown = seen.groupBy("user_id").agg(F.count(F.lit(1)).alias("shown"))
    wanted = (F.coalesce("shown", F.lit(0)) + count).cast("long").alias("wanted")
    profiles = tag_weights(users).join(shown, "user_id", "left").select("user_id", "weights", wanted)
    # Users meet only places and tags of the movies; names are added to the few that remain.
    ranked = rank_catalog(catalog)
    found = score_all(profiles, "user_id", ranked.select("place", "tag_mask"), "place", _tagged, _best, _FOUND, BLOCK_ROWS, SHARD_ROWS) \
        .join(seen.join(ranked.select("id", "place"), "id").select("user_id", "place"), ["user_id", "place"], "left_anti")
    order = Window.partitionBy("user_id").orderBy(F.desc("score"), "place")
    best = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.join(best, "place").select("user_id", "rank", "id", "title", "year", "rating", "score")
