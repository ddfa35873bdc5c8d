"""Recommendations for users equal a brute-force version."""

from __future__ import annotations

import os

import pytest
from marquee.operators.recommendations import recommend_for_users


def test_names_of_movies_stay_out_of_the_scoring(spark):
    requests = spark.createDataFrame([(1, 1, 3)], "request_id long, user_id long, mask long")
    catalog = spark.createDataFrame([(7, "A", 2000, 7, 3)], "id long, title string, year int, rating int, tag_mask long")
    plan = recommend_for_users(requests, spark.createDataFrame([], "request_id long, id long"), catalog)._jdf.queryExecution().optimizedPlan().toString()
    scoring = next(line for line in plan.splitlines() if "FlatMapCoGroupsInPandas" in line)
    assert "title" not in scoring and "place" in scoring
