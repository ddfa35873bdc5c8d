"""Streaming jobs: stopped and restarted over a growing log, they end where the batch jobs do."""

from __future__ import annotations

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from marquee.operators import scoring, search
from marquee.streaming import catalog_stream, request_streams
from marquee.streaming.sources import log_stream, run_available
from marquee.tables import read_table


def split_log(src: str, dst: str, order_col: str, parts: int) -> list[str]:
    """Cut a table into ``parts`` files in ``order_col`` order, as a log writer would leave them."""
    table = pq.read_table(src).sort_by(order_col)
    step = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dst, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


def staged_log(scratch, folder, name, order_col, parts=4):
    root = tempfile.mkdtemp(dir=scratch)
    staging, log = os.path.join(root, "staging"), os.path.join(root, "log")
    os.makedirs(staging)
    os.makedirs(log)
    files = split_log(os.path.join(folder, f"{name}.parquet"), staging, order_col, parts)
    return root, log, files


def arrive(files, log, upto):
    for f in files[:upto]:
        target = os.path.join(log, os.path.basename(f))
        if not os.path.exists(target):
            shutil.copy(f, target)


def test_demand_stream_counts_late_rows_in_their_hour(spark, odd, scratch):
    root, log, files = staged_log(scratch, odd, "search_requests", "received_at")
    out, cp = f"{root}/demand", f"{root}/cp"
    arrive(files, log, 1)
    run_available(request_streams.tag_demand_stream(log_stream(spark, log, "search_requests"), out, cp))
    arrive(files, log, len(files))
    shutil.copy(files[1], os.path.join(log, "late-copy.parquet"))
    run_available(request_streams.tag_demand_stream(log_stream(spark, log, "search_requests"), out, cp))
    got = request_streams.read_latest(spark, out)
    tagged = search.request_tags(read_table(spark, odd, "search_requests"))
    want = tagged.select(F.date_trunc("hour", "requested_at").alias("window_start"), F.explode("tags").alias("tag")) \
        .groupBy("window_start", "tag").count()
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def part_files(spark, scratch, source, name, parts=5):
    """The tables of ``source``, with ``name`` as a folder of several small files."""
    folder = tempfile.mkdtemp(dir=scratch)
    for table in os.listdir(source):
        if table != f"{name}.parquet":
            os.symlink(os.path.join(source, table), os.path.join(folder, table))
    spark.read.parquet(os.path.join(source, f"{name}.parquet")).repartition(parts).write.parquet(f"{folder}/{name}.parquet")
    return folder


def batches(path):
    return [name for name in os.listdir(path) if name.startswith("batch")]


def test_demand_of_small_files_is_counted_in_one_batch(spark, odd, scratch):
    folder = part_files(spark, scratch, odd, "search_requests")
    run = f"{folder}/run"
    request_streams.stream_request_tag_demand(spark, folder, run)
    assert batches(f"{run}/demand") == ["batch_id=0"]


def test_requests_in_small_files_are_answered_in_one_batch(spark, odd, scratch):
    folder = part_files(spark, scratch, odd, "search_requests")
    run = f"{folder}/run"
    got = request_streams.stream_search_requests(spark, folder, run)
    assert batches(f"{run}/hits") == ["batch_id=0"]
    want = search.search_by_tags_batch(search.request_masks(read_table(spark, odd, "search_requests")), read_table(spark, odd, "movie_catalog"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_replies_in_small_files_are_loaded_in_one_batch(spark, odd, scratch):
    folder = part_files(spark, scratch, odd, "tag_replies")
    run = f"{folder}/run"
    catalog_stream.stream_load_catalog(spark, folder, run)
    assert sorted(batches(f"{run}/catalog")) == ["batch=-1", "batch=0"]


def test_catalog_stream_inserts_each_key_once(spark, odd, scratch):
    root, log, files = staged_log(scratch, odd, "tag_replies", "replied_at")
    scored = scoring.score_titles(read_table(spark, odd, "title_basics"), read_table(spark, odd, "title_ratings"))
    catalog = read_table(spark, odd, "movie_catalog")
    path = f"{root}/catalog"
    catalog_stream.seed_partitioned_catalog(catalog, path)
    for upto in (2, len(files)):
        arrive(files, log, upto)
        run_available(catalog_stream.catalog_load_stream(
            spark, log_stream(spark, log, "tag_replies"), scored, path, f"{root}/rejects", f"{root}/cp"))
    got = catalog_stream.read_partitioned_catalog(spark, path).collect()
    keys = [(r.title, r.year) for r in got]
    assert len(keys) == len(set(keys))
    assert len({r.id for r in got}) == len(got)
    before = {r.id: tuple(r) for r in catalog.collect()}
    after = {r.id: tuple(r) for r in got}
    assert all(after[i] == row for i, row in before.items())
    # The earliest successful repair reply per key decides the new row.
    replies = pq.read_table(os.path.join(odd, "tag_replies.parquet")).to_pylist()
    s = {r.tconst: r for r in scored.collect()}
    from tests.test_catalog import py_round
    from tests.test_tags import py_repair
    from marquee.functions.vocab import mask_of
    first = {}
    for r in sorted(replies, key=lambda r: (r["replied_at"], r["tconst"])):
        if r["pass"] != 2 or r["error"] is not None or r["tconst"] not in s:
            continue
        t = s[r["tconst"]]
        rating = py_round(t.weightedRating)
        if t.startYear is None or rating >= 10:
            continue
        first.setdefault((t.primaryTitle, t.startYear), (float(rating), mask_of(py_repair(r["reply"]))))
    existing = {(r[1], r[2]) for r in before.values()}
    want_new = {k: v for k, v in first.items() if k not in existing}
    got_new = {(r.title, r.year): (float(r.rating), r.tag_mask) for r in got if r.id not in before}
    assert got_new == want_new


def test_utc_hour_ignores_the_session_zone(spark):
    df = spark.createDataFrame([("2026-06-01 10:59:59.999999",), ("2026-06-01 11:00:00",)], "t string") \
        .select(F.to_timestamp("t").alias("t"))
    utc = [r[0] for r in df.select(request_streams.utc_hour(F.col("t"))).collect()]
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
    try:
        shifted = [r[0] for r in df.select(
            F.date_format(request_streams.utc_hour(F.col("t")), "yyyy-MM-dd HH:mm:ss", ).alias("h")).collect()]
        local = [r[0] for r in df.select(F.unix_seconds(request_streams.utc_hour(F.col("t")))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert [int(u.timestamp()) for u in utc] == local
    assert all(x % 3600 == 0 for x in local)
    assert shifted[0] != shifted[1]
