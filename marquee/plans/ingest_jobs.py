"""Ingest: turn gzipped tab-separated title dumps into narrow CSV tables.

A manifest lists, per dataset, the dump to read, its declared schema and the
columns to keep. Each dump is read in place (no extracted copy), projected in
manifest order and written as a CSV folder with a header, replacing earlier
output. A missing dump is reported with a null row count and the other
entries still run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from marquee.sources import delimited, sinks
from marquee.tables import (BASIC_TITLES_COLUMNS, CREW_COLUMNS, DIRECTORS_COLUMNS, RATINGS_COLUMNS,
                            TITLE_BASICS, TITLE_CREW, TITLE_PRINCIPALS, TITLE_RATINGS)


@dataclass(frozen=True)
class ManifestEntry:
    dataset: str
    dump: str
    schema: T.StructType
    columns: tuple[str, ...]


def title_manifest(dump_dir: str) -> list[ManifestEntry]:
    """The four title dumps of a folder and the narrow tables made from them."""
    d = dump_dir.rstrip("/")
    return [
        ManifestEntry("basic_titles", f"{d}/title.basics.tsv.gz", TITLE_BASICS, tuple(BASIC_TITLES_COLUMNS)),
        ManifestEntry("ratings", f"{d}/title.ratings.tsv.gz", TITLE_RATINGS, tuple(RATINGS_COLUMNS)),
        ManifestEntry("crew", f"{d}/title.principals.tsv.gz", TITLE_PRINCIPALS, tuple(CREW_COLUMNS)),
        ManifestEntry("directors", f"{d}/title.crew.tsv.gz", TITLE_CREW, tuple(DIRECTORS_COLUMNS)),
    ]


def ingest(spark: SparkSession, manifest: list[ManifestEntry], out_dir: str) -> DataFrame:
    """Run every manifest entry; returns ``dataset, row_count, column_list`` per entry.

    ``row_count`` counts the rows read back from the written CSV.
    """
    out = out_dir.rstrip("/")
    report = []
    for entry in manifest:
        try:
            dump = delimited.read_gzip(spark, entry.dump, entry.schema)
            if not dump.inputFiles():
                raise FileNotFoundError(entry.dump)
        except (AnalysisException, FileNotFoundError):
            report.append((entry.dataset, None, ",".join(entry.columns)))
            continue
        target = f"{out}/{entry.dataset}"
        # One task decompresses a gzip file; spread the narrow rows before the write.
        narrow = dump.select(*entry.columns).repartition(spark.sparkContext.defaultParallelism)
        # A rerun replaces each dataset's output folder.
        sinks.write_csv(narrow, target, mode="overwrite")
        written = sinks.read_csv(spark, target, narrow.schema).count()
        report.append((entry.dataset, written, ",".join(entry.columns)))
    return spark.createDataFrame(report, "dataset string, row_count bigint, column_list string")
