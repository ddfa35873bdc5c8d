"""Readers for delimited dumps, CSV tables and JSON Lines.

Dumps (``.tsv``, ``.tsv.gz``) are tab-separated with a header, ``\\N`` for
null and no quoting, so a stray double quote in a title stays text; an empty
field also reads as null. CSV tables use double-quote quoting with doubled
inner quotes: an empty field is null and a quoted empty field ``""`` is an
empty string. Leading and trailing spaces are kept in both.

A gzip file cannot be split, so it is read by one task; callers that do
heavy work on it should repartition afterwards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DUMP_OPTIONS = {"sep": "\t", "header": "true", "nullValue": "\\N", "quote": "",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                "mode": "FAILFAST"}
# In CSV an unquoted empty field is null and a quoted one ("") is an empty string. With an empty null
# marker Spark reads both as null, so quoted empties are read as this private-use marker and mapped back.
EMPTY_MARK = "\ue000\ue001"

CSV_OPTIONS = {"sep": ",", "header": "true", "quote": '"', "escape": '"', "nullValue": "",
               "emptyValue": EMPTY_MARK, "ignoreLeadingWhiteSpace": "false",
               "ignoreTrailingWhiteSpace": "false", "mode": "FAILFAST"}

DATA_SUFFIXES = (".csv", ".tsv")


def restore_empty(df: DataFrame) -> DataFrame:
    """Turn the empty-string marker of CSV reads back into empty strings."""
    cols = [F.when(F.col(f.name) == F.lit(EMPTY_MARK), F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema.fields]
    return df.select(*cols)


def _is_csv(opts: dict[str, str]) -> bool:
    return opts.get("sep") == ","


def delimiter_options(path: str) -> dict[str, str]:
    """Reader options chosen by the name: ``.tsv`` (optionally gzipped) is a dump, else CSV."""
    name = path.rstrip("/").lower()
    for codec in (".gz", ".bz2", ".zst", ".deflate"):
        if name.endswith(codec):
            name = name[: -len(codec)]
    return dict(DUMP_OPTIONS if name.endswith(".tsv") else CSV_OPTIONS)


def read_delimited(spark: SparkSession, path: str, schema: T.StructType | None = None,
                   **options) -> DataFrame:
    """Read a delimited file or glob with a header; tab for ``.tsv``, comma otherwise."""
    opts = delimiter_options(path)
    opts.update({k: str(v) for k, v in options.items()})
    reader = spark.read.options(**opts)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "false")
    df = reader.csv(path)
    return restore_empty(df) if _is_csv(opts) else df


def read_gzip(spark: SparkSession, path: str, schema: T.StructType | None = None,
              partitions: int | None = None) -> DataFrame:
    """Read a gzipped dump in place (no extracted copy), delimiter from the inner extension.

    The single decompressing task is followed by a round-robin repartition
    when ``partitions`` is given, so downstream stages run in parallel.
    """
    df = read_delimited(spark, path, schema)
    return df.repartition(partitions) if partitions else df


def read_directory(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """Union of every ``.csv`` and ``.tsv`` file at any depth under ``folder``.

    Other files are ignored; each kind is read with its own delimiter. Raises
    ``FileNotFoundError`` when the folder holds no data file.
    """
    parts = []
    for suffix in DATA_SUFFIXES:
        opts = delimiter_options("x" + suffix)
        df = (spark.read.options(**opts)
              .option("recursiveFileLookup", "true")
              .option("pathGlobFilter", "*" + suffix)
              .schema(schema).csv(folder))
        if df.inputFiles():
            parts.append(restore_empty(df) if _is_csv(opts) else df)
    if not parts:
        raise FileNotFoundError(f"no .csv or .tsv file under {folder}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV with a header and infer column types from the data (one extra pass)."""
    return restore_empty(spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path))


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read JSON Lines with a declared schema; ISO-8601 timestamps with offsets parse."""
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)
