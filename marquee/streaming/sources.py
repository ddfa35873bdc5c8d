"""Streaming sources over a folder of Parquet tables, and a helper to run a stream to its end."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marquee.tables import SCHEMAS, table_path
from marquee.workspace import hadoop_status


#: Bytes of files that one micro-batch takes. Each batch has a cost of its own, so many small files go together.
BATCH_BYTES = 256 * 2 ** 20


def table_stream(spark: SparkSession, folder: str, name: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Stream the files of the table ``<name>.parquet``: its part files, oldest first, or the one file that it is."""
    stream = spark.readStream.schema(SCHEMAS[name]).option("maxBytesPerTrigger", batch_bytes)
    path = table_path(folder, name)
    status = hadoop_status(spark, path)
    if status is not None and status.isDirectory():
        return stream.parquet(path)
    # Spark streams folders only, so a single file is picked out of its folder by name.
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def log_stream(spark: SparkSession, log_dir: str, name: str, files_per_batch: int = 1) -> DataFrame:
    """Stream every Parquet file of a log folder, oldest first."""
    return (spark.readStream.schema(SCHEMAS[name])
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(log_dir))


def run_available(query: StreamingQuery) -> None:
    """Wait for a trigger-available-now query to finish and surface its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
