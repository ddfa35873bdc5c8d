"""Tables that a job writes between its steps, in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame

from marquee.workspace import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under a new shared folder and read it back.

    Later steps start from the files, so a lost executor costs no earlier work
    and nothing above them is computed twice.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
