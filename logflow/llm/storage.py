"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names."""

from __future__ import annotations

from pyspark.sql import DataFrame

from logflow.session import run_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to shared storage and return it read back.

    Cuts the lineage: later steps read the files, whichever executors are lost.
    """
    path = run_folder(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
