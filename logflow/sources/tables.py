"""Batch and streaming readers for the Parquet tables of a folder.

A folder holds one ``<name>.parquet`` per table.  Readers apply the fixed
schema from :mod:`logflow.sources.schemas`, so Parquet scans prune columns and
push filters down, and streaming reads need no inference.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logflow.sources.schemas import SCHEMAS


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` as a batch DataFrame."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder on its own (or the default) Hadoop file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(files.exists(target) and files.getFileStatus(target).isDirectory())


def stream_table(
    spark: SparkSession,
    folder: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read table ``name`` from ``folder`` as a file stream with its fixed schema.

    The stream source watches ``folder`` and admits only files named like the
    table (a single ``<name>.parquet`` file, or a ``<name>.parquet`` directory of
    part files), so new files dropped next to it are read in later batches.
    """
    path = table_path(folder, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_folder(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)
