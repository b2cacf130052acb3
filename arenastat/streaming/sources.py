"""File streams over landing tables.

A table is ``<folder>/<name>.parquet``: either one Parquet file or a
folder of Parquet files that grows as batches land.  Both are read as a
file-source stream with the table's own schema; a folder is streamed file
by file, a single file through a glob filter on its parent folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from arenastat.sources.files import exists, path_is_file

from arenastat.sources.tables import table_path


def table_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema).format("parquet")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if exists(spark, path) and not path_is_file(spark, path):
        return reader.load(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").load(folder)


def static_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """What a stream has appended to the table at ``path``; no rows if it
    hasn't written yet."""
    return spark.read.schema(schema).parquet(path) if exists(spark, path) else spark.createDataFrame([], schema)
