"""Reading the source tables by name from a folder, the session catalog, or as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plateflow.schemas import SOURCE_TABLES
from plateflow.sources.paths import is_file


def table_path(source_dir: str, name: str) -> str:
    """Where table ``name`` lives below ``source_dir`` (one Parquet file or folder per table)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read one source table from its Parquet location."""
    return spark.read.parquet(table_path(source_dir, name))


def read_by_name(spark: SparkSession, name: str, source_dir: str | None = None) -> DataFrame:
    """Read table ``name`` from ``source_dir`` when a folder is given, else from the catalog.

    An explicit folder wins, so a catalog table of the same name from another dataset can
    never be read by mistake.
    """
    if source_dir is None:
        return spark.table(name)
    return read_source(spark, source_dir, name)


def read_sources(spark: SparkSession, source_dir: str,
                 names: tuple[str, ...] = SOURCE_TABLES) -> dict[str, DataFrame]:
    return {name: read_source(spark, source_dir, name) for name in names}


def stream_source(spark: SparkSession, source_dir: str, name: str,
                  max_files_per_trigger: int | None = None, schema=None) -> DataFrame:
    """Read a landed table as a file stream: every new Parquet file becomes new input.

    A stream needs its schema up front: pass ``schema`` (required while the landing folder
    is still empty), or it is taken from the files already there. A table landed as a
    folder is watched as a whole; a table that is a single file is watched through its
    parent folder, restricted to that file name.
    """
    path = table_path(source_dir, name)
    reader = spark.readStream.schema(schema or spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_file(spark, path):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(source_dir)
    return reader.parquet(path)
