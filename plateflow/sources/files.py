"""Parquet folders on any Hadoop file system (local, HDFS, ``s3a://``, ``abfss://``...).

Credentials come from Spark or Hadoop configuration (for example
``spark.hadoop.fs.s3a.aws.credentials.provider``), never from code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plateflow.session import new_run_dir


def _spread_by(df: DataFrame, partition_by: list[str]) -> DataFrame:
    """Range-partition by the layout columns, ties broken by a per-row id.

    The id is fixed by the input split and row position, so a retried task of a scan
    reproduces it.
    """
    row_id = F.monotonically_increasing_id()
    return df.repartitionByRange(*[F.col(c) for c in partition_by], row_id)


def write_parquet(df: DataFrame, uri: str, partition_by: list[str] | None = None,
                  mode: str = "overwrite") -> None:
    """Write ``df`` to ``uri``; by default replacing what the folder held.

    With ``partition_by`` the rows are laid out in ``column=value`` sub-folders, so readers
    filtering on those columns only list and scan the matching folders. Rows are first
    range-partitioned by those columns plus a row id: each task then writes files for a
    few neighbouring values only (not one file per value per task), and a value holding a
    large share of the rows, even as identical copies, is spread over several tasks.
    """
    if partition_by:
        df = _spread_by(df, partition_by)
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(uri)


def read_parquet(spark: SparkSession, uri: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet folder; with ``schema`` the columns come back in that order and type."""
    if schema is None:
        return spark.read.parquet(uri)
    return spark.read.schema(schema).parquet(uri).select(*schema.names)


def written_table(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table of its own in a new folder below the session's work folder.

    For intermediate results used more than once: every use reads the same finished files, a lost
    executor costs a task and not the steps before it, and Spark knows the table's size.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_parquet(df: DataFrame, uri: str, partition_by: list[str] | None = None) -> DataFrame:
    """Replace the Parquet folder at ``uri`` with ``df`` and return the folder read back."""
    write_parquet(df, uri, partition_by)
    return read_parquet(df.sparkSession, uri, df.schema)


def export_table(df: DataFrame, uri: str, fmt: str = "parquet",
                 partition_by: list[str] | None = None, mode: str = "overwrite") -> None:
    """Export ``df`` in any Spark format (parquet, orc, json, csv, delta...) to any URI,
    such as ``abfss://container@account.dfs.core.windows.net/path`` or ``s3a://bucket/path``."""
    if partition_by:
        df = _spread_by(df, partition_by)
    writer = df.write.format(fmt).mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(uri)
