"""Session catalog tables: replace by name, append by name, read back by name.

With an in-memory catalog, a new session forgets its tables while their folders stay in
the warehouse, and Spark refuses to create a managed table over such a folder. Replacing
then puts the new table in a fresh folder below the work folder (nothing is deleted), and
appending registers the existing folder again so a log keeps its history.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from plateflow.session import new_run_dir


def qualified(spark: SparkSession, name: str) -> str:
    """``catalog.database.table`` for a bare table name, so temporary views cannot shadow it."""
    if "." in name:
        return name
    return f"{spark.catalog.currentCatalog()}.{spark.catalog.currentDatabase()}.{name}"


def _location_taken(error: Exception) -> bool:
    return "LOCATION_ALREADY_EXISTS" in str(error)


def _warehouse_location(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{name.split('.')[-1]}"


def replace_table(df: DataFrame, name: str, fmt: str = "parquet",
                  partition_by: list[str] | None = None) -> None:
    """Write ``df`` as catalog table ``name``, replacing any table of that name.

    ``fmt`` may be ``delta`` where the Delta Lake package is installed.
    """
    name = qualified(df.sparkSession, name)
    writer = df.write.format(fmt).mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    try:
        writer.saveAsTable(name)
    except PySparkException as error:
        if not _location_taken(error):
            raise
        writer.option("path", new_run_dir(df.sparkSession, name.split(".")[-1])).saveAsTable(name)


def append_table(df: DataFrame, name: str, fmt: str = "parquet") -> None:
    """Append ``df`` to catalog table ``name``, creating it when absent."""
    spark = df.sparkSession
    name = qualified(spark, name)
    try:
        df.write.format(fmt).mode("append").saveAsTable(name)
    except PySparkException as error:
        if not _location_taken(error):
            raise
        spark.catalog.createTable(name, path=_warehouse_location(spark, name), source=fmt)
        df.write.format(fmt).mode("append").saveAsTable(name)


def read_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.table(qualified(spark, name))
