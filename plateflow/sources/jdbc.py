"""Relational tables over JDBC, read in parallel slices of a numeric column.

Connection settings come from Spark configuration under a prefix (default
``spark.plateflow.jdbc.``: ``url``, ``user``, ``password``, ``driver``), so no credential
is written in code.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def settings_from_conf(spark: SparkSession, prefix: str = "spark.plateflow.jdbc.") -> dict[str, str]:
    conf = spark.sparkContext.getConf()
    keys = ("url", "user", "password", "driver")
    found = {k: conf.get(prefix + k, None) or spark.conf.get(prefix + k, None) for k in keys}
    if not found["url"]:
        raise ValueError(f"{prefix}url is not set")
    return {k: v for k, v in found.items() if v}


def read_table(spark: SparkSession, table: str, settings: dict[str, str] | None = None,
               partition_column: str | None = None, lower_bound=None, upper_bound=None,
               num_partitions: int | None = None, **options: str) -> DataFrame:
    """Read ``table``; with a partition column and bounds, in ``num_partitions`` parallel queries.

    Spark splits ``[lower_bound, upper_bound)`` into slices, one query each; the first
    slice also takes rows below the range and those whose column is null, the last those
    above, so no row is lost.
    """
    settings = settings or settings_from_conf(spark)
    reader = spark.read.format("jdbc").option("dbtable", table)
    for k, v in {**settings, **options}.items():
        reader = reader.option(k, v)
    if partition_column:
        reader = (reader.option("partitionColumn", partition_column)
                  .option("lowerBound", str(lower_bound)).option("upperBound", str(upper_bound))
                  .option("numPartitions", str(num_partitions or 8)))
    return reader.load()


def write_table(df: DataFrame, table: str, settings: dict[str, str] | None = None,
                mode: str = "append", **options: str) -> None:
    """Write ``df`` to ``table`` with the given save mode (append by default)."""
    settings = settings or settings_from_conf(df.sparkSession)
    writer = df.write.format("jdbc").option("dbtable", table).mode(mode)
    for k, v in {**settings, **options}.items():
        writer = writer.option(k, v)
    writer.save()
