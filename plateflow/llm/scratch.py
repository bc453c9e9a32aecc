"""Intermediate tables of one run, written to the shared work folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from plateflow.session import new_run_dir


def saved(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` as Parquet to a new folder below ``spark.checkpoint.dir`` and read it back.

    This cuts the lineage: later steps read finished files, so a lost executor costs a task
    and not the whole history, and two uses of the result see the same rows.

    What was shuffled for the table is of no more use then. Spark deletes such files when the driver's
    garbage collector finds them unused, so it is asked to look; a job of many steps would fill the disks.
    """
    spark = frame.sparkSession
    path = new_run_dir(spark, name)
    frame.write.parquet(path)
    spark.sparkContext._jvm.System.gc()
    return spark.read.schema(frame.schema).parquet(path)
