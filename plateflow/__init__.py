"""plateflow: food-delivery analytics as Spark DataFrame, SQL, MLlib and Structured Streaming jobs.

Layout:

* ``sources``   -- reading and writing tables: Parquet folders, the session catalog, JDBC,
                   Kafka topics and the landed restaurant search responses.
* ``functions`` -- column-level building blocks: order-event JSON codec, Avro encoding,
                   Fernet tokens, geodesic distance.
* ``operators`` -- DataFrame-to-DataFrame transforms: dashboard metrics, data quality,
                   slowly changing dimensions, nearest-driver matching, utilisation.
* ``plans``     -- end-to-end jobs that read the source tables from a folder and compose
                   the operators; each takes ``(spark, source_dir)``.
* ``streaming`` -- the same logic run incrementally with checkpoints and restartable sinks.
"""

__version__ = "0.1.0"


def _ship_code_with_tasks() -> None:
    """Pickle plateflow's functions by value when Spark sends Python UDFs to executors.

    Executors then need no installed copy of the package; its pandas UDFs travel with the
    tasks that use them.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_code_with_tasks()
