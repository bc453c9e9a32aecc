"""Sources and sinks: SQL over views, exports, catalog tables, settings, command line."""

from __future__ import annotations

import pytest

from plateflow.plans import dashboard
from plateflow.sources import catalog, files, jdbc
from plateflow.sources.tables import read_source, stream_source


def test_sql_over_views_equals_dataframe_job(spark, sf_small):
    via_sql = dashboard.run_sql(spark, sf_small, dashboard.DAILY_ORDER_METRICS_SQL).collect()
    assert via_sql == dashboard.daily_order_metrics(spark, sf_small).collect()


def test_sql_leaves_the_callers_views_alone(spark, sf_small):
    spark.range(3).createOrReplaceTempView("orders")
    try:
        counted = dashboard.dashboard_sql(spark, sf_small, "SELECT COUNT(*) AS n FROM orders").first().n
        assert counted == read_source(spark, sf_small, "food_orders").count()
        assert spark.table("orders").count() == 3
    finally:
        spark.catalog.dropTempView("orders")


@pytest.mark.parametrize("fmt", ["parquet", "json", "orc"])
def test_export_table_any_format(spark, sf_small, tmp_path, fmt):
    orders = read_source(spark, sf_small, "food_orders")
    target = str(tmp_path / fmt)
    files.export_table(orders, target, fmt, partition_by=["status"])
    files.export_table(orders, target, fmt, partition_by=["status"])  # replaces, no second copy
    back = spark.read.format(fmt).schema(orders.schema).load(target).select(*orders.columns)
    assert back.count() == orders.count()
    if fmt != "json":
        assert back.exceptAll(orders).isEmpty() and orders.exceptAll(back).isEmpty()


def test_parquet_export_keeps_null_partition(spark, odd_dir, tmp_path):
    orders = read_source(spark, odd_dir, "food_orders")
    back = files.export_parquet(orders, str(tmp_path / "out"), ["date"])
    assert back.schema == orders.schema
    assert back.where("date is null").count() == orders.where("date is null").count() > 0


def test_catalog_replace_twice(spark, sf_small):
    snaps = read_source(spark, sf_small, "restaurant_snapshots")
    catalog.replace_table(snaps, "snapshots_test")
    catalog.replace_table(snaps, "snapshots_test")
    assert catalog.read_table(spark, "snapshots_test").count() == snaps.count()


def test_stream_source_reads_single_file_table(spark, sf_small, tmp_path):
    stream = stream_source(spark, sf_small, "drivers")
    assert stream.isStreaming
    q = stream.writeStream.format("parquet").option("path", str(tmp_path / "o")) \
        .option("checkpointLocation", str(tmp_path / "c")).trigger(availableNow=True).start()
    q.awaitTermination()
    assert spark.read.parquet(str(tmp_path / "o")).count() == \
        read_source(spark, sf_small, "drivers").count()


def test_jdbc_settings_come_from_configuration(spark):
    with pytest.raises(ValueError, match="url"):
        jdbc.settings_from_conf(spark, prefix="spark.plateflow.test.jdbc.")
    # connection settings made up for the test; nothing connects to them
    spark.conf.set("spark.plateflow.test.jdbc.url", "jdbc:postgresql://db.example/analytics")
    spark.conf.set("spark.plateflow.test.jdbc.user", "reader")
    assert jdbc.settings_from_conf(spark, prefix="spark.plateflow.test.jdbc.") == {
        "url": "jdbc:postgresql://db.example/analytics", "user": "reader"}


def test_model_rmse_via_evaluator(spark, sf_small):
    from plateflow.plans import delivery_time as dtm
    training, test = dtm.split(read_source(spark, sf_small, "deliveries"))
    model = dtm.train(training)
    report = dtm.evaluate(model, training, test).collect()[0]
    assert dtm.rmse(model, test) == pytest.approx(report.rmse, rel=1e-9)


def test_command_line_lists_jobs(capsys):
    from plateflow.__main__ import available_jobs, main
    jobs = available_jobs()
    assert "dashboard.daily_order_metrics" in jobs and "streams.order_stream_ingest" in jobs
    main(["--list"])
    assert "dispatch.nearest_driver" in capsys.readouterr().out


def test_one_city_reads_only_its_folder(spark, sf_small, tmp_path):
    from plateflow.sources.feed import read_responses, restaurant_feed_rows
    landed = str(tmp_path / "responses")
    read_source(spark, sf_small, "restaurant_responses").write.partitionBy("city_id").parquet(landed)
    city = read_source(spark, sf_small, "restaurant_responses").first().city_id
    one = read_responses(spark, landed, city)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(city_id" in plan
    rows = restaurant_feed_rows(one).collect()
    assert rows and {r.city_id for r in rows} == {city}
    assert len(rows) == read_source(spark, sf_small, "restaurant_responses") \
        .where(f"city_id = {city}").count()


def test_folder_wins_over_catalog_table_of_same_name(spark, sf_small, sf_mid):
    from plateflow.sources.tables import read_by_name
    read_source(spark, sf_mid, "food_orders").createOrReplaceTempView("food_orders")
    try:
        assert read_by_name(spark, "food_orders", sf_small).count() == \
            read_source(spark, sf_small, "food_orders").count()
        assert read_by_name(spark, "food_orders").count() == \
            read_source(spark, sf_mid, "food_orders").count()
    finally:
        spark.catalog.dropTempView("food_orders")
