"""Restaurant dimension jobs: change detection, type 2 history, current-values upsert,
loading straight from the landed search responses, and as-of labelling of orders.

The loaders merge snapshots oldest first and write every merged dimension to its own folder
``<target>/as_of=<date>``; the folder of the last finished merge is the dimension. A rerun
finds the finished folders and resumes with the first snapshot not yet merged, and input
is never overwritten while it is read.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateflow.functions.timeutil import timestamp_lit, utc_day
from plateflow.operators import dimensions as dims
from plateflow.sources.feed import restaurant_feed_rows
from plateflow.sources.paths import is_committed, list_subfolders
from plateflow.sources.tables import read_source
from plateflow.session import new_run_dir

RESTAURANT_DIMENSION_CHANGES_SQL = """
WITH snap AS (SELECT DISTINCT restaurant_id, name, cuisine, snapshot_date FROM restaurant_snapshots),
seq AS (
  SELECT *, LAG(snapshot_date) OVER w AS prev_date, LAG(name) OVER w AS prev_name,
         LAG(cuisine) OVER w AS prev_cuisine
  FROM snap WINDOW w AS (PARTITION BY restaurant_id ORDER BY snapshot_date))
SELECT snapshot_date, restaurant_id,
       CASE WHEN prev_date IS NULL THEN 'new' ELSE 'changed' END AS change, name, cuisine
FROM seq
WHERE prev_date IS NULL OR name IS DISTINCT FROM prev_name OR cuisine IS DISTINCT FROM prev_cuisine
"""

RESTAURANT_DIMENSION_SCD2_SQL = """
WITH snap AS (SELECT DISTINCT restaurant_id, name, cuisine, snapshot_date FROM restaurant_snapshots),
seq AS (
  SELECT *, LAG(snapshot_date) OVER w AS prev_date, LAG(name) OVER w AS prev_name,
         LAG(cuisine) OVER w AS prev_cuisine
  FROM snap WINDOW w AS (PARTITION BY restaurant_id ORDER BY snapshot_date)),
changes AS (
  SELECT restaurant_id, name, cuisine, CAST(snapshot_date AS TIMESTAMP) AS effective_date FROM seq
  WHERE prev_date IS NULL OR name IS DISTINCT FROM prev_name OR cuisine IS DISTINCT FROM prev_cuisine)
SELECT restaurant_id, name, cuisine,
       LEAD(effective_date) OVER (PARTITION BY restaurant_id ORDER BY effective_date) IS NULL AS is_current,
       effective_date,
       LEAD(effective_date) OVER (PARTITION BY restaurant_id ORDER BY effective_date) AS end_date
FROM changes
"""

RESTAURANT_DIMENSION_UPSERT_SQL = f"""
SELECT * FROM ({RESTAURANT_DIMENSION_SCD2_SQL}) AS versions WHERE is_current
"""

ORDER_RESTAURANT_AS_OF_SQL = f"""
SELECT o.order_id, o.restaurant_id, o.order_ts, v.name, v.cuisine
FROM food_orders AS o
LEFT JOIN ({RESTAURANT_DIMENSION_SCD2_SQL}) AS v
  ON o.restaurant_id = v.restaurant_id AND timezone('UTC', v.effective_date) <= o.order_ts
 AND (v.end_date IS NULL OR o.order_ts < timezone('UTC', v.end_date))
"""

RESTAURANT_DIMENSION_FROM_FEED_SQL = r"""
WITH parsed AS (
  SELECT fetched_at,
         CASE WHEN regexp_matches(payload, '^\s*\{.*\}\s*$', 's') THEN TRY(json(payload)) END AS j
  FROM restaurant_responses),
feed AS (
  SELECT fetched_at,
         CASE WHEN json_type(j, '$.restaurant.R.res_id') = 'VARCHAR' THEN j ->> '$.restaurant.R.res_id'
              WHEN json_type(j, '$.restaurant.R.res_id') NOT IN ('NULL', 'OBJECT', 'ARRAY')
              THEN CAST(json_extract(j, '$.restaurant.R.res_id') AS VARCHAR) END AS restaurant_id,
         CASE WHEN json_type(j, '$.restaurant.name') <> 'NULL' THEN j ->> '$.restaurant.name' END AS name,
         CASE WHEN json_type(j, '$.restaurant.cuisines') <> 'NULL' THEN j ->> '$.restaurant.cuisines' END AS cuisine
  FROM parsed),
daily AS (
  SELECT restaurant_id, name, cuisine, CAST(timezone('UTC', fetched_at) AS DATE) AS snapshot_date,
         ROW_NUMBER() OVER (PARTITION BY restaurant_id, CAST(timezone('UTC', fetched_at) AS DATE)
                            ORDER BY fetched_at DESC) AS rn
  FROM feed WHERE restaurant_id IS NOT NULL),
snap AS (SELECT restaurant_id, name, cuisine, snapshot_date FROM daily WHERE rn = 1),
seq AS (
  SELECT *, LAG(snapshot_date) OVER w AS prev_date, LAG(name) OVER w AS prev_name,
         LAG(cuisine) OVER w AS prev_cuisine
  FROM snap WINDOW w AS (PARTITION BY restaurant_id ORDER BY snapshot_date)),
changes AS (
  SELECT restaurant_id, name, cuisine, CAST(snapshot_date AS TIMESTAMP) AS effective_date FROM seq
  WHERE prev_date IS NULL OR name IS DISTINCT FROM prev_name OR cuisine IS DISTINCT FROM prev_cuisine)
SELECT restaurant_id, name, cuisine,
       LEAD(effective_date) OVER (PARTITION BY restaurant_id ORDER BY effective_date) IS NULL AS is_current,
       effective_date,
       LEAD(effective_date) OVER (PARTITION BY restaurant_id ORDER BY effective_date) AS end_date
FROM changes
"""

_MERGES = {"scd2": dims.scd2_merge, "upsert": dims.upsert_merge}


def _as_of(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def load_dimension(spark: SparkSession, snapshots: DataFrame, target_dir: str,
                   mode: str = "scd2", date_col: str = "snapshot_date") -> DataFrame:
    """Merge every snapshot in ``snapshots`` into the dimension kept under ``target_dir``.

    Snapshot days are merged in ascending order, each at its day's 00:00 UTC, with
    :func:`~plateflow.operators.dimensions.scd2_merge` (``mode="scd2"``) or
    :func:`~plateflow.operators.dimensions.upsert_merge` (``mode="upsert"``). Days at or before
    the last finished merge are skipped, so a stopped load resumes where it stopped.
    Only the list of snapshot days comes back to the driver.
    """
    merge = _MERGES[mode]
    target = target_dir.rstrip("/")
    finished = [name.split("=", 1)[1] for name in list_subfolders(spark, target)
                if name.startswith("as_of=") and is_committed(spark, f"{target}/{name}")]
    last_done = max(finished) if finished else None
    dimension = (spark.read.parquet(f"{target}/as_of={last_done}") if last_done
                 else dims.empty_dimension(spark))
    days = sorted(r[0] for r in snapshots.select(date_col).distinct().collect())
    for day in days:
        if last_done is not None and day.isoformat() <= last_done:
            continue
        merged = merge(dimension, snapshots.where(F.col(date_col) == F.lit(day)), _as_of(day))
        out = f"{target}/as_of={day.isoformat()}"
        merged.write.mode("overwrite").parquet(out)
        dimension = spark.read.parquet(out)
    return dimension.select(*dims.DIMENSION_COLUMNS)


def merge_late_snapshot(dimension: DataFrame, snapshot: DataFrame, day: dt.date, seen_dir: str) -> DataFrame:
    """The dimension after the snapshot of ``day``, which may lie before others already merged.

    Every snapshot's values are kept below ``seen_dir``, as a version does not tell on which days it was
    confirmed. Restaurants whose version of that day the snapshot confirms, or which it lacks, keep their
    history. That of the others is derived again from the values seen. Null or conflicting keys fail before
    anything is kept.
    """
    spark, seen = snapshot.sparkSession, f"{seen_dir.rstrip('/')}/snapshot_date="
    dims.validated_snapshot(snapshot).write.mode("overwrite").parquet(seen + day.isoformat())
    days = [name for name in list_subfolders(spark, seen_dir) if is_committed(spark, f"{seen_dir.rstrip('/')}/{name}")]
    known = spark.read.option("basePath", seen_dir).parquet(*[f"{seen_dir.rstrip('/')}/{name}" for name in days])
    at = timestamp_lit(day)
    valid = dimension.where((F.col("effective_date") <= at) & (F.col("end_date").isNull() | (F.col("end_date") > at)))
    new = spark.read.parquet(seen + day.isoformat())
    confirmed = (new["restaurant_id"] == valid["restaurant_id"]) & new["name"].eqNullSafe(valid["name"]) \
        & new["cuisine"].eqNullSafe(valid["cuisine"])
    changed = new.join(valid, confirmed, "left_anti").select("restaurant_id")
    return (dimension.join(changed, "restaurant_id", "left_anti").select(*dims.DIMENSION_COLUMNS)
            .unionByName(dims.scd2_history(known.join(changed, "restaurant_id", "left_semi"))))


def late_snapshot_merge(spark: SparkSession, source_dir: str, order: list[dt.date] | None = None) -> DataFrame:
    """Restaurant dimension from snapshots that arrive in any order, by default the latest first."""
    snapshots, run_dir = read_source(spark, source_dir, "restaurant_snapshots"), new_run_dir(spark, "late_snapshots")
    days = order or sorted((r[0] for r in snapshots.select("snapshot_date").distinct().collect()), reverse=True)
    dimension = dims.empty_dimension(spark)
    for number, day in enumerate(days):
        merged = merge_late_snapshot(dimension, snapshots.where(F.col("snapshot_date") == day), day, f"{run_dir}/seen")
        merged.write.parquet(f"{run_dir}/merged-{number}")
        dimension = spark.read.parquet(f"{run_dir}/merged-{number}")
    return dimension


def restaurant_dimension_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """All versions of the restaurant dimension, derived in one pass from every snapshot."""
    return dims.scd2_history(read_source(spark, source_dir, "restaurant_snapshots"))


def restaurant_dimension_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 restaurant dimension rebuilt from every snapshot in one windowed pass.

    Gives the same versions as the snapshot-by-snapshot load, in one job; used to
    rebuild the dimension from scratch or after correcting old snapshots.
    """
    return restaurant_dimension_history(spark, source_dir)


def restaurant_dimension_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per snapshot, the restaurants that are new or changed name or cuisine."""
    return dims.snapshot_changes(read_source(spark, source_dir, "restaurant_snapshots"))


def restaurant_dimension_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 restaurant dimension loaded snapshot by snapshot into a fresh folder."""
    snapshots = read_source(spark, source_dir, "restaurant_snapshots")
    return load_dimension(spark, snapshots, new_run_dir(spark, "dim_restaurant"), "scd2")


def restaurant_dimension_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Current-values restaurant dimension upserted snapshot by snapshot into a fresh folder."""
    snapshots = read_source(spark, source_dir, "restaurant_snapshots")
    return load_dimension(spark, snapshots, new_run_dir(spark, "dim_restaurant_current"), "upsert")


def daily_feed_snapshots(feed_rows: DataFrame) -> DataFrame:
    """Turn restaurant feed rows into one snapshot per UTC fetch day.

    Within a day, a key's rows resolve to those with the latest ``fetched_at``; differing
    rows tied there fail the job. Exact repeats count once. All steps are aggregations, so
    a restaurant fetched many times a day is combined per split before the shuffle.
    """
    rows = (feed_rows.where(F.col("restaurant_id").isNotNull())
            .select("restaurant_id", "name", F.col("cuisines").alias("cuisine"), "fetched_at",
                    utc_day(F.col("fetched_at")).alias("snapshot_date")))
    per_instant = (rows.groupBy("snapshot_date", "restaurant_id", "fetched_at")
                   .agg(F.count_distinct(F.struct("name", "cuisine")).alias("_variants"),
                        F.first(F.struct("name", "cuisine")).alias("_attrs")))
    latest = (per_instant.groupBy("snapshot_date", "restaurant_id")
              .agg(F.max_by(F.struct("_variants", "_attrs"), "fetched_at").alias("_l")))
    checked = F.when(F.col("_l._variants") > 1, F.raise_error(F.concat(
        F.lit("snapshot rejected: conflicting rows for "), F.col("restaurant_id"))))
    return latest.select(F.coalesce(checked, F.col("restaurant_id")).alias("restaurant_id"),
                         F.col("_l._attrs.name").alias("name"),
                         F.col("_l._attrs.cuisine").alias("cuisine"), "snapshot_date")


def restaurant_dimension_from_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Type 2 restaurant dimension loaded from the landed search responses, one day at a time."""
    feed = restaurant_feed_rows(read_source(spark, source_dir, "restaurant_responses"))
    return load_dimension(spark, daily_feed_snapshots(feed),
                          new_run_dir(spark, "dim_restaurant_feed"), "scd2")


def order_restaurant_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each order labelled with the restaurant name and cuisine valid when it was placed."""
    orders = read_source(spark, source_dir, "food_orders")
    return dims.label_as_of(orders, restaurant_dimension_history(spark, source_dir), "order_ts",
                            keep=("order_id", "restaurant_id", "order_ts"))
