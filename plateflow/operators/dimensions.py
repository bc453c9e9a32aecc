"""Slowly changing restaurant dimension.

Two ways to build the same versions:

* :func:`scd2_history` derives every version from the whole sequence of snapshots at once,
  with one window over the business key. A key's change points depend only on its own
  appearances, so after copies are combined per snapshot and key (a partial aggregation),
  the work is one shuffle by key, and a key's window holds at most one row per snapshot.
  Used for backfills and by read-only consumers.
* :func:`scd2_merge` and :func:`upsert_merge` merge one snapshot into an existing dimension,
  the way a daily load runs; :mod:`plateflow.plans.dimensions` chains them, oldest first,
  writing each result to its own folder.

Comparison of attributes is exact and null-safe: a change to or from null is a change.
Versions are half open: ``[effective_date, end_date)``, with a null ``end_date`` while current.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.timeutil import day_start, timestamp_lit

DIMENSION_COLUMNS = ("restaurant_id", "name", "cuisine", "is_current", "effective_date", "end_date")


def _same(left: list[Column], right: list[Column]) -> Column:
    return reduce(lambda a, b: a & b, [l.eqNullSafe(r) for l, r in zip(left, right)])


def validated_snapshot(snapshot: DataFrame, key: str = "restaurant_id",
                       attrs: tuple[str, ...] = ("name", "cuisine"),
                       batch_cols: tuple[str, ...] = ()) -> DataFrame:
    """One row per key (per batch), failing the job on a null key or conflicting rows.

    Exact repeats count once. Two rows for one key that differ in any column make the whole job
    fail with an error naming the problem; the check is part of the plan, so it costs no extra pass.
    The check is an aggregation (smallest and largest attribute values per key), combined
    per split before the shuffle, so a row landed very many times costs one row per split.
    """
    others = [c for c in snapshot.columns if c not in (key, *attrs, *batch_cols)]
    values = F.struct(*[F.col(a) for a in (*attrs, *others)])
    grouped = (snapshot.groupBy(*batch_cols, key)
               .agg(F.min(values).alias("_lo"), F.max(values).alias("_hi")))
    # the check rides on the first attribute, so the key column keeps its partitioning
    first, rest = attrs[0], attrs[1:]
    checked = (F.when(F.col(key).isNull(),
                      F.raise_error(F.lit("snapshot rejected: null restaurant_id")))
               .when(~F.col("_lo").eqNullSafe(F.col("_hi")),
                     F.raise_error(F.concat(F.lit("snapshot rejected: conflicting rows for "),
                                            F.col(key))))
               .otherwise(F.col(f"_lo.{first}")))
    return grouped.select(*batch_cols, key, checked.alias(first),
                          *[F.col(f"_lo.{a}").alias(a) for a in rest])


def snapshot_changes(snapshots: DataFrame, key: str = "restaurant_id",
                     attrs: tuple[str, ...] = ("name", "cuisine"),
                     date_col: str = "snapshot_date") -> DataFrame:
    """Per snapshot, the keys that are new or whose attributes differ from their current version.

    A key's current version before snapshot S carries the values of the latest earlier
    snapshot that contained the key, since keys missing from a snapshot keep their version.
    So comparing each appearance with the key's previous appearance finds every change.
    """
    snap = validated_snapshot(snapshots, key, attrs, (date_col,))
    w = Window.partitionBy(key).orderBy(date_col)
    prev = [F.lag(a).over(w) for a in attrs]
    first_seen = F.lag(date_col).over(w).isNull()
    change = (F.when(first_seen, F.lit("new"))
              .when(~_same([F.col(a) for a in attrs], prev), F.lit("changed")))
    return (snap.select(date_col, key, change.alias("change"), *attrs)
            .where(F.col("change").isNotNull()))


def scd2_history(snapshots: DataFrame, key: str = "restaurant_id",
                 attrs: tuple[str, ...] = ("name", "cuisine"),
                 date_col: str = "snapshot_date") -> DataFrame:
    """All versions from a sequence of full snapshots, each merged at its date 00:00 UTC."""
    changes = snapshot_changes(snapshots, key, attrs, date_col)
    effective = day_start(F.col(date_col))
    w = Window.partitionBy(key).orderBy(date_col)
    end = F.lead(effective).over(w)
    return changes.select(key, *attrs, end.isNull().alias("is_current"),
                          effective.alias("effective_date"), end.alias("end_date"))


def empty_dimension(spark, key: str = "restaurant_id",
                    attrs: tuple[str, ...] = ("name", "cuisine")) -> DataFrame:
    ddl = ", ".join([f"{key} STRING", *[f"{a} STRING" for a in attrs],
                     "is_current BOOLEAN", "effective_date TIMESTAMP", "end_date TIMESTAMP"])
    return spark.createDataFrame([], ddl)


def _merge_join(dimension_current: DataFrame, snapshot: DataFrame, key: str,
                attrs: tuple[str, ...]) -> tuple[DataFrame, Column, Column]:
    """Full outer join of a validated snapshot with the current versions, plus the
    ``known`` (key has a current version) and ``changed`` (new or different) conditions.

    The validated snapshot is already hash-partitioned by key, so only the dimension side
    is shuffled for the join.
    """
    snap = (validated_snapshot(snapshot, key, attrs)
            .withColumn("_in_snap", F.lit(True)))
    cur = dimension_current.select(key, *[F.col(a).alias(f"_cur_{a}") for a in attrs],
                                   F.col("effective_date").alias("_cur_from"))
    joined = snap.join(cur, key, "full")
    known = F.col("_cur_from").isNotNull()
    same = _same([F.col(a) for a in attrs], [F.col(f"_cur_{a}") for a in attrs])
    changed = F.col("_in_snap").isNotNull() & (~known | ~same)
    return joined, known, changed


def _now_if_missing(as_of):
    """The merge instant: given, or the current UTC time taken once for the whole merge."""
    return dt.datetime.now(dt.timezone.utc) if as_of is None else as_of


def scd2_merge(dimension: DataFrame, snapshot: DataFrame, as_of=None,
               key: str = "restaurant_id",
               attrs: tuple[str, ...] = ("name", "cuisine")) -> DataFrame:
    """Merge one full snapshot into a type 2 dimension at instant ``as_of``.

    New keys open a version; a changed key's current version is closed at ``as_of`` and a
    new one opened; unchanged keys, keys absent from the snapshot and closed versions are
    left alone. Merging the same snapshot again changes nothing. A change at or before the
    current version's ``effective_date`` fails the job, so history cannot fold back.
    One join per merge: each joined row yields its kept or closed current version and, when
    changed, the opened one. Without ``as_of`` the current time is used, taken once.
    """
    as_of_col = timestamp_lit(_now_if_missing(as_of))
    cols = [key, *attrs, "is_current", "effective_date", "end_date"]
    history = dimension.where(~F.col("is_current")).select(cols)
    joined, known, changed = _merge_join(dimension.where(F.col("is_current")), snapshot, key, attrs)
    opened_from = (F.when(known & (F.col("_cur_from") >= as_of_col),
                          F.raise_error(F.lit("merge instant is not after the current version")))
                   .otherwise(as_of_col))
    existing = F.when(known, F.struct(
        F.col(key).alias(key), *[F.col(f"_cur_{a}").alias(a) for a in attrs],
        (~changed).alias("is_current"), F.col("_cur_from").alias("effective_date"),
        F.when(changed, as_of_col).alias("end_date")))
    opened = F.when(changed, F.struct(
        F.col(key).alias(key), *[F.col(a).alias(a) for a in attrs],
        F.lit(True).alias("is_current"), opened_from.alias("effective_date"),
        F.lit(None).cast("timestamp").alias("end_date")))
    versions = (joined.select(F.explode(F.array(existing, opened)).alias("_v"))
                .where(F.col("_v").isNotNull()).select("_v.*"))
    return history.unionByName(versions.select(cols))


def upsert_merge(dimension: DataFrame, snapshot: DataFrame, as_of=None,
                 key: str = "restaurant_id",
                 attrs: tuple[str, ...] = ("name", "cuisine")) -> DataFrame:
    """Merge one snapshot into a current-values-only dimension (replace without history).

    Every row stays current; ``effective_date`` is when the values were last set. Without
    ``as_of`` the current time is used, taken once.
    """
    as_of_col = timestamp_lit(_now_if_missing(as_of))
    joined, _, changed = _merge_join(dimension, snapshot, key, attrs)
    return joined.select(
        key, *[F.when(changed, F.col(a)).otherwise(F.col(f"_cur_{a}")).alias(a) for a in attrs],
        F.lit(True).alias("is_current"),
        F.when(changed, as_of_col).otherwise(F.col("_cur_from")).alias("effective_date"),
        F.lit(None).cast("timestamp").alias("end_date"))


def label_as_of(facts: DataFrame, dimension: DataFrame, ts_col: str,
                key: str = "restaurant_id", attrs: tuple[str, ...] = ("name", "cuisine"),
                keep: tuple[str, ...] = (), parts: int = 16) -> DataFrame:
    """Attach the attributes of the version valid at each fact's ``ts_col`` (as-of join).

    An equi-join on the key with the validity range as an extra join condition: a key has
    one row per version, so each fact meets only its own restaurant's few versions. Facts
    with no covering version keep null attributes. Each key's facts are dealt into ``parts``
    parts by their time, and its few versions repeated for each, so a restaurant with a large
    share of the facts is joined in several tasks.
    """
    f = facts.withColumn("_part", F.pmod(F.xxhash64(ts_col), F.lit(parts)).cast("int")).alias("f")
    v = dimension.select(key, *attrs, "effective_date", "end_date", F.explode(
        F.sequence(F.lit(0), F.lit(parts - 1))).alias("_part")).alias("v")
    ts = F.col(f"f.{ts_col}")
    cond = ((F.col(f"f.{key}") == F.col(f"v.{key}")) & (F.col("f._part") == F.col("v._part"))
            & (F.col("v.effective_date") <= ts)
            & (F.col("v.end_date").isNull() | (ts < F.col("v.end_date"))))
    return f.join(v, cond, "left").select(
        *[F.col(f"f.{c}") for c in keep], *[F.col(f"v.{a}") for a in attrs])
