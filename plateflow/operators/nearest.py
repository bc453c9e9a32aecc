"""Nearest targets on the globe by descent through nested cubes.

Targets are put into cubes of side 1 km, these into cubes of 8 km, and so on up to 4,096 km, of which
the globe touches 64 at most. Each point starts from the largest cubes that hold targets and steps down
to the smaller ones inside them. At each step, a cube stays only if it could hold something nearer than
the targets already known, one per cube. So a point meets a few cubes per level however many targets there
are and however far the nearest one is, and all sizes of input take the same path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.geodesic import MEAN_RADIUS_KM, unit_xyz_km
from plateflow.sources.files import written_table

# On the WGS-84 ellipsoid, distances are between 0.9944 and 1.0045 times those on the mean sphere.
# Targets up to this factor beyond the nearest one on the sphere may be nearest on the ellipsoid.
CANDIDATE_FACTOR = 1.011
SMALLEST_SIDE_KM = 1.0
LEVELS = 5

_POINT, _TARGET, _CUBE = ("_px", "_py", "_pz"), ("_tx", "_ty", "_tz"), ("_cx", "_cy", "_cz")


def with_position(frame: DataFrame, lat: str, lon: str, names: tuple[str, str, str]) -> DataFrame:
    """``frame`` with the earth-centred coordinates, in km, of a valid point."""
    return frame.withColumns(dict(zip(names, unit_xyz_km(F.col(lat), F.col(lon)))))


def _arc(chord: Column) -> Column:
    """Length on the sphere between points at a straight distance."""
    return 2 * MEAN_RADIUS_KM * F.asin(F.least(F.lit(1.0), chord / (2 * MEAN_RADIUS_KM)))


def _length(x: Column, y: Column, z: Column) -> Column:
    return F.sqrt(x * x + y * y + z * z)


def _with_sizes(targets: DataFrame, within: tuple[str, ...], last: str | None) -> DataFrame:
    """``targets`` with ``_sizes``, the number of cube sizes for which each is the one known of its cube.

    That is the target with the greatest ``last``. It is also the one known of all smaller cubes around it, so a
    count says which. A cube's row is a target's row, and one sort along the nested cubes serves all sizes.
    """
    steps = {f"_step{n}": sum(F.shiftright(c, 3 * n).bitwiseAND(F.lit(7)) * 8 ** i for i, c in enumerate(_CUBE))
             for n in reversed(range(LEVELS))}  # where each cube lies in the next larger one
    own = F.struct(*([last] if last else []), F.monotonically_increasing_id().alias("_id"))
    found, best = targets.withColumns(steps | {"_own": own, "_sizes": F.lit(0)}), "_own"
    for n in range(LEVELS):
        cube = Window.partitionBy(*within, *list(steps)[:LEVELS - n])
        found, best = found.withColumn("_best", F.max(best).over(cube)), "_best"
        found = found.withColumn("_sizes", F.col("_sizes") + (F.col("_best") == F.col("_own")).cast("int"))
    return found.drop(*steps, "_own", "_best")


def nearest_candidates(points: DataFrame, targets: DataFrame, point: tuple[str, str], target: tuple[str, str],
                       key: tuple[str, ...], within: tuple[str, ...] = (), span: tuple[str, str, str] | None = None,
                       k: int = 1) -> DataFrame:
    """Every pair of a point and a target that may be one of its ``k`` nearest, with all columns of both.

    ``point`` and ``target`` name latitude and longitude, which must be valid; ``key`` identifies a point.
    Only pairs equal in the columns ``within`` are compared; a point may have several rows that differ in these.
    ``span`` names a moment of the point and the first and last moment at which a target is there; others
    are no pairs. Other column names must not clash. A point without any partner gives no row.
    """
    finest = [F.floor(F.col(c) / SMALLEST_SIDE_KM).cast("long").alias(n) for c, n in zip(_TARGET, _CUBE)]
    if within:  # then the cubes of a target are found where it is, instead of being sent one by one
        targets = targets.repartition(*within)
    located = with_position(targets, *target, _TARGET).select("*", *finest)
    known = F.struct(*_TARGET, *(span[1:] if span else ())).alias("_known")
    at = lambda n: [F.shiftright(c, 3 * n).alias(c) for c in _CUBE]
    # Of each cube, one target is known: the one that stays longest, as once it is gone, so are all others.
    if within:
        located = written_table(_with_sizes(located, within, span and span[2]), "nearest-targets")
        cubes = [located.where(F.col("_sizes") > n).select(*within, *at(n), known) for n in range(LEVELS)]
        located = located.drop("_sizes")
    else:
        located = written_table(located, "nearest-targets")
        levels = F.explode(F.array(*[F.struct(F.lit(n).alias("_level"), *at(n)) for n in range(LEVELS)])).alias("_c")
        one = F.max_by("_known", F.col("_known")[span[2]]) if span else F.min("_known")
        every = written_table(located.select(known, levels).groupBy("_c").agg(one.alias("_known")).select("_c.*", "_known"),
                              "nearest-cubes")
        cubes = [every.where(F.col("_level") == n).drop("_level") for n in range(LEVELS)]

    def kth_least(distance: Column) -> Column:
        """The point's k-th smallest known distance, null where fewer are known."""
        if k == 1:
            return F.min(distance).over(Window.partitionBy(*key))
        ordered = Window.partitionBy(*key).orderBy(distance.asc_nulls_last())
        return F.nth_value(distance, k).over(ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))

    def within_reach(distance: str) -> Column:
        return F.col("_reach").isNull() | (F.col(distance) <= F.col("_reach") * CANDIDATE_FACTOR + 1e-6)

    def there(start: Column, end: Column) -> Column:
        return F.col(span[0]).between(start, end)

    found = with_position(points, *point, _POINT)
    largest = cubes[-1]
    content = F.collect_list(F.struct(*_CUBE, "_known")).alias("_cubes")  # 64 cubes at most
    if within:
        found = found.join(largest.groupBy(*within).agg(content), list(within))
    else:
        found = found.withColumn("_cubes", largest.agg(content).scalar())
    found = found.withColumn("_cube", F.explode("_cubes")).select("*", "_cube.*").drop("_cubes", "_cube")
    for level in range(LEVELS - 1, -1, -1):
        side = SMALLEST_SIDE_KM * 8 ** level
        gaps = [F.greatest(F.lit(0.0), F.col(c) * side - F.col(p), F.col(p) - (F.col(c) + 1) * side)
                for p, c in zip(_POINT, _CUBE)]
        to_known = _length(*[F.col(p) - F.col("_known")[t] for p, t in zip(_POINT, _TARGET)])
        if span is not None:
            first, last = (F.col("_known")[c] for c in span[1:])
            found, to_known = found.where(F.col(span[0]) <= last), F.when(there(first, last), to_known)
        found = (found.withColumns({"_reach": kth_least(_arc(to_known)), "_gap": _arc(_length(*gaps))})
                 .where(within_reach("_gap")).drop("_reach", "_gap", "_known"))
        if level:
            inner = cubes[level - 1].select("*", *[F.shiftright(c, 3).alias(f"_in{c}") for c in _CUBE])
            outer = found.withColumnsRenamed({c: f"_in{c}" for c in _CUBE})
            found = outer.join(inner, [*within, *[f"_in{c}" for c in _CUBE]]).drop(*[f"_in{c}" for c in _CUBE])
    pairs = found.join(located, [*within, *_CUBE])
    if span is not None:
        pairs = pairs.where(there(*map(F.col, span[1:])))
    gap = _arc(_length(*[F.col(p) - F.col(t) for p, t in zip(_POINT, _TARGET)]))
    return (pairs.withColumn("_gap", gap).withColumn("_reach", kth_least(F.col("_gap"))).where(within_reach("_gap"))
            .drop(*_POINT, *_TARGET, *_CUBE, "_gap", "_reach"))
