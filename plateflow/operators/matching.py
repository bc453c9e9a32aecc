"""Matching pickups and drivers by ellipsoidal distance, without pairing every pickup with every driver.

Pickups that share coordinates are matched once, against distinct driver positions, so many requests from
one restaurant, or many drivers parked at one spot, add no pairs. The search for candidates is
:func:`plateflow.operators.nearest.nearest_candidates`; the ellipsoidal distance (a pandas UDF) runs only
on the few candidates left per point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateflow.functions.geodesic import geodesic_km, valid_point
from plateflow.operators.nearest import nearest_candidates
from plateflow.sources.files import written_table

PICKUP, DRIVER = ("restaurant_lat", "restaurant_lon"), ("driver_lat", "driver_lon")


def _valid(frame: DataFrame, point: tuple[str, str]) -> DataFrame:
    return frame.where(valid_point(F.col(point[0]), F.col(point[1])))


def nearest_positions(points: DataFrame, targets: DataFrame, point: tuple[str, str],
                      target: tuple[str, str], k: int = 1) -> DataFrame:
    """Each distinct valid position of ``points`` with the ``k`` positions of ``targets`` nearest to it.

    Returns the four coordinates, ``distance`` and ``rank``, equal for equal distances; positions that tie
    with the last one all appear.
    """
    pairs = nearest_candidates(_valid(points, point).select(*point).distinct(),
                               _valid(targets, target).select(*target).distinct(), point, target, point, k=k)
    pairs = pairs.withColumn("distance", geodesic_km(*[F.col(c) for c in (*point, *target)]))
    return pairs.withColumn("rank", F.rank().over(Window.partitionBy(*point).orderBy("distance"))).where(F.col("rank") <= k)


def nearest_drivers(pickups: DataFrame, drivers: DataFrame, ties: str = "all") -> DataFrame:
    """Each valid pickup with its nearest driver(s) by WGS-84 distance, in km.

    ``ties="all"`` keeps every driver at the minimum distance (drivers sharing a position
    all appear); ``ties="first"`` keeps the lowest ``driver_id`` among them. Any driver
    with a valid position is a candidate and may win many pickups. Pickups with invalid
    points, or with no candidate at all, give no row. Rows carry all pickup and driver
    columns plus ``distance``.
    """
    if ties not in ("all", "first"):
        raise ValueError("ties must be 'all' or 'first'")
    nearest = nearest_positions(pickups, drivers, PICKUP, DRIVER).drop("rank")
    at_position = _valid(drivers, DRIVER)
    if ties == "first":
        # the lowest id per position first, so a spot with many parked drivers adds one row
        others = [c for c in drivers.columns if c not in DRIVER]
        at_position = (at_position.groupBy(*DRIVER).agg(F.min_by(F.struct(*others), "driver_id").alias("_d"))
                       .select(*DRIVER, "_d.*"))
        lowest = F.row_number().over(Window.partitionBy(*PICKUP).orderBy("driver_id"))
        nearest = (nearest.join(at_position.select(*DRIVER, "driver_id"), list(DRIVER)).withColumn("_first", lowest)
                   .where(F.col("_first") == 1).drop("_first", "driver_id"))
    return (_valid(pickups, PICKUP).join(nearest, list(PICKUP)).join(at_position, list(DRIVER))
            .select(*pickups.columns, "driver_id", *[c for c in drivers.columns if c != "driver_id"], "distance"))


#: Nearest positions that a searcher looks up first; those that find no place there look up eight times as many.
FIRST_CHOICES = 8


def _place(searchers: DataFrame, seats: DataFrame, point: tuple[str, str], seat: tuple[str, str],
           order: list[str]) -> DataFrame:
    """Stable placement of ``searchers`` at the positions of ``seats``, which hold ``capacity`` each.

    All searchers ask for their nearest position. One that is asked by more than it can hold keeps the
    nearest, ties in ``order``, and from then on is closed to everybody behind the last of them. The
    others ask for their next choice, until nobody is turned away. As both sides prefer short
    distances, that gives the same pairs as taking the shortest distance of all again and again.
    """
    def choices(who: DataFrame, k: int) -> DataFrame:
        return who.join(nearest_positions(who, seats, point, seat, k), list(point)).join(seats, list(seat))

    first = Window.partitionBy(*order).orderBy("distance", *seat)
    queue = Window.partitionBy(*seat, "asks").orderBy("distance", *order)
    key = F.struct("distance", *order)
    k = FIRST_CHOICES
    open_choices = choices(searchers, k)
    while True:
        asked = written_table(open_choices.withColumn("asks", F.row_number().over(first) == 1)
                              .withColumn("place", F.row_number().over(queue)), "driver-choices")
        offers = asked.where("asks")
        if not offers.where("place > capacity").isEmpty():
            last = offers.where("place = capacity").select(*seat, key.alias("last"))
            open_choices = (asked.drop("asks", "place").join(last, list(seat), "left")
                            .where(F.col("last").isNull() | (key <= F.col("last"))).drop("last"))
            continue
        left = searchers.join(offers, order, "left_anti")
        if left.isEmpty():  # there are as many places as searchers at least, so everybody finds one
            return offers
        k *= 8
        open_choices = asked.drop("asks", "place").unionByName(choices(left, k))


def assign_drivers(pickups: DataFrame, drivers: DataFrame) -> DataFrame:
    """Give each pickup a driver of its own, nearest pairs first, until one side is used up.

    Returns ``order_id, requested_at, driver_id, distance`` for every assigned pickup. Equal distances go
    to the earlier request, then the lower order_id, then the lower driver_id. Rows with invalid points
    take no part; all others of ``drivers`` are free to drive. Ids must be unique.

    The smaller side looks for places at the positions of the larger one, so each search ends near by
    unless a whole region has run out.
    """
    waiting = _valid(pickups, PICKUP).select(*PICKUP, "order_id", "requested_at")
    free = _valid(drivers, DRIVER).select(*DRIVER, "driver_id")
    sides = [(free, DRIVER, ["driver_id"]), (waiting, PICKUP, ["requested_at", "order_id"])]
    if free.count() > waiting.count():
        sides.reverse()
    (searchers, point, order), (others, seat, other_order) = sides
    seats = written_table(others.groupBy(*seat).agg(F.count("*").alias("capacity")), "open-positions")
    placed = _place(searchers, seats, point, seat, order).select(*seat, *order, "distance", "place")
    queue = Window.partitionBy(*seat).orderBy(*other_order)
    return (placed.join(others.withColumn("place", F.row_number().over(queue)), [*seat, "place"])
            .select("order_id", "requested_at", "driver_id", "distance"))


#: Slots of time within the largest age of a ping.
SLOTS = 6


def nearest_drivers_at_request(pickups: DataFrame, pings: DataFrame, max_age_seconds: int = 1800) -> DataFrame:
    """Each valid pickup with the driver(s) nearest to it when it was requested.

    A driver is where the latest valid ping of the last ``max_age_seconds`` up to the request says; one
    without such a ping is no candidate. Drivers at equal distance all appear. ``pings`` has ``driver_id,
    ping_at`` and a position, in any order; repeated rows count once. Returns ``order_id, requested_at,
    driver_id, ping_at, driver_lat, driver_lon, distance``.

    Only pings shortly before a request are compared. Each stands for its driver until the next one, and is kept
    once, in the short slot of time in which it was sent. The far fewer requests look in all slots that may hold
    a ping for them; inside a slot, the search runs through cubes of space.
    """
    age, slot = max_age_seconds * 1_000_000, max(1, max_age_seconds * 1_000_000 // SLOTS)
    moment, sent = F.unix_micros("requested_at"), F.unix_micros("ping_at")
    requests = (_valid(pickups, PICKUP).select("order_id", "requested_at", *PICKUP, moment.alias("moment"))
                .withColumn("slot", F.explode(F.sequence(F.floor((F.col("moment") - age) / slot), F.floor(F.col("moment") / slot)))))
    periods = requests.select(F.explode(F.array(*[F.floor(F.col("moment") / age) - n for n in (0, 1)])).alias("period")).distinct()
    recent = (_valid(pings, DRIVER).select("driver_id", "ping_at", *DRIVER).withColumn("period", F.floor(sent / age))
              .join(periods, "period", "left_semi").drop("period").repartition("driver_id"))
    # each row lasts until the next one, so of repeated rows only the last stays
    following = F.lead(sent).over(Window.partitionBy("driver_id").orderBy("ping_at"))
    known = (recent.withColumns({"sent": sent, "until": F.least(following - 1, sent + age), "slot": F.floor(sent / slot)})
             .where("until >= sent").join(requests.select("slot").distinct(), "slot", "left_semi"))
    pairs = nearest_candidates(requests, known, PICKUP, DRIVER, ("order_id",), ("slot",), span=("moment", "sent", "until"))
    pairs = pairs.withColumn("distance", geodesic_km(*[F.col(c) for c in (*PICKUP, *DRIVER)]))
    closest = F.rank().over(Window.partitionBy("order_id").orderBy("distance"))
    return (pairs.withColumn("rank", closest).where(F.col("rank") == 1)
            .select("order_id", "requested_at", "driver_id", "ping_at", *DRIVER, "distance"))


def driver_load(matches: DataFrame) -> DataFrame:
    """Per driver: how many pickups it is nearest to, and the mean distance of those."""
    return (matches.groupBy("driver_id")
            .agg(F.count_distinct("order_id").alias("order_count"),
                 F.avg("distance").alias("mean_distance")))
