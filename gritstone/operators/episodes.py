"""Episodes: events linked by closeness in place and time."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gritstone.operators.components import connected_components
from gritstone.session import cut_lineage

EARTH_KM = 6371.0
#: Days in a slice of time; stays near each other meet in the slice in which the later one begins.
SLICE = 64
#: Edge of the cubes in which stays meet, in radii: the larger, the fewer stays lie near a border and are sent twice.
CUBE = 4


def episodes(events: DataFrame, radius_km: float = 5.0, days: int = 7) -> DataFrame:
    """One row per largest set of events joined by links: at most ``days`` apart and within ``radius_km``.

    Events need event_date, latitude in -90..90 and longitude in -180..180; others take no part. Returns start_date,
    end_date, events, places (distinct loc), fatalities (null if none is known), latitude and longitude (means).

    Space is cut into boxes so small that all events in one are within ``radius_km``. Events of a box with no gap of over
    ``days`` form a cluster, whatever their number. Only clusters are linked, so links grow with the space and time that
    events fill, not with the square of their density.

    Events at one spot with no gap of over ``days`` form a stay. Its dates lie so close together that two stays at
    neighbouring spots are linked exactly if one begins no later than ``days`` after the other ends. So only stays are
    compared, however many events a place has.
    """
    known = events.where("event_date is not null and latitude between -90 and 90 and longitude between -180 and 180")
    spot, box = ["latitude", "longitude"], ["box_x", "box_y", "box_z"]
    daily = known.groupBy(*spot, "event_date", "loc").agg(F.count("*").alias("events"), F.sum("fatalities").alias("fatalities"))
    # The diagonal is a little shorter than the straight line between two spots that are just near enough.
    edge = max(2 * EARTH_KM * math.sin(min(radius_km / (2 * EARTH_KM), math.pi / 2)) / math.sqrt(3) * (1 - 1e-6), 1e-9)
    daily = daily.select("*", *[F.floor(at / edge).alias(f"box_{axis}") for axis, at in _axes().items()])
    in_box, at_spot = (Window.partitionBy(*by).orderBy("event_date") for by in (box, [*box, *spot]))

    def opens(along) -> Column:
        return F.coalesce(F.datediff("event_date", F.lag("event_date").over(along)) > days, F.lit(True))

    daily = cut_lineage(
        daily.withColumn("opens", opens(in_box)).withColumn("row", F.monotonically_increasing_id())
        .withColumn("id", F.last(F.when(F.col("opens"), F.col("row")), ignorenulls=True).over(in_box))
        .withColumn("opens", opens(at_spot).cast("int")).withColumn("stay", F.sum("opens").over(at_spot)).drop("opens", "row", *box)
    )
    stays = cut_lineage(
        daily.groupBy("id", *spot, "stay").agg(F.unix_date(F.min("event_date")).alias("begin"), F.unix_date(F.max("event_date")).alias("end")).drop("stay")
    )
    parts = connected_components(cut_lineage(_near(stays, radius_km, days)))
    joined = daily.join(parts, "id", "left").groupBy(F.coalesce("component", "id").alias("episode"), "loc").agg(
        F.min("event_date").alias("start_date"), F.max("event_date").alias("end_date"), F.sum("events").alias("events"), F.sum("fatalities").alias("fatalities"),
        *[F.sum(F.col(c) * F.col("events")).alias(c) for c in spot],
    )
    return joined.groupBy("episode").agg(
        F.min("start_date").alias("start_date"), F.max("end_date").alias("end_date"), F.sum("events").alias("events"), F.count("loc").alias("places"),
        F.sum("fatalities").alias("fatalities"), *[(F.sum(c) / F.sum("events")).alias(c) for c in spot],
    ).drop("episode")


def _axes() -> dict[str, Column]:
    """Where latitude and longitude lie in space, in km from the centre of the earth."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    return {"x": F.cos(lat) * F.cos(lon) * EARTH_KM, "y": F.cos(lat) * F.sin(lon) * EARTH_KM, "z": F.sin(lat) * EARTH_KM}


def _near(stays: DataFrame, radius_km: float, days: int) -> DataFrame:
    """Pairs (a, b) of clusters with stays that are linked.

    Of two stays the earlier one waits in its own cube, in all slices of time it touches; the later one is sent to the
    cubes within the radius, in the slice it begins in.
    """
    axes = _axes()
    reach = max(radius_km, 1e-9) * (1 + 1e-6)
    placed = stays.select("id", "begin", "end", *[at.alias(axis) for axis, at in axes.items()])

    def cube(at: Column) -> Column:
        return F.floor(at / (CUBE * reach))

    def side(name: str) -> list[Column]:
        return [F.col(c).alias(f"{c}_{name}") for c in ("id", "begin", "end", *axes)]

    slices = F.sequence(F.floor(F.col("begin") / SLICE), F.floor((F.col("end") + days) / SLICE))
    earlier = placed.select(*side("a"), *[cube(F.col(axis)).alias(f"cube_{axis}") for axis in axes], F.explode(slices).alias("slice"))
    later = placed.select(*side("b"), F.floor(F.col("begin") / SLICE).alias("slice"))
    for axis in axes:
        at = F.col(f"{axis}_b")
        later = later.withColumn(f"cube_{axis}", F.explode(F.sequence(cube(at - reach), cube(at + reach))))

    def square(axis: str) -> Column:
        return F.pow(F.col(f"{axis}_a") - F.col(f"{axis}_b"), 2)

    chord = F.sqrt(square("x") + square("y") + square("z"))
    close = 2 * EARTH_KM * F.asin(F.least(chord / (2 * EARTH_KM), F.lit(1.0))) <= radius_km
    meet = (F.col("begin_a") <= F.col("begin_b")) & (F.col("begin_b") <= F.col("end_a") + days)
    pairs = earlier.join(later.drop("end_b"), ["slice", *[f"cube_{axis}" for axis in axes]])
    return pairs.where((F.col("id_a") != F.col("id_b")) & meet & close).select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct()
