"""The nearest other parcels of every parcel, on the globe."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.plans.deals import distinct_deals
from dealscope.session import materialize

EARTH_MILES = 3_958.8

# Cubes of 2 / 4^level Earth radii; the finest have sides of a few feet.
FINEST_LEVEL = 11

# The search begins with the largest cubes in which no one holds more sites than this.
CROWD = 500

_SITE = ["latitude", "longitude"]


def located_deals(deals: DataFrame) -> DataFrame:
    """``deal_id``, ``latitude`` and ``longitude`` of each deal with coordinates in its map link."""
    pair = "@([+-]?[0-9]+(?:[.][0-9]+)?),([+-]?[0-9]+(?:[.][0-9]+)?)"
    part = lambda i: F.regexp_extract("origin_url", pair, i).try_cast("double")
    located = distinct_deals(deals).select("deal_id", part(1).alias("latitude"), part(2).alias("longitude"))
    return located.where("abs(latitude) <= 90 and abs(longitude) <= 180")


def _cube(level: Column) -> list[Column]:
    """The cube that holds a site: Earth-centred coordinates know no poles and no date line."""
    latitude, longitude = F.radians("latitude"), F.radians("longitude")
    axes = [F.cos(latitude) * F.cos(longitude), F.cos(latitude) * F.sin(longitude), F.sin(latitude)]
    return [F.floor(axis * F.pow(F.lit(4.0), level) / 2).alias(name) for axis, name in zip(axes, "xyz")]


def _miles() -> Column:
    """Great-circle distance between the sites (latitude, longitude) and (to_latitude, to_longitude)."""
    half = lambda a, b: F.pow(F.sin((F.radians(a) - F.radians(b)) / 2), 2)
    across = F.cos(F.radians("latitude")) * F.cos(F.radians("to_latitude")) * half("longitude", "to_longitude")
    return 2 * EARTH_MILES * F.asin(F.sqrt(F.least(half("latitude", "to_latitude") + across, F.lit(1.0))))


def nearest_deals(deals: DataFrame, count: int = 5) -> DataFrame:
    """``deal_id``, ``rank``, ``neighbour_id`` and ``miles`` of the ``count`` nearest other deals.

    Equal distances are ranked by id.  Deals on the same coordinates are one site, of which
    others need only the smallest ids, so a site shared by many deals costs no more than
    any other.  Sites look for neighbours in the 27 cubes around them; those without enough
    within a cube's side look again in cubes four times as large.
    """
    located = materialize(located_deals(deals))
    smallest = Window.partitionBy(*_SITE).orderBy("deal_id")
    listed = located.withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= count + 1)
    sites = materialize(listed.groupBy(*_SITE).agg(F.collect_list("deal_id").alias("ids")))
    levels = sites.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL))))
    crowds = levels.groupBy("level", *_cube(F.col("level"))).count().groupBy("level").agg(F.max("count").alias("most")).collect()
    level = min((row.level for row in crowds if row.most <= CROWD), default=FINEST_LEVEL)
    open_sites, found = sites.select(*_SITE), []
    while level >= 0:
        near = materialize(_neighbours(open_sites, sites, level, count + 1))
        side = 2 * EARTH_MILES * F.asin(F.lit(0.25 ** level * 0.999))
        done = near.where((F.size("near") > count) & (F.get("near", F.lit(count))["miles"] <= side)) if level else near
        found.append(done)
        open_sites = materialize(open_sites.join(done, _SITE, "left_anti"))
        if open_sites.isEmpty():
            break
        level -= 1
    others = F.slice(F.filter("near", lambda other: other["id"] != F.col("deal_id")), 1, count)
    ranked = located.join(reduce(DataFrame.unionAll, found), _SITE).select("deal_id", F.posexplode(others).alias("pos", "other"))
    return ranked.select("deal_id", (F.col("pos") + 1).alias("rank"), F.col("other.id").alias("neighbour_id"), "other.miles")


def _neighbours(open_sites: DataFrame, sites: DataFrame, level: int, count: int) -> DataFrame:
    """The ``count`` nearest deals in the cubes around each site, its own included, in order."""
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    around = open_sites.select(*_SITE, *_cube(F.lit(level)))
    for axis in "xyz":
        around = around.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    targets = sites.select(F.col("latitude").alias("to_latitude"), F.col("longitude").alias("to_longitude"), "ids", *_cube(F.lit(level)))
    pairs = around.join(targets, ["x", "y", "z"]).select(*_SITE, _miles().alias("miles"), F.explode("ids").alias("id"))
    order = Window.partitionBy(*_SITE).orderBy("miles", "id")
    best = pairs.withColumn("place", F.row_number().over(order)).where(F.col("place") <= count)
    return best.groupBy(*_SITE).agg(F.array_sort(F.collect_list(F.struct("miles", "id"))).alias("near"))
