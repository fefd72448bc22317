"""Summaries over the whole portfolio: lot prices, valuations, market standing, vendor
contacts and nearest amenities."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope import config
from dealscope.operators.joins import join_config
from dealscope.operators.ranks import medians, running_totals
from dealscope.plans.deals import valid_deals
from dealscope.plans.demographics import FIGURES, PLACE
from dealscope.plans.places import parcel_deals
from dealscope.plans.vendors import dedupe_vendors, vendor_candidates

LOT_HEADERS = {"City": "city", "State": "state", "Lot acres": "acres", "Asking price": "price"}
FEET_PER_MILE = 5_280

_WHITE_SPACE = " \t\n\x0b\f\r"


def _trimmed(column: str) -> Column:
    return F.trim(F.col(column), F.lit(_WHITE_SPACE))


def _positive(column: str) -> Column:
    """The column as a number if it is a finite one above zero, else null."""
    number = F.expr(f"try_cast({column} as double)")
    return F.when((number > 0) & (number < float("inf")), number)


def priced_lots(cells: DataFrame) -> DataFrame:
    """``state``, ``city``, ``acres`` and price ``per_acre`` of every usable lot.

    A sheet takes part if its first row has all headers of ``LOT_HEADERS`` (the leftmost
    of repeated ones counts).  Lots need a city, a state, and positive numbers for acres
    and price.
    """
    name = F.create_map(*[F.lit(x) for pair in LOT_HEADERS.items() for x in pair])[_trimmed("value")]
    headers = (
        cells.where("row_no = 1")
        .select("workbook_id", "sheet", "col_no", name.alias("name"))
        .where("name is not null")
        .groupBy("workbook_id", "sheet", "name")
        .agg(F.min("col_no").alias("col_no"))
    )
    complete = headers.groupBy("workbook_id", "sheet").count().where(F.col("count") == len(LOT_HEADERS)).drop("count")
    columns = headers.join(complete, ["workbook_id", "sheet"])
    values = cells.where("row_no > 1").join(columns, ["workbook_id", "sheet", "col_no"])
    text = lambda field: F.max(F.when(F.col("name") == field, _trimmed("value"))).alias(field)
    number = lambda field: F.max(F.when((F.col("name") == field) & (F.col("value_type") == "number"), _positive("value"))).alias(field)
    lots = values.groupBy("workbook_id", "sheet", "row_no").agg(text("city"), text("state"), number("acres"), number("price"))
    usable = lots.where("city != '' and state != '' and acres is not null and price is not null")
    return usable.select("state", "city", "acres", (F.col("price") / F.col("acres")).alias("per_acre"))


def lot_prices(cells: DataFrame) -> DataFrame:
    """Lowest, median and highest price per acre of the comparables' lots in each city."""
    return medians(priced_lots(cells), ["state", "city"], "per_acre").withColumnRenamed("n", "lots").select(
        "state", "city", "lots", "low", "median", "high"
    )


def deal_valuation(cells: DataFrame) -> DataFrame:
    """What each intake workbook's land is worth by lots of half to twice its size in its state.

    ``value`` is the acres at the lots' median price, ``ratio`` the asking price over it.
    Deals that agree in state and size are valued once, and lots meet only deals of a
    similar order of size.
    """
    sheet = cells.where(F.col("sheet") == config.INTAKE_SHEET)
    cell = lambda row, value: F.max(F.when((F.col("row_no") == row) & (F.col("col_no") == 3), value))
    number = F.when(F.col("value_type") == "number", _positive("value"))
    deals = sheet.groupBy("workbook_id").agg(
        cell(10, _trimmed("value")).alias("state"), cell(8, number).alias("acres"), cell(13, number).alias("asking")
    )
    size = F.floor(F.log2("acres"))
    wanted = deals.where("state != '' and acres is not null").select("state", "acres").distinct()
    wanted = wanted.withColumn("size", F.explode(F.sequence(size - 2, size + 2)))
    lots = priced_lots(cells).select("state", "per_acre", size.alias("size"), F.col("acres").alias("lot_acres"))
    similar = wanted.join(lots, ["state", "size"]).where("lot_acres between acres / 2 and acres * 2")
    prices = medians(similar, ["state", "acres"], "per_acre").select("state", "acres", F.col("n").alias("lots"), "median")
    value = F.col("acres") * F.col("median")
    return deals.join(prices, ["state", "acres"], "left").select(
        "workbook_id", "state", "acres", "asking", F.coalesce("lots", F.lit(0).cast("long")).alias("lots"), "median",
        value.alias("value"), F.try_divide(F.col("asking"), value).alias("ratio"),
    )


def first_number(text: Column) -> Column:
    """The first number in a text, with its sign, thousands commas and decimals; else null."""
    digits = "[+-]?(?:[0-9]{1,3}(?:,[0-9]{3})+(?![0-9])|[0-9]+)(?:[.][0-9]+)?"
    return F.replace(F.regexp_extract(text, digits, 0), F.lit(","), F.lit("")).try_cast("double")


def market_standing(resolved: DataFrame, by_place: DataFrame) -> DataFrame:
    """For every valid deal and figure of its report (but the national ones): the figure's
    ``number``, how many ``deals`` have one, and how many a ``lower`` and a ``higher`` one.

    ``by_place`` is the report per place (``reported_places``): places are ranked with the
    number of their deals, and the deals take over the ranks.
    """
    place = F.to_json(F.struct(*PLACE)).alias("place")
    deals = valid_deals(resolved).select("deal_id", place)
    weights = deals.groupBy("place").agg(F.count("*").alias("weight"))
    names = [name for chain in FIGURES.values() for name in chain if not name.endswith("_nation")]
    figures = F.array(*[F.struct(F.lit(name).alias("field"), first_number(F.col(name).cast("string")).alias("number")) for name in names])
    numbers = by_place.select(place, F.inline(figures)).where("number is not null")
    counts = numbers.join(weights, "place").groupBy("field", "number").agg(F.sum("weight").alias("n"))
    ranked = running_totals(counts, ["field"], "number", "n")
    totals = F.broadcast(ranked.groupBy("field").agg(F.sum("n").alias("deals")))  # one row per figure
    standing = ranked.join(totals, "field").withColumns({"lower": F.col("before"), "higher": F.expr("deals - before - n")})
    row = F.struct("field", "number", "deals", "lower", "higher")
    found = numbers.join(standing, ["field", "number"]).groupBy("place").agg(F.collect_list(row).alias("rows"))
    return deals.join(found, "place").select("deal_id", F.inline("rows"))


def vendor_contacts(resolved: DataFrame, facts: DataFrame, categories: DataFrame) -> DataFrame:
    """One contact per phone number (digits only) of the deals' ZIPs: its names, trades and
    ZIPs, sorted, and the number of deals in those ZIPs."""
    deals = resolved.where("zip_clean is not null").groupBy(F.col("zip_clean").alias("zip")).agg(F.count("*").alias("deals"))
    trades = categories.where("job = 'vendors'").select("category")
    vendors = join_config(dedupe_vendors(vendor_candidates(facts)[0]), trades, ["category"], salt_by="zip")
    listed = vendors.join(deals, "zip").withColumn("phone", F.regexp_replace("phone", "[^0-9]", "")).where("phone != ''")
    sorted_set = lambda column, name: F.array_sort(F.collect_set(column)).alias(name)
    contacts = listed.groupBy("phone").agg(sorted_set("name", "names"), sorted_set("category", "trades"), sorted_set("zip", "zips"))
    served = listed.select("phone", "zip", "deals").distinct().groupBy("phone").agg(F.sum("deals").alias("deals"))
    return contacts.join(served, "phone")


def miles(distance: str) -> Column:
    """Miles of a distance text such as '2.4 mi' or '1,320 FT'; null for any other text."""
    bare = F.lower(F.regexp_replace(distance, "\\s", ""))
    parts = "^([0-9][0-9,]*(?:\\.[0-9]*)?|\\.[0-9]+)(mi|ft)$"
    amount = F.regexp_replace(F.regexp_extract(bare, parts, 1), ",", "").try_cast("double")
    return F.when(F.regexp_extract(bare, parts, 2) == "ft", amount / FEET_PER_MILE).otherwise(amount)


def nearest_amenities(deals: DataFrame, facts: DataFrame, categories: DataFrame, places: DataFrame) -> DataFrame:
    """Per deal with a known parcel address and amenity: how many places ``nearby_places``
    found, and the nearest one with its distance in miles (the first row on a tie)."""
    origins = facts.where("kind = 'origin_place' and field = 'origin_address'").select(F.col("request_key").alias("origin_url"))
    located = parcel_deals(deals).join(origins, "origin_url", "left_semi").select("deal_id", F.lit("places").alias("job"))
    wanted = join_config(located, categories.select("category", "job"), ["job"], salt_by="deal_id").drop("job")
    near = F.struct("miles", "row_no", "name", "address", "link")
    found = (
        places.withColumn("miles", miles("distance"))
        .groupBy("deal_id", "category")
        .agg(F.count_distinct("link").alias("places"), F.min(F.when(F.col("miles").isNotNull(), near)).alias("nearest"))
    )
    return wanted.join(found, ["deal_id", "category"], "left").select(
        "deal_id", "category", F.coalesce("places", F.lit(0).cast("long")).alias("places"),
        "nearest.name", "nearest.address", "nearest.link", "nearest.miles",
    )
