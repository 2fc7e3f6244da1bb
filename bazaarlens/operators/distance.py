"""Shipping distance metrics, with sellers and customers geocoded by zip code prefix."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    avg,
    col,
    cos,
    count,
    floor,
    radians,
    sin,
    sqrt,
    struct,
    when,
)

from bazaarlens.functions.delivery import delivery_days, is_delivered
from bazaarlens.functions.money import mean_amount
from bazaarlens.operators.joins import join_dimension
from bazaarlens.operators.windows import lower_medians
from bazaarlens.runtime.scratch import materialize

EARTH_RADIUS_KM = 6371


def zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """Compute each ``zip`` prefix's ``place`` as the lower medians of its distinct valid points.

    Medians make the coordinates robust to outliers.
    """
    points = (
        geolocation.selectExpr(
            "geolocation_zip_code_prefix AS zip",
            "geolocation_lat AS lat",
            "geolocation_lng AS lng",
        )
        .filter("zip IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180")
        .distinct()
    )
    axes = ["lat", "lng"]
    medians = lower_medians(
        points.unpivot("zip", axes, "axis", "value"), ["zip", "axis"], "value"
    )
    coordinates = [
        F.max(when(col("axis") == axis, col("value"))).alias(axis) for axis in axes
    ]
    return medians.groupBy("zip").agg(struct(*coordinates).alias("place"))


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km, which is numerically stable for nearby points."""

    def haversine(degrees: Column) -> Column:
        return sin(radians(degrees) / 2) ** 2

    cos_lat_product = cos(radians(start.lat)) * cos(radians(end.lat))
    hav_angle = haversine(end.lat - start.lat) + cos_lat_product * haversine(
        end.lng - start.lng
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(hav_angle > 1, 1.0).otherwise(hav_angle)))
    )


def delivery_by_distance(
    zip_locations: DataFrame,
    sellers: DataFrame,
    customers: DataFrame,
    orders: DataFrame,
    items: DataFrame,
    band_km: int = 100,
) -> DataFrame:
    """Summarize items, freight and delivery days of delivered orders by ascending distance band.

    Items with missing seller or customer coordinates are grouped into a null band.
    """
    zip_locations = materialize(zip_locations, "zip-places")

    def geocode(df: DataFrame, role: str) -> DataFrame:
        zip_prefixes = df.select(
            f"{role}_id", col(f"{role}_zip_code_prefix").alias("zip")
        )
        geocoded = join_dimension(zip_prefixes, zip_locations, "zip", "inner")
        return geocoded.select(f"{role}_id", col("place").alias(f"{role}_place"))

    delivered_orders = orders.filter(is_delivered())
    delivered_orders = delivered_orders.select(
        "order_id", "customer_id", delivery_days().alias("days")
    )
    destinations = join_dimension(
        delivered_orders, geocode(customers, "customer"), "customer_id"
    )
    delivered_items = join_dimension(items, destinations, "order_id", "inner")
    band = (floor(col("km") / band_km) * band_km).cast("int")
    return (
        join_dimension(
            delivered_items, geocode(sellers, "seller"), "seller_id", keys_from=items
        )
        .withColumn("km", great_circle_km(col("seller_place"), col("customer_place")))
        .groupBy(band.alias("distance_from_km"))
        .agg(
            count("*").alias("item_count"),
            avg("km").alias("avg_distance_km"),
            mean_amount("freight_value").alias("avg_freight_value"),
            avg("days").alias("avg_delivery_days"),
        )
        .orderBy("distance_from_km")
    )
