"""Location-based vendor recommendations using distance and delivery coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dishlane.operators.frames import filter_not_null
from dishlane.operators.joins import lookup
from dishlane.operators.spatial import POINT, nearest_sites, site_coverage
from dishlane.recommend.popularity import leading_vendor, vendor_popularity
from dishlane.runtime import materialize
from dishlane.sources.schemas import ADDRESS


def get_open_vendor_sites(vendors: DataFrame) -> DataFrame:
    """Return open vendors as sites, using their delivery radius as ``reach_km``."""
    return vendors.filter(F.col("is_open") == 1).withColumnsRenamed(
        {"id": "site_id", "serving_distance": "reach_km"}
    )


def nearest_open_vendors(
    locations: DataFrame, vendors: DataFrame, k: int = 5, max_km: float = 20.0
) -> DataFrame:
    """Return the ``k`` nearest open vendors within ``max_km`` of each distinct location with a non-null key."""
    requests = filter_not_null(locations, *ADDRESS).select(*ADDRESS, *POINT)
    nearest = nearest_sites(
        requests,
        get_open_vendor_sites(vendors).withColumn("reach_km", F.lit(max_km)),
        k,
    )
    return lookup(requests.distinct(), nearest, POINT, "inner").select(
        *ADDRESS,
        *POINT,
        F.col("site_rank").alias("vendor_rank"),
        F.col("site_id").alias("vendor_id"),
        "distance_km",
    )


def recommend_by_local_popularity(
    locations: DataFrame, vendors: DataFrame, orders: DataFrame
) -> DataFrame:
    """For each location row, recommend the most ordered of the ``n_serving`` open vendors that deliver there.

    Locations without coverage fall back to the most popular vendor overall, with a null distance.
    """
    popularity = materialize(vendor_popularity(orders))
    sites = (
        get_open_vendor_sites(vendors)
        .join(popularity.toDF("site_id", "priority"), "site_id", "left")
        .fillna(0, "priority")
    )
    return lookup(locations, site_coverage(locations, sites), POINT).select(
        *ADDRESS,
        F.coalesce("site_id", F.lit(leading_vendor(popularity))).alias("vendor_id"),
        "distance_km",
        F.coalesce("n_sites", F.lit(0)).alias("n_serving"),
    )
