"""For every item sold, the nearest seller who sells the same category."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.functions.columns import sql
from tidemart.plans.models import sql_over_models
from tidemart.plans.shipping import EARTH_RADIUS_KM, zip_places
from tidemart.session import stage_parquet

# Edges of the grids' cells in km, from the finest; places without a seller that near are compared with a whole category.
CELLS_KM = (4, 16, 64, 256)

_AXES = {
    "x": "cos(radians(lat)) * cos(radians(lng))",
    "y": "cos(radians(lat)) * sin(radians(lng))",
    "z": "sin(radians(lat))",
}


def _km_sql(a: str, b: str) -> str:
    """SQL text of the great-circle distance between places whose ``lat`` and ``lng`` have the prefixes ``a`` and ``b``."""
    return (
        f"{2 * EARTH_RADIUS_KM} * asin(least(1D, sqrt(pow(sin(radians({b}lat - {a}lat) / 2), 2)"
        f" + cos(radians({a}lat)) * cos(radians({b}lat)) * pow(sin(radians({b}lng - {a}lng) / 2), 2))))"
    )


def _cell(km: float) -> list:
    """Cell numbers of a place in a cubic grid."""
    return [sql(f"CAST(floor({EARTH_RADIUS_KM} * ({axis}) / {km}) AS INT)", name) for name, axis in _AXES.items()]


def _reachable(offered: DataFrame, km: float) -> DataFrame:
    """Per category and cell the array ``offers``: those of ``offered`` in that cell and the 26 around it."""
    around = offered.select("*", *_cell(km))
    for axis in _AXES:
        others = [c for c in around.columns if c != axis]
        around = around.select(*others, sql(f"explode(sequence({axis} - 1, {axis} + 1))", axis))
    # Only cells that the surface runs through can hold a place.
    from_centre = f"{km} * sqrt({' + '.join(f'pow({axis} + 0.5D, 2)' for axis in _AXES)})"
    on_surface = around.where(f"abs({from_centre} - {EARTH_RADIUS_KM}) <= {km}")
    return on_surface.groupBy("category", *_AXES).agg(sql("collect_list(struct(lat, lng, seller_id))", "offers"))


def nearest_sellers(wanted: DataFrame, offered: DataFrame) -> DataFrame:
    """For each row of ``wanted`` (``category, zip, lat, lng``) the nearest of ``offered``, which has ``seller_id`` too.

    Returns ``category, zip, nearest_seller_id, nearest_distance_km``, ties to the
    first seller id. One seller per category and place stands for all there. A fine
    grid is searched first: a seller found no further away than a cell's edge is the
    nearest, since all others that near lie in the cells around. Only places without
    one go on to a coarser grid. Each place meets the sellers around it as one array,
    so the pairs compared are neither shuffled nor sorted.
    """
    offered = stage_parquet(offered.groupBy("category", "lat", "lng").agg(F.min("seller_id").alias("seller_id")), "offers")
    left, found = wanted.select("category", "zip", "lat", "lng"), None
    km_to_offer = _km_sql("", "s.")
    nearest = sql(f"array_min(transform(offers, s -> struct({km_to_offer} AS km, s.seller_id AS seller_id)))", "best")
    for km in (*CELLS_KM, None):
        if km:
            met = left.select("*", *_cell(km)).join(_reachable(offered, km), ["category", *_AXES], "left")
        else:
            everywhere = offered.groupBy("category").agg(sql("collect_list(struct(lat, lng, seller_id))", "offers"))
            met = left.join(everywhere, "category")
        searched = stage_parquet(met.select("category", "zip", "lat", "lng", nearest), "nearest-sellers")
        near = f"coalesce(best.km <= {km}, false)" if km else "true"
        best = searched.where(near).select(
            "category", "zip", sql("best.seller_id", "nearest_seller_id"), sql("best.km", "nearest_distance_km")
        )
        found = best if found is None else found.unionByName(best)
        left = searched.where(f"NOT {near}").drop("best")
    return found


def nearer_seller_options(fct: DataFrame, buyers: DataFrame, sellers: DataFrame, zip_geolocation: DataFrame) -> DataFrame:
    """Per item its seller's distance from the buyer and the nearest seller of the same category.

    Items without category, and those whose buyer or seller has no known place, are left out.
    """
    places = stage_parquet(zip_places(zip_geolocation).where("lat IS NOT NULL AND lng IS NOT NULL"), "zip-places")
    buyer = buyers.select("customer_id", sql("customer_zip_code_prefix", "zip")).join(places, "zip")
    seller = sellers.select("seller_id", sql("seller_zip_code_prefix", "zip")).join(places, "zip")
    items = fct.where("product_category_name IS NOT NULL").select(
        "order_item_key", "customer_id", "seller_id", sql("product_category_name", "category")
    )
    items = stage_parquet(
        items.join(buyer.select("customer_id", "zip", sql("lat", "b_lat"), sql("lng", "b_lng")), "customer_id")
        .join(seller.select("seller_id", sql("zip", "s_zip"), sql("lat", "s_lat"), sql("lng", "s_lng")), "seller_id"),
        "placed-items",
    )
    wanted = items.select("category", "zip", sql("b_lat", "lat"), sql("b_lng", "lng")).distinct()
    # A seller without a buyer in a known place still offers its category.
    selling = fct.where("product_category_name IS NOT NULL").select(sql("product_category_name", "category"), "seller_id").distinct()
    nearest = nearest_sellers(wanted, selling.join(seller, "seller_id"))
    return items.join(nearest, ["category", "zip"]).select(
        "order_item_key", "seller_id", sql(_km_sql("b_", "s_"), "distance_km"), "nearest_seller_id", "nearest_distance_km"
    )


# Reference statement in DuckDB SQL over the raw tables: every seller of the category is compared.
NEARER_SELLER_OPTIONS_SQL = sql_over_models(
    f""", places AS (
    SELECT geolocation_zip_code_prefix AS zip, median(geolocation_lat) AS lat, median(geolocation_lng) AS lng
    FROM zip_geolocation GROUP BY 1
), located AS (
    SELECT seller_id, lat AS s_lat, lng AS s_lng FROM sellers JOIN places ON zip = seller_zip_code_prefix
), items AS (
    SELECT order_item_key, product_category_name AS category, seller_id, lat AS b_lat, lng AS b_lng, {_km_sql("b_", "s_").replace("1D", "1.0")} AS km
    FROM fact JOIN buyers USING (customer_id) JOIN places ON zip = customer_zip_code_prefix JOIN located USING (seller_id)
    WHERE product_category_name IS NOT NULL
), offers AS (SELECT DISTINCT product_category_name AS category, l.* FROM fact JOIN located l USING (seller_id)),
compared AS (
    SELECT order_item_key, i.seller_id, km, o.seller_id AS other, {_km_sql("b_", "o_").replace("1D", "1.0")} AS other_km
    FROM items i JOIN (SELECT category, seller_id, s_lat AS o_lat, s_lng AS o_lng FROM offers) o USING (category)
)
SELECT order_item_key, any_value(seller_id) AS seller_id, any_value(km) AS distance_km,
    arg_min(other, (other_km, other)) AS nearest_seller_id, min(other_km) AS nearest_distance_km
FROM compared GROUP BY 1"""
)
