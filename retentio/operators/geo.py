"""Geography: zip centroids, seller-to-customer distances and city name cleanup."""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retentio.functions import expressions as X
from retentio.operators import staging
from retentio.operators.sequence import materialize
from retentio.operators.staging import with_staging

# Bounding box of the country the marketplace serves; points outside it are outliers.
LAT_RANGE = (-34.0, 6.0)
LNG_RANGE = (-74.0, -34.0)
EARTH_RADIUS_KM = 6371.0


def zip_centroids(raw_geolocation: DataFrame) -> DataFrame:
    """Mean position per zip prefix over in-country points, with the most frequent state.

    Per-(zip, state) counts are combined on the map side; the state pick is a
    window over those counts (a handful of states per zip).
    """
    g = raw_geolocation.where(
        F.col("geolocation_lat").between(*LAT_RANGE) & F.col("geolocation_lng").between(*LNG_RANGE)
    )
    per_state = g.groupBy(
        F.col("geolocation_zip_code_prefix").alias("zip_code"), F.col("geolocation_state").alias("state")
    ).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("geolocation_lat").alias("_lat"),
        F.sum("geolocation_lng").alias("_lng"),
    )
    w = Window.partitionBy("zip_code")
    pick = Window.partitionBy("zip_code").orderBy(F.desc("_n"), F.asc_nulls_last("state"))
    ranked = per_state.select(
        "zip_code", "state",
        F.sum("_n").over(w).alias("points"),
        F.sum("_lat").over(w).alias("_slat"),
        F.sum("_lng").over(w).alias("_slng"),
        F.row_number().over(pick).alias("_rn"),
    )
    return ranked.where(F.col("_rn") == 1).select(
        "zip_code",
        (F.col("_slat") / F.col("points")).alias("lat"),
        (F.col("_slng") / F.col("points")).alias("lng"),
        F.col("points").cast("bigint"),
        "state",
    )


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Great-circle distance in km on a sphere of radius 6371 km."""
    r = math.pi / 180.0
    dlat = (lat2 - lat1) * r / 2
    dlng = (lng2 - lng1) * r / 2
    a = F.sin(dlat) ** 2 + F.cos(lat1 * r) * F.cos(lat2 * r) * F.sin(dlng) ** 2
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.sqrt(a))


#: Sides of grid cells in degrees, from small to one that covers the country with its neighbours.
CELL_SIDES = (0.05, 0.2, 0.8, 3.2, 12.8, 51.2)


def nearest_sellers(zip_codes: DataFrame, raw_sellers: DataFrame, centroids: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` sellers closest to each zip code in ``zip_codes``: zip_code, rank, seller_id, distance_km.

    Distances are measured only to sellers in a zip code's own grid cell and
    the eight around it. If the k-th of them is nearer than anything beyond
    those cells can be, the answer is final; the other zip codes are tried
    again with larger cells. So crowded areas are compared in small cells and
    empty ones in large cells. Zip codes and sellers without a point are left
    out. Of the sellers of one zip code only the first ``k`` can matter.
    """
    first_ids = Window.partitionBy("seller_zip_code_prefix").orderBy("seller_id")
    sellers = raw_sellers.withColumn("_place", F.row_number().over(first_ids)).where(F.col("_place") <= k)
    sellers = sellers.join(centroids, F.col("seller_zip_code_prefix") == F.col("zip_code")).select(
        "seller_id", F.col("lat").alias("seller_lat"), F.col("lng").alias("seller_lng")
    )
    open_zips = zip_codes.select("zip_code").distinct().join(centroids.select("zip_code", "lat", "lng"), "zip_code")
    results = []
    for side in CELL_SIDES:
        cell = lambda x: F.floor(x / side)
        around = lambda x: F.explode(F.sequence(cell(F.col(x)) - 1, cell(F.col(x)) + 1))
        tried = open_zips.withColumn("row", around("lat")).withColumn("column", around("lng"))
        placed = sellers.withColumn("row", cell(F.col("seller_lat"))).withColumn("column", cell(F.col("seller_lng")))
        distance = haversine_km(F.col("lat"), F.col("lng"), F.col("seller_lat"), F.col("seller_lng"))
        by_distance = Window.partitionBy("zip_code").orderBy("distance_km", "seller_id")
        nearest = (
            tried.join(placed, ["row", "column"]).select("zip_code", "lat", "seller_id", distance.alias("distance_km"))
            .withColumn("rank", F.row_number().over(by_distance)).where(F.col("rank") <= k)
        )
        if side == CELL_SIDES[-1]:
            results.append(nearest.select("zip_code", "rank", "seller_id", "distance_km"))
            break
        beyond = F.lit(EARTH_RADIUS_KM) * F.asin(F.cos(F.radians("lat")) * math.sin(math.radians(side)))
        final = nearest.where((F.col("rank") == k) & (F.col("distance_km") < beyond)).select("zip_code")
        settled = materialize(nearest.join(final, "zip_code", "left_semi").select("zip_code", "rank", "seller_id", "distance_km"))
        results.append(settled)
        open_zips = open_zips.join(settled.select("zip_code").distinct(), "zip_code", "left_anti")
    return functools.reduce(DataFrame.unionByName, results)


def order_distance(lines: DataFrame, customers: DataFrame, raw_sellers: DataFrame,
                   centroids: DataFrame) -> DataFrame:
    """Seller-to-customer distance for every line of a kept order (NULL when a point is missing)."""
    c = centroids.select("zip_code", "lat", "lng")
    cust = customers.select("customer_id", F.col("zip_code").alias("customer_zip"))
    sell = raw_sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("seller_zip"))
    j = (
        lines.select("order_id", F.col("item_sequence").alias("order_item_id"), "seller_id", "customer_id")
        .join(cust, "customer_id", "left")
        .join(sell, "seller_id", "left")
        .join(c.select(F.col("zip_code").alias("customer_zip"), F.col("lat").alias("_clat"),
                       F.col("lng").alias("_clng")), "customer_zip", "left")
        .join(c.select(F.col("zip_code").alias("seller_zip"), F.col("lat").alias("_slat"),
                       F.col("lng").alias("_slng")), "seller_zip", "left")
    )
    return j.select(
        "order_id", "order_item_id", "seller_id", "customer_zip", "seller_zip",
        haversine_km(F.col("_slat"), F.col("_slng"), F.col("_clat"), F.col("_clng")).alias("distance_km"),
    )


def city_spellings(raw_customers: DataFrame, raw_sellers: DataFrame,
                   raw_geolocation: DataFrame) -> DataFrame:
    """Every non-NULL city value with its row's state code (trimmed, upper-cased)."""
    def part(df, city, state):
        return df.select(
            F.upper(F.trim(F.col(state))).alias("state_code"), F.col(city).alias("city")
        ).where(F.col("city").isNotNull())

    return (
        part(raw_customers, "customer_city", "customer_state")
        .unionByName(part(raw_sellers, "seller_city", "seller_state"))
        .unionByName(part(raw_geolocation, "geolocation_city", "geolocation_state"))
    )


def city_name_cleanup(spellings: DataFrame) -> DataFrame:
    """Map each written city to one canonical form per state, ignoring case, accents and blanks.

    The canonical form of a (state, key) group is its most frequent trimmed
    lower-case form, ties to the smallest. Counting is per distinct spelling,
    so the window only ranks a group's few spellings.
    """
    written = spellings.groupBy("state_code", "city").agg(F.count(F.lit(1)).alias("rows"))
    form = F.lower(F.trim(F.col("city")))
    key = X.strip_accents(F.regexp_replace(form, r"\s+", " "))
    keyed = written.select("state_code", "city", "rows", form.alias("form"), key.alias("key"))
    forms = keyed.groupBy("state_code", "key", "form").agg(F.sum("rows").alias("_n"))
    pick = Window.partitionBy("state_code", "key").orderBy(F.desc("_n"), F.asc("form"))
    canon = forms.withColumn("_rn", F.row_number().over(pick)).where(F.col("_rn") == 1).select(
        F.col("state_code").alias("_s"), F.col("key").alias("_k"), F.col("form").alias("canonical")
    )
    j = keyed.join(
        canon, keyed["state_code"].eqNullSafe(canon["_s"]) & (keyed["key"] == canon["_k"]), "left"
    )
    return j.select("state_code", "city", "canonical", F.col("rows").cast("bigint"))


ZIP_CENTROIDS_SQL = """
WITH g AS (
    SELECT * FROM raw_geolocation
    WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34
),
st AS (
    SELECT geolocation_zip_code_prefix AS zip_code, geolocation_state AS state, count(*) AS n
    FROM g GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY geolocation_zip_code_prefix
                               ORDER BY count(*) DESC, geolocation_state NULLS LAST) = 1
)
SELECT g.geolocation_zip_code_prefix AS zip_code, avg(geolocation_lat) AS lat,
       avg(geolocation_lng) AS lng, count(*) AS points, any_value(st.state) AS state
FROM g JOIN st ON g.geolocation_zip_code_prefix = st.zip_code
GROUP BY 1
"""

ORDER_DISTANCE_SQL = with_staging("""
g AS (
    SELECT * FROM raw_geolocation
    WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34
),
cz AS (
    SELECT geolocation_zip_code_prefix AS zip, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
    FROM g GROUP BY 1
),
l AS (
    SELECT i.order_id, i.item_sequence AS order_item_id, i.seller_id, c.zip_code AS customer_zip,
           s.seller_zip_code_prefix AS seller_zip
    FROM stg_order_items i JOIN stg_orders o ON i.order_id = o.order_id
    LEFT JOIN stg_customers c ON o.customer_id = c.customer_id
    LEFT JOIN raw_sellers s ON i.seller_id = s.seller_id
)
SELECT l.*, 2 * 6371.0 * asin(sqrt(
         pow(sin(radians(a.lat - b.lat) / 2), 2)
         + cos(radians(b.lat)) * cos(radians(a.lat)) * pow(sin(radians(a.lng - b.lng) / 2), 2)))
       AS distance_km
FROM l LEFT JOIN cz a ON l.customer_zip = a.zip LEFT JOIN cz b ON l.seller_zip = b.zip
""")

NEAREST_SELLERS_SQL = with_staging("""
points AS (
    SELECT geolocation_zip_code_prefix AS zip_code, avg(geolocation_lat) AS lat, avg(geolocation_lng) AS lng
    FROM raw_geolocation
    WHERE geolocation_lat BETWEEN -34 AND 6 AND geolocation_lng BETWEEN -74 AND -34 GROUP BY 1
),
pairs AS (
    SELECT a.zip_code, s.seller_id,
           2 * 6371 * asin(sqrt(sin(radians(q.lat - p.lat) / 2) ** 2
                                + cos(radians(p.lat)) * cos(radians(q.lat)) * sin(radians(q.lng - p.lng) / 2) ** 2)) AS distance_km
    FROM (SELECT DISTINCT zip_code FROM stg_customers) a
    JOIN points p USING (zip_code)
    CROSS JOIN (raw_sellers s JOIN points q ON s.seller_zip_code_prefix = q.zip_code)
)
SELECT zip_code, CAST(row_number() OVER (PARTITION BY zip_code ORDER BY distance_km, seller_id) AS INTEGER) AS rank,
       seller_id, distance_km
FROM pairs QUALIFY rank <= 3
""")
