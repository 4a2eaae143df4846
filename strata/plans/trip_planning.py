"""Jobs that plan the taxi fleet from past trips: where taxis run short, how many are needed, and what a ride will cost."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from strata.functions.numeric import round_half_away, whole_number_between
from strata.functions.timeparse import parse_datetime_text
from strata.operators.dedupe import dedupe_rows
from strata.operators.occupancy import daily_peaks
from strata.plans.trips import COORDINATES, DROPOFF, DUCK_DATETIME, DUCK_ROUNDED, PICKUP, read_trips
from strata.workspace import new_dir

#: Trips picked up from this UTC time on are quoted; earlier ones are learned from.
QUOTED_FROM = "2009-12-01 00:00:00"

AREA_BALANCE_SQL = f"""
WITH trips AS (SELECT DISTINCT * FROM taxi_trips),
ends AS (
  SELECT {DUCK_DATETIME.format(c=PICKUP)} AS t, Start_Lon AS lon, Start_Lat AS lat, 1 AS pickup FROM trips
  UNION ALL
  SELECT {DUCK_DATETIME.format(c=DROPOFF)}, End_Lon, End_Lat, 0 FROM trips)
SELECT {DUCK_ROUNDED.format(c='lon', places=2)} AS area_lon, {DUCK_ROUNDED.format(c='lat', places=2)} AS area_lat, hour(t) AS hour,
       sum(pickup) AS pickups, count(*) - sum(pickup) AS dropoffs, count(*) - 2 * sum(pickup) AS balance
FROM ends
WHERE t IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND NOT (lon = 0 AND lat = 0)
GROUP BY ALL
"""

# Every pickup is compared with all trips of its vendor here, which only small tables allow.
FLEET_PEAK_SQL = f"""
WITH trips AS (
  SELECT vendor_name, {DUCK_DATETIME.format(c=PICKUP)} AS p, {DUCK_DATETIME.format(c=DROPOFF)} AS d
  FROM (SELECT DISTINCT * FROM taxi_trips) WHERE vendor_name IS NOT NULL),
spans AS (SELECT * FROM trips WHERE d > p),
times AS (SELECT vendor_name, p, count(*) AS trips FROM spans GROUP BY ALL),
busy AS (
  SELECT t.vendor_name, t.p, t.trips, count(*) AS running
  FROM times t JOIN spans s ON s.vendor_name = t.vendor_name AND s.p <= t.p AND s.d > t.p GROUP BY ALL)
SELECT vendor_name, CAST(p AS DATE) AS day, sum(trips) AS trips, max(running) AS peak, arg_min(p, (-running, p)) AS peak_at
FROM busy GROUP BY ALL
"""


def trips_area_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Pickups and dropoffs per area of 0.01 degrees and hour of day; areas short of taxis have a negative balance.

    Both ends of a trip count on their own.  An end without a readable time or a possible place is left out.
    """
    ends = [
        F.struct(F.col(time).alias("time"), F.col(lon).alias("lon"), F.col(lat).alias("lat"), F.lit(pickup).alias("pickup"))
        for time, lon, lat, pickup in ((PICKUP, "Start_Lon", "Start_Lat", 1), (DROPOFF, "End_Lon", "End_Lat", 0))
    ]
    known = F.col("lon").between(-180, 180) & F.col("lat").between(-90, 90) & ((F.col("lon") != 0) | (F.col("lat") != 0))
    placed = dedupe_rows(read_trips(spark, folder)).select(F.inline(F.array(*ends))).where(known & parse_datetime_text("time").isNotNull())
    # Adding zero turns a negative zero into zero.
    area = [(round_half_away(c, 2) + F.lit(0.0)).alias(f"area_{c}") for c in ("lon", "lat")]
    counts = placed.groupBy(*area, F.substring("time", 12, 2).cast("int").alias("hour")).agg(
        F.sum("pickup").alias("pickups"), F.sum(1 - F.col("pickup")).alias("dropoffs")
    )
    return counts.withColumn("balance", F.col("dropoffs") - F.col("pickups"))


def trips_fleet_peak(spark: SparkSession, folder: str) -> DataFrame:
    """Per vendor and day: trips started, the most taxis on the road at once, and when that was first reached."""
    trips = dedupe_rows(read_trips(spark, folder)).select("vendor_name", parse_datetime_text(PICKUP).alias("pickup"), parse_datetime_text(DROPOFF).alias("dropoff"))
    driven = trips.where("vendor_name IS NOT NULL AND dropoff > pickup")
    return daily_peaks(driven, "vendor_name", "pickup", "dropoff").withColumnRenamed("starts", "trips")


def learn_fares(trips: DataFrame) -> DataFrame:
    """The tariff behind some trips, as one row: ``base`` and ``per_mile`` of the line through their fares, and their ``mean_fare``."""
    return trips.agg(
        F.regr_intercept("Fare_Amt", "Trip_Distance").alias("base"),
        F.regr_slope("Fare_Amt", "Trip_Distance").alias("per_mile"),
        F.avg("Fare_Amt").alias("mean_fare"),
    )


def quote_fares(trips: DataFrame, tariff: Row) -> DataFrame:
    """Add ``estimated_fare`` from the distance; the mean fare where the tariff or the distance gives no number."""
    base, per_mile, mean_fare = (F.lit(tariff[c]).cast("double") for c in ("base", "per_mile", "mean_fare"))
    return trips.withColumn("estimated_fare", F.coalesce(F.nanvl(base + per_mile * F.col("Trip_Distance"), mean_fare), mean_fare))


def trips_fare_estimate(spark: SparkSession, folder: str, quoted_from: str = QUOTED_FROM) -> DataFrame:
    """Quotes for the trips from ``quoted_from`` on, by the tariff learned from all earlier ones and stored as a table."""
    usable = F.col("vendor_name").isNotNull() & whole_number_between("Passenger_Count", 1, 10)
    trips = dedupe_rows(read_trips(spark, folder).where(usable)).withColumn("pickup_time", parse_datetime_text(PICKUP))
    start = parse_datetime_text(F.lit(quoted_from))
    path = new_dir(spark, "fare_tariff")
    learn_fares(trips.where(F.col("pickup_time") < start)).write.parquet(path)
    later = trips.where(F.col("pickup_time") >= start).withColumn("Passenger_Count", F.col("Passenger_Count").cast("int"))
    columns = ["vendor_name", "pickup_time", "Passenger_Count", "Trip_Distance", *COORDINATES, "Fare_Amt"]
    return quote_fares(later.select(*columns), spark.read.parquet(path).first())
