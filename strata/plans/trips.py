"""Jobs over the taxi trip export: statistics, cleaning, row changes and layouts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strata.functions.numeric import round_half_away, whole_number_between
from strata.functions.text import lower_case
from strata.functions.timeparse import minutes_between, month_of, parse_datetime_text, year_of_datetime_text
from strata.functions.udfs import minutes_between_udf
from strata.operators import layout
from strata.operators.dedupe import dedupe_rows, row_counts_by
from strata.sources import snapshots as snap
from strata.sources.files import read_named, read_partitioned, replace_partitions, write_partitioned
from strata.workspace import new_dir

PICKUP = "Trip_Pickup_DateTime"
DROPOFF = "Trip_Dropoff_DateTime"
COORDINATES = ["Start_Lon", "Start_Lat", "End_Lon", "End_Lat"]
NO_PASSENGERS = "Passenger_Count = 0"
# Months whose trips were delivered a second time, without repeated rows.
CORRECTED_MONTHS = ["2009-01", "2009-02", "2009-03"]
# Lower-case payment types of the export and the name each is reported under.
PAYMENTS = [("cash", "Cash"), ("credit", "Credit"), ("no charge", "No Charge"), ("dispute", "Dispute")]

# DuckDB form of the datetime text parser (same shape rule, then a checked parse).
DUCK_DATETIME = (
    "CASE WHEN regexp_matches({c}, '^\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,9}})?$') "
    "THEN TRY_CAST({c} AS TIMESTAMP) END"
)

TRIP_DURATION_SQL = f"""
WITH t AS (SELECT {DUCK_DATETIME.format(c='Trip_Pickup_DateTime')} AS p, {DUCK_DATETIME.format(c='Trip_Dropoff_DateTime')} AS d
           FROM taxi_trips),
     q AS (SELECT (epoch(date_trunc('second', d)) - epoch(date_trunc('second', p))) / 60.0 AS m
           FROM t WHERE year(p) = 2009)
SELECT CAST(2009 AS INTEGER) AS year, count(m) AS trips, avg(m) AS mean_minutes, stddev_samp(m) AS stddev_minutes,
       min(m) AS min_minutes, max(m) AS max_minutes FROM q
"""

TRIPS_PER_YEAR_SQL = f"""
SELECT CAST(year({DUCK_DATETIME.format(c='Trip_Pickup_DateTime')}) AS INTEGER) AS pickup_year, count(*) AS trips
FROM taxi_trips GROUP BY ALL
"""

NO_PASSENGERS_BY_VENDOR_SQL = """
SELECT vendor_name, count(*) AS trips FROM taxi_trips WHERE Passenger_Count = 0 GROUP BY vendor_name
"""

ROW_COUNTS_BY_VENDOR_SQL = """
SELECT vendor_name, sum(c) AS row_count, count(*) AS distinct_rows, sum(c) - count(*) AS duplicate_rows
FROM (SELECT *, count(*) AS c FROM taxi_trips GROUP BY ALL) GROUP BY vendor_name
"""

TRIPS_DEDUPE_SQL = "SELECT DISTINCT * FROM taxi_trips"
# DuckDB rounds the binary double; round its shortest decimal text instead, halves away from zero.
DUCK_ROUNDED = "CAST(round(CAST(CAST({c} AS VARCHAR) AS DECIMAL(38, 12)), {places}) AS DOUBLE)"
TRIPS_CLEAN_SQL = f"""
SELECT DISTINCT vendor_name,
       {DUCK_DATETIME.format(c='Trip_Pickup_DateTime')} AS Trip_Pickup_DateTime,
       {DUCK_DATETIME.format(c='Trip_Dropoff_DateTime')} AS Trip_Dropoff_DateTime,
       CAST(Passenger_Count AS INTEGER) AS Passenger_Count, Trip_Distance,
       {DUCK_ROUNDED.format(c='Start_Lon', places=4)} AS Start_Lon, {DUCK_ROUNDED.format(c='Start_Lat', places=4)} AS Start_Lat, Rate_Code, store_and_forward,
       {DUCK_ROUNDED.format(c='End_Lon', places=4)} AS End_Lon, {DUCK_ROUNDED.format(c='End_Lat', places=4)} AS End_Lat, lower(Payment_Type) AS Payment_Type,
       Fare_Amt, surcharge, mta_tax, Tip_Amt, Tolls_Amt, Total_Amt
FROM taxi_trips
WHERE vendor_name IS NOT NULL AND Passenger_Count = floor(Passenger_Count) AND Passenger_Count BETWEEN 1 AND 10
"""
TRIPS_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', Trip_Pickup_DateTime) AS DATE) AS pickup_month,
       CASE trim(Payment_Type) WHEN 'cash' THEN 'Cash' WHEN 'credit' THEN 'Credit'
            WHEN 'no charge' THEN 'No Charge' WHEN 'dispute' THEN 'Dispute' END AS payment,
       count(*) AS trips, sum(Total_Amt) AS revenue, sum(Tip_Amt) AS tips
FROM ({TRIPS_CLEAN_SQL}) GROUP BY ALL
"""
TRIPS_TABLE_SQL = "SELECT * FROM taxi_trips"
TRIPS_MONTH_RELOAD_SQL = f"""
WITH months AS (SELECT strftime({DUCK_DATETIME.format(c='Trip_Pickup_DateTime')}, '%Y-%m') AS pickup_month, * FROM taxi_trips)
SELECT * FROM months WHERE coalesce(pickup_month NOT IN ('2009-01', '2009-02', '2009-03'), true)
UNION ALL
SELECT DISTINCT * FROM months WHERE pickup_month IN ('2009-01', '2009-02', '2009-03')
"""
TRIPS_DELETE_NO_PASSENGERS_SQL = "SELECT * FROM taxi_trips WHERE NOT coalesce(Passenger_Count = 0, false)"
TRIPS_MARK_NO_PASSENGERS_SQL = """
SELECT * REPLACE (CASE WHEN Passenger_Count = 0 THEN -1.0 ELSE Passenger_Count END AS Passenger_Count)
FROM taxi_trips
"""
TRIPS_VENDOR_LOOKUP_SQL = "SELECT * FROM taxi_trips WHERE vendor_name = 'VTS' AND Passenger_Count = 0"


def read_trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "taxi_trips")


def trip_minutes(trips: DataFrame, method: str = "native") -> DataFrame:
    """Add ``pickup``, ``dropoff`` (parsed) and ``minutes``, natively or through a Python UDF."""
    parsed = trips.select(parse_datetime_text(PICKUP).alias("pickup"), parse_datetime_text(DROPOFF).alias("dropoff"))
    if method == "udf":
        minutes = minutes_between_udf(F.col("pickup"), F.col("dropoff"))
    elif method == "native":
        minutes = minutes_between("pickup", "dropoff")
    else:
        raise ValueError(f"unknown method {method!r}")
    return parsed.withColumn("minutes", minutes)


def duration_stats(trips: DataFrame, year: int, method: str = "native") -> DataFrame:
    """Count, mean, sample standard deviation, min and max of trip minutes for pickups in ``year``."""
    # A range on the raw text reaches the scan, and is the year in UTC once the text is known to parse.
    inside = (F.col(PICKUP) >= f"{year:04d}-") & (F.col(PICKUP) < f"{year + 1:04d}-")
    timed = trip_minutes(trips.where(inside), method).where(F.col("pickup").isNotNull())
    m = F.col("minutes")
    return timed.agg(
        F.lit(year).cast("int").alias("year"),
        F.count(m).cast("bigint").alias("trips"),
        F.avg(m).cast("double").alias("mean_minutes"),
        F.stddev_samp(m).cast("double").alias("stddev_minutes"),
        F.min(m).cast("double").alias("min_minutes"),
        F.max(m).cast("double").alias("max_minutes"),
    )


def trip_duration_stats(spark: SparkSession, folder: str, year: int = 2009, method: str = "native") -> DataFrame:
    """Duration statistics for trips picked up in ``year`` (default 2009)."""
    return duration_stats(read_trips(spark, folder), year, method)


def trip_duration_stats_udf(spark: SparkSession, folder: str, year: int = 2009) -> DataFrame:
    """The same statistics computed through the Arrow Python UDF, for comparison."""
    return duration_stats(read_trips(spark, folder), year, "udf")


def clean_trips(trips: DataFrame) -> DataFrame:
    """The six cleaning rules; duplicates are removed last, after values are normalised."""
    kept = trips.where(F.col("vendor_name").isNotNull() & whole_number_between("Passenger_Count", 1, 10))
    cols = []
    for name in trips.columns:
        if name == "Passenger_Count":
            cols.append(F.col(name).cast("int").alias(name))
        elif name in (PICKUP, DROPOFF):
            cols.append(parse_datetime_text(name).alias(name))
        elif name in COORDINATES:
            cols.append(round_half_away(name, 4).alias(name))
        elif name == "Payment_Type":
            cols.append(lower_case(name).alias(name))
        else:
            cols.append(F.col(name))
    return dedupe_rows(kept.select(*cols))


def trips_clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_trips(read_trips(spark, folder))


def trips_monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Clean trips, revenue and tips per pickup month and payment method; unknown methods and unreadable months are NULL."""
    payments = spark.createDataFrame(PAYMENTS, "payment_key string, payment string")
    trips = trips_clean(spark, folder).withColumn("payment_key", F.trim("Payment_Type"))
    named = trips.join(F.broadcast(payments), "payment_key", "left")
    return named.groupBy(month_of(PICKUP).alias("pickup_month"), "payment").agg(
        F.count(F.lit(1)).cast("bigint").alias("trips"), F.sum("Total_Amt").alias("revenue"), F.sum("Tip_Amt").alias("tips")
    )


def trips_per_pickup_year(spark: SparkSession, folder: str) -> DataFrame:
    """Trips per pickup year; unparseable pickups form a NULL year."""
    trips = read_trips(spark, folder)
    year = year_of_datetime_text(PICKUP).alias("pickup_year")
    return trips.groupBy(year).agg(F.count(F.lit(1)).cast("bigint").alias("trips"))


def trips_no_passengers_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """Trips recorded with zero passengers, per vendor."""
    trips = read_trips(spark, folder).where(F.expr(NO_PASSENGERS))
    return trips.groupBy("vendor_name").agg(F.count(F.lit(1)).cast("bigint").alias("trips"))


def trip_row_counts_by_vendor(spark: SparkSession, folder: str) -> DataFrame:
    """All, distinct and duplicate rows per vendor."""
    return row_counts_by(read_trips(spark, folder), "vendor_name")


def trips_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return dedupe_rows(read_trips(spark, folder))


def trips_versioned(spark: SparkSession, folder: str) -> str:
    """The trip table as version 0 of a versioned table; returns its root."""
    root = new_dir(spark, "trip_table")
    snap.write_version(read_trips(spark, folder), root)
    return root


def trips_delete_no_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Delete zero-passenger trips as version 1; NULL counts stay."""
    root = trips_versioned(spark, folder)
    snap.delete_rows(spark, root, NO_PASSENGERS)
    return snap.read_version(spark, root)


def trips_mark_no_passengers(spark: SparkSession, folder: str) -> DataFrame:
    """Set zero passenger counts to -1 as version 1."""
    root = trips_versioned(spark, folder)
    snap.update_rows(spark, root, NO_PASSENGERS, {"Passenger_Count": -1.0})
    return snap.read_version(spark, root)


def write_by_vendor(spark: SparkSession, folder: str) -> tuple[str, DataFrame]:
    trips = read_trips(spark, folder)
    path = new_dir(spark, "trips_by_vendor")
    write_partitioned(trips, path, ["vendor_name"])
    return path, trips


def trips_vendor_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """Write one folder per vendor (NULL included) and read the dataset back."""
    path, trips = write_by_vendor(spark, folder)
    return read_partitioned(spark, path, trips.schema)


def trips_vendor_lookup(spark: SparkSession, folder: str, vendor: str = "VTS") -> DataFrame:
    """Zero-passenger trips of one vendor, reading only that vendor's folder."""
    path, trips = write_by_vendor(spark, folder)
    return read_partitioned(spark, path, trips.schema, only={"vendor_name": vendor}).where(NO_PASSENGERS)


def trips_vendor_lookup_unpartitioned(spark: SparkSession, folder: str, vendor: str = "VTS", n: int = 8) -> DataFrame:
    """The same lookup on a copy shuffled into ``n`` files without vendor folders (scans every file)."""
    trips = read_trips(spark, folder)
    path = new_dir(spark, "trips_repartitioned")
    layout.write_repartitioned(trips, path, n)
    data = spark.read.schema(trips.schema).parquet(path)
    return data.where((F.col("vendor_name") == vendor) & F.expr(NO_PASSENGERS))


def pickup_month() -> Column:
    """The month of a trip as ``yyyy-MM``; NULL if its pickup time can't be read."""
    return F.when(parse_datetime_text(PICKUP).isNotNull(), F.left(PICKUP, F.lit(7)))


def deliver_months(trips: DataFrame, path: str) -> None:
    """Take a delivery of whole months into the trip table at ``path``: it replaces their rows and no others.

    Trips without a readable pickup time form a delivery of their own.  Delivering a month again with the same rows changes nothing.
    """
    replace_partitions(trips.select(pickup_month().alias("pickup_month"), "*"), path, ["pickup_month"])


def trips_month_reload(spark: SparkSession, folder: str, corrected: list[str] = CORRECTED_MONTHS) -> DataFrame:
    """The trip table after every month was delivered, and the corrected ones once more without repeated rows."""
    trips = read_trips(spark, folder)
    path = new_dir(spark, "trips_by_month")
    for (month,) in trips.select(pickup_month()).distinct().collect():
        # The text itself is tested too, so that the scan can skip other months.
        starts = F.lit(True) if month is None else F.col(PICKUP).startswith(month)
        deliver_months(trips.where(starts & pickup_month().eqNullSafe(F.lit(month))), path)
    for month in corrected:
        deliver_months(dedupe_rows(trips.where(F.col(PICKUP).startswith(month) & (pickup_month() == month))), path)
    return read_partitioned(spark, path, StructType([StructField("pickup_month", StringType()), *trips.schema]))


def trips_layout_report(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, files and bytes per vendor folder of the vendor-partitioned dataset."""
    path, trips = write_by_vendor(spark, folder)
    return layout.layout_report(spark, path, ["vendor_name"], trips.schema)


def trips_repartitioned_write(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Rewrite into exactly ``n`` evenly filled files; one row per file with its row count."""
    path = new_dir(spark, "trips_repartitioned")
    layout.write_repartitioned(read_trips(spark, folder), path, n)
    return layout.file_stats(spark, path).select("rows_in_file")


def trips_coalesced_write(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Rewrite into at most ``n`` files without a shuffle; one row per file."""
    path = new_dir(spark, "trips_coalesced")
    layout.write_coalesced(read_trips(spark, folder), path, n)
    return layout.file_stats(spark, path).select("rows_in_file")


def trips_range_clustered_write(spark: SparkSession, folder: str, n: int = 8, col: str = PICKUP) -> DataFrame:
    """Range-clustered rewrite on pickup text; per file its row count and key range."""
    path = new_dir(spark, "trips_clustered")
    layout.write_range_clustered(read_trips(spark, folder), path, col, n)
    stats = layout.file_stats(spark, path, [col])
    return stats.select("rows_in_file", F.col(f"min_{col}").alias("min_key"), F.col(f"max_{col}").alias("max_key"))


def trips_sorted_within_files(spark: SparkSession, folder: str, col: str = PICKUP) -> DataFrame:
    """Rewrite with rows sorted inside each file by pickup text; read back."""
    trips = read_trips(spark, folder)
    path = new_dir(spark, "trips_sorted")
    layout.write_sorted_within_files(trips, path, [col])
    return spark.read.schema(trips.schema).parquet(path)


def trips_zorder_layout(spark: SparkSession, folder: str, n: int = 8) -> DataFrame:
    """Z-order rewrite on start longitude and latitude; per file its rows and coordinate ranges."""
    path = new_dir(spark, "trips_zorder")
    layout.write_zordered(read_trips(spark, folder), path, ["Start_Lon", "Start_Lat"], n)
    stats = layout.file_stats(spark, path, ["Start_Lon", "Start_Lat"])
    return stats.select("rows_in_file", "min_Start_Lon", "max_Start_Lon", "min_Start_Lat", "max_Start_Lat")


def trips_zorder_skipping(spark: SparkSession, folder: str, n: int = 16, share: float = 0.2) -> DataFrame:
    """Files a box query on start longitude and latitude must read, Z-ordered versus unordered layout.

    The box spans the middle ``share`` of each coordinate's distribution
    (approximate percentiles).  Per layout: files written, files whose
    coordinate ranges meet the box, and rows inside the box (equal for both).
    """
    trips = read_trips(spark, folder)
    cols = ["Start_Lon", "Start_Lat"]
    lo_q, hi_q = 0.5 - share / 2, 0.5 + share / 2
    q = trips.agg(*[F.percentile_approx(c, [lo_q, hi_q], 10000).alias(c) for c in cols]).collect()[0]
    box = {c: (float(q[c][0]), float(q[c][1])) for c in cols}
    inside = F.lit(True)
    for c, (lo, hi) in box.items():
        inside = inside & F.col(c).between(lo, hi)
    results = []
    for name, write in (
        ("zorder", lambda p: layout.write_zordered(trips, p, cols, n)),
        ("unordered", lambda p: layout.write_repartitioned(trips, p, n)),
    ):
        path = new_dir(spark, f"trips_{name}")
        write(path)
        stats = layout.files_to_scan(layout.file_stats(spark, path, cols), box)
        per_layout = stats.agg(
            F.count(F.lit(1)).cast("bigint").alias("files"),
            F.count_if("overlaps").cast("bigint").alias("files_to_scan"),
        )
        rows = spark.read.parquet(path).where(inside).agg(F.count(F.lit(1)).cast("bigint").alias("rows_in_box"))
        results.append(per_layout.crossJoin(rows).select(F.lit(name).alias("layout"), "*"))
    return results[0].unionByName(results[1])


def trips_compaction(spark: SparkSession, folder: str, target_bytes: int = 256 * 1024, rows_per_file: int = 200) -> DataFrame:
    """Write the trip table by vendor in many small files, merge them into files near a target size, and read that version back."""
    root = new_dir(spark, "trip_table")
    snap.write_version(read_trips(spark, folder), root, partition_by=["vendor_name"], rows_per_file=rows_per_file)
    snap.compact(spark, root, target_bytes)
    return snap.read_version(spark, root)
