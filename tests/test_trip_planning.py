"""Fleet planning: how many trips run at once, and fare quotes."""

import random
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from strata.operators.occupancy import daily_peaks
from strata.plans import trip_planning
from tests.conftest import data_dir, odd_dir

START = datetime(2024, 2, 28, 22, tzinfo=timezone.utc)


def test_peaks_match_a_count_at_every_start(spark):
    rng = random.Random(2)
    spans = []
    for _ in range(400):
        begin = START + timedelta(minutes=rng.randrange(4000))
        spans.append((rng.choice("ab"), begin, begin + timedelta(minutes=rng.choice([1, 30, 90, 3000]))))
    expected = {}
    for key, begin, _ in spans:
        running = sum(k == key and a <= begin < b for k, a, b in spans)
        starts, peak, at = expected.get((key, begin.date()), (0, 0, begin))
        if (running, at) > (peak, begin):
            peak, at = running, begin
        expected[key, begin.date()] = (starts + 1, peak, at)
    got = daily_peaks(spark.createDataFrame(spans, "key string, a timestamp, b timestamp"), "key", "a", "b")
    found = {(r.key, r.day): (r.starts, r.peak, r.at) for r in got.select("*", F.unix_seconds("peak_at").alias("at")).collect()}
    assert found == {k: (n, peak, int(at.timestamp())) for k, (n, peak, at) in expected.items()}


def test_no_spans_have_no_peaks(spark):
    none = spark.createDataFrame([], "key string, a timestamp, b timestamp")
    assert daily_peaks(none, "key", "a", "b").count() == 0


def test_quotes_come_close_to_later_fares(spark):
    for folder in (data_dir(), odd_dir()):
        quotes = trip_planning.trips_fare_estimate(spark, folder)
        clean = spark.read.parquet(f"{folder}/taxi_trips.parquet").distinct().where("vendor_name IS NOT NULL AND Passenger_Count IN (1, 2, 3, 4, 5, 6, 7, 8, 9, 10)")
        past, later = (clean.where(f"Trip_Pickup_DateTime {side} '2009-12-01' AND try_cast(Trip_Pickup_DateTime AS timestamp) IS NOT NULL") for side in ("<", ">="))
        mean = past.agg(F.avg("Fare_Amt")).first()[0]
        errors = quotes.agg(F.count("*"), F.count_if(F.expr("estimated_fare IS NULL OR isnan(estimated_fare)")), F.avg(F.abs(F.col("Fare_Amt") - F.col("estimated_fare"))), F.avg(F.abs(F.col("Fare_Amt") - mean))).first()
        assert errors[0] == later.count() > 0 and errors[1] == 0
        assert errors[2] <= errors[3] / 3


def test_quotes_without_a_tariff_or_distance_are_the_mean_fare(spark):
    one = spark.createDataFrame([(2.0, 9.0), (2.0, 11.0)], "Trip_Distance double, Fare_Amt double")
    asked = spark.createDataFrame([(3.0,), (float("nan"),), (None,)], "Trip_Distance double")
    assert [r.estimated_fare for r in trip_planning.quote_fares(asked, trip_planning.learn_fares(one).first()).collect()] == [10.0] * 3
    assert trip_planning.quote_fares(asked, trip_planning.learn_fares(one.limit(0)).first()).where("estimated_fare IS NOT NULL").count() == 0
