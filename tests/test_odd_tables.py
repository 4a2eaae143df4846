"""Every job runs over the small tables with NULLs, repeated rows and repeated keys."""

import pytest
from pyspark.sql import functions as F

from strata.plans import customers, numbers, staff, trips, users
from tests.conftest import odd_dir

JOBS = [
    customers.customer_silver, customers.customer_silver_rule_failures, customers.customers_agg,
    customers.customers_updated, customers.customer_current_state, customers.customer_events_per_day,
    customers.customer_feed_dedupe, customers.customer_feed_null_counts, customers.customer_landing_check,
    customers.customer_landing_write,
    trips.trip_duration_stats, trips.trips_clean, trips.trips_per_pickup_year, trips.trips_no_passengers_by_vendor,
    trips.trip_row_counts_by_vendor, trips.trips_dedupe, trips.trips_delete_no_passengers,
    trips.trips_mark_no_passengers, trips.trips_vendor_partitioned_write, trips.trips_vendor_lookup,
    trips.trips_repartitioned_write, trips.trips_coalesced_write, trips.trips_layout_report,
    trips.trips_zorder_layout, trips.trips_range_clustered_write, trips.trips_sorted_within_files,
    trips.trips_zorder_skipping, trips.trips_vendor_lookup_unpartitioned, customers.customer_feed_late_events,
    numbers.number_snapshot_create, numbers.number_point_lookup, numbers.number_history, numbers.number_upsert,
    numbers.number_expired_versions, numbers.number_part_summary, numbers.number_bucketed_join,
    staff.staff_dept_inner, staff.staff_dept_full, staff.staff_dept_anti, staff.staff_dept_saved_join,
    users.users_top_ids_above_100, users.users_country_frequency_rank, users.users_salary_rank_in_country,
    users.users_sequential_row_id, users.users_lowest_id_per_country, users.users_csv_round_trip,
    users.users_describe_columns, users.users_null_counts, users.users_drop_missing_gender,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_runs_on_odd_tables(spark, job):
    rows = job(spark, odd_dir()).collect()
    assert isinstance(rows, list)


def test_odd_invariants(spark):
    folder = odd_dir()
    feed = spark.read.parquet(f"{folder}/customer_feed.parquet")
    agg = customers.customers_agg(spark, folder)
    assert agg.groupBy("id").count().where("count > 1").count() == 0
    silver_n = customers.customer_silver(spark, folder).count()
    report = {r.rule: r for r in customers.customer_silver_rule_failures(spark, folder).collect()}
    assert all(r.failed_rows + r.passed_rows == feed.count() for r in report.values())
    assert silver_n <= min(r.passed_rows for r in report.values())
    assert customers.customer_feed_dedupe(spark, folder).count() == feed.distinct().count()
    taxi = spark.read.parquet(f"{folder}/taxi_trips.parquet")
    per_year = trips.trips_per_pickup_year(spark, folder).agg(F.sum("trips")).collect()[0][0]
    assert per_year == taxi.count()
    ids = users.users_sequential_row_id(spark, folder)
    n = spark.read.parquet(f"{folder}/user_profiles.parquet").count()
    assert sorted(r.row_id for r in ids.collect()) == list(range(1, n + 1))
    semi = staff.staff_dept_semi(spark, folder).count()
    anti = staff.staff_dept_anti(spark, folder).count()
    assert semi + anti == spark.read.parquet(f"{folder}/staff.parquet").count()
