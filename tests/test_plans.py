"""Plan shapes: filters and partition keys reach the scan, lookups are broadcast, expressions stay native."""

from strata.plans import numbers, staff, trips
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _scan_lines(plan: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan" in line or "Scan parquet" in line]


def test_point_lookup_prunes_partitions(spark):
    plan = _plan(numbers.number_point_lookup(spark, data_dir()))
    scan = " ".join(_scan_lines(plan))
    assert "PartitionFilters: [isnotnull(part" in scan and "= 9)" in scan
    assert "EqualTo(number,13759)" in scan
    full = " ".join(_scan_lines(_plan(numbers.number_point_lookup_full_scan(spark, data_dir()))))
    assert "PartitionFilters: []" in full


def test_vendor_lookup_reads_one_folder(spark):
    scan = " ".join(_scan_lines(_plan(trips.trips_vendor_lookup(spark, data_dir()))))
    filters = scan.split("PartitionFilters: [")[1].split("]")[0]
    assert "vendor_name__folder" in filters and "_VTS" in filters
    assert "EqualTo(Passenger_Count,0.0)" in scan


def test_department_lookup_is_broadcast(spark):
    for job in (staff.staff_dept_inner, staff.staff_dept_left, staff.staff_dept_right, staff.staff_dept_anti):
        plan = _plan(job(spark, data_dir()))
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_duration_stays_native(spark):
    native = _plan(trips.trip_duration_stats(spark, data_dir()))
    assert "ArrowEvalPython" not in native and "BatchEvalPython" not in native
    assert "ArrowEvalPython" in _plan(trips.trip_duration_stats_udf(spark, data_dir()))
