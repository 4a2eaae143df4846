"""Jobs joining employees to departments.

The employee table keeps the department id as text, dirty with blanks, padding
and placeholders.  A row matches a department when its trimmed text is a
whole decimal number equal to the department id; anything else matches
nothing and raises no error.  The department list is a lookup table, so it
is broadcast once its size is proven small and the employee side is never
shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import text_to_whole_number
from strata.operators.hierarchy import totals_below
from strata.operators.joins import lookup_join, with_unique_names
from strata.sources.files import read_named, save_table
from strata.workspace import new_dir

STAFF_COLUMNS = ["emp_id", "name", "superior_emp_id", "year_joined", "dept_id", "gender", "salary"]
PAIR_COLUMNS = ["emp_id", "name", "dept_id", "dept_name", "dept_key"]

_DUCK_KEY = "CASE WHEN regexp_matches(trim(s.dept_id), '^[+-]?[0-9]{1,18}$') THEN TRY_CAST(trim(s.dept_id) AS BIGINT) END"
_PAIRS = "s.emp_id, s.name, s.dept_id, d.dept_name, d.dept_id AS dept_key"

STAFF_DEPT_SQL = {
    "inner": f"SELECT {_PAIRS} FROM staff s JOIN departments d ON {_DUCK_KEY} = d.dept_id",
    "left": f"SELECT {_PAIRS} FROM staff s LEFT JOIN departments d ON {_DUCK_KEY} = d.dept_id",
    "right": f"SELECT {_PAIRS} FROM staff s RIGHT JOIN departments d ON {_DUCK_KEY} = d.dept_id",
    "full": f"SELECT {_PAIRS} FROM staff s FULL JOIN departments d ON {_DUCK_KEY} = d.dept_id",
    "semi": f"SELECT s.* FROM staff s SEMI JOIN departments d ON {_DUCK_KEY} = d.dept_id",
    "anti": f"SELECT s.* FROM staff s ANTI JOIN departments d ON {_DUCK_KEY} = d.dept_id",
    "saved": f"SELECT s.*, d.dept_name, d.dept_id AS dept_id_right FROM staff s LEFT JOIN departments d ON {_DUCK_KEY} = d.dept_id",
}

# Walks every chain row by row, so it suits small tables only.
STAFF_MANAGER_SPAN_SQL = """
WITH RECURSIVE links AS (
  SELECT s.emp_id AS emp, m.emp_id AS boss, CASE WHEN s.salary = -1 THEN 0 ELSE s.salary END AS pay
  FROM staff s JOIN staff m ON s.superior_emp_id = m.emp_id AND s.emp_id <> m.emp_id AND s.superior_emp_id <> -1),
reports AS (
  SELECT emp, boss, pay FROM links
  UNION
  SELECT r.emp, l.boss, r.pay FROM reports r JOIN links l ON r.boss = l.emp)
SELECT m.emp_id, m.name, (SELECT count(*) FROM links l WHERE l.boss = m.emp_id) AS direct_reports,
       count(*) AS total_reports, CAST(sum(r.pay) AS BIGINT) AS reports_salary
FROM reports r JOIN staff m ON r.boss = m.emp_id WHERE r.emp <> r.boss GROUP BY m.emp_id, m.name
"""


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_named(spark, folder, "staff"), read_named(spark, folder, "departments")


def staff_dept(spark: SparkSession, folder: str, how: str) -> DataFrame:
    """Join staff to departments with the text key rule; ``how`` is inner/left/right/full/semi/anti."""
    staff, depts = _tables(spark, folder)
    key = text_to_whole_number(F.col("dept_id"))
    if how in ("semi", "anti"):
        return lookup_join(staff, depts.select("dept_id").withColumnRenamed("dept_id", "dept_key"), key, "dept_key", how)
    lookup = depts.select("dept_name", F.col("dept_id").alias("dept_key"))
    joined = lookup_join(staff.select("emp_id", "name", "dept_id"), lookup, key, "dept_key", how)
    return joined.select(*PAIR_COLUMNS)


def staff_dept_inner(spark: SparkSession, folder: str) -> DataFrame:
    return staff_dept(spark, folder, "inner")


def staff_dept_left(spark: SparkSession, folder: str) -> DataFrame:
    return staff_dept(spark, folder, "left")


def staff_dept_right(spark: SparkSession, folder: str) -> DataFrame:
    return staff_dept(spark, folder, "right")


def staff_dept_full(spark: SparkSession, folder: str) -> DataFrame:
    return staff_dept(spark, folder, "full")


def staff_dept_semi(spark: SparkSession, folder: str) -> DataFrame:
    return staff_dept(spark, folder, "semi")


def staff_dept_anti(spark: SparkSession, folder: str) -> DataFrame:
    return staff_dept(spark, folder, "anti")


def staff_dept_saved_join(spark: SparkSession, folder: str) -> DataFrame:
    """Left join with clashing names suffixed ``_right``, saved as a table and read back."""
    staff, depts = _tables(spark, folder)
    renamed = with_unique_names(staff, depts, keep=[], suffix="_right")
    joined = lookup_join(staff, renamed, text_to_whole_number(F.col("dept_id")), "dept_id_right", "left")
    result = joined.select(*STAFF_COLUMNS, "dept_name", "dept_id_right")
    path = new_dir(spark, "staff_dept_saved")
    return save_table(result, "staff_dept_" + path.rsplit("-", 1)[-1], path)


def staff_manager_span(spark: SparkSession, folder: str) -> DataFrame:
    """Every manager's direct reports, all reports at any depth, and what those are known to earn."""
    staff = read_named(spark, folder, "staff")
    # A salary of -1 is unknown, and a superior of -1 is none.
    pay = F.when(F.col("salary") == -1, 0).otherwise(F.coalesce("salary", F.lit(0)))
    people = staff.select("emp_id", F.nullif("superior_emp_id", F.lit(-1)).alias("superior"), pay.alias("pay"))
    spans = totals_below(people, "emp_id", "superior", "pay")
    spans = spans.select("emp_id", F.col("direct").alias("direct_reports"), F.col("below").alias("total_reports"), F.col("pay_below").alias("reports_salary"))
    return spans.join(staff.select("emp_id", "name"), "emp_id").select("emp_id", "name", "direct_reports", "total_reports", "reports_salary")
