"""Jobs over the user export: profiling, cleaning, ranking and export formats."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.text import full_name, replace_dots, slice_text
from strata.operators import profiling
from strata.operators.dedupe import first_per_key
from strata.operators.joins import save_bucketed
from strata.operators.ranking import frequency_rank, rank_within, sequential_ids, top_n
from strata.sources.files import read_csv, read_json, read_named, write_csv, write_json
from strata.workspace import new_dir

USER_COLUMNS = [
    "id", "registration_dttm", "first_name", "last_name", "email", "gender",
    "ip_address", "country", "birthdate", "salary", "title", "comments",
]

USERS_TOP_IDS_SQL = """
SELECT id, first_name, last_name, email FROM user_profiles WHERE id > 100 ORDER BY id LIMIT 20
"""
USERS_COUNT_BY_COUNTRY_SQL = """
SELECT country, count(*) AS users FROM user_profiles GROUP BY country ORDER BY users DESC, country
"""
USERS_COUNTRY_RANK_SQL = """
SELECT country, users, CAST(rank() OVER (ORDER BY users DESC) AS INTEGER) AS frequency_rank
FROM (SELECT country, count(*) AS users FROM user_profiles GROUP BY country)
"""
USERS_ID_TOTALS_SQL = """
SELECT min(id) AS min_id, max(id) AS max_id, avg(id) AS mean_id, CAST(sum(id) AS DECIMAL(38,0)) AS sum_id,
       count(*) AS row_count FROM user_profiles
"""
USERS_DESCRIBE_SQL = """
SELECT 'id' AS column_name, count(id) AS non_null, avg(id) AS mean, stddev_samp(id) AS stddev,
       CAST(min(id) AS DOUBLE) AS min_value, CAST(max(id) AS DOUBLE) AS max_value FROM user_profiles
UNION ALL
SELECT 'salary', count(salary), avg(salary), stddev_samp(salary), min(salary), max(salary) FROM user_profiles
"""
USERS_DROP_MISSING_GENDER_SQL = """
SELECT id, registration_dttm, nullif(first_name, '') AS first_name, nullif(last_name, '') AS last_name,
       nullif(email, '') AS email, nullif(gender, '') AS gender, nullif(ip_address, '') AS ip_address,
       nullif(country, '') AS country, nullif(birthdate, '') AS birthdate, salary,
       nullif(title, '') AS title, nullif(comments, '') AS comments
FROM user_profiles WHERE nullif(gender, '') IS NOT NULL
"""
USERS_FILL_SALARY_SQL = """
SELECT id, registration_dttm, first_name, last_name, email, gender, ip_address, country, birthdate,
       coalesce(salary, 0.0) AS salary, title, comments FROM user_profiles
"""
USERS_SALARY_RANK_SQL = """
SELECT id, country, salary,
       CAST(rank() OVER (PARTITION BY country ORDER BY salary DESC NULLS LAST) AS INTEGER) AS salary_rank
FROM user_profiles
"""
USERS_DISTINCT_GENDERS_SQL = "SELECT gender, count(*) AS users FROM user_profiles GROUP BY gender"
USERS_LOWEST_ID_SQL = """
SELECT * FROM user_profiles QUALIFY row_number() OVER (PARTITION BY country ORDER BY id) = 1
"""
USERS_FULL_NAME_SQL = "SELECT id, concat_ws(' ', first_name, last_name) AS full_name, email FROM user_profiles"
USERS_IP_MASKED_SQL = "SELECT id, ip_address, replace(ip_address, '.', '-') AS mod_ip_address FROM user_profiles"
USERS_NAME_SLICE_SQL = "SELECT id, last_name, substring(last_name, 1, 3) AS name_slice FROM user_profiles"
USERS_ROW_ID_SQL = """
SELECT row_number() OVER (ORDER BY registration_dttm, id) AS row_id, id, registration_dttm FROM user_profiles
"""
USERS_TABLE_SQL = "SELECT * FROM user_profiles"
USERS_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count FROM user_profiles"
    for c in USER_COLUMNS
)


def read_users(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "user_profiles")


def users_top_ids_above_100(spark: SparkSession, folder: str, threshold: int = 100, n: int = 20) -> DataFrame:
    """The ``n`` smallest ids above ``threshold`` with their names and email."""
    users = read_users(spark, folder).where(F.col("id") > threshold)
    return top_n(users.select("id", "first_name", "last_name", "email"), n, ["id"])


def users_count_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Users per country, most frequent first (ties by country)."""
    counts = profiling.value_counts(read_users(spark, folder), "country", "users")
    return counts.orderBy(F.col("users").desc(), F.col("country").asc_nulls_first())


def users_country_frequency_rank(spark: SparkSession, folder: str) -> DataFrame:
    """Countries ranked by user count; equal counts share a rank."""
    return frequency_rank(read_users(spark, folder), "country", "users", "frequency_rank")


def users_id_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Min, max, mean, exact sum of id and the row count."""
    return profiling.column_totals(read_users(spark, folder), "id")


def users_describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, sample standard deviation, min and max of id and salary."""
    return profiling.describe_columns(read_users(spark, folder), ["id", "salary"])


def users_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per column, all columns in one pass."""
    return profiling.null_counts(read_users(spark, folder))


def users_drop_missing_gender(spark: SparkSession, folder: str) -> DataFrame:
    """Empty strings become NULL, then users without a gender are dropped."""
    return profiling.drop_missing(profiling.blank_to_null(read_users(spark, folder)), ["gender"])


def users_fill_missing_salary(spark: SparkSession, folder: str) -> DataFrame:
    """Missing salaries become 0.0; nothing else changes."""
    return profiling.fill_missing(read_users(spark, folder), {"salary": 0.0})


def users_salary_rank_in_country(spark: SparkSession, folder: str) -> DataFrame:
    """Salary rank within each country, highest first; NULL salaries rank last together."""
    users = read_users(spark, folder).select("id", "country", "salary")
    return rank_within(users, ["country"], "salary", descending=True, name="salary_rank")


def users_distinct_genders(spark: SparkSession, folder: str) -> DataFrame:
    """Each gender value (NULL and empty separately) with its user count."""
    return profiling.value_counts(read_users(spark, folder), "gender", "users")


def users_lowest_id_per_country(spark: SparkSession, folder: str) -> DataFrame:
    """One user per country: the lowest id."""
    return first_per_key(read_users(spark, folder), ["country"], "id")


def users_full_name(spark: SparkSession, folder: str) -> DataFrame:
    """Full name from first and last name, skipping NULL parts."""
    users = read_users(spark, folder)
    return users.select("id", full_name("first_name", "last_name").alias("full_name"), "email")


def users_ip_masked(spark: SparkSession, folder: str) -> DataFrame:
    """IP address with each dot replaced by a dash."""
    users = read_users(spark, folder)
    return users.select("id", "ip_address", replace_dots("ip_address").alias("mod_ip_address"))


def users_name_slice(spark: SparkSession, folder: str, pos: int = 1, length: int = 3) -> DataFrame:
    """Characters ``pos`` .. ``pos + length - 1`` of the last name."""
    users = read_users(spark, folder)
    return users.select("id", "last_name", slice_text("last_name", pos, length).alias("name_slice"))


def users_sequential_row_id(spark: SparkSession, folder: str) -> DataFrame:
    """Gap-free row numbers in registration order (ties by id), computed in parallel."""
    users = read_users(spark, folder).select("id", "registration_dttm")
    numbered = sequential_ids(users, ["registration_dttm", "id"], "row_id")
    return numbered.select("row_id", "id", "registration_dttm")


def users_bucketed_table(spark: SparkSession, folder: str, buckets: int = 32) -> DataFrame:
    """Save users as a catalog table bucketed and sorted by id; read it back by name."""
    path = new_dir(spark, "users_bucketed")
    table = "users_bucketed_" + path.rsplit("-", 1)[-1]
    return save_bucketed(read_users(spark, folder), table, "id", buckets, path, ["id"])


def users_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export users as CSV with a header and read them back with the table's schema."""
    users = read_users(spark, folder)
    path = new_dir(spark, "users_csv")
    write_csv(users, path)
    return read_csv(spark, path, users.schema)


def users_json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Publish users as JSON lines over an earlier export without salaries, and read back what is there now."""
    users = read_users(spark, folder)
    path = new_dir(spark, "users_json")
    write_json(users.withColumn("salary", F.lit(None).cast("double")), path)
    write_json(users, path, mode="overwrite")
    return read_json(spark, path, users.schema)
