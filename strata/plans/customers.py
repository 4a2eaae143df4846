"""Jobs over the customer change feed and its landing files.

``customer_feed`` is the bronze-shaped feed (one row per landed change event,
with ``_rescued_data`` and ``source_file``); ``landing_lines`` holds the raw
lines of the landing files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.quality import CUSTOMER_RULES, all_rules_pass, rule_failure_counts
from strata.functions.timeparse import format_month_first, parse_month_first_text
from strata.operators import customers as gold
from strata.operators.dedupe import dedupe_rows
from strata.operators.profiling import null_and_empty_counts
from strata.sources.files import read_named, table_path
from strata.sources.landing import append_landing_files, landing_summary, read_landing_records
from strata.streaming.silver import read_silver, run_silver, silver_rows
from strata.workspace import new_dir, stored

FEED_COLUMNS = [
    "id", "firstname", "lastname", "email", "address", "operation",
    "operation_date", "load_ts", "_rescued_data", "source_file",
]

SILVER_SQL = """
SELECT address, email, id, firstname, lastname, operation, operation_date, load_ts, _rescued_data
FROM customer_feed
WHERE _rescued_data IS NULL AND id IS NOT NULL AND operation IN ('APPEND', 'DELETE', 'UPDATE')
"""

CUSTOMERS_AGG_SQL = f"""
SELECT id, count(address) AS address_count, count(email) AS email_count,
       count(firstname) AS firstname_count, count(lastname) AS lastname_count
FROM ({SILVER_SQL}) s GROUP BY id
"""

CUSTOMERS_BY_PERSON_SQL = f"""
WITH RECURSIVE silver AS ({SILVER_SQL}),
links AS (SELECT DISTINCT id, lower(trim(email, ' ')) AS email FROM silver WHERE trim(email, ' ') <> ''),
pairs AS (SELECT DISTINCT a.id, b.id AS other FROM links a JOIN links b USING (email)),
reached AS (SELECT id, id AS other FROM silver UNION SELECT r.id, p.other FROM reached r JOIN pairs p ON p.id = r.other),
persons AS (SELECT id, min(other) AS person_id FROM reached GROUP BY id)
SELECT person_id, count(DISTINCT id) AS ids, count(address) AS address_count, count(email) AS email_count,
       count(firstname) AS firstname_count, count(lastname) AS lastname_count
FROM silver JOIN persons USING (id) GROUP BY person_id
"""

CUSTOMERS_UPDATED_SQL = f"SELECT * FROM ({SILVER_SQL}) s WHERE operation = 'UPDATE'"

RULE_FAILURES_SQL = """
SELECT rule, failed AS failed_rows, total - failed AS passed_rows FROM (
  SELECT 'no_rescued_data' AS rule, count(*) FILTER (WHERE _rescued_data IS NOT NULL) AS failed, count(*) AS total FROM customer_feed
  UNION ALL
  SELECT 'valid_id', count(*) FILTER (WHERE id IS NULL), count(*) FROM customer_feed
  UNION ALL
  SELECT 'valid_operation', count(*) FILTER (WHERE coalesce(operation IN ('APPEND', 'DELETE', 'UPDATE'), false) = false), count(*) FROM customer_feed
) t
"""

EVENTS_PER_DAY_SQL = f"""
SELECT CAST(CASE WHEN regexp_matches(operation_date, '^\\d{{2}}-\\d{{2}}-\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}$')
            THEN try_strptime(operation_date, '%m-%d-%Y %H:%M:%S') END AS DATE) AS event_date,
       operation, count(*) AS events
FROM ({SILVER_SQL}) s GROUP BY ALL
"""

FEED_DEDUPE_SQL = "SELECT DISTINCT * FROM customer_feed"

FEED_WITHOUT_SOURCE_SQL = """
SELECT id, firstname, lastname, email, address, operation, operation_date, load_ts, _rescued_data
FROM customer_feed
"""

CURRENT_STATE_SQL = """
WITH valid AS (
  SELECT *, CASE WHEN regexp_matches(operation_date, '^\\d{2}-\\d{2}-\\d{4} \\d{2}:\\d{2}:\\d{2}$')
                 THEN try_strptime(operation_date, '%m-%d-%Y %H:%M:%S') END AS updated_at
  FROM customer_feed
  WHERE _rescued_data IS NULL AND id IS NOT NULL AND operation IN ('APPEND', 'DELETE', 'UPDATE')),
last AS (
  SELECT * FROM valid WHERE updated_at IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, load_ts DESC,
      source_file DESC NULLS LAST, operation DESC NULLS LAST, email DESC NULLS LAST,
      address DESC NULLS LAST, firstname DESC NULLS LAST, lastname DESC NULLS LAST) = 1)
SELECT id, firstname, lastname, email, address, updated_at, load_ts FROM last WHERE operation <> 'DELETE'
"""

FEED_NULL_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_count, "
    + (f"count(*) FILTER (WHERE {c} = '') AS empty_count" if c != "load_ts" else "0 AS empty_count")
    + " FROM customer_feed"
    for c in FEED_COLUMNS
)

HISTORY_SQL = """
WITH t AS (
  SELECT *, try_strptime(operation_date, '%m-%d-%Y %H:%M:%S') AS t FROM customer_feed
  WHERE _rescued_data IS NULL AND id IS NOT NULL AND operation IN ('APPEND', 'DELETE', 'UPDATE')
    AND regexp_full_match(operation_date, '\\d{2}-\\d{2}-\\d{4} \\d{2}:\\d{2}:\\d{2}')),
last AS (
  SELECT * FROM t WHERE t IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY id, t ORDER BY load_ts DESC NULLS LAST, source_file DESC NULLS LAST,
    operation DESC NULLS LAST, email DESC NULLS LAST, address DESC NULLS LAST, firstname DESC NULLS LAST,
    lastname DESC NULLS LAST) = 1),
dated AS (SELECT *, lead(t) OVER (PARTITION BY id ORDER BY t) AS valid_to FROM last)
SELECT id, firstname, lastname, email, address, t AT TIME ZONE 'UTC' AS valid_from, valid_to AT TIME ZONE 'UTC' AS valid_to
FROM dated WHERE operation <> 'DELETE'
"""

LATE_EVENTS_SQL = """
WITH t AS (
  SELECT CASE WHEN regexp_extract(source_file, 'batch=(\\d+)', 1) <> ''
              THEN CAST(regexp_extract(source_file, 'batch=(\\d+)', 1) AS INTEGER) END AS batch,
         CASE WHEN regexp_matches(operation_date, '^\\d{2}-\\d{2}-\\d{4} \\d{2}:\\d{2}:\\d{2}$')
              THEN try_strptime(operation_date, '%m-%d-%Y %H:%M:%S') END AS t,
         load_ts
  FROM customer_feed),
d AS (SELECT batch, t, (epoch(date_trunc('second', load_ts)) - epoch(t)) / 3600.0 AS delay FROM t)
SELECT batch, count(*) AS events, count(*) FILTER (WHERE delay > 24) AS late_events,
       count(*) FILTER (WHERE t IS NULL) AS unparsed_events, max(delay) AS max_delay_hours
FROM d GROUP BY batch
"""

LANDING_CHECK_SQL = """
WITH c AS (
  SELECT file_path,
         regexp_full_match(value, '\\s*') AS blank,
         CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
              THEN len(json_keys(value)) = len(list_distinct(json_keys(value))) ELSE false END AS record
  FROM landing_lines)
SELECT count(DISTINCT file_path) AS files, count(*) AS lines,
       count(*) FILTER (WHERE blank) AS blank_lines,
       count(*) FILTER (WHERE NOT blank AND record) AS record_lines,
       count(*) FILTER (WHERE NOT blank AND NOT record) AS malformed_lines
FROM c
"""

def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "customer_feed")


def valid_events(feed: DataFrame) -> DataFrame:
    """Feed rows passing the three silver rules, all feed columns kept."""
    return feed.where(all_rules_pass(CUSTOMER_RULES))


def customer_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed as bronze into a fresh silver table, then read silver back.

    The stream appends rows passing all three rules and records failure
    counts per rule; running it again over the unchanged feed appends nothing.
    """
    feed_path = table_path(folder, "customer_feed")
    schema = read_named(spark, folder, "customer_feed").schema
    root = new_dir(spark, "customer_silver")
    run_silver(spark, feed_path, schema, root)
    return read_silver(spark, root, schema)


def customer_silver_rule_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Per rule: rows failing it (false or NULL) and rows passing it, in one pass."""
    return rule_failure_counts(read_feed(spark, folder), CUSTOMER_RULES)


def customers_agg(spark: SparkSession, folder: str) -> DataFrame:
    """Gold aggregate: per id, non-NULL address, email, first and last name counts of valid events."""
    silver = silver_rows(read_feed(spark, folder))
    return gold.materialize(gold.customers_agg(silver), new_dir(spark, "customers_agg"))


def customers_updated(spark: SparkSession, folder: str) -> DataFrame:
    """Gold table of every valid UPDATE event with all silver columns."""
    silver = silver_rows(read_feed(spark, folder))
    return gold.materialize(gold.customers_updated(silver), new_dir(spark, "customers_updated"))


def customers_by_person(spark: SparkSession, folder: str) -> DataFrame:
    """The gold aggregate per person; the table of each id's person is stored for other jobs."""
    silver = silver_rows(read_feed(spark, folder))
    return gold.counts_per_person(silver, stored(gold.people(silver), "customer_people"))


def customer_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's current record after its valid events; deleted customers are absent."""
    return gold.current_state(valid_events(read_feed(spark, folder)))


def customer_events_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Valid events per event day and operation."""
    return gold.events_per_day(silver_rows(read_feed(spark, folder)))


def customer_feed_late_events(spark: SparkSession, folder: str, late_after_hours: float = 24.0) -> DataFrame:
    """Per landing batch: events, late events (event time over a day before load), unparsed times, worst delay."""
    return gold.late_events_per_batch(read_feed(spark, folder), late_after_hours)


def customer_feed_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each exactly repeated feed row."""
    return dedupe_rows(read_feed(spark, folder))


def customer_feed_null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULL and empty-string counts for each feed column."""
    return null_and_empty_counts(read_feed(spark, folder))


def customer_landing_check(spark: SparkSession, folder: str) -> DataFrame:
    """Files, lines, blank, record and malformed line counts over all landing lines."""
    return landing_summary(read_named(spark, folder, "landing_lines"))


def customer_landing_write(spark: SparkSession, folder: str, files: int = 20) -> DataFrame:
    """Append the feed (without source_file) to a landing folder as JSON lines and read it back."""
    return _landed(spark, [read_feed(spark, folder).drop("source_file")], files)


def customer_landing_write_halves(spark: SparkSession, folder: str, files: int = 20) -> DataFrame:
    """Land the feed in two writes, each with about half of the rows, and read the folder back."""
    feed = read_feed(spark, folder).drop("source_file")
    half = F.pmod(F.xxhash64(*feed.columns), F.lit(2))
    return _landed(spark, [feed.filter(half == 0), feed.filter(half == 1)], files)


def _landed(spark: SparkSession, deliveries: list[DataFrame], files: int) -> DataFrame:
    landing = new_dir(spark, "landing")
    for rows in deliveries:
        append_landing_files(rows, landing, files=files)
    return read_landing_records(spark, landing).select(*[c for c in FEED_COLUMNS if c != "source_file"])


def customer_silver_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Silver from the whole feed, after mending the case and spaces of operations and dating unreadable event times by their load."""
    feed = read_feed(spark, folder)
    readable = parse_month_first_text("operation_date").isNotNull()
    mended = feed.withColumns({
        "operation": F.upper(F.trim("operation")),
        "operation_date": F.when(readable, F.col("operation_date")).otherwise(format_month_first("load_ts")),
        "replayed_at": F.current_timestamp(),
    })
    return valid_events(mended).select(
        "address", "email", "id", "firstname", "lastname", "operation", "operation_date", "load_ts", "replayed_at"
    )


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's dated record versions, from one event to the next."""
    return gold.record_versions(valid_events(read_feed(spark, folder)))
