"""strata: a PySpark library for layered (bronze, silver, gold) data work.

Everything is a plain function over the public DataFrame, SQL and Structured
Streaming APIs: file ingest with rescue of misfit fields, named quality rules,
cleaning and profiling, joins and rankings, row changes over versioned Parquet
tables, and file-layout jobs.
"""

__version__ = "0.1.0"
