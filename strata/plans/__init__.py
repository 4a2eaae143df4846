"""Ready-to-run jobs over a folder of tables.

Each job is a function of ``(spark, folder)``: it reads the tables it needs
from ``<folder>/<table>.parquet`` and returns a DataFrame.  Jobs that write
(versioned tables, layouts, streams) write under a fresh folder below the
session's shared checkpoint folder.
"""
