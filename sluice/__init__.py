"""sluice: turn landed CSV files into clean, checked tables with Spark.

The landing zone is modelled as two tables: ``landed_files`` (one row per
listed file, with its header line) and ``file_records`` (one row per data
record, as raw text).  Operators parse, type, consolidate, check and load
those records with DataFrame expressions, so every job is distributed by
Spark and only small metadata ever reaches the driver.
"""

__version__ = "0.1.0"
