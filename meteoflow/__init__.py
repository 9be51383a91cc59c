"""Spark jobs for daily weather-station readings.

The library loads delivery folders of tab-separated station files, rejects
faulty files whole, upserts clean rows into keyed Parquet tables while keeping
a ledger of loaded files, maintains yearly per-station statistics and answers
filtered, paginated lookups. Every job is a DataFrame plan over Spark's
built-in operators; see README.md for the module map.
"""

__version__ = "0.1.0"
