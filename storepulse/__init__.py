"""storepulse: daily retail sales analytics on Spark.

Loads a star schema of daily store-product sales, gates it on data quality,
keeps the latest version of every sales record, scores each day against a
trailing baseline and publishes store, category, region and monthly reports.
Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans and distributes the work.
"""

__all__ = ["schemas", "session"]
