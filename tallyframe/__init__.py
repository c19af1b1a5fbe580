"""tallyframe: engagement, rating, text, keyed-object and restaurant-lookup jobs on Spark DataFrames.

Every job is a plain function from DataFrames to DataFrames, so Catalyst sees the
whole plan.  Sub-packages:

* ``sources``   - typed readers for raw CSV/text lines, object files and reports
* ``functions`` - column expressions (stripping, integer checks, zoned hours, distances)
* ``operators`` - reusable relational building blocks (aggregates, pairs, keyed tables, spatial joins, graphs, sketches)
* ``plans``     - the end-to-end jobs, each runnable over a folder of Parquet tables
* ``streaming`` - Structured Streaming versions that checkpoint and resume
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
