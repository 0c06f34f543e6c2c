"""wayfare: trip analytics and table profiling on Apache Spark.

The package is a set of plain functions from DataFrame to DataFrame (usable
with ``df.transform``), grouped by concern:

* ``sources``   -- declared-schema readers for the trip, request and upload tables
* ``functions`` -- column expressions (timestamp parsing, surge, fares, rounding)
* ``operators`` -- trip aggregations, warehouse tables, cleaning, profiling,
  statistics and monitoring, written with the DataFrame API
* ``models``    -- clustering, isolation forest, trip models, forecasting
* ``plans``     -- end-to-end jobs that read a folder of tables and write results
* ``streaming`` -- Structured Streaming jobs that keep results current
"""

__version__ = "0.1.0"
