"""Jobs over a folder of input tables.

Each job is a function of ``(spark, tables_dir)`` that reads the tables it
needs, composes operators into one lazy plan and returns the result
DataFrame. Jobs that also persist tables write them below the session's
shared checkpoint folder. Where a job's result can be stated in SQL, the
module holds that SQL as a constant; the test suite runs it in DuckDB over
the same tables and compares.
"""
