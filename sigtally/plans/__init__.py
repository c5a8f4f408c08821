"""Ready-made jobs.  Each takes a SparkSession and the folder holding the
service's tables (``<name>.parquet``) and returns a DataFrame.

* ``lines``     jobs over the landed signal lines
* ``posts``     jobs over the signal endpoint's request log
* ``service``   jobs over the update and user-call logs
* ``generator`` the load generator's settings, pools and signals
* ``streams``   the log streams, run until the available input is done

``*_sql`` modules state each job's expected result as DuckDB SQL; the tests
run both and compare.
"""
