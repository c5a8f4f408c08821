"""sigtally: sensor-signal counting on Spark.

Signals arrive as JSON text (posted bodies or landed JSON-lines files).  The
library parses them against a fixed six-field schema, counts functional and
failed signals per location, and publishes the counts as a durable table
that supports lookups, listings, totals and resets.  Batch jobs and
Structured Streaming jobs share the same column expressions and DataFrame
operators, so a backfill and a running stream give the same answers.

Layout:

* ``functions``  - column expressions (JSON parse/encode, status, URLs, times)
* ``operators``  - DataFrame-to-DataFrame building blocks
* ``sources``    - table and landing-folder readers
* ``streaming``  - Structured Streaming jobs and their durable sinks
* ``plans``      - ready-made jobs of the form ``job(spark, tables_dir)``
"""

__version__ = "0.1.0"
