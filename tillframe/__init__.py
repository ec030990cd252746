"""tillframe: retail and film-rental analytics on Spark.

The package turns raw retail feeds into typed silver and enriched gold
tables, answers sales and rental questions, keeps partitioned tables up to
date, and checks data quality.  Every operator takes and returns Spark
DataFrames, so the same code runs on a laptop and on a cluster.

Sub-packages:

* ``sources``   - readers and writers (Parquet tables, CSV, JSON, Avro, paged feeds)
* ``functions`` - column expressions (dirty-date parsing, price cleaning, search terms)
* ``operators`` - DataFrame -> DataFrame building blocks (aggregates, windows, joins)
* ``plans``     - multi-step data flows (bronze -> silver -> gold, daily feed loads)
* ``streaming`` - incremental file pickup with Structured Streaming
* ``jobs``      - ready-to-run questions over a folder of tables
"""

__version__ = "0.1.0"
