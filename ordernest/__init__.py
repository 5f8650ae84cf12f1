"""ordernest: turn a normalised order-fulfilment star schema into nested,
analysis-ready tables with Spark.

The package is a set of functions from DataFrames to DataFrames:

* ``sources``   - read the eight source tables (Parquet, delimited text, JDBC)
* ``functions`` - column expressions (date parsing, delivery delay, keys, casts)
* ``operators`` - joins (lookup, first-match, nest, co-group), projections,
                  schema conformance and data-quality building blocks
* ``plans``     - the enrichment pipeline, the nested order table and the
                  analytics, data-quality and model jobs built on it
* ``streaming`` - Structured Streaming versions of the incremental jobs
* ``sinks``     - table writers

Every job has a ``*_job(spark, source_dir)`` entry point that reads the tables
under ``source_dir`` and returns the result as a lazy DataFrame.
"""

__version__ = "0.1.0"
