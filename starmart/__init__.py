"""Point-of-sale files to a star-schema warehouse, as Spark DataFrame jobs.

Layers, each usable alone:

* ``starmart.functions`` - column expressions: label cleaning, null tokens,
  lenient and strict parsing of dates, times and amounts.
* ``starmart.sources`` - reading the delivered feed, CSV folders and the
  warehouse's own Parquet storage.
* ``starmart.operators`` - DataFrame-to-DataFrame steps: landing, staging,
  dimensions, fact, integrity checks, profiles and reports.
* ``starmart.plans`` - the jobs a data team runs: ``(spark, source_dir)``
  functions that read the source tables, compose operators and, where the
  job is a load, write the warehouse.
* ``starmart.streaming`` - the landing and fact loads as Structured
  Streaming queries.
"""

__version__ = "0.1.0"
