"""loopstock: resale-market and product-lifecycle analytics on Apache Spark.

The package turns crawled second-hand listings, stored search API responses,
stored marketplace pages, a product catalogue, bills of materials and warranty
claims into Bronze, Silver and Gold tables.  Every operator is a function from
DataFrames to a DataFrame; I/O sits at the edges in ``loopstock.sources`` and
``loopstock.plans``.

Layout:

* ``functions``  column expressions (text cleaning, tokens, keys, statistics)
* ``operators``  DataFrame-to-DataFrame building blocks (cleaning, matching,
  metrics, claims, history, graphs, models)
* ``sources``    readers and writers (Parquet tables, JSON/CSV feeds, API
  responses, HTML pages, catalog tables)
* ``plans``      named jobs that read a folder of input tables and compose the
  operators; each takes ``(spark, tables_dir)``
* ``streaming``  Structured Streaming jobs over arriving feed files
"""

__version__ = "0.1.0"
