"""orderlens: retail order-line analytics on Apache Spark.

The package turns a raw, messy marketplace order feed into clean transaction,
customer, product and cancellation tables; scores customers by recency,
frequency and spend (RFM); flags order-value spikes; and builds revenue,
geography, product and cancellation reports.  Every step is a DataFrame
transformation, so Catalyst plans it and the cluster runs it.

Layout:

* ``functions``  column expressions (parsing, text tidying, rounding, calendar)
* ``sources``    the raw feed reader, table catalog, table store and exports
* ``operators``  multi-step operators: cleaning, distributed ranking, RFM,
                 sampling, itemset mining, listings, sketches
* ``plans``      report queries and the batch refresh job
* ``streaming``  Structured Streaming versions of the incremental loads
* ``jobs``       one ``(spark, data_dir) -> DataFrame`` function per query
"""

__version__ = "0.1.0"
