"""mkopo: credit-risk scoring of mobile-money payments on Spark.

The library turns raw payment records into customer risk scores. It profiles
the raw table, builds temporal, per-customer, imputed, scaled, one-hot and
weight-of-evidence features, derives a proxy risk label from recency /
frequency / monetary segments, tunes and compares classifiers, and scores
requests in batch or as a stream.  Everything is a DataFrame function or a
``pyspark.ml`` stage, so Catalyst plans the work and it scales with the data.

Layout:

* ``sources``   - readers and writers (declared-schema scans, sinks, listings).
* ``functions`` - column expressions (time parsing, date parts, scoring).
* ``operators`` - DataFrame -> DataFrame building blocks with fitted state.
* ``plans``     - end-to-end jobs that compose operators over a data folder.
* ``streaming`` - Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
