"""tagpulse: trend analytics for social-media posts on Apache Spark.

The package turns a raw stream of post JSON lines and stored post archives into
hashtag trends, engagement rankings, flat post tables, expiring ranking
snapshots and text features.  Every operator is a ``DataFrame -> DataFrame``
transformation built from Spark SQL expressions, so the same code runs on batch
tables and on Structured Streaming inputs.

Layout:

* ``tagpulse.functions``  column expressions: schemas, JSON decoding, tag
  normalisation, tokenisation, time and key formats, JSON payloads.
* ``tagpulse.sources``    readers for tables, archives and streams, and sinks.
* ``tagpulse.operators``  reusable DataFrame operators (parsing, trends,
  engagement, snapshots, text features, sketches).
* ``tagpulse.plans``      the end-to-end jobs, each a function of
  ``(spark, base_dir)`` returning a DataFrame.
* ``tagpulse.streaming``  Structured Streaming versions of the same jobs.
"""

__version__ = "0.1.0"
