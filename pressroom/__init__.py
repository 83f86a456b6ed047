"""pressroom: a Spark-native warehouse for a book publisher's production and sales feeds.

The library cleans the raw feeds (daily DC readings, sales lines, metadata), loads a star
schema of six dimensions and one fact with insert-only dimensions and a replacing fact
upsert, audits the result and answers the publisher's reports. Every step is a plain
``DataFrame`` transformation built from Spark's own functions.

Layout:

- ``functions``  column expressions shared by the jobs (dates, guarded numbers, text)
- ``sources``    reading feed tables, picking current lines, landing and parsing raw files
- ``operators``  generic table operators (cleansing steps, members, windows, audits, upsert)
- ``plans``      the publisher's pipelines: cleansing, dimensions, facts, loads, reports
- ``streaming``  Structured Streaming versions of ingest, load and running totals
- ``jobs``       one function per job taking ``(spark, data_dir)``
"""

__version__ = "0.1.0"
