"""Spark analytics for queue measurements polled at theme-park attractions.

The package turns landed park payloads into fact and dimension tables, cleans
and profiles the facts, compares waits across hours, weekdays, parks,
operators, tiers and events, builds a daily report per park-day, and trains
and scores wait-time forecasts.  Every job is a DataFrame plan that Spark
partitions and shuffles; nothing is collected to the driver.

Layout:

* ``sources``   typed scans, payload parsers, configuration and sinks
* ``functions`` column expressions shared by the operators
* ``operators`` DataFrame -> DataFrame building blocks
* ``plans``     named jobs taking ``(spark, location)``
* ``streaming`` Structured Streaming forms of the ingest and report jobs
"""

__version__ = "0.1.0"
