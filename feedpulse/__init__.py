"""feedpulse: product analytics for a feed-and-messenger app on Spark.

The package turns two event logs (feed views and likes, sent messages) and an
experiment registry into the tables a product team works from:

* ``operators.etl`` - per-user daily counters and the long dimension slice table;
* ``operators.reports`` - seven-day KPIs, audience overlap and report headlines;
* ``operators.anomaly`` - 15-minute metrics and the two-stage alert detectors;
* ``operators.experiments`` - unit tables, Welch tests, A/A resampling and the
  Poisson bootstrap;
* ``operators.hygiene`` - schema-checked ingest, quarantine and deduplication;
* ``plans`` - the scheduled jobs that read the logs and write result tables;
* ``streaming`` - the alert job as one Structured Streaming query.

Every operator takes and returns DataFrames and is built from Spark's own
expressions, so Catalyst and adaptive execution plan the work.
"""

__version__ = "0.1.0"
