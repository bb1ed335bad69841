"""tickbars: market-price ticks and bars on Spark.

The package turns raw price feeds into tables and streams:

* ``sources``   -- readers and writers for the raw feeds (CSV and JSON bar files,
  landed vendor quotes, the tick message log) and for the symbol-partitioned
  bronze and silver tables.
* ``functions`` -- column expressions that parse and render the feeds
  (tick payload decoding, quote classification, ISO-8601 event time).
* ``operators`` -- DataFrame -> DataFrame building blocks (sliding-window
  averages, daily roll-ups, minute bars, de-duplication, ordered scans).
* ``plans``     -- the batch jobs and reports, each a function of
  ``(spark, data_dir)`` over the landed tables.
* ``streaming`` -- the Structured Streaming jobs (moving-average stream,
  tick table sink, live latest-price and daily tables).

Everything is expressed with DataFrame operations so Catalyst plans the work;
no row-at-a-time Python runs in the hot path.
"""

__version__ = "0.1.0"
