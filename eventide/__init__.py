"""eventide: event-stream analytics as Spark DataFrame and Structured Streaming jobs.

The package is organised by role:

* ``sources``   – readers for topic records, text trees, CSV, JDBC and change logs
* ``functions`` – column expressions (text, numbers, times, IP addresses, JSON events)
* ``operators`` – DataFrame → DataFrame building blocks (parsing, windows, top-N,
  running aggregates, first-seen detection, lookups, joins, patterns, CDC)
* ``sinks``     – writers for text folders, CSV tables, JDBC tables and key-value hashes
* ``streaming`` – Structured Streaming forms of the jobs (watermarks, state, restarts)
* ``plans``     – end-to-end jobs over a folder of tables, one function per job
"""

__version__ = "0.1.0"
