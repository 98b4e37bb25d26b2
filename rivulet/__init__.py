"""rivulet: table and event-stream analytics written as plain Spark DataFrame jobs.

Subpackages:

* ``sources``   - typed readers and writers: topics of JSON messages, text lines,
                  CSV/JSON folders, JDBC tables, metastore catalogs.
* ``functions`` - column-level building blocks (substrings, concatenation,
                  packed-pair splitting, strict time parsing, user aggregates).
* ``operators`` - reusable relational operators: skew-safe running aggregates,
                  event- and arrival-time windows, sessions, top-N, changelogs,
                  watermark replay and time-bounded joins.
* ``streaming`` - Structured Streaming forms of the operators: file or Kafka
                  sources, jobs that carry state between batches and idempotent sinks.
* ``plans``     - the end-to-end jobs over the click, sensor, order, bid,
                  score, profile, employee, behavior and word tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
