"""callwatch: emergency-dispatch call analytics on Apache Spark.

Call lines arrive as archived gzip CSV exports, a live text feed or messages of a call
topic. The same DataFrame transforms serve the batch jobs and the Structured Streaming
monitors: split each line into the seven call fields, set malformed lines aside, clean
the call-type labels, optionally keep fire calls only, and report type frequencies,
per-batch groups and running totals.

Modules:

- ``functions``: column expressions (field splitting, type cleaning, fire test,
  report formatting, byte decoding).
- ``sources``: readers for stored tables, archive folders, the text feed and the topic.
- ``operators``: DataFrame-to-DataFrame steps (header drop, parse, clean, aggregates,
  orderings, data-quality checks, sketches).
- ``plans``: whole jobs over the stored tables, each taking ``(spark, table_dir)``.
- ``streaming``: the micro-batch monitors, ingest jobs and their state tables.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
