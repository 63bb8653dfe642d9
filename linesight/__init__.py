"""linesight: order, traffic and text analytics over raw log lines on Spark.

The package turns raw text lines into typed tables, locates IPv4 addresses
in range rules with a hash-planned range join, and builds revenue, traffic,
ranking and word reports, in batch and as Structured Streaming jobs.

Layout:

- ``functions``: column expressions (tokens, IPv4, money, URLs, times, geometric mean)
- ``operators``: DataFrame-to-DataFrame building blocks (parsers, range join, ranking, tags)
- ``sources``: readers and writers (Parquet tables, text, CSV, JSON, JDBC, catalog, queues)
- ``plans``: the reports, each a function of the input frames
- ``streaming``: micro-batch and running versions of the reports, with replay-safe sinks
"""

__version__ = "0.1.0"
