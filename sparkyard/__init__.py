"""sparkyard: batch and streaming analytics jobs written on Spark SQL.

The package turns raw operational feeds (bike-share CSV exports, a Q&A XML
dump, taxi ride and fare events, connected-car telemetry, trades and
customer profiles, item streams and documents) into typed tables and reports.

Layout:

* ``sources``   – readers and line parsers that validate raw input.
* ``functions`` – reusable column expressions (geo grid, distances, times).
* ``operators`` – generic DataFrame operators (relational, ordering, linear
  algebra, temporal joins, segmentation, text).
* ``plans``     – the named jobs, each a function ``(spark, data_dir)``.
* ``streaming`` – Structured Streaming runners and stateful operators.
"""

from sparkyard.session import build_session, shared_dir

__all__ = ["build_session", "shared_dir"]
