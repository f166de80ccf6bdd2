"""streamlens: event-stream analytics on Spark SQL and Structured Streaming.

The library turns raw shop feeds (order lines, text lines, timed key lines,
browse events, keyed readings, an item feed) into typed tables and computes
word counts, event-time window totals and rankings, watermark and lateness
audits, consecutive-event patterns, count-window averages with expiring state,
keyed timers and a split-and-join of one stream.

Layout:

- ``sources``   reading the feeds with declared schemas, one row per delivery,
                and replaying a table as an arrival-ordered file stream.
- ``functions`` column expressions: line parsing, tokenising, time arithmetic,
                display labels.
- ``operators`` DataFrame to DataFrame building blocks: arrival-order scans,
                windows, ranking, routing and joins, patterns, pairing, lateness.
- ``plans``     the batch jobs, one function per job taking (spark, tables_dir).
- ``streaming`` the streaming jobs, run to completion and read back as tables.
"""

from streamlens.session import build_session, work_dir

__all__ = ["build_session", "work_dir"]
