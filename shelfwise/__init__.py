"""shelfwise: Spark-native landing, refining and reporting for a rental store and a grocery shop.

Sub-packages:

* ``sources``   – table registry with explicit schemas, COPY-compatible CSV, JDBC and the
                  out-of-stock API response parser.
* ``functions`` – small Column helpers (text tests, conditional aggregates, date math).
* ``operators`` – reusable DataFrame operators (joins, top-k with ties, gaps, graph walks, writes).
* ``plans``     – the jobs and reports, each a lazy DataFrame plan over the tables.
* ``streaming`` – Structured Streaming versions of the landing and counting jobs.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]
